"""Makes this package importable in Spark's Python workers, as ``--py-files`` does."""

from __future__ import annotations

import pathlib
import shutil
import tempfile

from pyspark.sql import SparkSession

PACKAGE = pathlib.Path(__file__).resolve().parent.parent


def ship_package(spark: SparkSession) -> None:
    """Send the package's source to the workers, once per application."""
    context = spark.sparkContext
    name = f"{PACKAGE.name}.zip"
    if name not in context._python_includes:
        archive = pathlib.Path(tempfile.mkdtemp(prefix="package-")) / PACKAGE.name
        context.addPyFile(shutil.make_archive(str(archive), "zip", PACKAGE.parent, PACKAGE.name))
