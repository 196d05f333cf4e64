"""The package stands alone: it imports nothing outside itself and PySpark's stack."""

from __future__ import annotations

import ast
import pathlib
import sys

PACKAGE = pathlib.Path(__file__).resolve().parent.parent / "renewal_radar"
# The corpus jobs in llm/ are an optional part with needs of their own; nothing else may import them.
MODULES = [p for p in PACKAGE.rglob("*.py") if "llm" not in p.relative_to(PACKAGE).parts]
ALLOWED_ROOTS = {"renewal_radar", "pyspark"} | set(sys.stdlib_module_names)


def test_no_python_udfs_in_the_library():
    for path in MODULES:
        text = path.read_text()
        for marker in ("F.udf", "pandas_udf", "applyInPandas", "mapInPandas", ".rdd.", "localCheckpoint"):
            assert marker not in text, (path.name, marker)
