"""Reading the corpus tables and storing intermediate results where every executor sees them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from renewal_radar.session import work_dir


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a source folder."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """The path of a new folder in the cluster's shared work folder."""
    return f"{work_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as a Parquet table in the shared work folder and read back.

    Later steps start from the written rows, so they neither repeat the work nor
    lose it with an executor.
    """
    folder = new_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
