"""Reading the four raw source tables with their declared schemas."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from renewal_radar import schemas
from renewal_radar.functions.expressions import utc_instant

Input = DataFrame | Callable[[], DataFrame]


class MissingColumnError(ValueError):
    """A source table lacks a declared column."""


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns in order, cast to the declared types.

    Names match in any case; a missing column raises, since a column of NULLs
    in its place would change what the jobs decide. Zoneless timestamps and
    text dates are taken as UTC instants.
    """
    present = {f.name.lower(): f for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise MissingColumnError(f"no column {', '.join(missing)} among {', '.join(df.columns)}")
    cols = []
    for field in schema.fields:
        found = present[field.name.lower()]
        c = F.col(f"`{found.name}`")
        if isinstance(field.dataType, T.TimestampType):
            c = utc_instant(c, found.dataType)
        elif found.dataType != field.dataType:
            c = c.cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def read_parquet_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read one Parquet table and give it its declared schema; the scan prunes unused columns."""
    return conform(spark.read.parquet(path), schema)


class Sources:
    """The four raw inputs of a run.

    Each is given as a DataFrame or as a function that opens it. A function is
    called when its table is first used, so a job opens only what it needs and
    one unreadable table doesn't keep the others from loading.
    """

    def __init__(self, schools: Input, users: Input, logins: Input, study_sessions: Input):
        self._inputs = {"schools": schools, "users": users, "logins": logins, "study_sessions": study_sessions}

    def _table(self, name: str) -> DataFrame:
        if callable(self._inputs[name]):
            self._inputs[name] = self._inputs[name]()
        return self._inputs[name]

    @property
    def schools(self) -> DataFrame:
        return self._table("schools")

    @property
    def users(self) -> DataFrame:
        return self._table("users")

    @property
    def logins(self) -> DataFrame:
        return self._table("logins")

    @property
    def study_sessions(self) -> DataFrame:
        return self._table("study_sessions")

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: self._table(name) for name in self._inputs}


def read_sources(spark: SparkSession, source_dir: str) -> Sources:
    """``schools``, ``users``, ``logins`` and ``study_sessions`` from ``<dir>/<name>.parquet``, each opened when first used."""
    return Sources(
        **{
            name: partial(read_parquet_table, spark, os.path.join(source_dir, f"{name}.parquet"), schema)
            for name, schema in schemas.SOURCES.items()
        }
    )
