"""Users reached per school and month, from stored summaries that new logins only add to.

A summary is a sketch of the distinct users of a school in a month. Each batch of logins adds
its own summaries, so earlier logins are never read again. Sketches of the same school and
month are merged on reading, and so are those of twelve months: a user counts once, however
many batches or months hold them.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from renewal_radar.functions.expressions import ts_literal
from renewal_radar.operators import cleaning
from renewal_radar.operators.rollups import HLL_LG_K, tracked_users
from renewal_radar.settings import DEFAULT_SETTINGS, Settings
from renewal_radar.sources.store import VersionedStore

#: Months that the long figure covers, the current one included.
LONG_MONTHS = 12
SUMMARY = "school_id bigint, month int, users binary"


def month_number(instant: Column) -> Column:
    """Months since the year 0, so that months can be added and subtracted."""
    return (F.year(instant) * 12 + F.month(instant) - 1).cast("int")


def monthly_summaries(logins: DataFrame, users: DataFrame, as_of: datetime) -> DataFrame:
    """A sketch of the users with a login for each school and month: school_id, month, users.

    Logins without a date or after ``as_of`` are left out. A user's logins are brought down to
    one row a month before they meet the users table.
    """
    dated = logins.where(F.col("last_active") <= ts_literal(as_of)).select("user_id", month_number(F.col("last_active")).alias("month"))
    reached = dated.distinct().join(tracked_users(users), "user_id")
    return reached.groupBy("school_id", "month").agg(F.hll_sketch_agg("user_id", HLL_LG_K).alias("users"))


def add_batch(spark: SparkSession, root: str, batch: str, logins: DataFrame, users: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> None:
    """Store the summaries of one batch of logins under ``root``. A batch that runs again replaces itself."""
    VersionedStore(spark, root).write(batch, monthly_summaries(logins, users, settings.as_of_utc), count=False)


def stored_summaries(spark: SparkSession, root: str) -> DataFrame:
    """The summaries of all batches, in one scan."""
    store = VersionedStore(spark, root)
    paths = [path for name in store.names() if (path := store.latest(name))]
    return spark.read.schema(SUMMARY).parquet(*paths) if paths else spark.createDataFrame([], SUMMARY)


def monthly_reach(summaries: DataFrame, schools: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Users of every clean school in each month and in the twelve months up to it: school_id, month, users_month, users_12_months.

    A school has a row for each month from its first login to the clock, months without logins included.
    """
    last = settings.as_of_utc.year * 12 + settings.as_of_utc.month - 1
    kept = cleaning.surviving_schools(schools, settings).select(F.col("id").alias("school_id"))
    known = summaries.where(F.col("month") <= last).join(kept, "school_id")
    # Each month's users count for that month and the eleven after it.
    months = F.sequence("month", F.least(F.lit(last), F.col("month") + LONG_MONTHS - 1))
    counted = known.select("school_id", "users", F.col("month").alias("of"), F.explode(months).alias("month"))
    reach = counted.groupBy("school_id", "month").agg(
        F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("of") == F.col("month"), F.col("users")))).alias("users_month"),
        F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users_12_months"),
    )
    every = known.groupBy("school_id").agg(F.min("month").alias("first")).select("school_id", F.explode(F.sequence("first", F.lit(last))).alias("month"))
    name = F.format_string("%04d-%02d", F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1)
    filled = every.join(reach, ["school_id", "month"], "left")
    return filled.select("school_id", name.alias("month"), *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("users_month", "users_12_months")))
