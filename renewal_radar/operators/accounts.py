"""Activity stored by account, and how many accounts of each school are really used.

The raw activity tables are in the order in which rows came in, so each job that needs an
account's activity has to shuffle them. ``store_by_account`` writes accounts, logins and study
sessions as tables bucketed by account: the same account is in the same bucket of each, and
joins or groupings by account need no shuffle.

Logins and study sessions are stored as one row for each account and day. That keeps a bucket
small even if one account has a large share of all activity.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from renewal_radar.functions.expressions import count_where, ts_literal
from renewal_radar.operators import cleaning
from renewal_radar.settings import DEFAULT_SETTINGS, STUDENT_TYPES, TEACHER_TYPES, Settings


def login_days(logins: DataFrame) -> DataFrame:
    """Logins of each account and day, with the first and last instant; logins without a date have a row of their own."""
    return logins.groupBy("user_id", F.to_date("last_active").alias("day")).agg(
        F.count(F.lit(1)).alias("logins"), F.min("last_active").alias("first"), F.max("last_active").alias("last")
    )


def study_days(study_sessions: DataFrame) -> DataFrame:
    """Study sessions of each account and day with a duration above zero; sessions without a date have a row of their own."""
    return study_sessions.where("duration > 0").groupBy("user_id", F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("duration").alias("seconds"), F.min("created_at").alias("first"), F.max("created_at").alias("last")
    )


@dataclass(frozen=True)
class ByAccount:
    """Names of the tables that ``store_by_account`` wrote; all have the column ``user_id``."""

    accounts: str
    login_days: str
    study_days: str


def store_by_account(
    spark: SparkSession, root: str, label: str, users: DataFrame, logins: DataFrame, study_sessions: DataFrame, buckets: int | None = None
) -> ByAccount:
    """Write the three tables under ``root`` and list them in the session's catalogue as ``<label>_<table>``.

    ``buckets`` is the number of files of each table, by default the session's number of shuffle
    partitions. With a metastore, later sessions find the tables by name.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tables = {"accounts": users.withColumnRenamed("id", "user_id"), "login_days": login_days(logins), "study_days": study_days(study_sessions)}
    for name, table in tables.items():
        # Dealt as the buckets are, each task writes the one file of its bucket.
        writer = table.repartition(buckets, "user_id").write.bucketBy(buckets, "user_id").sortBy("user_id")
        writer.option("path", f"{root}/{name}").mode("error").saveAsTable(f"{label}_{name}")
    return ByAccount(**{name: f"{label}_{name}" for name in tables})


def account_role(user_type: Column) -> Column:
    """Students, teachers, and everyone else (accounts without a type included)."""
    return F.when(user_type.isin(*STUDENT_TYPES), "siswa").when(user_type.isin(*TEACHER_TYPES), "guru").otherwise("lainnya")


def account_usage(spark: SparkSession, stored: ByAccount, schools: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Real accounts of every clean school by role: all, logged in, studied, recently used and never used.

    An account that isn't marked as a real one is left out. Recent means within the last
    ``recent_login_days`` whole days before the clock; undated or later activity is use, but not recent.
    """
    # An age of up to n whole days ends just before n + 1 days. No day holds both ends of that time.
    since = ts_literal(settings.as_of_utc) - F.make_dt_interval(days=F.lit(settings.recent_login_days + 1))
    recent = F.max((F.col("last") > since) & (F.col("first") <= ts_literal(settings.as_of_utc)))

    def used(table: str, name: str) -> DataFrame:
        return spark.table(table).groupBy("user_id").agg(F.lit(True).alias(name), recent.alias(f"{name}_recently"))

    accounts = spark.table(stored.accounts).where("not dummy").select("user_id", "school_id", account_role(F.col("user_type_id")).alias("role"))
    marked = accounts.join(used(stored.login_days, "in"), "user_id", "left").join(used(stored.study_days, "study"), "user_id", "left")
    logged_in, studied = F.col("in").isNotNull(), F.col("study").isNotNull()
    counts = marked.groupBy("school_id", "role").agg(
        F.count(F.lit(1)).alias("accounts"),
        count_where(logged_in).alias("logged_in"),
        count_where(studied).alias("studied"),
        count_where(F.coalesce("in_recently", F.lit(False)) | F.coalesce("study_recently", F.lit(False))).alias("recently_used"),
        count_where(~logged_in & ~studied).alias("never_used"),
    )
    kept = cleaning.surviving_schools(schools, settings).select(F.col("id").alias("school_id"))
    return counts.join(kept, "school_id", "left_semi")
