"""Cleaning rules for the school master and the three rollups, and the cleaning report.

School rules run in a fixed order, each on the survivors of the last:
soft delete, test account, reversed contract, zero-day contract. They are
folded into one ``reject_reason`` expression, so the clean schools, the
quarantine and the report's drop counts all come from the same single
pass and a row is charged to the first rule it fails.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from renewal_radar.functions.expressions import (
    combine_rows,
    count_where,
    false_if_null,
    floor_days,
    round_half_even,
    ts_literal,
    utc_instant,
)
from renewal_radar.functions.skew import split_hot_join
from renewal_radar.schemas import SCHOOL_COLUMNS
from renewal_radar.settings import DEFAULT_SETTINGS, Settings

SOFT_DELETED = "soft_deleted"
TEST_ACCOUNT = "nama_dummy"
REVERSED_CONTRACT = "kontrak_terbalik"
ZERO_DAY_CONTRACT = "durasi_zero"
SCHOOL_RULES = (TEST_ACCOUNT, REVERSED_CONTRACT, ZERO_DAY_CONTRACT)


def coerce_timestamps(df: DataFrame, columns: list[str] | tuple[str, ...]) -> DataFrame:
    """Make each named column a UTC instant; unreadable text becomes NULL, no row is dropped.

    Instants pass unchanged. Text is read as ISO-8601 date or date-time; an
    offset is honoured, and zoneless text and timestamps are taken as UTC
    whatever the session zone. A time without a date is unreadable.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    out = df
    for name in columns:
        if not isinstance(types[name], T.TimestampType):
            out = out.withColumn(name, utc_instant(F.col(name), types[name]))
    return out


def is_test_account(name: Column, keywords: tuple[str, ...]) -> Column:
    """True when the lower-cased name contains a test keyword (also inside a word).

    NULL names never match. Case is folded by Spark's ``lower`` (Unicode
    default mapping); inner white space is compared as is.
    """
    lowered = F.lower(name)
    hit = reduce(lambda a, b: a | b, [lowered.contains(F.lit(k)) for k in keywords])
    return false_if_null(hit)


def school_reject_reason(settings: Settings = DEFAULT_SETTINGS) -> Column:
    """The first school rule a row fails, or NULL for a clean school."""
    active, expired = F.col("active_date"), F.col("expired_date")
    return (
        F.when(~false_if_null(F.col("is_delete") == F.lit(False)), F.lit(SOFT_DELETED))
        .when(is_test_account(F.col("name"), settings.test_keywords), F.lit(TEST_ACCOUNT))
        .when(false_if_null(expired < active), F.lit(REVERSED_CONTRACT))
        .when(false_if_null(floor_days(expired, active) <= 0), F.lit(ZERO_DAY_CONTRACT))
    )


def with_reject_reason(schools: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    coerced = coerce_timestamps(schools, ("active_date", "expired_date"))
    return coerced.withColumn("reject_reason", school_reject_reason(settings))


def drop_soft_deleted(schools: DataFrame) -> DataFrame:
    """Keep ``is_delete = false``; true and NULL are dropped (a NULL test fails a filter)."""
    return schools.where(F.col("is_delete") == F.lit(False))


def drop_test_accounts(schools: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    return schools.where(~is_test_account(F.col("name"), settings.test_keywords))


def drop_reversed_contracts(schools: DataFrame) -> DataFrame:
    """Drop rows whose contract ends before it starts; a NULL date keeps the row."""
    return schools.where(~false_if_null(F.col("expired_date") < F.col("active_date")))


def drop_zero_day_contracts(schools: DataFrame) -> DataFrame:
    """Drop contracts shorter than 24 hours (0 whole days); a NULL date keeps the row."""
    return schools.where(~false_if_null(floor_days(F.col("expired_date"), F.col("active_date")) <= 0))


def surviving_schools(schools: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Schools that pass every rule, before the national-number flag.

    The plain ``is_delete = false`` test repeats the first rule in a form
    the Parquet reader can use to skip row groups.
    """
    kept = drop_soft_deleted(schools)
    return with_reject_reason(kept, settings).where(F.col("reject_reason").isNull()).select(*SCHOOL_COLUMNS)


def school_quarantine(schools: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Every removed school with ``id``, ``name`` and the first rule it failed."""
    return (
        with_reject_reason(schools, settings)
        .where(F.col("reject_reason").isNotNull())
        .select("id", "name", F.col("reject_reason").alias("reason"))
    )


def npsn_duplicate_flag(clean: DataFrame) -> DataFrame:
    """Add ``npsn_duplicate_flag``: true when another surviving school has exactly the same ``npsn``.

    Schools per number come from a ``groupBy(npsn)`` (map-side partial
    counts, so a number shared by very many schools costs one row per
    task), and the shared numbers are joined back. A number held by a large
    share of the schools (say the empty text) would make that join one huge
    task, so the schools of a hot number are dealt over several
    (``split_hot_join``). NULL numbers never join and get false. No row is
    removed.
    """
    counts = clean.where(F.col("npsn").isNotNull()).groupBy("npsn").agg(F.count(F.lit(1)).alias("_n"))
    shared = counts.where(F.col("_n") > 1).select("npsn", F.lit(True).alias("_shared"))
    joined = split_hot_join(clean, shared, "npsn", "left", counts=counts)
    flag = F.coalesce(F.col("_shared"), F.lit(False)).alias("npsn_duplicate_flag")
    return joined.select(*clean.columns, flag)


def clean_schools(schools: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The school side of the mart: surviving schools plus the duplicate national-number flag."""
    return npsn_duplicate_flag(surviving_schools(schools, settings))


def drop_empty_user_groups(user_counts: DataFrame) -> DataFrame:
    """Drop groups with ``user_count = 0`` (a NULL count stays)."""
    return user_counts.where(~false_if_null(F.col("user_count") == 0))


def clamp_dummy_count(user_counts: DataFrame) -> DataFrame:
    """Cap ``dummy_count`` at ``user_count``."""
    total, dummy = F.col("user_count"), F.col("dummy_count")
    return user_counts.withColumn("dummy_count", F.when(false_if_null(dummy > total), total).otherwise(dummy))


def with_real_users(user_counts: DataFrame) -> DataFrame:
    """``real_users = max(active_count - dummy_count, 0)``; it subtracts all dummies, active or not."""
    diff = F.col("active_count") - F.col("dummy_count")
    return user_counts.withColumn("real_users", F.when(diff < 0, F.lit(0).cast("long")).otherwise(diff))


def clean_user_counts(user_counts: DataFrame) -> DataFrame:
    """Drop empty groups, cap dummies at the group size and derive ``real_users``."""
    return with_real_users(clamp_dummy_count(drop_empty_user_groups(user_counts)))


def drop_future_activity(login_rollup: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Drop a school's whole login rollup when its latest login is after the clock."""
    rollup = coerce_timestamps(login_rollup, ("school_last_active", "school_first_active"))
    return rollup.where(~false_if_null(F.col("school_last_active") > ts_literal(settings.as_of_utc)))


def drop_nonpositive_study(study_rollup: DataFrame) -> DataFrame:
    """Drop study rollups whose total is 0 or negative; a NULL total stays."""
    rollup = coerce_timestamps(study_rollup, ("last_study_date",))
    return rollup.where(~false_if_null(F.col("total_duration_seconds") <= 0))


def study_hours(total_seconds: Column) -> Column:
    """Seconds as hours, rounded to four decimals, halves to even."""
    return round_half_even(total_seconds / F.lit(3600.0), 4)


def clean_study_rollup(study_rollup: DataFrame) -> DataFrame:
    """Drop rollups whose total is not positive (NULL stays) and add ``study_hours``."""
    return drop_nonpositive_study(study_rollup).withColumn("study_hours", study_hours(F.col("total_duration_seconds")))


def _measure_rows(table: str, agg_row: DataFrame, measures: list[str]) -> DataFrame:
    stacked = F.inline(
        F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("long").alias("value")) for m in measures])
    )
    return agg_row.select(F.lit(table).alias("table"), stacked)


def cleaning_report(
    schools: DataFrame,
    user_counts: DataFrame,
    login_rollup: DataFrame,
    study_rollup: DataFrame,
    mart: DataFrame,
    alerts: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Rows in, dropped per rule, fixed and out for each input table, plus mart and alert rows.

    One ``(table, measure, value)`` row per figure. Each table is counted
    with one global aggregate (partial counts per task, merged once).
    Soft deletes are not itemised, so the school figures do not add up.
    """
    reason = F.col("reject_reason")
    school_counts = with_reject_reason(schools, settings).agg(
        F.count(F.lit(1)).alias("original"),
        *[count_where(reason == F.lit(r)).alias(r) for r in SCHOOL_RULES],
        count_where(reason.isNull()).alias("clean"),
    )
    zero = false_if_null(F.col("user_count") == 0)
    user_figures = user_counts.agg(
        F.count(F.lit(1)).alias("original"),
        count_where(zero).alias("user_count_zero"),
        count_where(~zero & false_if_null(F.col("dummy_count") > F.col("user_count"))).alias("dummy_clamped"),
        count_where(~zero).alias("clean"),
    )
    future = false_if_null(F.col("school_last_active") > ts_literal(settings.as_of_utc))
    login_figures = login_rollup.agg(
        F.count(F.lit(1)).alias("original"),
        count_where(future).alias("future_date"),
        count_where(~future).alias("clean"),
    )
    nonpositive = false_if_null(F.col("total_duration_seconds") <= 0)
    study_figures = study_rollup.agg(
        F.count(F.lit(1)).alias("original"),
        count_where(nonpositive).alias("duration_zero"),
        count_where(~nonpositive).alias("clean"),
    )
    outputs = combine_rows(
        mart.agg(F.count(F.lit(1)).alias("mart_rows")), alerts.agg(F.count(F.lit(1)).alias("alerts_rows"))
    )
    parts = [
        _measure_rows("school_master", school_counts, ["original", *SCHOOL_RULES, "clean"]),
        _measure_rows("user_counts", user_figures, ["original", "user_count_zero", "dummy_clamped", "clean"]),
        _measure_rows("login_rollup", login_figures, ["original", "future_date", "clean"]),
        _measure_rows("study_rollup", study_figures, ["original", "duration_zero", "clean"]),
        _measure_rows("report", outputs, ["mart_rows", "alerts_rows"]),
    ]
    return reduce(DataFrame.unionByName, parts)


def report_document(report_rows: DataFrame, run_time: str) -> DataFrame:
    """The cleaning report as one nested row, for the JSON copy."""

    def value(table: str, measure: str) -> Column:
        return F.max(F.when((F.col("table") == table) & (F.col("measure") == measure), F.col("value")))

    return report_rows.agg(
        F.lit(run_time).alias("run_time"),
        F.struct(
            F.struct(
                value("school_master", "original").alias("original"),
                F.struct(*[value("school_master", r).alias(r) for r in SCHOOL_RULES]).alias("dropped"),
                value("school_master", "clean").alias("clean"),
            ).alias("school_master"),
            F.struct(
                value("user_counts", "original").alias("original"),
                F.struct(value("user_counts", "user_count_zero").alias("user_count_zero")).alias("dropped"),
                F.struct(value("user_counts", "dummy_clamped").alias("dummy_clamped")).alias("fixed"),
                value("user_counts", "clean").alias("clean"),
            ).alias("user_counts"),
            F.struct(
                value("login_rollup", "original").alias("original"),
                F.struct(value("login_rollup", "future_date").alias("future_date")).alias("dropped"),
                value("login_rollup", "clean").alias("clean"),
            ).alias("login_rollup"),
            F.struct(
                value("study_rollup", "original").alias("original"),
                F.struct(value("study_rollup", "duration_zero").alias("duration_zero")).alias("dropped"),
                value("study_rollup", "clean").alias("clean"),
            ).alias("study_rollup"),
        ).alias("cleaning"),
        value("report", "mart_rows").alias("mart_rows"),
        value("report", "alerts_rows").alias("alerts_rows"),
    )
