"""Questions beside the nightly run: hidden risks, retention, use over time and the state of the sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from renewal_radar.functions.expressions import count_where, floor_days, ts_literal
from renewal_radar.operators.rollups import tracked_users
from renewal_radar.settings import DEFAULT_SETTINGS, STATUS_ACTIVE, Settings

#: Logins up to this many days old count as recent, as in the engagement tier.
RECENT_DAYS = 90


def stale_activity(mart: DataFrame) -> DataFrame:
    """Active schools whose last login is over 90 days old while any study time keeps them in the High tier."""
    return mart.where(
        (F.col("contract_status") == STATUS_ACTIVE) & (F.col("days_since_last_active") > RECENT_DAYS) & (F.col("study_hours") > 0)
    ).select(
        "school_id",
        "school_name",
        "school_last_active",
        "days_since_last_active",
        "study_hours",
        "last_study_date",
        "days_since_last_study",
    )


def cohort_retention(mart: DataFrame) -> DataFrame:
    """Per acquisition year: schools, those still under contract, those with recent logins, and both shares."""
    schools = F.count(F.lit(1))
    active = count_where(F.col("contract_status") == STATUS_ACTIVE)
    recent = count_where(F.col("days_since_last_active") <= RECENT_DAYS)
    return (
        mart.where(F.col("acquisition_year").isNotNull())
        .groupBy("acquisition_year")
        .agg(
            schools.alias("schools"),
            active.alias("active_schools"),
            recent.alias("recent_login_schools"),
            (active / schools).alias("active_share"),
            (recent / schools).alias("recent_login_share"),
        )
    )


def usage_trend(
    mart: DataFrame, users: DataFrame, logins: DataFrame, study_sessions: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Per active school: users who logged in and seconds studied in the last 91 days, and in the 91 days before.

    Activity is reduced to one row per user before it meets the users table, so a busy
    account is no burden. Records without a date, of the future or older count in neither period.
    """

    def in_period(date: str, first: int) -> Column:
        return floor_days(ts_literal(settings.as_of_utc), F.col(date)).between(first, first + RECENT_DAYS)

    earlier = RECENT_DAYS + 1
    members = tracked_users(users)
    per_user = logins.groupBy("user_id").agg(
        F.max(in_period("last_active", 0).cast("int")).alias("recent"), F.max(in_period("last_active", earlier).cast("int")).alias("earlier")
    )
    login_use = (
        per_user.join(members, "user_id")
        .groupBy("school_id")
        .agg(F.sum("recent").alias("login_users_recent"), F.sum("earlier").alias("login_users_earlier"))
    )
    per_user = study_sessions.groupBy("user_id").agg(
        F.sum(F.when(in_period("created_at", 0), F.col("duration"))).alias("recent"),
        F.sum(F.when(in_period("created_at", earlier), F.col("duration"))).alias("earlier"),
    )
    study_use = (
        per_user.join(members, "user_id")
        .groupBy("school_id")
        .agg(F.sum("recent").alias("study_seconds_recent"), F.sum("earlier").alias("study_seconds_earlier"))
    )
    figures = ("login_users_recent", "login_users_earlier", "study_seconds_recent", "study_seconds_earlier")
    return (
        mart.where(F.col("contract_status") == STATUS_ACTIVE)
        .select("school_id", "days_to_expire")
        .join(login_use, "school_id", "left")
        .join(study_use, "school_id", "left")
        .select("school_id", "days_to_expire", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in figures))
    )


def _audited(df: DataFrame, table: str, checks: dict[str, Column]) -> DataFrame:
    """One row per check from a single aggregate: ``checks`` gives the failed rows of each."""
    totals = df.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("total"), *(F.coalesce(c, F.lit(0)).alias(k) for k, c in checks.items()))
    rows = F.inline(F.array(*(F.struct(F.lit(k).alias("check"), F.col(k).cast("bigint").alias("failed_rows")) for k in checks)))
    return totals.select(F.lit(table).alias("table"), rows, F.col("total").cast("bigint").alias("total_rows"))


def source_audit(
    schools: DataFrame, users: DataFrame, logins: DataFrame, study_sessions: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rows of each source table that fail each check: repeated ids, references to nothing, wrong dates, repeated records.

    Every table is first grouped into distinct rows or ids with their counts, so that
    repeats and references are settled on the small side of a partial aggregation.
    """
    n, now = F.col("n"), ts_literal(settings.as_of_utc)

    def rows_where(failed: Column) -> Column:
        return F.sum(F.when(failed, n))

    school_ids = schools.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    user_ids = users.groupBy("id", "school_id").agg(F.count(F.lit(1)).alias("n"))
    known_schools = school_ids.select(F.col("id").alias("school_id"), F.lit(True).alias("known"))
    by_school = user_ids.groupBy("school_id").agg(F.sum("n").alias("n")).join(known_schools, "school_id", "left")
    no_school = F.coalesce(F.col("school_id") <= 0, F.lit(True))
    known_users = users.where("id IS NOT NULL").select(F.col("id").alias("user_id")).distinct().withColumn("known", F.lit(True))

    def activity(df: DataFrame, table: str, date: str, more: dict[str, Column]) -> DataFrame:
        distinct = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        per_user = distinct.groupBy("user_id").agg(
            F.sum("n").alias("n"),
            F.sum(n - 1).alias("repeated_row"),
            rows_where(F.col(date).isNull()).alias("no_date"),
            rows_where(F.col(date) > now).alias("future_date"),
            *(rows_where(c).alias(k) for k, c in more.items()),
        )
        checks = {"unknown_user": rows_where(F.col("known").isNull())}
        checks |= {k: F.sum(k) for k in ("no_date", "future_date", "repeated_row", *more)}
        return _audited(per_user.join(known_users, "user_id", "left"), table, checks)

    parts = (
        _audited(school_ids, "schools", {"repeated_id": rows_where(n > 1)}),
        _audited(users.groupBy("id").agg(F.count(F.lit(1)).alias("n")), "users", {"repeated_id": rows_where(n > 1)}),
        _audited(by_school, "users", {"no_school": rows_where(no_school), "unknown_school": rows_where(~no_school & F.col("known").isNull())}),
        activity(logins, "logins", "last_active", {}),
        activity(study_sessions, "study_sessions", "created_at", {"no_duration": F.coalesce(F.col("duration") <= 0, F.lit(True))}),
    )
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
