"""The school mart: one scored row per clean school, 47 columns.

The plan keeps facts aggregated to school grain before any join, so the
three left joins are one-to-one on ``school_id`` and cannot fan out. All
three rollups come out of an aggregation hash partitioned on ``school_id``;
only the school side needs an exchange for the joins. The scoring columns
are one projection of ``when`` chains in a single code-generated stage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from renewal_radar.functions import classifiers as C
from renewal_radar.functions.expressions import floor_days, round_half_even, ts_literal
from renewal_radar.operators import cleaning, rollups
from renewal_radar.schemas import MART_COLUMNS, MART_JOIN_COLUMNS
from renewal_radar.settings import DEFAULT_SETTINGS, STATUS_ACTIVE, STUDENT_TYPES, TEACHER_TYPES, Settings

USER_SUMMARY_MEASURES = (
    "total_users",
    "total_real_users",
    "total_dummy",
    "dummy_pct",
    "real_siswa",
    "total_siswa",
    "real_guru",
    "total_guru",
)


def user_summary(clean_counts: DataFrame) -> DataFrame:
    """Per school: total, real and dummy accounts, dummy share, students and teachers.

    ``dummy_pct`` is ``100 * dummy / total`` to one decimal, halves to even
    (0 when there are no users). Students are type 1, teachers types 4 and
    5; an absent role gives 0 and other types count only in the totals.
    """

    def role_sum(column: str, types: tuple[int, ...]) -> Column:
        return F.sum(F.when(F.col("user_type_id").isin(*types), F.col(column)).otherwise(F.lit(0)))

    summary = clean_counts.groupBy("school_id").agg(
        F.sum("user_count").alias("total_users"),
        F.sum("real_users").alias("total_real_users"),
        F.sum("dummy_count").alias("total_dummy"),
        role_sum("real_users", STUDENT_TYPES).alias("real_siswa"),
        role_sum("user_count", STUDENT_TYPES).alias("total_siswa"),
        role_sum("real_users", TEACHER_TYPES).alias("real_guru"),
        role_sum("user_count", TEACHER_TYPES).alias("total_guru"),
    )
    pct = F.when(
        F.col("total_users") > 0,
        round_half_even(F.lit(100.0) * F.col("total_dummy") / F.col("total_users"), 1),
    ).otherwise(F.lit(0.0))
    return summary.select("school_id", *[pct.alias(c) if c == "dummy_pct" else F.col(c).cast("long") for c in USER_SUMMARY_MEASURES])


def mart_join(clean_schools: DataFrame, summary: DataFrame, logins_clean: DataFrame, study_clean: DataFrame) -> DataFrame:
    """Clean schools left-joined with the user summary and the cleaned rollups.

    One row per clean school; rollup rows of ids that are no clean school
    are ignored. ``avg_duration_seconds`` is not carried.
    """
    schools = clean_schools.withColumnRenamed("id", "school_id").withColumnRenamed("name", "school_name")
    login_cols = logins_clean.select("school_id", "school_last_active", "school_first_active", "users_tracked")
    study_cols = study_clean.select("school_id", "users_with_study", "study_hours", "total_duration_seconds", "last_study_date")
    joined = (
        schools.join(summary.select("school_id", *USER_SUMMARY_MEASURES), "school_id", "left")
        .join(login_cols, "school_id", "left")
        .join(study_cols, "school_id", "left")
    )
    return joined.select(*MART_JOIN_COLUMNS)


def score(joined: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Add the 15 scoring columns to the mart join, in mart order."""
    as_of = ts_literal(settings.as_of_utc)
    status = C.contract_status(F.col("expired_date"), as_of)
    days_to_expire = floor_days(F.col("expired_date"), as_of)
    since_active = floor_days(as_of, F.col("school_last_active"))
    study_hours = F.coalesce(F.col("study_hours"), F.lit(0.0))
    ever_login = F.coalesce(F.col("users_tracked"), F.lit(0)).cast("long")
    step1 = joined.select(
        *[c for c in MART_JOIN_COLUMNS if c != "study_hours"],
        study_hours.alias("study_hours"),
        status.alias("contract_status"),
        days_to_expire.alias("days_to_expire"),
        since_active.alias("days_since_last_active"),
        floor_days(as_of, F.col("last_study_date")).alias("days_since_last_study"),
        floor_days(as_of, F.col("active_date")).alias("customer_age_days"),
        F.year(F.col("active_date")).cast("int").alias("acquisition_year"),
        F.date_format(F.col("active_date"), "yyyy-MM").alias("acquisition_month"),
        C.degree_label(F.col("degree_id")).alias("degree"),
        ever_login.alias("users_ever_login"),
    )
    tier = C.engagement_tier(
        F.col("study_hours"), F.col("users_ever_login"), F.col("days_since_last_active"), settings.recent_login_days
    )
    active = F.col("contract_status") == F.lit(STATUS_ACTIVE)
    step2 = step1.withColumn("engagement_tier", tier).withColumn(
        "is_ghost_school", active & (F.col("users_ever_login") == 0) & (F.col("study_hours") == 0)
    )
    risk = C.churn_risk(
        F.col("contract_status"),
        F.col("days_to_expire"),
        F.col("has_package"),
        F.col("engagement_tier"),
        settings.urgent_days,
        settings.warning_days,
    )
    renewal_risk = active & F.coalesce(F.col("days_to_expire") <= settings.warning_days, F.lit(False))
    step3 = (
        step2.withColumn("churn_risk", risk)
        .withColumn("school_size", C.school_size(F.col("users_ever_login")))
        .withColumn("renewal_risk_flag", renewal_risk)
        .withColumn("mart_updated_at", F.lit(settings.run_stamp))
    )
    return step3.select(*MART_COLUMNS)


@dataclass(frozen=True)
class MartInputs:
    """The four lake tables the transform starts from."""

    school_master: DataFrame
    user_counts: DataFrame
    login_rollup: DataFrame
    study_rollup: DataFrame


def lake_inputs(schools: DataFrame, users: DataFrame, logins: DataFrame, study_sessions: DataFrame) -> MartInputs:
    """Build the four lake tables from the raw sources."""
    return MartInputs(
        school_master=schools,
        user_counts=rollups.user_counts(users),
        login_rollup=rollups.login_rollup(logins, users),
        study_rollup=rollups.study_rollup(study_sessions, users),
    )


def mart_from_lake(inputs: MartInputs, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Clean the four lake tables, join them and score every clean school."""
    joined = joined_from_lake(inputs, settings)
    return score(joined, settings)


def joined_from_lake(inputs: MartInputs, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    return mart_join(
        cleaning.clean_schools(inputs.school_master, settings),
        user_summary(cleaning.clean_user_counts(inputs.user_counts)),
        cleaning.drop_future_activity(inputs.login_rollup, settings),
        cleaning.clean_study_rollup(inputs.study_rollup),
    )


def school_mart(
    schools: DataFrame,
    users: DataFrame,
    logins: DataFrame,
    study_sessions: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """The full mart from the raw sources: rollups, cleaning, join and scoring."""
    return mart_from_lake(lake_inputs(schools, users, logins, study_sessions), settings)
