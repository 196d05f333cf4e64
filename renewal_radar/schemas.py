"""Declared schemas of the sources and of every stored table. Nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

SCHOOLS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("degree_id", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("phone_number", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("has_package", T.BooleanType()),
        T.StructField("school_code", T.StringType()),
        T.StructField("school_type", T.StringType()),
        T.StructField("active_date", T.TimestampType()),
        T.StructField("expired_date", T.TimestampType()),
        T.StructField("active_curriculumn", T.StringType()),
        T.StructField("npsn", T.StringType()),
        T.StructField("onboard", T.BooleanType()),
        T.StructField("is_ambasador", T.BooleanType()),
        T.StructField("is_delete", T.BooleanType()),
    ]
)
SCHOOL_COLUMNS = tuple(f.name for f in SCHOOLS.fields)

USERS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("school_id", T.LongType()),
        T.StructField("user_type_id", T.IntegerType()),
        T.StructField("active", T.BooleanType()),
        T.StructField("dummy", T.BooleanType()),
        T.StructField("last_active", T.TimestampType()),
    ]
)

LOGINS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("last_active", T.TimestampType()),
    ]
)

STUDY_SESSIONS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("duration", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

SOURCES = {
    "schools": SCHOOLS,
    "users": USERS,
    "logins": LOGINS,
    "study_sessions": STUDY_SESSIONS,
}

USER_COUNTS = T.StructType(
    [
        T.StructField("school_id", T.LongType()),
        T.StructField("user_type_id", T.IntegerType()),
        T.StructField("user_count", T.LongType()),
        T.StructField("active_count", T.LongType()),
        T.StructField("dummy_count", T.LongType()),
        T.StructField("last_active_max", T.TimestampType()),
    ]
)

LOGIN_ROLLUP = T.StructType(
    [
        T.StructField("school_id", T.LongType()),
        T.StructField("users_tracked", T.LongType()),
        T.StructField("school_last_active", T.TimestampType()),
        T.StructField("school_first_active", T.TimestampType()),
    ]
)

STUDY_ROLLUP = T.StructType(
    [
        T.StructField("school_id", T.LongType()),
        T.StructField("users_with_study", T.LongType()),
        T.StructField("total_duration_seconds", T.LongType()),
        T.StructField("avg_duration_seconds", T.DoubleType()),
        T.StructField("last_study_date", T.TimestampType()),
    ]
)

LAKE_TABLES = {
    "school_master": SCHOOLS,
    "user_counts": USER_COUNTS,
    "login_rollup": LOGIN_ROLLUP,
    "study_rollup": STUDY_ROLLUP,
}

RUN_HISTORY = T.StructType(
    [
        T.StructField("run_time", T.StringType()),
        T.StructField("table", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

MART = T.StructType(
    [
        T.StructField("school_id" if f.name == "id" else "school_name" if f.name == "name" else f.name, f.dataType)
        for f in SCHOOLS.fields
    ]
    + [
        T.StructField("npsn_duplicate_flag", T.BooleanType()),
        T.StructField("total_users", T.LongType()),
        T.StructField("total_real_users", T.LongType()),
        T.StructField("total_dummy", T.LongType()),
        T.StructField("dummy_pct", T.DoubleType()),
        T.StructField("real_siswa", T.LongType()),
        T.StructField("total_siswa", T.LongType()),
        T.StructField("real_guru", T.LongType()),
        T.StructField("total_guru", T.LongType()),
        T.StructField("school_last_active", T.TimestampType()),
        T.StructField("school_first_active", T.TimestampType()),
        T.StructField("users_tracked", T.LongType()),
        T.StructField("users_with_study", T.LongType()),
        T.StructField("study_hours", T.DoubleType()),
        T.StructField("total_duration_seconds", T.LongType()),
        T.StructField("last_study_date", T.TimestampType()),
        T.StructField("contract_status", T.StringType()),
        T.StructField("days_to_expire", T.LongType()),
        T.StructField("days_since_last_active", T.LongType()),
        T.StructField("days_since_last_study", T.LongType()),
        T.StructField("customer_age_days", T.LongType()),
        T.StructField("acquisition_year", T.IntegerType()),
        T.StructField("acquisition_month", T.StringType()),
        T.StructField("degree", T.StringType()),
        T.StructField("users_ever_login", T.LongType()),
        T.StructField("engagement_tier", T.StringType()),
        T.StructField("is_ghost_school", T.BooleanType()),
        T.StructField("churn_risk", T.StringType()),
        T.StructField("school_size", T.StringType()),
        T.StructField("renewal_risk_flag", T.BooleanType()),
        T.StructField("mart_updated_at", T.StringType()),
    ]
)
MART_COLUMNS = tuple(f.name for f in MART.fields)
MART_JOIN_COLUMNS = MART_COLUMNS[:32]

ALERTS = T.StructType(
    [
        T.StructField("school_id", T.LongType()),
        T.StructField("school_name", T.StringType()),
        T.StructField("degree", T.StringType()),
        T.StructField("school_type", T.StringType()),
        T.StructField("days_to_expire", T.LongType()),
        T.StructField("engagement_tier", T.StringType()),
        T.StructField("total_real_users", T.LongType()),
        T.StructField("alert_type", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("alert_message", T.StringType()),
        T.StructField("generated_at", T.StringType()),
        T.StructField("rule_rank", T.IntegerType()),
        T.StructField("active_date", T.TimestampType()),
    ]
)
ALERT_COLUMNS = tuple(f.name for f in ALERTS.fields)
# The published copies (CSV, JSON) leave out the two sort columns.
PUBLISHED_ALERT_COLUMNS = ALERT_COLUMNS[:11]
PUBLISHED_ALERTS = T.StructType(ALERTS.fields[:11])



def _counts(names):
    return T.StructType([T.StructField(n, T.LongType()) for n in names])


DIGEST = T.StructType(
    [
        T.StructField("generated_at", T.StringType()),
        T.StructField(
            "summary",
            _counts(["total_schools", "aktif", "expired", "ghost_schools", "total_real_users", "users_ever_login"]),
        ),
        T.StructField("alerts_count", _counts(["CRITICAL", "HIGH", "MEDIUM"])),
        T.StructField("renewal_pipeline", _counts(["expire_30_days", "expire_60_days", "expire_90_days"])),
        T.StructField("engagement", _counts(["High", "Medium", "Low", "Ghost"])),
        T.StructField("churn_risk", _counts(["Critical", "High", "Medium", "Low"])),
        T.StructField("top_alerts", T.ArrayType(PUBLISHED_ALERTS)),
    ]
)
