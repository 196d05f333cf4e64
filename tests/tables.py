"""Small hand-made tables for rule tests. Every value here is made up for the tests."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from renewal_radar import schemas

AS_OF = datetime(2024, 1, 31, 12, 0, 0, tzinfo=timezone.utc)


def hours(n: float | None):
    """The instant ``n`` hours after the clock (NULL for None)."""
    return None if n is None else AS_OF + timedelta(hours=n)


SCHOOL_DEFAULTS = {
    "degree_id": 1,
    "name": "SD Negeri Contoh",
    "address": "Jl. Contoh 1",
    "phone_number": "021-555-0101",
    "email": "tu@example.org",
    "has_package": True,
    "school_code": "KP-000001",
    "school_type": "B2B",
    "active_date": hours(-24 * 400),
    "expired_date": hours(24 * 200),
    "active_curriculumn": "K13",
    "npsn": None,
    "onboard": True,
    "is_ambasador": False,
    "is_delete": False,
}


def schools(spark: SparkSession, rows: list[dict]) -> DataFrame:
    full = [{**SCHOOL_DEFAULTS, **r} for r in rows]
    return spark.createDataFrame([tuple(r[c] for c in schemas.SCHOOL_COLUMNS) for r in full], schemas.SCHOOLS)


def users(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (id, school_id, user_type_id, active, dummy, last_active)."""
    return spark.createDataFrame(rows, schemas.USERS)


def logins(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (user_id, last_active)."""
    return spark.createDataFrame(rows, schemas.LOGINS)


def sessions(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (user_id, duration, created_at)."""
    return spark.createDataFrame(rows, schemas.STUDY_SESSIONS)


def write_sources(spark: SparkSession, folder: str, school_df, user_df, login_df, session_df) -> str:
    for name, df in (("schools", school_df), ("users", user_df), ("logins", login_df), ("study_sessions", session_df)):
        df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
