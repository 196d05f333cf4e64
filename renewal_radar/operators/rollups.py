"""Source rollups: account counts, login rollup and study rollup per school.

Plan shape. Activity tables are large and one kiosk account can hold a big
share of all login rows, so the rollups aggregate activity per ``user_id``
first. That partial aggregation collapses a hot user to one row per map
task before anything is shuffled, and its output is already hash
partitioned on ``user_id``, so the join with the users table only shuffles
the users side. The join result is then one row per user, and the final
``groupBy(school_id)`` counts distinct users with a plain ``count``.
A school holding a large share of users is handled by the map-side partial
aggregate of that last step. No side is forced into a broadcast: the users
table grows with the data, and adaptive execution picks a broadcast only
from measured sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from renewal_radar.functions.expressions import count_where
from renewal_radar.functions.skew import split_hot_join


def eligible_users(users: DataFrame) -> DataFrame:
    """Accounts that belong to a school (``school_id > 0``), with ``tracked``.

    ``tracked`` is true exactly when ``dummy`` is false (a NULL flag is not
    tracked). Only tracked users feed the login and study rollups; every
    eligible user feeds the account counts. ``active`` is not tested.
    """
    return users.where(F.col("school_id") > 0).withColumn(
        "tracked", F.coalesce(~F.col("dummy"), F.lit(False))
    )


def tracked_users(users: DataFrame) -> DataFrame:
    """``(user_id, school_id)`` of the users whose activity counts."""
    return (
        users.where((F.col("school_id") > 0) & F.coalesce(~F.col("dummy"), F.lit(False)))
        .select(F.col("id").alias("user_id"), "school_id")
    )


def user_counts(users: DataFrame) -> DataFrame:
    """Per school and user type: all, active and dummy accounts, and the latest account activity.

    A NULL user type is a group of its own; NULL flags count as not set.
    """
    return (
        users.where(F.col("school_id") > 0)
        .groupBy("school_id", "user_type_id")
        .agg(
            F.count(F.lit(1)).alias("user_count"),
            count_where(F.col("active")).alias("active_count"),
            count_where(F.col("dummy")).alias("dummy_count"),
            F.max("last_active").alias("last_active_max"),
        )
    )


def logins_by_school(logins: DataFrame, users: DataFrame) -> DataFrame:
    """Each login of a tracked user, with that user's ``school_id``; repeats stay.

    Row-level output, so the join cannot be pre-aggregated: the rows of
    an account with a large share are dealt over several tasks.
    """
    return split_hot_join(logins, tracked_users(users), "user_id").select("user_id", "school_id", "last_active")


def sessions_by_school(study_sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Each study session of a tracked user, with that user's ``school_id``; repeats stay."""
    return split_hot_join(study_sessions, tracked_users(users), "user_id").select(
        "user_id", "school_id", "duration", "created_at"
    )


def login_user_rollup(logins: DataFrame) -> DataFrame:
    """Per user: latest and earliest login (NULL instants ignored; a user with only NULLs stays)."""
    return logins.groupBy("user_id").agg(
        F.max("last_active").alias("user_last_active"),
        F.min("last_active").alias("user_first_active"),
    )


def login_rollup_from_users(per_user: DataFrame) -> DataFrame:
    """Per school from per-user rows carrying ``school_id``: distinct users, latest and earliest login."""
    return per_user.groupBy("school_id").agg(
        F.count(F.lit(1)).alias("users_tracked"),
        F.max("user_last_active").alias("school_last_active"),
        F.min("user_first_active").alias("school_first_active"),
    )


def login_rollup(logins: DataFrame, users: DataFrame) -> DataFrame:
    """Per school: distinct tracked users who logged in, latest and earliest login.

    A user whose only logins have a NULL instant still counts; repeated rows
    change nothing.
    """
    per_user = login_user_rollup(logins).join(tracked_users(users), "user_id", "inner")
    return login_rollup_from_users(per_user)


def study_user_rollup(study_sessions: DataFrame) -> DataFrame:
    """Per user: sum and count of non-NULL durations, and the latest session start."""
    return study_sessions.groupBy("user_id").agg(
        F.sum("duration").alias("user_duration"),
        F.count("duration").alias("user_sessions_timed"),
        F.max("created_at").alias("user_last_study"),
    )


def study_rollup_from_users(per_user: DataFrame) -> DataFrame:
    """Per school from per-user rows carrying ``school_id``."""
    timed = F.sum("user_sessions_timed")
    total = F.sum("user_duration")
    return per_user.groupBy("school_id").agg(
        F.count(F.lit(1)).alias("users_with_study"),
        total.alias("total_duration_seconds"),
        F.when(timed > 0, total / timed).alias("avg_duration_seconds"),
        F.max("user_last_study").alias("last_study_date"),
    )


def study_rollup(study_sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Per school: distinct tracked users who studied, total and mean duration, latest session.

    The total sums non-NULL durations (negatives included); the mean divides
    it by the number of non-NULL durations. Both are NULL when every duration
    is NULL. Repeated rows count each time.
    """
    per_user = study_user_rollup(study_sessions).join(tracked_users(users), "user_id", "inner")
    return study_rollup_from_users(per_user)


# Sketch size for approximate distinct counts: 2^14 buckets, about 0.8 %
# relative standard error; small groups are kept exactly in the sketch's
# sparse form, so they cost little memory.
HLL_LG_K = 14


def approx_login_rollup(logins: DataFrame, users: DataFrame) -> DataFrame:
    """Login rollup with a sketch-based (HLL) distinct user count per school.

    The plan is the exact rollup's: activity is reduced per user first (a
    hot account costs one row per task), joined to the users, then
    aggregated per school, with mergeable HLL sketches built map-side in
    place of the exact count. Latest and earliest login stay exact.
    """
    per_user = login_user_rollup(logins).join(tracked_users(users), "user_id", "inner")
    return per_user.groupBy("school_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", HLL_LG_K)).alias("users_tracked_approx"),
        F.max("user_last_active").alias("school_last_active"),
        F.min("user_first_active").alias("school_first_active"),
    )


def approx_study_rollup(study_sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Study rollup with a sketch-based distinct user count; durations stay exact."""
    per_user = study_user_rollup(study_sessions).join(tracked_users(users), "user_id", "inner")
    timed = F.sum("user_sessions_timed")
    total = F.sum("user_duration")
    return per_user.groupBy("school_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", HLL_LG_K)).alias("users_with_study_approx"),
        total.alias("total_duration_seconds"),
        F.when(timed > 0, total / timed).alias("avg_duration_seconds"),
        F.max("user_last_study").alias("last_study_date"),
    )
