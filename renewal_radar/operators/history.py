"""The portfolio over time: month by month, and one night's alerts against the night before."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from renewal_radar.functions import classifiers as C
from renewal_radar.functions.expressions import count_where, floor_days, sum_or_zero, ts_literal
from renewal_radar.operators import cleaning
from renewal_radar.operators.alerts import RULES
from renewal_radar.operators.mart import school_mart
from renewal_radar.operators.rollups import tracked_users
from renewal_radar.settings import DEFAULT_SETTINGS, ENGAGEMENT_TIERS, STATUS_ACTIVE, STATUS_EXPIRED, Settings

FROM_MONTH = "2021-01"


def known_at(activity: DataFrame, column: str, clock: datetime, as_of: datetime) -> DataFrame:
    """Activity as it was recorded at ``clock``: without the rows dated after it and up to ``as_of``.

    Rows dated after ``as_of`` or not at all are wrong on any day, so they stay.
    """
    later = (F.col(column) > ts_literal(clock)) & (F.col(column) <= ts_literal(as_of))
    return activity.where(~F.coalesce(later, F.lit(False)))


# --- month by month ------------------------------------------------------------------------


def _month_number(instant: Column) -> Column:
    return F.year(instant) * 12 + F.month(instant) - 1


def _first_clock(instant: Column, first: int) -> Column:
    """The number of the first clock that an event counts at; clock 0 is the start of month number ``first``."""
    month = _month_number(instant)
    return F.greatest(F.lit(0), month - first + F.when(instant > F.date_trunc("month", instant), 1).otherwise(0))


def _by_month(activity: DataFrame, column: str, users: DataFrame, first: int, last_clock: datetime, value: Column) -> DataFrame:
    """Per user with a school and month of activity: school_id, clock, the aggregated value, and whether it is the user's first month.

    Activity is summed up per user and month before it meets the users, so a busy account
    is at most a row a month, in its own list.
    """
    dated = activity.where(F.col(column) <= ts_literal(last_clock)).withColumn("clock", _first_clock(F.col(column), first))
    monthly = dated.groupBy("user_id", "clock").agg(value.alias("value"))
    months = monthly.groupBy("user_id").agg(F.collect_list(F.struct("clock", "value")).alias("months"), F.min("clock").alias("first"))
    met = months.join(tracked_users(users), "user_id").select("school_id", "first", F.inline("months"))
    return met.select("school_id", "clock", "value", (F.col("clock") == F.col("first")).alias("is_first"))


def portfolio_history(
    schools: DataFrame,
    users: DataFrame,
    logins: DataFrame,
    study_sessions: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    from_month: str = FROM_MONTH,
) -> DataFrame:
    """Schools by contract status and engagement tier at the start of each month, one row a month.

    Each row equals what a mart built at that instant would have counted: schools whose contract
    had begun, with the activity dated up to then. The state of a school runs on from month to
    month, so all months come from one pass over the sources, not from a mart for each.
    Schools without a contract start and undated activity are left out.
    """
    as_of, (year, month) = settings.as_of_utc, map(int, from_month.split("-"))
    first = year * 12 + month - 1
    months = as_of.year * 12 + as_of.month - first  # the first instant of the clock's own month has passed
    names = ["month", "schools", "aktif", "expired", *(f"tier_{t.lower()}" for t in ENGAGEMENT_TIERS), "users_ever_login"]
    if months <= 0:
        return schools.sparkSession.createDataFrame([], ", ".join(f"{n} {'string' if n == 'month' else 'bigint'}" for n in names))
    last_clock = datetime(as_of.year, as_of.month, 1, tzinfo=timezone.utc)

    seen = _by_month(logins, "last_active", users, first, last_clock, F.max("last_active"))
    studied = _by_month(study_sessions, "created_at", users, first, last_clock, F.sum("duration"))
    none = F.lit(None)
    events = seen.select("school_id", "clock", F.col("is_first").cast("long").alias("new_users"), F.col("value").alias("last_active"), none.cast("long").alias("seconds"))
    events = events.unionByName(
        studied.select("school_id", "clock", F.lit(0).cast("long").alias("new_users"), none.cast("timestamp").alias("last_active"), F.col("value").alias("seconds"))
    )
    events = events.groupBy("school_id", "clock").agg(
        F.sum("new_users").alias("new_users"), F.max("last_active").alias("last_active"), F.sum("seconds").alias("seconds")
    )

    kept = cleaning.surviving_schools(schools, settings).where(F.col("active_date") <= ts_literal(last_clock))
    calendar = kept.select(F.col("id").alias("school_id"), "active_date", "expired_date", F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("clock"))
    so_far = Window.partitionBy("school_id").orderBy("clock")
    state = calendar.join(events, ["school_id", "clock"], "left").select(
        "active_date", "expired_date", "clock",
        F.coalesce(F.sum("new_users").over(so_far), F.lit(0)).alias("users"),
        F.max("last_active").over(so_far).alias("last_active"),
        F.coalesce(F.sum("seconds").over(so_far), F.lit(0)).alias("seconds"),
        F.make_timestamp(
            F.floor((F.col("clock") + first) / 12).cast("int"), ((F.col("clock") + first) % 12 + 1).cast("int"), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC")
        ).alias("instant"),
    ).where("active_date <= instant")
    tier = C.engagement_tier(cleaning.study_hours(F.col("seconds")), F.col("users"), floor_days(F.col("instant"), F.col("last_active")), settings.recent_login_days)
    scored = state.select("clock", "users", tier.alias("tier"), C.contract_status(F.col("expired_date"), F.col("instant")).alias("status"))
    counted = scored.groupBy("clock").agg(
        F.count(F.lit(1)).alias("schools"),
        count_where(F.col("status") == STATUS_ACTIVE).alias("aktif"),
        count_where(F.col("status") == STATUS_EXPIRED).alias("expired"),
        *(count_where(F.col("tier") == t).alias(f"tier_{t.lower()}") for t in ENGAGEMENT_TIERS),
        sum_or_zero(F.col("users")).alias("users_ever_login"),
    )
    every = [(k, f"{(first + k) // 12:04d}-{(first + k) % 12 + 1:02d}") for k in range(months)]
    calendar_months = schools.sparkSession.createDataFrame(every, "clock int, month string")
    filled = calendar_months.join(counted, "clock", "left")
    return filled.select("month", *(F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in names[1:]))


# --- night by night ------------------------------------------------------------------------


def _fired(mart: DataFrame, settings: Settings) -> Column:
    """The alerts of a mart school as an array of (alert_type, severity)."""
    alerts = [F.when(rule.condition(settings), F.struct(F.lit(rule.alert_type).alias("alert_type"), F.lit(rule.severity).alias("severity"))) for rule in RULES]
    return F.array_compact(F.array(*alerts))


def alert_changes(
    schools: DataFrame,
    users: DataFrame,
    logins: DataFrame,
    study_sessions: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    previous_as_of: datetime | None = None,
) -> DataFrame:
    """Every alert of this run or the one before, with ``change``: new, continuing or resolved.

    The earlier alerts are worked out again from the activity known then, by default a day
    before. Both runs clean the same schools, so their marts join one to one.
    """
    before = replace(settings, as_of=previous_as_of or settings.as_of_utc - timedelta(days=1))
    clocks = before.as_of_utc, settings.as_of_utc
    earlier = school_mart(schools, users, known_at(logins, "last_active", *clocks), known_at(study_sessions, "created_at", *clocks), before)
    now = school_mart(schools, users, logins, study_sessions, settings)
    both = now.select("school_id", "school_name", "days_to_expire", _fired(now, settings).alias("now")).join(
        earlier.select("school_id", _fired(earlier, before).alias("before")), "school_id"
    )
    alerts = both.withColumn("alert", F.explode(F.array_union("now", "before")))
    change = (
        F.when(~F.array_contains("before", F.col("alert")), "new").when(F.array_contains("now", F.col("alert")), "continuing").otherwise("resolved")
    )
    return alerts.select("school_id", "alert.alert_type", "alert.severity", change.alias("change"), "school_name", "days_to_expire")
