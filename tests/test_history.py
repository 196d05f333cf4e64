"""The monthly history and the changes between nights: worked out by hand, and against whole marts."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from renewal_radar.functions.expressions import ts_literal
from renewal_radar.operators import alerts, history
from renewal_radar.operators.mart import school_mart
from renewal_radar.settings import DEFAULT_SETTINGS
from renewal_radar.sources.tables import read_sources
from tables import hours, logins, schools, sessions, users


def _utc(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


def test_history_by_hand(spark):
    school = schools(
        spark,
        [
            {"id": 1, "active_date": _utc(2023, 10, 5), "expired_date": _utc(2023, 12, 31)},
            {"id": 2, "active_date": _utc(2023, 11, 1), "expired_date": _utc(2025, 1, 1)},  # begins at a clock
            {"id": 3, "active_date": None},
            {"id": 4, "active_date": _utc(2023, 10, 5), "is_delete": True},
        ],
    )
    user = users(spark, [(1, 1, 1, True, False, None), (2, 1, 1, True, False, None), (3, 2, 1, True, False, None), (4, 2, 1, True, True, None)])
    login = logins(
        spark,
        [
            (1, _utc(2023, 9, 1)),  # before the contract, but known when it begins
            (1, _utc(2023, 11, 1)),
            (2, _utc(2023, 11, 1, 0, 0, 1)),  # just after a clock, so it counts from December
            (2, None),
            (4, _utc(2023, 10, 1)),  # a dummy account
            (3, _utc(2024, 1, 20)),  # after the last clock
        ],
    )
    study = sessions(spark, [(3, 100, _utc(2023, 11, 5)), (3, -100, _utc(2023, 12, 5)), (3, 50, None)])
    rows = [tuple(r) for r in history.portfolio_history(school, user, login, study, from_month="2023-10").orderBy("month").collect()]
    assert rows == [
        ("2023-10", 0, 0, 0, 0, 0, 0, 0, 0),
        ("2023-11", 2, 2, 0, 0, 1, 0, 1, 1),
        ("2023-12", 2, 2, 0, 1, 1, 0, 0, 2),
        ("2024-01", 2, 1, 1, 0, 1, 0, 1, 2),
    ]
    assert history.portfolio_history(school, user, login, study, from_month="2024-02").count() == 0


@pytest.mark.parametrize("clock", [_utc(2021, 1, 1), _utc(2022, 7, 1), _utc(2024, 1, 1)])
def test_each_month_equals_a_mart_of_that_day(spark, sf001, clock):
    s = read_sources(spark, sf001)
    then = ts_literal(clock)
    mart = school_mart(
        s.schools.where(F.col("active_date") <= then), s.users, s.logins.where(F.col("last_active") <= then),
        s.study_sessions.where(F.col("created_at") <= then), replace(DEFAULT_SETTINGS, as_of=clock),
    )
    tiers = [F.expr(f"count_if(engagement_tier = '{t}')") for t in ("High", "Medium", "Low", "Ghost")]
    expected = mart.agg(F.count("*"), F.expr("count_if(contract_status = 'aktif')"), F.expr("count_if(contract_status = 'expired')"), *tiers, F.sum("users_ever_login"))
    found = history.portfolio_history(s.schools, s.users, s.logins, s.study_sessions).where(F.col("month") == f"{clock:%Y-%m}")
    assert tuple(found.drop("month").first()) == tuple(expected.first())


def test_alert_changes_by_hand(spark):
    day = 24
    school = schools(
        spark,
        [
            {"id": 1, "expired_date": hours(31 * day - 1)},  # 31 days left the day before, now 30
            {"id": 2, "expired_date": hours(200 * day)},  # its first login came last night
            {"id": 3, "expired_date": hours(-1), "has_package": True},  # ran out last night
            {"id": 4, "expired_date": hours(-5 * day), "has_package": True},
        ],
    )
    user = users(spark, [(k, k, 1, True, False, None) for k in (1, 2, 3)])
    login = logins(spark, [(1, hours(-2 * day)), (3, hours(-2 * day)), (2, hours(-3))])
    tables = school, user, login, sessions(spark, [])
    rows = sorted(tuple(r)[:4] for r in history.alert_changes(*tables).collect())
    assert rows == [
        (1, "RENEWAL_URGENT", "HIGH", "new"),
        (1, "RENEWAL_WARNING", "MEDIUM", "resolved"),
        (2, "GHOST_SCHOOL", "MEDIUM", "resolved"),
        (3, "CHURN_CRITICAL", "CRITICAL", "new"),
        (3, "RENEWAL_URGENT", "HIGH", "resolved"),
        (4, "CHURN_CRITICAL", "CRITICAL", "continuing"),
    ]
    same = history.alert_changes(*tables, previous_as_of=DEFAULT_SETTINGS.as_of)
    assert {r.change for r in same.collect()} == {"continuing"}


def test_new_and_continuing_rows_are_the_alerts(spark, sf001):
    s = read_sources(spark, sf001)
    tables = s.schools, s.users, s.logins, s.study_sessions
    week = history.alert_changes(*tables, previous_as_of=DEFAULT_SETTINGS.as_of - timedelta(days=7))
    now = week.where("change != 'resolved'").select("school_id", "alert_type")
    expected = alerts.alerts(school_mart(*tables)).select("school_id", "alert_type")
    assert now.exceptAll(expected).count() == 0 and expected.exceptAll(now).count() == 0
