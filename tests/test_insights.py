"""The jobs beside the nightly run, on a few hand-made rows with results worked out by hand."""

from __future__ import annotations

from renewal_radar.operators import insights
from renewal_radar.operators.mart import school_mart
from tables import hours, logins, schools, sessions, users

DAY = 24


def _tables(spark):
    school = schools(
        spark,
        [
            {"id": 1, "active_date": hours(-400 * DAY)},  # studied, but the last login is 100 days old
            {"id": 2, "active_date": hours(-400 * DAY)},  # exactly 90 days: still recent
            {"id": 3, "active_date": hours(-400 * DAY), "expired_date": hours(-DAY)},
            {"id": 4, "active_date": hours(-5 * DAY)},
        ],
    )
    user = users(spark, [(10 * s + k, s, 1, True, False, None) for s in (1, 2, 3) for k in (1, 2)] + [(90, 0, 1, True, False, None), (91, 7, 1, True, False, None)])
    login = logins(spark, [(11, hours(-100 * DAY)), (12, hours(-120 * DAY)), (21, hours(-90 * DAY)), (21, hours(-90 * DAY)), (99, None), (31, hours(-DAY))])
    study = sessions(spark, [(11, 3600, hours(-DAY)), (12, 60, hours(-91 * DAY)), (21, 0, hours(1)), (21, None, None)])
    return school, user, login, study


def test_stale_activity_and_retention(spark):
    mart = school_mart(*_tables(spark))
    assert [(r.school_id, r.days_since_last_active) for r in insights.stale_activity(mart).collect()] == [(1, 100)]
    rows = sorted(tuple(r) for r in insights.cohort_retention(mart).collect())
    assert rows == [(2022, 3, 2, 2, 2 / 3, 2 / 3), (2024, 1, 1, 0, 1.0, 0.0)]


def test_usage_trend(spark):
    tables = _tables(spark)
    rows = {r.school_id: tuple(r)[2:] for r in insights.usage_trend(school_mart(*tables), *tables[1:]).collect()}
    assert rows == {1: (0, 2, 3600, 60), 2: (1, 0, 0, 0), 4: (0, 0, 0, 0)}


def test_source_audit(spark):
    rows = {(r.table, r.check): (r.failed_rows, r.total_rows) for r in insights.source_audit(*_tables(spark)).collect()}
    assert rows == {
        ("schools", "repeated_id"): (0, 4),
        ("users", "repeated_id"): (0, 8),
        ("users", "no_school"): (1, 8),
        ("users", "unknown_school"): (1, 8),
        ("logins", "unknown_user"): (1, 6),
        ("logins", "no_date"): (1, 6),
        ("logins", "future_date"): (0, 6),
        ("logins", "repeated_row"): (1, 6),
        ("study_sessions", "unknown_user"): (0, 4),
        ("study_sessions", "no_date"): (1, 4),
        ("study_sessions", "future_date"): (1, 4),
        ("study_sessions", "repeated_row"): (0, 4),
        ("study_sessions", "no_duration"): (2, 4),
    }
