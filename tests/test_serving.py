"""Dashboard panels, alert screen and message texts on hand-made marts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from renewal_radar import schemas
from renewal_radar.operators import alerts as A
from renewal_radar.operators import digest, mart, notifications, serving
from renewal_radar.settings import DEFAULT_SETTINGS
from tables import hours


def _mart(spark, rows):
    """Score hand-made mart-join rows: (id, name, degree_id, type, expires h, package, logins, seen h, study s)."""
    out = []
    for i, name, degree_id, stype, expires, package, login_users, seen, study in rows:
        row = {c: None for c in schemas.MART_JOIN_COLUMNS}
        row.update(
            school_id=i,
            school_name=name,
            degree_id=degree_id,
            school_type=stype,
            has_package=package,
            active_date=hours(-24 * (1000 - i)),
            expired_date=hours(expires),
            users_tracked=login_users,
            total_real_users=login_users,
            school_last_active=None if seen is None else hours(-seen),
            total_duration_seconds=study,
            study_hours=None if study is None else round(study / 3600, 4),
        )
        out.append(tuple(row[c] for c in schemas.MART_JOIN_COLUMNS))
    df = spark.createDataFrame(out, StructType(schemas.MART.fields[:32]))
    return mart.score(df)


# Made-up schools: (id, name, degree_id, type, expires h, package, logins, seen h, study s)
ROWS = [
    (1, "SD Negeri 12 Kota", 1, "B2B", 100, True, 5, 1, 7200),
    (2, "SMP Negeri 1", 2, "B2G", -100, True, 3, 1, None),
    (3, "Sd Negeri 10 Desa", 1, "b2b", 100, True, None, None, None),
    (4, None, 3, "B2G", 24 * 20, False, None, None, None),
    (5, "SMA (Unggulan) [Plus]", 3, "B2C", 24 * 60, True, 12, 5, 60),
    (6, "Madrasah Contoh", 9, None, -5, None, 1, 500, None),
]


@pytest.fixture()
def demo_mart(spark):
    return _mart(spark, ROWS)


def test_facet_filter_defaults_and_exact_values(demo_mart):
    assert sorted(r.school_id for r in serving.facet_filter(demo_mart).collect()) == [1, 2, 4]
    narrow = serving.Selection(statuses=("aktif",), degrees=("SD",), types=("B2B", "b2b"))
    assert sorted(r.school_id for r in serving.facet_filter(demo_mart, narrow).collect()) == [1, 3]


def test_empty_selection_gives_zero_kpis(demo_mart):
    empty = serving.Selection(statuses=())
    assert serving.facet_filter(demo_mart, empty).count() == 0
    kpis = serving.portfolio_kpis(demo_mart, empty).collect()
    assert [tuple(r) for r in kpis] == [(0, 0, 0, 0, 0, 0)]
    churn = serving.filtered_churn_counts(demo_mart, empty).orderBy("position").collect()
    assert [(r.churn_risk, r.schools) for r in churn] == [("Critical", 0), ("High", 0), ("Medium", 0), ("Low", 0)]
    assert serving.status_share(demo_mart, empty).count() == 0


def test_school_search_is_case_insensitive_regex(demo_mart):
    everyone = serving.Selection(types=("B2B", "B2G", "b2b", "B2C"))
    found = serving.school_search(demo_mart, "sd negeri 1", everyone).collect()
    assert sorted(r.school_id for r in found) == [1, 3]
    assert {r.matches for r in found} == {2}
    upper = serving.school_search(demo_mart, "SD NEGERI 1", everyone).collect()
    assert sorted(r.school_id for r in upper) == [1, 3]
    assert serving.school_search(demo_mart, "", everyone).count() == 5
    literal = serving.school_search(demo_mart, "(Unggulan) [Plus]", everyone, literal=True).collect()
    assert [r.school_id for r in literal] == [5]


def test_status_share_adds_up(demo_mart):
    rows = serving.status_share(demo_mart).collect()
    assert sum(r.share for r in rows) == pytest.approx(1.0)
    assert {r.total_schools for r in rows} == {3}


def test_top_study_hours_orders_and_labels(spark):
    rows = [(i, "Sekolah Dengan Nama Yang Sangat Panjang Sekali " + str(i), 1, "B2B", 100, True, 1, 1, 3600 * (i % 4 + 1)) for i in range(1, 21)]
    top = serving.top_study_hours(_mart(spark, rows)).orderBy("rank").collect()
    assert len(top) == 15
    hours_seen = [r.study_hours for r in top]
    assert hours_seen == sorted(hours_seen, reverse=True)
    # equal hours: earlier contract start (lower id here) first
    assert [r.school_id for r in top[:5]] == [3, 7, 11, 15, 19]
    assert all(len(r.label) == 30 for r in top)


def test_dedupe_keeps_first_and_page_counts(spark, demo_mart):
    alerts = A.alerts(demo_mart)
    doubled = alerts.unionByName(alerts)
    deduped = serving.dedupe_alerts(doubled, severities=("HIGH", "CRITICAL", "MEDIUM"))
    assert deduped.count() == alerts.count()
    page = serving.alert_page(doubled, severities=("HIGH", "CRITICAL", "MEDIUM"), page_size=2).orderBy("position").collect()
    assert [r.position for r in page] == [1, 2]
    assert {(r.shown, r.total, r.truncated) for r in page} == {(2, alerts.count(), True)}


def test_alert_labels(demo_mart):
    rows = {(r.school_id, r.alert_type): r for r in serving.alert_labels(A.alerts(demo_mart)).collect()}
    r = rows[(2, "CHURN_CRITICAL")]
    assert (r.severity_icon, r.type_label, r.expiry_text) == ("🔴", "💀 Churn Critical", "Expired 5 hari lalu")
    r = rows[(4, "RENEWAL_URGENT")]
    assert (r.severity_icon, r.users, r.expiry_text) == ("🟠", 0, "Expire 20 hari lagi")


def test_escape_and_notification_text(spark):
    df = spark.createDataFrame(
        [(1, "A_B (1).", "SD", None, 7, "Low", None, "RENEWAL_URGENT", "HIGH", "Kontrak habis dalam 7 hari", "x", 1, None)],
        schemas.ALERTS,
    )
    esc = notifications.escape_alert_text(df).collect()[0]
    assert (esc.name_md, esc.type_md, esc.message_md) == ("A\\_B \\(1\\)\\.", "", "Kontrak habis dalam 7 hari")
    text = notifications.alert_notifications(df).collect()[0].text
    assert text == "*A\\_B \\(1\\)\\.* \\(SD, \\)\n   ⏰ 7 days left \\- 👻 0 users \\- Low\n   → Kontrak habis dalam 7 hari"


def test_digest_with_no_alerts(spark, demo_mart):
    none = A.alerts(demo_mart).where(F.lit(False))
    row = digest.daily_digest(demo_mart, none).collect()[0]
    assert row.top_alerts == []
    assert tuple(row.alerts_count) == (0, 0, 0)
    assert [r.alerts for r in digest.alert_severity_counts(none).collect()] == [0, 0, 0]


def test_digest_message_text(spark, demo_mart):
    alerts = A.alerts(demo_mart)
    text = notifications.digest_message(digest.daily_digest(demo_mart, alerts)).collect()[0].text
    lines = text.split("\n")
    assert lines[0] == f"📊 *{DEFAULT_SETTINGS.report_title}*"
    assert lines[1] == "📅 Wednesday, 31 January 2024"
    assert lines[4] == "• Total Schools: *6*"
    assert lines[15] == "• Expire ≤30 days: *3* \\[URGENT\\]"
    assert lines[19] == "*🔥 Top Priority*" and lines[20] == ""
    assert lines[21].startswith("1\\. *")
    assert text.endswith("\n") and not text.endswith("\n\n")
    blocks = [ln for ln in lines if ln[:1].isdigit() and "\\. *" in ln]
    assert len(blocks) == min(5, alerts.count())


def test_thousands_separator(spark):
    rows = [(i, f"S{i}", 1, "B2B", 100, True, 1, 1, None) for i in range(1, 3)]
    m = _mart(spark, rows).withColumn("users_ever_login", F.lit(12345).cast("long"))
    text = notifications.digest_message(digest.daily_digest(m, A.alerts(m))).collect()[0].text
    assert "• Users Ever Login: *24,690*" in text
