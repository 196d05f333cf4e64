"""The nested digest and the dashboard session, checked against the separate queries they combine."""

from __future__ import annotations

from helpers import duck
from renewal_radar import queries as Q
from renewal_radar.operators import alerts, cube, digest, serving
from renewal_radar.operators import mart as mart_ops
from renewal_radar.operators import reference_sql as R
from renewal_radar.plans import dashboard, nightly
from renewal_radar.sources.tables import read_sources


def test_daily_digest_agrees_with_reference_counts(spark, odd):
    row = Q.daily_digest(spark, odd).collect()[0]
    con = duck(odd)
    summary = con.execute(R.DIGEST_SUMMARY).fetchone()
    assert tuple(row.summary) == tuple(summary)
    severities = dict(con.execute(R.ALERT_SEVERITY_COUNTS).fetchall())
    assert row.alerts_count.asDict() == severities
    horizons = dict(con.execute(R.RENEWAL_HORIZON_COUNTS).fetchall())
    assert tuple(row.renewal_pipeline) == (horizons[30], horizons[60], horizons[90])
    tiers = {t: n for _, t, n in con.execute(R.ENGAGEMENT_DISTRIBUTION).fetchall()}
    assert row.engagement.asDict() == tiers
    risks = {r: n for _, r, n in con.execute(R.CHURN_DISTRIBUTION).fetchall()}
    assert row.churn_risk.asDict() == risks
    top = con.execute(R.TOP_ALERTS).df()
    assert [a.school_id for a in row.top_alerts] == list(top.sort_values("position").school_id)
    assert [a.alert_type for a in row.top_alerts] == list(top.sort_values("position").alert_type)


def test_dashboard_figures_equal_every_panel_of_a_narrow_selection(spark, sf001, scratch):
    sources = read_sources(spark, sf001)
    folders = nightly.Folders.under(scratch)
    nightly.lake_extract(spark, sources, folders.lake)
    nightly.transform_publish(spark, folders.lake, folders.out)
    chosen = serving.Selection(statuses=("aktif",), degrees=("SD", "SMP"), types=("B2B", "b2b"), tiers=("High", "Low"))
    figures: dict[str, dict] = {}
    for r in dashboard.panel_figures(spark, folders.out, chosen, ("MEDIUM",), ("GHOST_SCHOOL",), "negeri").collect():
        figures.setdefault(r.panel, {})[r.item, r.series] = r.value

    mart = mart_ops.school_mart(sources.schools, sources.users, sources.logins, sources.study_sessions).cache()
    found = alerts.alerts(mart).cache()

    def keyed(df, value, *keys):
        return {tuple(str(r[k]) for k in keys) + ("",) * (2 - len(keys)): r[value] for r in df.collect()}

    expected = {
        "digest_summary": {(k, ""): v for k, v in digest.digest_summary(mart).first().asDict().items()},
        "portfolio_kpis": {(k, ""): v for k, v in serving.portfolio_kpis(mart, chosen).first().asDict().items()},
        "status_share": keyed(serving.status_share(mart, chosen), "schools", "contract_status"),
        "type_by_status": keyed(serving.type_by_status(mart, chosen), "schools", "school_type", "contract_status"),
        "degree_by_status": keyed(serving.degree_by_status(mart, chosen), "schools", "degree", "contract_status"),
        "filtered_churn_counts": keyed(serving.filtered_churn_counts(mart, chosen), "schools", "churn_risk"),
        "filtered_tier_counts": keyed(serving.filtered_tier_counts(mart, chosen), "schools", "engagement_tier"),
        "acquisition_cohorts": keyed(serving.acquisition_cohorts(mart, chosen), "schools", "acquisition_year"),
        "acquisition_by_type": keyed(serving.acquisition_by_type(mart, chosen), "schools", "acquisition_year", "school_type"),
        "churn_rate_by_type": keyed(serving.churn_rate_by_type(mart, chosen), "churn_pct", "school_type"),
        "alert_severity_counts": keyed(digest.alert_severity_counts(found), "alerts", "severity"),
        "renewal_horizon_counts": keyed(digest.renewal_horizon_counts(mart), "schools", "horizon_days"),
        "top_study_hours": keyed(serving.top_study_hours(mart, chosen), "study_hours", "rank", "school_id"),
        "dedupe_alerts": {("rows", ""): serving.dedupe_alerts(found, ("MEDIUM",), ("GHOST_SCHOOL",)).count()},
        "school_search": {("rows", ""): serving.school_search(mart, "negeri", chosen).count()},
    }
    assert figures == expected
    assert figures["portfolio_kpis"]["active_schools", ""] > 0


def test_dashboard_of_an_empty_selection(spark, sf0001):
    mart = Q.school_mart(spark, sf0001)
    nothing = serving.Selection(statuses=())
    rows = cube.figures(cube.selection_cube(mart), nothing).where("panel IN ('portfolio_kpis', 'filtered_churn_counts', 'status_share')").collect()
    assert len(rows) == 10 and {r.value for r in rows} == {0.0}


def test_cube_counts_alerts_by_type(spark, sf001):
    mart = Q.school_mart(spark, sf001)
    expected = {r.alert_type: r["count"] for r in alerts.alerts(mart).groupBy("alert_type").count().collect()}
    assert {r.alert_type: r.alerts for r in cube.alert_counts(cube.selection_cube(mart)).collect()} == expected
