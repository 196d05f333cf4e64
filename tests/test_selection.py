"""Dashboard panels for several selections and search texts, against the same statements in DuckDB."""

from __future__ import annotations

import pytest

from helpers import assert_same, duck
from renewal_radar import queries as Q
from renewal_radar.operators import reference_sql as R
from renewal_radar.operators import serving

DEFAULT_SELECTED = """selected AS (
  SELECT * FROM mart
  WHERE contract_status IN ('aktif', 'expired') AND degree IN (SELECT DISTINCT degree FROM mart)
    AND school_type IN ('B2B', 'B2G') AND engagement_tier IN ('High', 'Medium', 'Low', 'Ghost'))"""

SELECTIONS = {
    "aktif_sd_b2b": serving.Selection(statuses=("aktif",), degrees=("SD", "SMP"), types=("B2B",)),
    "exact_case_types": serving.Selection(types=("b2b", "B2G ", "B2C")),
    "no_status": serving.Selection(statuses=()),
    "ghost_low": serving.Selection(tiers=("Ghost", "Low"), degrees=("Lainnya", "SMA/SMK")),
}

PANELS = {
    "portfolio_kpis": (serving.portfolio_kpis, R.PORTFOLIO_KPIS),
    "status_share": (serving.status_share, R.STATUS_SHARE),
    "type_by_status": (serving.type_by_status, R.TYPE_BY_STATUS),
    "degree_by_status": (serving.degree_by_status, R.DEGREE_BY_STATUS),
    "acquisition_cohorts": (serving.acquisition_cohorts, R.ACQUISITION_COHORTS),
    "acquisition_by_type": (serving.acquisition_by_type, R.ACQUISITION_BY_TYPE),
    "churn_rate_by_type": (serving.churn_rate_by_type, R.CHURN_RATE_BY_TYPE),
    "filtered_tier_counts": (serving.filtered_tier_counts, R.FILTERED_TIER_COUNTS),
    "filtered_churn_counts": (serving.filtered_churn_counts, R.FILTERED_CHURN_COUNTS),
    "top_study_hours": (serving.top_study_hours, R.TOP_STUDY_HOURS),
    "school_search": (serving.school_search, R.SCHOOL_SEARCH),
}


def _quoted(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values) or "NULL"


def _selected_sql(sel: serving.Selection, text: str = "") -> str:
    degree = "degree IN (SELECT DISTINCT degree FROM mart)" if sel.degrees is None else f"degree IN ({_quoted(sel.degrees)})"
    match = f" AND regexp_matches(school_name, '(?i){text}')" if text else ""
    return f"""selected AS (
  SELECT * FROM mart
  WHERE contract_status IN ({_quoted(sel.statuses)}) AND {degree}
    AND school_type IN ({_quoted(sel.types)}) AND engagement_tier IN ({_quoted(sel.tiers)}){match})"""


@pytest.fixture(scope="module")
def stored_mart(spark, odd):
    return Q.school_mart(spark, odd).cache()


@pytest.mark.parametrize("selection", sorted(SELECTIONS))
@pytest.mark.parametrize("panel", sorted(PANELS))
def test_panel_matches_statement(spark, odd, stored_mart, selection, panel):
    build, sql = PANELS[panel]
    assert DEFAULT_SELECTED in sql
    expected = duck(odd).execute(sql.replace(DEFAULT_SELECTED, _selected_sql(SELECTIONS[selection]))).df()
    assert_same(build(stored_mart, selection=SELECTIONS[selection]), expected)


@pytest.mark.parametrize("text", ["negeri 1", "SMA", "sd n", "zzz-none"])
def test_search_text_matches_statement(spark, odd, stored_mart, text):
    sel = serving.Selection(types=("B2B", "B2G", "b2b", "B2C"))
    expected = duck(odd).execute(R.SCHOOL_SEARCH.replace(DEFAULT_SELECTED, _selected_sql(sel, text))).df()
    assert_same(serving.school_search(stored_mart, text, sel), expected)


ALERT_CHOICES = {
    "medium_only": (("MEDIUM",), None),
    "ghost_and_critical": (("MEDIUM", "CRITICAL", "HIGH"), ("GHOST_SCHOOL", "CHURN_CRITICAL")),
    "nothing": ((), None),
}


def _alert_where(severities, types) -> str:
    where = f"severity IN ({_quoted(severities)})"
    return where + (f" AND alert_type IN ({_quoted(types)})" if types is not None else "")


@pytest.mark.parametrize("choice", sorted(ALERT_CHOICES))
def test_alert_screen_matches_statement(spark, odd, stored_mart, choice):
    from renewal_radar.operators import alerts as A

    severities, types = ALERT_CHOICES[choice]
    stored_alerts = A.alerts(stored_mart)
    default_where = "severity IN ('HIGH', 'CRITICAL')"
    con = duck(odd)
    assert default_where in R.ALERT_FILTER and default_where in R.ALERT_PAGE
    expected = con.execute(R.ALERT_FILTER.replace(default_where, _alert_where(severities, types))).df()
    assert_same(serving.alert_filter(stored_alerts, severities, types), expected)
    assert_same(serving.dedupe_alerts(stored_alerts, severities, types), expected)
    page = con.execute(R.ALERT_PAGE.replace(default_where, _alert_where(severities, types))).df()
    assert_same(serving.alert_page(stored_alerts, severities, types), page)
