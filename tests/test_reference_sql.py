"""Every query against its independent DuckDB statement, on sf0.01 and on the odd tables."""

from __future__ import annotations

import pytest

from helpers import assert_same, duck
from renewal_radar import queries as Q
from renewal_radar.operators import reference_sql as R

PAIRS = {
    "stale_activity": R.STALE_ACTIVITY,
    "cohort_retention": R.COHORT_RETENTION,
    "usage_trend": R.USAGE_TREND,
    "source_audit": R.SOURCE_AUDIT,
    "school_master": R.SCHOOL_MASTER,
    "eligible_users": R.ELIGIBLE_USERS,
    "logins_by_school": R.LOGINS_BY_SCHOOL,
    "sessions_by_school": R.SESSIONS_BY_SCHOOL,
    "user_counts": R.USER_COUNTS,
    "selection_cube": R.SELECTION_CUBE,
    "alert_changes": R.ALERT_CHANGES,
    "account_usage": R.ACCOUNT_USAGE,
    "run_releases": R.RUN_RELEASES,
    "login_rollup": R.LOGIN_ROLLUP,
    "study_rollup": R.STUDY_ROLLUP,
    "drop_soft_deleted": R.DROP_SOFT_DELETED,
    "coerce_timestamps": R.COERCE_TIMESTAMPS,
    "drop_test_accounts": R.DROP_TEST_ACCOUNTS,
    "drop_reversed_contracts": R.DROP_REVERSED_CONTRACTS,
    "drop_zero_day_contracts": R.DROP_ZERO_DAY_CONTRACTS,
    "npsn_duplicate_flag": R.NPSN_DUPLICATE_FLAG,
    "clean_schools": R.CLEAN_SCHOOLS,
    "school_quarantine": R.SCHOOL_QUARANTINE,
    "clean_user_counts": R.CLEAN_USER_COUNTS,
    "drop_future_activity": R.DROP_FUTURE_ACTIVITY,
    "clean_study_rollup": R.CLEAN_STUDY_ROLLUP,
    "cleaning_report": R.CLEANING_REPORT,
    "user_summary": R.USER_SUMMARY,
    "mart_join": R.MART_JOIN,
    "school_mart": R.SCHOOL_MART,
    "contract_metrics": R.CONTRACT_METRICS,
    "degree_label": R.DEGREE_LABEL,
    "engagement_scores": R.ENGAGEMENT_SCORES,
    "churn_risk": R.CHURN_RISK,
    "school_size": R.SCHOOL_SIZE,
    "schools_by_activation": R.SCHOOLS_BY_ACTIVATION,
    "alert_renewal_urgent": R.ALERT_RENEWAL_URGENT,
    "alert_renewal_warning": R.ALERT_RENEWAL_WARNING,
    "alert_ghost_school": R.ALERT_GHOST_SCHOOL,
    "alert_churn_critical": R.ALERT_CHURN_CRITICAL,
    "alerts": R.ALERTS,
    "top_alerts": R.TOP_ALERTS,
    "alert_filter": R.ALERT_FILTER,
    "dedupe_alerts": R.DEDUPE_ALERTS,
    "alert_page": R.ALERT_PAGE,
    "alert_labels": R.ALERT_LABELS,
    "digest_summary": R.DIGEST_SUMMARY,
    "alert_severity_counts": R.ALERT_SEVERITY_COUNTS,
    "renewal_horizon_counts": R.RENEWAL_HORIZON_COUNTS,
    "engagement_distribution": R.ENGAGEMENT_DISTRIBUTION,
    "churn_distribution": R.CHURN_DISTRIBUTION,
    "escape_alert_text": R.ESCAPE_ALERT_TEXT,
    "alert_notifications": R.ALERT_NOTIFICATIONS,
    "facet_filter": R.FACET_FILTER,
    "school_search": R.SCHOOL_SEARCH,
    "portfolio_kpis": R.PORTFOLIO_KPIS,
    "status_share": R.STATUS_SHARE,
    "type_by_status": R.TYPE_BY_STATUS,
    "degree_by_status": R.DEGREE_BY_STATUS,
    "facet_values": R.FACET_VALUES,
    "acquisition_cohorts": R.ACQUISITION_COHORTS,
    "acquisition_by_type": R.ACQUISITION_BY_TYPE,
    "churn_rate_by_type": R.CHURN_RATE_BY_TYPE,
    "filtered_tier_counts": R.FILTERED_TIER_COUNTS,
    "filtered_churn_counts": R.FILTERED_CHURN_COUNTS,
    "top_study_hours": R.TOP_STUDY_HOURS,
    "lake_snapshot": R.USER_COUNTS,
    "lake_scan": R.LAKE_SCAN,
    "transform_publish": R.TRANSFORM_PUBLISH,
    "published_scan": R.PUBLISHED_SCAN,
    "mart_csv_export": R.MART_CSV_EXPORT,
    "alerts_csv_export": R.ALERTS_CSV_EXPORT,
    "search_csv_export": R.SEARCH_CSV_EXPORT,
    "drop_nonpositive_study": R.DROP_NONPOSITIVE_STUDY,
    "study_hours": R.STUDY_HOURS,
    "contract_status": R.CONTRACT_STATUS,
    "day_metrics": R.DAY_METRICS,
    "acquisition_period": R.ACQUISITION_PERIOD,
    "activity_defaults": R.ACTIVITY_DEFAULTS,
    "engagement_tier": R.ENGAGEMENT_TIER,
    "ghost_flag": R.GHOST_FLAG,
    "renewal_risk_flag": R.RENEWAL_RISK_FLAG,
    "run_stamp": R.RUN_STAMP,
    "renewal_pipeline": R.RENEWAL_PIPELINE,
    "digest_json_export": R.DIGEST_JSON_EXPORT,
}

# The odd tables: nulls, repeated rows and repeated keys; every query runs there.
ODD = sorted(PAIRS)
# At sf0.01 the queries that carry the most logic.
SF001 = [
    "school_mart",
    "cleaning_report",
    "alerts",
    "top_alerts",
    "alert_page",
    "schools_by_activation",
    "facet_values",
    "top_study_hours",
    "alert_notifications",
    "login_rollup",
    "study_rollup",
]


@pytest.mark.parametrize("name", ODD)
def test_matches_reference_on_odd_tables(spark, odd, name):
    assert_same(getattr(Q, name)(spark, odd), duck(odd).execute(PAIRS[name]).df())


@pytest.mark.parametrize("name", SF001)
def test_matches_reference_at_sf001(spark, sf001, name):
    assert_same(getattr(Q, name)(spark, sf001), duck(sf001).execute(PAIRS[name]).df())
