"""Named queries over a folder of source tables.

Every function here takes ``(spark, source_dir)``: it reads ``schools``,
``users``, ``logins`` and ``study_sessions`` from ``source_dir`` with their
declared schemas, runs one job of the library with the default settings
(clock 2024-01-31 12:00:00 UTC) and returns the result DataFrame without
collecting it. Jobs whose purpose includes storing a result (the mart, the
alerts, the quarantine, the cleaning report, snapshots, exports, the outbox)
write it under a fresh folder of the session's shared work folder
(``spark.checkpoint.dir``) and return what they stored, read back.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from renewal_radar import schemas

from renewal_radar.functions.expressions import ts_literal
from renewal_radar.functions.ordering import global_position
from renewal_radar.operators import alerts as A
from renewal_radar.operators import accounts, cleaning, cube, digest, history, insights, mart, notifications, reach, rollups, serving
from renewal_radar.schemas import SCHOOL_COLUMNS
from renewal_radar.session import use_utc
from renewal_radar.settings import DEFAULT_SETTINGS, Settings
from renewal_radar.plans import dashboard, nightly, releases
from renewal_radar.sources import publish
from renewal_radar.sources.store import VersionedStore, run_folder
from renewal_radar.sources.tables import Sources, read_sources


def _sources(spark: SparkSession, source_dir: str) -> Sources:
    use_utc(spark)
    return read_sources(spark, source_dir)


def _mart(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    s = _sources(spark, source_dir)
    return mart.school_mart(s.schools, s.users, s.logins, s.study_sessions, settings)


def _alerts(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    return A.alerts(_mart(spark, source_dir, settings), settings)


def _stored_mart(store: VersionedStore, scored: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> tuple[DataFrame, DataFrame]:
    """The mart and its alerts written once and read back, for jobs that use them several times."""
    written = store.write(publish.MART_PARQUET, scored, count=False)
    scored = store.read(publish.MART_PARQUET, schemas.MART, path=written.path)
    written = store.write(publish.ALERTS_PARQUET, A.alerts(scored, settings), count=False)
    return scored, store.read(publish.ALERTS_PARQUET, schemas.ALERTS, path=written.path)


# --- sources and rollups ---------------------------------------------------------------


def school_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """All school records with the sixteen master columns, deleted and test rows included."""
    return _sources(spark, source_dir).schools.select(*SCHOOL_COLUMNS)


def eligible_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts with a school id above zero, with the ``tracked`` mark."""
    return rollups.eligible_users(_sources(spark, source_dir).users)


def logins_by_school(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every login of a tracked user with that user's school id; repeats stay."""
    s = _sources(spark, source_dir)
    return rollups.logins_by_school(s.logins, s.users)


def sessions_by_school(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every study session of a tracked user with that user's school id; repeats stay."""
    s = _sources(spark, source_dir)
    return rollups.sessions_by_school(s.study_sessions, s.users)


def user_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts per school and user type: all, active, dummy, and the latest account activity."""
    return rollups.user_counts(_sources(spark, source_dir).users)


def login_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per school: distinct tracked users who logged in, latest and earliest login."""
    s = _sources(spark, source_dir)
    return rollups.login_rollup(s.logins, s.users)


def study_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per school: distinct tracked users who studied, total and mean duration, latest session."""
    s = _sources(spark, source_dir)
    return rollups.study_rollup(s.study_sessions, s.users)


def approx_login_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """The login rollup with a sketch-estimated distinct user count."""
    s = _sources(spark, source_dir)
    return rollups.approx_login_rollup(s.logins, s.users)


def approx_study_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """The study rollup with a sketch-estimated distinct user count."""
    s = _sources(spark, source_dir)
    return rollups.approx_study_rollup(s.study_sessions, s.users)


# --- cleaning -------------------------------------------------------------------------


def drop_soft_deleted(spark: SparkSession, source_dir: str) -> DataFrame:
    """School records whose delete flag is false (NULL counts as deleted)."""
    return cleaning.drop_soft_deleted(_sources(spark, source_dir).schools)


def coerce_timestamps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contract start and end of every school record as UTC instants."""
    schools = _sources(spark, source_dir).schools
    return cleaning.coerce_timestamps(schools, ("active_date", "expired_date")).select("id", "active_date", "expired_date")


def drop_test_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Non-deleted schools that are not test accounts, with id and name."""
    schools = cleaning.drop_soft_deleted(_sources(spark, source_dir).schools)
    return cleaning.drop_test_accounts(schools).select("id", "name")


def drop_reversed_contracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Survivors of the soft-delete, test-account and reversed-contract rules."""
    schools = _sources(spark, source_dir).schools
    kept = cleaning.with_reject_reason(schools).where(
        F.col("reject_reason").isNull() | (F.col("reject_reason") == cleaning.ZERO_DAY_CONTRACT)
    )
    return kept.select("id", "active_date", "expired_date")


def drop_zero_day_contracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Survivors of all four school rules, with id and both contract dates."""
    schools = _sources(spark, source_dir).schools
    return cleaning.surviving_schools(schools).select("id", "active_date", "expired_date")


def npsn_duplicate_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per clean school: its national number and whether another clean school shares it."""
    return clean_schools(spark, source_dir).select("id", "npsn", "npsn_duplicate_flag")


def clean_schools(spark: SparkSession, source_dir: str) -> DataFrame:
    """The clean school master: every rule applied, plus the duplicate-number flag."""
    return cleaning.clean_schools(_sources(spark, source_dir).schools)


def clean_user_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Account counts with empty groups dropped, dummies capped and real users derived."""
    return cleaning.clean_user_counts(user_counts(spark, source_dir))


def drop_future_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Login rollups without a login after the clock."""
    return cleaning.drop_future_activity(login_rollup(spark, source_dir))


def clean_study_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Study rollups with a positive (or NULL) total, with study hours."""
    return cleaning.clean_study_rollup(study_rollup(spark, source_dir))


def cleaning_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows in, dropped per rule, fixed and out per input table, plus mart and alert rows.

    The same figures are written as one nested JSON document.
    """
    s = _sources(spark, source_dir)
    inputs = mart.lake_inputs(s.schools, s.users, s.logins, s.study_sessions)
    scored = mart.mart_from_lake(inputs)
    report = cleaning.cleaning_report(
        inputs.school_master, inputs.user_counts, inputs.login_rollup, inputs.study_rollup, scored, A.alerts(scored)
    )
    store = VersionedStore(spark, f"{run_folder(spark, 'cleaning_report')}/out")
    store.write("report_rows", report, count=False)
    rows = store.read("report_rows")
    publish.write_json(store, publish.REPORT_JSON, cleaning.report_document(rows, DEFAULT_SETTINGS.run_stamp))
    return rows


# --- mart -----------------------------------------------------------------------------


def user_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per school: total, real and dummy accounts, dummy share, students and teachers."""
    return mart.user_summary(clean_user_counts(spark, source_dir))


def mart_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean schools joined with the user summary and the cleaned rollups (32 columns)."""
    s = _sources(spark, source_dir)
    return mart.joined_from_lake(mart.lake_inputs(s.schools, s.users, s.logins, s.study_sessions))


def school_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """The flagship: one scored row per clean school, 47 columns, stored as Parquet and read back."""
    store = VersionedStore(spark, f"{run_folder(spark, 'school_mart')}/out")
    store.write(publish.MART_PARQUET, _mart(spark, source_dir), count=False)
    return store.read(publish.MART_PARQUET, schemas.MART)


def contract_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per mart school: status, day counts, acquisition period, renewal-risk flag, run stamp."""
    return _mart(spark, source_dir).select(
        "school_id",
        "contract_status",
        "days_to_expire",
        "days_since_last_active",
        "days_since_last_study",
        "customer_age_days",
        "acquisition_year",
        "acquisition_month",
        "renewal_risk_flag",
        "mart_updated_at",
    )


def degree_label(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per mart school: the level-of-schooling label of its degree code."""
    return _mart(spark, source_dir).select("school_id", "degree_id", "degree")


def engagement_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per mart school: study hours, login users, engagement tier and ghost flag."""
    return _mart(spark, source_dir).select("school_id", "study_hours", "users_ever_login", "engagement_tier", "is_ghost_school")


def churn_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per mart school: churn risk with the inputs it is decided from."""
    return _mart(spark, source_dir).select(
        "school_id", "contract_status", "days_to_expire", "has_package", "engagement_tier", "churn_risk"
    )


def school_size(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per mart school: size band on users who ever logged in."""
    return _mart(spark, source_dir).select("school_id", "users_ever_login", "school_size")


def schools_by_activation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every school record numbered by contract start (NULL last), ties by id."""
    schools = _sources(spark, source_dir).schools.select("id", "active_date")
    return global_position(schools, [F.col("active_date").asc_nulls_last(), F.col("id").asc()], "position")


# --- alerts ---------------------------------------------------------------------------


def alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """All alerts of the run: the four rules stacked, stored with the sort columns and read back."""
    store = VersionedStore(spark, f"{run_folder(spark, 'alerts')}/out")
    store.write(publish.ALERTS_PARQUET, _alerts(spark, source_dir), count=False)
    return store.read(publish.ALERTS_PARQUET, schemas.ALERTS)


def alert_renewal_urgent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active schools whose contract ends within 30 days."""
    return A.alert_rule(_mart(spark, source_dir), "RENEWAL_URGENT")


def alert_renewal_warning(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active schools whose contract ends in 31 to 90 days."""
    return A.alert_rule(_mart(spark, source_dir), "RENEWAL_WARNING")


def alert_ghost_school(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active schools with no logins and no study time."""
    return A.alert_rule(_mart(spark, source_dir), "GHOST_SCHOOL")


def alert_churn_critical(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expired schools that once held a package."""
    return A.alert_rule(_mart(spark, source_dir), "CHURN_CRITICAL")


def top_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first ten alerts in alert order, numbered."""
    return A.top_alerts(_alerts(spark, source_dir), DEFAULT_SETTINGS.digest_top_alerts)


def alert_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Alerts of severity HIGH or CRITICAL (every type)."""
    return serving.alert_filter(_alerts(spark, source_dir))


def dedupe_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Filtered alerts, one per school and alert type."""
    return serving.dedupe_alerts(_alerts(spark, source_dir))


def alert_page(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first page of filtered, de-duplicated alerts, with shown/total counts."""
    return serving.alert_page(_alerts(spark, source_dir), page_size=DEFAULT_SETTINGS.alert_page_size)


def alert_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per alert: severity icon, type label, user count and days-to-expiry text."""
    return serving.alert_labels(_alerts(spark, source_dir))


# --- digest ---------------------------------------------------------------------------


def digest_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline counts of the digest over the whole mart."""
    return digest.digest_summary(_mart(spark, source_dir))


def alert_severity_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Alert rows per severity, zero-filled."""
    return digest.alert_severity_counts(_alerts(spark, source_dir))


def renewal_horizon_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Schools expiring within 30, 60 and 90 days (cumulative)."""
    return digest.renewal_horizon_counts(_mart(spark, source_dir))


def engagement_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Schools per engagement tier, zero-filled, in tier order."""
    return digest.engagement_distribution(_mart(spark, source_dir))


def churn_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Schools per churn risk, zero-filled, Critical to Low."""
    return digest.churn_distribution(_mart(spark, source_dir))


# --- messages -------------------------------------------------------------------------


def escape_alert_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Alert text fields escaped for a Markdown chat message."""
    return notifications.escape_alert_text(_alerts(spark, source_dir))


def alert_notifications(spark: SparkSession, source_dir: str) -> DataFrame:
    """One chat-ready text block per alert."""
    return notifications.alert_notifications(_alerts(spark, source_dir))


# --- serving (default selection) ----------------------------------------------------


def facet_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mart schools passing the default dashboard selection."""
    return serving.facet_filter(_mart(spark, source_dir)).select(
        "school_id", "contract_status", "degree", "school_type", "engagement_tier"
    )


def school_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """Selected schools matching the (empty) search text, with the match count."""
    return serving.school_search(_mart(spark, source_dir))


def portfolio_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """The six headline numbers of the default selection."""
    return serving.portfolio_kpis(_mart(spark, source_dir))


def status_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count and share per contract status in the default selection."""
    return serving.status_share(_mart(spark, source_dir))


def type_by_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Selected schools per school type and contract status."""
    return serving.type_by_status(_mart(spark, source_dir))


def degree_by_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Selected schools per degree and contract status, with the degree's display rank."""
    return serving.degree_by_status(_mart(spark, source_dir))


def facet_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """The filter choices: degrees in the mart and alert types in the alerts."""
    scored = _mart(spark, source_dir)
    return serving.facet_values(scored, A.alerts(scored))


def acquisition_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Selected schools per acquisition year from 2021 on."""
    return serving.acquisition_cohorts(_mart(spark, source_dir), from_year=DEFAULT_SETTINGS.cohort_from_year)


def acquisition_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Selected schools per acquisition year (from 2021) and school type."""
    return serving.acquisition_by_type(_mart(spark, source_dir), from_year=DEFAULT_SETTINGS.cohort_from_year)


def churn_rate_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Percent of expired contracts per school type in the default selection."""
    return serving.churn_rate_by_type(_mart(spark, source_dir))


def filtered_tier_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Selected schools per engagement tier that occurs."""
    return serving.filtered_tier_counts(_mart(spark, source_dir))


def filtered_churn_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Selected schools per churn risk, zero-filled."""
    return serving.filtered_churn_counts(_mart(spark, source_dir))


def top_study_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fifteen selected schools with the most study hours."""
    return serving.top_study_hours(_mart(spark, source_dir))


def school_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every school record removed by cleaning with the first rule it failed, written and read back."""
    store = VersionedStore(spark, f"{run_folder(spark, 'school_quarantine')}/out")
    store.write(publish.QUARANTINE, cleaning.school_quarantine(_sources(spark, source_dir).schools), count=False)
    return store.read(publish.QUARANTINE)


def daily_digest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The digest as one nested row (summary, counts, top ten alerts)."""
    store = VersionedStore(spark, f"{run_folder(spark, 'daily_digest')}/out")
    return digest.daily_digest(*_stored_mart(store, _mart(spark, source_dir)))


# --- lake, publishing and daily runs ------------------------------------------------
# These write under a fresh folder of the session's shared work folder, so
# that every call starts from an empty lake and output area.


def lake_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Snapshot the four lake tables and return this run's audit rows."""
    root = run_folder(spark, "lake_extract")
    return nightly.lake_extract(spark, _sources(spark, source_dir), f"{root}/lake")


def ingest_run_history(spark: SparkSession, source_dir: str, runs: int = 2) -> DataFrame:
    """Extract ``runs`` times with distinct run times and return the stored history."""
    root = run_folder(spark, "ingest_run_history")
    sources = _sources(spark, source_dir)
    for i in range(runs):
        stamp = nightly.run_time_text(datetime(2024, 1, 31, 12, 0, i, tzinfo=timezone.utc))
        nightly.lake_extract(spark, sources, f"{root}/lake", run_time=stamp)
    return nightly.read_run_history(spark, f"{root}/lake")


def lake_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the account counts as the ``user_counts`` snapshot and read it back."""
    store = VersionedStore(spark, f"{run_folder(spark, 'lake_snapshot')}/lake")
    store.write("user_counts", user_counts(spark, source_dir))
    return store.read("user_counts", schemas.USER_COUNTS)


def lake_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract, then register each snapshot under its name and count it through the view."""
    root = run_folder(spark, "lake_scan")
    nightly.lake_extract(spark, _sources(spark, source_dir), f"{root}/lake")
    return nightly.lake_scan(spark, f"{root}/lake")


def transform_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract, then build and publish mart, alerts, digest and report; return their row counts."""
    folders = nightly.Folders.under(run_folder(spark, "transform_publish"))
    nightly.lake_extract(spark, _sources(spark, source_dir), folders.lake)
    return nightly.transform_publish(spark, folders.lake, folders.out)


def daily_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole day: extract, transform and publish, message to the outbox; status per stage."""
    folders = nightly.Folders.under(run_folder(spark, "daily_run"))
    return nightly.daily_run(spark, _sources(spark, source_dir), folders)


def rerun_after_stop(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stop a daily run while it publishes, start it again with the same clock, count the outputs."""
    folders = nightly.Folders.under(run_folder(spark, "rerun_after_stop"))
    sources = _sources(spark, source_dir)
    try:
        nightly.daily_run(spark, sources, folders, stop_at="publish:alerts")
    except nightly.RunStopped:
        pass
    nightly.daily_run(spark, sources, folders)
    return nightly.published_row_counts(spark, folders.out)


def digest_message(spark: SparkSession, source_dir: str) -> DataFrame:
    """The day's report text, written to an outbox and read back from it."""
    out = f"{run_folder(spark, 'digest_message')}/out"
    publish.write_json(VersionedStore(spark, out), publish.DIGEST_JSON, daily_digest(spark, source_dir))
    return nightly.notify(spark, out).select("text")


def _csv_export(spark: SparkSession, label: str, name: str, df: DataFrame) -> DataFrame:
    store = VersionedStore(spark, f"{run_folder(spark, label)}/out")
    result = publish.write_csv(store, name, df)
    return spark.createDataFrame([(publish.csv_header(df), result.rows)], "header string, rows bigint")


def mart_csv_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the mart as CSV; return the header and the number of data lines."""
    return _csv_export(spark, "mart_csv_export", publish.MART_CSV, _mart(spark, source_dir).select(*schemas.MART_COLUMNS))


def alerts_csv_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the alerts as CSV (without the sort columns); header only when there are none."""
    published = _alerts(spark, source_dir).select(*schemas.PUBLISHED_ALERT_COLUMNS)
    return _csv_export(spark, "alerts_csv_export", publish.ALERTS_CSV, published)


def search_csv_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the default search result as CSV."""
    found = serving.school_search(_mart(spark, source_dir)).select(*serving.SEARCH_COLUMNS)
    return _csv_export(spark, "search_csv_export", publish.SEARCH_CSV, found)


def published_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish a run, then load the published mart, alerts and digest with declared schemas."""
    folders = nightly.Folders.under(run_folder(spark, "published_scan"))
    nightly.lake_extract(spark, _sources(spark, source_dir), folders.lake)
    nightly.transform_publish(spark, folders.lake, folders.out)
    return nightly.published_outputs(spark, folders.out)


def dashboard_session(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish a run, then answer every dashboard panel for active B2B schools and a search text."""
    selection = serving.Selection(statuses=("aktif",), types=("B2B",))
    return dashboard.panel_figures(spark, _published(spark, source_dir), selection, search_text="negeri")


def panel_figures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish a run, then give the figures of every dashboard panel for the default selection."""
    return dashboard.panel_figures(spark, _published(spark, source_dir))


def _published(spark: SparkSession, source_dir: str) -> str:
    """The output folder of a run over the source tables."""
    folders = nightly.Folders.under(run_folder(spark, "dashboard"))
    nightly.lake_extract(spark, _sources(spark, source_dir), folders.lake)
    nightly.transform_publish(spark, folders.lake, folders.out)
    return folders.out


def _stored(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """A result stored as a table of its own, read back."""
    store = VersionedStore(spark, f"{run_folder(spark, name)}/out")
    return store.read(name, path=store.write(name, df, count=False).path)


def selection_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored cube that answers every dashboard selection by adding up rows."""
    return _stored(spark, "selection_cube", cube.selection_cube(_mart(spark, source_dir)))


def portfolio_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Schools by contract status and engagement at the start of each month since 2021, stored."""
    s = _sources(spark, source_dir)
    return _stored(spark, "portfolio_history", history.portfolio_history(s.schools, s.users, s.logins, s.study_sessions))


def monthly_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users reached per school and month, from the stored summaries of all earlier logins and of the last day's."""
    s, root = _sources(spark, source_dir), f"{run_folder(spark, 'monthly_reach')}/summaries"
    last_day = F.col("last_active") > ts_literal(DEFAULT_SETTINGS.as_of_utc - timedelta(days=1))
    reach.add_batch(spark, root, "earlier", s.logins.where(~last_day), s.users)
    reach.add_batch(spark, root, "last-day", s.logins.where(last_day), s.users)
    return reach.monthly_reach(reach.stored_summaries(spark, root), s.schools)


def account_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Real accounts per clean school and role, and how many of them are used, from activity stored by account."""
    s, root = _sources(spark, source_dir), run_folder(spark, "account_usage")
    label = root.rsplit("/", 1)[-1].replace("-", "_")
    stored = accounts.store_by_account(spark, root, label, s.users, s.logins, s.study_sessions)
    return accounts.account_usage(spark, stored, s.schools)


def run_releases(spark: SparkSession, source_dir: str, nights: int = 3, keep: int = 2) -> DataFrame:
    """Publish the last ``nights`` nights, oldest first, and count the outputs of the releases that are kept."""
    s, as_of = _sources(spark, source_dir), DEFAULT_SETTINGS.as_of_utc
    published = releases.Releases(spark, run_folder(spark, "run_releases"), keep)
    for days in reversed(range(nights)):
        clock = as_of - timedelta(days=days)
        published.publish(releases.sources_at(s, clock, as_of), DEFAULT_SETTINGS.with_as_of(clock))
    return releases.release_rows(published)


def alert_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Alerts that are new, continuing or resolved since the night before."""
    s = _sources(spark, source_dir)
    return history.alert_changes(s.schools, s.users, s.logins, s.study_sessions)


# --- single rules and scores, one query each -------------------------------------


def drop_nonpositive_study(spark: SparkSession, source_dir: str) -> DataFrame:
    """Study rollups with a positive (or NULL) total; columns as in the rollup."""
    return cleaning.drop_nonpositive_study(study_rollup(spark, source_dir))


def study_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per kept study rollup: total seconds and study hours (four decimals, halves to even)."""
    kept = cleaning.clean_study_rollup(study_rollup(spark, source_dir))
    return kept.select("school_id", "total_duration_seconds", "study_hours")


def contract_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per mart school: expiry instant and contract status."""
    return _mart(spark, source_dir).select("school_id", "expired_date", "contract_status")


def day_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per mart school: the four floored day counts."""
    return _mart(spark, source_dir).select(
        "school_id", "days_to_expire", "days_since_last_active", "days_since_last_study", "customer_age_days"
    )


def acquisition_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per mart school: acquisition year and month (UTC)."""
    return _mart(spark, source_dir).select("school_id", "active_date", "acquisition_year", "acquisition_month")


def activity_defaults(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per mart school: login users and study hours with their NULL defaults."""
    return _mart(spark, source_dir).select("school_id", "users_tracked", "users_ever_login", "study_hours")


def engagement_tier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per mart school: engagement tier with the inputs it is decided from."""
    return _mart(spark, source_dir).select(
        "school_id", "study_hours", "users_ever_login", "days_since_last_active", "engagement_tier"
    )


def ghost_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per mart school: the ghost-school flag with status and tier."""
    return _mart(spark, source_dir).select("school_id", "contract_status", "engagement_tier", "is_ghost_school")


def renewal_risk_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per mart school: the renewal-risk flag with status and days left."""
    return _mart(spark, source_dir).select("school_id", "contract_status", "days_to_expire", "renewal_risk_flag")


def run_stamp(spark: SparkSession, source_dir: str) -> DataFrame:
    """The clock stamp on every mart and alert row (one row per distinct stamp and table)."""
    scored = _mart(spark, source_dir)
    stamped = scored.select(F.lit("mart").alias("table"), F.col("mart_updated_at").alias("stamp")).unionByName(
        A.alerts(scored).select(F.lit("alerts").alias("table"), F.col("generated_at").alias("stamp"))
    )
    return stamped.groupBy("table", "stamp").agg(F.count(F.lit(1)).alias("rows"))


def renewal_pipeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """The digest's renewal pipeline: cumulative schools expiring within 30, 60 and 90 days."""
    return renewal_horizon_counts(spark, source_dir)


def digest_json_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the digest and the cleaning report as JSON (nulls kept), read both back, count them."""
    store = VersionedStore(spark, f"{run_folder(spark, 'digest_json_export')}/out")
    s = _sources(spark, source_dir)
    inputs = mart.lake_inputs(s.schools, s.users, s.logins, s.study_sessions)
    scored, alerted = _stored_mart(store, mart.mart_from_lake(inputs))
    report = cleaning.cleaning_report(
        inputs.school_master, inputs.user_counts, inputs.login_rollup, inputs.study_rollup, scored, alerted
    )
    publish.write_json(store, publish.DIGEST_JSON, digest.daily_digest(scored, alerted))
    publish.write_json(store, publish.REPORT_JSON, cleaning.report_document(report, DEFAULT_SETTINGS.run_stamp))
    digest_back = publish.read_digest(store)
    report_back = store.read(publish.REPORT_JSON, fmt="json")
    return digest_back.select(
        F.lit("digest").alias("document"), F.col("summary.total_schools").alias("schools"), F.size("top_alerts").cast("long").alias("items")
    ).unionByName(
        report_back.select(F.lit("transform_report").alias("document"), F.col("mart_rows").alias("schools"), F.col("alerts_rows").alias("items"))
    )


# --- beside the nightly run --------------------------------------------------------------


def stale_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active schools that no longer log in but keep the top tier through old study time."""
    return insights.stale_activity(school_mart(spark, source_dir))


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per acquisition year, the shares of schools still under contract and with recent logins."""
    return insights.cohort_retention(school_mart(spark, source_dir))


def usage_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recent use of every active school beside its use in the period before."""
    s = _sources(spark, source_dir)
    return insights.usage_trend(school_mart(spark, source_dir), s.users, s.logins, s.study_sessions)


def source_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many rows of each source table fail each check."""
    s = _sources(spark, source_dir)
    return insights.source_audit(s.schools, s.users, s.logins, s.study_sessions)
