"""Reference SQL (DuckDB dialect) for the tests: an independent statement of each result.

Each constant is one SELECT over the raw tables registered as views named
``schools``, ``users``, ``logins`` and ``study_sessions``. The statements
are written from the rules, not from the Spark code: they count distinct
users directly, flag duplicate national numbers with a window, and so on.
Timestamps come out as zoneless UTC values.
"""

from __future__ import annotations

AS_OF = "TIMESTAMPTZ '2024-01-31 12:00:00+00'"
STAMP = "'2024-01-31T12:00:00+00:00'"
_D = "86400000000"


def days_sql(later: str, earlier: str) -> str:
    """Whole days from ``earlier`` to ``later``, floored, in exact integer arithmetic."""
    diff = f"(epoch_us({later}) - epoch_us({earlier}))"
    return f"(({diff} - ((({diff} % {_D}) + {_D}) % {_D})) // {_D})"


def utc(col: str) -> str:
    return f"timezone('UTC', {col}) AS {col}"


SCHOOL_COLS = (
    "id, degree_id, name, address, phone_number, email, has_package, school_code, school_type, "
    "active_date, expired_date, active_curriculumn, npsn, onboard, is_ambasador, is_delete"
)
SCHOOL_COLS_OUT = SCHOOL_COLS.replace("active_date, expired_date", f"{utc('active_date')}, {utc('expired_date')}")

# Lower-case as Unicode's full mapping does: the dotted capital I becomes "i" plus a combining dot.
_LOWER_NAME = "lower(replace(name, chr(304), 'i' || chr(775)))"
_TEST_NAME = " OR ".join(
    f"contains({_LOWER_NAME}, '{k}')" for k in ("testing", "dummy", "uji coba", "trial", "percobaan", "test school")
)

# The chain of named steps from raw tables to the mart and the alerts.
PIPELINE_CTES = f"""
user_counts AS (
  SELECT school_id, user_type_id, count(*)::BIGINT AS user_count,
         count(*) FILTER (WHERE active)::BIGINT AS active_count,
         count(*) FILTER (WHERE dummy)::BIGINT AS dummy_count,
         max(last_active) AS last_active_max
  FROM users WHERE school_id > 0 GROUP BY school_id, user_type_id),
tracked AS (SELECT id AS user_id, school_id FROM users WHERE school_id > 0 AND dummy = false),
logins_by_school AS (SELECT l.user_id, t.school_id, l.last_active FROM logins l JOIN tracked t ON l.user_id = t.user_id),
sessions_by_school AS (
  SELECT s.user_id, t.school_id, s.duration, s.created_at FROM study_sessions s JOIN tracked t ON s.user_id = t.user_id),
login_rollup AS (
  SELECT school_id, count(DISTINCT user_id)::BIGINT AS users_tracked,
         max(last_active) AS school_last_active, min(last_active) AS school_first_active
  FROM logins_by_school GROUP BY school_id),
study_rollup AS (
  SELECT school_id, count(DISTINCT user_id)::BIGINT AS users_with_study,
         sum(duration)::BIGINT AS total_duration_seconds, avg(duration)::DOUBLE AS avg_duration_seconds,
         max(created_at) AS last_study_date
  FROM sessions_by_school GROUP BY school_id),
school_flags AS (
  SELECT {SCHOOL_COLS},
    CASE WHEN NOT coalesce(is_delete = false, false) THEN 'soft_deleted'
         WHEN coalesce({_TEST_NAME}, false) THEN 'nama_dummy'
         WHEN coalesce(expired_date < active_date, false) THEN 'kontrak_terbalik'
         WHEN coalesce({days_sql('expired_date', 'active_date')} <= 0, false) THEN 'durasi_zero'
    END AS reason
  FROM schools),
clean_base AS (SELECT {SCHOOL_COLS} FROM school_flags WHERE reason IS NULL),
clean_schools AS (
  SELECT *, (npsn IS NOT NULL AND count(*) OVER (PARTITION BY npsn) > 1) AS npsn_duplicate_flag FROM clean_base),
clean_user_counts AS (
  SELECT school_id, user_type_id, user_count, active_count, dc AS dummy_count, last_active_max,
         CASE WHEN active_count - dc < 0 THEN 0 ELSE active_count - dc END::BIGINT AS real_users
  FROM (SELECT *, CASE WHEN dummy_count > user_count THEN user_count ELSE dummy_count END AS dc
        FROM user_counts WHERE NOT coalesce(user_count = 0, false))),
user_summary AS (
  SELECT school_id, sum(user_count)::BIGINT AS total_users, sum(real_users)::BIGINT AS total_real_users,
         sum(dummy_count)::BIGINT AS total_dummy,
         CASE WHEN sum(user_count) > 0
              THEN round_even(100::DOUBLE * sum(dummy_count)::DOUBLE / sum(user_count)::DOUBLE * 10, 0) / 10
              ELSE 0 END::DOUBLE AS dummy_pct,
         sum(CASE WHEN user_type_id = 1 THEN real_users ELSE 0 END)::BIGINT AS real_siswa,
         sum(CASE WHEN user_type_id = 1 THEN user_count ELSE 0 END)::BIGINT AS total_siswa,
         sum(CASE WHEN user_type_id IN (4, 5) THEN real_users ELSE 0 END)::BIGINT AS real_guru,
         sum(CASE WHEN user_type_id IN (4, 5) THEN user_count ELSE 0 END)::BIGINT AS total_guru
  FROM clean_user_counts GROUP BY school_id),
login_clean AS (SELECT * FROM login_rollup WHERE NOT coalesce(school_last_active > {AS_OF}, false)),
study_clean AS (
  SELECT *, round_even(total_duration_seconds::DOUBLE / 3600::DOUBLE * 10000, 0) / 10000 AS study_hours
  FROM study_rollup WHERE NOT coalesce(total_duration_seconds <= 0, false)),
mart_join AS (
  SELECT c.id AS school_id, c.degree_id, c.name AS school_name, c.address, c.phone_number, c.email, c.has_package,
         c.school_code, c.school_type, c.active_date, c.expired_date, c.active_curriculumn, c.npsn, c.onboard,
         c.is_ambasador, c.is_delete, c.npsn_duplicate_flag,
         u.total_users, u.total_real_users, u.total_dummy, u.dummy_pct, u.real_siswa, u.total_siswa, u.real_guru,
         u.total_guru, l.school_last_active, l.school_first_active, l.users_tracked,
         s.users_with_study, s.study_hours, s.total_duration_seconds, s.last_study_date
  FROM clean_schools c
  LEFT JOIN user_summary u ON u.school_id = c.id
  LEFT JOIN login_clean l ON l.school_id = c.id
  LEFT JOIN study_clean s ON s.school_id = c.id),
scored1 AS (
  SELECT * REPLACE (coalesce(study_hours, 0)::DOUBLE AS study_hours),
    CASE WHEN coalesce(expired_date >= {AS_OF}, false) THEN 'aktif' ELSE 'expired' END AS contract_status,
    {days_sql('expired_date', AS_OF)}::BIGINT AS days_to_expire,
    {days_sql(AS_OF, 'school_last_active')}::BIGINT AS days_since_last_active,
    {days_sql(AS_OF, 'last_study_date')}::BIGINT AS days_since_last_study,
    {days_sql(AS_OF, 'active_date')}::BIGINT AS customer_age_days,
    year(timezone('UTC', active_date))::INTEGER AS acquisition_year,
    strftime(timezone('UTC', active_date), '%Y-%m') AS acquisition_month,
    CASE degree_id WHEN 1 THEN 'SD' WHEN 2 THEN 'SMP' WHEN 3 THEN 'SMA/SMK' ELSE 'Lainnya' END AS degree,
    coalesce(users_tracked, 0)::BIGINT AS users_ever_login
  FROM mart_join),
scored2 AS (
  SELECT *,
    CASE WHEN study_hours > 0 THEN 'High'
         WHEN users_ever_login > 0 AND days_since_last_active IS NOT NULL AND days_since_last_active <= 90 THEN 'Medium'
         WHEN users_ever_login > 0 THEN 'Low' ELSE 'Ghost' END AS engagement_tier,
    (contract_status = 'aktif' AND users_ever_login = 0 AND study_hours = 0) AS is_ghost_school
  FROM scored1),
mart AS (
  SELECT school_id, degree_id, school_name, address, phone_number, email, has_package, school_code, school_type,
    active_date, expired_date, active_curriculumn, npsn, onboard, is_ambasador, is_delete, npsn_duplicate_flag,
    total_users, total_real_users, total_dummy, dummy_pct, real_siswa, total_siswa, real_guru, total_guru,
    school_last_active, school_first_active, users_tracked, users_with_study, study_hours, total_duration_seconds,
    last_study_date, contract_status, days_to_expire, days_since_last_active, days_since_last_study,
    customer_age_days, acquisition_year, acquisition_month, degree, users_ever_login, engagement_tier,
    is_ghost_school,
    CASE WHEN contract_status = 'expired' AND coalesce(has_package, false) THEN 'Critical'
         WHEN contract_status = 'aktif' AND days_to_expire <= 30 AND engagement_tier IN ('Ghost', 'Low') THEN 'High'
         WHEN contract_status = 'aktif' AND (days_to_expire <= 90 OR engagement_tier = 'Ghost') THEN 'Medium'
         ELSE 'Low' END AS churn_risk,
    CASE WHEN users_ever_login >= 500 THEN 'Large (500+)' WHEN users_ever_login >= 100 THEN 'Medium (100-499)'
         WHEN users_ever_login >= 10 THEN 'Small (10-99)' WHEN users_ever_login > 0 THEN 'Micro (<10)'
         ELSE 'No Students' END AS school_size,
    (contract_status = 'aktif' AND coalesce(days_to_expire <= 90, false)) AS renewal_risk_flag,
    {STAMP} AS mart_updated_at
  FROM scored2),
alerts AS (
  SELECT school_id, school_name, degree, school_type, days_to_expire, engagement_tier, total_real_users,
         'RENEWAL_URGENT' AS alert_type, 'HIGH' AS severity,
         'Kontrak habis dalam ' || days_to_expire::VARCHAR || ' hari' AS alert_message,
         {STAMP} AS generated_at, 1 AS rule_rank, active_date
  FROM mart WHERE contract_status = 'aktif' AND days_to_expire <= 30
  UNION ALL
  SELECT school_id, school_name, degree, school_type, days_to_expire, engagement_tier, total_real_users,
         'RENEWAL_WARNING', 'MEDIUM', 'Kontrak habis dalam ' || days_to_expire::VARCHAR || ' hari',
         {STAMP}, 2, active_date
  FROM mart WHERE contract_status = 'aktif' AND days_to_expire > 30 AND days_to_expire <= 90
  UNION ALL
  SELECT school_id, school_name, degree, school_type, days_to_expire, engagement_tier, total_real_users,
         'GHOST_SCHOOL', 'MEDIUM', 'Sekolah aktif tapi tidak ada aktivitas siswa', {STAMP}, 3, active_date
  FROM mart WHERE is_ghost_school
  UNION ALL
  SELECT school_id, school_name, degree, school_type, days_to_expire, engagement_tier, total_real_users,
         'CHURN_CRITICAL', 'CRITICAL', 'Sekolah expired — pernah punya package, belum perpanjang',
         {STAMP}, 4, active_date
  FROM mart WHERE churn_risk = 'Critical'),
selected AS (
  SELECT * FROM mart
  WHERE contract_status IN ('aktif', 'expired') AND degree IN (SELECT DISTINCT degree FROM mart)
    AND school_type IN ('B2B', 'B2G') AND engagement_tier IN ('High', 'Medium', 'Low', 'Ghost'))
"""


def with_pipeline(select: str) -> str:
    return f"WITH {PIPELINE_CTES.strip()}\n{select}"


_MART_OUT = """school_id, degree_id, school_name, address, phone_number, email, has_package, school_code, school_type,
  timezone('UTC', active_date) AS active_date, timezone('UTC', expired_date) AS expired_date, active_curriculumn,
  npsn, onboard, is_ambasador, is_delete, npsn_duplicate_flag, total_users, total_real_users, total_dummy, dummy_pct,
  real_siswa, total_siswa, real_guru, total_guru, timezone('UTC', school_last_active) AS school_last_active,
  timezone('UTC', school_first_active) AS school_first_active, users_tracked, users_with_study, study_hours,
  total_duration_seconds, timezone('UTC', last_study_date) AS last_study_date"""
_ALERT_OUT = """school_id, school_name, degree, school_type, days_to_expire, engagement_tier, total_real_users,
  alert_type, severity, alert_message, generated_at, rule_rank, timezone('UTC', active_date) AS active_date"""
_ALERT_ORDER = "rule_rank, active_date NULLS LAST, school_id"

# --- sources and rollups -------------------------------------------------------------
SCHOOL_MASTER = f"SELECT {SCHOOL_COLS_OUT} FROM schools"
ELIGIBLE_USERS = (
    "SELECT id, school_id, user_type_id, active, dummy, timezone('UTC', last_active) AS last_active, "
    "coalesce(dummy = false, false) AS tracked FROM users WHERE school_id > 0"
)
USER_COUNTS = with_pipeline(
    "SELECT school_id, user_type_id, user_count, active_count, dummy_count, "
    "timezone('UTC', last_active_max) AS last_active_max FROM user_counts"
)
LOGINS_BY_SCHOOL = with_pipeline("SELECT user_id, school_id, timezone('UTC', last_active) AS last_active FROM logins_by_school")
SESSIONS_BY_SCHOOL = with_pipeline(
    "SELECT user_id, school_id, duration, timezone('UTC', created_at) AS created_at FROM sessions_by_school"
)
LOGIN_ROLLUP = with_pipeline(
    "SELECT school_id, users_tracked, timezone('UTC', school_last_active) AS school_last_active, "
    "timezone('UTC', school_first_active) AS school_first_active FROM login_rollup"
)
STUDY_ROLLUP = with_pipeline(
    "SELECT school_id, users_with_study, total_duration_seconds, avg_duration_seconds, "
    "timezone('UTC', last_study_date) AS last_study_date FROM study_rollup"
)

# --- cleaning -------------------------------------------------------------------------
DROP_SOFT_DELETED = f"SELECT {SCHOOL_COLS_OUT} FROM schools WHERE is_delete = false"
COERCE_TIMESTAMPS = "SELECT id, timezone('UTC', active_date) AS active_date, timezone('UTC', expired_date) AS expired_date FROM schools"
DROP_TEST_ACCOUNTS = with_pipeline(
    "SELECT id, name FROM school_flags WHERE reason IS NULL OR reason NOT IN ('soft_deleted', 'nama_dummy')"
)
DROP_REVERSED_CONTRACTS = with_pipeline(
    "SELECT id, timezone('UTC', active_date) AS active_date, timezone('UTC', expired_date) AS expired_date "
    "FROM school_flags WHERE reason IS NULL OR reason = 'durasi_zero'"
)
DROP_ZERO_DAY_CONTRACTS = with_pipeline(
    "SELECT id, timezone('UTC', active_date) AS active_date, timezone('UTC', expired_date) AS expired_date "
    "FROM school_flags WHERE reason IS NULL"
)
NPSN_DUPLICATE_FLAG = with_pipeline("SELECT id, npsn, npsn_duplicate_flag FROM clean_schools")
CLEAN_SCHOOLS = with_pipeline(f"SELECT {SCHOOL_COLS_OUT}, npsn_duplicate_flag FROM clean_schools")
SCHOOL_QUARANTINE = with_pipeline("SELECT id, name, reason FROM school_flags WHERE reason IS NOT NULL")
CLEAN_USER_COUNTS = with_pipeline(
    "SELECT school_id, user_type_id, user_count, active_count, dummy_count, "
    "timezone('UTC', last_active_max) AS last_active_max, real_users FROM clean_user_counts"
)
DROP_FUTURE_ACTIVITY = with_pipeline(
    "SELECT school_id, users_tracked, timezone('UTC', school_last_active) AS school_last_active, "
    "timezone('UTC', school_first_active) AS school_first_active FROM login_clean"
)
CLEAN_STUDY_ROLLUP = with_pipeline(
    "SELECT school_id, users_with_study, total_duration_seconds, avg_duration_seconds, "
    "timezone('UTC', last_study_date) AS last_study_date, study_hours FROM study_clean"
)
CLEANING_REPORT = with_pipeline(
    """
SELECT 'school_master' AS "table", 'original' AS measure, count(*)::BIGINT AS value FROM school_flags
UNION ALL SELECT 'school_master', r, (SELECT count(*) FROM school_flags WHERE reason = r)::BIGINT
  FROM (VALUES ('nama_dummy'), ('kontrak_terbalik'), ('durasi_zero')) v(r)
UNION ALL SELECT 'school_master', 'clean', count(*)::BIGINT FROM clean_schools
UNION ALL SELECT 'user_counts', 'original', count(*)::BIGINT FROM user_counts
UNION ALL SELECT 'user_counts', 'user_count_zero', count(*) FILTER (WHERE user_count = 0)::BIGINT FROM user_counts
UNION ALL SELECT 'user_counts', 'dummy_clamped', count(*) FILTER (WHERE user_count <> 0 AND dummy_count > user_count)::BIGINT FROM user_counts
UNION ALL SELECT 'user_counts', 'clean', count(*)::BIGINT FROM clean_user_counts
UNION ALL SELECT 'login_rollup', 'original', count(*)::BIGINT FROM login_rollup
UNION ALL SELECT 'login_rollup', 'future_date', (SELECT count(*) FROM login_rollup) - (SELECT count(*) FROM login_clean)
UNION ALL SELECT 'login_rollup', 'clean', count(*)::BIGINT FROM login_clean
UNION ALL SELECT 'study_rollup', 'original', count(*)::BIGINT FROM study_rollup
UNION ALL SELECT 'study_rollup', 'duration_zero', (SELECT count(*) FROM study_rollup) - (SELECT count(*) FROM study_clean)
UNION ALL SELECT 'study_rollup', 'clean', count(*)::BIGINT FROM study_clean
UNION ALL SELECT 'report', 'mart_rows', count(*)::BIGINT FROM mart
UNION ALL SELECT 'report', 'alerts_rows', count(*)::BIGINT FROM alerts
"""
)

# --- mart ---------------------------------------------------------------------------
USER_SUMMARY = with_pipeline("SELECT * FROM user_summary")
MART_JOIN = with_pipeline(f"SELECT {_MART_OUT} FROM mart_join")
SCHOOL_MART = with_pipeline(
    f"""SELECT {_MART_OUT}, contract_status, days_to_expire, days_since_last_active, days_since_last_study,
  customer_age_days, acquisition_year, acquisition_month, degree, users_ever_login, engagement_tier, is_ghost_school,
  churn_risk, school_size, renewal_risk_flag, mart_updated_at FROM mart"""
)
CONTRACT_METRICS = with_pipeline(
    "SELECT school_id, contract_status, days_to_expire, days_since_last_active, days_since_last_study, "
    "customer_age_days, acquisition_year, acquisition_month, renewal_risk_flag, mart_updated_at FROM mart"
)
DEGREE_LABEL = with_pipeline("SELECT school_id, degree_id, degree FROM mart")
ENGAGEMENT_SCORES = with_pipeline(
    "SELECT school_id, study_hours, users_ever_login, engagement_tier, is_ghost_school FROM mart"
)
CHURN_RISK = with_pipeline(
    "SELECT school_id, contract_status, days_to_expire, has_package, engagement_tier, churn_risk FROM mart"
)
SCHOOL_SIZE = with_pipeline("SELECT school_id, users_ever_login, school_size FROM mart")
SCHOOLS_BY_ACTIVATION = (
    "SELECT id, timezone('UTC', active_date) AS active_date, "
    "row_number() OVER (ORDER BY active_date NULLS LAST, id)::BIGINT AS position FROM schools"
)

# --- alerts ---------------------------------------------------------------------------
ALERT_RENEWAL_URGENT = with_pipeline(f"SELECT {_ALERT_OUT} FROM alerts WHERE rule_rank = 1")
ALERT_RENEWAL_WARNING = with_pipeline(f"SELECT {_ALERT_OUT} FROM alerts WHERE rule_rank = 2")
ALERT_GHOST_SCHOOL = with_pipeline(f"SELECT {_ALERT_OUT} FROM alerts WHERE rule_rank = 3")
ALERT_CHURN_CRITICAL = with_pipeline(f"SELECT {_ALERT_OUT} FROM alerts WHERE rule_rank = 4")
ALERTS = with_pipeline(f"SELECT {_ALERT_OUT} FROM alerts")
TOP_ALERTS = with_pipeline(
    f"SELECT row_number() OVER (ORDER BY {_ALERT_ORDER})::INTEGER AS position, {_ALERT_OUT} "
    f"FROM alerts ORDER BY {_ALERT_ORDER} LIMIT 10"
)
ALERT_FILTER = with_pipeline(f"SELECT {_ALERT_OUT} FROM alerts WHERE severity IN ('HIGH', 'CRITICAL')")
DEDUPE_ALERTS = ALERT_FILTER
ALERT_PAGE = with_pipeline(
    f"""SELECT position, school_id, school_name, alert_type, severity, days_to_expire, alert_message,
  least(total, 100)::BIGINT AS shown, total::BIGINT AS total, total > 100 AS truncated
FROM (SELECT *, row_number() OVER (ORDER BY {_ALERT_ORDER})::INTEGER AS position, count(*) OVER () AS total
      FROM alerts WHERE severity IN ('HIGH', 'CRITICAL'))
WHERE position <= 100"""
)
ALERT_LABELS = with_pipeline(
    """SELECT school_id, alert_type,
  CASE severity WHEN 'CRITICAL' THEN '🔴' WHEN 'HIGH' THEN '🟠' WHEN 'MEDIUM' THEN '🟡' ELSE '⚪' END AS severity_icon,
  CASE alert_type WHEN 'RENEWAL_URGENT' THEN '⏰ Renewal Urgent' WHEN 'RENEWAL_WARNING' THEN '🔔 Renewal Warning'
       WHEN 'GHOST_SCHOOL' THEN '👻 Ghost School' WHEN 'CHURN_CRITICAL' THEN '💀 Churn Critical' ELSE alert_type END AS type_label,
  coalesce(total_real_users, 0)::BIGINT AS users,
  CASE WHEN days_to_expire IS NULL THEN '—'
       WHEN days_to_expire >= 0 THEN 'Expire ' || days_to_expire::VARCHAR || ' hari lagi'
       ELSE 'Expired ' || (-days_to_expire)::VARCHAR || ' hari lalu' END AS expiry_text
FROM alerts"""
)

# --- digest -------------------------------------------------------------------------
DIGEST_SUMMARY = with_pipeline(
    """SELECT count(*)::BIGINT AS total_schools,
  count(*) FILTER (WHERE contract_status = 'aktif')::BIGINT AS aktif,
  count(*) FILTER (WHERE contract_status = 'expired')::BIGINT AS expired,
  count(*) FILTER (WHERE is_ghost_school)::BIGINT AS ghost_schools,
  coalesce(sum(coalesce(total_real_users, 0)), 0)::BIGINT AS total_real_users,
  coalesce(sum(users_ever_login), 0)::BIGINT AS users_ever_login
FROM mart"""
)
ALERT_SEVERITY_COUNTS = with_pipeline(
    """SELECT v.severity, (SELECT count(*) FROM alerts a WHERE a.severity = v.severity)::BIGINT AS alerts
FROM (VALUES ('CRITICAL'), ('HIGH'), ('MEDIUM')) v(severity)"""
)
RENEWAL_HORIZON_COUNTS = with_pipeline(
    """SELECT h.horizon_days::INTEGER AS horizon_days,
  (SELECT count(*) FROM mart WHERE days_to_expire BETWEEN 0 AND h.horizon_days)::BIGINT AS schools
FROM (VALUES (30), (60), (90)) h(horizon_days)"""
)
ENGAGEMENT_DISTRIBUTION = with_pipeline(
    """SELECT v.position::INTEGER AS position, v.tier AS engagement_tier,
  (SELECT count(*) FROM mart WHERE engagement_tier = v.tier)::BIGINT AS schools
FROM (VALUES (1, 'High'), (2, 'Medium'), (3, 'Low'), (4, 'Ghost')) v(position, tier)"""
)
CHURN_DISTRIBUTION = with_pipeline(
    """SELECT v.position::INTEGER AS position, v.risk AS churn_risk,
  (SELECT count(*) FROM mart WHERE churn_risk = v.risk)::BIGINT AS schools
FROM (VALUES (1, 'Critical'), (2, 'High'), (3, 'Medium'), (4, 'Low')) v(position, risk)"""
)

# --- messages -------------------------------------------------------------------------
_MD = "'([_*\\[\\]()~`>#+\\-=|{}.!])'"


def _escape(col: str) -> str:
    return f"regexp_replace(coalesce({col}, ''), {_MD}, '\\\\\\1', 'g')"


ESCAPE_ALERT_TEXT = with_pipeline(
    f"""SELECT school_id, alert_type, {_escape('school_name')} AS name_md, {_escape('degree')} AS degree_md,
  {_escape('school_type')} AS type_md, {_escape('alert_message')} AS message_md FROM alerts"""
)
ALERT_NOTIFICATIONS = with_pipeline(
    f"""SELECT school_id, alert_type,
  '*' || {_escape('school_name')} || '* \\(' || {_escape('degree')} || ', ' || {_escape('school_type')} || '\\)' || chr(10) ||
  '   ⏰ ' || coalesce(days_to_expire::VARCHAR, '—') || ' days left \\- ' ||
  CASE WHEN coalesce(total_real_users, 0) > 0 THEN '👥' ELSE '👻' END || ' ' ||
  coalesce(total_real_users, 0)::VARCHAR || ' users \\- ' || engagement_tier || chr(10) ||
  '   → ' || {_escape('alert_message')} AS text
FROM alerts"""
)

# --- serving (default selection) ----------------------------------------------------
FACET_FILTER = with_pipeline("SELECT school_id, contract_status, degree, school_type, engagement_tier FROM selected")
SCHOOL_SEARCH = with_pipeline(
    """SELECT school_id, school_name, degree, school_type, contract_status, days_to_expire, total_real_users,
  study_hours, engagement_tier, churn_risk, acquisition_year, count(*) OVER ()::BIGINT AS matches FROM selected"""
)
PORTFOLIO_KPIS = with_pipeline(
    """SELECT count(*) FILTER (WHERE contract_status = 'aktif')::BIGINT AS active_schools,
  count(*) FILTER (WHERE contract_status = 'expired')::BIGINT AS expired_schools,
  count(*) FILTER (WHERE is_ghost_school)::BIGINT AS ghost_schools,
  count(*) FILTER (WHERE engagement_tier = 'High')::BIGINT AS high_engagement,
  count(*) FILTER (WHERE days_to_expire BETWEEN 0 AND 30)::BIGINT AS expiring_30_days,
  coalesce(sum(users_ever_login), 0)::BIGINT AS users_ever_login
FROM selected"""
)
STATUS_SHARE = with_pipeline(
    """SELECT contract_status, count(*)::BIGINT AS schools,
  count(*)::DOUBLE / (SELECT count(*) FROM selected)::DOUBLE AS share,
  (SELECT count(*) FROM selected)::BIGINT AS total_schools
FROM selected GROUP BY contract_status"""
)
TYPE_BY_STATUS = with_pipeline(
    "SELECT school_type, contract_status, count(*)::BIGINT AS schools FROM selected GROUP BY school_type, contract_status"
)
DEGREE_BY_STATUS = with_pipeline(
    """SELECT degree, contract_status,
  (CASE degree WHEN 'SD' THEN 1 WHEN 'SMP' THEN 2 WHEN 'SMA/SMK' THEN 3 WHEN 'Lainnya' THEN 4 END)::INTEGER AS degree_rank,
  count(*)::BIGINT AS schools
FROM selected GROUP BY degree, contract_status"""
)
FACET_VALUES = with_pipeline(
    """SELECT 'degree' AS facet, degree AS value, row_number() OVER (ORDER BY degree COLLATE "C")::INTEGER AS position
FROM (SELECT DISTINCT degree FROM mart WHERE degree IS NOT NULL)
UNION ALL
SELECT 'alert_type', alert_type, row_number() OVER (ORDER BY r)::INTEGER
FROM (SELECT alert_type, min(rule_rank) AS r FROM alerts GROUP BY alert_type)"""
)
ACQUISITION_COHORTS = with_pipeline(
    """SELECT acquisition_year, count(*)::BIGINT AS schools FROM selected
WHERE acquisition_year >= 2021 GROUP BY acquisition_year"""
)
ACQUISITION_BY_TYPE = with_pipeline(
    """SELECT acquisition_year, school_type, count(*)::BIGINT AS schools FROM selected
WHERE acquisition_year >= 2021 AND school_type IS NOT NULL GROUP BY acquisition_year, school_type"""
)
CHURN_RATE_BY_TYPE = with_pipeline(
    """SELECT school_type,
  round_even(100::DOUBLE * (count(*) FILTER (WHERE contract_status = 'expired'))::DOUBLE / count(*)::DOUBLE * 10, 0) / 10
    AS churn_pct
FROM selected WHERE school_type IS NOT NULL GROUP BY school_type"""
)
FILTERED_TIER_COUNTS = with_pipeline(
    "SELECT engagement_tier, count(*)::BIGINT AS schools FROM selected GROUP BY engagement_tier"
)
FILTERED_CHURN_COUNTS = with_pipeline(
    """SELECT v.position::INTEGER AS position, v.risk AS churn_risk,
  (SELECT count(*) FROM selected WHERE churn_risk = v.risk)::BIGINT AS schools
FROM (VALUES (1, 'Critical'), (2, 'High'), (3, 'Medium'), (4, 'Low')) v(position, risk)"""
)
TOP_STUDY_HOURS = with_pipeline(
    """SELECT row_number() OVER (ORDER BY study_hours DESC, active_date NULLS LAST, school_id)::INTEGER AS rank,
  school_id, school_name, degree, study_hours, total_real_users, substr(school_name, 1, 30) AS label
FROM selected WHERE study_hours > 0
ORDER BY study_hours DESC, active_date NULLS LAST, school_id LIMIT 15"""
)

# --- lake and published outputs (row counts) ----------------------------------------------
USERS_TABLE = (
    "SELECT id, school_id, user_type_id, active, dummy, timezone('UTC', last_active) AS last_active FROM users"
)
LAKE_SCAN = with_pipeline(
    """SELECT 'school_master' AS name, count(*)::BIGINT AS rows FROM schools
UNION ALL SELECT 'user_counts', count(*)::BIGINT FROM user_counts
UNION ALL SELECT 'login_rollup', count(*)::BIGINT FROM login_rollup
UNION ALL SELECT 'study_rollup', count(*)::BIGINT FROM study_rollup"""
)
TRANSFORM_PUBLISH = with_pipeline(
    """SELECT 'mart' AS output, count(*)::BIGINT AS rows FROM mart
UNION ALL SELECT 'alerts', count(*)::BIGINT FROM alerts
UNION ALL SELECT 'digest', 1::BIGINT
UNION ALL SELECT 'transform_report', 1::BIGINT"""
)
PUBLISHED_SCAN = with_pipeline(
    """SELECT 'mart' AS output, count(*)::BIGINT AS rows FROM mart
UNION ALL SELECT 'alerts', count(*)::BIGINT FROM alerts
UNION ALL SELECT 'digest', 1::BIGINT"""
)
DAILY_RUN = """SELECT * FROM (VALUES ('extract', 1, 'ok'), ('transform', 2, 'ok'), ('notify', 3, 'ok')) v(stage, position, status)"""
MART_CSV_EXPORT = with_pipeline(
    """SELECT 'school_id,degree_id,school_name,address,phone_number,email,has_package,school_code,school_type,'
  || 'active_date,expired_date,active_curriculumn,npsn,onboard,is_ambasador,is_delete,npsn_duplicate_flag,'
  || 'total_users,total_real_users,total_dummy,dummy_pct,real_siswa,total_siswa,real_guru,total_guru,'
  || 'school_last_active,school_first_active,users_tracked,users_with_study,study_hours,total_duration_seconds,'
  || 'last_study_date,contract_status,days_to_expire,days_since_last_active,days_since_last_study,'
  || 'customer_age_days,acquisition_year,acquisition_month,degree,users_ever_login,engagement_tier,'
  || 'is_ghost_school,churn_risk,school_size,renewal_risk_flag,mart_updated_at' AS header,
  count(*)::BIGINT AS rows FROM mart"""
)
ALERTS_CSV_EXPORT = with_pipeline(
    """SELECT 'school_id,school_name,degree,school_type,days_to_expire,engagement_tier,total_real_users,'
  || 'alert_type,severity,alert_message,generated_at' AS header, count(*)::BIGINT AS rows FROM alerts"""
)
SEARCH_CSV_EXPORT = with_pipeline(
    """SELECT 'school_name,degree,school_type,contract_status,days_to_expire,total_real_users,study_hours,'
  || 'engagement_tier,churn_risk,acquisition_year' AS header, count(*)::BIGINT AS rows FROM selected"""
)

# --- single rules and scores ---------------------------------------------------------
DROP_NONPOSITIVE_STUDY = with_pipeline(
    "SELECT school_id, users_with_study, total_duration_seconds, avg_duration_seconds, "
    "timezone('UTC', last_study_date) AS last_study_date FROM study_clean"
)
STUDY_HOURS = with_pipeline("SELECT school_id, total_duration_seconds, study_hours FROM study_clean")
CONTRACT_STATUS = with_pipeline("SELECT school_id, timezone('UTC', expired_date) AS expired_date, contract_status FROM mart")
DAY_METRICS = with_pipeline(
    "SELECT school_id, days_to_expire, days_since_last_active, days_since_last_study, customer_age_days FROM mart"
)
ACQUISITION_PERIOD = with_pipeline(
    "SELECT school_id, timezone('UTC', active_date) AS active_date, acquisition_year, acquisition_month FROM mart"
)
ACTIVITY_DEFAULTS = with_pipeline("SELECT school_id, users_tracked, users_ever_login, study_hours FROM mart")
ENGAGEMENT_TIER = with_pipeline(
    "SELECT school_id, study_hours, users_ever_login, days_since_last_active, engagement_tier FROM mart"
)
GHOST_FLAG = with_pipeline("SELECT school_id, contract_status, engagement_tier, is_ghost_school FROM mart")
RENEWAL_RISK_FLAG = with_pipeline("SELECT school_id, contract_status, days_to_expire, renewal_risk_flag FROM mart")
RUN_STAMP = with_pipeline(
    """SELECT 'mart' AS "table", mart_updated_at AS stamp, count(*)::BIGINT AS rows FROM mart GROUP BY mart_updated_at
UNION ALL SELECT 'alerts', generated_at, count(*)::BIGINT FROM alerts GROUP BY generated_at"""
)
RENEWAL_PIPELINE = RENEWAL_HORIZON_COUNTS
DIGEST_JSON_EXPORT = with_pipeline(
    """SELECT 'digest' AS document, (SELECT count(*) FROM mart)::BIGINT AS schools,
  least((SELECT count(*) FROM alerts), 10)::BIGINT AS items
UNION ALL SELECT 'transform_report', (SELECT count(*) FROM mart)::BIGINT, (SELECT count(*) FROM alerts)::BIGINT"""
)
STALE_ACTIVITY = with_pipeline(
    """SELECT school_id, school_name, timezone('UTC', school_last_active) AS school_last_active, days_since_last_active, study_hours,
  timezone('UTC', last_study_date) AS last_study_date, days_since_last_study
FROM mart WHERE contract_status = 'aktif' AND days_since_last_active > 90 AND study_hours > 0"""
)
COHORT_RETENTION = with_pipeline(
    """SELECT acquisition_year, schools, active_schools, recent_login_schools,
  active_schools / schools AS active_share, recent_login_schools / schools AS recent_login_share
FROM (SELECT acquisition_year, count(*) AS schools, count(*) FILTER (contract_status = 'aktif') AS active_schools,
  count(*) FILTER (days_since_last_active <= 90) AS recent_login_schools FROM mart WHERE acquisition_year IS NOT NULL GROUP BY 1)"""
)
USAGE_TREND = with_pipeline(
    """SELECT m.school_id, m.days_to_expire,
  (SELECT count(DISTINCT l.user_id) FROM logins l JOIN users u ON u.id = l.user_id WHERE u.school_id = m.school_id AND u.dummy = false
    AND l.last_active <= TIMESTAMPTZ '2024-01-31 12:00:00+00' AND l.last_active > TIMESTAMPTZ '2024-01-31 12:00:00+00' - INTERVAL 2184 HOUR) AS login_users_recent,
  (SELECT count(DISTINCT l.user_id) FROM logins l JOIN users u ON u.id = l.user_id WHERE u.school_id = m.school_id AND u.dummy = false
    AND l.last_active <= TIMESTAMPTZ '2024-01-31 12:00:00+00' - INTERVAL 2184 HOUR AND l.last_active > TIMESTAMPTZ '2024-01-31 12:00:00+00' - INTERVAL 4368 HOUR) AS login_users_earlier,
  coalesce((SELECT sum(s.duration) FROM study_sessions s JOIN users u ON u.id = s.user_id WHERE u.school_id = m.school_id AND u.dummy = false
    AND s.created_at <= TIMESTAMPTZ '2024-01-31 12:00:00+00' AND s.created_at > TIMESTAMPTZ '2024-01-31 12:00:00+00' - INTERVAL 2184 HOUR), 0) AS study_seconds_recent,
  coalesce((SELECT sum(s.duration) FROM study_sessions s JOIN users u ON u.id = s.user_id WHERE u.school_id = m.school_id AND u.dummy = false
    AND s.created_at <= TIMESTAMPTZ '2024-01-31 12:00:00+00' - INTERVAL 2184 HOUR AND s.created_at > TIMESTAMPTZ '2024-01-31 12:00:00+00' - INTERVAL 4368 HOUR), 0) AS study_seconds_earlier
FROM mart m WHERE m.contract_status = 'aktif'"""
)
SOURCE_AUDIT = """WITH facts AS (
  SELECT 'schools' AS "table", 'repeated_id' AS "check", (SELECT count(*) FROM schools WHERE id IN (SELECT id FROM schools GROUP BY id HAVING count(*) > 1)) AS failed_rows
  UNION ALL SELECT 'users', 'repeated_id', (SELECT count(*) FROM users WHERE id IN (SELECT id FROM users GROUP BY id HAVING count(*) > 1))
  UNION ALL SELECT 'users', 'no_school', (SELECT count(*) FROM users WHERE school_id IS NULL OR school_id <= 0)
  UNION ALL SELECT 'users', 'unknown_school', (SELECT count(*) FROM users WHERE school_id > 0 AND school_id NOT IN (SELECT id FROM schools))
  UNION ALL SELECT 'logins', 'unknown_user', (SELECT count(*) FROM logins WHERE user_id NOT IN (SELECT id FROM users))
  UNION ALL SELECT 'logins', 'no_date', (SELECT count(*) FROM logins WHERE last_active IS NULL)
  UNION ALL SELECT 'logins', 'future_date', (SELECT count(*) FROM logins WHERE last_active > TIMESTAMPTZ '2024-01-31 12:00:00+00')
  UNION ALL SELECT 'logins', 'repeated_row', (SELECT count(*) FROM logins) - (SELECT count(*) FROM (SELECT DISTINCT * FROM logins))
  UNION ALL SELECT 'study_sessions', 'unknown_user', (SELECT count(*) FROM study_sessions WHERE user_id NOT IN (SELECT id FROM users))
  UNION ALL SELECT 'study_sessions', 'no_date', (SELECT count(*) FROM study_sessions WHERE created_at IS NULL)
  UNION ALL SELECT 'study_sessions', 'future_date', (SELECT count(*) FROM study_sessions WHERE created_at > TIMESTAMPTZ '2024-01-31 12:00:00+00')
  UNION ALL SELECT 'study_sessions', 'repeated_row', (SELECT count(*) FROM study_sessions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM study_sessions))
  UNION ALL SELECT 'study_sessions', 'no_duration', (SELECT count(*) FROM study_sessions WHERE duration IS NULL OR duration <= 0))
SELECT "table", "check", failed_rows, CASE "table" WHEN 'schools' THEN (SELECT count(*) FROM schools) WHEN 'users' THEN (SELECT count(*) FROM users)
  WHEN 'logins' THEN (SELECT count(*) FROM logins) ELSE (SELECT count(*) FROM study_sessions) END AS total_rows FROM facts"""

# --- several clocks and selections at once ------------------------------------------------

SELECTION_CUBE = with_pipeline(
    """SELECT contract_status, degree, school_type, engagement_tier, churn_risk, acquisition_year, count(*)::BIGINT AS schools,
  count(*) FILTER (WHERE is_ghost_school)::BIGINT AS ghost_schools,
  count(*) FILTER (WHERE days_to_expire BETWEEN 0 AND 30)::BIGINT AS expiring_30_days,
  count(*) FILTER (WHERE days_to_expire BETWEEN 0 AND 60)::BIGINT AS expiring_60_days,
  count(*) FILTER (WHERE days_to_expire BETWEEN 0 AND 90)::BIGINT AS expiring_90_days,
  sum(users_ever_login)::BIGINT AS users_ever_login, sum(coalesce(total_real_users, 0))::BIGINT AS total_real_users
FROM mart GROUP BY contract_status, degree, school_type, engagement_tier, churn_risk, acquisition_year"""
)

_DAY_BEFORE = "TIMESTAMPTZ '2024-01-30 12:00:00+00'"


def _known_then(table: str, column: str) -> str:
    return f"(SELECT * FROM {table} WHERE NOT coalesce({column} > {_DAY_BEFORE} AND {column} <= {AS_OF}, false))"


def _night_before(sql: str) -> str:
    """The same statement at the clock of the night before, over what was known then."""
    then = sql.replace(AS_OF, _DAY_BEFORE)
    then = then.replace("FROM logins l", f"FROM {_known_then('logins', 'last_active')} l")
    return then.replace("FROM study_sessions s", f"FROM {_known_then('study_sessions', 'created_at')} s")


_ALERTS_BEFORE = _night_before(with_pipeline("SELECT school_id, alert_type, severity FROM alerts"))
ALERT_CHANGES = f"""
SELECT school_id, alert_type, coalesce(n.severity, b.severity) AS severity,
  CASE WHEN b.severity IS NULL THEN 'new' WHEN n.severity IS NULL THEN 'resolved' ELSE 'continuing' END AS change,
  m.school_name, m.days_to_expire
FROM ({with_pipeline("SELECT school_id, alert_type, severity FROM alerts")}) n
FULL JOIN ({_ALERTS_BEFORE}) b USING (school_id, alert_type)
JOIN ({with_pipeline("SELECT school_id, school_name, days_to_expire FROM mart")}) m USING (school_id)
"""
RUN_RELEASES = f"""
SELECT timezone('UTC', {AS_OF}) AS clock, output, rows, true AS is_current FROM ({TRANSFORM_PUBLISH})
UNION ALL SELECT timezone('UTC', {_DAY_BEFORE}), output, rows, false FROM ({_night_before(TRANSFORM_PUBLISH)})"""

_AGE = "(a.{date} IS NOT NULL AND " + days_sql(AS_OF, "a.{date}") + " BETWEEN 0 AND 90)"
ACCOUNT_USAGE = with_pipeline(
    f"""SELECT school_id, role, count(*)::BIGINT AS accounts, count(*) FILTER (logged_in)::BIGINT AS logged_in,
  count(*) FILTER (studied)::BIGINT AS studied, count(*) FILTER (recent_login OR recent_study)::BIGINT AS recently_used,
  count(*) FILTER (NOT logged_in AND NOT studied)::BIGINT AS never_used
FROM (SELECT school_id, CASE WHEN user_type_id = 1 THEN 'siswa' WHEN user_type_id IN (4, 5) THEN 'guru' ELSE 'lainnya' END AS role,
    id IN (SELECT user_id FROM logins) AS logged_in,
    id IN (SELECT user_id FROM study_sessions WHERE duration > 0) AS studied,
    id IN (SELECT user_id FROM logins a WHERE {_AGE.format(date="last_active")}) AS recent_login,
    id IN (SELECT user_id FROM study_sessions a WHERE duration > 0 AND {_AGE.format(date="created_at")}) AS recent_study
  FROM users WHERE dummy = false AND school_id IN (SELECT id FROM clean_schools))
GROUP BY school_id, role"""
)
