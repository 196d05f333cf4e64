"""Dashboard panels: selection, search, KPIs, breakdowns, top lists and the alert screen.

Each panel is a function from the stored mart (or alerts) and a
``Selection`` to a small DataFrame. Filters are plain ``isin`` predicates,
so Spark pushes them into the Parquet scan of the stored mart; every count
is a ``groupBy`` with map-side partial aggregation, and the top lists use a
bounded top-k (``orderBy(...).limit(n)``) rather than a global sort.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from renewal_radar.functions import classifiers as C
from renewal_radar.functions.expressions import count_where, round_half_even, sum_or_zero
from renewal_radar.functions.ordering import numbered
from renewal_radar.functions.text import prefix_chars
from renewal_radar.operators.alerts import ALERT_TYPES, alert_order
from renewal_radar.operators.digest import label_distribution
from renewal_radar.schemas import ALERT_COLUMNS
from renewal_radar.settings import (
    CHURN_RISKS,
    DEFAULT_SETTINGS,
    ENGAGEMENT_TIERS,
    SCHOOL_TYPES,
    STATUS_ACTIVE,
    STATUS_EXPIRED,
    Settings,
)


@dataclass(frozen=True)
class Selection:
    """The dashboard's four filter lists. ``degrees=None`` means every degree in the mart.

    Values compare exactly (case and spaces count); an empty list selects nothing.
    """

    statuses: tuple[str, ...] = (STATUS_ACTIVE, STATUS_EXPIRED)
    degrees: tuple[str, ...] | None = None
    types: tuple[str, ...] = SCHOOL_TYPES
    tiers: tuple[str, ...] = ENGAGEMENT_TIERS


DEFAULT_SELECTION = Selection()


def _in(column: str, values) -> Column:
    values = list(values)
    if not values:
        return F.lit(False)
    return F.col(column).isin(values)


def facet_filter(mart: DataFrame, selection: Selection = DEFAULT_SELECTION) -> DataFrame:
    """Mart schools whose status, degree, type and tier are each in their list; NULL passes no list."""
    degree_ok = F.col("degree").isNotNull() if selection.degrees is None else _in("degree", selection.degrees)
    return mart.where(
        _in("contract_status", selection.statuses) & degree_ok & _in("school_type", selection.types) & _in("engagement_tier", selection.tiers)
    )


def mart_order() -> list[Column]:
    """Mart order: contract start ascending with NULL last, then school id."""
    return [F.col("active_date").asc_nulls_last(), F.col("school_id").asc()]


SEARCH_COLUMNS = (
    "school_name",
    "degree",
    "school_type",
    "contract_status",
    "days_to_expire",
    "total_real_users",
    "study_hours",
    "engagement_tier",
    "churn_risk",
    "acquisition_year",
)


def search_pattern(text: str, literal: bool = False) -> str:
    """The case-insensitive (Unicode) Java regex for ``text``; ``literal`` quotes it."""
    body = "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E" if literal else text
    return "(?iu)" + body


def school_search(
    mart: DataFrame, text: str = "", selection: Selection = DEFAULT_SELECTION, literal: bool = False
) -> DataFrame:
    """Selected schools whose name matches ``text`` anywhere, ignoring case; with the match count.

    Empty text matches every selected school; otherwise a NULL name never
    matches. ``matches`` is a scalar subquery (a global count with one
    partial count per task), not a window over the whole result.
    """
    selected = facet_filter(mart, selection)
    if text:
        selected = selected.where(F.coalesce(F.col("school_name").rlike(search_pattern(text, literal)), F.lit(False)))
    found = selected.select("school_id", *SEARCH_COLUMNS)
    return found.withColumn("matches", found.agg(F.count(F.lit(1))).scalar())


def portfolio_kpis(mart: DataFrame, selection: Selection = DEFAULT_SELECTION) -> DataFrame:
    """Six headline numbers for the selection; zeros (never NULL) on an empty selection."""
    status = F.col("contract_status")
    return facet_filter(mart, selection).agg(
        count_where(status == F.lit(STATUS_ACTIVE)).alias("active_schools"),
        count_where(status == F.lit(STATUS_EXPIRED)).alias("expired_schools"),
        count_where(F.col("is_ghost_school")).alias("ghost_schools"),
        count_where(F.col("engagement_tier") == F.lit("High")).alias("high_engagement"),
        count_where(F.col("days_to_expire").between(0, 30)).alias("expiring_30_days"),
        sum_or_zero(F.col("users_ever_login")).alias("users_ever_login"),
    )


def status_share(mart: DataFrame, selection: Selection = DEFAULT_SELECTION) -> DataFrame:
    """Count and share per contract status present in the selection, with the selection size."""
    selected = facet_filter(mart, selection)
    counts = selected.groupBy("contract_status").agg(F.count(F.lit(1)).alias("schools"))
    total = selected.agg(F.count(F.lit(1))).scalar()
    return counts.select(
        "contract_status",
        "schools",
        (F.col("schools") / total).alias("share"),
        total.cast("long").alias("total_schools"),
    )


def type_by_status(mart: DataFrame, selection: Selection = DEFAULT_SELECTION) -> DataFrame:
    """Selected schools per (school_type, contract_status) pair that occurs."""
    return (
        facet_filter(mart, selection)
        .groupBy("school_type", "contract_status")
        .agg(F.count(F.lit(1)).alias("schools"))
    )


def degree_by_status(mart: DataFrame, selection: Selection = DEFAULT_SELECTION) -> DataFrame:
    """Selected schools per (degree, contract_status) pair, with the degree's display rank."""
    counts = facet_filter(mart, selection).groupBy("degree", "contract_status").agg(F.count(F.lit(1)).alias("schools"))
    return counts.select("degree", "contract_status", C.degree_rank(F.col("degree")).alias("degree_rank"), "schools")


def facet_values(mart: DataFrame, alerts_df: DataFrame) -> DataFrame:
    """The filter choices: degrees in the mart (code-point order) and alert types in rule order.

    Both lists are bounded by fixed label sets (four degree labels, four
    alert types), so numbering them with a window is cheap.
    """
    degrees = mart.where(F.col("degree").isNotNull()).select(F.col("degree").alias("value")).distinct()
    degree_rows = degrees.select(
        F.lit("degree").alias("facet"),
        "value",
        F.row_number().over(Window.orderBy(F.col("value").cast("binary"))).cast("int").alias("position"),
    )
    rank = F.array_position(F.array(*[F.lit(t) for t in ALERT_TYPES]), F.col("value"))
    types = alerts_df.select(F.col("alert_type").alias("value")).distinct()
    type_rows = types.select(
        F.lit("alert_type").alias("facet"),
        "value",
        F.row_number().over(Window.orderBy(rank.asc(), F.col("value"))).cast("int").alias("position"),
    )
    return degree_rows.unionByName(type_rows)


def acquisition_cohorts(mart: DataFrame, selection: Selection = DEFAULT_SELECTION, from_year: int = 2021) -> DataFrame:
    """Selected schools per acquisition year from ``from_year`` on; NULL years left out."""
    return (
        facet_filter(mart, selection)
        .where(F.col("acquisition_year") >= from_year)
        .groupBy("acquisition_year")
        .agg(F.count(F.lit(1)).alias("schools"))
    )


def acquisition_by_type(mart: DataFrame, selection: Selection = DEFAULT_SELECTION, from_year: int = 2021) -> DataFrame:
    """Selected schools per (acquisition year, school type) from ``from_year`` on; NULL keys left out."""
    return (
        facet_filter(mart, selection)
        .where((F.col("acquisition_year") >= from_year) & F.col("school_type").isNotNull())
        .groupBy("acquisition_year", "school_type")
        .agg(F.count(F.lit(1)).alias("schools"))
    )


def churn_rate_by_type(mart: DataFrame, selection: Selection = DEFAULT_SELECTION) -> DataFrame:
    """Percent of expired contracts per school type, one decimal, halves to even (uses the status)."""
    counts = (
        facet_filter(mart, selection)
        .where(F.col("school_type").isNotNull())
        .groupBy("school_type")
        .agg(count_where(F.col("contract_status") == F.lit(STATUS_EXPIRED)).alias("_expired"), F.count(F.lit(1)).alias("_all"))
    )
    pct = round_half_even(F.lit(100.0) * F.col("_expired") / F.col("_all"), 1)
    return counts.select("school_type", pct.alias("churn_pct"))


def filtered_tier_counts(mart: DataFrame, selection: Selection = DEFAULT_SELECTION) -> DataFrame:
    """Selected schools per engagement tier that occurs."""
    return facet_filter(mart, selection).groupBy("engagement_tier").agg(F.count(F.lit(1)).alias("schools"))


def filtered_churn_counts(mart: DataFrame, selection: Selection = DEFAULT_SELECTION) -> DataFrame:
    """Selected schools per churn risk, zero-filled, Critical/High/Medium/Low with positions."""
    return label_distribution(facet_filter(mart, selection), "churn_risk", CHURN_RISKS)


def top_study_hours(mart: DataFrame, selection: Selection = DEFAULT_SELECTION, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The selected schools with the most study hours (ties in mart order), with a short label."""
    order = [F.col("study_hours").desc(), *mart_order()]
    top = facet_filter(mart, selection).where(F.col("study_hours") > 0).orderBy(*order).limit(settings.top_study_schools)
    return numbered(top, order, "rank").select(
        F.col("rank").cast("int"),
        "school_id",
        "school_name",
        "degree",
        "study_hours",
        "total_real_users",
        prefix_chars(F.col("school_name"), settings.label_chars).alias("label"),
    )


# --- alert screen -------------------------------------------------------------------

DEFAULT_SEVERITIES = ("HIGH", "CRITICAL")


def alert_filter(alerts_df: DataFrame, severities=DEFAULT_SEVERITIES, types=None) -> DataFrame:
    """Alerts whose severity and type are in the lists; ``types=None`` means every type present."""
    type_ok = F.col("alert_type").isNotNull() if types is None else _in("alert_type", types)
    return alerts_df.where(_in("severity", severities) & type_ok)


def dedupe_alerts(alerts_df: DataFrame, severities=DEFAULT_SEVERITIES, types=None) -> DataFrame:
    """After filtering, keep the first row per (school_id, alert_type) in alert order.

    The window is partitioned by the pair, so each group is small (one row
    per rule and school unless an alerts table was stored twice).
    """
    filtered = alert_filter(alerts_df, severities, types)
    first = Window.partitionBy("school_id", "alert_type").orderBy(*alert_order())
    return filtered.withColumn("_rn", F.row_number().over(first)).where(F.col("_rn") == 1).select(*ALERT_COLUMNS)


def alert_page(alerts_df: DataFrame, severities=DEFAULT_SEVERITIES, types=None, page_size: int = 100) -> DataFrame:
    """The first page of de-duplicated alerts in alert order, with shown, total and truncated."""
    kept = dedupe_alerts(alerts_df, severities, types)
    page = numbered(kept.orderBy(*alert_order()).limit(page_size), alert_order(), "position")
    total = kept.agg(F.count(F.lit(1))).scalar()
    return page.withColumn("total", total).select(
        F.col("position").cast("int"),
        "school_id",
        "school_name",
        "alert_type",
        "severity",
        "days_to_expire",
        "alert_message",
        F.least(F.col("total"), F.lit(page_size)).cast("long").alias("shown"),
        F.col("total").cast("long"),
        (F.col("total") > page_size).alias("truncated"),
    )


# Severity icons and alert type labels of the alert screen.
SEVERITY_ICONS = {"CRITICAL": "🔴", "HIGH": "🟠", "MEDIUM": "🟡"}
OTHER_SEVERITY_ICON = "⚪"
TYPE_LABELS = {
    "RENEWAL_URGENT": "⏰ Renewal Urgent",
    "RENEWAL_WARNING": "🔔 Renewal Warning",
    "GHOST_SCHOOL": "👻 Ghost School",
    "CHURN_CRITICAL": "💀 Churn Critical",
}


def _lookup(column: Column, mapping: dict, otherwise: Column) -> Column:
    chain = None
    for key, label in mapping.items():
        chain = (F.when if chain is None else chain.when)(column == F.lit(key), F.lit(label))
    return chain.otherwise(otherwise)


def alert_labels(alerts_df: DataFrame) -> DataFrame:
    """Per alert: severity icon, type label, user count (NULL as 0) and days-to-expiry text."""
    days = F.col("days_to_expire")
    expiry = (
        F.when(days.isNull(), F.lit("—"))
        .when(days >= 0, F.concat(F.lit("Expire "), days.cast("string"), F.lit(" hari lagi")))
        .otherwise(F.concat(F.lit("Expired "), (-days).cast("string"), F.lit(" hari lalu")))
    )
    return alerts_df.select(
        "school_id",
        "alert_type",
        _lookup(F.col("severity"), SEVERITY_ICONS, F.lit(OTHER_SEVERITY_ICON)).alias("severity_icon"),
        _lookup(F.col("alert_type"), TYPE_LABELS, F.col("alert_type")).alias("type_label"),
        F.coalesce(F.col("total_real_users"), F.lit(0)).cast("long").alias("users"),
        expiry.alias("expiry_text"),
    )
