"""The dashboard's counts for every selection at once.

The cube has one row for each combination of status, degree, school type, tier, churn risk and
acquisition year that occurs, with measures that can be added up. It is small, whatever the
number of schools: a panel for any selection filters the cube's rows and adds them up, and
never reads the mart. ``serving.facet_filter`` selects from the cube as it does from the mart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from renewal_radar.functions.expressions import count_where, round_half_even, sum_or_zero
from renewal_radar.operators.alerts import ALERT_TYPES
from renewal_radar.operators.serving import DEFAULT_SELECTION, Selection, facet_filter
from renewal_radar.settings import CHURN_RISKS, DEFAULT_SETTINGS, STATUS_ACTIVE, STATUS_EXPIRED, Settings

KEYS = ("contract_status", "degree", "school_type", "engagement_tier", "churn_risk", "acquisition_year")
#: Days ahead of the three expiry counts.
HORIZONS = (30, 60, 90)


def selection_cube(mart: DataFrame) -> DataFrame:
    """The cube of a mart: schools, ghost schools, contracts that end soon, and users, for each combination of the keys."""
    return mart.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("schools"),
        count_where(F.col("is_ghost_school")).alias("ghost_schools"),
        *(count_where(F.col("days_to_expire").between(0, days)).alias(f"expiring_{days}_days") for days in HORIZONS),
        sum_or_zero(F.col("users_ever_login")).alias("users_ever_login"),
        sum_or_zero(F.coalesce("total_real_users", F.lit(0))).alias("total_real_users"),
    )


def _schools(condition: Column | None = None) -> Column:
    return sum_or_zero(F.col("schools") if condition is None else F.when(condition, F.col("schools")))


def _is(column: str, value: str) -> Column:
    return F.col(column) == F.lit(value)


def summary(cube: DataFrame) -> DataFrame:
    """The digest's headline counts."""
    return cube.agg(
        _schools().alias("total_schools"),
        _schools(_is("contract_status", STATUS_ACTIVE)).alias("aktif"),
        _schools(_is("contract_status", STATUS_EXPIRED)).alias("expired"),
        *(sum_or_zero(F.col(c)).alias(c) for c in ("ghost_schools", "total_real_users", "users_ever_login")),
    )


def kpis(cube: DataFrame, selection: Selection = DEFAULT_SELECTION) -> DataFrame:
    """The six headline numbers of a selection."""
    return facet_filter(cube, selection).agg(
        _schools(_is("contract_status", STATUS_ACTIVE)).alias("active_schools"),
        _schools(_is("contract_status", STATUS_EXPIRED)).alias("expired_schools"),
        sum_or_zero(F.col("ghost_schools")).alias("ghost_schools"),
        _schools(_is("engagement_tier", "High")).alias("high_engagement"),
        sum_or_zero(F.col("expiring_30_days")).alias("expiring_30_days"),
        sum_or_zero(F.col("users_ever_login")).alias("users_ever_login"),
    )


def alert_counts(cube: DataFrame) -> DataFrame:
    """Alerts for each type, zeros included: alert_type and alerts."""
    soon, later = F.col("expiring_30_days"), F.col("expiring_90_days")
    critical = F.when(_is("churn_risk", "Critical"), F.col("schools"))
    counts = dict(zip(ALERT_TYPES, (soon, later - soon, F.col("ghost_schools"), critical)))
    row = cube.agg(*(sum_or_zero(count).alias(name) for name, count in counts.items()))
    return stacked(row, "alert_type", "alerts")


def stacked(row: DataFrame, name: str, value: str) -> DataFrame:
    """A row for each column of a single row: the column's name and its number."""
    pairs = F.array(*(F.struct(F.lit(c).alias(name), F.col(c).alias(value)) for c in row.columns))
    return row.select(F.inline(pairs))


def schools_by(cube: DataFrame, *keys: str, selection: Selection = DEFAULT_SELECTION) -> DataFrame:
    """Selected schools for each combination of ``keys`` that occurs."""
    return facet_filter(cube, selection).groupBy(*keys).agg(_schools().alias("schools"))


def figures(cube: DataFrame, selection: Selection = DEFAULT_SELECTION, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Every panel that counts schools or users: panel, item, series and value, one row for each figure."""

    def panel(name: str, counts: DataFrame, item: str, series: str | None = None, value: str = "schools") -> DataFrame:
        second = F.col(series).cast("string") if series else F.lit("")
        return counts.select(F.lit(name).alias("panel"), F.col(item).cast("string").alias("item"), second.alias("series"), F.col(value).cast("double").alias("value"))

    def by(*keys: str) -> DataFrame:
        return schools_by(cube, *keys, selection=selection)

    risks = facet_filter(cube, selection).agg(*(_schools(_is("churn_risk", risk)).alias(risk) for risk in CHURN_RISKS))
    horizons = cube.agg(*(sum_or_zero(F.col(f"expiring_{days}_days")).alias(str(days)) for days in HORIZONS))
    recent = F.col("acquisition_year") >= settings.cohort_from_year
    expired = _schools(_is("contract_status", STATUS_EXPIRED))
    rates = facet_filter(cube, selection).where("school_type IS NOT NULL").groupBy("school_type")
    parts = [
        panel("digest_summary", stacked(summary(cube), "item", "n"), "item", value="n"),
        panel("portfolio_kpis", stacked(kpis(cube, selection), "item", "n"), "item", value="n"),
        panel("status_share", by("contract_status"), "contract_status"),
        panel("type_by_status", by("school_type", "contract_status"), "school_type", "contract_status"),
        panel("degree_by_status", by("degree", "contract_status"), "degree", "contract_status"),
        panel("filtered_churn_counts", stacked(risks, "item", "schools"), "item"),
        panel("filtered_tier_counts", by("engagement_tier"), "engagement_tier"),
        panel("acquisition_cohorts", by("acquisition_year").where(recent), "acquisition_year"),
        panel("acquisition_by_type", by("acquisition_year", "school_type").where(recent & F.col("school_type").isNotNull()), "acquisition_year", "school_type"),
        panel("churn_rate_by_type", rates.agg(round_half_even(100.0 * expired / _schools(), 1).alias("pct")), "school_type", value="pct"),
        panel("renewal_horizon_counts", stacked(horizons, "item", "schools"), "item"),
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
