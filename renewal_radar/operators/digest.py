"""The daily digest: headline counts, alert counts, renewal horizon, distributions, top alerts.

Every count over the mart comes out of a single global aggregate (partial
counts per task, one merge), and the alert counts out of another; the
digest is their one-row combination. Zero-filled label lists are built from
the constant label sets, so absent labels still get a row with 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from renewal_radar.functions.expressions import combine_rows, count_where, sum_or_zero
from renewal_radar.operators.alerts import top_alerts
from renewal_radar.schemas import PUBLISHED_ALERT_COLUMNS
from renewal_radar.settings import (
    CHURN_RISKS,
    DEFAULT_SETTINGS,
    ENGAGEMENT_TIERS,
    SEVERITIES,
    STATUS_ACTIVE,
    STATUS_EXPIRED,
    Settings,
)


def _stack(agg_row: DataFrame, key: str, labels, value: str, position: bool) -> DataFrame:
    """Turn one row of per-label counts (columns ``c0, c1, ...``) into one row per label."""
    structs = []
    for i, label in enumerate(labels):
        fields = [F.lit(label).alias(key), F.col(f"c{i}").cast("long").alias(value)]
        if position:
            fields.insert(0, F.lit(i + 1).cast("int").alias("position"))
        structs.append(F.struct(*fields))
    return agg_row.select(F.inline(F.array(*structs)))


def _summary_columns() -> list[Column]:
    status = F.col("contract_status")
    return [
        F.count(F.lit(1)).alias("total_schools"),
        count_where(status == F.lit(STATUS_ACTIVE)).alias("aktif"),
        count_where(status == F.lit(STATUS_EXPIRED)).alias("expired"),
        count_where(F.col("is_ghost_school")).alias("ghost_schools"),
        sum_or_zero(F.coalesce(F.col("total_real_users"), F.lit(0))).alias("total_real_users"),
        sum_or_zero(F.col("users_ever_login")).alias("users_ever_login"),
    ]


def digest_summary(mart: DataFrame) -> DataFrame:
    """Schools, active, expired, ghost, real users (NULL as 0) and users who ever logged in; zeros on an empty mart."""
    return mart.agg(*_summary_columns())


def alert_severity_counts(alerts_df: DataFrame) -> DataFrame:
    """Alert rows per severity (CRITICAL, HIGH, MEDIUM), zero-filled."""
    row = alerts_df.agg(*[count_where(F.col("severity") == F.lit(s)).alias(f"c{i}") for i, s in enumerate(SEVERITIES)])
    return _stack(row, "severity", SEVERITIES, "alerts", position=False)


def _horizon_count(h: int) -> Column:
    return count_where(F.col("days_to_expire").between(0, h))


def renewal_horizon_counts(mart: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Schools whose contract ends within 0..h days, for each horizon h (cumulative)."""
    row = mart.agg(*[_horizon_count(h).alias(f"c{i}") for i, h in enumerate(settings.renewal_horizons)])
    stacked = _stack(row, "horizon_days", settings.renewal_horizons, "schools", position=False)
    return stacked.select(F.col("horizon_days").cast("int"), "schools")


def label_distribution(df: DataFrame, column: str, labels: tuple[str, ...]) -> DataFrame:
    """Rows per label in the given order, zero-filled, with ``position``."""
    row = df.agg(*[count_where(F.col(column) == F.lit(v)).alias(f"c{i}") for i, v in enumerate(labels)])
    return _stack(row, column, labels, "schools", position=True)


def engagement_distribution(mart: DataFrame) -> DataFrame:
    return label_distribution(mart, "engagement_tier", ENGAGEMENT_TIERS)


def churn_distribution(mart: DataFrame) -> DataFrame:
    return label_distribution(mart, "churn_risk", CHURN_RISKS)


def daily_digest(mart: DataFrame, alerts_df: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The digest as one nested row: summary, alert counts, renewal pipeline, tiers, risks, top alerts."""
    tiers = [count_where(F.col("engagement_tier") == F.lit(t)).alias(f"t_{t}") for t in ENGAGEMENT_TIERS]
    risks = [count_where(F.col("churn_risk") == F.lit(r)).alias(f"r_{r}") for r in CHURN_RISKS]
    horizons = [_horizon_count(h).alias(f"h_{h}") for h in settings.renewal_horizons]
    mart_row = mart.agg(*_summary_columns(), *tiers, *risks, *horizons)
    alert_row = alerts_df.agg(*[count_where(F.col("severity") == F.lit(s)).alias(f"s_{s}") for s in SEVERITIES])
    top = top_alerts(alerts_df, settings.digest_top_alerts)
    top_row = top.agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("position", *PUBLISHED_ALERT_COLUMNS))),
            lambda x: F.struct(*[x[c].alias(c) for c in PUBLISHED_ALERT_COLUMNS]),
        ).alias("top_alerts")
    )
    combined = combine_rows(mart_row, alert_row, top_row)
    summary_names = ["total_schools", "aktif", "expired", "ghost_schools", "total_real_users", "users_ever_login"]
    return combined.select(
        F.lit(settings.run_stamp).alias("generated_at"),
        F.struct(*[F.col(c) for c in summary_names]).alias("summary"),
        F.struct(*[F.col(f"s_{s}").alias(s) for s in SEVERITIES]).alias("alerts_count"),
        F.struct(*[F.col(f"h_{h}").alias(f"expire_{h}_days") for h in settings.renewal_horizons]).alias(
            "renewal_pipeline"
        ),
        F.struct(*[F.col(f"t_{t}").alias(t) for t in ENGAGEMENT_TIERS]).alias("engagement"),
        F.struct(*[F.col(f"r_{r}").alias(r) for r in CHURN_RISKS]).alias("churn_risk"),
        "top_alerts",
    )
