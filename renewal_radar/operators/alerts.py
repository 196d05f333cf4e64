"""Alert rules over the mart, the stacked alerts table and alert ordering.

The four rules are evaluated in one pass over the mart: each row builds an
array holding one struct per rule that fires, and ``inline`` turns it into
rows. One scan feeds every rule, rather than one scan per rule plus a union.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from renewal_radar.functions.expressions import false_if_null
from renewal_radar.functions.ordering import numbered
from renewal_radar.schemas import ALERT_COLUMNS
from renewal_radar.settings import DEFAULT_SETTINGS, STATUS_ACTIVE, Settings

CARRIED = ("school_id", "school_name", "degree", "school_type", "days_to_expire", "engagement_tier", "total_real_users")


@dataclass(frozen=True)
class AlertRule:
    rank: int
    alert_type: str
    severity: str

    def condition(self, settings: Settings) -> Column:
        active = F.col("contract_status") == F.lit(STATUS_ACTIVE)
        days = F.col("days_to_expire")
        if self.alert_type == "RENEWAL_URGENT":
            return active & false_if_null(days <= settings.urgent_days)
        if self.alert_type == "RENEWAL_WARNING":
            return active & false_if_null((days > settings.urgent_days) & (days <= settings.warning_days))
        if self.alert_type == "GHOST_SCHOOL":
            return false_if_null(F.col("is_ghost_school"))
        return F.col("churn_risk") == F.lit("Critical")

    def message(self) -> Column:
        if self.alert_type in ("RENEWAL_URGENT", "RENEWAL_WARNING"):
            return F.concat(F.lit("Kontrak habis dalam "), F.col("days_to_expire").cast("string"), F.lit(" hari"))
        return F.lit(MESSAGES[self.alert_type])


# The four rules in alert order: rank, type and severity.
RULES = (
    AlertRule(1, "RENEWAL_URGENT", "HIGH"),
    AlertRule(2, "RENEWAL_WARNING", "MEDIUM"),
    AlertRule(3, "GHOST_SCHOOL", "MEDIUM"),
    AlertRule(4, "CHURN_CRITICAL", "CRITICAL"),
)
RULE_BY_TYPE = {r.alert_type: r for r in RULES}
ALERT_TYPES = tuple(r.alert_type for r in RULES)

# Fixed alert texts of the two rules without a day count.
MESSAGES = {
    "GHOST_SCHOOL": "Sekolah aktif tapi tidak ada aktivitas siswa",
    "CHURN_CRITICAL": "Sekolah expired — pernah punya package, belum perpanjang",
}


def alert_order() -> list[Column]:
    """Alert order: rule rank, then contract start (NULL last), then school id."""
    return [F.col("rule_rank").asc(), F.col("active_date").asc_nulls_last(), F.col("school_id").asc()]


def alerts(mart: DataFrame, settings: Settings = DEFAULT_SETTINGS, rules: tuple[AlertRule, ...] = RULES) -> DataFrame:
    """All alerts of a run: every firing rule per mart school, stamped with the run clock.

    A school gets at most two rows (a ghost alert with an urgent or a warning one).
    """
    fired = F.filter(
        F.array(
            *[
                F.when(
                    rule.condition(settings),
                    F.struct(
                        F.lit(rule.alert_type).alias("alert_type"),
                        F.lit(rule.severity).alias("severity"),
                        rule.message().alias("alert_message"),
                        F.lit(rule.rank).alias("rule_rank"),
                    ),
                )
                for rule in rules
            ]
        ),
        lambda x: x.isNotNull(),
    )
    exploded = mart.select(*CARRIED, "active_date", F.inline(fired))
    return exploded.select(
        *CARRIED,
        "alert_type",
        "severity",
        "alert_message",
        F.lit(settings.run_stamp).alias("generated_at"),
        F.col("rule_rank").cast("int").alias("rule_rank"),
        "active_date",
    ).select(*ALERT_COLUMNS)


def alert_rule(mart: DataFrame, alert_type: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The alerts of one rule."""
    return alerts(mart, settings, rules=(RULE_BY_TYPE[alert_type],))


def top_alerts(alerts_df: DataFrame, n: int) -> DataFrame:
    """The first ``n`` alerts in alert order, with ``position`` 1..n (not ranked by severity)."""
    return numbered(alerts_df.orderBy(*alert_order()).limit(n), alert_order(), "position").select(
        F.col("position").cast("int").alias("position"), *ALERT_COLUMNS
    )
