"""School classifiers: status, degree label, engagement tier, churn risk, size band.

In each classifier the first matching branch wins. They are plain ``when``
chains, evaluated column-wise by Spark.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from renewal_radar import settings as S
from renewal_radar.functions.expressions import false_if_null


def contract_status(expired_date: Column, as_of: Column) -> Column:
    """'aktif' when the contract ends at or after the clock, else 'expired' (NULL end too)."""
    return F.when(false_if_null(expired_date >= as_of), F.lit(S.STATUS_ACTIVE)).otherwise(F.lit(S.STATUS_EXPIRED))


def degree_label(degree_id: Column) -> Column:
    """Level of schooling for a degree code; any other code and NULL are 'Lainnya'."""
    chain = None
    for code, label in S.DEGREE_LABELS.items():
        chain = (F.when if chain is None else chain.when)(degree_id == F.lit(code), F.lit(label))
    return chain.otherwise(F.lit(S.OTHER_DEGREE))


def degree_rank(degree: Column) -> Column:
    """Display position of a degree label: SD 1, SMP 2, SMA/SMK 3, Lainnya 4."""
    chain = None
    for pos, label in enumerate(S.DEGREE_ORDER, start=1):
        chain = (F.when if chain is None else chain.when)(degree == F.lit(label), F.lit(pos))
    return chain.cast("int")


def engagement_tier(study_hours: Column, users_ever_login: Column, days_since_last_active: Column, recent_days: int) -> Column:
    """High if any study time; Medium if logins and a login in the last ``recent_days``; Low if logins; else Ghost."""
    return (
        F.when(study_hours > 0, F.lit("High"))
        .when((users_ever_login > 0) & false_if_null(days_since_last_active <= recent_days), F.lit("Medium"))
        .when(users_ever_login > 0, F.lit("Low"))
        .otherwise(F.lit("Ghost"))
    )


def churn_risk(
    status: Column, days_to_expire: Column, has_package: Column, tier: Column, urgent_days: int, warning_days: int
) -> Column:
    """Critical: expired with a package. High: active, few days left, Ghost or Low tier.
    Medium: active and (within the warning window or Ghost). Otherwise Low.
    A NULL package flag counts as false.
    """
    active = status == F.lit(S.STATUS_ACTIVE)
    return (
        F.when((status == F.lit(S.STATUS_EXPIRED)) & F.coalesce(has_package, F.lit(False)), F.lit("Critical"))
        .when(active & false_if_null(days_to_expire <= urgent_days) & tier.isin("Ghost", "Low"), F.lit("High"))
        .when(active & (false_if_null(days_to_expire <= warning_days) | (tier == F.lit("Ghost"))), F.lit("Medium"))
        .otherwise(F.lit("Low"))
    )


def school_size(users_ever_login: Column) -> Column:
    """Band on users who ever logged in (not on students)."""
    chain = None
    for bound, label in S.SIZE_BANDS:
        chain = (F.when if chain is None else chain.when)(users_ever_login >= bound, F.lit(label))
    return chain.otherwise(F.lit(S.NO_STUDENTS))
