"""Column expressions shared by the jobs.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MICROS_PER_DAY = 86_400_000_000


def ts_literal(instant: datetime) -> Column:
    """A timestamp literal for an aware datetime (independent of the session zone)."""
    micros = int(instant.timestamp()) * 1_000_000 + instant.microsecond
    return F.timestamp_micros(F.lit(micros))


def utc_instant(value: Column, dtype: T.DataType) -> Column:
    """``value`` as an instant: text, dates and zoneless timestamps are UTC in any session zone.

    Text must begin with a full date; an offset in it is honoured. Anything else becomes NULL.
    """
    if isinstance(dtype, T.TimestampType):
        return value
    text = F.trim(value.cast("string"))
    zoned = text.rlike(r"[T ]\d{1,2}(:\d{1,2}){0,2}(\.\d+)?\s*[A-Za-z+-]")
    whole = (
        F.when(text.rlike(r"^\d{4,}-\d{1,2}-\d{1,2}$"), F.concat(text, F.lit("T00:00:00Z")))
        .when(text.rlike(r"^\d{4,}-\d{1,2}-\d{1,2}[T ]") & zoned, text)
        .when(text.rlike(r"^\d{4,}-\d{1,2}-\d{1,2}[T ]"), F.concat(text, F.lit("Z")))
    )
    return F.try_to_timestamp(whole)


def floor_days(later: Column, earlier: Column) -> Column:
    """Whole days from ``earlier`` to ``later``, rounded down (towards minus infinity).

    Computed on exact microsecond counts: an hour before the reference
    instant gives -1, 23 hours after it gives 0. ``datediff`` and
    ``timestampdiff`` round differently, so neither is used.
    """
    diff = F.unix_micros(later) - F.unix_micros(earlier)
    return ((diff - F.pmod(diff, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("long")


def round_half_even(value: Column, digits: int) -> Column:
    """Multiply by 10^digits, round to the nearest integer (halves to even), divide back.

    6.25 at one digit gives 6.2; Spark's ``round`` would give 6.3.
    """
    scale = float(10**digits)
    return F.rint(value * F.lit(scale)) / F.lit(scale)


def false_if_null(cond: Column) -> Column:
    """A predicate where an unknown (NULL) outcome counts as false."""
    return F.coalesce(cond, F.lit(False))


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` is true, as a BIGINT; 0 on empty input."""
    return F.count(F.when(cond, F.lit(1)))


def sum_or_zero(value: Column) -> Column:
    """Sum that gives 0 rather than NULL on empty input or all-NULL values."""
    return F.coalesce(F.sum(value), F.lit(0)).cast("long")


def plain_int_text(value: Column, null_text: str | None = None) -> Column:
    """An integer as plain text (no separators); NULL becomes ``null_text``."""
    text = value.cast("long").cast("string")
    return text if null_text is None else F.coalesce(text, F.lit(null_text))


def thousands(value: Column) -> Column:
    """An integer with comma thousands separators, e.g. 12,345."""
    return F.format_number(value.cast("long"), 0)


def combine_rows(*one_row_frames: DataFrame) -> DataFrame:
    """Put the columns of several one-row results side by side in one row.

    The rows are stacked with the missing columns NULL and merged by a
    global ``max``, which keeps each column's only non-NULL value. This
    avoids a join of the one-row results.
    """
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), one_row_frames)
    names = []
    for frame in one_row_frames:
        names.extend(frame.columns)
    return stacked.agg(*[F.max(F.col(n)).alias(n) for n in names])
