"""Joins that stay balanced when one key holds a large share of the rows.

``split_hot_join`` joins a table with any number of rows per key (``many``)
to a table with one row per key (``one``). A key with more than a small share
of ``many``'s rows is cut into slices of about that share: its rows are dealt
over the slices by a hash of the row, and its single row of ``one`` is repeated
for each slice. One shuffle join on key and slice then does all the work. Rows
with a NULL key never match and are dealt over slices as well. ``many`` is read
twice: once for its key column alone, to count, and once in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A slice holds about this share of all rows, so at most 1,000 keys are cut.
SLICE_SHARE = 1e-3


def key_counts(df: DataFrame, key: str) -> DataFrame:
    """Rows per key (map-side partial counts, so a hot key costs one row per task)."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))


def hot_keys(counts: DataFrame, key: str, slice_share: float = SLICE_SHARE) -> DataFrame:
    """Keys with more than ``slice_share`` of all rows, at most ``1 / slice_share``, and their number of slices."""
    total = counts.agg(F.sum("_n")).scalar()
    slices = F.ceil(F.col("_n") / (F.lit(slice_share) * total)).cast("int")
    return counts.where(F.col(key).isNotNull()).select(key, slices.alias("_slices")).where("_slices > 1")


def split_hot_join(
    many: DataFrame,
    one: DataFrame,
    key: str,
    how: str = "inner",
    counts: DataFrame | None = None,
    slice_share: float = SLICE_SHARE,
) -> DataFrame:
    """``many`` joined to ``one`` (unique on ``key``) with hot keys in slices; ``how`` is inner or left."""
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    if how == "inner":
        many = many.where(F.col(key).isNotNull())
    hot = F.broadcast(hot_keys(counts if counts is not None else key_counts(many, key), key, slice_share))
    slices = F.when(F.col(key).isNull(), int(1 / slice_share)).otherwise(F.coalesce("_slices", F.lit(1)))
    row = F.xxhash64(F.spark_partition_id(), *many.columns)  # so that equal rows are spread as well
    dealt = many.join(hot, key, "left").withColumn("_slice", F.pmod(row, slices).cast("int")).drop("_slices")
    repeated = one.join(hot, key, "left").withColumn("_slice", F.explode(F.sequence(F.lit(0), F.coalesce("_slices", F.lit(1)) - 1)))
    return dealt.join(repeated.drop("_slices"), [key, "_slice"], how).drop("_slice")
