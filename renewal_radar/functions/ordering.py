"""Row numbering for ordered results.

``numbered`` is for results already cut to a bounded size (a top-n or a
page), where one ordered window over at most n rows is fine.
``global_position`` numbers an unbounded table without a single-partition
window: the table is range partitioned and sorted on the order, each
partition's row count is taken, and a partition's offset is the sum of
the counts before it. Only the per-partition counts (one row per
partition) are broadcast. The tagged rows are checkpointed to the shared
work folder once, so both uses see the same row ids even if a task is
retried on another executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from renewal_radar.session import work_dir

_ROW_BITS = 33  # monotonically_increasing_id puts the partition index above bit 33


def numbered(bounded: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add 1-based ``name`` in ``order`` to a result of bounded size (after a limit)."""
    return bounded.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def global_position(df: DataFrame, order: list[Column], name: str = "position", partitions: int | None = None) -> DataFrame:
    """Add 1-based ``name`` over the whole table in ``order``; ``order`` must be a total order."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    work_dir(spark)
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = (
        ranged.withColumn("_rowid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_rowid"), _ROW_BITS))
        .checkpoint(eager=True)
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = counts.select("_part", (F.sum("_n").over(running) - F.col("_n")).alias("_offset"))
    local_index = F.col("_rowid") - F.shiftleft(F.col("_part"), _ROW_BITS)
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + local_index + F.lit(1)).cast("long"))
        .drop("_rowid", "_part", "_offset")
    )
