"""A uniform shuffle of a table into shards whose sizes differ by one row at most.

A shuffle by independent random shard numbers gives uneven shards. Here the driver draws
how many rows each partition sends to each shard: a communication matrix with the right
row and column sums, from the multivariate hypergeometric distribution that a true
shuffle follows. Each partition permutes its rows and deals them out by its row of the
matrix; each shard permutes what it received.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from renewal_radar.llm.tables import read_table, stored

#: Rows of a partition, about, before and after the exchange.
PARTITION_ROWS = 100_000


def communication_matrix(partition_rows: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows that each partition (row) sends to each shard (column); columns differ by one at most."""
    total = sum(partition_rows)
    room = np.full(shards, total // shards, dtype=np.int64)
    room[: total % shards] += 1
    draws, matrix = np.random.default_rng(seed), np.zeros((len(partition_rows), shards), dtype=np.int64)
    for row, n in zip(matrix, partition_rows):
        left = total
        for shard in range(shards):  # one colour of the urn at a time
            others = left - room[shard]
            row[shard] = _drawn(draws, int(room[shard]), int(others), int(n - row.sum()))
            left = others
        room -= row
        total -= n
    return matrix


def _drawn(draws: np.random.Generator, good: int, bad: int, n: int) -> int:
    """How many of ``n`` rows drawn from ``good + bad`` are good. From a billion rows on, the generator's limit, a normal draw stands in."""
    if not n or not good:
        return 0
    if not bad:
        return n
    if good + bad < 1_000_000_000:
        return int(draws.hypergeometric(good, bad, n))
    # The usual normal limit, kept within what is possible.
    share = good / (good + bad)
    spread = np.sqrt(n * share * (1 - share) * (good + bad - n) / (good + bad - 1))
    return int(np.clip(round(draws.normal(n * share, spread)), max(0, n - bad), min(n, good)))


def shuffled_into_shards(rows: DataFrame, key: str, shards: int, seed: int = 0) -> DataFrame:
    """``rows`` with shard (from 0) and slot (the place in the shard, from 0 without gaps).

    Shard sizes differ by one row at most, whatever the values of ``key``, and every row has
    the same chance of every place. The result depends on the rows and the seed alone as long as
    ``key`` has no repeated values; repeated and null keys still get one place each. Columns named
    shard and slot are replaced. An empty table stays empty.
    """
    rows = rows.drop("shard", "slot")
    partitions = max(1, -(-rows.count() // PARTITION_ROWS))
    # All columns take part in the partition's hash, so that no single key can fill a partition.
    spread = F.pmod(F.xxhash64(F.lit(seed), *rows.columns), F.lit(partitions)).cast("int")
    rows = rows.withColumn("__from", spread)
    sizes = {r["__from"]: r["count"] for r in rows.groupBy("__from").count().collect()}
    matrix = communication_matrix([sizes.get(k, 0) for k in range(partitions)], shards, seed)
    ends = json.dumps([{"__from": k, "__ends": row} for k, row in enumerate(np.cumsum(matrix, axis=1).tolist())])
    plan = rows.sparkSession.range(1).select(F.inline(F.from_json(F.lit(ends), "array<struct<__from: int, __ends: array<bigint>>>")))
    place = F.row_number().over(Window.partitionBy("__from").orderBy(F.xxhash64(F.lit(seed + 1), key), key))
    dealt = (
        rows.withColumn("__place", place)
        .join(F.broadcast(plan), "__from")  # one row for each partition
        .withColumn("shard", F.size(F.filter("__ends", lambda end: end < F.col("__place"))))
        .withColumn("__to", F.pmod(F.xxhash64(F.lit(seed + 2), "__from", "__place"), F.lit(-(-partitions // shards))).cast("int"))
        .withColumn("__order", F.xxhash64(F.lit(seed + 3), "__from", "__place"))
    )
    dealt = stored(dealt.drop("__ends"), "dealt")
    before = Window.partitionBy("shard").orderBy("__to").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("shard", "__to").count().select("shard", "__to", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__start"))
    within = Window.partitionBy("shard", "__to").orderBy("__order", "__from", "__place")
    slot = (F.col("__start") + F.row_number().over(within) - 1).alias("slot")
    return dealt.join(F.broadcast(starts), ["shard", "__to"]).select(*[c for c in rows.columns if c != "__from"], "shard", slot)


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write the rows as Parquet, one subfolder for each shard, in the order of the slots."""
    sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)


def document_shards(spark: SparkSession, source_dir: str, shards: int = 8) -> DataFrame:
    """The shard and slot of every document, with the size and checksum of its text."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, source_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32")
    )
    placed = shuffled_into_shards(docs, "doc_id", shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
