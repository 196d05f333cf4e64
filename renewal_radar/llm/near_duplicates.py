"""Groups of near-duplicate texts.

Two texts are linked if their sets of word shingles overlap enough (Jaccard
similarity). Texts with the same set are one class from the start. Between
classes, MinHash finds candidates by tensored banding: each set gets two small
collections of hash values, and every pair of a left and a right value is the key
of one table. Sets that share a key in some table meet, and their full sets decide.
Eight values on either side give 64 tables from 32 minhashes instead of 256.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from renewal_radar.llm.components import components, roots
from renewal_radar.llm.shingles import shingle_sets_of
from renewal_radar.llm.tables import read_table, stored
from renewal_radar.llm.text_arrays import mix
from renewal_radar.llm.workers import ship_package

#: Words in a shingle, and the least similarity of linked texts in percent.
WORDS = 5
LEAST_PERCENT = 80
#: Values in each of the two collections, and minhashes behind each value. Two texts of
#: similarity s share a table with probability (1 - (1 - s**2)**8)**2, for 0.8 over 0.999.
VALUES = 8
MINHASHES = 2
#: Texts that meet in one task weigh this much at most; a text weighs its shingles and 500.
#: Larger meetings are split so that every two texts still meet in some task.
TASK_WEIGHT = 1_000_000
#: Up to this many sets are compared one pair after the other.
FEW_SETS = 8

_numbers = np.random.default_rng(20240131)
FLIPS = _numbers.integers(0, 1 << 63, 2 * VALUES * MINHASHES, dtype=np.uint64)
FACTORS = _numbers.integers(0, 1 << 62, 2 * VALUES * MINHASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _lists(values: np.ndarray) -> pa.Array:
    """The rows of a matrix of 64-bit hashes as lists of signed numbers."""
    rows, width = values.shape
    return pa.ListArray.from_arrays(np.arange(rows + 1, dtype=np.int32) * width, pa.array(values.view(np.int64).ravel()))


def _signatures(width: int):
    """A function of batches (doc_id, text) that gives size, fingerprint and the two collections of each text's shingle set."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, sets in shingle_sets_of(batch.column("text"), width):
                sizes = np.array([len(s) for s in sets])
                ids = batch.column("doc_id").slice(first, len(sets))
                prints = np.zeros((len(sets), 2), dtype=np.uint64)
                values = np.zeros((len(sets), 2 * VALUES), dtype=np.uint64)
                full = np.flatnonzero(sizes)
                if len(full):
                    shingles = np.concatenate(sets)
                    starts = (np.cumsum(sizes) - sizes)[full]
                    prints[full, 0] = np.add.reduceat(shingles, starts)
                    prints[full, 1] = np.add.reduceat(mix(shingles), starts)
                    for k in range(0, len(FLIPS), MINHASHES):
                        for flip, factor in zip(FLIPS[k : k + MINHASHES], FACTORS[k : k + MINHASHES]):
                            least = np.minimum.reduceat((shingles ^ flip) * factor, starts)
                            values[full, k // MINHASHES] = mix(values[full, k // MINHASHES] + least)
                yield pa.record_batch(
                    {
                        "doc_id": ids,
                        "n_shingles": pa.array(sizes.astype(np.int64)),
                        "print_1": pa.array(prints[:, 0].copy().view(np.int64)),
                        "print_2": pa.array(prints[:, 1].copy().view(np.int64)),
                        "left": _lists(values[:, :VALUES].copy()),
                        "right": _lists(values[:, VALUES:].copy()),
                    }
                )

    return signed


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles sets i and j share, at [i, j] for i < j.

    A few sets are merged two at a time. Among more, shingles that many sets hold are counted by
    a matrix product, the others two sets at a time.
    """
    n, many = len(sets), max(8, len(sets) // 32)
    shared = np.zeros((n, n), dtype=np.float32)
    if n <= FEW_SETS:
        for i, j in itertools.combinations(range(n), 2):
            merged = np.sort(np.concatenate((sets[i], sets[j])), kind="stable")
            shared[i, j] = np.count_nonzero(merged[1:] == merged[:-1])
        return shared
    shingles = np.concatenate(sets)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    order = np.argsort(shingles, kind="stable")
    shingles, owner = shingles[order], owner[order]
    first = np.flatnonzero(np.r_[True, shingles[1:] != shingles[:-1]])
    holders = np.diff(np.r_[first, len(shingles)])
    run = np.repeat(np.arange(len(first)), holders)
    common = np.cumsum(holders > many) - 1
    columns = max(1, min((4 << 20) // n, int(common[-1]) + 1))
    place = np.flatnonzero(holders[run] > many)
    for low in range(0, int(common[-1]) + 1, columns):
        part = place[(common[run[place]] >= low) & (common[run[place]] < low + columns)]
        held = np.zeros((n, columns), dtype=np.float32)
        held[owner[part], common[run[part]] - low] = 1
        shared += held @ held.T
    place, apart = np.flatnonzero((holders[run] > 1) & (holders[run] <= many)), 1
    end = (first + holders)[run]
    while len(place := place[place + apart < end[place]]):
        np.add.at(shared, (owner[place], owner[place + apart]), 1)
        apart += 1
    return shared


def _links(least_percent: int):
    """A function of one meeting's texts (doc_id, shingles) that gives links which connect all that are similar."""

    def linked(meeting: pa.Table) -> pa.Table:
        ids = meeting.column("doc_id").to_numpy()
        sets = [np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in meeting.column("shingles")]
        sizes = np.array([len(s) for s in sets], dtype=np.float64)
        shared = overlaps(sets)
        one, other = np.nonzero(shared)
        both = shared[one, other]
        near = (one < other) & (100 * both >= least_percent * (sizes[one] + sizes[other] - both))
        root = roots(len(ids), one[near], other[near])
        moved = np.flatnonzero(root != np.arange(len(ids)))
        return pa.table({"one": ids[moved], "other": ids[root[moved]]})

    return linked


def _meetings(classes: DataFrame) -> DataFrame:
    """For each class that shares a table key with another: doc_id and its meetings, each a (group, slices).

    Classes meet by their left value of a table in which some key of theirs is shared.
    """
    keys = classes.select(
        "doc_id",
        F.explode(
            F.flatten(
                F.transform("left", lambda a, i: F.transform("right", lambda b, j: F.struct(i.alias("i"), F.xxhash64(i, a, j, b).alias("key"))))
            )
        ).alias("table"),
    ).select("doc_id", "table.i", "table.key")
    shared = keys.groupBy("key").count().where("count > 1").select("key")
    tables = keys.join(shared, "key").groupBy("doc_id").agg(F.collect_set("i").alias("tables"))
    members = classes.join(tables, "doc_id").select(
        "doc_id", "n_shingles", F.explode(F.transform("tables", lambda i: F.xxhash64(i, F.get("left", i)))).alias("group")
    )
    members = stored(members, "members")
    weight = F.sum(F.col("n_shingles") + 500)
    sizes = members.groupBy("group").agg(F.ceil(2 * weight / TASK_WEIGHT).cast("int").alias("slices"), F.count("*").alias("n"))
    # A slice holds half of a task's weight; a group that fits into one task isn't split.
    sizes = sizes.where("n > 1").select("group", F.when(F.col("slices") <= 2, 1).otherwise(F.col("slices")).alias("slices"))
    return members.join(sizes, "group").groupBy("doc_id").agg(F.collect_list(F.struct("group", "slices")).alias("meetings"))


def duplicate_groups(docs: DataFrame, words: int = WORDS, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """The near-duplicate group of every text: doc_id, n_shingles, component_id and kept.

    ``component_id`` is the smallest doc_id that links lead to, the text's own included,
    and ``kept`` marks that text. Words are runs of non-space characters with A-Z in lower
    case; a text of fewer than ``words`` words has its whole sequence as its one shingle.
    Null, empty and blank texts have no shingle and link with nothing. Rows that repeat a
    doc_id are kept or not by the same rule. A row without a doc_id joins the group of equal
    texts but never names one: alone, it is kept and its component_id is null.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    schema = "doc_id bigint, n_shingles bigint, print_1 bigint, print_2 bigint, left array<bigint>, right array<bigint>"
    signed = stored(docs.mapInArrow(_signatures(words), schema), "signatures")
    # Texts without a shingle are told apart by their id, so that they are in no class together.
    prints = ["n_shingles", "print_1", "print_2"]
    signed = signed.withColumn("print_1", F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("print_1")))
    classes = signed.groupBy(*prints).agg(F.min("doc_id").alias("doc_id"), F.first("left").alias("left"), F.first("right").alias("right"))
    classes = stored(classes, "classes")
    meetings = _meetings(classes.where("n_shingles > 0 and doc_id is not null"))

    def with_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, sets in shingle_sets_of(batch.column("text"), words):
                rows = batch.slice(first, len(sets))
                shingles = pa.array([s.tobytes() for s in sets], pa.binary())
                yield pa.record_batch({"doc_id": rows.column("doc_id"), "meetings": rows.column("meetings"), "shingles": shingles})

    sets = docs.join(meetings, "doc_id").mapInArrow(
        with_shingles, "doc_id bigint, meetings array<struct<group: bigint, slices: int>>, shingles binary"
    )
    own = F.pmod(F.xxhash64("doc_id"), F.col("meeting.slices"))
    tasks = (
        sets.select("doc_id", "shingles", F.explode("meetings").alias("meeting"))
        .withColumn("own", own.cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("meeting.slices") - 1)))
        .select("doc_id", "shingles", "meeting.group", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    )
    links = tasks.groupBy("group", "low", "high").applyInArrow(_links(least_percent), "one bigint, other bigint")
    joined = components(links).withColumnRenamed("id", "class_id")
    named = classes.select(*prints, F.col("doc_id").alias("class_id"))
    component = F.coalesce("component", "class_id").alias("component_id")
    return (
        signed.select("doc_id", *prints)
        .join(named, prints)
        .join(joined, "class_id", "left")
        .select("doc_id", "n_shingles", component)
        .withColumn("kept", F.col("component_id").isNull() | F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def without_duplicates(docs: DataFrame, words: int = WORDS, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest doc_id."""
    dropped = duplicate_groups(docs, words, least_percent).where("NOT kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def document_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by four-word shingles."""
    return duplicate_groups(read_table(spark, source_dir, "documents"), words=4)
