"""Hard negatives for contrastive training, found with Fagin's threshold algorithm.

Every vector's components are rounded down to whole numbers, so a score (the inner product
with an anchor) is exact. The candidates are stored in blocks. For each dimension a block
has a list of its rows sorted by that component. Sorted access reads all lists of a block
in step: from the top where the anchor's component is positive, from the bottom where it is
negative. A row met in any list is scored whole (random access). The values where the lists
stand bound the score of every row not met yet; once this threshold falls below what an
anchor still needs, the block can't change its result and is left.

Anchors are the query set, a small share of the rows. A task takes a block of anchors
through its share of the stored lists and keeps the best rows so far, so a later block is
left sooner, and a task's memory doesn't depend on the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from renewal_radar.llm.tables import new_folder, stored
from renewal_radar.llm.workers import ship_package

#: Whole numbers are the components times this, rounded down.
SCALE = 256
#: Positives of an anchor, negatives of a positive, and a negative's score in percent of the positive's.
POSITIVES = 5
NEGATIVES = 10
LEAST_PERCENT = 30
MOST_PERCENT = 90
#: Rows of a block of sorted lists, and anchors that go through the lists together.
BLOCK = 16_384
ANCHORS = 4096
#: Anchors scored at once, for bounded memory.
STEP = 256
#: Entries read from each end of a list before the first look at the threshold; then four times as many, and so on.
FIRST_DEPTH = 16


class Lists(NamedTuple):
    """A block of candidates in the order in which sorted access meets them.

    After step s the first ``met[s]`` rows are known, and ``high[s]`` and ``low[s]`` are the
    values of each dimension where reading from the top and from the bottom stands.
    """

    vec_id: np.ndarray
    label: np.ndarray
    vectors: np.ndarray
    met: np.ndarray
    high: np.ndarray
    low: np.ndarray


def whole_numbers(vectors: pa.Array, scale: int = SCALE) -> np.ndarray:
    """The rows of a list column as a matrix of components times ``scale``, rounded down; short rows end in zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    table = np.zeros((len(sizes), sizes.max(initial=0)))
    places = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    table[np.repeat(np.arange(len(sizes)), sizes), places] = vectors.flatten().to_numpy(zero_copy_only=False)
    return np.floor(table * scale)


def sorted_lists(vec_id: np.ndarray, label: np.ndarray, vectors: np.ndarray) -> Lists:
    """The lists of a block of candidates."""
    n = len(vectors)
    order = vectors.argsort(axis=0, kind="stable")
    rank = np.empty_like(order)
    np.put_along_axis(rank, order, np.arange(n)[:, None], axis=0)
    # Anchors of both signs share the lists, so a row counts as met from whichever end comes first.
    depth = np.minimum(rank, n - 1 - rank).min(axis=1)
    by_depth = depth.argsort(kind="stable")
    depths = [FIRST_DEPTH]
    while depths[-1] <= depth.max():
        depths.append(min(4 * depths[-1], int(depth.max()) + 1))
    values = np.sort(vectors, axis=0)
    read = np.minimum(depths, n)
    met = np.searchsorted(depth[by_depth], depths)
    return Lists(vec_id[by_depth], label[by_depth], vectors[by_depth], met, values[n - read], values[read - 1])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of a partition in tables of up to ``BLOCK`` rows."""
    waiting, n = [], 0
    for batch in batches:
        while batch.num_rows:
            waiting.append(batch.slice(0, BLOCK - n))
            n += waiting[-1].num_rows
            batch = batch.slice(waiting[-1].num_rows)
            if n == BLOCK:
                yield pa.Table.from_batches(waiting)
                waiting, n = [], 0
    if n:
        yield pa.Table.from_batches(waiting)


LISTS_SCHEMA = "vec_id binary, label binary, vectors binary, met binary, high binary, low binary"


def _list_rows(scale: int):
    """A function of candidates (vec_id, label, embedding) that gives the lists of each block as a row."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            lists = sorted_lists(block["vec_id"].to_numpy(), block["label"].to_numpy(), whole_numbers(block["embedding"], scale))
            small = np.abs(lists.vectors).max(initial=0) < 1 << 15
            lists = lists._replace(vectors=lists.vectors.astype(np.int16 if small else np.float64))
            yield pa.record_batch({k: pa.array([v.tobytes()], pa.binary()) for k, v in lists._asdict().items()})

    return listed


def stored_lists(folder: str, share: int, shares: int) -> Iterator[Lists]:
    """Every ``shares``-th file of a table of lists, from number ``share`` on, one block at a time."""
    files, root = FileSystem.from_uri(folder)
    paths = sorted(f.path for f in files.get_file_info(FileSelector(root)) if f.path.endswith(".parquet"))
    for path in paths[share::shares]:
        with files.open_input_file(path) as file:
            for batch in pq.ParquetFile(file).iter_batches(batch_size=1):
                row = {k: v[0].as_py() for k, v in zip(batch.schema.names, batch.columns)}
                vec_id, label, met = (np.frombuffer(row[k], np.int64) for k in ("vec_id", "label", "met"))
                high, low = (np.frombuffer(row[k], np.float64).reshape(len(met), -1) for k in ("high", "low"))
                kind = np.int16 if len(row["vectors"]) == 2 * len(vec_id) * high.shape[1] else np.float64
                yield Lists(vec_id, label, np.frombuffer(row["vectors"], kind).reshape(len(vec_id), -1), met, high, low)


class Search:
    """The best rows so far of some anchors, each with its own bounds of the score."""

    def __init__(self, vec_id: np.ndarray, label: np.ndarray, vectors: np.ndarray, least: np.ndarray, most: np.ndarray, same: bool, count: int):
        self.vec_id, self.label, self.vectors, self.least, self.most = vec_id, label, vectors, least, most
        self.same, self.count = same, count
        self.scores = np.full((len(vec_id), count), -np.inf)
        self.ids = np.full((len(vec_id), count), np.iinfo(np.int64).max)

    def read(self, lists: Lists) -> None:
        """Take the rows of a block that belong to the result so far."""
        size = min(self.vectors.shape[1], lists.vectors.shape[1])
        vectors = self.vectors[:, :size]
        largest = np.abs(vectors).max(initial=0) * np.abs(lists.vectors[:, :size].astype(np.float64)).max(initial=0) * size
        kind = np.float32 if largest < 1 << 24 else np.float64  # whole numbers below that are exact
        rows = lists.vectors[:, :size].astype(kind)
        for low in range(0, len(vectors), STEP):
            some, before = np.arange(low, min(low + STEP, len(vectors))), 0
            for met, high, bottom in zip(lists.met, lists.high[:, :size], lists.low[:, :size]):
                self._score(some, vectors[some].astype(kind) @ rows[before:met].T, lists.vec_id[before:met], lists.label[before:met])
                if met == len(rows):
                    break
                threshold = np.maximum(vectors[some], 0) @ high + np.minimum(vectors[some], 0) @ bottom
                some, before = some[threshold >= np.maximum(self.scores[some, -1], self.least[some])], met
                if not len(some):
                    break

    def _score(self, some: np.ndarray, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> None:
        """Merge the scores of new rows (columns) into the results of the anchors ``some`` (rows)."""
        fits = (labels == self.label[some][:, None]) == self.same
        fits &= (scores >= self.least[some][:, None]) & (scores <= self.most[some][:, None]) & (ids != self.vec_id[some][:, None])
        last = self.scores[some, -1]
        if scores.shape[1] > self.count:
            top = np.partition(np.where(fits, scores, -np.inf), -self.count, axis=1)[:, -self.count]
            fits &= scores >= np.maximum(top, last)[:, None]
        fits &= (scores > last[:, None]) | ((scores == last[:, None]) & (ids < self.ids[some, -1][:, None]))
        at, to = np.nonzero(fits)
        if not len(at):
            return
        changed, count = np.unique(at), self.count
        owner = np.r_[np.repeat(changed, count), at]
        all_scores = np.r_[self.scores[some[changed]].ravel(), scores[at, to]]
        all_ids = np.r_[self.ids[some[changed]].ravel(), ids[to]]
        order = np.lexsort((all_ids, -all_scores, owner))
        best = order[np.searchsorted(owner[order], changed)[:, None] + np.arange(count)]
        self.scores[some[changed]], self.ids[some[changed]] = all_scores[best], all_ids[best]


def _best(queries: DataFrame, folder: str, shares: int, same: bool, count: int, scale: int) -> DataFrame:
    """The best rows of each query: query, place (from 1), score and vec_id.

    ``queries`` has query, vec_id, label, embedding, least and most; bounds of null are open.
    """

    def searched(block: pa.Table) -> pa.Table:
        bounds = [block[k].fill_null(v).to_numpy().astype(np.float64) for k, v in (("least", -(1 << 62)), ("most", 1 << 62))]
        search = Search(block["vec_id"].to_numpy(), block["label"].to_numpy(), whole_numbers(block["embedding"], scale), *bounds, same, count)
        for lists in stored_lists(folder, block["share"][0].as_py(), shares):
            search.read(lists)
        at, place = np.nonzero(np.isfinite(search.scores))
        return pa.table({"query": block["query"].to_numpy()[at], "score": search.scores[at, place].astype(np.int64), "found": search.ids[at, place]})

    blocks = max(1, -(-queries.count() // ANCHORS))
    tasks = queries.withColumn("block", F.pmod(F.xxhash64("query"), F.lit(blocks))).withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))
    found = tasks.groupBy("block", "share").applyInArrow(searched, "query bigint, score bigint, found bigint")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "found")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= count)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    least_percent: int = LEAST_PERCENT,
    most_percent: int = MOST_PERCENT,
    scale: int = SCALE,
) -> DataFrame:
    """For each anchor and positive the rows of other labels that score high, but clearly less than the positive.

    ``vectors`` has vec_id, label (a whole number) and embedding; ``is_anchor`` is a condition on
    its columns. An anchor's positives are the rows of its label that score highest. A negative's
    score is between ``least_percent`` and ``most_percent`` of the positive's. Equal scores go by
    the smaller vec_id. Columns: anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score.

    Rows without a vec_id, label or vector, with an empty one, or with a null or a number that isn't
    finite in it take no part. A shorter vector counts as ending in zeros. Rows that repeat a vec_id
    count one by one, but never as partners of an anchor with that vec_id. Scores are exact up to 2**53.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & finite
    rows = vectors.where(usable).select(
        F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), F.col("embedding").cast("array<double>"), is_anchor.alias("is_anchor")
    )
    folder = new_folder(spark, "lists")
    rows.select("vec_id", "label", "embedding").mapInArrow(_list_rows(scale), LISTS_SCHEMA).write.parquet(folder)
    anchors = stored(rows.where("is_anchor").drop("is_anchor").withColumn("anchor", F.monotonically_increasing_id()), "anchors")
    shares = spark.sparkContext.defaultParallelism

    open_bound = F.lit(None).cast("bigint")
    first = anchors.select(F.col("anchor").alias("query"), "vec_id", "label", "embedding", open_bound.alias("least"), open_bound.alias("most"))
    partners = _best(first, folder, shares, True, positives, scale).select(
        F.col("query").alias("anchor"), F.col("found").alias("positive_id"), F.col("score").alias("positive_score")
    )
    # Numbers of the windows that can hold a score at all; written once, they stay the same.
    window = partners.where(f"{least_percent} * positive_score <= {most_percent} * positive_score")
    window = stored(window.join(anchors, "anchor").withColumn("query", F.monotonically_increasing_id()), "windows")
    least = F.expr(f"cast(ceil({least_percent} * positive_score / 100.0BD) as bigint)").alias("least")
    most = F.expr(f"cast(floor({most_percent} * positive_score / 100.0BD) as bigint)").alias("most")
    found = _best(window.select("query", "vec_id", "label", "embedding", least, most), folder, shares, False, negatives, scale)
    return found.join(window.select("query", "vec_id", "positive_id", "positive_score"), "query").select(
        F.col("vec_id").alias("anchor_id"), "positive_id", F.col("place").alias("rank"), F.col("found").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"),
    )
