"""Links between vectors whose cosine is high, and the groups that they form.

The join is exact. On unit vectors a least cosine is a greatest distance, the reach.
Pivot vectors divide the space into cells: every vector lives in the cell of its nearest
pivot, in one block of up to ``BLOCK`` vectors. The triangle inequality tells from a vector's
distances to two pivots whether the other cell may hold a vector within reach. Blocks meet in
pairs, unless no vector of one can reach the other. Each vector is stored in one block only,
however many others it meets, so the space on disk grows with the number of vectors.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from renewal_radar.llm.components import components, roots
from renewal_radar.llm.tables import read_table, stored
from renewal_radar.llm.workers import ship_package

LEAST_COSINE = 0.95
#: There is a pivot for about this many vectors of one length, and at most MOST_PIVOTS. More pivots help
#: where the vectors form clusters; the result is the same for any number.
VECTORS_PER_PIVOT = 8192
MOST_PIVOTS = 1024
#: Vectors in a block, about; fewer if they have more than WIDE numbers.
BLOCK = 8192
WIDE = 256
#: Vectors compared with as many others at once.
STEP = 512
#: Blocks whose unit vectors a task remembers.
MOST_OPEN = 16


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True, initial=1e-300)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def may_reach(vectors: np.ndarray, home: np.ndarray, pivots: np.ndarray, reach: float) -> np.ndarray:
    """Which cells may hold a vector within reach (vectors by pivots), for unit vectors that live with the pivot ``home``.

    If x lives with pivot p and some y within reach of x lives with pivot q, then the triangle
    inequality gives |xq| - |xp| <= 2 * reach. Between the bisecting planes of a Euclidean space
    it sharpens to |xq|**2 - |xp|**2 <= 2 * reach * |pq|.
    """
    apart = np.linalg.norm(pivots - home, axis=1)
    margin = 1e-9 + 8 * (vectors.shape[1] + 4) * np.finfo(vectors.dtype).eps
    return 2 * vectors @ (home - pivots).T.astype(vectors.dtype) <= 2 * reach * apart + margin


def links_between(
    ones: np.ndarray, others: np.ndarray, exact: Callable[[np.ndarray, np.ndarray], np.ndarray], least: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The links between two sets of unit vectors in single precision, in parts: (rows of ones, rows of others, linked).

    ``linked`` says for each row of the one and each of the other whether they link. ``exact`` gives the
    cosines of some rows in double precision, which decides; single precision only finds where to look.
    """
    bound = least - (ones.shape[1] + 4) * np.finfo(np.float32).eps  # rounding errors add up with the length
    turned = [np.ascontiguousarray(others[low : low + STEP].T) for low in range(0, len(others), STEP)]
    space = np.empty(STEP * STEP, dtype=np.float32)
    for top in range(0, len(ones), STEP):
        part = ones[top : top + STEP]
        for k, among in enumerate(turned):
            cosines = np.matmul(part, among, out=space[: len(part) * among.shape[1]].reshape(len(part), -1))
            if cosines.max() >= bound:
                near = cosines >= bound
                rows, columns = top + np.flatnonzero(near.any(axis=1)), k * STEP + np.flatnonzero(near.any(axis=0))
                yield rows, columns, exact(rows, columns) >= least


def _packed(dtype: type, pivots: dict[int, np.ndarray], first_cell: dict[int, int], reach: float):
    """A function that turns the vectors of a block into one row, with the cells that any of them may reach."""

    def packed(block: pa.Table) -> pa.Table:
        data, size, home = b"".join(v.as_buffer() for v in block.column("vector")), block.column("size")[0].as_py(), block.column("home")[0].as_py()
        vectors, first = np.frombuffer(data, dtype=dtype).reshape(len(block), -1), first_cell[size]
        cells = np.zeros(len(pivots[size]), dtype=bool)
        for low in range(0, len(block), STEP):
            cells |= may_reach(unit_rows(vectors[low : low + STEP]), pivots[size][home - first], pivots[size], reach).any(axis=0)
        row = {
            "block": (home << 32) + block.column("slice")[0].as_py(), "size": size, "cell": home,
            "reaches": (first + np.flatnonzero(cells)).tolist(), "vectors": data,
            "ids": block.column("class_id").to_numpy().tobytes(), "copies": block.column("copies").to_numpy().tobytes(),
        }
        return pa.Table.from_pylist([row], pa.schema(BLOCK_FIELDS))

    return packed


BLOCK_FIELDS = {
    "block": pa.int64(), "size": pa.int32(), "cell": pa.int32(), "reaches": pa.list_(pa.int32()),
    "vectors": pa.binary(), "ids": pa.binary(), "copies": pa.binary(),
}
BLOCK_COLUMNS = "block bigint, size int, cell int, reaches array<int>, vectors binary, ids binary, copies binary"


def _linked_blocks(dtype: type, pivots: dict[int, np.ndarray], first_cell: dict[int, int], reach: float, least: float):
    """A function of pairs of blocks: (one, other, n), n the copies that ``one`` links with in this pair."""
    units: dict[int, np.ndarray] = {}

    def opened(pair: dict, side: str) -> tuple[np.ndarray, np.ndarray]:
        raw = np.frombuffer(pair[f"{side}vectors"].as_buffer(), dtype=dtype).reshape(-1, pair["size"].as_py())
        block = pair[f"{side}block"].as_py()
        if block not in units:
            if len(units) >= MOST_OPEN:
                units.clear()
            units[block] = unit_rows(raw).astype(np.float32)
        return raw, units[block]

    def numbers(pair: dict, name: str) -> np.ndarray:
        return np.concatenate([np.frombuffer(pair[side + name].as_buffer(), dtype=np.int64) for side in ("", "other_")])

    def linked(pair: dict) -> pa.RecordBatch:
        (raw, unit), (other_raw, other_unit) = opened(pair, ""), opened(pair, "other_")
        same = pair["block"].as_py() == pair["other_block"].as_py()
        rows, columns = np.arange(len(unit)), np.arange(len(other_unit))
        size = pair["size"].as_py()
        cell, other_cell = (pivots[size][pair[c].as_py() - first_cell[size]] for c in ("cell", "other_cell"))
        if pair["cell"].as_py() != pair["other_cell"].as_py():
            rows = np.flatnonzero(may_reach(unit, cell, other_cell[None], reach))
            columns = np.flatnonzero(may_reach(other_unit, other_cell, cell[None], reach))
            unit, other_unit = unit[rows], other_unit[columns]
        ids, copies = numbers(pair, "ids"), numbers(pair, "copies")
        n, ones, others = np.zeros(len(ids), dtype=np.int64), [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for at, to, sure in links_between(unit, other_unit, lambda a, b: unit_rows(raw[rows[a]]) @ unit_rows(other_raw[columns[b]]).T, least):
            at, to = rows[at], columns[to]
            if same:
                sure &= at[:, None] != to
            n[at] += sure @ copies[len(raw) + to]
            if not same:
                n[len(raw) + to] += copies[at] @ sure
            one, other = np.nonzero(sure)
            root = roots(len(at) + len(to), one, len(at) + other)
            moved = np.flatnonzero(root != np.arange(len(root)))
            place = np.r_[at, to if same else len(raw) + to]
            ones.append(place[moved])
            others.append(place[root[moved]])
        root = roots(len(ids), np.concatenate(ones), np.concatenate(others))
        found = np.flatnonzero((n > 0) | (root != np.arange(len(root))))
        return pa.RecordBatch.from_pydict({"one": ids[found], "other": ids[root[found]], "n": n[found]})

    def every(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                yield linked({name: batch.column(name)[k] for name in batch.schema.names})

    return every


def vector_groups(vectors: DataFrame, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """Links and group of every vector: vec_id, n_links, component_id and kept.

    ``vectors`` has vec_id and embedding (an array of numbers). ``n_links`` counts the other
    vectors with a cosine of at least ``least_cosine``, ``component_id`` is the smallest vec_id
    that links lead to, itself included, and ``kept`` marks that vector. A vector that is null,
    empty or zero, or holds a null or a number that isn't finite, links with nothing. So does a row
    without a vec_id; its component_id is null and it is kept. Vectors of different lengths never link.
    """
    ship_package(vectors.sparkSession)
    single = isinstance(vectors.schema["embedding"].dataType, ArrayType) and vectors.schema["embedding"].dataType.elementType == FloatType()
    dtype, kind = (np.float32, "array<float>") if single else (np.float64, "array<double>")
    vectors = vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast(kind))
    largest = F.array_max(F.transform("embedding", lambda x: F.abs(x)))  # NaN counts as larger than any number
    whole = (largest > 0) & (largest < float("inf")) & ~F.exists("embedding", lambda x: x.isNull()) & F.col("vec_id").isNotNull()
    vectors = vectors.withColumn("usable", F.coalesce(whole, F.lit(False)))
    usable = vectors.where("usable").drop("usable")
    size, place = F.size("embedding").alias("size"), F.xxhash64("embedding")  # copies share their place
    shares = usable.groupBy(size).agg(F.least(F.lit(MOST_PIVOTS), F.ceil(F.count("*") / VECTORS_PER_PIVOT)).alias("n"))
    picked = (
        usable.select("*", size).join(F.broadcast(shares), "size")  # one row for each length
        .groupBy("size", F.pmod(place, "n")).agg(F.min_by("embedding", place).alias("pivot"))
    )
    pivots, first_cell = {}, {}
    for row in picked.groupBy("size").agg(F.collect_list("pivot").alias("pivots")).collect():  # at most MOST_PIVOTS for each length
        first_cell[row.size] = sum(map(len, pivots.values()))
        pivots[row.size] = unit_rows(np.array(row.pivots, dtype=np.float64))
    reach = float(np.sqrt(max(0.0, 2 - 2 * least_cosine)))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(batch.column("embedding").offsets.to_numpy())
            for size in np.unique(sizes).tolist():
                part = batch.filter(pa.array(sizes == size))
                raw = part.column("embedding").flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(part.num_rows, size) + dtype(0)  # no -0.0
                home = (unit_rows(raw) @ pivots[size].T).argmax(axis=1) + first_cell[size]
                data = [v.tobytes() for v in raw]
                key = pa.array([hashlib.blake2b(v, digest_size=16).digest() for v in data], pa.binary())
                columns = [part.column("vec_id"), key, pa.array(home.astype(np.int32)), pa.array(np.full(len(raw), size, np.int32)), pa.array(data, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "key", "home", "size", "vector"])

    places = usable.mapInArrow(placed, "vec_id bigint, key binary, home int, size int, vector binary")
    keys = stored(places.select("vec_id", "key", "home", "size"), "keys")
    # Equal vectors are compared once. Only the shape of the blocks depends on how many different ones there are.
    room = F.lit(BLOCK) / F.greatest(F.lit(1), F.col("size") / WIDE)
    slices = keys.groupBy("home", "size").agg(F.approx_count_distinct("key").alias("n")).select("home", F.ceil(F.col("n") / room).cast("int").alias("slices"))
    blocks = stored(
        places.groupBy("key").agg(F.min("vec_id").alias("class_id"), F.count("*").alias("copies"), *(F.first(c).alias(c) for c in ("home", "size", "vector")))
        .join(F.broadcast(slices), "home")  # one row for each pivot
        .select("class_id", "copies", "home", "size", "vector", F.pmod(F.xxhash64("key"), "slices").cast("int").alias("slice"))
        .groupBy("home", "slice").applyInArrow(_packed(dtype, pivots, first_cell, reach), BLOCK_COLUMNS),
        "blocks",
    )
    # Every part of the blocks meets every part, so the number of tasks grows with that of the blocks.
    parts = blocks.repartition(math.ceil(2 * math.sqrt(blocks.count())) or 1)
    others = parts.select(*(F.col(c).alias(f"other_{c}") for c in parts.columns))
    meet = (F.col("block") <= F.col("other_block")) & F.array_contains("reaches", F.col("other_cell")) & F.array_contains("other_reaches", F.col("cell"))
    pairs = parts.hint("shuffle_replicate_nl").join(others, meet).drop("reaches", "other_reaches", "other_size")
    found = stored(pairs.mapInArrow(_linked_blocks(dtype, pivots, first_cell, reach, least_cosine), "one bigint, other bigint, n bigint"), "links")
    counts = found.groupBy(F.col("one").alias("class_id")).agg(F.sum("n").alias("n"))
    joined = components(found.select("one", "other")).withColumnRenamed("id", "class_id")
    classes = keys.groupBy("key").agg(F.min("vec_id").alias("class_id"), F.count("*").alias("copies"))
    grouped = (
        keys.select("vec_id", "key").join(classes, "key")
        .join(counts, "class_id", "left")
        .join(joined, "class_id", "left")
        .select("vec_id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "class_id").alias("component_id"))
    )
    alone = vectors.where(~F.col("usable")).select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    return grouped.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and group of every row of the embeddings."""
    return vector_groups(read_table(spark, source_dir, "embeddings"))
