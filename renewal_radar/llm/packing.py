"""Packs documents into training sequences of a fixed number of tokens.

Each document goes into the open sequence (bin) that it fills best, largest documents
first. No bin holds two documents of one source, two copies of one text or two texts of
one duplicate cluster: a bin carries the sources, repeated texts and clusters that it
holds as bits, and the search goes on from the tightest bin to the next larger gap until
it finds a bin without a conflict.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from renewal_radar.llm.near_duplicates import duplicate_groups
from renewal_radar.llm.tables import read_table, stored
from renewal_radar.llm.token_files import default_tokenizer
from renewal_radar.llm.word_encoder import word_encoder
from renewal_radar.llm.workers import ship_package

#: Tokens in a training sequence.
CAPACITY = 2048
#: Documents are packed in groups of about this many pieces, each group on its own. The
#: last bins of a group stay open, a few in thousands.
GROUP_PIECES = 10_000


def best_fit(lengths: list[int], conflicts: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """The bin of each piece, and where in the bin it begins.

    ``conflicts`` has a bit for everything that may occur only once in a bin. Pieces are placed
    in the given order. Among the bins that fit and have none of its bits, a piece takes one
    with the smallest gap, else it opens a new bin.
    """
    # Open bins by gap, then by the bits that they hold; ``gaps`` has a bit for every gap that occurs.
    open_bins: list[dict[int, list[int]]] = [{} for _ in range(capacity + 1)]
    gaps, bins, bin_of, start = 0, 0, [], []
    for length, bits in zip(lengths, conflicts):
        gap, rest = length, gaps >> length
        held = chosen = None
        while rest:
            step = (rest & -rest).bit_length() - 1
            gap, rest = gap + step, rest >> step
            held = next((h for h in open_bins[gap] if not h & bits), None)
            if held is not None:
                break
            gap, rest = gap + 1, rest >> 1
        if held is None:
            gap, held, chosen, bins = capacity, 0, bins, bins + 1
        else:
            level = open_bins[gap]
            chosen = level[held].pop()
            if not level[held]:
                del level[held]
            if not level:
                gaps &= ~(1 << gap)
        bin_of.append(chosen)
        start.append(capacity - gap)
        if gap > length:
            open_bins[gap - length].setdefault(held | bits, []).append(chosen)
            gaps |= 1 << (gap - length)
    return bin_of, start


def _packed(capacity: int):
    """A function that packs one group of pieces."""

    def packed(group: pa.Table) -> pa.Table:
        group = group.sort_by([("n_tokens", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
        numbers: dict[object, int] = defaultdict(lambda: len(numbers))
        conflicts = [0] * len(group)
        for kind in ("source", "copy", "cluster"):
            values = group.column(kind).to_pylist()
            repeated = {v for v, n in Counter(values).items() if n > 1 and v is not None}
            conflicts = [bits | (1 << numbers[kind, v] if v in repeated else 0) for bits, v in zip(conflicts, values)]
        bins, start = best_fit(group.column("n_tokens").to_pylist(), conflicts, capacity)
        bin_id = pa.array(np.array(bins, dtype=np.int64) + (group.column("group")[0].as_py() << 32))
        return group.select(["doc_id", "piece", "n_tokens"]).append_column("bin_id", bin_id).append_column("start", pa.array(start, pa.int32()))

    return packed


def packed_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, clusters: DataFrame | None = None) -> DataFrame:
    """Where every document goes: doc_id, piece, n_tokens, bin_id and start (its first token's place in the bin).

    A document has the tokens of its whole text and an end token; one with more than ``capacity``
    is cut into pieces of that length and a rest. ``docs`` has doc_id, text and source. A null or
    empty text has only its end token. Documents without a source conflict with none over it, and
    empty texts don't count as copies. ``clusters`` gives documents (doc_id) their duplicate cluster
    (cluster, a whole number); without it only equal texts are kept apart. Rows that repeat a doc_id
    are packed as they come, all in the smallest cluster given for that doc_id.
    """
    ship_package(docs.sparkSession)
    copy = F.when(F.octet_length("text") > 0, F.xxhash64("text")).alias("copy")
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("source").cast("string"), copy, F.col("text").cast("string"))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = pa.array(word_encoder(tokenizer).lengths(batch.column("text")) + 1)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], n], names=["doc_id", "source", "copy", "n_tokens"])

    sizes = stored(docs.mapInArrow(measured, "doc_id bigint, source string, copy bigint, n_tokens bigint"), "lengths")
    n_pieces = sizes.agg(F.sum(F.expr(f"(n_tokens - 1) div {capacity} + 1"))).first()[0] or 0
    groups = max(1, -(-n_pieces // GROUP_PIECES))
    if clusters is None:
        sizes = sizes.withColumn("cluster", F.lit(None).cast("bigint"))
    else:
        # Only the counts meet the clusters; the texts stay where they are.
        sizes = sizes.join(clusters.groupBy("doc_id").agg(F.min("cluster").cast("bigint").alias("cluster")), "doc_id", "left")
    pieces = sizes.withColumn("piece", F.explode(F.sequence(F.lit(0).cast("bigint"), F.expr(f"(n_tokens - 1) div {capacity}"))))
    pieces = pieces.withColumn("n_tokens", F.least(F.lit(capacity), F.col("n_tokens") - F.col("piece") * capacity).cast("int"))
    pieces = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    return pieces.groupBy("group").applyInArrow(_packed(capacity), "doc_id bigint, piece bigint, n_tokens int, bin_id bigint, start int")


def document_packing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every document goes when the whole corpus is packed into sequences, near duplicates apart."""
    docs = read_table(spark, source_dir, "documents")
    clusters = stored(duplicate_groups(docs).select("doc_id", F.col("component_id").alias("cluster")), "clusters")
    return packed_documents(docs, default_tokenizer(), clusters=clusters)
