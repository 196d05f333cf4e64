"""How the tokens of two tokenizers cover the same texts.

The first tokenizer is a byte-level one of the tokenizers library, the second a sentencepiece
model. Both cut a text with a space before it. Where a token of either ends at the same byte,
a group of tokens ends; tokens whose bytes overlap are linked.

Equal texts are brought together first, by their full text, and aligned once; their links
count as often as the text occurs. No token of either kind reaches from a letter or mark over
a space, so a text is aligned part by part, and a worker remembers the parts that it met. Texts
are worked through in chunks. A chunk lists its different pairs of linked tokens with their
counts, and only these lists meet across the corpus: the work of the most common pair grows
with the number of chunks, not of texts.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from renewal_radar.functions.skew import split_hot_join
from renewal_radar.llm.tables import read_table, stored
from renewal_radar.llm.workers import ship_package

#: Characters of text in a chunk, and characters of a long text that are worked on at once.
CHUNK = 3 << 20
#: Parts that a worker remembers; then it forgets those not met again since as many were new.
MOST_PARTS = 350_000

# A text may be cut before a space that follows a letter, digit or ASCII mark.
CUT = re.compile(r"(?<=[\w!-~])(?= )")
PLAIN = re.compile(" [A-Za-z]+")


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: printable ones for themselves, the rest from U+0100 on."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + k): b for k, b in enumerate(other)}


@functools.cache
def aligner(byte_tokenizer: str, piece_model: str) -> Aligner:
    """The aligner of two tokenizer files, one per worker process."""
    return Aligner(byte_tokenizer, piece_model)


class Aligner:
    """Aligns parts of texts. What it finds of a part is (groups as text, tokens of either kind, groups, links).

    Each link is a number: the first token's id times 2**32, plus the second's. A part that either
    tokenizer doesn't give back byte by byte is None.
    """

    def __init__(self, byte_tokenizer: str, piece_model: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.first = Tokenizer.from_file(byte_tokenizer)
        self.first.encode_special_tokens = True
        self.second = SentencePieceProcessor(model_file=piece_model)
        letters = byte_letters()
        names = {i: token for token, i in self.first.get_vocab().items()}
        # Special tokens never occur; their names may hold letters that stand for no byte.
        self.first_bytes = [bytes(letters.get(c, 0) for c in names.get(i, "")) for i in range(max(names) + 1)]
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        byte_piece = self.second.is_byte
        self.second_bytes = [bytes([int(p[3:5], 16)]) if byte_piece(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.sizes = [np.array([len(b) for b in table]) for table in (self.first_bytes, self.second_bytes)]
        self.names = [str(i) for i in range(max(map(len, self.sizes)))]
        self.space = self.second.piece_to_id("▁")
        self.parts: dict[str, tuple | None] = {}
        self.older: dict[str, tuple | None] = {}

    def _ids(self, parts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        plain = {p: [t.id for t in self.first.model.tokenize("Ġ" + p[1:])] for p in parts if PLAIN.fullmatch(p)}
        rest = [p for p in parts if p not in plain]
        plain.update(zip(rest, (e.ids for e in self.first.encode_batch_fast(rest, add_special_tokens=False))))
        # The model puts a space before every text, but not before an empty one.
        second = self.second.encode([p[1:] for p in parts], num_threads=1)
        return [plain[p] for p in parts], [ids if p != " " else [self.space] for p, ids in zip(parts, second)]

    def _whole(self, parts: list[str], first: list[list[int]], second: list[list[int]]) -> list[bool]:
        """Whether both tokenizers give back each part byte by byte."""
        one, other = self.first_bytes.__getitem__, self.second_bytes.__getitem__
        if len(parts) > 1:
            # Nearly always all do: then all bytes are equal, and each part has its own number of them.
            sizes = np.array([len(p.encode()) for p in parts])
            all_ids = [np.array(list(chain.from_iterable(ids)), dtype=np.int64) for ids in (first, second)]
            sums = [np.r_[0, np.cumsum(table[i])][np.r_[0, np.cumsum(list(map(len, ids)))]] for table, i, ids in zip(self.sizes, all_ids, (first, second))]
            if all(np.array_equal(np.diff(s), sizes) for s in sums):
                if b"".join(map(one, all_ids[0].tolist())) == b"".join(map(other, all_ids[1].tolist())) == "".join(parts).encode():
                    return [True] * len(parts)
        return [b"".join(map(one, a)) == b"".join(map(other, b)) == part.encode() for part, a, b in zip(parts, first, second)]

    def _align(self, parts: list[str]) -> Iterator[tuple | None]:
        both = self._ids(parts)
        whole = self._whole(parts, *both)
        counts = [np.array([len(x) if ok else 0 for x, ok in zip(ids, whole)]) for ids in both]
        first, second = (np.array([i for x, ok in zip(ids, whole) if ok for i in x], dtype=np.int64) for ids in both)
        # Every part ends with a token of either kind, so the parts can stand one after another.
        ends = [np.cumsum(self.sizes[0][first]), np.cumsum(self.sizes[1][second])]
        common = np.intersect1d(*ends, assume_unique=True)
        last = [np.searchsorted(e, common) + 1 for e in ends]
        # A token is linked with those from the one that holds its first byte to the one that holds its last.
        low = np.searchsorted(ends[1], ends[0] - self.sizes[0][first], side="right")
        high = np.searchsorted(ends[1], ends[0], side="left") + 1
        n_links = high - low
        at = np.arange(n_links.sum()) - np.repeat(np.cumsum(n_links) - n_links, n_links)
        links = np.repeat(first, n_links) << 32 | second[np.repeat(low, n_links) + at]
        link_ends = np.r_[0, np.cumsum(n_links)][np.r_[0, np.cumsum(counts[0])]]
        group_ends = np.searchsorted(last[0], np.cumsum(counts[0]), side="right")
        a, b = (list(map(self.names.__getitem__, ids.tolist())) for ids in (first, second))
        a_last, b_last = (x.tolist() for x in last)
        a_from = b_from = 0
        texts = []
        for a_to, b_to in zip(a_last, b_last):
            one = a[a_from] if a_to - a_from == 1 else ",".join(a[a_from:a_to])
            texts.append(one + "|" + (b[b_from] if b_to - b_from == 1 else ",".join(b[b_from:b_to])))
            a_from, b_from = a_to, b_to
        group = 0
        for k, (ok, n_a, n_b, groups) in enumerate(zip(whole, *(c.tolist() for c in counts), group_ends.tolist())):
            yield (";".join(texts[group:groups]).encode(), n_a, n_b, groups - group, links[link_ends[k] : link_ends[k + 1]].tobytes()) if ok else None
            group = groups

    def learn(self, parts: dict[str, int]) -> list[tuple | None]:
        """What is found of each part."""
        if len(self.parts) > MOST_PARTS:
            self.older, self.parts = self.parts, {}
        known = self.parts
        known.update((p, self.older[p]) for p in parts if p in self.older)
        new = [p for p in parts if p not in known]
        for low in range(0, len(new), 20_000):
            some = new[low : low + 20_000]
            known.update(zip(some, self._align(some)))
        return [known[p] for p in parts]


def text_parts(text: str) -> Iterator[list[str]]:
    """The parts of a text with a space before it; a long text comes in several lists."""
    text, start = " " + text, 0
    while start < len(text):
        cut = CUT.search(text, start + CHUNK) if len(text) - start > CHUNK else None
        stop = cut.start() if cut else len(text)
        yield CUT.split(text[start:stop])
        start = stop


#: What a chunk's rows hold. The first row has the chunk's parts: each part's links as places in the list of
#: different pairs, where they end, and how often each pair occurs. Each other row has a text, or a piece of a
#: long one, as places in the list of parts.
CHUNK_ROWS = (
    "chunk string, text_id string, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
    "parts binary, links binary, link_ends binary, pairs array<bigint>, counts array<bigint>"
)
MEASURES = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


class Chunk:
    """Texts that are aligned together."""

    def __init__(self, alignments: Aligner):
        self.alignments = alignments
        self.places: dict[str, int] = {}
        self.texts: list[tuple[str, int, np.ndarray, object, bool]] = []
        self.size = 0

    def add(self, text_id: str, copies: int, parts: list[str], digest: object, last: bool) -> None:
        """A text or a piece of one; ``digest`` takes its groups, and ``last`` says that nothing of it follows."""
        places = self.places
        self.texts.append((text_id, copies, np.array([places.setdefault(p, len(places)) for p in parts], dtype=np.uint32), digest, last))
        self.size += sum(map(len, parts))

    def rows(self) -> pa.RecordBatch:
        found = self.alignments.learn(self.places)
        whole = np.array([f is not None for f in found])
        found = [f or (b"", 0, 0, 0, b"") for f in found]
        groups = [f[0] for f in found]
        numbers = np.array([(*f[1:4], len(f[4]) // 8) for f in found], dtype=np.int64)
        weights = np.zeros(len(found), dtype=np.int64)
        columns: dict[str, list] = {name.split()[0]: [] for name in CHUNK_ROWS.split(", ")}
        for text_id, copies, parts, digest, last in self.texts:
            if not whole[parts].all():
                parts, digest, last = parts[:0], None, False
            np.add.at(weights, parts, copies)
            if digest:
                digest.update(b";".join(map(groups.__getitem__, parts.tolist())) + (b"" if last else b";"))
            sums = numbers[parts].sum(axis=0).tolist()
            values = (None, text_id, *sums, digest.hexdigest() if last else "", parts.tobytes(), None, None, None, None)
            for column, value in zip(columns.values(), values):
                column.append(value)
        pairs, links = np.unique(np.frombuffer(b"".join(f[4] for f in found), dtype=np.int64), return_inverse=True)
        counts = np.zeros(len(pairs), dtype=np.int64)
        np.add.at(counts, links, np.repeat(weights, numbers[:, 3]))
        head = dict.fromkeys(columns) | {"links": links.astype(np.uint16 if len(pairs) <= 1 << 16 else np.uint32).tobytes(), "link_ends": np.cumsum(numbers[:, 3]).tobytes(), "pairs": pairs, "counts": counts}
        for name, column in columns.items():
            column.insert(0, head[name])
        columns["chunk"] = [uuid.uuid4().hex] * len(columns["parts"])
        kinds = {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary(), "array<bigint>": pa.list_(pa.int64())}
        return pa.record_batch({name: pa.array(columns[name], kinds[kind]) for name, kind in map(str.split, CHUNK_ROWS.split(", "))})


def _chunks(byte_tokenizer: str, piece_model: str):
    """A function of texts (text_id, copies, text) that gives the rows of their chunks."""

    def chunked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        alignments = aligner(byte_tokenizer, piece_model)
        chunk = Chunk(alignments)
        for batch in batches:
            for text_id, copies, text in zip(*(batch.column(k) for k in ("text_id", "copies", "text"))):
                text, digest = text.as_py(), hashlib.sha256()
                # Links of a long text's first pieces may only count if all its pieces turn out whole.
                if len(text) > CHUNK and any(None in alignments.learn(dict.fromkeys(parts)) for parts in text_parts(text)):
                    text = ""
                left = len(text) + 1
                for parts in text_parts(text) if text else ():
                    left -= sum(map(len, parts))
                    chunk.add(text_id.as_py(), copies.as_py(), parts, digest, not left)
                    if chunk.size >= CHUNK:
                        yield chunk.rows()
                        chunk = Chunk(alignments)
        if chunk.texts:
            yield chunk.rows()

    return chunked


def _measured(rows: pa.Table, pairs: pa.Table) -> pa.Table:
    """The measures of a chunk's texts, from the corpus-wide counts of its pairs (place, total and best)."""
    head, texts = rows.filter(rows["text_id"].is_null()), rows.filter(rows["text_id"].is_valid())
    values = np.zeros((pairs.num_rows, 2), dtype=np.int64)
    values[pairs["place"].to_numpy()] = np.stack([pairs["best"].to_numpy(), pairs["total"].to_numpy()], axis=1)
    links = np.frombuffer(head["links"][0].as_py(), dtype=np.uint16 if len(values) <= 1 << 16 else np.uint32)
    ends = np.r_[0, np.frombuffer(head["link_ends"][0].as_py(), dtype=np.int64)]
    of_parts = np.diff(np.r_[np.zeros((1, 2), np.int64), np.cumsum(values[links], axis=0)][ends], axis=0)
    sums = np.array([of_parts[np.frombuffer(p.as_buffer(), dtype=np.uint32)].sum(axis=0) for p in texts["parts"]]).reshape(-1, 2)
    texts = texts.select(["text_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"])
    return texts.append_column("n_best", pa.array(sums[:, 0])).append_column("count_sum", pa.array(sums[:, 1]))


def aligned_tokens(docs: DataFrame, byte_tokenizer: str, piece_model: str) -> DataFrame:
    """How the tokens of both tokenizers cover each document.

    ``docs`` has doc_id and text. Columns: doc_id, n_a and n_b (tokens of either kind), n_groups,
    n_links, n_best (links whose pair is the most frequent of all with its second token, ties
    included), count_sum (the corpus-wide counts of the links' pairs, added up) and groups_sha256,
    over all groups written as ``a1,a2|b1;a3|b2,b3``. A text that is null or empty, or that either
    tokenizer doesn't give back byte by byte, has no tokens: zeros and an empty digest. Rows that
    repeat a doc_id, or have none, each give a row.
    """
    ship_package(docs.sparkSession)
    text = F.col("text").cast("string")
    texts = docs.select(text.alias("text")).where("text != ''").groupBy("text").agg(F.count("*").alias("copies"))
    texts = texts.select(F.sha2("text", 256).alias("text_id"), "copies", "text")
    chunks = stored(texts.mapInArrow(_chunks(byte_tokenizer, piece_model), CHUNK_ROWS), "aligned")

    pairs = chunks.where("pairs IS NOT NULL").select("chunk", F.posexplode(F.arrays_zip("pairs", "counts")).alias("place", "pair"))
    pairs = pairs.select("chunk", "place", F.col("pair.pairs").alias("pair"), F.col("pair.counts").alias("n"))
    totals = pairs.groupBy("pair").agg(F.sum("n").alias("total"))
    highest = F.max("total").over(Window.partitionBy(F.col("pair").bitwiseAND(0xFFFFFFFF)))  # at most one row for each first token
    totals = totals.select("pair", "total", (F.col("total") == highest).cast("int").alias("best"))
    found = pairs.join(totals, "pair").select(F.col("chunk").alias("found_in"), "place", "total", "best")
    schema = "text_id string, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, n_best bigint, count_sum bigint"
    pieces = chunks.drop("pairs", "counts").groupBy("chunk").cogroup(found.groupBy("found_in")).applyInArrow(_measured, schema)
    measures = pieces.groupBy("text_id").agg(*(F.sum(m).alias(m) for m in MEASURES), F.max("groups_sha256").alias("groups_sha256"))

    keys = stored(docs.select(F.col("doc_id").cast("bigint"), F.sha2(text, 256).alias("text_id")), "text-ids")
    joined = split_hot_join(keys, measures, "text_id", "left")
    return joined.select("doc_id", *(F.coalesce(m, F.lit(0)).alias(m) for m in MEASURES), F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))


def document_alignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """How a byte-level and a sentencepiece vocabulary cover every document."""
    folder = os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, source_dir, "documents")
    return aligned_tokens(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
