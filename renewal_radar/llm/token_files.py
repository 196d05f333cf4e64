"""A corpus as files of token ids, in the order of the documents.

A file holds the blocks of its ids (``token_blocks``), then the tables that find a
document: its id and number of tokens, and the byte where each block begins. The last
40 bytes say where the tables are. A manifest, committed by Spark, lists the files that
count, so a task that runs twice leaves no double document.
"""

from __future__ import annotations

import os
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from renewal_radar.llm.tables import new_folder, read_table, stored
from renewal_radar.llm.token_blocks import BLOCK, pack, unpack
from renewal_radar.llm.word_encoder import word_encoder
from renewal_radar.llm.workers import ship_package

END_ID = 2
FOOTER = struct.Struct("<QQQQ8s")
MARK = b"PFORIDS1"
#: Blocks that are packed or read at once.
STEP = 4096


def default_tokenizer() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class _Writer:
    """Writes one file, a few thousand blocks at a time."""

    def __init__(self, folder: str):
        files, root = FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        self.name = f"tokens-{uuid.uuid4().hex}.pfor"
        self.file = files.open_output_stream(f"{root}/{self.name}")
        self.waiting: list[bytes] = []
        self.bytes_waiting = 0
        self.sizes: list[np.ndarray] = []
        self.docs: list[np.ndarray] = []

    def add(self, doc_ids: np.ndarray, texts: list[bytes]) -> None:
        self.docs.append(np.stack([doc_ids, [len(t) // 4 for t in texts]], axis=1).astype("<i8"))
        self.waiting += texts
        self.bytes_waiting += sum(map(len, texts))
        if self.bytes_waiting >= STEP * BLOCK * 4:
            self._flush(False)

    def _flush(self, last: bool) -> None:
        ids = np.frombuffer(b"".join(self.waiting), dtype="<u4")
        whole = len(ids) if last else len(ids) // BLOCK * BLOCK
        for low in range(0, whole, STEP * BLOCK):
            data, sizes = pack(ids[low : min(whole, low + STEP * BLOCK)])
            self.file.write(data)
            self.sizes.append(sizes)
        self.waiting = [ids[whole:].tobytes()]
        self.bytes_waiting = len(self.waiting[0])

    def close(self) -> tuple[str, int, int]:
        """The file's name, first document and number of ids."""
        self._flush(True)
        docs = np.concatenate(self.docs)
        starts = np.cumsum(np.concatenate([np.zeros(1, np.int64), *self.sizes])).astype("<i8")
        self.file.write(docs.tobytes() + starts.tobytes())
        self.file.write(FOOTER.pack(int(starts[-1]), len(docs), len(starts) - 1, int(docs[:, 1].sum()), MARK))
        self.file.close()
        return self.name, int(docs[0, 0]), int(docs[:, 1].sum())


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """Write the ids of all texts, each followed by ``end_id``, in ascending order of doc_id; the manifest comes back.

    The manifest has a row for each file: path, first_doc, n_tokens and before, the number of
    ids in all files before it. A null text is empty; a row without a doc_id isn't written.
    ``folder`` must be visible to all executors. An empty table gives no files.
    """
    ship_package(docs.sparkSession)
    end = struct.pack("<I", end_id)

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = None
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                part = batch.slice(low, 500)
                writer = writer or _Writer(folder)
                writer.add(part.column("doc_id").to_numpy(), [t + end for t in word_encoder(tokenizer).encode(part.column("text"))])
        if writer:
            name, first, n = writer.close()
            yield pa.record_batch({"path": [f"{folder}/{name}"], "first_doc": pa.array([first], pa.int64()), "n_tokens": pa.array([n], pa.int64())})

    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).where("doc_id IS NOT NULL")
    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = stored(ordered.mapInArrow(written, "path string, first_doc bigint, n_tokens bigint"), "manifest")
    earlier = Window.orderBy("first_doc").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return files.withColumn("before", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))


def _documents(path: str, before: int) -> Iterator[pa.RecordBatch]:
    files, name = FileSystem.from_uri(path)
    with files.open_input_file(name) as file:
        size = file.size()
        docs_at, n_docs, n_blocks, _, mark = FOOTER.unpack(file.read_at(FOOTER.size, size - FOOTER.size))
        if mark != MARK:
            raise ValueError(f"{path} is not a token file")
        docs = np.frombuffer(file.read_at(n_docs * 16, docs_at), dtype="<i8").reshape(-1, 2)
        starts = np.frombuffer(file.read_at((n_blocks + 1) * 8, docs_at + n_docs * 16), dtype="<i8")
        ends = np.cumsum(docs[:, 1])
        low = 0
        while low < n_docs:
            first = int(ends[low] - docs[low, 1])
            high = max(low + 1, int(np.searchsorted(ends, first + STEP * BLOCK, side="right")))
            blocks = slice(first // BLOCK, -(-int(ends[high - 1]) // BLOCK))
            at = starts[blocks.start : blocks.stop + 1]
            ids = unpack(file.read_at(int(at[-1] - at[0]), int(at[0])), at[:-1] - at[0]).astype("<u4")
            ids = ids[first - blocks.start * BLOCK :]
            cuts = np.r_[0, ends[low:high] - first]
            tokens = pa.array([ids[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())
            yield pa.record_batch(
                {"doc_id": docs[low:high, 0], "start": before + first + cuts[:-1], "n_tokens": docs[low:high, 1], "tokens": tokens}
            )
            low = high


def read_token_files(manifest: DataFrame) -> DataFrame:
    """The documents of the files in a manifest: doc_id, start (ids before it in the corpus), n_tokens and tokens.

    ``tokens`` holds the ids as little-endian unsigned 32-bit integers.
    """
    ship_package(manifest.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield from _documents(row["path"], row["before"])

    files = manifest.select("path", "before").repartition(max(1, manifest.count()))
    return files.mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, tokens binary")


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents to token files, read the files back and describe each document's ids."""
    manifest = write_token_files(read_table(spark, source_dir, "documents"), new_folder(spark, "tokens"), default_tokenizer())
    return read_token_files(manifest).select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))
