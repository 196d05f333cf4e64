"""Document quality from the lines of a text.

A conditional random field (``line_field``) labels every line good or bad from
the look of the line and its neighbours. The share of a text's bytes that lie in
bad lines, with each line counted by its probability, is turned into a score
between 0 (junk) and 1 (clean prose).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from renewal_radar.llm.line_features import lines_of
from renewal_radar.llm.line_field import LineField, fit, indexes, marginals
from renewal_radar.llm.tables import read_table
from renewal_radar.llm.text_arrays import text_slices
from renewal_radar.llm.workers import ship_package

#: Labelled documents that the model is fitted on, at most.
TRAINING_DOCUMENTS = 6000
#: Lines of one document that the model is fitted on, at most. A longer document gives runs of
#: TRAINING_RUN lines, spread evenly from its first line to its last.
TRAINING_LINES = 200
TRAINING_RUN = 20
#: Bad shares below this count as equal when the score is fitted, so that perfect documents don't set its scale.
CLEAN_SHARE = 0.01
#: Documents below this score are rejected.
LEAST_SCORE = 0.3


@dataclass
class QualityModel:
    """The line model, and the straight line from a text's bad share (as log odds) to its score (as log odds)."""

    field: LineField
    slope: float
    level: float


def _odds(share: np.ndarray) -> np.ndarray:
    share = np.clip(share, 1e-4, 1 - 1e-4)
    return np.log(share / (1 - share))


def bad_shares(field: LineField, bands: np.ndarray, text: np.ndarray, size: np.ndarray, texts: int) -> np.ndarray:
    """For each text the length-weighted mean probability that a line is bad; 0 for a text without words."""
    if not len(text):
        return np.zeros(texts)
    bad, _ = marginals(field, indexes(bands, text), text)
    return np.bincount(text, bad * size, texts) / np.maximum(np.bincount(text, size, texts), 1)


def score_texts(model: QualityModel, column: pa.Array) -> np.ndarray:
    """The score of each text of a string column."""
    scores = np.empty(len(column))
    for texts in text_slices(column):
        lines = lines_of(texts)
        share = bad_shares(model.field, lines.bands, lines.text, lines.size, len(texts))
        scores[texts.first : texts.first + len(texts)] = 1 / (1 + np.exp(-(model.level + model.slope * _odds(share))))
    return scores


def fit_model(bands: np.ndarray, text: np.ndarray, size: np.ndarray, good: np.ndarray) -> QualityModel:
    """Fit on lines (``text``: index of the line's document) and one label per document.

    Only documents have labels, so lines start with their document's label. A first
    fit without chaining then finds the clean lines inside bad documents; the chained
    model learns from the corrected lines.
    """
    applies = indexes(bands, text)
    bad = 1.0 - good[text]
    chance, _ = marginals(fit(applies, text, bad, chained=False, rounds=100), applies, text)
    worst = np.zeros(len(good))
    np.maximum.at(worst, text, chance)
    usual = bad.mean() if len(bad) else 0.0
    telling = chance * (1 - usual) >= 2 * usual * (1 - chance)  # at least twice the odds of any line to be in a bad document
    bad = bad * (telling | (chance == worst[text]))
    field = fit(applies, text, bad, chained=True)
    x = _odds(np.maximum(bad_shares(field, bands, text, size, len(good)), CLEAN_SHARE))
    slope, level = 0.0, 0.0
    for _ in range(50):  # logistic regression by Newton's method
        p = 1 / (1 + np.exp(-(level + slope * x)))
        w = p * (1 - p) + 1e-6
        gradient = np.array([(good - p).sum() - 1e-2 * level, ((good - p) * x).sum() - 1e-2 * slope])
        curve = np.array([[w.sum() + 1e-2, (w * x).sum()], [(w * x).sum(), (w * x * x).sum() + 1e-2]])
        level, slope = np.clip(np.array([level, slope]) + np.clip(np.linalg.solve(curve, gradient), -2, 2), -20, 20)
    return QualityModel(field, float(slope), float(level))


def spread_lines(n: int) -> np.ndarray:
    """The numbers of the lines that the model is fitted on, of a document with ``n`` lines."""
    if n <= TRAINING_LINES:
        return np.arange(n)
    starts = np.linspace(0, n - TRAINING_RUN, TRAINING_LINES // TRAINING_RUN).astype(np.int64)
    return (starts[:, None] + np.arange(TRAINING_RUN)).ravel()


def _training_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_slices(batch.column("text")):
            lines = lines_of(texts)
            for k in range(len(texts)):
                low, high = np.searchsorted(lines.text, [k, k + 1])
                used = low + spread_lines(high - low)
                yield pa.record_batch(
                    {
                        "good": batch.column("good").slice(texts.first + k, 1),
                        "size": pa.array([lines.size[used].astype(np.int64)], pa.list_(pa.int64())),
                        "bands": pa.array([lines.bands[used].tobytes()], pa.binary()),
                    }
                )


def train(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> QualityModel:
    """Fit a model on at most ``most`` labelled documents, picked by a hash of their id.

    ``docs`` has doc_id and text, ``labels`` doc_id and quality (1 good, 0 bad). Rows
    without id or label don't count. Without any usable row every text scores 0.5.
    """
    ship_package(docs.sparkSession)
    picked = (
        labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
        .select("doc_id", F.col("quality").cast("int").alias("good"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "good")
        .limit(most)
    )
    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(picked), "doc_id")
        .select("text", "good")
        .mapInArrow(_training_lines, "good int, size array<bigint>, bands binary")
        .collect()
    )
    rows = sorted((r for r in rows if r["size"]), key=lambda r: (r["good"], bytes(r["bands"]), r["size"]))
    if not rows:
        return fit_model(np.empty((0, 12), np.uint8), np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
    bands = np.frombuffer(b"".join(bytes(r["bands"]) for r in rows), dtype=np.uint8)
    size = np.concatenate([r["size"] for r in rows])
    text = np.repeat(np.arange(len(rows)), [len(r["size"]) for r in rows])
    return fit_model(bands.reshape(len(size), -1), text, size, np.array([float(r["good"]) for r in rows]))


def score(docs: DataFrame, model: QualityModel, least: float = LEAST_SCORE) -> DataFrame:
    """``docs`` with the columns score (0 to 1) and predicted (1 if the score is at least ``least``).

    Every whole text is scored; null and empty texts get the score of a text
    without bad lines. Columns of those names in ``docs`` are replaced.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("score", "predicted")
    schema = StructType([*docs.schema.fields, StructField("score", DoubleType()), StructField("predicted", IntegerType())])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = score_texts(model, batch.column("text"))
            columns = [*batch.columns, pa.array(values), pa.array((values >= least).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "score", "predicted"])

    return docs.mapInArrow(scored, schema)


def good_documents(docs: DataFrame, model: QualityModel, least: float = LEAST_SCORE) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``least``."""
    ship_package(docs.sparkSession)

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(score_texts(model, batch.column("text")) >= least))

    return docs.mapInArrow(good, docs.schema)


def held_out() -> Column:
    """Every fifth document by a checksum of its id: kept from training, for measuring."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document, from a model fitted on the labelled documents that aren't held out."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, source_dir, "labels").where(~held_out())
    scored = score(docs, train(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")
