"""Language identification by nearest centroid.

A text becomes a vector of its three-byte sequences around letters, hashed into
buckets, weighted by TF-IDF and scaled to length 1. Each language is described by
several centroids, found by clustering some of its texts, so that a language with
several kinds of text keeps a tight description of each. A text gets the language
of the centroid with the largest cosine. It is rejected if it is much farther from
that centroid than the texts that the centroid was fitted on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from renewal_radar.llm.tables import read_table
from renewal_radar.llm.text_arrays import text_slices
from renewal_radar.llm.workers import ship_package

#: Buckets for the three-byte sequences.
BUCKETS = 4096
#: Centroids of each language.
CENTROIDS = 4
#: Texts of each language that its centroids are fitted on, about; document frequencies come from all of them.
TRAINING_TEXTS = 1000
#: A centroid accepts texts down to SLACK times the cosine that all but LOWEST of its own training texts reach.
#: Some training texts may have a wrong language, so the very lowest don't count.
LOWEST = 0.01
SLACK = 0.6
#: A centroid of fewer training texts takes the cosines of all of its language.
OWN_TEXTS = 20
#: The answer for a text without a letter.
UNKNOWN = "und"

# Letters (a-z after lower-casing, and all bytes of characters beyond ASCII) stay; the rest is a gap.
LETTERS = np.zeros(256, dtype=np.int64)
LETTERS[97:123] = np.arange(1, 27)
LETTERS[128:] = np.arange(27, 155)


@dataclass
class LanguageModel:
    """Weight of each bucket, and one centroid per row with its language and the least cosine that it accepts."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    least: np.ndarray


def bucket_counts(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Counts of a string column's sequences, texts by buckets, in blocks of some hundred texts."""
    lowered = pc.utf8_lower(column.cast(pa.large_string()))
    for texts in text_slices(lowered, slice_rows=512):
        codes = LETTERS[texts.data]
        before, after = np.zeros_like(codes), np.zeros_like(codes)
        before[1:], after[:-1] = codes[:-1], codes[1:]
        edges = texts.bounds[1:-1]
        before[edges[edges < len(codes)]] = 0
        after[edges[edges > 0] - 1] = 0
        bucket = (((before * 155 + codes) * 155 + after) * 2654435761 >> 12) % BUCKETS
        row = np.repeat(np.arange(len(texts)) * BUCKETS, np.diff(texts.bounds))
        cells = (row + bucket)[codes > 0]
        yield texts.first, np.bincount(cells, minlength=len(texts) * BUCKETS).reshape(len(texts), BUCKETS)


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def text_vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Unit TF-IDF vectors; a text without letters is all zero."""
    return unit_rows(np.log1p(counts.astype(np.float32)) * idf.astype(np.float32))


def cluster(vectors: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """At most ``k`` unit centroids of unit vectors: k-means by cosine, started from vectors far apart."""
    centers = unit_rows(vectors.mean(axis=0, keepdims=True))
    while len(centers) < min(k, len(vectors)):
        centers = np.vstack([centers, vectors[np.argmin((vectors @ centers.T).max(axis=1))]])
    for _ in range(rounds):
        nearest = np.argmax(vectors @ centers.T, axis=1)
        centers = unit_rows(np.stack([vectors[nearest == c].sum(axis=0) for c in np.unique(nearest)]))
    return centers


def least_cosines(vectors: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """The least cosine that each centroid accepts, from its own vectors.

    Each vector is compared with the centroid of the others, as a new text would be. A vector
    that is alone at its centroid tells nothing; if all are, only texts without a common bucket are rejected.
    """
    nearest = np.argmax(vectors @ centers.T, axis=1)
    cosines = np.full(len(vectors), np.nan)
    for c in range(len(centers)):
        own = vectors[nearest == c]
        if len(own) > 1:
            cosines[nearest == c] = (own * unit_rows(own.sum(axis=0) - own)).sum(axis=1)
    measured = ~np.isnan(cosines)
    least = []
    for c in range(len(centers)):
        own = measured & (nearest == c)
        used = cosines[own if own.sum() >= OWN_TEXTS else measured]
        least.append(SLACK * np.quantile(used, LOWEST) if len(used) else 1e-6)
    return np.array(least)


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    texts, found = 0, np.zeros(BUCKETS, dtype=np.int64)
    for batch in batches:
        for _, counts in bucket_counts(batch.column(0)):
            texts += len(counts)
            found += (counts > 0).sum(axis=0)
    yield pa.record_batch({"bucket": np.arange(-1, BUCKETS), "texts": np.concatenate([[texts], found])})


def train(texts: DataFrame, per_language: int = TRAINING_TEXTS, k: int = CENTROIDS) -> LanguageModel:
    """Fit on the columns text and lang; rows in which either is null don't count.

    Document frequencies cover every row. The centroids of a language come from about
    ``per_language`` of its different texts, picked by a hash of the text. Without any row the
    model knows no language.
    """
    ship_package(texts.sparkSession)
    texts = texts.select("text", "lang").where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    sums = texts.select("text").mapInArrow(_document_frequencies, "bucket bigint, texts bigint").groupBy("bucket").sum("texts")
    found = np.array([n for _, n in sorted(tuple(r) for r in sums.collect())] or [0] * (BUCKETS + 1))
    idf = np.log((1 + found[0]) / (1 + found[1:])) + 1
    different = texts.select("lang", F.xxhash64("text").alias("hash")).distinct()
    sizes = different.groupBy("lang").agg((F.lit(float(per_language)) / F.count("*")).alias("share"))
    picked = texts.join(F.broadcast(sizes), "lang").where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < F.col("share") * 1_000_003)
    picked = picked.select("lang", "text").distinct()

    def centroids(group: pa.Table) -> pa.Table:
        text = group.column("text").combine_chunks()
        vectors = np.concatenate([text_vectors(counts, idf) for _, counts in bucket_counts(text)])
        vectors = np.unique(vectors[vectors.any(axis=1)], axis=0)
        found = cluster(vectors, k) if len(vectors) else vectors
        lang = pa.array([group.column("lang")[0].as_py()] * len(found), pa.string())
        least = least_cosines(vectors, found) if len(found) else []
        return pa.table({"lang": lang, "centroid": pa.array(found.tolist(), pa.list_(pa.float32())), "least": pa.array(least, pa.float64())})

    rows = picked.groupBy("lang").applyInArrow(centroids, "lang string, centroid array<float>, least double").collect()
    rows = sorted(rows)
    centers = np.array([r["centroid"] for r in rows], dtype=np.float32).reshape(-1, BUCKETS)
    return LanguageModel(idf, centers, [r["lang"] for r in rows], np.array([r["least"] for r in rows], dtype=np.float64))


def languages_of(model: LanguageModel, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each text the number of its language (one more than the last for "und") and the cosine to the nearest centroid."""
    best, score = np.full(len(column), len(model.languages)), np.zeros(len(column))
    for first, counts in bucket_counts(column) if model.languages else ():
        cosines = text_vectors(counts, model.idf) @ model.centroids.T
        best[first : first + len(counts)] = cosines.argmax(axis=1)
        score[first : first + len(counts)] = np.clip(cosines.max(axis=1), 0, 1)
    lettered = pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False).to_numpy(zero_copy_only=False)
    best[~lettered], score[~lettered] = len(model.languages), 0
    return best, score


def accepted(model: LanguageModel, best: np.ndarray, score: np.ndarray) -> np.ndarray:
    """Whether each text is near enough to its centroid, from the results of ``languages_of``."""
    return score >= np.append(model.least, np.inf)[best]


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with lang_pred, score (the cosine to the nearest centroid, 0 to 1) and in_known_language.

    Whole texts count. A null text, and one without a letter, is "und" with score 0 and in no known
    language, as is every text if the model knows none. Columns of those names in ``docs`` are replaced.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("lang_pred", "score", "in_known_language")
    added = [StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("in_known_language", BooleanType())]

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        for batch in batches:
            best, score = languages_of(model, batch.column("text"))
            columns = [*batch.columns, pa.array(names[best], pa.string()), pa.array(score), pa.array(accepted(model, best, score))]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, *(f.name for f in added)])

    return docs.mapInArrow(predicted, StructType([*docs.schema.fields, *added]))


def documents_in_known_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs`` whose text is near enough to its centroid; texts without a letter aren't."""
    ship_package(docs.sparkSession)

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, score = languages_of(model, batch.column("text"))
            yield batch.filter(pa.array(accepted(model, best, score)))

    return docs.mapInArrow(known, docs.schema)


def held_out() -> Column:
    """Every third document by a checksum of its id: kept from training, for measuring."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def document_language(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, from a model fitted on the documents that aren't held out."""
    docs = read_table(spark, source_dir, "documents")
    predicted = predict(docs.select("doc_id", "text"), train(docs.where(~held_out())))
    return predicted.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "in_known_language")
