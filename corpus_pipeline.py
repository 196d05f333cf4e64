"""Turns the raw documents into packed training sequences.

Each stage gets the documents that the stage before it kept. Its result is stored
before the next stage starts, so a lost executor costs no more than a part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from renewal_radar.llm import decontamination, language, near_duplicates, packing, quality
from renewal_radar.llm.tables import read_table, stored
from renewal_radar.llm.token_files import default_tokenizer


def good_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted on the labelled ones, doesn't reject."""
    labels = read_table(spark, source_dir, "labels").where(~quality.held_out())
    return quality.good_documents(docs, quality.train(docs, labels))


def known_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents in one of the languages that the documents are marked with."""
    return language.documents_in_known_languages(docs, language.train(docs.where(~language.held_out())))


def one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.without_duplicates(docs)


def no_benchmark_text(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return decontamination.without_contaminated(docs, read_table(spark, source_dir, "benchmark"))


def packed_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The training sequence and place of every document that is left."""
    return packing.packed_documents(docs, default_tokenizer())


STAGES = [
    ("quality", good_quality),
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("decontamination", no_benchmark_text),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the table documents; the result of the last."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
