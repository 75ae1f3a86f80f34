"""Corpus preprocessing pipeline: language filtering, exact and near deduplication, decontamination and tokenization.

Each stage takes a Spark session, the previous stage's output and the input table directory. All stages except the
last preserve the input schema. The first stage drops texts that are null, contain no letters or match no trained
language. The second drops rows with a null id and deduplicates rows that share an id. Empty input produces empty
output, and extra columns pass through regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession

from seedcast.llm import (
    decontamination,
    exact_dedup,
    jaccard_join,
    language,
    piece_codec,
)
from seedcast.llm.jobs import read_table
from seedcast.storage.workspace import stage


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the document labels and keep the texts it identifies with confidence."""
    return language.filter_by_language_confidence(
        docs, language.train(docs), min_familiarity=0.2
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the largest id. Null text is treated as an empty string."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster documents by Jaccard similarity >= 0.8 on five-word shingles and keep the smallest id per cluster."""
    return jaccard_join.drop_near_duplicates(docs, n_words=5, min_similarity=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or near match of any item in the `benchmark` table."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode back to the original text."""
    return piece_codec.encode(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs
