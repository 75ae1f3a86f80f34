"""Job entry points for the corpus operators. Inputs are Parquet tables: `documents`, `labels`, `benchmark`, `pages`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seedcast.llm import (
    decontamination,
    exact_dedup,
    html_extraction,
    jaccard_join,
    language,
    lm_scoring,
    piece_codec,
    secrets,
    token_shards,
    toxicity,
)
from seedcast.llm.corpus import in_fold, get_input_size_bytes

EOS_TOKEN_ID = 2
SMALL_TABLE_BYTES = 64 << 20
MIN_BYTES_PER_TASK = 2 << 20


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table. A single small file is repartitioned by id, as it would otherwise run in one task."""
    df = spark.read.parquet(f"{data_dir}/{table_name}.parquet")
    if (
        MIN_BYTES_PER_TASK
        < (size_bytes := get_input_size_bytes(df, max_files=1) or 0)
        <= SMALL_TABLE_BYTES
    ):
        n_partitions = min(
            size_bytes // MIN_BYTES_PER_TASK + 1, spark.sparkContext.defaultParallelism
        )
        return df.repartition(n_partitions, df.columns[0])
    return df


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on 80% of the documents and predict the language of every document."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(0)
    predictions = language.detect_languages(
        docs, language.train(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on 80% of the labels and score every document."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(0)
    model = toxicity.train(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return toxicity.score(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that contain a benchmark item, with the matched item and its position."""
    return decontamination.find_contamination(
        *(read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    )


def link_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    return jaccard_join.link_near_duplicates(
        read_table(spark, data_dir, "documents"), n_words=3, min_similarity=0.9
    )


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as `kind:start:end`, plus counts and a digest of the fixed-pattern matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    return secrets.scan(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in secrets.PATTERN_KINDS
        ],
        F.sha2(format_spans(filter_spans(*secrets.PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans("spans").alias("spans"),
    )


def write_token_shards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write documents to token shards, then read them back to report each document's offset, length and checksum."""
    shards = token_shards.write(
        read_table(spark, data_dir, "documents"), EOS_TOKEN_ID, out_dir
    )
    return shards.scan().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def score_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model on 80% of the documents and score every document."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(1)
    scores = lm_scoring.score(docs, lm_scoring.train(docs.filter(~is_held_out)))
    return scores.select("doc_id", is_held_out.alias("held_out"), *scores.columns[1:])


def find_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    return exact_dedup.find_exact_duplicates(read_table(spark, data_dir, "documents"))


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return html_extraction.extract(read_table(spark, data_dir, "pages"))


def encode_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids, then decode it to verify a lossless round trip."""
    return piece_codec.encode(read_table(spark, data_dir, "documents"))
