"""Distributed training and scoring for the maximum-entropy language model in `maxent`.

Training runs for one epoch, split into phases. In each phase, every task takes gradient steps on its partition of the
phase's documents, and the weight updates are shuffled by slice and averaged (McDonald et al., 2010). Exact word counts
are kept in a DataFrame. The most frequent words are shipped with each task; `word_level` trains on and scores the rest.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import log10

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seedcast.llm.arrays import row_sums
from seedcast.llm.corpus import (
    apply_text_udf,
    map_blocks,
    collect_most_frequent,
    sanitize_text,
)
from seedcast.llm.maxent import (
    FAN_OUT,
    N_OUTCOMES,
    SHORTLIST_WORDS,
    Predictor,
    Tokens,
    hash_outcome_contexts,
    words_to_outcomes,
)
from seedcast.llm.word_level import TOKENS_PER_SHARD, WordLevelModel, text_keys
from seedcast.session import default_settings
from seedcast.storage.workspace import stage, stage_with_metrics

SMOOTHING = 0.5
SHIPPED_WORDS = 1 << 19
SHIPPED_WORD_BYTES = 32
WEIGHT_SLICES = 256
# Initial update count of each weight row, which keeps the first gradient steps from being disproportionately large.
_PRIOR_USES = np.float32(16)
# Clean up shuffle files eagerly; otherwise they stay on disk until garbage collection triggers their removal.
_FREE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


@dataclass(frozen=True)
class Settings:
    """Training hyperparameters. The weight table has 2^`table_bits` rows; each document is used in one phase."""

    table_bits: int = 17
    phases: int = 2
    learning_rate: float = 0.5


@dataclass(frozen=True)
class LanguageModel:
    """A trained maximum-entropy language model.

    `counts` holds each training `word` and its `count`. `weights` predict the outcome, and `word_weights` predict the
    word within that outcome.
    """

    counts: DataFrame
    n_tokens: int
    n_words: int
    shortlist: pa.Array
    masses: np.ndarray
    weights: np.ndarray
    word_level: WordLevelModel
    word_weights: DataFrame


def _count_words(texts: DataFrame) -> DataFrame:
    def count_partition(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in (Tokens.of(block["text"]) for block in blocks):
            yield pa.record_batch(
                {"word": tokens.distinct, "count": np.bincount(tokens.which)}
            )

    partial_counts = map_blocks(
        texts.select("text"), count_partition, "word string, count bigint"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _smoothed_outcome_counts(counts: DataFrame, shortlist: pa.Array) -> np.ndarray:
    """Return the smoothed count of each outcome. Each rare-word bucket also reserves mass for one unseen word."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        masses = np.zeros(N_OUTCOMES)
        for batch in batches:
            np.add.at(
                masses,
                words_to_outcomes(batch["word"], shortlist),
                batch["count"].to_numpy() + SMOOTHING,
            )
        yield pa.record_batch(
            {"outcome": np.flatnonzero(masses), "mass": masses[masses > 0]}
        )

    summed = (
        counts.mapInArrow(sum_partition, "outcome bigint, mass double")
        .groupBy("outcome")
        .sum("mass")
        .toArrow()
    )
    masses = np.zeros(N_OUTCOMES)
    masses[summed[0].to_numpy()] = summed[1].to_numpy()
    masses[: 2 * len(shortlist) + 1 : 2] += SMOOTHING
    return masses


def _average_weight_updates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Average the updates to each slice, weighted by each task's token count. Only running sums are kept in memory."""
    sums, n_tokens = {}, {}
    for batch in batches:
        for slice_id, weight, delta in zip(
            batch["slice"].to_pylist(), batch["n_tokens"].to_pylist(), batch["change"]
        ):
            sums[slice_id] = sums.get(slice_id, 0) + np.frombuffer(
                delta.as_buffer(), np.float16
            ) * np.float64(weight)
            n_tokens[slice_id] = n_tokens.get(slice_id, 0) + weight
    for slice_id, total in sums.items():
        yield pa.record_batch(
            {
                "slice": [slice_id],
                "change": [(total / n_tokens[slice_id]).astype(np.float32).tobytes()],
            }
        )


def _train_phase(
    texts: DataFrame,
    shortlist: pa.Array,
    masses: np.ndarray,
    weights: np.ndarray,
    learning_rate: float,
) -> np.ndarray:
    def train_partition(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        predictor = Predictor(masses, weights.copy())
        update_counts = np.full(len(weights), _PRIOR_USES)
        n_tokens = 0
        for tokens in (Tokens.of(block["text"]) for block in blocks):
            outcomes = words_to_outcomes(tokens.distinct, shortlist)[tokens.which]
            predictor.learn(
                hash_outcome_contexts(tokens, outcomes),
                outcomes,
                update_counts,
                learning_rate,
            )
            n_tokens += len(outcomes)
        if n_tokens:
            deltas = (
                (predictor.weights - weights)
                .astype(np.float16)
                .reshape(WEIGHT_SLICES, -1)
            )
            columns = [
                np.arange(WEIGHT_SLICES),
                np.full(WEIGHT_SLICES, n_tokens),
                [row.tobytes() for row in deltas],
            ]
            yield pa.record_batch(columns, ["slice", "n_tokens", "change"])

    deltas = map_blocks(
        texts.select("text"),
        train_partition,
        "slice bigint, n_tokens bigint, change binary",
    )
    mean_deltas = deltas.repartition("slice").mapInArrow(
        _average_weight_updates, "slice bigint, change binary"
    )
    updated_weights = weights.copy()
    for slice_id, delta in mean_deltas.collect():
        updated_weights.reshape(WEIGHT_SLICES, -1)[slice_id] += np.frombuffer(
            delta, np.float32
        )
    return updated_weights


def train(docs: DataFrame, settings: Settings = Settings()) -> LanguageModel:
    """Train on all tokens in `docs`. Null texts are treated as empty, and empty input yields an empty vocabulary.

    Tokenization lowercases A-Z, splits on ASCII whitespace and appends one end token per text. The weights vary
    slightly with the input partitioning; the counts do not.
    """
    with default_settings(docs.sparkSession, _FREE_SHUFFLES):
        return _train(docs.select("doc_id", sanitize_text()), settings)


def _train(texts: DataFrame, settings: Settings) -> LanguageModel:
    counts, totals = stage_with_metrics(
        _count_words(texts), n_tokens="count", n_words="1"
    )
    top_words = collect_most_frequent(
        counts.filter(F.octet_length("word") <= SHIPPED_WORD_BYTES), SHIPPED_WORDS
    )
    top_words = top_words.sort_by([("count", "descending"), ("word", "ascending")])
    shortlist = top_words["word"].combine_chunks()[:SHORTLIST_WORDS].sort()
    masses = _smoothed_outcome_counts(counts, shortlist)

    weights = np.zeros((1 << settings.table_bits, FAN_OUT), np.float32)
    for phase in range(settings.phases):
        phase_texts = texts.filter(
            F.pmod(F.xxhash64("doc_id"), settings.phases) == phase
        )
        weights = _train_phase(
            phase_texts, shortlist, masses, weights, settings.learning_rate
        )

    n_shards = min(int(masses[::2].sum()) // TOKENS_PER_SHARD, len(shortlist)) + 1
    word_model = WordLevelModel(shortlist, n_shards, settings.table_bits, SMOOTHING)
    word_weights = stage(
        word_model.train(texts, counts, _PRIOR_USES, settings.learning_rate)
    )
    return LanguageModel(
        counts,
        totals["n_tokens"],
        totals["n_words"],
        shortlist,
        masses,
        weights,
        word_model,
        word_weights,
    )


def _make_block_scorer(model: LanguageModel) -> Callable[[pa.Array], pa.Array]:
    """Return a function that scores the outcomes in a block and counts each text's rare (non-shortlist) tokens."""
    shortlist = model.shortlist
    predictor = Predictor(model.masses, model.weights)
    log_counts = np.log10(np.maximum(model.masses, SMOOTHING))
    log_counts[::2] = 0

    def score_block(texts: pa.Array) -> pa.Array:
        tokens = Tokens.of(texts)
        outcomes = words_to_outcomes(tokens.distinct, shortlist)[tokens.which]
        log_probs = predictor.log10_probabilities(
            hash_outcome_contexts(tokens, outcomes), outcomes
        )
        fields = {
            "n_tokens": tokens.counts,
            "n_rare": row_sums(outcomes % 2 == 0, tokens.counts, np.int64),
            "log_counts": row_sums(log_counts[outcomes], tokens.counts),
            "outcome_score": row_sums(log_probs, tokens.counts),
        }
        return pa.StructArray.from_arrays(fields.values(), list(fields))

    return score_block


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `train_tokens`, `base_score` and `score` for each row.

    `score` is the log10 probability of the full text, with each word conditioned on the previous two. `base_score` is
    the log10 probability under a unigram model with add-half smoothing, and `n_known` counts the tokens seen in
    training. A null or empty text consists of just the end token. Null and duplicate ids are preserved.
    """
    texts = docs.select("doc_id", sanitize_text())
    score_block = _make_block_scorer(model)
    schema = "n_tokens bigint, n_rare bigint, log_counts double, outcome_score double"
    scored = texts.withColumns(
        {
            **text_keys(),
            "scored": apply_text_udf(lambda: score_block, schema, F.col("text")),
        }
    )
    outcome_scores = scored.select("doc_id", *text_keys(), "scored.*")
    rare_word_scores = model.word_level.score(texts, model.counts, model.word_weights)

    def per_row_value(total_col: str) -> Column:
        """Divide a total evenly among duplicate rows (same id and text), which were aggregated together."""
        return F.zeroifnull(F.col(total_col) / F.try_divide("n_sent", "n_rare"))

    log_normalizer = log10(model.n_tokens + SMOOTHING * (model.n_words + 1))
    return outcome_scores.join(
        rare_word_scores.hint("merge"), list(text_keys()), "left"
    ).select(
        "doc_id",
        "n_tokens",
        (
            F.col("n_tokens")
            - F.col("n_rare")
            + per_row_value("n_found").cast("bigint")
        ).alias("n_known"),
        F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        (
            F.col("log_counts")
            + per_row_value("word_counts")
            - F.col("n_tokens") * log_normalizer
        ).alias("base_score"),
        (F.col("outcome_score") + per_row_value("word_score")).alias("score"),
    )
