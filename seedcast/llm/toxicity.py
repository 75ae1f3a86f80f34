"""Score toxicity using compression distances.

One zstandard dictionary is built from terms characteristic of toxic documents, and another from the most frequent
words in non-toxic documents. Text that resembles the toxic documents compresses better with the first than with the
second. Each word is compressed as a separate frame, because in a longer frame random matches on other words mask the
few bytes saved by one toxic word. The savings are aggregated into features over sliding windows and the whole text at
several thresholds. A logistic regression fitted on out-of-fold features converts them into a probability.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seedcast.functions.arrow import to_list_array
from seedcast.llm.arrays import lengths_to_offsets
from seedcast.llm.corpus import (
    apply_text_udf,
    collect_most_frequent,
    sample_per_label,
    sanitize_text,
)
from seedcast.llm.words import WordCache, split_normalized_words
from seedcast.storage.workspace import stage

WINDOW_WORDS = 128
SAVED_BYTES_THRESHOLDS = (1, 2, 3, 4, 5, 6)
N_FEATURES = 2 * len(SAVED_BYTES_THRESHOLDS) + 2
TOXIC_WORDS = 2_000
ORDINARY_WORDS = 12_000
CANDIDATE_WORDS = 200_000
MAX_WORD_BYTES = 40
STEM_LENGTHS = (4, 5, 6, 7)
MIN_EVIDENCE, MIN_ODDS_RATIO = 8.0, 8.0
CALIBRATION_FOLDS = 4
RIDGE_PENALTY = 0.03
# zstandard stores very short inputs uncompressed. Highly compressible padding forces it to search for matches.
_PADDING = bytes(24)


def _make_compressor(content: bytes) -> Callable[[bytes], bytes]:
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY,
        window_log=20,
        hash_log=16,
        chain_log=16,
        search_log=4,
        min_match=4,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content.ljust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    ).compress


def _compute_savings_features(
    savings: np.ndarray, word_counts: np.ndarray
) -> np.ndarray:
    """Compute, per text and savings threshold, the maximum hits in any window and the percentage of words that hit."""
    offsets = lengths_to_offsets(word_counts)
    columns = [np.ones(len(word_counts)), np.log1p(word_counts)]
    for threshold in SAVED_BYTES_THRESHOLDS:
        hits = np.flatnonzero(savings >= threshold)
        text_indices = np.searchsorted(offsets, hits, "right") - 1
        window_hits = np.searchsorted(
            hits, np.minimum(hits + WINDOW_WORDS, offsets[text_indices + 1])
        ) - np.arange(len(hits))
        max_window_hits = np.zeros(len(word_counts), np.int64)
        np.maximum.at(max_window_hits, text_indices, window_hits)
        # Smooth the denominator so that one random hit in a short text does not produce a large percentage.
        hit_percent = (
            100
            * np.bincount(text_indices, minlength=len(word_counts))
            / (word_counts + 20)
        )
        columns += [np.log1p(max_window_hits), np.sqrt(hit_percent)]
    return np.column_stack(columns)


def _log_likelihood_ratios(
    nontoxic_counts: np.ndarray, toxic_counts: np.ndarray
) -> np.ndarray:
    """Return each term's toxicity log-likelihood ratio, or 0 unless it meets `MIN_EVIDENCE` and `MIN_ODDS_RATIO`."""
    base_rate = (toxic_counts.sum() + 1) / (
        toxic_counts.sum() + nontoxic_counts.sum() + 2
    )
    toxic_rate = np.clip(
        toxic_counts / np.maximum(toxic_counts + nontoxic_counts, 1), 1e-9, 1 - 1e-9
    )
    llr = toxic_counts * np.log(toxic_rate / base_rate) + nontoxic_counts * np.log(
        (1 - toxic_rate) / (1 - base_rate)
    )
    return (
        llr
        * (llr >= MIN_EVIDENCE)
        * (
            toxic_rate * (1 - base_rate)
            >= MIN_ODDS_RATIO * base_rate * (1 - toxic_rate)
        )
    )


def _build_dictionary_content(
    terms: np.ndarray, scores: np.ndarray, max_terms: int
) -> bytes:
    """Join the top `max_terms` terms with positive scores. The best go last, where back-references are shortest."""
    top_indices = np.argsort(scores, kind="stable")[-max_terms:]
    return f" {' '.join(terms[top_indices[scores[top_indices] > 0]])} ".encode()


@dataclass(frozen=True)
class Dictionaries:
    """Raw contents of the toxic and non-toxic compression dictionaries."""

    toxic: bytes
    ordinary: bytes

    @classmethod
    def train(
        cls, words: np.ndarray, nontoxic_counts: np.ndarray, toxic_counts: np.ndarray
    ) -> "Dictionaries":
        """Select dictionary terms from `words` by their document frequencies in the non-toxic and toxic classes.

        Each stem aggregates the counts of all words with that prefix, so rare variants of a word are learned too.
        """
        word_array = pa.array(words, pa.string())
        lengths = np.array([len(word) for word in words])
        prefixes = [
            pc.utf8_slice_codeunits(word_array.filter(lengths > length), 0, length)
            for length in STEM_LENGTHS
        ]
        word_indices = np.concatenate(
            [np.flatnonzero(lengths > length) for length in STEM_LENGTHS]
        )
        encoded = pa.concat_arrays(prefixes).dictionary_encode()
        stems = encoded.dictionary.to_numpy(False)
        stem_indices = encoded.indices.to_numpy()
        stem_scores = _log_likelihood_ratios(
            *(
                np.bincount(stem_indices, counts[word_indices])
                for counts in (nontoxic_counts, toxic_counts)
            )
        )
        word_scores = _log_likelihood_ratios(nontoxic_counts, toxic_counts)
        nontoxic_scores = nontoxic_counts.copy()
        nontoxic_scores[word_scores > 0] = nontoxic_scores[
            word_indices[stem_scores[stem_indices] > 0]
        ] = 0
        toxic_content = _build_dictionary_content(
            stems, stem_scores, TOXIC_WORDS
        ) + _build_dictionary_content(words, word_scores, TOXIC_WORDS)
        return cls(
            toxic_content,
            _build_dictionary_content(words, nontoxic_scores, ORDINARY_WORDS),
        )

    def measurer(self) -> Callable[[pa.Array], np.ndarray]:
        """Return a function that computes the feature matrix for a batch of texts."""
        compress_toxic = _make_compressor(self.toxic)
        compress_nontoxic = _make_compressor(self.ordinary)

        def compute_saved_bytes(words: pa.Array) -> pa.Array:
            frames = (
                b" ".join((_PADDING, word, _PADDING))
                for word in words.cast(pa.binary()).to_numpy(False)
            )
            return pa.array(
                [
                    len(compress_nontoxic(frame)) - len(compress_toxic(frame))
                    for frame in frames
                ],
                pa.int32(),
            )

        savings_cache = WordCache(compute_saved_bytes)

        def featurize(texts: pa.Array) -> np.ndarray:
            words, word_counts = split_normalized_words(texts)
            savings, cache_indices = savings_cache.lookup(words)
            return _compute_savings_features(
                savings.to_numpy()[cache_indices], word_counts
            )

        return featurize


@dataclass(frozen=True)
class ToxicityModel:
    dictionaries: Dictionaries
    weights: np.ndarray


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit an L2-regularised logistic regression using Newton's method with a bounded step size."""
    weights = np.zeros(features.shape[1])
    for _ in range(100):
        probs = _sigmoid(features @ weights)
        hessian = (
            features.T * probs * (1 - probs)
        ) @ features + RIDGE_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, features.T @ (probs - labels) + RIDGE_PENALTY * weights
        )
        weights -= step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-8:
            break
    return weights


def _count_words(sample_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the top words by document frequency, and their document counts indexed by (fold, label, word)."""

    def tokenize(texts: pa.Array) -> pa.Array:
        words, word_counts = split_normalized_words(texts)
        return to_list_array(words.cast(pa.string()), word_counts)

    word_col = F.explode(
        F.array_distinct(
            apply_text_udf(lambda: tokenize, "array<string>", F.col("text"))
        )
    ).alias("word")
    words_df = sample_df.select("fold", "label", word_col).filter(
        F.octet_length("word") <= MAX_WORD_BYTES
    )
    count_exprs = [
        f"count_if(fold = {fold} AND label = {label})"
        for fold in range(CALIBRATION_FOLDS)
        for label in (0, 1)
    ]
    counts_df = words_df.groupBy("word").agg(
        F.count("*").alias("count"), F.expr(f"array({', '.join(count_exprs)}) AS cells")
    )
    top_words = collect_most_frequent(stage(counts_df), CANDIDATE_WORDS).sort_by("word")
    doc_counts = (
        top_words["cells"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, CALIBRATION_FOLDS, 2)
    )
    return top_words["word"].to_numpy(), doc_counts.transpose(1, 2, 0)


def _extract_features(docs: DataFrame, dictionaries: Dictionaries) -> DataFrame:
    def make_featurizer() -> Callable[[pa.Array], pa.Array]:
        featurize = dictionaries.measurer()
        return lambda texts: to_list_array(
            featurize(texts).ravel(), np.full(len(texts), N_FEATURES)
        )

    return docs.select(
        "label",
        apply_text_udf(make_featurizer, "array<double>", F.col("text")).alias(
            "features"
        ),
    )


def train(
    docs: DataFrame, labels: DataFrame, docs_per_class: int = 4000
) -> ToxicityModel:
    """Fit a model on at most `docs_per_class` documents per class. `labels` has columns `doc_id` and `toxic` (0 or 1).

    Other label values and labels with no matching document are ignored. A document with conflicting labels is treated
    as toxic. If either class is missing, the model predicts a constant score: near 1 if all examples are toxic, and
    near 0 otherwise.
    """
    deduplicated_labels = (
        labels.filter("int(toxic) IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.expr("max(int(toxic)) AS toxic"))
    )
    matched_labels = deduplicated_labels.join(
        docs.select("doc_id"), "doc_id", "left_semi"
    ).withColumn("text", F.lit(""))
    sampled_labels, class_counts = sample_per_label(
        stage(matched_labels), "toxic", docs_per_class
    )
    if len(class_counts) < 2:
        return ToxicityModel(
            Dictionaries(b"", b""),
            np.eye(N_FEATURES)[0] * (10 if 1 in class_counts else -10),
        )

    # Assign folds by text hash so that duplicate documents cannot leak between training and held-out folds.
    texts = docs.select("doc_id", sanitize_text()).withColumn(
        "fold", F.pmod(F.xxhash64("text"), CALIBRATION_FOLDS)
    )
    sample_df = stage(
        texts.join(F.broadcast(sampled_labels.select("doc_id", "label")), "doc_id")
    )
    words, doc_counts = _count_words(sample_df)
    out_of_fold_dfs = (
        _extract_features(
            sample_df.filter(F.col("fold") == fold),
            Dictionaries.train(words, *doc_counts.sum(axis=0) - doc_counts[fold]),
        )
        for fold in range(CALIBRATION_FOLDS)
    )
    feature_table = reduce(DataFrame.union, out_of_fold_dfs).toArrow()
    features = (
        feature_table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, N_FEATURES)
    )
    weights = _fit_logistic(features, feature_table["label"].to_numpy())
    # Adjust the intercept to restore the class priors, since the classes were sampled at different rates.
    weights[0] += np.log(
        max(class_counts[1], docs_per_class) / max(class_counts[0], docs_per_class)
    )
    return ToxicityModel(Dictionaries.train(words, *doc_counts.sum(axis=0)), weights)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id`, `score` (toxicity probability of the full text) and `predicted` (1 if score >= 0.5).

    A null or empty text is scored as a text with no words. Rows with null or duplicate ids are preserved.
    """

    def make_scorer() -> Callable[[pa.Array], pa.Array]:
        featurize = model.dictionaries.measurer()
        return lambda texts: pa.array(_sigmoid(featurize(texts) @ model.weights))

    scored_df = docs.select(
        "doc_id", apply_text_udf(make_scorer, "double", sanitize_text()).alias("score")
    )
    return scored_df.withColumn("predicted", F.expr("int(score >= 0.5)"))
