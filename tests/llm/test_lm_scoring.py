import math
import random
import time
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from corpora import EDGE_CASE_TEXTS, collect_by_id, documents, prose

from seedcast.llm import jobs, lm_scoring
from seedcast.llm.maxent import (
    FAN_OUT,
    N_OUTCOMES,
    SHORTLIST_WORDS,
    Predictor,
    WordPredictor,
)


def tokens(text):
    return [*(text or "").encode().lower().split(), b""]


def unigram_scores(train_texts, texts):
    counts = Counter(token for text in train_texts for token in tokens(text))
    normalizer = counts.total() + 0.5 * (len(counts) + 1)
    token_counts = [[counts[token] for token in tokens(text)] for text in texts]
    scores = [
        pytest.approx(sum(math.log10((count + 0.5) / normalizer) for count in row))
        for row in token_counts
    ]
    return [
        (len(row), sum(map(bool, row)), counts.total(), score)
        for row, score in zip(token_counts, scores)
    ]


def test_outcome_probabilities_sum_to_one():
    rng = np.random.default_rng(1)
    predictor = Predictor(
        rng.random(N_OUTCOMES), rng.normal(size=(1024, FAN_OUT)).astype(np.float32)
    )
    contexts = np.repeat(
        rng.integers(1 << 32, size=(4, 1), dtype=np.uint32), N_OUTCOMES, axis=1
    )
    assert (
        10 ** predictor.log10_probabilities(contexts, np.arange(N_OUTCOMES))
    ).sum() == pytest.approx(1, abs=1e-4)


def test_weight_update_matches_numerical_gradient():
    rng = np.random.default_rng(2)
    masses = rng.random(N_OUTCOMES)
    weights = rng.normal(size=(4, FAN_OUT)).astype(np.float32)
    contexts = rng.integers(1 << 32, size=(4, 9), dtype=np.uint32)
    outcomes = rng.integers(N_OUTCOMES, size=9)

    def log_likelihood(delta):
        perturbed = Predictor(masses, weights + delta)
        return math.log(10) * perturbed.log10_probabilities(contexts, outcomes).sum(
            dtype=float
        )

    deltas = 0.01 * np.eye(weights.size, dtype=np.float32).reshape(-1, *weights.shape)
    predictor = Predictor(masses, weights.copy())
    predictor.learn(contexts, outcomes, uses=np.full(4, 1e8), learning_rate=1e4)
    numerical_gradient = [
        (log_likelihood(delta) - log_likelihood(-delta)) / 0.02 for delta in deltas
    ]
    assert (predictor.weights - weights).ravel() == pytest.approx(
        numerical_gradient, abs=0.01
    )


@pytest.mark.parametrize("shipped_words", [lm_scoring.SHIPPED_WORDS, 20])
def test_counts_are_exact_regardless_of_broadcast_vocabulary_size(
    spark, monkeypatch, shipped_words
):
    monkeypatch.setattr(lm_scoring, "SHIPPED_WORDS", shipped_words)
    train_texts = [*map(prose, range(20)), *EDGE_CASE_TEXTS[:-1]]
    texts = [prose(1), prose(99), "Unseen words", *EDGE_CASE_TEXTS]
    rows = collect_by_id(
        lm_scoring.score(
            documents(spark, texts), lm_scoring.train(documents(spark, train_texts))
        )
    )
    assert [tuple(rows[i])[1:5] for i in range(len(texts))] == unigram_scores(
        train_texts, texts
    )
    assert all(-math.inf < row.score < 0 for row in rows.values())


def test_model_learns_skip_gram_dependencies(spark):
    rng = random.Random(1)

    def make_text(shift):
        pair_ids = [rng.randrange(6) for _ in range(200)]
        return " ".join(
            f"open{pair_id} filler{rng.randrange(300)} close{(pair_id + shift) % 6}"
            for pair_id in pair_ids
        )

    model = lm_scoring.train(documents(spark, [make_text(0) for _ in range(200)]))
    rows = collect_by_id(
        lm_scoring.score(documents(spark, [make_text(0), make_text(1)]), model)
    )
    assert (
        rows[0].score > rows[1].score + 100 and rows[0].score > rows[0].base_score + 300
    )


def test_distinguishes_rare_words_with_same_bucket_count_and_suffix(spark):
    common_texts = [" ".join(f"w{i}" for i in range(SHORTLIST_WORDS + 10))] * 50
    model = lm_scoring.train(
        documents(
            spark, common_texts + ["w1 zax", "w1000 zbx", "zcx w1", "zdx w1000"] * 40
        )
    )
    rows = collect_by_id(
        lm_scoring.score(
            documents(spark, ["w1 zax", "w1 zbx", "zcx w1", "zdx w1"]), model
        )
    )
    assert (
        rows[0].base_score == rows[1].base_score
        and rows[2].base_score == rows[3].base_score
    )
    assert rows[0].score > rows[1].score + 0.5 and rows[2].score > rows[3].score + 0.5


def test_word_probabilities_in_bucket_sum_to_one_and_start_from_smoothed_counts():
    rng = np.random.default_rng(3)
    words = [f"w{i}" for i in range(5000)]
    counts = rng.integers(1, 99, 5000)
    contexts = np.repeat(
        rng.integers(1 << 32, size=(4, 1), dtype=np.uint32), 5001, axis=1
    )

    def predict_probabilities(weights):
        vocabulary = pa.table({"word": ["a", *words], "count": [7, *counts]})
        predictor = WordPredictor(
            vocabulary, pa.array(["m"]), 0.5, weights.astype(np.float32)
        )
        return 10 ** predictor.log10_probabilities(
            contexts, predictor.leaves_of(pa.array([*words, "unseen"]))
        )

    assert predict_probabilities(
        rng.normal(size=(1024, FAN_OUT))
    ).sum() == pytest.approx(1, abs=1e-4)
    smoothed = np.append(counts, 0) + 0.5
    assert predict_probabilities(np.zeros((1024, FAN_OUT))) == pytest.approx(
        smoothed / smoothed.sum(), rel=1e-4
    )


def test_counts_are_exact_with_multiple_shards_and_duplicate_rows(
    spark, monkeypatch, tight_limits
):
    monkeypatch.setattr(lm_scoring, "SHIPPED_WORDS", 20)
    monkeypatch.setattr(lm_scoring, "TOKENS_PER_SHARD", 200)
    train_texts = [*map(prose, range(20))]
    texts = [prose(1, 10), prose(1, 10), prose(1, 20), prose(99)]
    model = lm_scoring.train(documents(spark, train_texts))
    rows = (
        lm_scoring.score(documents(spark, [(None, text) for text in texts]), model)
        .orderBy("n_tokens")
        .collect()
    )
    assert model.word_level.n_shards > 3 and [
        tuple(row)[1:5] for row in rows
    ] == unigram_scores(train_texts, texts)


def test_handles_empty_input_and_preserves_ids(spark):
    model = lm_scoring.train(documents(spark, []))
    rows = lm_scoring.score(
        documents(spark, [(1, "a b"), (1, "a b"), (None, None)]), model
    ).collect()
    assert sorted((tuple(row)[:4] for row in rows), key=str) == [
        (1, 3, 0, 0),
        (1, 3, 0, 0),
        (None, 1, 0, 0),
    ]
    assert [(row.base_score, row.score) for row in rows] == [
        pytest.approx((0, 0), abs=1e-6)
    ] * 3
    assert lm_scoring.score(documents(spark, []), model).collect() == []


def test_job_outperforms_unigram_baseline_on_held_out_documents(spark, medium_dir):
    docs = jobs.read_table(spark, medium_dir, "documents").collect()
    rows = collect_by_id(jobs.score_likelihoods(spark, medium_dir))
    train_texts = [
        doc.text for doc in docs if zlib.crc32(str(doc.doc_id).encode()) % 5 != 1
    ]
    assert [tuple(rows[doc.doc_id])[2:6] for doc in docs] == unigram_scores(
        train_texts, [doc.text for doc in docs]
    )
    held_out = [row for row in rows.values() if row.held_out]
    assert len(held_out) == len(docs) - len(train_texts)
    assert sum(row.score - row.base_score for row in held_out) > 0.2 * sum(
        row.n_tokens for row in held_out
    )


def test_training_leaves_no_shuffle_files(spark):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    docs = spark.range(200).selectExpr("id AS doc_id", "concat('a word', id) AS text")
    files_before = list_shuffle_files()
    lm_scoring.train(docs)
    deadline = time.monotonic() + 3
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - files_before


def test_text_keys_are_shuffled_once_regardless_of_shard_count(spark):
    word_model = lm_scoring.WordLevelModel(pa.array(list("bdfh")), 5, 4, 0.5)
    texts_df = (
        documents(spark, ["a c e g i"] * 30)
        .select("doc_id", "text")
        .withColumns(lm_scoring.text_keys())
    )
    packets = word_model._token_packets(texts_df).collect()
    assert {packet.shard for packet in packets} == set(range(5))
    assert sum(len(packet["keys"] or b"") for packet in packets) == 30 * 16
