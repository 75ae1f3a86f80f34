import math
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from corpora import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_id,
    documents,
    collect_doc_ids,
    prose,
)

from seedcast.llm import jobs, language
from seedcast.llm.corpus import sample_per_label


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (i, prose(i, lang=lang), lang) for i, lang in enumerate(list(SYLLABLES) * 12)
    ]
    return documents(
        spark,
        [
            *rows,
            (90, None, "en"),
            (91, "no label", None),
            (None, "no id", "it"),
            (92, "1 2", "xx"),
        ],
    )


@pytest.fixture(scope="module")
def model(labelled):
    return language.train(labelled, docs_per_language=10)


def test_likelihood_sums_over_all_segmentations(model):
    piece_ids = {
        text: piece_id for piece_id, text in enumerate(model.pieces.texts) if text
    }

    @cache
    def likelihood(suffix, lang_idx):
        prefixes = [
            (len(suffix[:end]), [piece_ids[suffix[:end]]])
            for end in range(1, len(suffix) + 1)
            if suffix[:end] in piece_ids
        ]
        prefixes = prefixes or [(1, model.pieces.byte_ids[list(suffix[:1].encode())])]
        probs = (
            math.exp(model.log_probs[pieces, lang_idx].sum())
            * likelihood(suffix[end:], lang_idx)
            for end, pieces in prefixes
        )
        return sum(probs) if suffix else 1.0

    texts = ["thinking there", "Verschließung,  übermäßig!", "é \U0001f9ec x"]
    expected = [
        [math.log(likelihood(f" {text.lower()}", lang_idx)) for lang_idx in range(3)]
        for text in texts
    ]
    assert model.scorer()(pa.array(texts)) == pytest.approx(
        np.array(expected), rel=1e-5
    )


def test_more_iterations_improve_likelihood(labelled, model):
    baseline_model = language.train(labelled, docs_per_language=10, iterations=1)
    text = pa.array([prose("new", 500, "de")])
    assert np.exp(model.log_probs.astype(float)).sum(axis=0) == pytest.approx(1)
    assert model.scorer()(text)[0, 0] > baseline_model.scorer()(text)[0, 0]


def test_detects_language_of_unseen_texts_using_all_words(spark, model):
    texts = [prose("new", 8, lang) for lang in SYLLABLES]
    texts += [prose(1, 9, "fr").upper(), prose(2, 3000, "de") + LONG_TEXT]
    rows = collect_by_id(language.detect_languages(documents(spark, texts), model))
    assert model.languages == ["de", "en", "fr"]
    assert [rows[i].lang_pred for i in range(5)] == ["en", "de", "fr", "fr", "en"]


def test_texts_without_letters_are_undetermined_and_filtered_out(spark, model):
    docs = documents(spark, EDGE_CASE_TEXTS)
    rows = collect_by_id(language.detect_languages(docs, model))
    filtered_df = language.filter_by_language_confidence(docs, model, min_score=0.3)
    assert {
        doc_id: row.score for doc_id, row in rows.items() if row.lang_pred == "und"
    } == {0: 0, 1: 0, 2: 0, 4: 0}
    assert all(0 <= row.score <= 1 for row in rows.values())
    assert (
        collect_doc_ids(filtered_df) == [3, 5, 6, 7, 8, 9, 10]
        and filtered_df.columns == docs.columns
    )


def test_min_familiarity_filters_out_unknown_languages(spark, model):
    # The last entry is synthetic encoded data.
    unknown_texts = [
        "大豆的产量很高，玉米也是。" * 9,
        "Это обычный текст о погоде. " * 9,
        "Zk9QX3V2Yk1xWjdKR1hwUTRWa0g=" * 9,
    ]
    known_texts = [
        *(prose("new", 8, lang) for lang in SYLLABLES),
        f"{prose('new', 200)} {unknown_texts[1]}",
        LONG_TEXT,
    ]
    docs = documents(spark, [*known_texts, *unknown_texts, None, ""])
    assert collect_doc_ids(language.filter_by_language_confidence(docs, model)) == list(
        range(8)
    )
    assert collect_doc_ids(
        language.filter_by_language_confidence(docs, model, min_familiarity=0.2)
    ) == list(range(5))


def test_ties_resolve_to_first_language_and_ids_are_preserved(spark, model):
    tied_model = language.LanguageModel(
        model.pieces, ["aa", "bb"], model.log_probs.take([0, 0], axis=1)
    )
    rows = language.detect_languages(
        documents(spark, [(1, "word"), (1, "word"), (None, "word")]), tied_model
    ).collect()
    assert sorted(map(tuple, rows), key=str) == [
        (1, "aa", 0.5),
        (1, "aa", 0.5),
        (None, "aa", 0.5),
    ]


def test_training_and_detection_handle_empty_input(spark, model):
    empty_model = language.train(documents(spark, []))
    docs = documents(spark, ["word", "1"])
    assert [
        tuple(row)[1:] for row in language.detect_languages(docs, empty_model).collect()
    ] == [("und", 0), ("und", 0)]
    assert collect_doc_ids(
        language.filter_by_language_confidence(docs, empty_model)
    ) == [0]
    assert language.detect_languages(documents(spark, []), model).collect() == []


def test_training_sample_is_capped_per_label(spark):
    docs = documents(
        spark, [(i, "", "hot" if i % 100 else "rare") for i in range(1000)]
    )
    sample_df, counts = sample_per_label(docs, "lang", 25)
    assert counts == {"hot": 990, "rare": 10}
    assert dict(sample_df.groupBy("label").count().collect()) == {"hot": 25, "rare": 10}


def test_job_identifies_languages_of_held_out_documents(spark, medium_dir):
    predictions_df = jobs.identify_languages(spark, medium_dir).join(
        jobs.read_table(spark, medium_dir, "documents"), "doc_id"
    )
    assert (
        np.mean(
            [
                row.lang_pred == row.lang
                for row in predictions_df.filter("held_out").collect()
            ]
        )
        >= 0.99
    )
