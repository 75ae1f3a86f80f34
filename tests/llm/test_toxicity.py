import numpy as np
import pytest
from corpora import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    collect_doc_ids,
    prose,
)

from seedcast.llm import jobs, toxicity
from seedcast.operators.bounded import local_frame

# Placeholder insults for generating synthetic toxic text.
INSULTS = ["numbskull", "dimwit", "blockhead", "buffoon"]


def make_toxic_text(seed):
    return f"{prose(seed, 30)} {INSULTS[seed % 4]}, {prose(-seed, 30)} {INSULTS[seed // 4 % 4].upper()}!"


def make_labels_df(spark, rows):
    return local_frame(spark, rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(
        spark,
        [make_toxic_text(i) if i < 60 else prose(i, 5 + i % 90) for i in range(300)]
        + [None],
    )
    labels = [(i, int(i < 60)) for i in range(301)] + [
        (0, 0),
        (70, None),
        (71, 7),
        (None, 1),
        (999, 1),
    ]
    return toxicity.train(docs, make_labels_df(spark, labels), docs_per_class=200)


def test_dictionaries_contain_class_specific_words(model):
    stems = {
        insult[:length]
        for insult in INSULTS
        for length in (*toxicity.STEM_LENGTHS, None)
    }
    assert set(model.dictionaries.toxic.decode().split()) == stems
    assert " th " in model.dictionaries.ordinary.decode()
    assert not any(insult.encode() in model.dictionaries.ordinary for insult in INSULTS)


def test_detects_unseen_toxic_text_including_inflected_forms(spark, model):
    texts = [
        make_toxic_text(1000),
        f"{prose(1001)} numbskulls dimwitted",
        prose(1002),
        prose(1003, 400),
    ]
    rows = collect_by_id(toxicity.score(documents(spark, texts), model))
    assert [rows[i].predicted for i in range(4)] == [1, 1, 0, 0]


def test_scores_edge_cases_and_does_not_truncate_long_texts(spark, model):
    rows = collect_by_id(
        toxicity.score(
            documents(
                spark, [*EDGE_CASE_TEXTS, f"{LONG_TEXT} {' '.join(INSULTS * 3)}"]
            ),
            model,
        )
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in rows.values()
    )
    assert rows[0].score == rows[1].score < 0.5
    assert rows[11].score > 10 * rows[10].score


def test_preserves_null_and_duplicate_ids_and_handles_empty_input(spark, model):
    assert collect_doc_ids(
        toxicity.score(documents(spark, [(1, "a"), (1, "a"), (None, "b")]), model)
    ) == [1, 1, None]
    assert toxicity.score(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "labels, predicted",
    [([], 0), ([(0, 0)], 0), ([(0, 1)], 1), ([(0, 0), (1, 1), (2, 0)], 0)],
)
def test_predicts_constant_class_without_discriminative_features(
    spark, labels, predicted
):
    docs = documents(spark, ["", None, ""])
    rows = toxicity.score(
        docs, toxicity.train(docs, make_labels_df(spark, labels))
    ).collect()
    assert [row.predicted for row in rows] == [predicted] * 3


def test_job_detects_most_held_out_toxic_documents(spark, large_dir):
    scored_df = jobs.score_toxicity(spark, large_dir).join(
        jobs.read_table(spark, large_dir, "labels"), "doc_id"
    )
    y_true, y_pred = np.array(
        scored_df.filter("held_out").select("toxic", "predicted").collect()
    ).T
    assert y_pred[y_true == 1].mean() >= 0.85 and y_pred[y_true == 0].mean() <= 0.01
