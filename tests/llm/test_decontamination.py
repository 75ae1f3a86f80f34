import random

import pyarrow as pa
import pytest
from corpora import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    collect_doc_ids,
    prose,
    words,
)
from hypothesis import given
from hypothesis import strategies as st

from seedcast.llm import decontamination, jobs
from seedcast.llm.decontamination import (
    BenchmarkIndex,
    Settings,
    drop_contaminated,
    find_contamination,
)
from seedcast.llm.edit_search import find_closest_substring
from seedcast.operators.bounded import local_frame


def edit_distance(pattern, text, match_substring):
    row = [0 if match_substring else i for i in range(len(text) + 1)]
    for pattern_token in pattern:
        prev_row, row = row, [row[0] + 1]
        for i, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[i] + (pattern_token != text_token),
                    prev_row[i + 1] + 1,
                    row[i] + 1,
                )
            )
    return min(row) if match_substring else row[-1]


def make_benchmark_df(spark, rows):
    return local_frame(spark, rows, "item_id bigint, text string")


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=70),
    st.lists(st.integers(0, 3), max_size=90),
)
def test_find_closest_substring_returns_exact_edit_distance(pattern, text):
    n_edits, start, end = find_closest_substring(pattern, text)
    assert (
        n_edits
        == edit_distance(pattern, text, True)
        == edit_distance(pattern, text[start:end], False)
    )


@pytest.mark.parametrize(
    "edit_share, least_recall", [(0, 1), (0.1, 0.99), (0.2, 0.98), (0.4, 0.9)]
)
def test_search_meets_recall_target_without_false_positives(edit_share, least_recall):
    rng = random.Random(1)
    items = [words(i, 5 + i % 76) for i in range(300)]
    texts = [
        words(-i, i % 30) + apply_random_edits(item, int(edit_share * len(item)), rng)
        for i, item in enumerate(items, 1)
    ]
    index = BenchmarkIndex(
        pa.table({"item_id": range(300), "text": map(" ".join, items)}), Settings()
    )
    matches = index.search(pa.array(map(" ".join, texts))).to_pylist()
    actual = {
        (i, match["item_id"], match["n_edits"])
        for i, doc_matches in enumerate(matches)
        for match in doc_matches
    }
    distances = [edit_distance(item, text, True) for item, text in zip(items, texts)]
    expected = {
        (i, i, distance)
        for i, distance in enumerate(distances)
        if distance <= len(items[i]) // 5
    }
    assert actual <= expected and len(actual) >= least_recall * len(expected)


@pytest.mark.parametrize("indexed_bytes", [decontamination.INDEXED_BYTES, 600])
def test_matches_items_regardless_of_position_formatting_and_small_edits(
    spark, monkeypatch, indexed_bytes
):
    monkeypatch.setattr(decontamination, "INDEXED_BYTES", indexed_bytes)
    item = words("item", 20, "de")
    long_item = words("essay", 200, "fr")
    chinese = "哪种大豆品种的含油量最高"
    items = [
        (1, " ".join(item)),
        (1, " ".join(item)),
        (2, " ".join(long_item)),
        (None, chinese),
        (3, None),
        (4, "x"),
    ]
    contaminated_rows = [
        (20, f"{LONG_TEXT} {' '.join(item)}"),
        (21, "“" + "!—".join(item).title() + "”"),
        (22, " ".join(["so", *item[:7], "well", *item[8:]])),
        (23, " ".join(long_item[60:140])),
        (None, f"问题：{chinese}？"),
    ]
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (30, " ".join(item[:10])),
        (31, " ".join(item[10:])),
        (31, prose(1)),
    ]
    docs_df = documents(spark, clean_rows + contaminated_rows, 1)
    benchmark_df = make_benchmark_df(spark, items)
    assert sorted(
        map(tuple, find_contamination(docs_df, benchmark_df).collect()), key=str
    ) == [
        (20, 1, 0, 20, 0, 150_000, 150_020),
        (21, 1, 0, 20, sum(word.startswith("ß") for word in item), 0, 20),
        (22, 1, 0, 20, 1, 1, 21),
        (23, 2, 1, 67, 0, 7, 74),
        (None, None, 0, 12, 0, 2, 14),
    ]
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert (
        collect_doc_ids(clean_df) == [doc_id for doc_id, _ in clean_rows]
        and clean_df.columns == docs_df.columns
    )


def test_multi_pass_stages_only_digests_and_keeps_clean_rows_sharing_a_contaminated_id(
    spark, monkeypatch, tight_limits
):
    staged_columns = []
    original_stage = decontamination.stage
    monkeypatch.setattr(
        decontamination,
        "stage",
        lambda df: staged_columns.append(df.columns) or original_stage(df),
    )
    monkeypatch.setattr(decontamination, "INDEXED_BYTES", 400)
    items = [(i, prose(i, 20)) for i in range(8)]
    clean_rows = [(7, prose("first")), (None, prose("second")), (None, None)]
    docs_df = documents(
        spark,
        clean_rows + [(doc_id, text) for _, text in items for doc_id in (7, None)],
    )
    actual = (
        drop_contaminated(docs_df, make_benchmark_df(spark, items))
        .select("doc_id", "text")
        .collect()
    )
    assert sorted(map(tuple, actual), key=str) == sorted(clean_rows, key=str)
    assert staged_columns == [["digest"], ["digest"]]


def test_matches_long_items_with_few_words_and_logs_short_items(spark, caplog):
    # The benchmark items are synthetic.
    thai = "ถั่วเหลืองพันธุ์ใดมีน้ำมันมากที่สุด"
    benchmark_df = make_benchmark_df(
        spark,
        [(1, f"{thai}?"), (2, "Define nitrogen fixation."), (3, "Yes"), (4, None)],
    )
    contaminated_texts = [f"1. คำถาม{thai}ครับ {thai}", "Now DEFINE  nitrogen-fixation"]
    docs_df = documents(
        spark,
        [*contaminated_texts, thai[:-1], "redefine nitrogen fixation", "yes", None],
        1,
    )
    assert sorted(map(tuple, find_contamination(docs_df, benchmark_df).collect())) == [
        (0, 1, 0, 1, 0, 1, 2),
        (1, 2, 0, 3, 0, 1, 4),
    ]
    assert collect_doc_ids(drop_contaminated(docs_df, benchmark_df)) == [2, 3, 4, 5]
    assert caplog.text.count("too short to search for: [3, 4]") == 2


def test_empty_inputs_have_no_contamination(spark):
    assert (
        find_contamination(
            documents(spark, []), make_benchmark_df(spark, [(1, prose(1))])
        ).collect()
        == []
    )
    assert collect_doc_ids(
        drop_contaminated(
            documents(spark, [prose(1), None]), make_benchmark_df(spark, [])
        )
    ) == [0, 1]
    assert collect_doc_ids(
        drop_contaminated(
            documents(spark, [None]), make_benchmark_df(spark, [(1, prose(1))])
        )
    ) == [0]


def test_job_matches_naive_substring_search(spark, medium_dir):
    docs, items = (
        jobs.read_table(spark, medium_dir, name).collect()
        for name in ("documents", "benchmark")
    )
    expected = {
        (doc.doc_id, item.item_id)
        for doc in docs
        for item in items
        if item.text.upper() in doc.text.upper()
    }
    assert (
        expected
        and {
            tuple(row)[:2]
            for row in jobs.find_benchmark_leaks(spark, medium_dir).collect()
        }
        == expected
    )
