"""Tests for the operators' scalability properties: column pruning, shuffles and data volume per task."""

import re
from fractions import Fraction

import pyarrow as pa
import pytest
from corpora import documents, collect_doc_ids, prose

from seedcast.llm import corpus, decontamination, jaccard_join, jobs, language
from seedcast.llm.shingles import Shingler


def keep_identified(spark, data_dir):
    docs_df = jobs.read_table(spark, data_dir, "documents")
    return language.filter_by_language_confidence(
        docs_df, language.train(docs_df, iterations=1)
    ).select("doc_id")


def drop_leaks(spark, data_dir):
    tables = (
        jobs.read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.drop_contaminated(*tables).select("doc_id")


ROW_WISE_JOBS = [
    jobs.score_toxicity,
    jobs.find_benchmark_leaks,
    jobs.scan_secrets,
    jobs.encode_pieces,
]


@pytest.mark.parametrize("job", [*ROW_WISE_JOBS, keep_identified, drop_leaks])
def test_row_wise_operators_read_two_columns_with_one_python_udf_and_no_shuffle(
    spark, small_dir, capsys, job
):
    job(spark, small_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert re.findall(r"ReadSchema: (.*)", plan) == [
        "struct<doc_id:bigint,text:string>"
    ]
    assert len(re.findall(r"apply\(", plan)) == 1 and "Exchange" not in plan


def test_join_candidates_are_similar_size_near_duplicates_not_shared_quotes(spark):
    quote = prose("quote", 30, "de")
    threshold = Fraction(4, 5)
    near_duplicates = [
        f"{prose(n_words, n_words, 'de')} {quote} {suffix}"
        for n_words in (200, 900)
        for suffix in "ab"
    ]
    docs_df = documents(
        spark, near_duplicates + [f"{prose(i, 200, 'de')} {quote}" for i in range(30)]
    )
    candidates_df = jaccard_join._visits(
        jaccard_join._find_shared_prefix_items(
            jaccard_join._build_sketches(docs_df, Shingler(5), threshold), threshold
        )
    )
    assert sorted(map(tuple, candidates_df.select("hub", "doc_id").collect())) == [
        (0, 0),
        (0, 1),
        (2, 2),
        (2, 3),
    ]


def test_blocks_batch_by_size_limit_without_splitting_texts():
    texts = pa.array(["abcd", "", "ab", "x" * 30, "abc"])
    assert [texts[block].to_pylist() for block in corpus.blocks(texts, 9)] == [
        ["abcd", "", "ab"],
        ["x" * 30],
        ["abc"],
    ]


def test_collect_most_frequent_never_exceeds_limit(spark):
    counts_df = spark.range(100).selectExpr(
        "id AS doc_id", "IF(id < 3, 1000 * (id + 1), 1) AS count"
    )
    assert [
        len(corpus.collect_most_frequent(counts_df, limit)) for limit in (0, 2, 99, 100)
    ] == [0, 2, 3, 100]


def test_exclude_ids_works_without_broadcast_join(spark, tight_limits):
    docs_df = documents(spark, [(1, "a"), (2, "b"), (2, "c"), (3, "d"), (None, "e")])
    assert collect_doc_ids(
        corpus.exclude_ids(
            corpus.deduplicate_by_id(docs_df), docs_df.filter("doc_id = 3")
        )
    ) == [1, 2]
