from hashlib import sha256

import duckdb
import pyarrow as pa
import pytest
from corpora import LONG_TEXT, EDGE_CASE_TEXTS, documents, prose

from seedcast.llm import jobs, jobs_sql
from seedcast.llm.exact_dedup import (
    Chunker,
    drop_exact_duplicates,
    find_exact_duplicates,
)


def brute_force_dedup(texts):
    texts = [text or "" for text in texts]
    groups = [[i for i, other in enumerate(texts) if other == text] for text in texts]
    return [
        (
            i,
            group[-1],
            len(group),
            i == group[-1],
            sha256(texts[i].encode()).hexdigest(),
        )
        for i, group in enumerate(groups)
    ]


def test_chunk_boundaries_depend_on_content_not_offset():
    chunker, text = Chunker(), prose(1, 20_000)
    base_chunks, shifted_chunks = (
        chunker.cut(pa.array([value]))[0].to_pylist()
        for value in (text, f"new words {text}")
    )
    chunks, counts = chunker.cut(pa.array([prose(2, 999), "", text, prose(3)]))
    assert (
        b"".join(base_chunks) == text.encode()
        and max(map(len, base_chunks)) < chunker.max_bytes + 8
    )
    assert len(base_chunks) > 50 and len(set(base_chunks) - set(shifted_chunks)) <= 2
    assert (
        counts[1] == 0 and chunks.to_pylist()[counts[0] :][: counts[2]] == base_chunks
    )


def test_only_identical_texts_are_grouped(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[3:],
        f"{LONG_TEXT}.",
        LONG_TEXT.replace("th", "ht", 1),
        "X",
        "x ",
        *["hot"] * 40,
    ]
    assert sorted(
        map(tuple, find_exact_duplicates(documents(spark, texts)).collect())
    ) == brute_force_dedup(texts)


def test_handles_chunk_hash_collisions(spark, tight_limits):
    texts = [prose(i % 25, 1 + i % 5) for i in range(60)] + [None, ""]
    colliding_chunker = Chunker(min_bytes=4, spacing=8, max_bytes=16, name_bits=1)
    assert sorted(
        map(
            tuple,
            find_exact_duplicates(documents(spark, texts), colliding_chunker).collect(),
        )
    ) == brute_force_dedup(texts)


def test_keeps_largest_id_and_preserves_columns(spark):
    docs_df = documents(
        spark,
        [
            (1, "a", "en"),
            (2, "a", "de"),
            (2, "a", "de"),
            (3, None),
            (3, "b"),
            (None, "c"),
        ],
    )
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert sorted(tuple(row)[:3] for row in deduplicated_df.collect()) == [
        (2, "a", "de"),
        (3, "b", None),
    ]
    assert deduplicated_df.columns == docs_df.columns


def test_empty_input_returns_no_rows(spark):
    assert (
        find_exact_duplicates(documents(spark, [])).collect()
        == drop_exact_duplicates(documents(spark, [])).collect()
        == []
    )


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir"])
def test_job_matches_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(jobs_sql.EXACT_DUPLICATES).fetchall()
    assert sorted(
        map(tuple, jobs.find_duplicate_documents(spark, data_dir).collect())
    ) == sorted(expected)
