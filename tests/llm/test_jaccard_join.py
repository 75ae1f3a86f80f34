import random
from fractions import Fraction
from itertools import combinations

import duckdb
import numpy as np
import pytest
from corpora import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    apply_random_edits,
    collect_doc_ids,
    prose,
    words,
)
from hypothesis import given
from hypothesis import strategies as st

from seedcast.llm import jaccard_join, jobs, jobs_sql, prefix_tree
from seedcast.llm.components import connected_components
from seedcast.operators.bounded import local_frame

SETS_STRATEGY = st.lists(
    st.frozensets(st.integers(0, 9), min_size=1), min_size=1, max_size=14
)


def brute_force_jaccard_clusters(texts, n_words, threshold):
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {
            tuple(tokens[i : i + n_words])
            for i in range(max(len(tokens) - n_words + 1, bool(tokens)))
        }
        for tokens in tokenized
    ]
    components, n_links = list(range(len(texts))), [0] * len(texts)
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if (overlap := len(left & right)) and overlap >= threshold * (
            len(left) + len(right) - overlap
        ):
            n_links[i], n_links[j] = n_links[i] + 1, n_links[j] + 1
            merged = (components[i], components[j])
            components = [
                min(merged) if component in merged else component
                for component in components
            ]
    return list(zip(range(len(texts)), map(len, shingle_sets), components, n_links))


def make_near_duplicate_texts():
    """Generate near duplicates at varying edit distances, sliding windows, exact duplicates and texts sharing boilerplate."""
    rng, story = random.Random(3), words("story", 400)
    texts = [
        " ".join(apply_random_edits(words(i % 3, 150), rng.randrange(6), rng))
        for i in range(90)
    ]
    texts += [" ".join(story[start : start + 100]) for start in range(0, 120, 4)]
    texts += [f"{prose('notice', 70)} {prose(i, i % 25)}" for i in range(100, 150)]
    rng.shuffle(texts)
    return [
        *texts,
        *EDGE_CASE_TEXTS,
        None,
        f"{LONG_TEXT} more",
        "X",
        "a b",
        "A\n b",
        "a b c",
        "É",
        "é",
    ]


@given(
    SETS_STRATEGY,
    st.none() | SETS_STRATEGY,
    st.sampled_from(["1/3", "1/2", "4/5", "1"]),
    st.sets(st.integers(0, 9)),
    st.booleans(),
)
def test_prefix_tree_join_emits_each_anchored_similar_pair_once(
    indexed_sets, probe_sets, threshold, non_anchors, batched
):
    def to_sorted_arrays(sets):
        return sets and [np.array(sorted(items)) for items in sets]

    threshold, anchors = Fraction(threshold), np.setdiff1d(
        np.arange(10), list(non_anchors)
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(prefix_tree, "MEMBERSHIP_CELLS", 30 if batched else 1000)
        joined = list(
            prefix_tree.PrefixTree(to_sorted_arrays(indexed_sets)).join(
                to_sorted_arrays(probe_sets), threshold, anchors
            )
        )
    pairs = [
        (i, j) if probe_sets else tuple(sorted((i, j)))
        for i, matches in joined
        for j in matches
    ]
    assert sorted(pairs) == [
        (i, j)
        for i, left in enumerate(indexed_sets)
        for j, right in enumerate(probe_sets or indexed_sets)
        if (probe_sets or i < j) and len(left & right) >= threshold * len(left | right)
        if min(left & right) in anchors
    ]


def test_links_and_components_match_brute_force(spark):
    linked_df = jaccard_join.link_near_duplicates(
        documents(spark, make_near_duplicate_texts()), n_words=3, min_similarity=0.9
    )
    assert sorted(map(tuple, linked_df.collect())) == brute_force_jaccard_clusters(
        make_near_duplicate_texts(), 3, Fraction(9, 10)
    )


def test_splitting_hot_keys_into_blocks_preserves_all_links(
    spark, tight_limits, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "BLOCK_LOAD", 2500)
    texts = [text for text in make_near_duplicate_texts() if len(text or "") < 10_000]
    assert sorted(
        map(tuple, jaccard_join.link_near_duplicates(documents(spark, texts)).collect())
    ) == brute_force_jaccard_clusters(texts, 5, Fraction(4, 5))


def test_components_match_brute_force_with_hot_keys(spark, monkeypatch):
    # With about one set per block, the first join finds few links and the second has to find the rest.
    monkeypatch.setattr(jaccard_join, "BLOCK_LOAD", 400)
    texts = [text for text in make_near_duplicate_texts() if len(text or "") < 10_000]
    clusters_df = jaccard_join.cluster_near_duplicates(documents(spark, texts))
    assert sorted(map(tuple, clusters_df.collect())) == [
        row[:3] for row in brute_force_jaccard_clusters(texts, 5, Fraction(4, 5))
    ]


def test_large_near_duplicate_cluster_is_connected_without_comparing_all_blocks(
    spark, monkeypatch
):
    captured_dfs = []
    original_cells = jaccard_join._cells
    monkeypatch.setattr(
        jaccard_join,
        "_cells",
        lambda *args: captured_dfs.append(original_cells(*args)) or captured_dfs[-1],
    )
    monkeypatch.setattr(jaccard_join, "BLOCK_LOAD", 7000)
    docs_df = documents(spark, [f"{prose('letter', 100)} n{i}" for i in range(600)])
    assert collect_doc_ids(jaccard_join.drop_near_duplicates(docs_df)) == [0]
    (cells_df,) = captured_dfs
    assert (
        cells_df.groupBy("hub", "doc_id").count().groupBy().max("count").first()[0] == 2
    )


def test_threshold_is_inclusive_and_smallest_id_is_kept(spark):
    rows = [
        (5, "a b c d e"),
        (3, "a b c d"),
        (3, ""),
        (7, "a b c x"),
        (7, "a b c x"),
        (None, "q"),
        (8, None),
        (9, ""),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = jaccard_join.drop_near_duplicates(
        docs_df, n_words=1, min_similarity=0.8
    )
    assert (
        collect_doc_ids(deduplicated_df) == [3, 7, 8, 9]
        and deduplicated_df.columns == docs_df.columns
    )


def test_empty_input_has_no_links(spark):
    assert jaccard_join.link_near_duplicates(documents(spark, [])).collect() == []


def test_connected_components_maps_long_shuffled_paths_to_smallest_node(spark):
    nodes = random.Random(5).sample(range(-60, 60), 120)
    paths = [nodes[:80], nodes[80:]]
    edges = [(max(pair), min(pair)) for path in paths for pair in zip(path, path[1:])]
    roots = collect_by_id(
        connected_components(local_frame(spark, edges, "node bigint, parent bigint")),
        "node",
    )
    assert {node: row.root for node, row in roots.items()} == {
        node: min(path) for path in paths for node in path if node != min(path)
    }


def test_job_matches_reference_sql(spark, medium_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{medium_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(jobs_sql.SIMILAR_DOCUMENTS).fetchall()
    assert sorted(
        map(tuple, jobs.link_similar_documents(spark, medium_dir).collect())
    ) == sorted(expected)
