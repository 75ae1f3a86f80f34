"""Exact Jaccard similarity self-join on word shingles, using prefix trees.

1. Order shingles globally, rarest first. Documents with identical sets form a class with one representative.
2. Apply prefix filtering: similar sets share many items in slightly extended prefixes (Wang, Li and Feng, 2012). Prune
   sets that share too few items with other prefixes. This removes most sets, including those that quote a passage.
3. Group the remaining sets by prefix item and approximate size. A group's smallest document id is its *hub*, used as
   the partition key. A set is sent once per hub: near duplicates share most prefix items but have only a few hubs.
4. Join each hub's sets in a prefix tree; see `prefix_tree`. Hubs too large for one task are split into blocks, with one
   task per block pair (a *cell*). A pair of sets is counted only at the hub of its first shared shingle.
5. Emit link counts and a spanning forest from each task, never pairs. Merge the forests into connected components.

No step introduces false negatives. Shingles are compared by their 53-bit hash and their length.

A cluster of near duplicates has quadratically many links, but few are needed to connect it. When only components are
needed, a skewed hub is first joined within random blocks. This identifies its largest component, so only the sets
outside that component still need to be compared with all others.
"""

from collections.abc import Callable
from fractions import Fraction
from itertools import pairwise
from math import inf, log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seedcast.errors import InputError
from seedcast.functions.arrow import get_byte_buffers, to_list_array
from seedcast.llm.arrays import binary_array, lengths_to_offsets, ranges
from seedcast.llm.components import connected_components
from seedcast.llm.corpus import (
    apply_text_udf,
    deduplicate_by_id,
    sanitize_text,
    exclude_ids,
)
from seedcast.llm.prefix_tree import PrefixTree
from seedcast.llm.shingles import Shingler, fit_shingler
from seedcast.operators.joins import prefilter_with_bloom, salted_join
from seedcast.session import get_shuffle_partitions
from seedcast.storage.workspace import stage

# A block's cost is its shingle count, which bounds task memory, plus a per-set overhead, which bounds the pair count.
BLOCK_LOAD = 1 << 20
SET_SURCHARGE = 256
# Hubs with more blocks than this are treated as skewed.
FEW_BLOCKS = 4
_VISIT = ["hub", "doc_id", "anchors"]
_CELL = ["hub", "low_block", "high_block"]


def _build_sketches(
    texts: DataFrame, shingler: Shingler, threshold: Fraction
) -> DataFrame:
    """Compute each document's shingle count, set digest (null for an empty set) and extended prefix.

    For any similar set, the first shared item is among the first `n_leading`, and the prefixes share `n_needed` items.
    """

    def get_extension_lengths(sizes: np.ndarray) -> np.ndarray:
        return (
            sizes
            * (threshold.denominator - threshold.numerator)
            // (2 * threshold.denominator)
        )

    def sketch_batch(batch: pa.Array) -> pa.Array:
        shingles, sizes = shingler.sets(batch)
        offsets = lengths_to_offsets(sizes)
        digests = [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(offsets.tolist())
        ]
        min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
        n_leading = sizes - min_overlap + 1
        n_needed = 1 + get_extension_lengths(min_overlap)
        prefix_lengths = np.minimum(n_leading + get_extension_lengths(sizes), sizes)
        prefixes = to_list_array(
            shingles[ranges(offsets[:-1], prefix_lengths)], prefix_lengths
        )
        fields = [
            sizes,
            pa.array(digests, pa.binary(), mask=sizes == 0),
            prefixes,
            n_leading,
            n_needed,
        ]
        return pa.StructArray.from_arrays(
            fields, ["n_shingles", "digest", "prefix", "n_leading", "n_needed"]
        )

    schema = "n_shingles bigint, digest binary, prefix array<bigint>, n_leading bigint, n_needed bigint"
    sketch_col = apply_text_udf(lambda: sketch_batch, schema, F.col("text"))
    return texts.select("doc_id", sketch_col.alias("sketch")).select(
        "doc_id", "sketch.*"
    )


def _classes(sketches: DataFrame) -> DataFrame:
    """Group identical sets, returning each document's `n_shingles`, `representative` (smallest id) and `n_copies`."""
    digests = sketches.select("doc_id", "n_shingles", "digest")
    groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("least"), F.count("*").alias("n_copies")
    )
    duplicate_groups = stage(groups.filter("digest IS NOT NULL AND n_copies > 1"))
    return salted_join(digests, duplicate_groups, ["digest"], "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(least, doc_id) AS representative",
        "coalesce(n_copies, 1) AS n_copies",
    )


def _find_shared_prefix_items(sketches: DataFrame, threshold: Fraction) -> DataFrame:
    """Return shared leading items of sets passing the prefix filter. Similar sets differ by at most one `size_class`."""
    items = sketches.select(
        "*", F.posexplode("prefix").alias("place", "item")
    ).selectExpr(
        "doc_id", "n_shingles", "n_needed", "item", "place < n_leading AS is_leading"
    )
    shared_items = stage(
        items.groupBy("item").count().filter("count > 1").select("item")
    )
    # Avoid a semi join: Spark would push it below the Bloom filter and shuffle all items again.
    matched = salted_join(
        prefilter_with_bloom(items, shared_items, ["item"]), shared_items, ["item"]
    )
    sets = matched.groupBy("doc_id", "n_shingles", "n_needed").agg(
        F.expr("count(*) AS n_shared"),
        F.expr("collect_list(item) FILTER (WHERE is_leading) AS items"),
    )
    size_class = F.floor(F.log("n_shingles") / (0.001 - log(threshold))).alias(
        "size_class"
    )
    item = F.explode("items").alias("item")
    return sets.filter("n_shared >= n_needed").select(
        "doc_id", "n_shingles", size_class, item
    )


def _visits(prefix_items: DataFrame) -> DataFrame:
    """Assign sets to hubs, with the routing items as `anchors`. An item has one hub per run of adjacent size classes."""
    run_window = "OVER (PARTITION BY item, run)"
    hubs = (
        prefix_items.groupBy("item", "size_class")
        .agg(F.min("doc_id").alias("least"), F.count("*").alias("n"))
        .selectExpr(
            "*",
            "size_class - row_number() OVER (PARTITION BY item ORDER BY size_class) AS run",
        )
        .selectExpr(
            "item",
            "size_class",
            f"min(least) {run_window} AS hub",
            f"sum(n) {run_window} AS n_sets",
        )
    )
    routed = salted_join(
        prefix_items, hubs.filter("n_sets > 1").drop("n_sets"), ["item", "size_class"]
    )
    return routed.groupBy("hub", "doc_id", "n_shingles").agg(
        F.collect_list("item").alias("anchors")
    )


def _estimate_cost() -> Column:
    return F.sum(F.col("n_shingles") + SET_SURCHARGE)


def _assign_blocks(
    hub_assignments: DataFrame, large_hubs: DataFrame, skew_threshold: float = inf
) -> DataFrame:
    """Assign each row a `block` and the range of blocks to join it with, from `first_met` to `last_met`.

    Hubs with at most `skew_threshold` blocks join all block pairs. Larger hubs are hash-partitioned twice and each block
    is only self-joined. A block overlaps many in the other partitioning, so large clusters connect through short paths.
    """
    with_block_counts = salted_join(
        hub_assignments, large_hubs, ["hub"], "left"
    ).fillna({"n_blocks": 1})
    return (
        with_block_counts.withColumn("is_crowded", F.col("n_blocks") > skew_threshold)
        .selectExpr("*", "explode(sequence(0L, bigint(is_crowded))) AS deal")
        .selectExpr(
            "*", "deal * n_blocks + pmod(xxhash64(doc_id, deal), n_blocks) AS block"
        )
        .selectExpr(
            "*",
            "if(is_crowded, block, 0) AS first_met",
            "if(is_crowded, block, n_blocks - 1) AS last_met",
        )
        .select(*_VISIT, "block", "first_met", "last_met")
    )


def _assign_remaining_blocks(hub_assignments: DataFrame, roots: DataFrame) -> DataFrame:
    """Assign blocks to compare every pair of sets in a hub, except pairs within its largest component in `roots`."""
    labeled = hub_assignments.join(
        roots.withColumnRenamed("node", "doc_id").hint("merge"), "doc_id", "left"
    )
    labeled = stage(labeled.withColumn("root", F.coalesce("root", "doc_id")))
    components = labeled.groupBy("hub", "root").agg(_estimate_cost().alias("load"))
    hubs = components.groupBy("hub").agg(
        F.max(F.struct("load", "root"))["root"].alias("largest"),
        F.ceil(F.max("load") / BLOCK_LOAD).alias("n_inside"),
        F.ceil((F.sum("load") - F.max("load")) / BLOCK_LOAD).alias("n_outside"),
    )
    return salted_join(labeled, hubs.filter("n_outside > 0"), ["hub"]).selectExpr(
        *_VISIT,
        "if(root = largest, n_outside + pmod(xxhash64(doc_id), n_inside), pmod(xxhash64(doc_id), n_outside)) AS block",
        "0L AS first_met",
        "n_outside + if(root = largest, 0, n_inside) - 1 AS last_met",
    )


def _cells(seats: DataFrame, sets: DataFrame) -> DataFrame:
    """Join the block assignments in `seats` to their shingle sets and replicate each row to all its block pairs."""
    return (
        seats.join(sets.hint("merge"), "doc_id")
        .selectExpr("*", "explode(sequence(first_met, last_met)) AS other")
        .selectExpr(
            "*",
            "least(block, other) AS low_block",
            "greatest(block, other) AS high_block",
        )
        .select(*_CELL, "block", "doc_id", "n_copies", "anchors", "shingles")
    )


def _make_cell_joiner(threshold: Fraction) -> Callable[[pa.Table], pa.Table]:
    def join_cell(cell: pa.Table) -> pa.Table:
        """Return the smallest connected document id and the link count for each linked set in this cell."""
        cell = cell.sort_by("block")
        data, offsets = get_byte_buffers(cell["shingles"].combine_chunks())
        sets = np.split(data.view(np.int64), offsets[1:-1] // 8)
        doc_ids = cell["doc_id"].to_numpy()
        n_copies = cell["n_copies"].to_numpy()
        roots = doc_ids.copy()
        n_links = np.zeros(len(sets), np.int64)

        low_block = cell["low_block"][0].as_py()
        high_block = cell["high_block"][0].as_py()
        n_indexed = np.count_nonzero(cell["block"].to_numpy() == low_block)
        if low_block == high_block or 0 < n_indexed < len(sets):
            anchors = np.unique(cell["anchors"].combine_chunks().flatten())
            for set_idx, matches in PrefixTree(sets[:n_indexed]).join(
                sets[n_indexed:] or None, threshold, anchors
            ):
                neighbors = matches if low_block == high_block else n_indexed + matches
                n_links[set_idx] += n_copies[neighbors].sum()
                n_links[neighbors] += n_copies[set_idx]
                if len(
                    other_roots := roots[neighbors][roots[neighbors] != roots[set_idx]]
                ):
                    merged_roots = np.append(other_roots, roots[set_idx])
                    roots[np.isin(roots, merged_roots)] = merged_roots.min()
        return pa.table({"node": doc_ids, "parent": roots, "n_links": n_links}).filter(
            n_links > 0
        )

    return join_cell


class _SimilarityJoin:
    """Jaccard self-join over a corpus partitioned by hub. Expects one row per document id."""

    def __init__(self, docs: DataFrame, n_words: int, min_similarity: float):
        if n_words < 1 or not 0 < min_similarity <= 1:
            raise InputError(
                "shingles need at least one word, and the similarity must be above 0 and at most 1"
            )
        self._threshold = Fraction(min_similarity).limit_denominator(1_000_000)
        self._texts = docs.select(F.col("doc_id").cast("bigint"), sanitize_text())
        self._shingler = fit_shingler(self._texts, n_words)
        sketches = stage(_build_sketches(self._texts, self._shingler, self._threshold))
        self._classes = stage(_classes(sketches))
        representatives = exclude_ids(
            sketches, self._classes.filter("doc_id != representative")
        )
        self._visits = stage(
            _visits(stage(_find_shared_prefix_items(representatives, self._threshold)))
        )
        hubs = self._visits.groupBy("hub").agg(
            F.ceil(_estimate_cost() / BLOCK_LOAD).alias("n_blocks")
        )
        self._large_hubs = stage(hubs.filter("n_blocks > 1"))

    def links(self) -> DataFrame:
        forests = self._forests(
            _assign_blocks(self._visits, self._large_hubs), self._visits
        )
        roots = connected_components(forests.filter("parent < node"))
        link_counts = (
            forests.groupBy("node")
            .agg(F.sum("n_links").alias("n_links"))
            .join(roots, "node", "left")
        )
        return self._per_document(
            link_counts, "coalesce(n_links, 0) + n_copies - 1 AS n_links"
        )

    def components(self) -> DataFrame:
        forests = self._forests(
            _assign_blocks(self._visits, self._large_hubs, FEW_BLOCKS), self._visits
        )
        roots = connected_components(forests.filter("parent < node"))
        skewed_hubs = self._large_hubs.filter(F.col("n_blocks") > FEW_BLOCKS).select(
            "hub"
        )
        if not skewed_hubs.isEmpty():
            hub_assignments = salted_join(
                prefilter_with_bloom(self._visits, skewed_hubs, ["hub"]),
                skewed_hubs,
                ["hub"],
            )
            if not (
                block_assignments := stage(
                    _assign_remaining_blocks(hub_assignments, roots)
                )
            ).isEmpty():
                edges = (
                    self._forests(block_assignments, block_assignments)
                    .filter("parent < node")
                    .select("node", "parent")
                )
                roots = connected_components(edges.union(roots.select("node", "root")))
        return self._per_document(roots)

    def _forests(self, seats: DataFrame, candidate_docs: DataFrame) -> DataFrame:
        """Compute each cell's spanning forest. Shingle sets are built only for the staged `candidate_docs`."""
        shingler = self._shingler

        def pack_shingle_sets(batch: pa.Array) -> pa.Array:
            shingles, sizes = shingler.sets(batch)
            return binary_array(
                shingles.view(np.uint8), 8 * lengths_to_offsets(sizes)
            ).cast(pa.binary())

        shingles_col = apply_text_udf(
            lambda: pack_shingle_sets, "binary", F.col("text")
        ).alias("shingles")
        sets = prefilter_with_bloom(self._texts, candidate_docs, ["doc_id"]).select(
            "doc_id", shingles_col
        )
        cells = _cells(
            seats,
            sets.join(
                self._classes.select("doc_id", "n_copies").hint("merge"), "doc_id"
            ),
        )
        by_cell = cells.repartition(get_shuffle_partitions(cells), *_CELL).groupBy(
            *_CELL
        )
        return stage(
            by_cell.applyInArrow(
                _make_cell_joiner(self._threshold),
                "node bigint, parent bigint, n_links bigint",
            )
        )

    def _per_document(self, nodes: DataFrame, *extra_exprs: str) -> DataFrame:
        """Propagate each representative's results in `nodes` to all documents with the same shingle set."""
        representatives = nodes.withColumnRenamed("node", "representative")
        joined = salted_join(self._classes, representatives, ["representative"], "left")
        return joined.selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(root, representative) AS component_id",
            *extra_exprs,
        )


def link_near_duplicates(
    docs: DataFrame, n_words: int = 5, min_similarity: float = 0.8
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `n_links` for each document.

    Shingles are distinct sequences of `n_words` words, split on ASCII whitespace with A-Z lowercased. Shorter texts form
    a single shingle; texts that are null or have no words have none and never link. Two documents are linked if their
    Jaccard similarity is at least `min_similarity`. `component_id` is the smallest id in the connected component.
    Rows with a null id are dropped, and rows with the same id are deduplicated by keeping the greatest text.
    """
    return _SimilarityJoin(
        deduplicate_by_id(docs.select("doc_id", "text")), n_words, min_similarity
    ).links()


def cluster_near_duplicates(
    docs: DataFrame, n_words: int = 5, min_similarity: float = 0.8
) -> DataFrame:
    """Return the `link_near_duplicates` output without `n_links`, avoiding all-pairs comparison in large clusters."""
    return _SimilarityJoin(
        deduplicate_by_id(docs.select("doc_id", "text")), n_words, min_similarity
    ).components()


def drop_near_duplicates(
    docs: DataFrame, n_words: int = 5, min_similarity: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each component found by `cluster_near_duplicates`."""
    docs = deduplicate_by_id(docs)
    return exclude_ids(
        docs,
        _SimilarityJoin(docs, n_words, min_similarity)
        .components()
        .filter("doc_id != component_id"),
    )
