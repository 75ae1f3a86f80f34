"""Exact deduplication using content-defined chunking.

Texts are split at content-defined boundaries and each chunk is hashed. Documents are compared by recipe: the ordered
list of chunk hashes, under 1% of the document's size. Different recipes imply different texts. Matching recipes are
checked for hash collisions: chunks are deduplicated by their bytes, and distinct chunks with the same hash get separate
variant ids. Documents are never shuffled, and each task emits a chunk only once, however often it occurs.
"""

from bisect import bisect_left
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seedcast.functions.arrow import get_byte_buffers, to_list_array
from seedcast.llm.arrays import (
    GOLDEN_GAMMA,
    binary_array,
    sliding_uint64,
    lengths_to_offsets,
)
from seedcast.llm.corpus import apply_text_udf, deduplicate_by_id, exclude_ids
from seedcast.operators.joins import prefilter_with_bloom, salted_join
from seedcast.storage.workspace import stage, stage_with_metrics

HASH_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class Chunker:
    """Content-defined chunker. After `min_bytes`, it splits where the next 8 bytes hash into the top 1 / `spacing`."""

    min_bytes: int = 256
    spacing: int = 1024
    max_bytes: int = 8192
    name_bits: int = 64

    def cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return all chunks and the chunk count per text. Each text's boundaries depend only on its own content."""
        data, offsets = get_byte_buffers(texts)
        windows, candidates = sliding_uint64(data), []
        for batch_start in range(0, len(data), HASH_BATCH_SIZE):
            hashes = windows[batch_start : batch_start + HASH_BATCH_SIZE] * GOLDEN_GAMMA
            candidates += (
                batch_start + np.flatnonzero(hashes > 2**64 - 2**64 // self.spacing)
            ).tolist()
        candidates.append(len(data) + self.min_bytes)

        boundaries = [0]
        for end in offsets[1:].tolist():
            while (start := boundaries[-1]) < end:
                boundary = min(
                    candidates[bisect_left(candidates, start + self.min_bytes)],
                    start + self.max_bytes,
                )
                # Ignore a text's trailing windows, which overlap the next text.
                boundaries.append(boundary if boundary + 8 <= end else end)
        return binary_array(data, boundaries), np.diff(
            np.searchsorted(boundaries, offsets)
        )

    def names(self, chunks: pa.Array) -> np.ndarray:
        data, offsets = get_byte_buffers(chunks)
        hashes = [
            xxhash.xxh3_64_intdigest(data[start:end])
            for start, end in pairwise(offsets.tolist())
        ]
        return (np.array(hashes, np.uint64) >> (64 - self.name_bits)).view(np.int64)

    def recipes(self, texts: pa.Array) -> pa.Array:
        """Pack each text's chunk hashes into a single binary value."""
        chunks, counts = self.cut(texts)
        return binary_array(
            self.names(chunks).view(np.uint8), 8 * lengths_to_offsets(counts)
        ).cast(pa.binary())

    def named_chunks(self, texts: pa.Array) -> pa.Array:
        chunks, counts = self.cut(texts)
        fields = [self.names(chunks), chunks.cast(pa.binary())]
        return to_list_array(
            pa.StructArray.from_arrays(fields, ["name", "chunk"]), counts
        )


def _with_duplicate_groups(recipes: DataFrame, keys: list[str]) -> DataFrame:
    """Add `keep_id` and `group_size` to rows with duplicate keys. Both are null for unique rows."""
    groups = recipes.groupBy(*keys).agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    return salted_join(recipes, stage(groups.filter("group_size > 1")), keys, "left")


def _find_hash_collisions(contents: DataFrame, chunker: Chunker) -> DataFrame | None:
    """List each document's colliding chunks as (pos, variant), omitting first variants. Return None if none collide."""
    hashed = apply_text_udf(
        lambda: chunker.named_chunks,
        "array<struct<name: bigint, chunk: binary>>",
        F.col("content"),
    )
    chunks = contents.select("doc_id", F.posexplode(hashed)).select(
        "doc_id", "pos", "col.*"
    )
    distinct_chunks = chunks.select("name", "chunk").distinct()
    collisions, metrics = stage_with_metrics(
        distinct_chunks.groupBy("name").count().filter("count > 1"), n_names="1"
    )
    if not metrics["n_names"]:
        return None
    candidates = stage(prefilter_with_bloom(chunks, collisions, ["name"]))
    variant = F.row_number().over(Window.partitionBy("name").orderBy("chunk"))
    variant_ids = (
        candidates.select("name", "chunk").distinct().withColumn("variant", variant)
    )
    positions = salted_join(
        candidates, variant_ids.filter("variant > 1"), ["name", "chunk"]
    )
    return positions.groupBy("doc_id").agg(
        F.expr("string(array_sort(collect_list(struct(pos, variant)))) AS variants")
    )


def _find_duplicates(docs: DataFrame, chunker: Chunker) -> DataFrame:
    contents = docs.selectExpr(
        "doc_id", "binary(coalesce(string(text), '')) AS content"
    )
    recipe = apply_text_udf(lambda: chunker.recipes, "binary", F.col("content")).alias(
        "recipe"
    )
    recipes = stage(
        contents.select("doc_id", recipe, F.sha2("content", 256).alias("text_sha256"))
    )
    grouped = stage(_with_duplicate_groups(recipes, ["recipe"]).drop("recipe"))

    variants = _find_hash_collisions(
        prefilter_with_bloom(contents, grouped.filter("group_size > 1"), ["doc_id"]),
        chunker,
    )
    if variants is not None:
        verified = stage(
            recipes.join(variants, "doc_id", "left").fillna({"variants": ""})
        )
        grouped = _with_duplicate_groups(verified, ["recipe", "variants"])
    return grouped.selectExpr(
        "doc_id",
        "coalesce(keep_id, doc_id) AS keep_id",
        "coalesce(group_size, 1) AS group_size",
        "coalesce(keep_id, doc_id) = doc_id AS kept",
        "text_sha256",
    )


def find_exact_duplicates(docs: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each document.

    Texts are compared byte for byte, with null treated as empty. The largest id in each duplicate group is kept. Rows
    with a null id are dropped, and rows with the same id are deduplicated by keeping the greatest text.
    """
    return _find_duplicates(deduplicate_by_id(docs.select("doc_id", "text")), chunker)


def drop_exact_duplicates(docs: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Return the documents that `find_exact_duplicates` marks as kept."""
    docs = deduplicate_by_id(docs)
    return exclude_ids(docs, _find_duplicates(docs, chunker).filter("NOT kept"))
