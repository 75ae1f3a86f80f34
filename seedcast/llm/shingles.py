"""Word shingles encoded as 63-bit integers that sort rarest first.

From the most significant bit, each value packs a corpus frequency bucket (4 bits), the inverted length (6 bits) and a
hash of the words (53 bits). Among shingles too rare to be counted, longer ones are the least likely to recur by chance.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seedcast.functions.arrow import get_byte_buffers
from seedcast.llm.arrays import (
    GOLDEN_GAMMA,
    HashIndex,
    keep_leading_bytes,
    mix64,
    sliding_uint64,
    lengths_to_offsets,
    ranges,
    row_sums,
)
from seedcast.llm.corpus import map_blocks, collect_most_frequent
from seedcast.llm.words import is_visible, word_spans
from seedcast.storage.workspace import stage

MAX_COMMON_SHINGLES = 1 << 19
COUNT_BATCH_SIZE = 1 << 22
MIN_LOCAL_COUNT = 3
_HASH_BITS, _LENGTH_BITS = 53, 6


def word_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash all bytes of each word, in eight-byte chunks."""
    windows = sliding_uint64(data)
    hashes = mix64(keep_leading_bytes(windows[starts], lengths)) + lengths.astype(
        np.uint64
    )
    long_words = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_words] - 1) // 8
    word_idx = np.repeat(long_words, n_tail_chunks)
    chunk_offsets = 8 * ranges(1, n_tail_chunks)
    tail_hashes = mix64(
        keep_leading_bytes(
            windows[starts[word_idx] + chunk_offsets], lengths[word_idx] - chunk_offsets
        )
    )
    hashes[long_words] += row_sums(
        mix64(tail_hashes + chunk_offsets.astype(np.uint64)), n_tail_chunks, np.uint64
    )
    return mix64(hashes)


@dataclass(frozen=True)
class Shingler:
    """Builds sets of `n_words`-word shingles. `common` indexes frequent shingles; `commonness` holds their buckets."""

    n_words: int
    common: HashIndex = field(default_factory=lambda: HashIndex(np.empty(0, np.int64)))
    commonness: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))

    def _shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = get_byte_buffers(pc.ascii_lower(texts))
        starts, lengths, counts = word_spans(is_visible(data), offsets)
        # Pad each text so that one with fewer than `n_words` words still produces a shingle.
        pad_idx = np.repeat(counts.cumsum(), self.n_words - 1)
        words = np.insert(word_hashes(data, starts, lengths), pad_idx, 0)
        lengths = np.insert(lengths, pad_idx, 0)
        n_windows = len(words) - self.n_words + 1
        max_length = (1 << _LENGTH_BITS) - 1
        hashes = np.zeros(n_windows, np.uint64)
        inverted_lengths = np.full(n_windows, max_length)
        for i in range(self.n_words):
            hashes *= GOLDEN_GAMMA
            hashes += words[i : i + n_windows]
            inverted_lengths -= lengths[i : i + n_windows]
        values = np.maximum(inverted_lengths, 0) << _HASH_BITS | (
            mix64(hashes) >> (64 - _HASH_BITS)
        ).view(np.int64)

        n_shingles = np.maximum(counts - self.n_words + 1, counts > 0)
        values = values[
            ranges(lengths_to_offsets(counts + self.n_words - 1)[:-1], n_shingles)
        ]
        value_idx, common_idx = self.common.find(values)
        values[value_idx] |= self.commonness[common_idx] << (_HASH_BITS + _LENGTH_BITS)
        return values, lengths_to_offsets(n_shingles)

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles in ascending order, and the shingle count per text."""
        values, offsets = self._shingles(texts)
        for start, end in pairwise(offsets.tolist()):
            values[start:end].sort()
        is_first = np.ones(len(values) + 1, bool)
        is_first[1:-1] = values[1:] != values[:-1]
        is_first[offsets] = True
        distinct_idx = np.flatnonzero(is_first[:-1])
        return values[distinct_idx], np.diff(np.searchsorted(distinct_idx, offsets))


def fit_shingler(docs: DataFrame, n_words: int) -> Shingler:
    """Count shingle frequencies across `docs` so that common shingles, such as boilerplate, sort last.

    Each task emits only the shingles that recur within its own texts. The ordering affects the cost of a join, never
    its result.
    """

    def flush_counts(buffer: list[np.ndarray]) -> pa.RecordBatch:
        values = np.concatenate([np.empty(0, np.int64), *buffer])
        buffer.clear()
        values.sort()
        shifted = values[MIN_LOCAL_COUNT - 1 :]
        shingles, excess_counts = np.unique(
            shifted[shifted == values[: len(shifted)]], return_counts=True
        )
        return pa.record_batch(
            {"shingle": shingles, "count": excess_counts + MIN_LOCAL_COUNT - 1}
        )

    def count_shingles(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for block in blocks:
            buffer.append(Shingler(n_words).sets(block["text"])[0])
            if sum(map(len, buffer)) >= COUNT_BATCH_SIZE:
                yield flush_counts(buffer)
        yield flush_counts(buffer)

    counts_df = map_blocks(
        docs.select("text"), count_shingles, "shingle bigint, count bigint"
    )
    most_frequent = collect_most_frequent(
        stage(counts_df.groupBy("shingle").agg(F.sum("count").alias("count"))),
        MAX_COMMON_SHINGLES,
    )
    frequency_buckets = np.minimum(
        1 + np.log2(most_frequent["count"].to_numpy()) // 2, 15
    ).astype(np.int64)
    return Shingler(
        n_words, HashIndex(most_frequent["shingle"].to_numpy()), frequency_buckets
    )
