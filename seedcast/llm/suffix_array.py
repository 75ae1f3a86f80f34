"""Multi-pattern string matching with a suffix array."""

import numpy as np

from seedcast.llm.arrays import (
    keep_leading_bytes,
    sliding_uint64,
    ranges,
    lengths_to_row_indices,
)

_ALL_BITS = np.uint64(2**64 - 1)


def find_patterns(
    text: np.ndarray,
    suffixes: np.ndarray,
    patterns: np.ndarray,
    pattern_offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and pattern index of every match that starts at one of `suffixes`.

    Suffixes are sorted by their first eight bytes, and two binary searches find the range of suffixes that start with
    each pattern. Only ranges matched by a longer pattern are sorted further, four bytes at a time, using a sort key
    prefixed with the range id. `text` must end with a sentinel byte that appears in no pattern.
    """
    text_windows = sliding_uint64(text)
    pattern_windows = sliding_uint64(patterns)
    lengths = np.diff(pattern_offsets)
    pending = np.flatnonzero(lengths)
    suffix_range = np.zeros(len(suffixes), np.uint64)
    pattern_range = np.zeros(len(pending), np.uint64)
    positions = [np.empty(0, np.int32)]
    pattern_ids = [np.empty(0, np.int32)]
    depth, width = 0, 8
    while len(pending):
        unused_bits = 64 - 8 * width
        remaining = lengths[pending] - depth
        keys = suffix_range << 32 | text_windows[suffixes + depth] >> unused_bits
        order = np.argsort(keys)
        suffixes, keys = suffixes[order], keys[order]

        mask = keep_leading_bytes(_ALL_BITS, remaining)
        min_keys = (
            pattern_range << 32
            | (pattern_windows[pattern_offsets[pending] + depth] & mask) >> unused_bits
        )
        match_starts = np.searchsorted(keys, min_keys, "left")
        counts = (
            np.searchsorted(keys, min_keys | ~mask >> unused_bits, "right")
            - match_starts
        )

        is_complete = remaining <= width
        positions.append(
            suffixes[ranges(match_starts[is_complete], counts[is_complete])].astype(
                np.int32
            )
        )
        pattern_ids.append(
            np.repeat(pending[is_complete].astype(np.int32), counts[is_complete])
        )

        is_partial = ~is_complete & (counts > 0)
        starts, first_idx, range_ids = np.unique(
            match_starts[is_partial], return_index=True, return_inverse=True
        )
        sizes = counts[is_partial][first_idx]
        suffixes = suffixes[ranges(starts, sizes)]
        suffix_range = lengths_to_row_indices(sizes).astype(np.uint64)
        pending = pending[is_partial]
        pattern_range = range_ids.astype(np.uint64)
        depth, width = depth + width, 4
    return np.concatenate(positions), np.concatenate(pattern_ids)
