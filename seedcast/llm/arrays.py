"""NumPy helpers for ragged arrays, stored as one flat array with a length or offset per row."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# 2^64 divided by the golden ratio, the standard multiplier for multiplicative hashing.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each value in the flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def row_sums(
    values: np.ndarray, lengths: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Return the sum of each row, or 0 for an empty row."""
    sums = np.zeros(len(lengths), dtype)
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][non_empty], dtype=dtype
    )
    return sums


def iter_bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of consecutive rows with a total size of at most `limit`. An oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash on 64-bit integers."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a big-endian uint64 at each byte offset from 0 to `len(data)` inclusive, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, ">u8", padded, strides=(1,))


def keep_leading_bytes(values: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
    """Zero all but the first `n_bytes` bytes of each `sliding_uint64` value."""
    trailing_bits = (8 * np.maximum(8 - n_bytes, 0)).astype(np.uint64)
    return values >> trailing_bits << trailing_bits


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the slices of `data` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def concat_list_groups(lists: pa.ListArray, group_sizes: np.ndarray) -> pa.ListArray:
    """Concatenate consecutive lists into one list per group, using the given group sizes."""
    return pa.ListArray.from_arrays(
        lists.offsets.take(lengths_to_offsets(group_sizes)), lists.values
    )


class HashIndex:
    """Lookup index for uniformly distributed hashes. A bitmap filters out most misses before the binary search."""

    def __init__(self, hashes: np.ndarray):
        self._order = np.argsort(hashes).astype(np.int32)
        self._sorted = hashes[self._order]
        self._present = np.zeros(8 << len(hashes).bit_length(), bool)
        self._present[hashes & (len(self._present) - 1)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all matches as parallel arrays of positions in `hashes` and positions in the indexed array."""
        candidates = np.flatnonzero(self._present[hashes & (len(self._present) - 1)])
        starts = np.searchsorted(self._sorted, hashes[candidates], "left")
        counts = np.searchsorted(self._sorted, hashes[candidates], "right") - starts
        return np.repeat(candidates, counts), self._order[ranges(starts, counts)]
