"""Conversions between Arrow and NumPy arrays that avoid per-row Python objects."""

import numpy as np
import pyarrow as pa


def get_byte_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a string or binary array."""
    strings = strings.cast(pa.large_binary())
    if len(strings) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_to_matrix(strings: pa.Array) -> np.ndarray:
    """Convert equal-length strings to a byte matrix with one row per string."""
    data, _ = get_byte_buffers(strings)
    return data.reshape(len(strings), len(data) // max(len(strings), 1))


def strings_from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from ASCII bytes and offsets. Inverse of `get_byte_buffers`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(data.tobytes()),
    ]
    return pa.Array.from_buffers(pa.string(), len(offsets) - 1, buffers)


def matrix_to_strings(matrix: np.ndarray) -> pa.Array:
    """Convert each row of an ASCII byte matrix to a string. Inverse of `strings_to_matrix`."""
    return strings_from_buffers(matrix, np.arange(len(matrix) + 1) * matrix.shape[1])


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split `values` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    changes = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.flatnonzero(np.append(len(columns[0]) > 0, changes))


def group_rows(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group rows by `columns` and return a representative row index per group and the group id of each row."""
    order = np.lexsort(columns)
    starts = find_run_starts(*(column[order] for column in columns))
    group_ids = np.empty_like(order)
    group_ids[order] = np.repeat(
        np.arange(len(starts)), np.diff(starts, append=len(order))
    )
    return order[starts], group_ids
