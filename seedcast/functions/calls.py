"""VCF field extraction and genotype call encoding.

A call's first three characters determine its *code*: 1 for two alternate alleles, 2 for one, 3 for anything else. A
*mark* extends the code to distinguish missing calls: `.` for a call that starts with a dot, `_` for an empty one.
Both map to code 3. Sequences of codes or marks are stored as strings, one byte per call.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from seedcast.functions.arrow import (
    get_byte_buffers,
    strings_from_buffers,
    to_list_array,
)

FIXED_FIELDS = (
    "chrom",
    "pos",
    "vcf_id",
    "ref_allele",
    "alt_allele",
    "qual",
    "filter_text",
    "info",
    "call_format",
)

# Call prefixes that map to codes 1 and 2. Published models treat 1/0 and 1|0 as code 3, so that is the default.
CODES = {"1/1": 1, "1|1": 1, "0/1": 2, "0|1": 2}
UNPHASED_CODES = {**CODES, "1/0": 2, "1|0": 2}
OTHER_CODE = 3

NO_CALL, EMPTY_CALL = ".", "_"
TAB = ord("\t")
# Chunk size in bytes. Bounds memory use, since encoding needs several times the size of its input.
RECODE_BATCH_SIZE = 1 << 18


def field_count(line: str) -> Column:
    return F.expr(f"octet_length({line}) - octet_length(replace({line}, '\t', '')) + 1")


def fixed_field(line: str, name: str) -> Column:
    """Extract one of the nine fixed fields without scanning the calls that follow."""
    return F.expr(
        f"substring_index(substring_index({line}, '\t', {FIXED_FIELDS.index(name) + 1}), '\t', -1)"
    )


def marker_id(line: str) -> Column:
    """Return the marker id as `CHROM_POS`, or null if either field is empty."""
    prefix = f"substring_index({line}, '\t', 2)"
    return F.expr(
        f"IF(startswith({line}, '\t') OR endswith({prefix}, '\t'), NULL, replace({prefix}, '\t', '_'))"
    )


def sample_fields(line: str) -> Column:
    """Return the sample fields (tenth field onward) as bytes, with a tab before each field."""
    return F.expr(
        f"substring(binary({line}), octet_length(substring_index({line}, '\t', {len(FIXED_FIELDS)})) + 1)"
    )


def call_code(call: Column, unphased: bool = False) -> Column:
    """Return the code of a single genotype call."""
    codes = UNPHASED_CODES if unphased else CODES
    code_map = F.create_map(*[F.lit(item) for pair in codes.items() for item in pair])
    return F.coalesce(
        F.try_element_at(code_map, F.substring(call, 1, 3)), F.lit(OTHER_CODE)
    )


def encode_calls(calls: pa.Array, unphased: bool) -> tuple[np.ndarray, np.ndarray]:
    """Encode a batch of `sample_fields` values, returning a flat array of marks and the per-line offsets into it."""
    data, offsets = get_byte_buffers(calls)
    mark_by_first_byte = np.full(256, ord(str(OTHER_CODE)), np.uint8)
    mark_by_first_byte[[ord("."), TAB]] = ord(NO_CALL), ord(EMPTY_CALL)
    encoded_chunks = [np.empty(0, np.uint8)]
    mark_offsets = np.zeros(len(offsets), np.int64)
    for start in range(0, len(data), RECODE_BATCH_SIZE):
        chunk = data[start : start + RECODE_BATCH_SIZE]
        tab_positions = np.flatnonzero(chunk == TAB)
        padded = np.concatenate(
            [data[start : start + len(chunk) + 3], np.full(4, TAB, np.uint8)]
        )
        # Use overlapping four-byte words to read the three bytes after each tab as one integer.
        prefixes = (
            np.ndarray(len(chunk), "<u4", padded, strides=(1,))[tab_positions] >> 8
        )
        marks = mark_by_first_byte.take(prefixes.astype(np.uint8))
        for prefix, code in (UNPHASED_CODES if unphased else CODES).items():
            marks -= (prefixes == int.from_bytes(prefix.encode(), "little")) * np.uint8(
                OTHER_CODE - code
            )
        encoded_chunks.append(marks)
        mark_offsets += np.searchsorted(tab_positions, offsets - start)
    return np.concatenate(encoded_chunks), mark_offsets


def field_counts_from_offsets(offsets: np.ndarray) -> np.ndarray:
    """Derive each line's `field_count` from the `encode_calls` offsets, avoiding another scan of the text in Spark."""
    return np.int32(np.diff(offsets) + len(FIXED_FIELDS))


def split_into_stripes(
    marks: np.ndarray, offsets: np.ndarray, width: int
) -> pa.ListArray:
    """Split each line's marks from `encode_calls` into a list of stripes of up to `width` samples."""
    n_stripes = -(-np.diff(offsets) // width)
    stripe_indices = np.arange(n_stripes.sum()) - np.repeat(
        np.cumsum(n_stripes) - n_stripes, n_stripes
    )
    stripe_offsets = np.append(
        np.repeat(offsets[:-1], n_stripes) + stripe_indices * width, len(marks)
    )
    return to_list_array(strings_from_buffers(marks, stripe_offsets), n_stripes)


def encode_call_stripes(
    calls: Column | str, width: int, unphased: bool = False
) -> Column:
    @F.arrow_udf("array<string>")
    def encode_stripes(batch: pa.Array) -> pa.Array:
        return split_into_stripes(*encode_calls(batch, unphased), width)

    return encode_stripes(calls)


def code_counts(calls: Column | str, unphased: bool = False) -> Column:
    """Count the calls in `sample_fields` by code. Missing calls count toward both `n_code3` and `n_missing`."""

    @F.arrow_udf(
        "struct<n_code1 bigint, n_code2 bigint, n_code3 bigint, n_missing bigint>"
    )
    def count_codes(batch: pa.Array) -> pa.Array:
        marks, offsets = encode_calls(batch, unphased)
        masks = (
            marks == ord("1"),
            marks == ord("2"),
            (marks == ord(NO_CALL)) | (marks == ord(EMPTY_CALL)),
        )
        n_code1, n_code2, n_missing = (
            np.diff(np.searchsorted(np.flatnonzero(mask), offsets)) for mask in masks
        )
        counts = [n_code1, n_code2, np.diff(offsets) - n_code1 - n_code2, n_missing]
        return pa.StructArray.from_arrays(
            counts, ["n_code1", "n_code2", "n_code3", "n_missing"]
        )

    return count_codes(calls)


def marks_to_codes(marks: str) -> Column:
    return F.expr(
        f"replace(replace({marks}, '{NO_CALL}', '{OTHER_CODE}'), '{EMPTY_CALL}', '{OTHER_CODE}')"
    )


def is_called(marks: np.ndarray) -> np.ndarray:
    return (marks != ord(NO_CALL)) & (marks != ord(EMPTY_CALL))
