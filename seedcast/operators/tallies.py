"""Genotype code counts per marker and sample group, computed without exploding to one row per call."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seedcast.functions.arrow import strings_to_matrix

CODE_DIGITS = "123"

# A task flushes its partial aggregates once it has buffered more than this many (group, marker) pairs.
HELD_TOTALS = 1 << 21
CODES_PER_STEP = 1 << 18


def count_codes_by_marker(
    rows: DataFrame, keys: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Count the rows with each code per group and marker `position`, as `n_1`, `n_2` and `n_3`.

    `rows` must have `codes` in panel order. If `weight` is given, `sum_1` to `sum_3` sum that column over the same
    rows. Each partition is pre-aggregated before the shuffle.
    """
    count_cols = [f"n_{code}" for code in CODE_DIGITS]
    sum_cols = [f"sum_{code}" for code in CODE_DIGITS] if weight else []
    flush_threshold = HELD_TOTALS

    def aggregate_group(group_batch: pa.RecordBatch) -> np.ndarray:
        matrix = strings_to_matrix(group_batch["codes"])
        row_weights = np.array(
            [
                np.ones(len(group_batch)),
                *([group_batch[weight].to_numpy()] if weight else []),
            ]
        )
        totals = np.zeros((len(row_weights), len(CODE_DIGITS), matrix.shape[1]))
        chunk_size = max(CODES_PER_STEP // max(matrix.shape[1], 1), 1)
        for start in range(0, len(matrix), chunk_size):
            for index, code in enumerate(CODE_DIGITS):
                totals[:, index] += row_weights[:, start : start + chunk_size] @ (
                    matrix[start : start + chunk_size] == ord(code)
                )
        return np.concatenate(totals)

    def to_record_batch(
        buffer: dict[tuple, np.ndarray], schema: pa.Schema
    ) -> pa.RecordBatch:
        totals = np.hstack(list(buffer.values()))
        group_indices, positions = np.divmod(
            np.arange(totals.shape[1], dtype=np.int32), totals.shape[1] // len(buffer)
        )
        key_arrays = [
            pa.array(values, schema.field(key).type).take(group_indices)
            for key, values in zip(keys, zip(*buffer))
        ]
        return pa.record_batch(
            [*key_arrays, positions, *totals],
            [*keys, "position", *count_cols, *sum_cols],
        )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = {}
        for batch in batches:
            indexed_table = pa.table(batch.select(keys)).append_column(
                "row", pa.array(np.arange(len(batch)))
            )
            groups = indexed_table.group_by(keys, use_threads=False).aggregate(
                [("row", "list")]
            )
            for group_key, row_indices in zip(
                zip(*(groups[key].to_pylist() for key in keys)), groups["row_list"]
            ):
                buffer[group_key] = buffer.get(group_key, 0) + aggregate_group(
                    batch.take(row_indices.values)
                )
            if sum(totals.shape[1] for totals in buffer.values()) > flush_threshold:
                yield to_record_batch(buffer, batch.schema)
                buffer = {}
        if buffer:
            yield to_record_batch(buffer, batch.schema)

    totals_ddl = ", ".join(f"{name} double" for name in (*count_cols, *sum_cols))
    schema = (
        f"{rows.select(*keys).schema.toNullable().toDDL()}, position int, {totals_ddl}"
    )
    partial_df = rows.select(*keys, "codes", *([weight] if weight else [])).mapInArrow(
        aggregate_partition, schema
    )
    agg_exprs = [f"sum(bigint({name})) AS {name}" for name in count_cols] + [
        f"sum({name}) AS {name}" for name in sum_cols
    ]
    return partial_df.groupBy(*keys, "position").agg(*map(F.expr, agg_exprs))
