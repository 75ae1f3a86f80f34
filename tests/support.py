"""Test helpers for running DuckDB SQL on a data directory and comparing tables regardless of row order."""

from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from seedcast.sources.tables import SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')"
                )
        return pa.table(connection.sql(sql))


def _sorted(table: pa.Table) -> pa.Table:
    sort_columns = [
        field.name
        for field in table.schema
        if not (pa.types.is_floating(field.type) or field.type.num_fields)
    ]
    return table.sort_by([(name, "ascending") for name in sort_columns])


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match. Floats use a tolerance, but nulls and NaNs must match exactly."""
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    actual = _sorted(actual)
    expected = _sorted(expected)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        assert (
            actual_col.type.num_fields or actual_col.type == expected_col.type
        ), f"{name} is {actual_col.type}, expected {expected_col.type}"
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"{name} is null in other rows"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-11,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            mismatches = [
                pair
                for pair in zip(actual_col.to_pylist(), expected_col.to_pylist())
                if pair[0] != pair[1]
            ]
            assert (
                not mismatches
            ), f"{name} differs in {len(mismatches)} rows, such as {mismatches[:3]}"


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a Counter of tuples, optionally selecting only `columns`."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def code_matrix(codes: Iterable[str]) -> np.ndarray:
    return np.array([[int(digit) for digit in sample_codes] for sample_codes in codes])


def build_reference_tensor(codes: str, side: int = 206) -> np.ndarray:
    """Build a sample's expected input tensor cell by cell from its genotype codes."""
    cells = [
        {"1": (1, 1, 0), "2": (1, 0, 1), "3": (0, 1, 1)}[code] for code in codes
    ] or [(0, 0, 0)]
    return np.resize(np.array(cells, float), (side, side, 3)).transpose(2, 0, 1)


def reference_forward_pass(layers: Iterable, activations: np.ndarray) -> np.ndarray:
    """Run a naive forward pass on one image, evaluating every convolution window."""
    for layer in layers:
        if layer.op == "relu":
            activations = np.maximum(activations, 0)
        elif layer.op == "linear":
            activations = (
                layer.weights.reshape(len(layer.biases), -1) @ activations.ravel()
                + layer.biases
            )
        else:
            padded = np.pad(
                activations,
                [(0, 0), *[(layer.padding, layer.padding)] * 2],
                mode="reflect",
            )
            starts = range(0, padded.shape[1] - layer.kernel + 1, layer.stride)
            windows = [
                [
                    padded[:, i : i + layer.kernel, j : j + layer.kernel].ravel()
                    for j in starts
                ]
                for i in starts
            ]
            activations = (
                windows @ layer.weights.reshape(len(layer.biases), -1).T + layer.biases
            ).transpose(2, 0, 1)
    return activations


def encode_protobuf(*fields):
    """Encode (field number, integer or bytes) pairs as a protobuf message."""

    def encode_varint(number):
        return (
            bytes([number])
            if number < 128
            else bytes([number & 127 | 128]) + encode_varint(number >> 7)
        )

    def encode_field(field_number, value):
        if isinstance(value, int):
            return encode_varint(field_number << 3) + encode_varint(value)
        return encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value

    return b"".join(encode_field(*pair) for pair in fields)


def make_onnx_matmul_model(weights):
    """Build a serialized ONNX model that flattens its input and multiplies it by `weights`."""
    float_tensor_type = encode_protobuf((1, encode_protobuf((1, 1))))
    graph = encode_protobuf(
        (1, encode_protobuf((1, b"input"), (2, b"flat"), (4, b"Flatten"))),
        (1, encode_protobuf((1, b"flat"), (1, b"w"), (2, b"output"), (4, b"MatMul"))),
        (2, b"product"),
        (
            5,
            encode_protobuf(
                *((1, size) for size in weights.shape),
                (2, 1),
                (8, b"w"),
                (9, np.float32(weights).tobytes()),
            ),
        ),
        (11, encode_protobuf((1, b"input"), (2, float_tensor_type))),
        (12, encode_protobuf((1, b"output"), (2, float_tensor_type))),
    )
    return encode_protobuf((1, 8), (7, graph), (8, encode_protobuf((2, 13))))
