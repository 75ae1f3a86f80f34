"""Linear models: each output is a bias plus the dot product of the weights and the input tensor."""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from seedcast.errors import LimitError
from seedcast.functions.tensors import CHANNELS, IMAGE_SIZE, channel_values
from seedcast.models.base import MAX_MODEL_BYTES, Model
from seedcast.operators.bounded import local_frame

SCHEMA = "trait string, output_idx int, bias double, weights array<double>, side int"
MAX_OUTPUTS = MAX_MODEL_BYTES // (8 * len(CHANNELS) * IMAGE_SIZE * IMAGE_SIZE)
# Memory budget per batch of samples, since each byte of codes expands to 24 bytes of channel values.
CHANNEL_BYTES = 8 << 20

# Quantization step for fitted weights. It makes their sums exact in any order, so identical genotypes get
# identical outputs regardless of the batch they are scored in.
WEIGHT_GRID = 2.0**-36


def quantize_weights(weights: np.ndarray) -> np.ndarray:
    return np.round(weights / WEIGHT_GRID) * WEIGHT_GRID


def min_image_size(n_markers: int) -> int:
    """Return the smallest image side length that fits all markers. Larger images do not improve a linear model."""
    return math.isqrt(max(n_markers - 1, 0)) + 1


def _channels_at(codes: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return one row of channel values at `positions` per sample, or zeros if `codes` is empty."""
    shape = (len(codes), len(positions) * len(CHANNELS))
    return (
        channel_values(codes.take(positions, axis=1)).reshape(shape)
        if codes.size
        else np.zeros(shape)
    )


@dataclass
class LinearModel(Model):
    """A sparse linear model. `weights` has shape (channels, cells, outputs) and covers only the listed `cells`."""

    bias: np.ndarray
    cells: np.ndarray
    weights: np.ndarray
    side: int = IMAGE_SIZE
    output_ids: tuple[int, ...] | None = None
    _last_fold: tuple = field(default=(None,), repr=False, compare=False)

    @classmethod
    def from_code_effects(cls, effects: np.ndarray, bias: np.ndarray) -> "LinearModel":
        """Build a model from additive genotype code effects of shape (codes, markers, outputs)."""
        weights = quantize_weights(np.tensordot(np.linalg.inv(CHANNELS), effects, 1))
        return cls(
            quantize_weights(bias),
            np.arange(effects.shape[1]),
            weights,
            min_image_size(effects.shape[1]),
        )

    @property
    def n_bytes(self) -> int:
        return self.weights.nbytes + self.cells.nbytes

    def fold(self, n_markers: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the marker positions that have weights, and the weights summed over each marker's cells."""
        if self._last_fold[0] != n_markers:
            positions, inverse_indices = np.unique(
                self.cells % n_markers, return_inverse=True
            )
            marker_weights = np.zeros((len(CHANNELS), len(positions), len(self.bias)))
            np.add.at(marker_weights, (slice(None), inverse_indices), self.weights)
            self._last_fold = (n_markers, positions, marker_weights)
        return self._last_fold[1:]

    def outputs(self, codes: np.ndarray) -> np.ndarray:
        """Compute outputs from per-marker weights and channel values without materializing the images."""
        with np.errstate(invalid="ignore"):
            positions, marker_weights = self.fold(max(codes.shape[1], 1))
            matrix = marker_weights.reshape(-1, len(self.bias))
            sums = np.empty((len(codes), len(self.bias)))
            batch_size = max(CHANNEL_BYTES // (8 * len(matrix) or 1), 1)
            for start in range(0, len(codes), batch_size):
                sums[start : start + batch_size] = (
                    _channels_at(codes[start : start + batch_size], positions) @ matrix
                )
            return self.bias + sums


def _build_model_from_outputs(outputs: pa.Table, side: int) -> LinearModel:
    dense = np.zeros((len(outputs), len(CHANNELS) * side * side))
    for row, weights in zip(dense, outputs["weights"]):
        values = weights.values[: len(row)].fill_null(0).to_numpy()
        row[: len(values)] = values
    cell_weights = dense.reshape(len(outputs), len(CHANNELS), -1).transpose(1, 2, 0)
    cells = np.flatnonzero((cell_weights != 0).any(axis=(0, 2)))
    bias = outputs["bias"].to_numpy().astype(np.float64)
    output_ids = tuple(outputs["output_idx"].to_pylist())
    return LinearModel(bias, cells, cell_weights[:, cells], side, output_ids)


def load_linear_models(
    models_df: DataFrame, side: int = IMAGE_SIZE
) -> dict[str, LinearModel]:
    """Load one model per trait from rows of (trait, output_idx, bias, weights).

    Missing and null weights are treated as 0, and extra weights are ignored. A `side` column overrides `side`.
    """
    table = models_df.limit(MAX_OUTPUTS + 1).toArrow()
    if len(table) > MAX_OUTPUTS:
        raise LimitError(
            f"more than {MAX_OUTPUTS:,} linear outputs; load fewer traits at a time"
        )
    return linear_models_from_rows(table, side)


def linear_models_from_rows(
    table: pa.Table, side: int = IMAGE_SIZE
) -> dict[str, LinearModel]:
    """Build models from an in-memory Arrow table. See `load_linear_models` for the schema."""
    models = {}
    for trait in sorted(set(table["trait"].to_pylist())):
        outputs = table.filter(pc.equal(table["trait"], trait)).sort_by("output_idx")
        models[trait] = _build_model_from_outputs(
            outputs,
            outputs["side"][0].as_py() if "side" in table.column_names else side,
        )
    return models


def linear_model_rows(models: Mapping[str, LinearModel]) -> Iterator[tuple]:
    for trait, model in models.items():
        dense = np.zeros((len(CHANNELS), model.side * model.side, len(model.bias)))
        dense[:, model.cells] = model.weights
        for column, output_idx in enumerate(model.output_ids or range(len(model.bias))):
            yield trait, output_idx, model.bias[column], dense[
                :, :, column
            ].ravel(), model.side


def linear_model_table(
    spark: SparkSession, models: Mapping[str, LinearModel]
) -> DataFrame:
    """Serialize models to a DataFrame that `load_linear_models` can read."""
    return local_frame(spark, linear_model_rows(models), SCHEMA)
