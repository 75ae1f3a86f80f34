"""Convolutional networks evaluated on deduplicated image windows.

Markers repeat across an image, so most convolution windows are duplicates. Each layer therefore computes only its
distinct windows, called *units*, and its *connectivity* maps each unit to its inputs in the previous layer. The
result equals that of the full convolution. Activations have shape (channels, units, samples).
"""

from collections import deque
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedcast.errors import InputError
from seedcast.functions.tensors import CHANNELS, IMAGE_SIZE
from seedcast.models.base import Model, check_total_size
from seedcast.operators.bounded import local_frame
from seedcast.sources.tables import SCHEMAS

# Memory budget for a layer's input, windows and output per batch of samples. If a single sample exceeds it, its
# windows are gathered in chunks of this size.
WINDOW_BYTES = 16 << 20
# BLAS works on matrices in place up to this many multiplications. Larger inputs are first copied into blocks.
MATMUL_CHUNK_OPS = 1_000_000
SIMD_WIDTH = 16


@dataclass(frozen=True)
class Layer:
    """A network layer. `weights` are flattened in (output, input channel, row, column) order. Uses reflect padding."""

    op: str
    weights: np.ndarray = field(default_factory=lambda: np.empty(0))
    biases: np.ndarray = field(default_factory=lambda: np.empty(0))
    kernel: int = 0
    padding: int = 0
    stride: int = 0

    @property
    def matrix(self) -> np.ndarray:
        return self.weights.reshape(len(self.biases), -1)


def chunked_matmul(matrix: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Compute `matrix @ columns` in chunks of `MATMUL_CHUNK_OPS`, unless they would be too narrow to be efficient.

    A partial SIMD vector is summed in a different order, so the last chunk overlaps the previous one to span a
    multiple of `SIMD_WIDTH`.
    """
    n_columns = columns.shape[1]
    chunk_size = MATMUL_CHUNK_OPS // matrix.size // SIMD_WIDTH * SIMD_WIDTH
    if not chunk_size or matrix.size * n_columns <= MATMUL_CHUNK_OPS:
        return matrix @ columns
    result = np.empty((len(matrix), n_columns), np.result_type(matrix, columns))
    for start in range(0, n_columns, chunk_size):
        end = min(start + chunk_size, n_columns)
        chunk = slice(start - (start - end) % SIMD_WIDTH, end)
        np.matmul(matrix, columns[:, chunk], out=result[:, chunk])
    return result


@dataclass
class LayerConnectivity:
    """The mapping from a layer's units to its input units.

    `sources[tap, unit]` is the input unit at a kernel position (tap). `shares` is each unit's fraction of the image.
    """

    sources: np.ndarray
    shares: np.ndarray
    n_inputs: int

    def gather(self, values: np.ndarray, units: slice = slice(None)) -> np.ndarray:
        """Unfold the windows of `units` (all by default) into columns (im2col), so a layer is a single matmul."""
        return values.take(self.sources[:, units], axis=1).reshape(
            len(values) * len(self.sources), -1
        )

    def scatter(self, columns: np.ndarray) -> np.ndarray:
        """Sum the contributions of all taps to each input unit (col2im). This is the transpose of `gather`."""
        taps = columns.reshape(len(columns) // len(self.sources), self.sources.size, -1)
        units_by_fanout, scatter_passes = self._turns
        sums = np.zeros((len(taps), self.n_inputs, taps.shape[2]), columns.dtype)
        for tap_indices in scatter_passes:
            sums[:, : len(tap_indices)] += taps.take(tap_indices, axis=1)
        return sums.take(np.argsort(units_by_fanout), axis=1)

    @cached_property
    def _turns(self) -> tuple[np.ndarray, list[np.ndarray]]:
        """The input units by descending fan-out and, for each pass k, the k-th tap that reads each unit, if any."""
        counts = np.bincount(self.sources.ravel(), minlength=self.n_inputs)
        tap_indices = np.argsort(self.sources, axis=None)
        units_by_fanout = np.argsort(-counts)
        offsets = (np.cumsum(counts) - counts)[units_by_fanout]
        return units_by_fanout, [
            tap_indices[offsets[: (counts > k).sum()] + k] for k in range(counts.max())
        ]


def build_connectivity(
    layers: Sequence[Layer], n_markers: int, side: int
) -> list[LayerConnectivity | None]:
    """Return each layer's connectivity for images of `n_markers` markers, with None for element-wise layers."""
    n_units = max(n_markers, 1)
    image = (np.arange(side * side, dtype=np.int32) % n_units).reshape(side, side)
    connectivities = []
    for layer in layers:
        if layer.op == "relu":
            connectivities.append(None)
            continue
        if layer.op == "conv":
            padded = np.pad(image, layer.padding, mode="reflect")
            windows = sliding_window_view(padded, (layer.kernel, layer.kernel))[
                :: layer.stride, :: layer.stride
            ]
        else:
            windows = image[None, None]
        taps = np.ascontiguousarray(windows).reshape(len(windows) ** 2, -1)
        window_keys = taps.view(np.dtype((np.void, taps[0].nbytes))).ravel()
        _, indices, units, counts = np.unique(
            window_keys, return_index=True, return_inverse=True, return_counts=True
        )
        connectivities.append(
            LayerConnectivity(
                np.ascontiguousarray(taps[indices].T, np.intp),
                counts / len(taps),
                n_units,
            )
        )
        image = units.astype(np.int32).reshape(len(windows), -1)
        n_units = len(indices)
    return connectivities


def input_units(codes: np.ndarray, dtype: type = np.float64) -> np.ndarray:
    """Return the channel values of each marker, or a single all-zero unit if there are no markers."""
    if not codes.shape[1]:
        return np.zeros((len(CHANNELS), 1, len(codes)), dtype)
    return dtype(CHANNELS.T).take(codes.T, axis=1)


def output_shape(
    layer: Layer, channels: int, side: int | None
) -> tuple[int, int | None]:
    """Validate a layer against its input shape and return its output (channels, side). Side is None once flattened."""
    if layer.op == "relu":
        return channels, side
    if layer.op == "linear":
        n_inputs = channels * (side or 1) ** 2
        output_side = None
    elif layer.op != "conv":
        raise InputError(f"unknown layer {layer.op!r}")
    elif (
        side
        and layer.stride > 0
        and 0 <= layer.padding < side
        and 0 < layer.kernel <= side + 2 * layer.padding
    ):
        n_inputs = channels * layer.kernel**2
        output_side = (side + 2 * layer.padding - layer.kernel) // layer.stride + 1
    else:
        raise InputError(
            f"kernel, padding and stride do not fit an image of side {side}"
        )
    if len(layer.biases) == 0 or layer.weights.size != len(layer.biases) * n_inputs:
        raise InputError(
            f"{layer.weights.size} weights do not map {n_inputs} inputs to {len(layer.biases)} outputs"
        )
    return len(layer.biases), output_side


def _sample_bytes(layer: Layer, connectivity: LayerConnectivity) -> int:
    """Return the size in bytes of a layer's input, windows and output for one sample."""
    (n_outputs, window_size), (n_taps, n_units) = (
        layer.matrix.shape,
        connectivity.sources.shape,
    )
    return 8 * (
        window_size // n_taps * connectivity.n_inputs
        + (window_size + n_outputs) * n_units
    )


def _apply_layer(
    layer: Layer, connectivity: LayerConnectivity, inputs: np.ndarray
) -> np.ndarray:
    """Compute a layer's output, processing windows in chunks that fit in `WINDOW_BYTES`."""
    (n_outputs, window_size), n_units, n_samples = (
        layer.matrix.shape,
        connectivity.sources.shape[1],
        inputs.shape[2],
    )
    chunk_size = max(WINDOW_BYTES // (8 * window_size * n_samples), 1)
    result = np.empty((n_outputs, n_units * n_samples))
    for start in range(0, n_units, chunk_size):
        columns = result[:, start * n_samples : (start + chunk_size) * n_samples]
        np.matmul(
            layer.matrix,
            connectivity.gather(inputs, slice(start, start + chunk_size)),
            out=columns,
        )
    result += layer.biases[:, None]
    return result.reshape(n_outputs, n_units, n_samples)


@dataclass
class Network(Model):
    layers: Sequence[Layer]
    side: int = IMAGE_SIZE
    _last_wiring: tuple = field(default=(None,), repr=False, compare=False)

    def __post_init__(self) -> None:
        shape = (len(CHANNELS), self.side)
        for layer in self.layers:
            shape = output_shape(layer, *shape)
        if not self.layers or self.layers[-1].op != "linear":
            raise InputError("the last layer is not linear")

    @property
    def n_bytes(self) -> int:
        return sum(layer.weights.nbytes for layer in self.layers)

    def outputs(self, codes: np.ndarray) -> np.ndarray:
        """Run the forward pass in batches sized by `WINDOW_BYTES`, keeping one layer's activations at a time."""
        return np.vstack(
            [
                deque(self._activations(batch), maxlen=1)[0][:, 0].T
                for batch in self._batches(codes)
            ]
        )

    def input_gradients(self, codes: np.ndarray) -> np.ndarray:
        """Return input gradients summed over each marker's cells, with shape (outputs, channels, markers, samples)."""
        return np.concatenate(
            [self._input_gradients(batch) for batch in self._batches(codes)], axis=-1
        )

    def _batches(self, codes: np.ndarray) -> list[np.ndarray]:
        steps = zip(self.layers, self._wirings(codes.shape[1]))
        batch_size = max(
            WINDOW_BYTES
            // max(_sample_bytes(layer, conn) for layer, conn in steps if conn),
            1,
        )
        return np.split(codes, range(batch_size, len(codes), batch_size))

    def _input_gradients(self, codes: np.ndarray) -> np.ndarray:
        activations = list(self._activations(codes))
        steps = list(zip(self.layers, self._wirings(codes.shape[1]), activations))
        gradients = []
        for output_idx in range(len(activations[-1])):
            gradient = np.zeros_like(activations[-1])
            gradient[output_idx] = 1
            for layer, connectivity, activation in reversed(steps):
                if connectivity is None:
                    gradient = gradient * (activation > 0)
                else:
                    gradient = connectivity.scatter(
                        layer.matrix.T @ gradient.reshape(len(gradient), -1)
                    )
            gradients.append(gradient)
        return np.stack(gradients)

    def _wirings(self, n_markers: int) -> list[LayerConnectivity | None]:
        if self._last_wiring[0] != n_markers:
            self._last_wiring = (
                n_markers,
                build_connectivity(self.layers, n_markers, self.side),
            )
        return self._last_wiring[1]

    def _activations(self, codes: np.ndarray) -> Iterator[np.ndarray]:
        values = input_units(codes)
        for layer, connectivity in zip(self.layers, self._wirings(codes.shape[1])):
            values = (
                np.maximum(values, 0)
                if connectivity is None
                else _apply_layer(layer, connectivity, values)
            )
            yield values


def load_networks(
    layers_df: DataFrame, side: int = IMAGE_SIZE
) -> tuple[dict[str, Network], dict[str, str]]:
    """Load networks from a DataFrame of layers. Return the valid networks and an error for each invalid one, by trait.

    A `side` column overrides `side`.
    """
    (n_values,) = layers_df.agg(
        F.expr("sum(8L + size(weights) + size(biases))")
    ).first()
    check_total_size(8 * (n_values or 0))
    table = layers_df.toArrow().sort_by(
        [("trait", "ascending"), ("layer_no", "ascending")]
    )
    layers, sides, errors = {}, {}, {}
    for row, *arrays in zip(
        table.drop_columns(["weights", "biases"]).to_pylist(),
        table["weights"],
        table["biases"],
    ):
        if any(array.values is None or array.values.null_count for array in arrays):
            errors[row["trait"]] = f"layer {row['layer_no']} holds nulls"
            continue
        weights, biases = (
            array.values.to_numpy().astype(np.float64) for array in arrays
        )
        layer = Layer(
            row["layer_op"],
            weights,
            biases,
            row["kernel"],
            row["padding"],
            row["stride"],
        )
        layers.setdefault(row["trait"], []).append(layer)
        sides[row["trait"]] = row.get("side", side)
    networks = {}
    for trait in sorted(layers.keys() - errors.keys()):
        try:
            networks[trait] = Network(layers[trait], sides[trait])
        except InputError as exc:
            errors[trait] = str(exc)
    return networks, errors


def network_table(spark: SparkSession, networks: Mapping[str, Network]) -> DataFrame:
    """Serialize networks to a DataFrame that `load_networks` can read."""
    rows = []
    for trait, network in networks.items():
        for layer_no, layer in enumerate(network.layers, 1):
            arrays = (
                np.float32(values).ravel() for values in (layer.weights, layer.biases)
            )
            rows.append(
                (
                    trait,
                    layer_no,
                    layer.op,
                    layer.kernel,
                    layer.padding,
                    layer.stride,
                    *arrays,
                    network.side,
                )
            )
    return local_frame(spark, rows, f"{SCHEMAS['net_layers']}, side int")
