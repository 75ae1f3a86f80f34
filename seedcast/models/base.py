"""Base model interface for scoring, and an adapter for arbitrary tensor functions."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from seedcast.errors import LimitError
from seedcast.functions.tensors import CHANNELS, IMAGE_SIZE

# Limit the combined model size, since each task holds all the models it scores with in memory.
MAX_MODEL_BYTES = 1 << 30


class Model:
    """Base model. Subclasses implement `outputs`; `output_ids` labels its columns if they are not 0, 1, 2, ..."""

    side: int = IMAGE_SIZE
    output_ids: tuple[int, ...] | None = None

    @property
    def n_bytes(self) -> int:
        """Size in bytes of the weights a task needs, or 0 if unknown."""
        return 0

    def outputs(self, codes: np.ndarray) -> np.ndarray:
        """Return one row of raw outputs per sample. Each row of `codes` holds a sample's genotype codes minus 1."""
        raise NotImplementedError

    def release(self) -> None:
        """Release resources acquired by `outputs` before another model runs. The next `outputs` call reloads them."""


def check_total_size(n_bytes: int) -> None:
    if n_bytes > MAX_MODEL_BYTES:
        raise LimitError(
            f"models of more than {MAX_MODEL_BYTES:,} bytes together; use fewer traits at a time"
        )


def to_images(codes: np.ndarray, side: int) -> np.ndarray:
    """Convert rows of genotype codes to a float32 tensor of shape (samples, 3, side, side)."""
    n_samples, n_markers = codes.shape
    if n_markers == 0:
        return np.zeros((n_samples, len(CHANNELS), side, side), np.float32)
    channels = CHANNELS.astype(np.float32)[codes[:, : side * side]].transpose(0, 2, 1)
    tiled = np.tile(channels, -(-side * side // n_markers))
    return np.ascontiguousarray(tiled[:, :, : side * side]).reshape(
        n_samples, -1, side, side
    )


@dataclass
class FunctionModel(Model):
    """Wraps any picklable function that maps a batch of images to an output matrix."""

    function: Callable[[np.ndarray], np.ndarray]
    side: int = IMAGE_SIZE

    def outputs(self, codes: np.ndarray) -> np.ndarray:
        return np.asarray(self.function(to_images(codes, self.side))).reshape(
            len(codes), -1
        )
