"""Model input tensors that represent a sample's genotype codes as a square, three-channel image.

Pixel k takes the code at position k mod n, so short sequences are tiled and long ones are truncated. An empty
sequence produces an all-zero image.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from seedcast.functions.arrow import get_byte_buffers, to_list_array

# Image side lengths for the plain and residual networks.
IMAGE_SIZE = 206
RESIDUAL_IMAGE_SIZE = 322

# The three channel values of codes 1, 2 and 3.
CHANNELS = np.array([(1, 1, 0), (1, 0, 1), (0, 1, 1)], np.float64)


def channel_bits(codes: Column | str) -> list[Column]:
    """Convert a code sequence to three bit strings, one per channel."""
    return [
        F.translate(codes, "123", "".join(str(int(value)) for value in channel))
        for channel in CHANNELS.T
    ]


def fill_image(bits: Column, image_size: int = IMAGE_SIZE) -> Column:
    """Tile or truncate one channel's bit string to fill the image."""
    return F.rpad(
        bits, image_size * image_size, F.when(bits == "", "0").otherwise(bits)
    )


def count_image_ones(bits: Column, image_size: int = IMAGE_SIZE) -> Column:
    """Count the ones that `fill_image` would produce, computed from the full repeats and the remainder."""

    def count_ones(bit_string: Column) -> Column:
        return F.octet_length(F.replace(bit_string, F.lit("0")))

    n_pixels = image_size * image_size
    period = F.greatest(F.octet_length(bits), F.lit(1))
    return (
        F.floor(n_pixels / period) * count_ones(bits)
        + count_ones(F.left(bits, n_pixels % period))
    ).cast("int")


def tensor_bits(channels: Sequence[Column], image_size: int = IMAGE_SIZE) -> Column:
    """Return the flattened tensor as a bit string in channels-first, row-major order."""
    return F.concat(*[fill_image(bits, image_size) for bits in channels])


def bits_to_floats(bits: Column) -> Column:
    @F.arrow_udf("array<float>")
    def unpack_bits(batch: pa.Array) -> pa.Array:
        digits, offsets = get_byte_buffers(batch)
        return to_list_array((digits - ord("0")).astype(np.float32), np.diff(offsets))

    return unpack_bits(bits)


def feature_vector(codes: Column | str) -> Column:
    """Concatenate the three channels without tiling or truncation. Use `array_to_vector` to get a Spark ML vector."""
    return bits_to_floats(F.concat(*channel_bits(codes)))


def code_indexes(digits: np.ndarray) -> np.ndarray:
    """Convert ASCII codes to row indices into `CHANNELS`, the input format that models expect."""
    return digits - np.uint8(ord("1"))


def channel_values(codes: np.ndarray) -> np.ndarray:
    """Expand rows of `code_indexes` to shape (samples, channels, markers). Each channel is 0 for exactly one code."""
    return (codes[:, None, :] != np.uint8(CHANNELS.argmin(axis=0))[:, None]).astype(
        np.float64
    )


def one_hot_encode(codes: np.ndarray) -> np.ndarray:
    """One-hot encode rows of `code_indexes`: code 1 for all markers, then code 2. Code 3 is the reference category."""
    return (
        np.concatenate([codes == 0, codes == 1], axis=1)
        .view(np.uint8)
        .astype(np.float64)
    )
