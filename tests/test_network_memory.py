"""Check that a network's working memory is bounded regardless of genotype length and convolution window count."""

import tracemalloc

import numpy as np
import pytest
from support import build_reference_tensor, reference_forward_pass

from seedcast.models.network import Layer, Network


@pytest.mark.parametrize(
    ("n_samples", "kernel", "stride"),
    [(64, 2, 8), (1, 11, 1)],
    ids=["input_outweighs_windows", "one_large_sample"],
)
def test_scoring_full_size_genotypes_uses_bounded_memory(n_samples, kernel, stride):
    rng = np.random.default_rng(0)
    n_windows = ((206 - kernel) // stride + 1) ** 2
    conv = Layer(
        "conv",
        rng.integers(-9, 9, 6 * kernel**2) / 8,
        np.array([1.0, 9.0]),
        kernel,
        0,
        stride,
    )
    layers = [
        conv,
        Layer("relu"),
        Layer("linear", rng.integers(-9, 9, 4 * n_windows) / 8, np.array([0.5, -2.0])),
    ]
    network = Network(layers)
    codes = rng.integers(0, 3, (n_samples, 206 * 206), np.uint8)
    network.outputs(codes[:1])
    tracemalloc.start()
    outputs = network.outputs(codes)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    expected = [
        reference_forward_pass(
            layers, build_reference_tensor("".join(map(str, (row + 1).tolist())))
        )
        for row in codes
    ]
    np.testing.assert_array_equal(outputs, expected)
    assert peak_bytes < 24 << 20
