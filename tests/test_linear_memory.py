"""Check that a linear model's working memory is bounded regardless of batch size and marker count."""

import tracemalloc

import numpy as np

from seedcast.models.linear import LinearModel


def test_scoring_full_size_panel_uses_bounded_memory():
    rng = np.random.default_rng(0)
    n_markers = 206 * 206
    bias = np.array([0.5, -2.0])
    effects = rng.integers(-9, 9, (3, n_markers, 2)) / 8
    codes = rng.integers(0, 3, (67, n_markers), np.uint8)
    model = LinearModel.from_code_effects(effects, bias)
    tracemalloc.start()
    outputs = model.outputs(codes)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    np.testing.assert_array_equal(
        outputs,
        [bias + effects[row, np.arange(n_markers)].sum(axis=0) for row in codes],
    )
    assert peak_bytes < 16 << 20
