"""Check that a scoring task keeps only one ONNX model in memory at a time, regardless of model count."""

import tracemalloc

import numpy as np
from support import build_reference_tensor, make_onnx_matmul_model, collect_row_counts

from seedcast.models.base import FunctionModel
from seedcast.models.onnx import load_onnx_models
from seedcast.operators.bounded import local_frame
from seedcast.operators.scoring import raw_outputs
from seedcast.sources.tables import SCHEMAS


def test_task_releases_each_onnx_model_after_scoring(spark, tight_limits):
    def start_tracing(images):
        import onnxruntime

        onnxruntime.get_available_providers()
        tracemalloc.start()
        return np.zeros(len(images))

    def measure_retained_bytes(images):
        retained_bytes = (
            tracemalloc.get_traced_memory()[0] if tracemalloc.is_tracing() else np.inf
        )
        tracemalloc.stop()
        return np.full(len(images), retained_bytes)

    weights_by_trait = dict(
        zip("abcd", np.random.default_rng(0).integers(-9, 9, (4, 3 * 206 * 206, 4)))
    )
    serialized_models = {
        trait: make_onnx_matmul_model(weights)
        for trait, weights in weights_by_trait.items()
    }
    onnx_models, _ = load_onnx_models(
        spark, local_frame(spark, serialized_models.items(), SCHEMAS["onnx_models"])
    )
    models = {
        "start": FunctionModel(start_tracing, side=1),
        **onnx_models,
        "held": FunctionModel(measure_retained_bytes, side=1),
    }
    sample_codes = ["123", "311", "222", "132", "331", "213", "111"]
    samples_df = local_frame(
        spark, enumerate(sample_codes), "sample_ord int, codes string"
    ).coalesce(1)
    rows = collect_row_counts(
        raw_outputs(samples_df, models),
        "trait",
        "sample_ord",
        "output_idx",
        "raw_output",
    )

    assert {row for row in rows if row[0] in weights_by_trait} == {
        (trait, sample_ord, *output)
        for trait, weights in weights_by_trait.items()
        for sample_ord, codes in enumerate(sample_codes)
        for output in enumerate(build_reference_tensor(codes).ravel() @ weights)
    }
    assert max(row[-1] for row in rows if row[0] == "held") < len(
        serialized_models["a"]
    )
