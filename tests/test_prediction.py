import csv
import tracemalloc
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from support import (
    assert_same_rows,
    code_matrix,
    build_reference_tensor,
    make_onnx_matmul_model,
    collect_row_counts,
    reference_forward_pass,
    run_sql,
)

from seedcast.errors import LimitError
from seedcast.models.base import FunctionModel
from seedcast.models.linear import linear_model_table, load_linear_models
from seedcast.models.network import Layer, Network, load_networks
from seedcast.models.onnx import load_onnx_models
from seedcast.operators import markers
from seedcast.operators.bounded import local_frame
from seedcast.operators.dictionary import TraitDictionary
from seedcast.operators.scoring import Predictor
from seedcast.plans import genotypes_sql, prediction, prediction_sql
from seedcast.plans.inputs import Inputs
from seedcast.sources.tables import SCHEMAS
from seedcast.storage.tables import AppendTable


def make_constant_predictor(value):
    model = FunctionModel(lambda images: np.full(len(images), value), side=2)
    return Predictor({"starch": model}, TraitDictionary({}, {"starch": (0.0, 1.0)}))


@pytest.mark.parametrize(
    ("folder", "batch_size"), [("odd_dir", 1), ("odd_dir", 5), ("small_dir", 64)]
)
def test_network_predictions_match_reference_forward_pass(
    spark, request, folder, batch_size
):
    inputs = Inputs(spark, request.getfixturevalue(folder))
    (networks, _), dictionary = (
        load_networks(inputs.table("net_layers")),
        inputs.dictionary(),
    )
    matrix = run_sql(genotypes_sql.VCF_GENOTYPE_MATRIX, inputs.data_dir).to_pylist()
    codes = {
        (row["file_id"], row["sample_ord"], row["sample_id"]): row["codes"]
        for row in matrix
    }
    predictions = prediction.predict_network_run(
        spark, inputs.data_dir, batch_size=batch_size
    ).collect()
    assert len({row[:3] for row in predictions}) == len(predictions) == 2 * len(codes)
    for row in predictions:
        outputs = reference_forward_pass(
            networks[row.trait].layers,
            build_reference_tensor(codes[row.file_id, row.sample_ord, row.sample_id]),
        )
        if row.trait in dictionary.levels:
            assert (row.level_name, row.amount) == (
                dictionary.levels[row.trait][outputs.argmax()],
                None,
            )
        else:
            low, high = dictionary.ranges[row.trait]
            assert (row.level_name, row.amount) == (
                None,
                pytest.approx(outputs[0] * (high - low) + low, rel=1e-12),
            )


def test_invalid_networks_are_reported(spark, odd_dir, tmp_path):
    prediction.predict_network_run(spark, odd_dir, str(tmp_path))
    reasons = dict(
        spark.read.parquet(f"{tmp_path}/predict/predict1/refused_traits").collect()
    )
    expected = dict(
        vigour="unknown_trait", fibre="not linear", d1="unknown layer", habit="nulls"
    )
    expected |= dict(petal="do not map", harvest="stride do not fit")
    assert reasons.keys() == expected.keys()
    assert all(substring in reasons[trait] for trait, substring in expected.items())


def test_run_writes_csv_and_reports_to_next_numbered_directory(
    spark, odd_dir, tmp_path
):
    for name in ("predict7", "predict9x", "notes"):
        (tmp_path / "predict" / name).mkdir(parents=True)
    result_df = prediction.predict_traits_run(
        spark, odd_dir, str(tmp_path), wanted=["petal", "plot_m2", "a.b", "petal"]
    )
    assert result_df.dtypes[3:] == [
        ("petal", "string"),
        ("plot_m2", "double"),
        ("a.b", "string"),
    ]
    run_dir = tmp_path / "predict" / "predict8"
    csv_rows = [
        row
        for part in run_dir.glob("result.csv/*.csv")
        for row in csv.DictReader(part.read_text().splitlines())
    ]
    expected = Counter((row.sample_id, row.petal or "") for row in result_df.collect())
    assert Counter((row["sample_id"], row["petal"]) for row in csv_rows) == expected
    assert dict(spark.read.parquet(f"{run_dir}/refused_traits").collect()) == {
        "plot_m2": "no_model",
        "a.b": "unknown_trait",
    }
    assert dict(spark.read.parquet(f"{run_dir}/unusable_files").collect()).keys() == {
        3,
        4,
        5,
        6,
    }
    assert not list((tmp_path / "predict" / "predict7").iterdir())


def test_resumed_run_scores_each_file_once(spark, odd_dir, tmp_path):
    vcf = Inputs(spark, odd_dir).vcf()
    run_dir = str(tmp_path)
    partial_rows = collect_row_counts(
        prediction.resume_prediction(
            vcf, make_constant_predictor(1.0), run_dir, instalments=4, stop_after=2
        )
    )
    table = AppendTable(spark, f"{run_dir}/predictions")
    table.read_versioned().write.parquet(f"{run_dir}/predictions/rows/part=interrupted")

    final_rows = collect_row_counts(
        prediction.resume_prediction(
            vcf, make_constant_predictor(2.0), run_dir, instalments=3
        )
    )
    assert Counter(row[:2] for row in final_rows.elements()) == collect_row_counts(
        vcf.samples(), "file_id", "sample_ord"
    )
    assert partial_rows < final_rows and {
        row[-1] for row in final_rows - partial_rows
    } == {2.0}

    version = table.version
    assert (
        collect_row_counts(
            prediction.resume_prediction(
                vcf, make_constant_predictor(3.0), run_dir, instalments=3
            )
        )
        == final_rows
    )
    assert table.version == version


def test_fetch_request_reads_predictions_from_its_bucket(spark, odd_dir, tmp_path):
    predictions_df = prediction.predict_requests_run(spark, odd_dir, str(tmp_path))
    run_dir = f"{tmp_path}/predict/predict1"
    assert len(list(Path(run_dir, "predictions").glob("bucket=*"))) > 1
    for request_id in (1, 17):
        fetched_rows = collect_row_counts(
            prediction.fetch_request(spark, run_dir, request_id)
        )
        assert fetched_rows and fetched_rows == collect_row_counts(
            predictions_df.where(f"request_id = {request_id}")
        )
    validation_sql = prediction_sql.PREDICT_REQUEST_VALIDATION
    rejected_sql = f"SELECT request_id, trait, status AS reason FROM ({validation_sql}) WHERE status != 'ok'"
    assert_same_rows(
        spark.read.parquet(f"{run_dir}/refused").drop("file_id").toArrow(),
        run_sql(rejected_sql, odd_dir),
    )


def test_selection_cutoffs_are_within_rank_error_tolerance(spark, medium_dir):
    predictions_pdf = (
        prediction.predict_cohort(spark, medium_dir)
        .toArrow()
        .to_pandas()
        .dropna(subset="amount")
    )
    cutoffs = prediction.approx_selection_cutoffs(spark, medium_dir).collect()
    assert len(cutoffs) == 3 * predictions_pdf.trait.nunique()
    for row in cutoffs:
        amounts = predictions_pdf.amount[predictions_pdf.trait == row.trait].to_numpy()
        assert row.n_samples == len(amounts) and row.cutoff in amounts
        assert (
            (amounts > row.cutoff).mean() - 0.002
            <= row.top_percent / 100
            <= (amounts >= row.cutoff).mean() + 0.002
        )


def test_linear_models_round_trip_through_model_table(spark, odd_dir):
    models = Inputs(spark, odd_dir).linear_models()
    codes = np.uint8(code_matrix(["1231", "3322"]) - 1)
    for trait, loaded_model in load_linear_models(
        linear_model_table(spark, models)
    ).items():
        assert loaded_model.output_ids == models[trait].output_ids
        np.testing.assert_array_equal(
            loaded_model.outputs(codes), models[trait].outputs(codes)
        )


def test_network_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    codes = "1232131"
    side = 9
    conv = Layer(
        "conv", rng.normal(size=54), rng.normal(size=2), kernel=3, padding=2, stride=2
    )
    layers = [conv, Layer("relu"), Layer("linear", rng.normal(size=144), np.zeros(2))]
    gradients = Network(layers, side).input_gradients(code_matrix([codes]) - 1)[..., 0]
    image = build_reference_tensor(codes, side)
    marker_indices = np.arange(side * side).reshape(side, side) % len(codes)
    for channel, marker in np.ndindex(3, len(codes)):
        perturbed = image.copy()
        perturbed[channel, marker_indices == marker] += 1e-7
        numerical_gradients = (
            reference_forward_pass(layers, perturbed)
            - reference_forward_pass(layers, image)
        ) / 1e-7
        np.testing.assert_allclose(
            gradients[:, channel, marker], numerical_gradients, atol=1e-5
        )


def test_linear_network_importance_matches_linear_model(spark, odd_dir, tight_limits):
    inputs = Inputs(spark, odd_dir)
    weights = np.random.default_rng(0).integers(-9, 9, (2, 48)) / 8
    rows = [
        ("t", output_idx, 0.0, list(output_weights))
        for output_idx, output_weights in enumerate(weights)
    ]
    models = load_linear_models(
        local_frame(spark, rows, SCHEMAS["linear_models"]), side=4
    )
    networks = {"t": Network([Layer("linear", weights.ravel(), np.zeros(2))], side=4)}
    cohort, panel = inputs.cohort(), inputs.panel()
    importance_df = markers.network_importance(cohort, panel, networks, batch_size=2)
    assert_same_rows(
        importance_df.toArrow(),
        markers.linear_importance(cohort, panel, models).toArrow(),
    )


def test_network_importance_returns_top_five_percent_of_markers(spark, small_dir):
    importance_pdf = (
        prediction.network_marker_importance(spark, small_dir).toArrow().to_pandas()
    )
    assert set(importance_pdf.trait) == {"starch", "habit"}
    for _, rows in importance_pdf.sort_values("marker_rank").groupby("trait"):
        assert list(rows.marker_rank) == list(range(1, 25))
        assert (
            rows.importance.round(9).is_monotonic_decreasing
            and rows.importance.min() > 0
        )


def test_onnx_prediction_runs_valid_models_and_reports_invalid_ones(
    spark, odd_dir, tmp_path, monkeypatch
):
    weights = np.random.default_rng(0).integers(-9, 9, (3 * 206 * 206, 4))
    valid_model = make_onnx_matmul_model(weights[:, :1])
    # The last three models are intentionally invalid: empty, truncated and wrong weight shape.
    serialized_models = {
        "starch": valid_model,
        "petal": make_onnx_matmul_model(weights[:, 1:]),
        "stray": valid_model,
    }
    serialized_models |= {
        "empty": b"",
        "cut": valid_model[:999],
        "small": make_onnx_matmul_model(weights[:75]),
    }
    models_df = local_frame(spark, serialized_models.items(), SCHEMAS["onnx_models"])
    lines_df = Inputs(spark, odd_dir).table("vcf_lines")
    dictionary = TraitDictionary(
        {"petal": ["a", "b", "c"]},
        {"starch": (10.0, 12.0), "cut": (0, 1), "d1": (0, 1)},
    )
    predictions_df = prediction.predict_with_onnx(
        spark, lines_df, models_df, dictionary, out_dir=str(tmp_path)
    )

    expected = Counter()
    for sample in run_sql(genotypes_sql.VCF_GENOTYPE_MATRIX, odd_dir).to_pylist():
        outputs = build_reference_tensor(sample["codes"]).ravel() @ weights
        key = (sample["file_id"], sample["sample_ord"])
        expected.update(
            [
                (*key, None, outputs[0] * 2 + 10),
                (*key, "abc"[outputs[1:].argmax()], None),
            ]
        )
    assert (
        collect_row_counts(
            predictions_df, "file_id", "sample_ord", "level_name", "amount"
        )
        == expected
    )
    rejected_rows = spark.read.parquet(
        f"{tmp_path}/predict/predict1/refused_traits"
    ).collect()
    expected_reasons = {
        "stray": "unknown_trait",
        "d1": "no_model",
        **dict.fromkeys(("empty", "cut", "small"), "not_runnable"),
    }
    assert {
        row.trait: row.reason.partition(":")[0] for row in rejected_rows
    } == expected_reasons
    wide_df = spark.read.csv(
        f"{tmp_path}/predict/predict1/result.csv", header=True, multiLine=True
    )
    assert (
        wide_df.columns[3:] == ["petal", "starch"]
        and 2 * wide_df.count() == expected.total()
    )

    monkeypatch.setattr("seedcast.models.base.MAX_MODEL_BYTES", 4 * len(valid_model))
    with pytest.raises(LimitError, match="together"):
        load_onnx_models(spark, models_df)


def test_network_scoring_uses_bounded_memory(monkeypatch):
    monkeypatch.setattr("seedcast.models.network.WINDOW_BYTES", 1 << 20)
    rng, side = np.random.default_rng(0), 32
    layers = [
        Layer("conv", rng.normal(size=16 * in_channels * 9), np.zeros(16), 3, 1, 1)
        for in_channels in (3, *[16] * 8)
    ]
    network = Network(
        [*layers, Layer("linear", rng.normal(size=16 * side * side), np.zeros(1))], side
    )
    tracemalloc.start()
    outputs = network.outputs(rng.integers(0, 3, (64, side * side)))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert outputs.shape == (64, 1) and peak_bytes < 8 << 20
