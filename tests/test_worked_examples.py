"""Tests for metrics, tie-breaking, charts and marker scans against hand-computed expected values."""

import math

import pytest
from odd_tables import timestamp_for_day, header, variant, write_tables
from pytest import approx
from support import collect_row_counts

from seedcast.plans import datasets, evaluation, logs


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory):
    # Rows are (batch, true label, logits). Predictions are 0 (a tie), 1, 1 and 2; class 2 is never a true label.
    petal_rows = [
        (0, 0, [0, 0, 0]),
        (0, 0, [0, 1000, 0]),
        (1, 1, [0, 1000, 0]),
        (2, 1, [0, 0, 1000]),
    ]
    starch_rows = [(0, 0, [0.5]), (0, 1, [1]), (1, 2, [4]), (1, None, [1])]
    outputs = [
        (1, "petal", 1, batch, slot, "a", *row, timestamp_for_day(0))
        for slot, (batch, *row) in enumerate(petal_rows)
    ]
    outputs += [
        (1, "starch", 1, batch, slot, "a", *row, timestamp_for_day(0))
        for slot, (batch, *row) in enumerate(starch_rows)
    ]
    outputs += [(1, "petal", 1, 2, 9, "a", 7, [0, 0, 0], timestamp_for_day(0))]

    scores = [-0.25, 0.5, 0.25, 0.5]
    history = [
        (1, "starch", epoch, 1, 1, 1, score, *[None] * 4, timestamp_for_day(0))
        for epoch, score in enumerate(scores, 1)
    ]
    history += [
        (
            1,
            "petal",
            epoch,
            1,
            1,
            None,
            None,
            *[max(score, 0)] * 4,
            timestamp_for_day(0),
        )
        for epoch, score in enumerate(scores, 1)
    ]

    log_bodies = {
        (1, "2000_out.txt"): [
            "epoch of starch | a:1.0,b:0.5,r:0.1",
            "epoch of starch | a:0.75,b:0.5,r:nan",
        ],
        (1, "5000_out.txt"): ["epoch of starch | a:1.0,b:0.5,r:0.7"],
        (2, "renamed.txt"): ["epoch of starch | a:1,b:1,r:1"],
        (3, "2000_out.txt"): [],
    }
    log_rows = [
        (
            experiment_id,
            "quantitative_trait",
            file_name,
            line_no,
            line,
            timestamp_for_day(0),
        )
        for (experiment_id, file_name), body in log_bodies.items()
        for line_no, line in enumerate(["starting"] * 16 + body + ["done"] * 2)
    ]

    vcf_lines = [
        header(*"abcd"),
        variant("c", 1, "1/1", "1/1", "0/0", "0/0"),
        variant("c", 2, "1/1", "0/1", "1/1", "0/1"),
    ]
    observations = zip("abcd", (1.0, 2.0, 3.0, 4.0), "xxyy")
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        model_traits=[
            ("petal", ["x", "y", "z"], None, None),
            ("starch", None, 0.0, 1.0),
        ],
        trait_roles=[("petal", "p"), ("starch", "n")],
        test_outputs=outputs,
        epoch_history=history,
        log_lines=log_rows,
        vcf_lines=[
            (1, line_no, line, timestamp_for_day(0))
            for line_no, line in enumerate(vcf_lines)
        ],
        marker_panel=[("c_1", 0, "A", "G"), ("c_2", 1, "A", "G")],
        phenotypes=[
            (
                record_id,
                acid,
                amount,
                *[None] * 5,
                level,
                *[None] * 5,
                timestamp_for_day(0),
            )
            for record_id, (acid, amount, level) in enumerate(observations)
        ],
    )


def test_regression_metrics(spark, worked_dir):
    row = evaluation.epoch_regression_metrics(spark, worked_dir).first()
    # Prediction errors are 0.5 and 0 in the first batch, and 2 in the second.
    assert (row.row_loss, row.batch_loss) == approx((1.625 / 3, (0.0625 + 1.5) / 2))
    assert (row.row_mse, row.batch_mse, row.r) == approx(
        (4.25 / 3, (0.125 + 4) / 2, 3.5 / math.sqrt(2 * 43 / 6))
    )


def test_cross_entropy_stays_finite_for_large_logits(spark, worked_dir):
    row = evaluation.epoch_cross_entropy(spark, worked_dir).first()
    assert (row.row_loss, row.batch_loss) == approx(
        ((math.log(3) + 2000) / 4, (math.log(3) / 2 + 1500) / 3)
    )


def test_macro_metrics_include_predicted_class_absent_from_labels(spark, worked_dir):
    row = evaluation.epoch_macro_metrics(spark, worked_dir).first()
    assert (row.acc, row.recall, row.prec, row.f1_score) == approx(
        (1 / 2, 1 / 3, 1 / 2, 7 / 18)
    )


def test_prefix_metrics_average_cumulative_scores_across_batches(spark, worked_dir):
    row = evaluation.epoch_prefix_metrics(spark, worked_dir).first()
    assert (row.acc, row.recall) == approx(
        ((1 / 2 + 2 / 3 + 1 / 2) / 3, (1 / 4 + 3 / 4 + 1 / 3) / 3)
    )
    assert (row.prec, row.f1_score) == approx(
        ((1 / 2 + 3 / 4 + 1 / 2) / 3, (1 / 3 + 2 / 3 + 7 / 18) / 3)
    )


def test_evaluation_writes_curves_and_quarantine_per_trait_role(
    spark, worked_dir, tmp_path
):
    def read_distinct_values(run, table_name, column):
        return {
            row[column]
            for row in spark.read.parquet(
                f"{tmp_path}/evaluate/evaluate{run}/{table_name}"
            ).collect()
        }

    evaluation.evaluate_quantity_runs(spark, worked_dir, str(tmp_path))
    record = evaluation.evaluate_quality_runs(spark, worked_dir, str(tmp_path)).first()
    assert record.confusion == [1, 1, 0, 0, 1, 1, 0, 0, 0]
    assert [read_distinct_values(run, "quarantine", "reason") for run in (1, 2)] == [
        {"bad_truth"},
        {"unknown_level"},
    ]
    assert read_distinct_values(1, "curves", "series") == {"test_loss", "mse", "r"}
    assert read_distinct_values(2, "curves", "series") == {
        "test_loss",
        "acc",
        "recall",
        "prec",
        "f1_score",
    }


def test_ties_resolve_to_latest_epoch_only_for_regression_checkpoints(
    spark, worked_dir
):
    flags_df = evaluation.checkpoint_flags(spark, worked_dir)
    expected_checkpoints = {
        ("starch", 2, False),
        ("starch", 4, True),
        ("petal", 2, True),
    }
    assert (
        set(collect_row_counts(flags_df.filter("saved"), "trait", "epoch", "kept"))
        == expected_checkpoints
    )
    assert collect_row_counts(
        evaluation.best_epoch_report(spark, worked_dir), "best_epoch"
    ) == {(2,): 2}


def test_axis_ticks(spark, worked_dir):
    single_log_ticks = (
        logs.log_axis_ticks(spark, worked_dir)
        .filter("file_name = '2000_out.txt'")
        .orderBy("tick_no")
        .collect()
    )
    assert [row.tick for row in single_log_ticks] == [0.4, 0.53, 0.67, 0.8, 0.93, 1.07]
    comparison_ticks = (
        logs.log_compare_ticks(spark, worked_dir).orderBy("tick_no").collect()
    )
    assert [(row.metric, row.tick) for row in comparison_ticks] == [
        ("r", tick) for tick in (0.1, 0.2, 0.3, 0.4, 0.5, 0.6)
    ]
    assert comparison_ticks[0].axis_top == approx(0.84)


def test_renamed_empty_and_unparseable_logs_are_reported(spark, worked_dir, tmp_path):
    logs.log_quantity_compare(spark, worked_dir, str(tmp_path))
    mismatch_rows = (
        spark.read.parquet(f"{tmp_path}/compare/compare1/uneven")
        .orderBy("experiment_id")
        .collect()
    )
    assert [
        (row.experiment_id, row.trait, row.n_epochs, row.problem)
        for row in mismatch_rows
    ] == [
        (1, "starch", [2, 1, 0, 0], "missing_size"),
        (2, None, [0, 0, 0, 0], "missing_size"),
        (3, None, [0, 0, 0, 0], "missing_size"),
    ]
    logs.log_quantity_report(spark, worked_dir, str(tmp_path))
    assert collect_row_counts(
        spark.read.parquet(f"{tmp_path}/curves/curves1/unreadable"), "line_no"
    ) == {(17,): 1}


def test_marker_scans(spark, worked_dir):
    quantitative_rows = (
        datasets.marker_scan_quantity(spark, worked_dir, percent=100)
        .orderBy("marker_rank")
        .collect()
    )
    assert [(row.snp_id, row.r, row.slope) for row in quantitative_rows] == [
        ("c_1", approx(2 / math.sqrt(5)), approx(1)),
        ("c_2", approx(1 / math.sqrt(5)), approx(1)),
    ]
    categorical_rows = (
        datasets.marker_scan_quality(spark, worked_dir, percent=100)
        .orderBy("marker_rank")
        .collect()
    )
    assert [(row.snp_id, row.chi_square) for row in categorical_rows] == [
        ("c_1", approx(4)),
        ("c_2", approx(0)),
    ]
