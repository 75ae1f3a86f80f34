import math

import numpy as np
import pandas as pd
import pytest
from support import (
    assert_same_rows,
    build_reference_tensor,
    collect_row_counts,
    run_sql,
)

from seedcast.errors import InputError
from seedcast.operators.datasets import draw_nested_samples, split_rows
from seedcast.plans import datasets
from seedcast.plans.datasets_sql import DATASET_ROWS


def make_stratified_records(spark, *sizes, partitions=4):
    stratum_expr = " + ".join(f"int(id >= {end})" for end in np.cumsum(sizes))
    return spark.range(0, sum(sizes), 1, partitions).selectExpr(
        "'t' AS trait", "id AS record_id", f"{stratum_expr} AS stratum"
    )


@pytest.mark.parametrize("folder", ["odd_dir", "medium_dir"])
@pytest.mark.parametrize(
    ("job", "role", "kind"),
    [
        (datasets.dataset_build_quantity, "n", "DOUBLE"),
        (datasets.dataset_build_quality, "p", "INT"),
    ],
)
def test_dataset_build_matches_sql(spark, request, tmp_path, folder, job, role, kind):
    data_dir = request.getfixturevalue(folder)
    actual = job(spark, data_dir, str(tmp_path)).toArrow()
    expected = run_sql(
        f"SELECT * REPLACE (label::{kind} AS label) FROM ({DATASET_ROWS}) WHERE trait_role = '{role}'",
        data_dir,
    )
    assert_same_rows(
        actual.drop_columns("split"), expected.drop_columns(["trait_role", "codes"])
    )
    for _, stratum in actual.to_pandas().groupby(
        ["trait", "label"] if role == "p" else ["trait"]
    ):
        assert (stratum.split == "train").sum() == stratum.n_train.iloc[0]

    stored_df = datasets.read_dataset(
        spark,
        f"{tmp_path}/dataset/dataset1",
        "starch" if role == "n" else "petal",
        "test",
        30,
    )
    codes_by_acid = dict(
        zip(expected["acid"].to_pylist(), expected["codes"].to_pylist())
    )
    row = stored_df.first()
    np.testing.assert_array_equal(
        row.tensor, build_reference_tensor(codes_by_acid[row.acid], 30).ravel()
    )


def test_dataset_reports_and_strict_mode(spark, odd_dir, tmp_path):
    datasets.dataset_build_quality(spark, odd_dir, str(tmp_path))
    rare_levels_df, unmatched_df = (
        spark.read.parquet(f"{tmp_path}/dataset/dataset1/{name}")
        for name in ("rare_levels", "without_genotype")
    )
    assert collect_row_counts(rare_levels_df, "trait") == {("petal",): 1}
    assert {(None,), ("A1",), (" a1",), ("lonely",)} <= set(
        collect_row_counts(unmatched_df, "acid")
    )
    with pytest.raises(InputError, match="no genotype"):
        datasets.dataset_build_quality(spark, odd_dir, strict=True)


@pytest.mark.parametrize(
    ("sizes", "places"),
    [((5, 5), (4, 3)), ((2, 3, 6), (1, 2, 4)), ((90,), (62,)), ((1,), (0,))],
)
def test_stratified_split_uses_largest_remainder_allocation(spark, sizes, places):
    train_counts = collect_row_counts(
        split_rows(make_stratified_records(spark, *sizes)).where("split = 'train'"),
        "stratum",
    )
    assert tuple(train_counts[(stratum,)] for stratum in range(len(sizes))) == places


def test_split_depends_on_seed_not_partitioning(spark):
    def get_train_ids(seed, partitions):
        split_df = split_rows(
            make_stratified_records(spark, 4000, partitions=partitions), seed=seed
        )
        return {row.record_id for row in split_df.where("split = 'train'").collect()}

    seed1_ids = get_train_ids(1, 1)
    seed2_ids = get_train_ids(2, 1)
    assert seed1_ids == get_train_ids(1, 7)
    assert len(seed1_ids & seed2_ids) / len(seed1_ids) == pytest.approx(0.7, abs=0.03)
    assert np.mean(list(seed1_ids)) == pytest.approx(2000, abs=50)


def test_smaller_training_samples_are_subsets_of_larger_ones(spark):
    samples_pdf = (
        draw_nested_samples(
            split_rows(make_stratified_records(spark, 60, 40)), [10, 30, 500]
        )
        .toArrow()
        .to_pandas()
    )
    ids = samples_pdf.groupby(["split", "train_size"]).record_id.agg(set)
    assert [len(train_ids) for train_ids in ids["train"]] == [10, 30, 70]
    assert ids["train", 10] < ids["train", 30] < ids["train", 500]
    assert ids["test", 10] == ids["test", 500]


def test_scaling_ignores_test_rows(spark, odd_dir):
    for _, rows in (
        datasets.trait_scaling_train_only(spark, odd_dir)
        .toArrow()
        .to_pandas()
        .groupby("trait")
    ):
        train_values = rows.amount[rows.split == "train"]
        assert len(train_values) == math.floor(0.7 * len(rows))
        np.testing.assert_array_equal(
            rows[["train_min", "train_max"]],
            [[train_values.min(), train_values.max()]] * len(rows),
        )
        np.testing.assert_allclose(
            rows.label,
            (rows.amount - train_values.min())
            / (train_values.max() - train_values.min() or np.nan),
        )


def test_batches_are_full_and_reshuffled_each_epoch(spark, medium_dir):
    batches = datasets.epoch_batches(spark, medium_dir).toArrow().to_pandas()
    assert len(batches) == 5 * len(run_sql(DATASET_ROWS, medium_dir))
    assert batches.groupby(["trait", "record_id"]).split.nunique().eq(1).all()
    assert (
        batches.groupby(["trait", "epoch"])
        .n_rows.transform("size")
        .equals(batches.n_rows)
    )
    batches["position"] = batches.batch_no * 20 + batches.slot
    for _, rows in batches.groupby(["trait", "split", "epoch"]):
        assert sorted(rows.position) == list(range(len(rows)))
    starch_train = batches.query("trait == 'starch' and split == 'train'")
    positions_by_epoch = pd.pivot(
        starch_train, index="record_id", columns="epoch", values="position"
    ).reset_index()
    assert np.abs(positions_by_epoch.corr() - np.eye(6)).max(axis=None) < 0.15
