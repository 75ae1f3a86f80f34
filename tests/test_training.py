import math
import shutil
import tracemalloc
from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest
from odd_tables import timestamp_for_day, header, variant, write_tables
from support import code_matrix, run_sql
from seedcast.models.network import chunked_matmul
from seedcast.plans.datasets_sql import DATASET_ROWS

SMALL_MODEL_CONFIG = """
model:
  CNN_Block.1: (3, 4, 3, 1, 2, 0)
  ReLU_.1: ()
  Rediual_Block.1: (4, 3, 2, 0, 1, 0)
  Linear_.1: (48, 6, 0)
  Linear_.2: (6, num_classes, 0)
"""


def read_dataset_rows(data_dir, roles):
    dataset_pdf = run_sql(DATASET_ROWS, data_dir).to_pandas()
    return dataset_pdf[dataset_pdf.trait_role.isin(list(roles))]


def join_genotype_codes(result_df, data_dir, roles):
    """Join genotype codes onto `result_df`, asserting that it covers exactly the dataset rows for `roles`."""
    dataset_pdf = read_dataset_rows(data_dir, roles)[
        ["trait", "trait_role", "record_id", "codes"]
    ]
    joined_pdf = (
        result_df.toArrow()
        .to_pandas()
        .merge(dataset_pdf, on=["trait", "record_id"], how="outer", indicator=True)
    )
    assert (joined_pdf._merge == "both").all()
    return joined_pdf


def score_model_and_best_marker(predictions_pdf):
    """Return test-set Pearson r or accuracy for the model and for the marker that best fits the training set."""
    train_pdf = predictions_pdf[predictions_pdf.split == "train"]
    test_pdf = predictions_pdf[predictions_pdf.split == "test"]
    train_codes = code_matrix(train_pdf.codes)
    test_codes = code_matrix(test_pdf.codes)
    if predictions_pdf.trait_role.iloc[0] == "n":
        centred_codes = train_codes - train_codes.mean(axis=0)
        marker_scores = (
            train_pdf.label.to_numpy()
            @ centred_codes
            / (np.linalg.norm(centred_codes, axis=0) + 1e-12)
        )
        best_marker = np.abs(marker_scores).argmax()
        return (
            test_pdf.predicted.corr(test_pdf.label),
            np.sign(marker_scores[best_marker])
            * np.corrcoef(test_codes[:, best_marker], test_pdf.label)[0, 1],
        )
    one_hot_labels = np.eye(int(predictions_pdf.label.max()) + 1)[
        train_pdf.label.astype(int)
    ]
    counts = np.stack(
        [(train_codes == code).T @ one_hot_labels for code in (1, 2, 3)], axis=1
    )
    best_marker = counts.max(axis=2).sum(axis=1).argmax()
    return (test_pdf.predicted == test_pdf.label).mean(), (
        counts[best_marker].argmax(axis=1)[test_codes[:, best_marker] - 1]
        == test_pdf.label
    ).mean()


def solve_ridge_regression(codes, labels, l2_penalty):
    centred_codes = codes - codes.mean(axis=0)
    centred_labels = labels - labels.mean()
    weights = np.linalg.solve(
        centred_codes.T @ centred_codes / len(labels)
        + l2_penalty * np.eye(codes.shape[1]),
        centred_labels @ centred_codes / len(labels),
    )
    return (
        centred_codes @ weights + labels.mean(),
        (
            np.mean((centred_codes @ weights - centred_labels) ** 2)
            + l2_penalty * weights @ weights
        )
        / 2,
    )


@pytest.fixture(scope="module")
def one_gene_dir(tmp_path_factory):
    """Write a synthetic dataset whose traits are determined by one of 64 markers."""
    rng, n_samples = np.random.default_rng(3), 2000
    codes = rng.choice(3, (64, n_samples), p=[0.4, 0.2, 0.4])
    lines = [header(*(f"a{sample_idx}" for sample_idx in range(n_samples)))]
    lines += [
        variant("c", pos, *np.array(["1/1", "0/1", "0/0"])[marker_codes])
        for pos, marker_codes in enumerate(codes)
    ]
    phenotype_rows = [
        (
            sample_idx,
            f"a{sample_idx}",
            genotype + rng.normal(0, 0.3),
            *[None] * 5,
            "ab"[int(genotype == 1)],
            *[None] * 5,
            timestamp_for_day(0),
        )
        for sample_idx, genotype in enumerate(codes[17])
    ]
    return write_tables(
        tmp_path_factory.mktemp("one_gene"),
        vcf_lines=[
            (1, line_no, line, timestamp_for_day(0))
            for line_no, line in enumerate(lines)
        ],
        marker_panel=[(f"c_{pos}", pos, "A", "G") for pos in range(64)],
        phenotypes=phenotype_rows,
        trait_roles=[("starch", "n"), ("petal", "p")],
    )


@pytest.mark.parametrize("n_columns", [1, 434, 435, 864, 1240])
def test_chunked_matmul_matches_numpy(n_columns):
    rng = np.random.default_rng(5)
    left, right = (
        np.float32(rng.integers(-9, 9, shape))
        for shape in ((16, 144), (144, n_columns))
    )
    np.testing.assert_array_equal(
        chunked_matmul(left, right), left @ right, strict=True
    )
