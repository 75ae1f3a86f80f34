"""Rank markers by trait association or model feature importance."""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seedcast.functions.arrow import strings_to_matrix
from seedcast.functions.tensors import CHANNELS, code_indexes
from seedcast.models.linear import LinearModel
from seedcast.models.network import Network, input_units
from seedcast.operators.bounded import collect_bounded, local_frame
from seedcast.operators.joins import Lookup
from seedcast.operators.metrics import SCORE_DECIMALS
from seedcast.operators.panel import Panel
from seedcast.operators.scoring import SCORING_BATCH
from seedcast.operators.tallies import CODE_DIGITS, count_codes_by_marker
from seedcast.storage.workspace import stage

TOP_PERCENT = 5


def top_markers(
    markers: DataFrame, panel: Panel, score_expr: str, percent: int = TOP_PERCENT
) -> DataFrame:
    """Return each trait's top `percent` of markers (rounded up) by `score_expr`, with `snp_id` and `marker_rank`.

    Ties are broken by panel order. Each trait's window partition is bounded by the panel size.
    """
    window_spec = f"PARTITION BY trait ORDER BY round({score_expr}, {SCORE_DECIMALS}) DESC, position"
    ranked = markers.selectExpr(
        "*",
        f"row_number() OVER ({window_spec}) AS marker_rank",
        "count(*) OVER (PARTITION BY trait) AS n_markers",
    )
    top_ranked = ranked.filter(f"(marker_rank - 1) * 100 < n_markers * {percent}").join(
        panel.markers, "position"
    )
    return top_ranked.select(
        "trait", "snp_id", "marker_rank", *markers.drop("trait", "position").columns
    )


def marker_correlations(observations: DataFrame, cohort: Lookup) -> DataFrame:
    """Compute the correlation and slope of `amount` on code per quantitative trait and marker, where both vary."""
    genotyped = cohort.select("sample_id AS acid").join_to(
        observations, ["acid"], "left_semi"
    )
    trait_stats = genotyped.groupBy("trait").agg(
        F.expr("avg(amount) AS mean"),
        F.expr("stddev_pop(amount) AS spread"),
        F.expr("min(amount) < max(amount) AS varies"),
    )
    trait_stats = F.broadcast(trait_stats.filter("varies"))
    # Mean-center the amounts to avoid catastrophic cancellation in the sums below.
    centered = observations.join(trait_stats, "trait").withColumn(
        "offset", F.expr("amount - mean")
    )
    pairs = cohort.select("sample_id AS acid", "codes").join_to(centered, ["acid"])
    moments = count_codes_by_marker(pairs, ["trait", "spread"], "offset").selectExpr(
        "*",
        "n_1 + n_2 + n_3 AS n_rows",
        "(n_3 - n_1) / n_rows AS shift",
        "(n_1 * pow(1 + shift, 2) + n_2 * pow(shift, 2) + n_3 * pow(1 - shift, 2)) / n_rows AS variance",
        "(sum_3 - sum_1 - shift * (sum_1 + sum_2 + sum_3)) / n_rows AS covariance",
    )
    return moments.filter("greatest(n_1, n_2, n_3) < n_rows").selectExpr(
        "trait",
        "position",
        "n_rows",
        "try_divide(covariance, sqrt(variance) * spread) AS r",
        "try_divide(covariance, variance) AS slope",
    )


def marker_chi_squares(observations: DataFrame, cohort: Lookup) -> DataFrame:
    """Compute Pearson's chi-square for codes against levels per qualitative trait and marker, where both vary.

    The statistic is n * (sum of count^2 / (row total * column total) - 1), so zero-count cells can be omitted.
    """
    pairs = cohort.select("sample_id AS acid", "codes").join_to(observations, ["acid"])
    cell_counts = count_codes_by_marker(pairs, ["trait", "level_name"])
    agg_exprs = [f"sum(n_{code}) AS n_{code}" for code in CODE_DIGITS]
    agg_exprs += [
        f"sum(pow(n_{code}, 2) / (n_1 + n_2 + n_3)) AS squares_{code}"
        for code in CODE_DIGITS
    ]
    totals = cell_counts.groupBy("trait", "position").agg(
        F.expr("count(*) AS n_levels"), *map(F.expr, agg_exprs)
    )
    terms = " + ".join(
        f"coalesce(try_divide(squares_{code}, n_{code}), 0)" for code in CODE_DIGITS
    )
    return (
        totals.selectExpr("*", "n_1 + n_2 + n_3 AS n_rows")
        .filter("n_levels > 1 AND greatest(n_1, n_2, n_3) < n_rows")
        .selectExpr(
            "trait",
            "position",
            "n_rows",
            f"n_rows * greatest({terms} - 1, 0) AS chi_square",
        )
    )


def code_frequencies(cohort: DataFrame) -> DataFrame:
    """Return the relative frequency of each code in the cohort, as `shares`, per marker `position`."""
    counts = count_codes_by_marker(
        cohort.withColumn("everyone", F.lit(0)), ["everyone"]
    )
    return counts.selectExpr(
        "position",
        "transform(array(n_1, n_2, n_3), n -> n / (n_1 + n_2 + n_3)) AS shares",
    )


def linear_importance(
    cohort: DataFrame, panel: Panel, models: Mapping[str, LinearModel]
) -> DataFrame:
    """Compute the variance of each marker's contribution across the cohort, summed over a trait's model outputs.

    A marker contributes one of three values, so the variance follows from the code frequencies and the squared
    distances between those values. Models with non-finite weights are skipped.
    """
    distances = []
    for trait, model in models.items():
        if len(panel) and np.isfinite(model.weights).all():
            positions, weights = model.fold(len(panel))
            effects = np.zeros((len(CHANNELS), len(panel), len(model.bias)))
            effects[:, positions] = np.tensordot(CHANNELS, weights, 1)
            distances.append(
                (trait, *np.square(effects - np.roll(effects, -1, axis=0)).sum(axis=2))
            )
    schema = "trait string, d12 array<double>, d23 array<double>, d31 array<double>"
    markers = local_frame(cohort.sparkSession, distances, schema).selectExpr(
        "trait", "posexplode(arrays_zip(d12, d23, d31)) AS (position, apart)"
    )
    variance = "shares[0] * (shares[1] * apart.d12 + shares[2] * apart.d31) + shares[1] * shares[2] * apart.d23"
    return markers.join(code_frequencies(cohort), "position").selectExpr(
        "trait", "position", f"{variance} AS importance"
    )


def network_importance(
    cohort: DataFrame,
    panel: Panel,
    networks: Mapping[str, Network],
    batch_size: int = SCORING_BATCH,
) -> DataFrame:
    """Compute each marker's mean squared attribution across the cohort, summed over a trait's model outputs.

    The attribution is the output's gradient with respect to the marker's channels, times their deviation from the
    cohort mean. For a network without ReLU this equals `linear_importance`.
    """
    cohort = stage(cohort.select("codes"))
    frequencies = np.zeros((len(panel), len(CHANNELS)))
    for row in collect_bounded(code_frequencies(cohort), len(panel), "markers"):
        frequencies[row.position] = row.shares
    mean_inputs = (frequencies @ CHANNELS).T[:, :, None]

    def sum_squared_attributions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        n_samples = 0
        totals = np.zeros((len(networks), mean_inputs.shape[1]))
        for batch in batches:
            matrix = code_indexes(strings_to_matrix(batch["codes"]))
            n_samples += len(matrix)
            for codes in (
                np.split(matrix, range(batch_size, len(matrix), batch_size))
                if matrix.size
                else ()
            ):
                deviations = input_units(codes) - mean_inputs
                for total, network in zip(totals, networks.values()):
                    total += np.square(
                        (network.input_gradients(codes) * deviations).sum(axis=1)
                    ).sum(axis=(0, 2))
        if n_samples and networks:
            yield pa.record_batch(
                {
                    "trait": list(networks),
                    "n": [n_samples] * len(networks),
                    "squares": list(totals),
                }
            )

    partial_sums = cohort.mapInArrow(
        sum_squared_attributions, "trait string, n bigint, squares array<double>"
    )
    markers = partial_sums.selectExpr(
        "trait", "n", "posexplode(squares) AS (position, square)"
    )
    return markers.groupBy("trait", "position").agg(
        F.expr("sum(square) / sum(n) AS importance")
    )
