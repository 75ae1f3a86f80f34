"""Model losses and evaluation metrics, computed from raw outputs on held-out samples."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seedcast.functions.losses import argmax, cross_entropy, smooth_l1
from seedcast.functions.numbers import pearson, unscale
from seedcast.operators.dictionary import TraitDictionary
from seedcast.operators.ordering import with_running_aggregates

RUN_KEYS = ("run_id", "trait")
EPOCH_KEYS = (*RUN_KEYS, "epoch")
BATCH_KEYS = (*EPOCH_KEYS, "batch_no")
ROW_KEYS = (*BATCH_KEYS, "slot")

# Per-label scores computed from the label counts. Division by zero returns 0.
LABEL_SCORE_EXPRS = {
    "recall": "coalesce(try_divide(n_hits, n_true), 0)",
    "prec": "coalesce(try_divide(n_hits, n_predicted), 0)",
    "f1_score": "coalesce(try_divide(2 * n_hits, n_true + n_predicted), 0)",
}
LABEL_COUNT_COLUMNS = ("n_true", "n_predicted", "n_hits")
CLASSIFIER_SCORE_COLUMNS = ("acc", *LABEL_SCORE_EXPRS)

# Compare scores at this many decimal places so that floating-point summation order cannot break a tie.
SCORE_DECIMALS = 9


def validate_outputs(outputs_df: DataFrame, dictionary: TraitDictionary) -> DataFrame:
    """Join the trait dictionary and add a rejection `reason`, null for valid rows. Supports streaming DataFrames."""
    reason_expr = """CASE WHEN known IS NULL THEN 'unknown_trait'
                     WHEN (abs(truth) < double('inf')) IS NOT TRUE THEN 'bad_truth'
                     WHEN forall(outputs, output -> abs(output) < double('inf')) IS NOT TRUE THEN 'bad_output'
                     WHEN size(outputs) != coalesce(array_size(level_names), 1) THEN 'wrong_output_count'
                     WHEN level_names IS NOT NULL AND (truth != rint(truth) OR truth < 0 OR truth >= size(outputs))
                     THEN 'unknown_level' END AS reason"""
    dictionary_df = dictionary.to_frame(outputs_df.sparkSession).withColumn(
        "known", F.lit(True)
    )
    cast_df = outputs_df.withColumn("outputs", F.expr("CAST(outputs AS array<double>)"))
    return cast_df.join(dictionary_df, "trait", "left").selectExpr(
        "* EXCEPT (known)", reason_expr
    )


def get_invalid_rows(validated_df: DataFrame) -> DataFrame:
    return (
        validated_df.filter("reason IS NOT NULL")
        .select(*ROW_KEYS, "acid", "truth", "outputs", "reason")
        .distinct()
    )


def decode_valid_rows(validated_df: DataFrame) -> DataFrame:
    """Decode each valid row's ground truth and prediction to level names or the trait's original units."""
    min_value = F.col("min_value")
    max_value = F.col("max_value")
    decoded_df = validated_df.filter("reason IS NULL").select(
        *ROW_KEYS,
        "acid",
        F.expr("get(level_names, try_cast(truth AS int)) AS true_level"),
        F.get("level_names", argmax(F.col("outputs"))).alias("predicted_level"),
        unscale(F.col("truth"), min_value, max_value).alias("true_amount"),
        unscale(F.get("outputs", 0), min_value, max_value).alias("predicted_amount"),
    )
    return decoded_df.distinct()


def regression_rows(validated_df: DataFrame) -> DataFrame:
    """Return deduplicated valid rows for range traits, with `truth` and `predicted` columns."""
    valid_df = validated_df.filter("reason IS NULL AND level_names IS NULL")
    return valid_df.selectExpr(
        *ROW_KEYS, "truth", "get(outputs, 0) AS predicted"
    ).distinct()


def classification_rows(validated_df: DataFrame, with_loss: bool = False) -> DataFrame:
    """Return deduplicated valid rows for level traits, reducing logits to `predicted` and `loss` before the shuffle."""
    logits = F.col("outputs")
    truth = F.expr("try_cast(truth AS int)")
    columns = [
        truth.alias("truth"),
        argmax(logits).alias("predicted"),
        F.size(logits).alias("n_levels"),
    ]
    if with_loss:
        columns.append(cross_entropy(logits, truth, F.col("top")).alias("loss"))
    valid_df = validated_df.filter("reason IS NULL AND level_names IS NOT NULL")
    return (
        valid_df.withColumn("top", F.array_max(logits))
        .select(*ROW_KEYS, *columns)
        .distinct()
    )


def mean_losses(df: DataFrame, *loss_cols: str) -> DataFrame:
    """Average each loss per epoch, both over rows (`row_*`) and as an unweighted mean of batch means (`batch_*`)."""
    batches_df = df.groupBy(*BATCH_KEYS).agg(
        F.expr("count(*) AS n"),
        *[F.expr(f"sum({loss}) AS {loss}") for loss in loss_cols],
    )
    agg_exprs = ["sum(n) AS n_rows", "count(*) AS n_batches"]
    for loss in loss_cols:
        agg_exprs += [
            f"sum({loss}) / sum(n) AS row_{loss}",
            f"avg({loss} / n) AS batch_{loss}",
        ]
    return batches_df.groupBy(*EPOCH_KEYS).agg(*map(F.expr, agg_exprs))


def _with_errors(df: DataFrame) -> DataFrame:
    error = F.col("predicted") - F.col("truth")
    return df.withColumns(
        {"error": error, "loss": smooth_l1(error), "mse": error * error}
    )


def regression_scores(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the mean error, Smooth-L1 loss, MSE and correlation of `predicted` against `truth` per group."""
    agg_exprs = [
        "count(*) AS n_rows",
        "avg(error) AS mean_error",
        "avg(loss) AS loss",
        "avg(mse) AS mse",
    ]
    return (
        _with_errors(df)
        .groupBy(*keys)
        .agg(*map(F.expr, agg_exprs), pearson("predicted", "truth").alias("r"))
    )


def regression_epochs(df: DataFrame) -> DataFrame:
    """Compute the Smooth-L1 loss, MSE and correlation per epoch from the output of `regression_rows`."""
    correlations_df = regression_scores(df, EPOCH_KEYS).select(*EPOCH_KEYS, "r")
    return mean_losses(_with_errors(df), "loss", "mse").join(
        correlations_df, list(EPOCH_KEYS)
    )


def label_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count actual, predicted and true-positive rows per group for each `label` seen in `truth` or `predicted`."""
    stack_expr = "stack(2, truth, 1, 0, int(truth = predicted), predicted, 0, 1, 0) AS (label, n_true, n_predicted, n_hits)"
    agg_exprs = [F.expr(f"sum({name}) AS {name}") for name in LABEL_COUNT_COLUMNS]
    return df.selectExpr(*keys, stack_expr).groupBy(*keys, "label").agg(*agg_exprs)


def macro_scores(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute accuracy and macro-averaged recall, precision and F1 from the output of `label_counts`."""
    agg_exprs = [
        "sum(n_true) AS n_rows",
        "int(count(*)) AS n_labels",
        "sum(n_hits) / sum(n_true) AS acc",
    ]
    agg_exprs += [f"avg({expr}) AS {name}" for name, expr in LABEL_SCORE_EXPRS.items()]
    return counts_df.groupBy(*keys).agg(*map(F.expr, agg_exprs))


def classification_scores(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return macro_scores(label_counts(df, keys), keys)


def per_level_scores(df: DataFrame, dictionary: TraitDictionary) -> DataFrame:
    """Compute counts and scores per epoch and observed level from the output of `classification_rows`."""
    counts_df = label_counts(df, EPOCH_KEYS).join(
        dictionary.to_frame(df.sparkSession), "trait"
    )
    score_exprs = [f"{expr} AS {name}" for name, expr in LABEL_SCORE_EXPRS.items()]
    return counts_df.selectExpr(
        *EPOCH_KEYS,
        "label AS level_idx",
        "level_names[label] AS level_name",
        *LABEL_COUNT_COLUMNS,
        *score_exprs,
    )


def prefix_scores(df: DataFrame) -> DataFrame:
    """Compute cumulative scores over all rows up to and including each batch, then average them per epoch.

    Every label gets a row in every batch so that its running counts have no gaps.
    """
    exploded_df = df.selectExpr("*", "explode(sequence(0, n_levels - 1)) AS label")
    counts_df = exploded_df.groupBy(*BATCH_KEYS, "label").agg(
        F.expr("count_if(truth = label) AS n_true"),
        F.expr("count_if(predicted = label) AS n_predicted"),
        F.expr("count_if(truth = label AND predicted = label) AS n_hits"),
    )
    running_df = with_running_aggregates(
        counts_df, [*EPOCH_KEYS, "label"], "batch_no", sums=LABEL_COUNT_COLUMNS
    )
    cumulative_df = running_df.selectExpr(
        *BATCH_KEYS,
        *[f"{name} + {name}_before AS {name}" for name in LABEL_COUNT_COLUMNS],
    )
    scores_df = macro_scores(
        cumulative_df.filter("n_true + n_predicted > 0"), BATCH_KEYS
    )
    mean_exprs = [F.expr(f"avg({name}) AS {name}") for name in CLASSIFIER_SCORE_COLUMNS]
    return scores_df.groupBy(*EPOCH_KEYS).agg(
        F.expr("count(*) AS n_batches"), *mean_exprs
    )


def confusion_counts(df: DataFrame) -> DataFrame:
    """Build a flat `confusion` matrix per epoch over all dictionary levels, indexed by truth * n_levels + predicted."""
    cells_df = df.groupBy(
        *EPOCH_KEYS, "n_levels", F.expr("truth * n_levels + predicted AS cell")
    ).count()
    cell_map_expr = F.expr(
        "map_from_entries(collect_list(struct(cell, count))) AS filled"
    )
    sparse_df = cells_df.groupBy(*EPOCH_KEYS, "n_levels").agg(cell_map_expr)
    dense_expr = "transform(sequence(0, n_levels * n_levels - 1), cell -> coalesce(try_element_at(filled, cell), 0L))"
    return sparse_df.selectExpr(*EPOCH_KEYS, "n_levels", f"{dense_expr} AS confusion")


def explode_confusion_matrix(confusion_df: DataFrame) -> DataFrame:
    """Explode the output of `confusion_counts` to one row per cell, with its row-normalized share and chart label."""
    matrix_rows_expr = "transform(sequence(0, n_levels - 1), truth -> slice(confusion, truth * n_levels + 1, n_levels))"
    return (
        confusion_df.selectExpr(
            *EPOCH_KEYS, f"posexplode({matrix_rows_expr}) AS (truth_idx, counts)"
        )
        .selectExpr("*", "aggregate(counts, 0L, (so_far, n) -> so_far + n) AS n_true")
        .selectExpr("*", "posexplode(counts) AS (pred_idx, n_rows)")
        .selectExpr(
            "*",
            "try_divide(n_rows, n_true) AS row_share",
            "floor(row_share * 100 + 0.5D) AS percent",
        )
        .selectExpr(
            *EPOCH_KEYS,
            "truth_idx",
            "pred_idx",
            "n_rows",
            "row_share",
            "IF(percent > 0, concat(percent, '%'), NULL) AS percent_text",
            "IF(percent > 0, row_share > 0.7D, NULL) AS dark",
        )
    )


def classification_epoch_metrics(df: DataFrame) -> DataFrame:
    """Compute cross-entropy, scores and confusion counts per epoch from the output of `classification_rows`."""
    losses_df = mean_losses(df, "loss").drop("n_rows")
    return (
        classification_scores(df, EPOCH_KEYS)
        .join(losses_df, list(EPOCH_KEYS))
        .join(confusion_counts(df), list(EPOCH_KEYS))
    )


def best_epochs(
    epochs_df: DataFrame, score: Column, metric_cols: Sequence[str]
) -> DataFrame:
    """Return `n_epochs` and the `metric_cols` of the earliest top-scoring epoch per run and trait. Nulls rank last."""
    best_expr = F.max(
        F.struct(
            score.alias("ranking"),
            F.expr("-bigint(epoch)"),
            F.expr("epoch AS best_epoch"),
            *metric_cols,
        )
    )
    runs_df = epochs_df.groupBy(*RUN_KEYS).agg(
        F.expr("int(count(*)) AS n_epochs"), best_expr.alias("best")
    )
    return runs_df.select(
        *RUN_KEYS,
        "n_epochs",
        *[f"best.{name}" for name in ("best_epoch", *metric_cols)],
    )
