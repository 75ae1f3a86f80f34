"""Jobs that evaluate training runs from their test outputs or training histories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedcast.operators import histories, metrics
from seedcast.operators.metrics import (
    CLASSIFIER_SCORE_COLUMNS,
    EPOCH_KEYS,
    RUN_KEYS,
    SCORE_DECIMALS,
)
from seedcast.operators.traits import QUALITY, QUANTITY
from seedcast.plans.inputs import Inputs
from seedcast.storage.tables import KeyedTable
from seedcast.storage.workspace import (
    create_next_run_folder,
    output_folder,
    stage,
    together,
    write_table,
)


def _load_validated_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return metrics.validate_outputs(inputs.table("test_outputs"), inputs.dictionary())


def _load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return histories.clean_history(inputs.table("epoch_history"), inputs.roles())


def decode_test_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode test outputs and their labels to level names and original units for inspection."""
    return metrics.decode_valid_rows(_load_validated_outputs(spark, data_dir))


def epoch_regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute smooth L1 loss, mean squared error and Pearson r per epoch for each regression run."""
    return metrics.regression_epochs(
        metrics.regression_rows(_load_validated_outputs(spark, data_dir))
    )


def epoch_cross_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cross-entropy loss per epoch for each classification run."""
    return metrics.mean_losses(
        metrics.classification_rows(
            _load_validated_outputs(spark, data_dir), with_loss=True
        ),
        "loss",
    )


def epoch_macro_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and macro-averaged recall, precision and F1 on the full test set for each epoch."""
    scores = metrics.classification_scores(
        metrics.classification_rows(_load_validated_outputs(spark, data_dir)),
        EPOCH_KEYS,
    )
    return scores.selectExpr("*", "(acc + recall + prec + f1_score) / 4 AS score")


def epoch_prefix_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative metrics after each test batch and average them, matching how trainers log scores."""
    return metrics.prefix_scores(
        metrics.classification_rows(_load_validated_outputs(spark, data_dir))
    )


def level_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-level support, true positives, recall, precision and F1 for each epoch."""
    inputs = Inputs(spark, data_dir)
    dictionary = inputs.dictionary()
    rows = metrics.classification_rows(
        metrics.validate_outputs(inputs.table("test_outputs"), dictionary)
    )
    return metrics.per_level_scores(rows, dictionary)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full confusion matrix for each epoch, with row-normalised values and percentage labels for plotting."""
    rows = metrics.classification_rows(_load_validated_outputs(spark, data_dir))
    return metrics.explode_confusion_matrix(metrics.confusion_counts(rows))


def _save_evaluation(
    validated_outputs: DataFrame,
    epochs: DataFrame,
    best_epochs: DataFrame,
    role: str,
    folder: str,
) -> DataFrame:
    spark = validated_outputs.sparkSession
    records = KeyedTable(
        spark,
        f"{folder}/{'quantity' if role == QUANTITY else 'quality'}_records",
        RUN_KEYS,
    )
    run_dir = create_next_run_folder(spark, folder, "evaluate")
    # An unknown trait has no role, so both the quantity and quality jobs report it.
    role_outputs = validated_outputs.filter(
        f"reason = 'unknown_trait' OR (level_names IS NULL) = {role == QUANTITY}"
    )
    together(
        spark,
        lambda: records.replace(best_epochs),
        lambda: write_table(
            histories.curves(epochs.withColumn("trait_role", F.lit(role))),
            f"{run_dir}/curves",
        ),
        lambda: write_table(
            metrics.get_invalid_rows(role_outputs), f"{run_dir}/quarantine"
        ),
    )
    return records.read()


def evaluate_quantity_runs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert each regression run's best epoch by Pearson r, and write its learning curves."""
    validated_outputs = _load_validated_outputs(spark, data_dir)
    epochs = metrics.regression_epochs(metrics.regression_rows(validated_outputs))
    epochs = stage(
        epochs.withColumnsRenamed({"batch_loss": "test_loss", "batch_mse": "mse"})
    )
    best_epochs = metrics.best_epochs(
        epochs, F.round("r", SCORE_DECIMALS), ["n_rows", "test_loss", "mse", "r"]
    )
    return _save_evaluation(
        validated_outputs, epochs, best_epochs, QUANTITY, output_folder(spark, out_dir)
    )


def evaluate_quality_runs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert each classification run's best epoch and its confusion matrix."""
    validated_outputs = _load_validated_outputs(spark, data_dir)
    epochs = metrics.classification_epoch_metrics(
        stage(metrics.classification_rows(validated_outputs, with_loss=True))
    )
    epochs = stage(epochs.withColumnRenamed("batch_loss", "test_loss"))
    score = F.round(F.expr(" + ".join(CLASSIFIER_SCORE_COLUMNS)), SCORE_DECIMALS)
    best_epochs = metrics.best_epochs(
        epochs, score, ["n_rows", "test_loss", *CLASSIFIER_SCORE_COLUMNS, "confusion"]
    )
    return _save_evaluation(
        validated_outputs,
        epochs,
        best_epochs.drop("n_epochs"),
        QUALITY,
        output_folder(spark, out_dir),
    )


def best_epoch_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the best epoch of each training history, partitioned by trait, and report runs that have none."""
    inputs = Inputs(spark, data_dir)
    folder = output_folder(spark, out_dir)
    history = inputs.table("epoch_history")
    roles = inputs.roles()
    best_epochs = stage(
        histories.reported_epochs(histories.clean_history(history, roles))
    )
    unknown_trait_runs = (
        history.filter(roles.role_column().isNull())
        .selectExpr(*RUN_KEYS, "'unknown_trait' AS reason")
        .distinct()
    )
    skipped_runs = unknown_trait_runs.unionByName(
        best_epochs.filter("score IS NULL").selectExpr(
            *RUN_KEYS, "'no_score' AS reason"
        )
    )
    records = KeyedTable(
        spark, f"{folder}/best_epochs", RUN_KEYS, partition_by=["trait"]
    )
    together(
        spark,
        lambda: records.replace(best_epochs.filter("score IS NOT NULL")),
        lambda: write_table(
            skipped_runs, f"{create_next_run_folder(spark, folder, 'report')}/skipped"
        ),
    )
    return records.read()


def checkpoint_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each training history to flag the epochs that saved a model checkpoint, and which one was retained."""
    return histories.replay_saves(_load_history(spark, data_dir))


def epoch_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot training histories to long format for plotting loss and score curves."""
    return histories.curves(_load_history(spark, data_dir))


def best_runs_per_trait(
    spark: SparkSession, data_dir: str, *, count: int = 10
) -> DataFrame:
    """Rank all recorded runs and return the top `count` for each trait."""
    return histories.best_runs(_load_history(spark, data_dir), count)
