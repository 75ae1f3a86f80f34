"""Jobs that parse experiment logs into training curves and comparison reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedcast.operators import logs
from seedcast.operators.logs import QUALITY_FOLDER, QUANTITY_FOLDER, TRAIN_SIZES
from seedcast.plans.inputs import Inputs
from seedcast.sources.logs import as_log_lines, read_logs, write_logs
from seedcast.storage.workspace import (
    create_next_run_folder,
    stage,
    write_table,
    write_tables,
)


def _load_lines_and_traits(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Sequence[str]]:
    inputs = Inputs(spark, data_dir)
    return inputs.table("log_lines"), inputs.roles().traits


def _stage_comparison_metrics(
    lines: DataFrame, traits: Sequence[str], sizes: Sequence[int]
) -> DataFrame:
    return stage(
        logs.metric_lines(
            lines.filter(F.col("file_name").isin(*map(logs.log_name, sizes))), traits
        )
    )


def report_curves(
    spark: SparkSession,
    source: str | DataFrame,
    traits: Sequence[str],
    folder: str,
    out_dir: str | None = None,
    whole_words: bool = True,
) -> DataFrame:
    """Write training curves per trait from the log files or lines in `folder`, and report unparseable lines."""
    lines = as_log_lines(spark, source).filter(F.col("folder") == folder)
    metrics = stage(logs.metric_lines(lines, traits, whole_words))
    run_dir = create_next_run_folder(spark, out_dir, "curves")
    return write_tables(
        run_dir,
        ["trait"],
        curves=logs.curve_table(metrics, folder),
        unreadable=logs.find_unparseable_metrics(metrics),
    )


def compare_curves(
    spark: SparkSession,
    source: str | DataFrame,
    traits: Sequence[str],
    folder: str,
    out_dir: str | None = None,
    sizes: Sequence[int] = TRAIN_SIZES,
) -> DataFrame:
    """Write a training set size comparison per trait, and report experiments with missing or unequal-length curves."""
    lines = as_log_lines(spark, source).filter(F.col("folder") == folder)
    metrics = _stage_comparison_metrics(lines, traits, sizes)
    return write_tables(
        create_next_run_folder(spark, out_dir, "compare"),
        ["trait"],
        comparison=logs.compare_train_sizes(metrics, folder, sizes),
        uneven=logs.find_incomplete_experiments(lines, metrics, sizes),
    )


def log_quality_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write loss and score curves from the classification training logs."""
    return report_curves(
        spark, *_load_lines_and_traits(spark, data_dir), QUALITY_FOLDER, out_dir
    )


def log_quantity_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write loss and correlation curves from the regression training logs."""
    return report_curves(
        spark, *_load_lines_and_traits(spark, data_dir), QUANTITY_FOLDER, out_dir
    )


def log_quality_compare(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare per-epoch classification metrics across the four training set sizes."""
    return compare_curves(
        spark, *_load_lines_and_traits(spark, data_dir), QUALITY_FOLDER, out_dir
    )


def log_quantity_compare(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare per-epoch regression metrics across the four training set sizes."""
    return compare_curves(
        spark, *_load_lines_and_traits(spark, data_dir), QUANTITY_FOLDER, out_dir
    )


def validate_log_folder(
    spark: SparkSession, path: str, traits: Sequence[str], line_end: str | None = None
) -> DataFrame:
    """Return one row per log file on disk, indicating whether its curves are complete enough to plot.

    The lines are staged because reopening many small files for each step costs more than the processing itself.
    """
    lines = stage(read_logs(spark, path, line_end).drop("logged_at"))
    return logs.check_log_completeness(lines, stage(logs.metric_lines(lines, traits)))


def log_folder_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the logs to a directory tree of text files and check curve completeness from those files only."""
    lines, traits = _load_lines_and_traits(spark, data_dir)
    run_dir = create_next_run_folder(spark, out_dir, "export")
    write_logs(
        lines.filter(F.col("folder").isin(*logs.METRIC_NAMES)), f"{run_dir}/logs"
    )
    return write_table(
        validate_log_folder(spark, f"{run_dir}/logs", traits, line_end="\n"),
        f"{run_dir}/report",
    )


def log_axis_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the padded axis range and ticks for each loss and score chart built from the logs."""
    return logs.axis_ticks(logs.metric_lines(*_load_lines_and_traits(spark, data_dir)))


def log_compare_ticks(
    spark: SparkSession, data_dir: str, *, sizes: Sequence[int] = TRAIN_SIZES
) -> DataFrame:
    """Compute the axis range and ticks for each chart comparing training set sizes."""
    return logs.comparison_ticks(
        _stage_comparison_metrics(*_load_lines_and_traits(spark, data_dir), sizes),
        sizes,
    )


def training_size_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gain in each trait's best score, averaged over experiments, between successive training set sizes."""
    return logs.training_size_gains(
        logs.metric_lines(*_load_lines_and_traits(spark, data_dir))
    )
