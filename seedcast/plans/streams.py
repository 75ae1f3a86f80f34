"""Backfills that run a streaming job over a whole table, restarting from its checkpoint between time ranges.

After a backfill, the job's folder is ready for live input: `start` the job on its `inbox` with a trigger.
"""

from pyspark.sql import DataFrame, SparkSession

from seedcast.plans.inputs import Inputs
from seedcast.storage.workspace import output_folder
from seedcast.streaming.deliveries import (
    DictionaryPublisher,
    RequestServer,
    SheetMerger,
    VcfTotals,
)
from seedcast.streaming.monitors import CheckpointRegistry, EpochMonitor, LogFollower


def stream_vcf_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate and recode VCF lines as they arrive, maintaining per-file totals even if the header arrives last."""
    job = VcfTotals(spark, output_folder(spark, out_dir))
    return job.backfill(Inputs(spark, data_dir).table("vcf_lines"), "received_at")


def stream_predict_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score prediction requests as they arrive, and append each result exactly once."""
    inputs = Inputs(spark, data_dir)
    job = RequestServer(
        spark, output_folder(spark, out_dir), *inputs.vcf_and_predictor()
    )
    return job.backfill(inputs.table("predict_requests"), "requested_at")


def stream_sheet_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert trait sheets into the current values as they arrive. Late-arriving sheets never overwrite newer ones."""
    inputs = Inputs(spark, data_dir)
    job = SheetMerger(spark, output_folder(spark, out_dir), inputs.roles())
    return job.backfill(inputs.table("trait_sheets"), "received_at")


def stream_trait_dictionaries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the level and range dictionaries as trait records arrive."""
    inputs = Inputs(spark, data_dir)
    job = DictionaryPublisher(spark, output_folder(spark, out_dir), inputs.roles())
    return job.backfill(inputs.records(), "recorded_at")


def stream_epoch_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update each epoch's test error or accuracy as model outputs arrive."""
    inputs = Inputs(spark, data_dir)
    job = EpochMonitor(spark, output_folder(spark, out_dir), inputs.dictionary())
    return job.backfill(inputs.table("test_outputs"), "logged_at")


def stream_best_checkpoint(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the registry of each run's best model checkpoint as epoch metrics arrive."""
    inputs = Inputs(spark, data_dir)
    job = CheckpointRegistry(spark, output_folder(spark, out_dir), inputs.roles())
    return job.backfill(inputs.table("epoch_history"), "logged_at")


def stream_log_progress(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Tail training logs, tracking each trait's epoch count, latest loss and best score."""
    inputs = Inputs(spark, data_dir)
    job = LogFollower(spark, output_folder(spark, out_dir), inputs.roles())
    return job.backfill(inputs.table("log_lines"), "logged_at")
