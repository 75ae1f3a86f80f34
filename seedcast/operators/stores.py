"""Upsert logic for the tables of current genotypes, trait values and predictions.

Conflicts are resolved by event time and id, never by arrival order, so data may arrive out of order.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedcast.functions.arrow import strings_to_matrix, matrix_to_strings
from seedcast.functions.calls import EMPTY_CALL, NO_CALL, is_called, marks_to_codes
from seedcast.functions.numbers import utc_month
from seedcast.operators import genotypes, requests, tiles
from seedcast.operators.bounded import collect_bounded
from seedcast.operators.panel import Panel
from seedcast.operators.sheets import Sheets
from seedcast.operators.vcf import VcfFiles
from seedcast.storage.tables import AppendTable, KeyedTable
from seedcast.storage.workspace import stage, together

MAX_MONTHS = 12_000


def split_by_month(df: DataFrame, time_col: str) -> list[DataFrame]:
    """Materialize `df` and split it by UTC month of `time_col`, oldest first. Empty input gives one empty DataFrame."""
    staged_df = stage(
        df.withColumn("month", utc_month(time_col)).hint("rebalance", "month"),
        ["month"],
    )
    months = sorted(
        row.month
        for row in collect_bounded(
            staged_df.select("month").distinct(), MAX_MONTHS, "months"
        )
    )
    return [
        staged_df.filter(F.col("month") == month).drop("month") for month in months
    ] or [staged_df.drop("month")]


def _keep_latest_calls(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mask all but the latest call per sample and marker. Input must be sorted by sample, then newest first.

    Rows with no remaining calls are dropped, and each sample's `n_files` is summed into its newest row. Only one
    sample's remaining rows, at most one per marker, are buffered between batches.
    """
    buffered = None
    for batch in batches:
        records = batch if buffered is None else pa.concat_batches([buffered, batch])
        sample_indices = records["sample_id"].dictionary_encode().indices.to_numpy()
        sample_starts = np.flatnonzero(np.diff(sample_indices, prepend=-1))
        marks = strings_to_matrix(records["marks"])
        has_call = is_called(marks)
        calls_before = np.cumsum(has_call, axis=0, dtype=np.int32) - has_call
        is_latest = has_call & (
            calls_before == calls_before[sample_starts[sample_indices]]
        )
        n_files = np.zeros(len(records), np.int64)
        n_files[sample_starts] = np.add.reduceat(
            records["n_files"].to_numpy(), sample_starts
        )
        updated_cols = {
            "marks": matrix_to_strings(
                np.where(is_latest, marks, np.uint8(ord(NO_CALL)))
            ),
            "n_files": n_files,
        }
        records = pa.record_batch(
            [updated_cols.get(name, records[name]) for name in records.schema.names],
            records.schema,
        )
        has_latest_call = is_latest.any(axis=1)
        is_last_sample = sample_indices == sample_indices[-1]
        yield records.filter(has_latest_call & ~is_last_sample)
        buffered = records.filter(has_latest_call & is_last_sample)
    if buffered is not None:
        yield buffered


class GenotypeStore:
    """Stores the latest call per sample and panel marker.

    Each sample is stored as *layers*: one row per file that still contributes a latest call. This is enough to merge
    late-arriving files correctly, and most samples have only one or two layers.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, ["sample_id"])

    @staticmethod
    def offers(vcf: VcfFiles, panel: Panel) -> DataFrame:
        """Build the updates to merge: one row per file and sample with at least one call on the panel."""
        transposed_df = tiles.transpose(
            vcf, genotypes.get_sample_occurrences(vcf), panel
        )
        called_df = transposed_df.filter(
            f"trim(BOTH '{NO_CALL}{EMPTY_CALL}' FROM marks) != ''"
        )
        return called_df.selectExpr(
            "sample_id", "file_time", "file_id", "marks", "1L AS n_files"
        )

    def merge(self, updates_df: DataFrame) -> None:
        """Upsert the materialized output of `offers`, skipping files that were already merged."""
        new_updates_df = self.table.unseen(updates_df, "file_id")
        self.table.merge(
            new_updates_df, self._combine, new_updates_df.select("file_id").distinct()
        )

    def read(self) -> DataFrame:
        @F.arrow_udf("string")
        def merge_layers(layers: pa.Array) -> pa.Array:
            # The maximum selects the call: layers never call the same marker, and digits sort above the no-call dot.
            offsets = layers.offsets.to_numpy()[:-1]
            return matrix_to_strings(
                np.maximum.reduceat(
                    strings_to_matrix(layers.flatten()), offsets - offsets[0]
                )
            )

        layers_by_sample = self.table.read().groupBy("sample_id")
        samples_df = layers_by_sample.agg(
            merge_layers(F.collect_list("marks")).alias("marks"),
            F.expr("sum(n_files) AS n_files"),
            F.expr("max(struct(file_time, file_id)).file_id AS last_file_id"),
        )
        n_called = F.expr(f"octet_length(replace(marks, '{NO_CALL}', '')) AS n_called")
        return samples_df.select(
            "sample_id",
            marks_to_codes("marks").alias("codes"),
            n_called,
            "n_files",
            "last_file_id",
        )

    @staticmethod
    def _combine(layers_df: DataFrame) -> DataFrame:
        """Deduplicate calls map-side first, so that a sample genotyped in many files shuffles only a few rows."""

        def deduplicate_calls(df: DataFrame) -> DataFrame:
            sorted_df = df.sortWithinPartitions(
                "sample_id", F.desc("file_time"), F.desc("file_id")
            )
            return sorted_df.mapInArrow(_keep_latest_calls, df.schema)

        return deduplicate_calls(deduplicate_calls(layers_df).repartition("sample_id"))


class TraitValueStore:
    """Stores the current value per accession and trait. The newest sheet overrides older sheets and the trait table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(spark, f"{folder}/trait_values", ["acid", "trait"])
        self.quarantine = AppendTable(spark, f"{folder}/sheet_quarantine")

    def start(self, observations_df: DataFrame) -> None:
        """Load initial values from the trait table's observations, keeping the last record per accession and trait."""
        null_sheet_fields = "timestamp(NULL) AS received_at, bigint(NULL) AS sheet_id"
        value_expr = f"struct({null_sheet_fields}, record_id AS row_no, level_name, amount) AS current"
        initial_df = observations_df.selectExpr(
            "acid", "trait", value_expr, "current AS original", "0L AS n_values"
        )
        self.table.merge(initial_df.filter("acid IS NOT NULL"), self._combine)

    def merge(self, sheets: Sheets) -> None:
        """Upsert valid values from `sheets` and quarantine invalid data, skipping already processed sheets."""
        value_expr = "struct(received_at, sheet_id, bigint(row_no) AS row_no, level_name, amount) AS current"
        new_values_df = self.table.unseen(sheets.values(), "sheet_id")
        updates_df = new_values_df.selectExpr(
            "acid",
            "trait",
            value_expr,
            "IF(false, current, NULL) AS original",
            "1L AS n_values",
        )
        invalid_df = self.quarantine.unseen(sheets.quarantine(), "sheet_id")
        together(
            self.table.spark,
            lambda: self.table.merge(
                updates_df, self._combine, new_values_df.select("sheet_id").distinct()
            ),
            lambda: self.quarantine.append(
                invalid_df, invalid_df.select("sheet_id").distinct()
            ),
        )

    def read(self) -> DataFrame:
        """Return current values, the number of sheet values merged, and an `outcome` relative to the initial load."""
        outcome_expr = """CASE WHEN original IS NULL THEN 'inserted'
                          WHEN original.level_name <=> current.level_name AND original.amount <=> current.amount
                          THEN 'unchanged' ELSE 'updated' END AS outcome"""
        value_cols = ("current.level_name", "current.amount", "current.sheet_id")
        return self.table.read().selectExpr(
            "acid", "trait", *value_cols, outcome_expr, "n_values"
        )

    @staticmethod
    def _combine(df: DataFrame) -> DataFrame:
        return df.groupBy("acid", "trait").agg(
            F.expr("max(current) AS current"),
            F.expr("max(original) AS original"),
            F.expr("sum(n_values) AS n_values"),
        )


class PredictionStore:
    """Stores the latest request's prediction and the total request count per accession and trait."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, ["sample_id", "trait"])

    def merge(self, accepted_df: DataFrame, predictions_df: DataFrame) -> None:
        """Upsert predictions for materialized accepted requests, skipping requests that were already merged.

        Requests are first aggregated by file and trait, so that a file's samples are not repeated for every request.
        """
        new_requests_df = self.table.unseen(accepted_df, "request_id")
        aggregated_df = new_requests_df.groupBy("file_id", "trait", "n_samples").agg(
            F.expr("max(struct(requested_at, request_id)) AS request"),
            F.expr("count(*) AS n_requests"),
        )
        latest_expr = "struct(request.*, file_id, level_name, amount) AS latest"
        updates_df = predictions_df.join(
            requests.explode_stripes(aggregated_df), list(requests.PREDICTION_JOIN_KEYS)
        )
        updates_df = updates_df.selectExpr(
            "sample_id", "trait", latest_expr, "n_requests"
        )
        self.table.merge(
            updates_df, self._combine, new_requests_df.select("request_id").distinct()
        )

    @staticmethod
    def first_columns(predictions_df: DataFrame) -> DataFrame:
        """Deduplicate the output of `requests.predict_requested`, keeping each sample id's first column in a file."""
        first_expr = F.expr(
            "min_by(struct(stripe, level_name, amount), sample_ord) AS own"
        )
        return (
            predictions_df.groupBy("file_id", "sample_id", "trait")
            .agg(first_expr)
            .selectExpr("* EXCEPT (own)", "own.*")
        )

    def read(self) -> DataFrame:
        latest_cols = [
            f"latest.{name}"
            for name in ("request_id", "file_id", "level_name", "amount")
        ]
        return self.table.read().select(
            "sample_id", "trait", *latest_cols, "n_requests"
        )

    @staticmethod
    def _combine(df: DataFrame) -> DataFrame:
        agg_exprs = F.expr("max(latest) AS latest"), F.expr(
            "sum(n_requests) AS n_requests"
        )
        return df.groupBy("sample_id", "trait").agg(*agg_exprs)
