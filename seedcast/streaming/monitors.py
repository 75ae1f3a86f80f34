"""Streaming jobs that monitor training runs in progress."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from seedcast.functions.losses import argmax
from seedcast.functions.numbers import pearson
from seedcast.operators import histories, logs, metrics
from seedcast.operators.dictionary import TraitDictionary
from seedcast.operators.traits import TraitRoles
from seedcast.storage.tables import KeyedTable
from seedcast.storage.workspace import stage, together
from seedcast.streaming.job import StreamJob, upsert_into


@dataclass
class EpochMonitor(StreamJob):
    """Track test error or accuracy per epoch as model outputs arrive. Duplicate rows are counted once."""

    dictionary: TraitDictionary

    @property
    def figures(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.folder}/epoch_figures", metrics.EPOCH_KEYS
        )

    def sinks(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        validated_df = metrics.validate_outputs(stream, self.dictionary)
        is_correct = F.when(
            F.col("level_names").isNotNull(), argmax(F.col("outputs")) == F.col("truth")
        ).alias("hit")
        predicted = F.expr(
            "IF(level_names IS NULL, get(outputs, 0), NULL) AS predicted"
        )
        valid_df = validated_df.filter("reason IS NULL").select(
            *metrics.ROW_KEYS, "truth", predicted, is_correct
        )
        grouped_by_epoch = valid_df.dropDuplicates(list(metrics.ROW_KEYS)).groupBy(
            *metrics.EPOCH_KEYS
        )
        epoch_metrics_df = grouped_by_epoch.agg(
            F.expr("count(*) AS n_rows"),
            F.expr("avg(pow(predicted - truth, 2)) AS mse"),
            pearson("predicted", "truth").alias("r"),
            F.expr("avg(int(hit)) AS acc"),
        )
        quarantine_writer = metrics.get_invalid_rows(validated_df).writeStream.format(
            "parquet"
        )
        return {
            "figures": upsert_into(self.figures, epoch_metrics_df),
            "quarantine": quarantine_writer.option("path", f"{self.folder}/quarantine"),
        }

    def read(self) -> DataFrame:
        return self.figures.read()


@dataclass
class CheckpointRegistry(StreamJob):
    """Track the checkpoint each run's trainer retains. Epoch metrics may arrive out of order."""

    roles: TraitRoles

    @property
    def registry(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/registry", metrics.RUN_KEYS)

    def sinks(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        checkpoints_df = histories.kept_models(
            histories.clean_history(stream, self.roles)
        )
        return {"registry": upsert_into(self.registry, checkpoints_df)}

    def read(self) -> DataFrame:
        return self.registry.read()


@dataclass
class LogFollower(StreamJob):
    """Track each trait's epoch count, latest loss and best score from logs that are still being written.

    A late-arriving line renumbers subsequent epochs and shifts the log body's bounds, so the parsed lines and each log's
    boundary line numbers are persisted, and every log affected by a micro-batch is recomputed in full.
    """

    roles: TraitRoles

    @property
    def curves(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/log_progress", logs.CURVE_KEYS)

    def sinks(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {"curves": self.each_batch(stream, self._update)}

    def read(self) -> DataFrame:
        return self.curves.read()

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        boundary_table = KeyedTable(
            self.spark, f"{self.folder}/outermost_lines", logs.LOG_KEYS
        )
        parsed_table = KeyedTable(
            self.spark,
            f"{self.folder}/parsed_lines",
            [*logs.LOG_KEYS, "line_no"],
            bucket_by=logs.LOG_KEYS,
        )

        def get_boundary_lines(lines_df: DataFrame) -> DataFrame:
            return logs.outermost_lines(lines_df).select(*logs.LOG_KEYS, "line_no")

        together(
            self.spark,
            lambda: boundary_table.merge(
                batch_df.select(*logs.LOG_KEYS, "line_no"), get_boundary_lines
            ),
            lambda: parsed_table.replace(logs.parse_lines(batch_df, self.roles.traits)),
        )
        boundary_df, parsed_df = (
            table.read(batch_df.select(*logs.LOG_KEYS))
            for table in (boundary_table, parsed_table)
        )
        # New lines can only extend a log's body, so existing curves never need to be deleted.
        self.curves.replace(
            logs.summarize_training_progress(
                stage(
                    logs.filter_body_lines(
                        parsed_df, logs.find_body_bounds(boundary_df)
                    )
                )
            )
        )
