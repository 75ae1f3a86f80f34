"""Shared streaming job logic: resuming from checkpoints and backfilling from a table."""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from seedcast.storage import files
from seedcast.storage.tables import KeyedTable
from seedcast.storage.workspace import stage, staging_path, staging_scope

BACKFILL_SPANS = 3


def upsert_into(table: KeyedTable, aggregated_df: DataFrame) -> DataStreamWriter:
    """Return a sink that keeps `table` in sync with a streaming aggregation by upserting only the changed rows."""
    return aggregated_df.writeStream.outputMode("update").foreachBatch(
        lambda updates_df, _: table.replace(updates_df)
    )


@dataclass
class StreamJob:
    """Base class for streaming jobs that store their tables and checkpoints in `folder`.

    Jobs do not set a watermark, because breeding data can arrive days or months late and must still be processed.
    All sinks are idempotent, so Spark can safely replay a micro-batch after a failure.
    """

    spark: SparkSession
    folder: str

    def sinks(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        raise NotImplementedError

    def read(self) -> DataFrame:
        """Return the job's output as of its last completed micro-batch."""
        raise NotImplementedError

    def each_batch(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> DataStreamWriter:
        """Return a sink that stages each micro-batch and passes it to `handler` as a DataFrame in the job's session."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with staging_scope(self.spark):
                path = staging_path(self.spark)
                batch_df.write.parquet(path)
                handler(self.spark.read.schema(batch_df.schema).parquet(path), batch_id)

        return stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)

    def start(self, stream: DataFrame, **trigger: object) -> list[StreamingQuery]:
        """Start the queries from their checkpoints. The default trigger processes all available data, then stops."""
        trigger = trigger or {"availableNow": True}
        return [
            sink.trigger(**trigger).start(
                checkpointLocation=f"{self.folder}/progress/{name}"
            )
            for name, sink in self.sinks(stream).items()
        ]

    def inbox(self, schema: StructType | str) -> DataFrame:
        """Return a streaming DataFrame over the Parquet files in the subfolders of `<folder>/inbox`."""
        return self.spark.readStream.schema(schema).parquet(f"{self.folder}/inbox/*")

    def catch_up(self, schema: StructType | str) -> None:
        """Run the job until all available files in the inbox have been processed."""
        queries = self.start(self.inbox(schema))
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def deliver(self, df: DataFrame) -> None:
        """Write `df` to the inbox atomically, then process all available data."""
        name = uuid4().hex
        df.write.parquet(f"{self.folder}/landing/{name}")
        files.commit_path(
            self.spark, f"{self.folder}/landing/{name}", f"{self.folder}/inbox/{name}"
        )
        self.catch_up(df.schema)

    def backfill(
        self, df: DataFrame, time_col: str, n_intervals: int = BACKFILL_SPANS
    ) -> DataFrame:
        """Replay `df` in equal intervals of its arrival time, `time_col`, restarting the job for each interval.

        Later backfills into the same folder ingest only rows not already in the inbox, regardless of their timestamp.
        """
        if files.names(self.spark, f"{self.folder}/inbox"):
            df = stage(
                df.exceptAll(
                    self.spark.read.schema(df.schema).parquet(f"{self.folder}/inbox/*")
                )
            )
        min_ts, max_ts = df.agg(
            *[
                F.expr(f"coalesce(unix_micros({fn}({time_col})), 0)")
                for fn in ("min", "max")
            ]
        ).first()
        boundaries = sorted(
            {
                min_ts + (max_ts + 1 - min_ts) * i // n_intervals
                for i in range(n_intervals + 1)
            }
        )
        for start, end in pairwise(boundaries):
            in_interval = F.expr(
                f"{time_col} >= timestamp_micros({start}) AND {time_col} < timestamp_micros({end})"
            )
            self.deliver(
                df.filter(
                    in_interval | F.col(time_col).isNull()
                    if start == min_ts
                    else in_interval
                )
            )
        return self.read()
