"""Streaming jobs for genotypes, trait records and prediction requests."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from seedcast.functions.calls import code_counts, sample_fields
from seedcast.operators import requests, traits, vcf
from seedcast.operators.genotype_checks import CODE_COUNTS
from seedcast.operators.scoring import Predictor
from seedcast.operators.sheets import Sheets
from seedcast.operators.stores import TraitValueStore
from seedcast.operators.traits import TraitRoles
from seedcast.storage.tables import AppendTable, KeyedTable
from seedcast.storage.workspace import stage, together
from seedcast.streaming.job import StreamJob


class VcfTotals(StreamJob):
    """Maintains per-file running totals for VCF lines that may arrive out of order, even before their header.

    Lines are recoded once on arrival and aggregated into header-independent counts. After each micro-batch, the
    affected files are revalidated from those counts alone.
    """

    @property
    def totals(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/file_totals", ["file_id"])

    def sinks(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        lines_df = vcf.classify_lines(stream).withColumn(
            "counts", code_counts(sample_fields("line"))
        )
        code_aggs = [F.expr(f"sum(counts.{name}) AS {name}") for name in CODE_COUNTS]
        counts_df = lines_df.groupBy(*vcf.TALLY_KEYS).agg(
            *vcf.line_count_aggregates(), *code_aggs
        )
        return {"totals": self.each_batch(counts_df, self._update, "update")}

    def read(self) -> DataFrame:
        return self.totals.read().filter("n_samples > 0")

    def _update(self, updates_df: DataFrame, batch_id: int) -> None:
        line_counts = KeyedTable(
            self.spark,
            f"{self.folder}/line_tallies",
            vcf.TALLY_KEYS,
            bucket_by=["file_id"],
        )
        line_counts.replace(updates_df)
        by_file = vcf.validate_line_counts(
            line_counts.read(updates_df.select("file_id"))
        ).groupBy("file_id", "n_samples")
        sums = [
            "sum(IF(is_variant, n_lines, 0)) AS n_variants",
            "sum(IF(is_rejected, n_lines, 0)) AS n_rejected",
        ]
        sums += [f"sum(IF(is_variant, {name}, 0)) AS {name}" for name in CODE_COUNTS]
        self.totals.replace(by_file.agg(*map(F.expr, sums)))


@dataclass
class RequestServer(StreamJob):
    """Scores each request once. A micro-batch reads only the `offered` files that its requests reference."""

    offered: vcf.VcfFiles
    predictor: Predictor

    @property
    def predictions(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.folder}/predictions")

    @property
    def refused(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.folder}/refused")

    def sinks(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "predictions": self.each_batch(
                stream.dropDuplicates(["request_id"]), self._serve
            )
        }

    def read(self) -> DataFrame:
        return self.predictions.read()

    def _serve(self, requests_df: DataFrame, batch_id: int) -> None:
        validated_df = stage(
            requests.validate_requests(
                requests_df, self.offered.files(), self.predictor
            )
        )

        def append_predictions() -> None:
            samples = requests.get_requested_inputs(
                self.offered,
                requests.get_requested_traits(validated_df),
                self.predictor.side,
            )
            scored_df = requests.join_predictions_to_requests(
                validated_df, requests.predict_requested(samples, self.predictor)
            )
            self.predictions.append_batch(scored_df, batch_id)

        rejected_df = requests.get_rejected_requests(validated_df)
        together(
            self.spark,
            append_predictions,
            lambda: self.refused.append_batch(rejected_df, batch_id),
        )


@dataclass
class SheetMerger(StreamJob):
    """Upserts trait sheets into the trait value store. A late-arriving sheet never overwrites a newer one."""

    roles: TraitRoles

    @property
    def store(self) -> TraitValueStore:
        return TraitValueStore(self.spark, self.folder)

    def sinks(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "values": self.each_batch(
                stream,
                lambda sheets, _: self.store.merge(Sheets.parse(sheets, self.roles)),
            )
        }

    def read(self) -> DataFrame:
        return self.store.read().select(
            "acid", "trait", "sheet_id", "level_name", "amount", "n_values"
        )


@dataclass
class DictionaryPublisher(StreamJob):
    """Publishes the level and range dictionaries after each micro-batch, as a table that `TraitDictionary` loads."""

    roles: TraitRoles

    @property
    def published(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/dictionary", ["trait"])

    def sinks(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        stats_df = traits.aggregate_trait_values(
            traits.observations(stream, self.roles)
        )
        return {"dictionary": self.each_batch(stats_df, self._publish, "complete")}

    def read(self) -> DataFrame:
        return self.published.read()

    def _publish(self, stats_df: DataFrame, batch_id: int) -> None:
        sorted_levels_expr = (
            "sort_array(collect_list(struct(first_record_id, level_name))).level_name"
        )
        dictionary_df = stats_df.groupBy("trait", "trait_role").agg(
            F.expr("sum(n_observed) AS n_observed"),
            F.expr(
                f"IF(trait_role = '{traits.QUALITY}', {sorted_levels_expr}, NULL) AS level_names"
            ),
            F.expr("min(min_value) AS min_value"),
            F.expr("max(max_value) AS max_value"),
        )
        self.published.replace(dictionary_df)
