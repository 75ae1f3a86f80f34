"""The marker panel: the ordered list of markers used as model input."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seedcast.errors import InputError, LimitError
from seedcast.operators.vcf import VcfFiles

# Panel size is capped because the panel is broadcast and each sample's codes are stored as a single value.
MAX_MARKERS = 1 << 22


@dataclass(frozen=True)
class Panel:
    """An ordered marker panel. Markers in `table` are numbered consecutively from 0."""

    snp_ids: list[str]
    table: DataFrame

    @classmethod
    def from_table(cls, df: DataFrame) -> "Panel":
        """Build a panel from a DataFrame with snp_id, panel_ord, ref_allele and alt_allele columns."""
        return cls._in_order(df, ["panel_ord", "snp_id"])

    @classmethod
    def from_vcf(cls, vcf: VcfFiles) -> "Panel":
        """Build a panel of all named markers in order of first occurrence, taking files by descending variant count."""
        variants_df = vcf.variants(
            "n_variants", "line_no", "snp_id", "ref_allele", "alt_allele"
        )
        earliest_expr = F.expr(
            "min(struct(-n_variants AS shortness, file_id, line_no, ref_allele, alt_allele)) AS earliest"
        )
        deduplicated_df = (
            variants_df.filter("snp_id IS NOT NULL")
            .groupBy("snp_id")
            .agg(earliest_expr)
        )
        panel = cls._in_order(
            deduplicated_df.select("snp_id", "earliest.*"),
            ["shortness", "file_id", "line_no"],
        )
        if not panel:
            raise InputError(
                "no VCF file has a variant with a chromosome and a position"
            )
        return panel

    @classmethod
    def _in_order(cls, markers_df: DataFrame, order_cols: list[str]) -> "Panel":
        sorted_table = (
            markers_df.limit(MAX_MARKERS + 1)
            .toArrow()
            .sort_by([(name, "ascending") for name in order_cols])
        )
        if len(sorted_table) > MAX_MARKERS:
            raise LimitError(
                f"more than {MAX_MARKERS:,} panel markers; name a smaller panel, or train by position"
            )
        positions = pa.array(range(len(sorted_table)), pa.int32())
        indexed_table = sorted_table.select(
            ["snp_id", "ref_allele", "alt_allele"]
        ).add_column(1, "panel_ord", positions)
        return cls(
            sorted_table["snp_id"].to_pylist(),
            markers_df.sparkSession.createDataFrame(indexed_table),
        )

    @property
    def markers(self) -> DataFrame:
        """The panel table for broadcast joins, with columns renamed to avoid collisions with variant columns."""
        return F.broadcast(
            self.table.toDF("snp_id", "position", "panel_ref", "panel_alt")
        )

    def place(self, variants_df: DataFrame) -> DataFrame:
        """Inner join variants to the panel, adding each marker's `position` and panel alleles."""
        # Use null-safe equality: with plain equality, Spark adds a null filter and parses each line's marker id twice.
        markers_df = self.markers.withColumnRenamed("snp_id", "panel_id")
        return variants_df.join(markers_df, F.expr("snp_id <=> panel_id")).drop(
            "panel_id"
        )

    def __len__(self) -> int:
        return len(self.snp_ids)
