"""Quality reports on genotype deliveries."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seedcast.functions.arrow import group_rows, strings_to_matrix
from seedcast.functions.calls import (
    EMPTY_CALL,
    NO_CALL,
    call_code,
    code_counts,
    field_counts_from_offsets,
    is_called,
    encode_calls,
)
from seedcast.functions.tensors import RESIDUAL_IMAGE_SIZE, IMAGE_SIZE
from seedcast.operators import genotypes, tiles
from seedcast.operators.joins import Lookup
from seedcast.operators.panel import Panel
from seedcast.operators.vcf import LINE_GROUP, LINE_GROUP_SCHEMA, VcfFiles
from seedcast.storage.workspace import stage

CODE_COUNTS = ("n_code1", "n_code2", "n_code3")
MARK_COUNTS = {"n_code1": "1", "n_code2": "2", "n_dot": NO_CALL, "n_empty": EMPTY_CALL}

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_PRECISION = 14


def _sums(*names: str) -> list[Column]:
    return [F.expr(f"sum({name}) AS {name}") for name in names]


def _count_codes_per_variant(vcf: VcfFiles, column: str) -> DataFrame:
    counts = code_counts("calls", vcf.unphased)
    variant_counts = vcf.summarise_variants(
        lambda lines: lines.withColumn("counts", counts), [column, "calls"]
    )
    return variant_counts.filter(f"{column} IS NOT NULL").selectExpr(
        "file_id", column, "1L AS n_variants", "counts.*"
    )


def codes_per_marker(vcf: VcfFiles) -> DataFrame:
    """Count genotype codes and missing calls per marker across all files."""
    agg_exprs = [
        F.expr("count(DISTINCT file_id) AS n_files"),
        *_sums("n_variants", *CODE_COUNTS, "n_missing"),
    ]
    markers = _count_codes_per_variant(vcf, "snp_id").groupBy("snp_id").agg(*agg_exprs)
    return markers.selectExpr(
        "*", "n_code3 / (n_code1 + n_code2 + n_code3) AS share_code3"
    )


def _count_by_sample(lines: DataFrame, unphased: bool) -> DataFrame:
    def count_marks_per_batch(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Assign a bin to each (line group, sample) pair in a batch and count the marks in each bin."""
        for batch in batches:
            marks, offsets = encode_calls(batch["calls"], unphased)
            batch = batch.append_column("n_fields", field_counts_from_offsets(offsets))
            first_lines, group_ids = group_rows(
                *(batch[key].to_numpy() for key in LINE_GROUP)
            )
            widths = np.diff(offsets)[first_lines]
            bin_offsets = np.cumsum(widths) - widths
            n_bins = widths.sum()
            bin_ids = np.arange(len(marks)) + np.repeat(
                bin_offsets[group_ids] - offsets[:-1], widths[group_ids]
            )
            columns = {
                key: batch[key].take(np.repeat(first_lines, widths))
                for key in LINE_GROUP
            }
            columns["sample_ord"] = np.int32(
                np.arange(n_bins) - np.repeat(bin_offsets, widths)
            )
            for name, mark in MARK_COUNTS.items():
                columns[name] = np.bincount(
                    bin_ids[marks == ord(mark)], minlength=n_bins
                )
            yield pa.record_batch(columns)

    schema = ", ".join(
        [
            LINE_GROUP_SCHEMA,
            "sample_ord int",
            *(f"{name} bigint" for name in MARK_COUNTS),
        ]
    )
    return (
        lines.select(*LINE_GROUP, "calls")
        .drop("n_fields")
        .mapInArrow(count_marks_per_batch, schema)
    )


def codes_per_sample(vcf: VcfFiles) -> DataFrame:
    """Count genotype codes and missing calls for each sample in each file."""
    counts = vcf.summarise_variants(
        lambda lines: _count_by_sample(lines, vcf.unphased), ["calls"]
    )
    totals = counts.groupBy("file_id", "sample_ord").agg(*_sums(*MARK_COUNTS))
    samples = vcf.samples().join(totals, ["file_id", "sample_ord"], "left")
    return samples.fillna(0, list(MARK_COUNTS)).selectExpr(
        "file_id",
        "sample_ord",
        "sample_id",
        "n_code1",
        "n_code2",
        "n_variants - n_code1 - n_code2 AS n_code3",
        "n_dot + n_empty AS n_missing",
        "n_empty",
        "try_divide(n_dot + n_empty, n_variants) AS share_missing",
    )


def count_codes_by_file_and_chromosome(vcf: VcfFiles) -> DataFrame:
    """Count genotype codes over a cube of file and chromosome, pre-aggregating at the finest grain."""
    agg_exprs = _sums("n_variants", *CODE_COUNTS)
    base_counts = (
        _count_codes_per_variant(vcf, "chrom")
        .groupBy("file_id", "chrom")
        .agg(*agg_exprs)
    )
    grain = F.expr(
        "array('file_chrom', 'file', 'chrom', 'all')[int(grouping_id())] AS grain"
    )
    cube = base_counts.cube("file_id", "chrom").agg(grain, *agg_exprs)
    return cube.select("grain", "file_id", "chrom", "n_variants", *CODE_COUNTS)


def _count_call_starts(lines: DataFrame) -> DataFrame:
    calls = lines.selectExpr(
        *LINE_GROUP, "explode(split(string(substring(calls, 2)), '\t')) AS call"
    )
    return calls.groupBy(*LINE_GROUP, F.expr("left(call, 3) AS call_start")).agg(
        F.expr("count(*) AS n_calls"),
        F.expr(
            "count_if(octet_length(call) > 3 AND length(substring_index(call, ':', 1)) > 3) AS n_cut"
        ),
    )


def recode_audit(vcf: VcfFiles) -> DataFrame:
    """List each distinct call prefix with its default and unphased codes. `n_cut` counts truncated genotypes."""
    counts = vcf.summarise_variants(_count_call_starts, ["calls"])
    prefixes = counts.groupBy("call_start").agg(
        F.expr("count(DISTINCT file_id) AS n_files"), *_sums("n_calls", "n_cut")
    )
    code, unphased_code = (
        call_code(F.col("call_start"), unphased) for unphased in (False, True)
    )
    return prefixes.select(
        "call_start",
        code.alias("code"),
        unphased_code.alias("unphased_code"),
        "n_calls",
        "n_files",
        "n_cut",
    )


def estimate_marker_counts(vcf: VcfFiles) -> DataFrame:
    """Estimate distinct marker and file counts per chromosome. Only HyperLogLog sketches are shuffled."""
    variants = vcf.variants("chrom", "snp_id").filter("snp_id IS NOT NULL")
    return variants.groupBy("chrom").agg(
        F.expr("count(*) AS n_variants"),
        F.expr(
            f"hll_sketch_estimate(hll_sketch_agg(snp_id, {SKETCH_PRECISION})) AS approx_markers"
        ),
        F.expr(
            f"hll_sketch_estimate(hll_sketch_agg(file_id, {SKETCH_PRECISION})) AS approx_files"
        ),
    )


def image_cells(
    vcf: VcfFiles, sides: Sequence[int] = (IMAGE_SIZE, RESIDUAL_IMAGE_SIZE)
) -> DataFrame:
    """Compute each variant's image cell count and first and last cell, without exploding to one row per cell."""
    variants = vcf.variants("variant_ord", "snp_id", "n_variants").withColumn(
        "side", F.explode(F.lit(list(sides)))
    )
    cell_ranges = variants.selectExpr(
        "*",
        "IF(variant_ord < side * side, variant_ord, NULL) AS first_cell",
        "(side * side - 1 - first_cell) div n_variants + 1 AS n_cells",
        "first_cell + (n_cells - 1) * n_variants AS last_cell",
    )
    return cell_ranges.selectExpr(
        "file_id",
        "side",
        "variant_ord",
        "snp_id",
        "int(coalesce(n_cells, 0)) AS n_cells",
        "int(first_cell div side) AS first_row",
        "int(first_cell % side) AS first_col",
        "int(last_cell div side) AS last_row",
        "int(last_cell % side) AS last_col",
    )


def compute_panel_coverage(vcf: VcfFiles, panel: Panel) -> DataFrame:
    """Compare each file with a valid header to the panel, reporting missing, extra, duplicate and reordered markers."""
    variants = panel.place(
        vcf.variants("variant_ord", "snp_id", "ref_allele", "alt_allele")
    )
    markers = variants.groupBy("file_id", "position").agg(
        F.expr("count(*) AS n_on_panel"),
        F.expr("min(variant_ord) AS first_ord"),
        F.expr(
            "min_by(ref_allele != panel_ref OR alt_allele != panel_alt, variant_ord) AS other_alleles"
        ),
    )
    match_counts = markers.groupBy("file_id").agg(
        F.expr("count(*) AS n_found"),
        F.expr("sum(n_on_panel) AS n_on_panel"),
        F.expr("count_if(other_alleles) AS n_other_alleles"),
        F.expr("count_if(first_ord = position) AS n_in_place"),
    )
    files = vcf.files().table.filter("n_samples > 0").select("file_id", "n_variants")
    return (
        files.join(match_counts, "file_id", "left")
        .fillna(0)
        .selectExpr(
            "file_id",
            "n_variants",
            "n_found",
            f"{len(panel)} - n_found AS n_absent",
            "n_variants - n_on_panel AS n_extra",
            "n_on_panel - n_found AS n_repeated",
            "n_other_alleles",
            f"n_variants = {len(panel)} AND n_in_place = {len(panel)} AS same_layout",
        )
    )


def _compare_calls(left_col: str, right_col: str) -> Column:
    @F.arrow_udf("struct<n_shared int, n_equal int>")
    def compare_marks(left: pa.Array, right: pa.Array) -> pa.Array:
        left_marks = strings_to_matrix(left)
        right_marks = strings_to_matrix(right)
        both_called = is_called(left_marks) & is_called(right_marks)
        counts = [
            both_called.sum(1, np.int32),
            (both_called & (left_marks == right_marks)).sum(1, np.int32),
        ]
        return pa.StructArray.from_arrays(counts, ["n_shared", "n_equal"])

    return compare_marks(left_col, right_col)


def compute_concordance(vcf: VcfFiles, panel: Panel) -> DataFrame:
    """Compute concordance of each older occurrence of a sample with its latest, over panel markers called in both."""
    occurrences = genotypes.get_sample_occurrences(vcf)
    duplicate_samples = (
        occurrences.groupBy("sample_id")
        .agg(
            F.expr("max(struct(file_time, file_id)).file_id AS newest_file_id"),
            F.expr("count(*) AS n_files"),
        )
        .filter("n_files > 1")
        .drop("n_files")
    )
    sample_marks = stage(
        tiles.transpose(
            vcf, Lookup.of(duplicate_samples).join_to(occurrences, ["sample_id"]), panel
        )
    )
    latest_marks = sample_marks.filter("file_id = newest_file_id").selectExpr(
        "sample_id", "marks AS newest_marks"
    )
    pairs = Lookup.of(latest_marks).join_to(
        sample_marks.filter("file_id != newest_file_id"), ["sample_id"]
    )
    return pairs.withColumn(
        "agreement", _compare_calls("marks", "newest_marks")
    ).selectExpr(
        "sample_id",
        "file_id",
        "newest_file_id",
        "agreement.*",
        "try_divide(agreement.n_equal, agreement.n_shared) AS concordance",
    )
