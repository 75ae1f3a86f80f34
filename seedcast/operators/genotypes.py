"""Per-sample genotypes, either in file order for model input or aligned to the marker panel for a cohort."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seedcast.functions.calls import EMPTY_CALL, encode_call_stripes, marks_to_codes
from seedcast.functions.tensors import IMAGE_SIZE
from seedcast.operators import tiles
from seedcast.operators.bounded import require_empty
from seedcast.operators.joins import Lookup
from seedcast.operators.panel import Panel
from seedcast.operators.vcf import VcfFiles, variant_ord
from seedcast.storage.workspace import stage

# Above this many calls, pruning files whose samples are all superseded is cheaper than encoding them.
CALLS_WORTH_PRUNING = 1 << 28


def model_inputs(
    vcf: VcfFiles, side: int = IMAGE_SIZE, samples: DataFrame | None = None
) -> DataFrame:
    """Return the image `codes` of each sample in its file's variant order. `samples` defaults to all samples."""
    if samples is None:
        samples = vcf.samples().select("file_id", "sample_ord", "sample_id")
    return tiles.transpose(vcf, samples, side * side).select(
        *samples.columns, marks_to_codes("marks").alias("codes")
    )


def transpose_to_samples(vcf: VcfFiles) -> DataFrame:
    """Transpose each block, then concatenate `marks` per file and `sample_ord`. Files without variants are omitted."""
    ordered_marks = F.expr(
        "array_join(sort_array(collect_list(struct(block, marks))).marks, '') AS marks"
    )
    return (
        tiles.transpose_blocks(vcf).groupBy("file_id", "sample_ord").agg(ordered_marks)
    )


def genotype_matrix(vcf: VcfFiles) -> DataFrame:
    """Return each sample with the `codes` of all variants in its file."""
    codes = marks_to_codes("coalesce(marks, '')").alias("codes")
    samples = (
        vcf.samples()
        .hint("shuffle_hash")
        .join(transpose_to_samples(vcf), ["file_id", "sample_ord"], "left")
    )
    return samples.select("file_id", "sample_ord", "sample_id", "n_variants", codes)


def get_sample_occurrences(vcf: VcfFiles) -> DataFrame:
    """Return one row per sample ID and file with variants, keeping the first column if an ID is duplicated."""
    samples = vcf.samples().filter("n_variants > 0")
    return samples.groupBy("sample_id", "file_id", "file_time").agg(
        F.expr("min(sample_ord) AS sample_ord")
    )


def genotyped_samples(vcf: VcfFiles) -> DataFrame:
    """Return each sample ID that has calls, with the number of files containing it."""
    return (
        get_sample_occurrences(vcf)
        .groupBy("sample_id")
        .agg(F.expr("count(*) AS n_files"))
    )


def panel_inputs(vcf: VcfFiles, panel: Panel) -> DataFrame:
    """Like `model_inputs`, but with `codes` in panel order, regardless of a file's variant order or extra markers."""
    samples = vcf.samples().select("file_id", "sample_ord", "sample_id")
    return tiles.transpose(vcf, samples, panel).select(
        *samples.columns, marks_to_codes("marks").alias("codes")
    )


def get_latest_sample_occurrences(vcf: VcfFiles) -> DataFrame:
    """Return each sample ID's latest file, its ordinal in that file, and the number of files containing it."""
    latest_expr = F.expr("max(struct(file_time, file_id, sample_ord)) AS newest")
    latest_samples = (
        get_sample_occurrences(vcf)
        .groupBy("sample_id")
        .agg(latest_expr, F.expr("count(*) AS n_files"))
    )
    return latest_samples.select(
        "sample_id", "newest.file_id", "newest.sample_ord", "n_files"
    )


def empty_call_count() -> Column:
    return F.expr(
        f"bigint(octet_length(marks) - octet_length(replace(marks, '{EMPTY_CALL}', ''))) AS n_empty"
    )


def cohort(vcf: VcfFiles, panel: Panel, count_empty: bool = False) -> DataFrame:
    """Return one row per sample ID, with panel-aligned `codes` from the latest file containing it.

    If `count_empty` is set, add `n_empty`, the number of codes that represent an empty call.
    """
    latest_samples = get_latest_sample_occurrences(vcf)
    if vcf.n_calls > CALLS_WORTH_PRUNING:
        latest_samples = stage(latest_samples)
        vcf = vcf.only(Lookup.of(latest_samples.select("file_id").distinct()))
    sample_marks = tiles.transpose(vcf, latest_samples, panel)
    n_absent = F.expr(f"{len(panel)} - n_found AS n_absent")
    count_cols = [n_absent, empty_call_count()] if count_empty else [n_absent]
    return sample_marks.select(
        "sample_id",
        "file_id",
        "n_files",
        *count_cols,
        marks_to_codes("marks").alias("codes"),
    )


def long_calls(vcf: VcfFiles, strict: bool = False) -> DataFrame:
    """Return one row per variant and sample. Samples are exploded last, after all joins and shuffles."""
    marks = F.posexplode(
        encode_call_stripes("calls", tiles.STRIPE_SAMPLES, vcf.unphased)
    ).alias("stripe", "marks")
    stripes = vcf.summarise_variants(
        lambda lines: lines.select("*", marks), ["snp_id", "calls"]
    )
    if strict:
        empty_calls = stripes.filter(f"contains(marks, '{EMPTY_CALL}')")
        require_empty(
            empty_calls.select("file_id", "line_no"), "some variants have an empty call"
        )
    ordered_ids = F.expr(
        "sort_array(collect_list(struct(sample_ord, sample_id))).sample_id AS sample_ids"
    )
    sample_lookup = Lookup.of(
        vcf.samples()
        .groupBy("file_id", tiles.stripe_index().alias("stripe"))
        .agg(ordered_ids)
    )
    indexed_stripes = (
        stripes.repartition(vcf.n_tasks, "file_id", "block", "stripe")
        .withColumn("variant_ord", variant_ord("stripe"))
        .select("file_id", "variant_ord", "snp_id", "stripe", "marks")
    )
    calls = (
        sample_lookup.join_to(indexed_stripes, ["file_id", "stripe"])
        .withColumn("codes", marks_to_codes("marks").cast("binary"))
        .selectExpr("*", "posexplode(sample_ids) AS (place, sample_id)")
    )
    sample_ord = f"stripe * {tiles.STRIPE_SAMPLES} + place AS sample_ord"
    code = "ascii(string(substring(codes, place + 1, 1))) - ascii('0') AS code"
    return calls.selectExpr(
        "file_id", "variant_ord", sample_ord, "snp_id", "sample_id", code
    )
