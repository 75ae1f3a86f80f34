"""Jobs that read, validate, encode and store incoming genotype data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedcast.functions import tensors
from seedcast.operators import genotype_checks, genotypes
from seedcast.operators.bounded import require_empty
from seedcast.operators.joins import Lookup
from seedcast.operators.stores import GenotypeStore, split_by_month
from seedcast.operators.vcf import VcfFiles, variant_list
from seedcast.plans.inputs import Inputs
from seedcast.sources.text_files import source_path_tables
from seedcast.sources.vcf import as_vcf_lines, read_vcf_and_paths, write_vcf
from seedcast.storage.tables import AppendTable
from seedcast.storage.workspace import (
    create_next_run_folder,
    output_folder,
    write_table,
    write_tables,
)

CHANNEL_COLUMNS = ("channel_1", "channel_2", "channel_3")


def scan_vcf_folder(
    spark: SparkSession,
    path: str,
    out_dir: str | None = None,
    line_end: str | None = None,
) -> DataFrame:
    """Write a validation report with one row per VCF file on disk. Empty files are omitted."""
    line_counts, file_listing = read_vcf_and_paths(spark, path, line_end, tallied=True)
    file_statuses = VcfFiles.index(line_counts, tallied=True).files()
    report = file_statuses.table.withColumnRenamed("header_no", "header_at").drop(
        "file_time"
    )
    return write_tables(
        create_next_run_folder(spark, out_dir, "check"),
        report=report,
        **source_path_tables(file_listing, "file_id"),
    )


def vcf_folder_scan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export `vcf_lines` as VCF text files and build a validation report from the exported files only."""
    run_dir = create_next_run_folder(spark, out_dir, "export")
    write_vcf(Inputs(spark, data_dir).table("vcf_lines"), f"{run_dir}/vcf")
    return scan_vcf_folder(spark, f"{run_dir}/vcf", run_dir, line_end="\n")


def vcf_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's samples with their header position and the number of files containing that sample ID."""
    samples = Inputs(spark, data_dir).vcf().samples()
    file_counts = Lookup.of(
        samples.groupBy("sample_id").agg(F.expr("count(DISTINCT file_id) AS n_files"))
    )
    samples_with_counts = file_counts.join_to(samples, ["sample_id"])
    return samples_with_counts.select(
        "file_id", "sample_ord", "sample_name", "sample_id", "n_files"
    )


def vcf_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's variants with their ordinal, marker ID and fixed VCF fields."""
    return variant_list(Inputs(spark, data_dir).vcf())


def vcf_rejected_lines(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Quarantine lines that cannot be parsed as variants. In strict mode, fail after writing if there are any."""
    rejected = Inputs(spark, data_dir).vcf().rejected_lines()
    quarantine = write_table(
        rejected, f"{create_next_run_folder(spark, out_dir, 'check')}/quarantine"
    )
    if strict:
        require_empty(quarantine, "some VCF lines are rejected")
    return quarantine


def store_genotype_matrix(
    spark: SparkSession,
    source: str | DataFrame,
    out_dir: str | None = None,
    **reading: bool,
) -> DataFrame:
    """Write a sample-major genotype matrix from VCF files or lines, plus each file's marker order and rejected lines.

    Options in `reading` are forwarded to `VcfFiles.index`.
    """
    vcf = VcfFiles.index(as_vcf_lines(spark, source), **reading)
    return write_tables(
        create_next_run_folder(spark, out_dir, "matrix"),
        matrix=genotypes.genotype_matrix(vcf),
        markers=vcf.variants("variant_ord", "snp_id"),
        quarantine=vcf.rejected_lines(),
        **source_path_tables(vcf.lines, "file_id"),
    )


def vcf_genotype_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the genotype matrix: one row per file and sample, with one code per variant in file order."""
    return store_genotype_matrix(
        spark, Inputs(spark, data_dir).table("vcf_lines"), out_dir
    )


def stage_calls(vcf: VcfFiles, path: str, strict: bool = False) -> None:
    """Append the calls in `vcf` to the table at `path`, superseding any previously staged for the same files."""
    table = AppendTable(vcf.lines.sparkSession, path)
    table.append(
        genotypes.long_calls(vcf, strict), sources=vcf.files().table.select("file_id")
    )


def read_calls(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest staged version of each file's genotype calls."""
    table = AppendTable(spark, path)
    if table.version == 1:
        return table.read()
    file_versions = table.read_versioned("sources").selectExpr(
        "*", "max(version) OVER (PARTITION BY file_id) AS newest"
    )
    superseded = Lookup.of(file_versions.filter("version < newest").drop("newest"))
    return superseded.join_to(
        table.read_versioned(), ["file_id", "version"], "left_anti"
    ).select(table.read().columns)


def genotype_calls(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Stage all files in long format, with one code per variant and sample. Strict mode fails on an empty call."""
    path = f"{output_folder(spark, out_dir)}/calls"
    stage_calls(Inputs(spark, data_dir).vcf(), path, strict)
    return read_calls(spark, path)


def genotype_tensor_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    side: int = tensors.IMAGE_SIZE,
) -> DataFrame:
    """Write each sample's input tensor and return the channel sums and MD5 checksum of the stored data.

    Each channel is stored as one period of its repeating bit pattern, which is lossless and far smaller than the image.
    """
    samples = genotypes.model_inputs(Inputs(spark, data_dir).vcf(), side)
    encoded = samples.withColumns(
        {
            "side": F.lit(side),
            **dict(zip(CHANNEL_COLUMNS, tensors.channel_bits("codes"))),
        }
    )
    stored = write_table(
        encoded.drop("codes"),
        f"{create_next_run_folder(spark, out_dir, 'tensors')}/tensors",
    )
    channels = [F.col(name) for name in CHANNEL_COLUMNS]
    channel_sums = [
        tensors.count_image_ones(bits, side).alias(f"ones_{i}")
        for i, bits in enumerate(channels, 1)
    ]
    digest = F.md5(tensors.tensor_bits(channels, side)).alias("tensor_md5")
    return stored.select("file_id", "sample_ord", "sample_id", *channel_sums, digest)


def read_tensors(spark: SparkSession, path: str) -> DataFrame:
    """Read stored tensors into a `tensor` column of 3 * side * side floats in channel-first, row-major order."""
    bits = tensors.tensor_bits([F.col(name) for name in CHANNEL_COLUMNS], F.col("side"))
    return (
        spark.read.parquet(path)
        .withColumn("tensor", tensors.bits_to_floats(bits))
        .drop(*CHANNEL_COLUMNS)
    )


def variant_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count genotype codes and missing calls per marker across all files."""
    return genotype_checks.codes_per_marker(Inputs(spark, data_dir).vcf())


def sample_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count genotype codes and missing calls per sample to detect failed samples before scoring."""
    return genotype_checks.codes_per_sample(Inputs(spark, data_dir).vcf())


def call_recode_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how raw calls map to genotype codes and how ignoring phase would change the mapping."""
    return genotype_checks.recode_audit(Inputs(spark, data_dir).vcf())


def genotype_code_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count genotype codes by file and chromosome, with subtotals and a grand total."""
    return genotype_checks.count_codes_by_file_and_chromosome(
        Inputs(spark, data_dir).vcf()
    )


def approx_marker_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct markers per chromosome to size a merged matrix."""
    return genotype_checks.estimate_marker_counts(Inputs(spark, data_dir).vcf())


def tensor_cell_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each variant to its image cells for both model input sizes, showing repeated and truncated markers."""
    return genotype_checks.image_cells(Inputs(spark, data_dir).vcf())


def panel_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each file against the marker panel, since models identify markers only by position."""
    return genotype_checks.compute_panel_coverage(
        *Inputs(spark, data_dir).vcf_and_panel()
    )


def sample_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare samples genotyped in multiple files with their latest calls to detect sample swaps before merging."""
    return genotype_checks.compute_concordance(*Inputs(spark, data_dir).vcf_and_panel())


def cohort_genotypes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge all files into a panel-aligned matrix with one row per sample ID and write it for training."""
    return write_table(
        Inputs(spark, data_dir).cohort(),
        f"{create_next_run_folder(spark, out_dir, 'cohort')}/cohort",
    )


def genotype_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the cohort as three-channel feature vectors for model fitting, without tiling them into an image."""
    return (
        Inputs(spark, data_dir)
        .cohort()
        .select("sample_id", tensors.feature_vector("codes").alias("features"))
    )


def genotype_store_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert monthly batches into the genotype store, keeping the latest non-missing call per sample and marker.

    The last batch is merged twice to simulate redelivery after a lost acknowledgement.
    """
    store = GenotypeStore(spark, f"{output_folder(spark, out_dir)}/genotypes")
    batches = split_by_month(
        store.offers(*Inputs(spark, data_dir).vcf_and_panel()), "file_time"
    )
    for batch in (*batches, batches[-1]):
        store.merge(batch)
    return store.read()
