"""Read and write VCF text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedcast.operators.vcf import count_lines_by_block
from seedcast.sources.text_files import (
    SPLIT_KEYS,
    path_partition_value,
    read_lines_and_paths,
    write_lines,
)


def read_vcf(spark: SparkSession, path: str, line_sep: str | None = None) -> DataFrame:
    """Read a VCF file, glob or folder as (file_id, line_no, line, received_at, path).

    `file_id` comes from a `file_id=<n>` partition folder, falling back to a hash of the path. `received_at` is the
    file's modification time.
    """
    return read_vcf_and_paths(spark, path, line_sep)[0]


def _count_lines_by_split(lines: DataFrame) -> DataFrame:
    counts_df = count_lines_by_block(
        lines.withColumnRenamed("modified_at", "received_at"), SPLIT_KEYS
    )
    return counts_df.withColumn("block", F.col("split_start"))


def read_vcf_and_paths(
    spark: SparkSession,
    path: str,
    line_sep: str | None = None,
    *,
    tallied: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Return the output of `read_vcf`, plus each file's `path` and `file_id`.

    If `tallied` is set, scan the files only once and return `count_lines_by_block` rows, with one block per split.
    """
    file_id = F.coalesce(
        path_partition_value("file_id").try_cast("bigint"), F.xxhash64("path")
    )
    if tallied:
        return read_lines_and_paths(
            spark, path, line_sep, _count_lines_by_split, file_id=file_id
        )
    lines_df, paths_df = read_lines_and_paths(spark, path, line_sep, file_id=file_id)
    return (
        lines_df.selectExpr(
            "file_id", "line_no", "line", "modified_at AS received_at", "path"
        ),
        paths_df,
    )


def as_vcf_lines(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    return read_vcf(spark, source) if isinstance(source, str) else source


def write_vcf(lines: DataFrame, path: str) -> None:
    """Write one text file per `file_id`, in partition folders from which `read_vcf` can recover the IDs."""
    write_lines(lines, ["file_id"], path)
