"""Read and write training log files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedcast.operators.logs import LOG_KEYS
from seedcast.sources.text_files import (
    path_partition_value,
    path_part,
    read_lines,
    write_lines,
)


def read_logs(spark: SparkSession, path: str, line_sep: str | None = None) -> DataFrame:
    """Read a log file or directory tree as (experiment_id, folder, file_name, line_no, line, logged_at).

    Supports the `<experiment>/<folder>/<file_name>` layout and the partitioned layout written by `write_logs`. An
    experiment with a non-numeric name uses a hash of its path as its ID.
    """
    parsed_experiment_id = F.coalesce(
        path_partition_value("experiment_id"), path_part(3)
    ).try_cast("bigint")
    lines = read_lines(
        spark,
        path,
        line_sep,
        experiment_id=F.coalesce(
            parsed_experiment_id,
            F.xxhash64(F.regexp_replace("path", "/[^/]*/[^/]*$", "")),
        ),
        folder=F.coalesce(path_partition_value("folder"), path_part(2)),
        file_name=F.coalesce(path_partition_value("file_name"), path_part(1)),
    )
    return lines.selectExpr(*LOG_KEYS, "line_no", "line", "modified_at AS logged_at")


def as_log_lines(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    return read_logs(spark, source) if isinstance(source, str) else source


def write_logs(lines: DataFrame, path: str) -> None:
    """Deduplicate the rows and write one text file per log."""
    write_lines(lines.select(*LOG_KEYS, "line_no", "line").distinct(), LOG_KEYS, path)
