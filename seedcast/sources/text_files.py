"""Read and write text files as DataFrames of numbered lines."""

import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import chain, groupby, islice, pairwise
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seedcast.functions.arrow import get_byte_buffers, find_run_starts
from seedcast.operators.joins import Lookup
from seedcast.session import (
    DEFAULT_SPARK_CONF,
    default_settings,
    get_shuffle_partitions,
)
from seedcast.storage import files
from seedcast.storage.workspace import stage, staging_path, staging_scope

COPY_CHUNK_BYTES = 8 << 20
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
PART_NAME_TEMPLATE = "part-{:05d}.txt"
SPLIT_KEYS = ("path", "split_start")
# Number of chunks a task buffers to check whether an output file ends within its range partition.
MAX_BUFFERED_CHUNKS = 3
# Without these settings, Spark launches one task per listed folder and one for every few files it reads.
SMALL_FILE_SETTINGS = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism",
    "spark.sql.files.openCostInBytes",
)
# Output folders follow Hive-style partition naming.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_UNSAFE_PATH_CHARS = re.compile(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""")

FileLocation = tuple[FileSystem, str]
LineAggregator = Callable[[DataFrame], DataFrame]


def _with_fixed_splits(scan_df: DataFrame) -> DataFrame:
    """Pin a scan's input splits across queries, without persisting the rows or moving them out of the JVM.

    Otherwise each query recomputes the split boundaries from the number of active executors.
    """
    spark = scan_df.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(
            scan_df._jdf.javaRDD(), scan_df._jdf.schema()
        ),
        spark,
    )


def _number_rows_by_file(
    scan_df: DataFrame,
    output_col: str,
    path_columns: Mapping[str, Column],
    aggregator: LineAggregator | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return the numbered rows (or their aggregates), and the `path` and `path_columns` of each non-empty file."""
    with_metadata_df = scan_df.selectExpr(
        "*",
        "_metadata.file_path AS path",
        "_metadata.file_modification_time AS modified_at",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS scan_id",
    )
    df = _with_fixed_splits(with_metadata_df)
    if aggregator:
        df = stage(aggregator(df.withColumnRenamed("scan_id", output_col)))
        split_aggs = ("sum(n_lines) AS n_rows", "max(last_line) AS last_id")
        row_number_cols = {
            bound: F.expr(f"{bound} + shift") for bound in ("first_line", "last_line")
        }
    else:
        split_aggs = ("count(*) AS n_rows", "max(scan_id) AS last_id")
        row_number_cols = {output_col: F.expr("scan_id + shift")}
    splits_df = df.groupBy(*SPLIT_KEYS).agg(*map(F.expr, split_aggs))
    offset_expr = (
        "sum(n_rows) OVER (PARTITION BY path ORDER BY split_start) - last_id AS shift"
    )
    offsets = Lookup.of(
        splits_df.selectExpr("path", "split_start", offset_expr).withColumns(
            path_columns
        )
    )
    numbered_df = _join_split_offsets(df, offsets).withColumns(row_number_cols)
    return (
        numbered_df.drop("split_start", "scan_id", "shift"),
        offsets.table.select("path", *path_columns).distinct(),
    )


def _join_split_offsets(df: DataFrame, offsets: Lookup) -> DataFrame:
    """Join each split's row number offset to `df`.

    Paths dominate the size of `offsets`. If it is too large to broadcast, join on a hash of the split keys instead,
    provided there are no collisions.
    """
    keys = list(SPLIT_KEYS)
    if not offsets.fits_broadcast:
        hashed = Lookup.of(
            offsets.table.withColumn("split_hash", F.xxhash64(*keys)).drop(*keys)
        )
        if hashed.table.groupBy("split_hash").count().filter("count > 1").isEmpty():
            return hashed.join_to(
                df.withColumn("split_hash", F.xxhash64(*keys)), ["split_hash"]
            ).drop("split_hash")
    return offsets.join_to(df, keys)


def with_file_row_number(
    scan_df: DataFrame, output_col: str, /, **path_columns: Column
) -> DataFrame:
    """Add `path`, `modified_at` and a 1-based per-file row number named `output_col` to a file scan.

    Large files are read as splits in arbitrary order. A cumulative sum of the split row counts converts each row's
    position in its split to its position in the file, without sorting a file or moving it to a single partition.
    `path_columns` are evaluated once per split.
    """
    return _number_rows_by_file(scan_df, output_col, path_columns)[0]


def read_lines_and_paths(
    spark: SparkSession,
    path: str,
    line_end: str | None = None,
    aggregator: LineAggregator | None = None,
    **path_columns: Column,
) -> tuple[DataFrame, DataFrame]:
    """Return the output of `read_lines`, plus each file's `path` and `path_columns` without an extra scan.

    Numbering lines requires a separate scan. Callers that only need counts can avoid it by passing `aggregator`, whose
    output replaces the lines. It receives lines whose `line_no` is off by a constant per split (`SPLIT_KEYS`), and must
    return groups within each split, with `n_lines`, `first_line` and `last_line`. Every line must belong to exactly
    one group.
    """
    with default_settings(
        spark, {name: DEFAULT_SPARK_CONF[name] for name in SMALL_FILE_SETTINGS}
    ):
        scan_df = spark.read.text(path, lineSep=line_end, recursiveFileLookup=True)
        return _number_rows_by_file(
            scan_df.withColumnRenamed("value", "line"),
            "line_no",
            path_columns,
            aggregator,
        )


def read_lines(
    spark: SparkSession, path: str, line_end: str | None = None, **path_columns: Column
) -> DataFrame:
    """Read the lines of a file, glob or folder tree, with `line_no`, `path`, `modified_at` and `path_columns`.

    The line separator is LF, CRLF or CR unless `line_end` is set. Compression is inferred from the file extension;
    bzip2 files are splittable, gzip files are not.
    """
    return read_lines_and_paths(spark, path, line_end, **path_columns)[0]


def source_path_tables(df: DataFrame, key: str) -> dict[str, DataFrame]:
    """Return a `paths` table mapping each `key` to its source file, or no tables if `df` has no `path` column."""
    return {"paths": df.select(key, "path").distinct()} if "path" in df.columns else {}


def _write_file_atomically(
    location: FileLocation, folder: str, name: str, chunks: Iterable[bytes]
) -> None:
    """Write `chunks` to a temporary file, then rename it so readers never see a partial file."""
    fs, root = location
    temp_path = f"{root}/{folder}/_draft-{uuid4().hex}"
    fs.create_dir(f"{root}/{folder}")
    with fs.open_output_stream(temp_path) as stream:
        for chunk in chunks:
            stream.write(chunk)
    fs.move(temp_path, f"{root}/{folder}/{name}")


def _write_text(location: FileLocation, folder: str, chunks: Iterator[bytes]) -> None:
    first = next(chunks)
    bom = BYTE_ORDER_MARK.encode()
    # Readers strip a leading BOM, so content that starts with one needs a second BOM to round-trip.
    _write_file_atomically(
        location,
        folder,
        "lines.txt",
        chain([bom + first if first.startswith(bom) else first], chunks),
    )


def _read_parts(
    location: FileLocation, folder: str, part_numbers: Sequence[int]
) -> Iterator[bytes]:
    fs, root = location
    for part_number in part_numbers:
        with fs.open_input_stream(
            f"{root}/{folder}/{PART_NAME_TEMPLATE.format(part_number)}"
        ) as stream:
            while chunk := stream.read(COPY_CHUNK_BYTES):
                yield chunk


def _partition_folder_name(key: str, value: str | None) -> str:
    return f"{key}={_UNSAFE_PATH_CHARS.sub(lambda match: f'%{ord(match[0]):02X}', value) if value else HIVE_DEFAULT_PARTITION}"


def _text_chunks(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[str, bool, bytes]]:
    """Yield (folder, is last chunk of the task, bytes) for each run of lines with equal keys in the sorted batches."""
    for batch, next_batch in pairwise(chain(filter(len, batches), [None])):
        data, offsets = get_byte_buffers(batch["line"])
        starts = find_run_starts(
            *(batch[key].dictionary_encode("encode").indices.to_numpy() for key in keys)
        )
        for values, (start, end) in zip(
            batch.select(keys).take(starts).to_pylist(), pairwise([*starts, len(batch)])
        ):
            folder = "/".join(_partition_folder_name(*pair) for pair in values.items())
            yield folder, next_batch is None and end == len(batch), data[
                offsets[start] : offsets[end]
            ].tobytes()


def write_sorted_parts(
    df: DataFrame, keys: Sequence[str], path: str, final_path: str | None = None
) -> DataFrame:
    """Write each key's lines to a `<key>=<value>` folder as part files numbered in `line_no` order.

    Lines are range-partitioned, so large files are sorted in parallel. If `final_path` is set, small files that touch
    neither end of a partition are written there directly instead. Returns the `folder` and `number` of each part file.
    """
    spark, keys = df.sparkSession, list(keys)
    parts_uri, final_uri = (
        files.full_uri(spark, root) for root in (path, final_path or path)
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts_location = FileSystem.from_uri(parts_uri)
        final_location = FileSystem.from_uri(final_uri)
        partition_id = TaskContext.get().partitionId()
        for group_index, (folder, runs) in enumerate(
            groupby(_text_chunks(batches, keys), itemgetter(0))
        ):
            buffered = list(islice(runs, MAX_BUFFERED_CHUNKS))
            chunks = map(itemgetter(2), chain(buffered, runs))
            ends_partition = buffered[-1][1]
            if (
                final_path
                and group_index
                and len(buffered) < MAX_BUFFERED_CHUNKS
                and not ends_partition
            ):
                _write_text(final_location, folder, chunks)
            else:
                _write_file_atomically(
                    parts_location,
                    folder,
                    PART_NAME_TEMPLATE.format(partition_id),
                    chunks,
                )
                yield pa.record_batch({"folder": [folder], "number": [partition_id]})

    partitioned_df = df.select(*keys, "line_no", "line").repartitionByRange(
        get_shuffle_partitions(df), *keys, "line_no"
    )
    columns = [
        *(F.col(key).cast("string") for key in keys),
        F.concat_ws("", "line", F.lit("\n")).alias("line"),
    ]
    sorted_df = partitioned_df.sortWithinPartitions(*keys, "line_no").select(*columns)
    return stage(sorted_df.mapInArrow(write_partition, "folder string, number bigint"))


def write_lines(df: DataFrame, keys: Sequence[str], path: str) -> None:
    """Write each key's lines, LF-terminated and in `line_no` order, to a single file in a new `<key>=<value>` folder.

    Most files are written directly by the task that sorts them. The rest are concatenated from their part files, each
    by a single task.
    """
    spark = df.sparkSession
    if files.exists(spark, path) or not files.claim(spark, f"{path}/_claimed"):
        raise FileExistsError(path)
    with staging_scope(spark):
        parts_path = staging_path(spark)
        parts_df = write_sorted_parts(df, keys, parts_path, path)
        root_uris = files.full_uri(spark, parts_path), files.full_uri(spark, path)

        def concatenate_parts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            source, target = map(FileSystem.from_uri, root_uris)
            for batch in batches:
                for row in batch.to_pylist():
                    _write_text(
                        target,
                        row["folder"],
                        _read_parts(source, row["folder"], row["numbers"]),
                    )
                yield batch

        parts_by_folder = parts_df.repartition(
            get_shuffle_partitions(df), "folder"
        ).groupBy("folder")
        part_numbers_df = parts_by_folder.agg(
            F.expr("sort_array(collect_list(number)) AS numbers")
        )
        part_numbers_df.mapInArrow(concatenate_parts, part_numbers_df.schema).count()


def _unescape(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def path_part(index_from_end: int) -> Column:
    """Extract a component of `path`, counting from the end: 1 is the file name, 2 its parent folder, and so on."""
    return _unescape(F.expr(f"split_part(path, '/', {-index_from_end})"))


def path_partition_value(key: str) -> Column:
    """Extract the partition value that `write_lines` encoded in `path` for `key`, or null if there is none."""
    value = F.nullif(F.regexp_extract("path", rf".*/{key}=([^/]*)/", 1), F.lit(""))
    # The value is escaped twice: as a folder name and as a URI. Empty strings use Spark's default partition name.
    return F.replace(_unescape(_unescape(value)), F.lit(HIVE_DEFAULT_PARTITION))
