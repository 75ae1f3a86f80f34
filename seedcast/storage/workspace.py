"""Manage output folders and staging tables on storage shared by all executors."""

import re
import tempfile
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from seedcast.storage import files

_scope_folder: ContextVar[str | None] = ContextVar("staging_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`. Only a local session may leave that unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="seedcast-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/seedcast/{sc.applicationId}"


def output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return `out_dir` if set, otherwise a unique output path under the shared folder."""
    return out_dir or f"{shared_folder(spark)}/outputs/{uuid4().hex}"


def create_next_run_folder(
    spark: SparkSession, out_dir: str | None, run_type: str
) -> str:
    """Create `<out_dir>/<run_type>/<run_type><n>`, where n is the highest existing run number plus one, or 1."""
    parent = f"{output_folder(spark, out_dir)}/{run_type}"
    matches = (
        re.fullmatch(rf"{re.escape(run_type)}([0-9]+)", name)
        for name in files.names(spark, parent)
    )
    run_number = 1 + max((int(match[1]) for match in matches if match), default=0)
    while not files.claim(spark, f"{parent}/{run_type}{run_number}/_claimed"):
        run_number += 1
    return f"{parent}/{run_type}{run_number}"


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads from it. Fails if `path` already exists."""
    rows.write.parquet(path, partitionBy=list(partition_by) or None)
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return stored_df.select(*rows.columns) if partition_by else stored_df


def write_tables(
    folder: str, partition_by: Sequence[str] = (), **tables: DataFrame
) -> DataFrame:
    """Write each table to `<folder>/<name>` concurrently. Only the first (main) table is partitioned and returned."""
    (main_name, main_df), *other_tables = tables.items()
    writes = [partial(write_table, main_df, f"{folder}/{main_name}", partition_by)]
    writes += [
        partial(write_table, df, f"{folder}/{name}") for name, df in other_tables
    ]
    return together(main_df.sparkSession, *writes)[0]


def write_csv(rows: DataFrame, path: str) -> None:
    """Write CSV files with headers to a new folder, preserving leading and trailing whitespace."""
    rows.write.csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[None]:
    """Delete tables staged within this context on exit, so they do not accumulate in long-running applications."""
    with files.scratch_folder(spark, f"{shared_folder(spark)}/staged") as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def staging_path(spark: SparkSession) -> str:
    """Return a unique path that is deleted when the enclosing `staging_scope` exits, or else on application exit."""
    folder = _scope_folder.get() or files.create_temp_folder(
        spark, f"{shared_folder(spark)}/staged"
    )
    return f"{folder}/{uuid4().hex}"


def stage(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize `rows` as a staging table for reuse. Unlike a cache, the table survives executor loss."""
    return write_table(rows, staging_path(rows.sparkSession), partition_by)


def stage_with_metrics(
    rows: DataFrame, path: str | None = None, **metrics: str
) -> tuple[DataFrame, dict[str, int]]:
    """Stage `rows`, or write them to `path`, and sum each SQL expression in `metrics` in the same pass."""
    observation = Observation()
    aggregates = [
        F.expr(f"coalesce(sum(bigint({expr})), 0) AS {name}")
        for name, expr in metrics.items()
    ]
    stored_df = write_table(
        rows.observe(observation, *aggregates), path or staging_path(rows.sparkSession)
    )
    return stored_df, observation.get


def together(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, so straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
