"""Tests for keyed and append-only tables, the stores built on them, and the shared workspace."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import SparkRuntimeException
from support import assert_same_rows, collect_row_counts, run_sql

from seedcast.operators.stores import GenotypeStore
from seedcast.plans import (
    evaluation,
    genotypes,
    genotypes_sql,
    prediction,
    streams,
    traits,
)
from seedcast.plans.inputs import Inputs
from seedcast.storage import files, tables
from seedcast.storage.tables import AppendTable, KeyedTable
from seedcast.storage.workspace import shared_folder, stage, staging_scope, together


def make_key_value_df(spark, key_range, value_expr):
    return spark.range(*key_range).selectExpr(
        "id AS key", f"bigint({value_expr}) AS value"
    )


def test_replace_upserts_keys_across_compactions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "CHANGES_PER_COMPACTION", 2)
    table = KeyedTable(spark, str(tmp_path), ["key"])
    for step in range(5):
        table.replace(
            make_key_value_df(spark, (step, step + 2), step),
            sources=spark.range(step, step + 1),
        )
        assert dict(table.read().collect()) == {
            key: min(key, step) for key in range(step + 2)
        }
    assert (
        table.read_versioned().count() == 6
        and table.read_versioned("sources").count() == 5
    )
    assert collect_row_counts(table.unseen(spark.range(7), "id")) == {(5,): 1, (6,): 1}


def test_merging_one_key_reads_and_compacts_only_its_bucket(
    spark, tmp_path, monkeypatch
):
    def get_buckets(paths):
        return {Path(path).parent.name for path in paths}

    def sum_by_key(df):
        return df.groupBy("key").sum("value").toDF("key", "value")

    monkeypatch.setattr(tables, "CHANGES_PER_COMPACTION", 2)
    monkeypatch.setattr(tables, "BUCKET_BYTES", 40_000)
    table = KeyedTable(spark, str(tmp_path), ["key"])
    update_df = make_key_value_df(spark, (7, 8), 1)
    table.replace(make_key_value_df(spark, (0, 50_000), "id"))
    initial_files = set(table.read().inputFiles())
    key_buckets = get_buckets(table.read(update_df.select("key")).inputFiles())
    assert len(key_buckets) == 1 and len(get_buckets(initial_files)) >= 8
    for _ in range(2):
        table.merge(update_df, sum_by_key)
    assert (
        get_buckets(initial_files ^ set(table.read().inputFiles())) == key_buckets
        and table.read_versioned().count() == 50_000
    )
    assert collect_row_counts(table.read().filter("key != value")) == {(7, 9): 1}


def test_interrupted_write_leaves_table_unchanged(spark, tmp_path, monkeypatch):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.replace(make_key_value_df(spark, (0, 50), 1))
    initial_counts = collect_row_counts(table.read())
    with pytest.raises(SparkRuntimeException):
        table.replace(
            make_key_value_df(spark, (0, 50), "IF(id = 49, raise_error('lost'), 2)")
        )

    def raise_interrupt(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(files, "publish", raise_interrupt)
        table.replace(make_key_value_df(spark, (0, 50), 3))
    assert collect_row_counts(table.read()) == initial_counts
    table.replace(make_key_value_df(spark, (0, 1), 4))
    assert collect_row_counts(table.read(), "value") == {(4,): 1, (1,): 49}


def test_append_batch_is_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    for batch_id in (0, 0, 1, 1):
        table.append_batch(make_key_value_df(spark, (0, 1), batch_id), batch_id)
    assert collect_row_counts(table.read()) == {(0, 0): 1, (0, 1): 1}


def test_publish_does_not_overwrite_existing_file(spark, tmp_path):
    files.publish(spark, f"{tmp_path}/note", b"first")
    with pytest.raises(FileExistsError):
        files.publish(spark, f"{tmp_path}/note", b"second")
    assert files.read_bytes(spark, f"{tmp_path}/note") == b"first"


def test_genotype_store_merges_overlapping_and_out_of_order_batches(
    spark, odd_dir, tmp_path
):
    store = GenotypeStore(spark, str(tmp_path))
    updates_df = stage(store.offers(*Inputs(spark, odd_dir).vcf_and_panel()))
    for file_filter in ("file_id > 14", "file_id IN (1, 12, 17)", "file_id < 16"):
        store.merge(updates_df.filter(file_filter))
    assert_same_rows(
        store.read().toArrow(), run_sql(genotypes_sql.GENOTYPE_STORE_UPSERT, odd_dir)
    )


@pytest.mark.parametrize(
    "job",
    [
        genotypes.genotype_calls,
        traits.phenotype_upsert,
        streams.stream_trait_dictionaries,
        prediction.prediction_store_upsert,
        evaluation.evaluate_quantity_runs,
        evaluation.evaluate_quality_runs,
        evaluation.best_epoch_report,
    ],
)
def test_rerun_with_same_output_dir_returns_same_rows(spark, odd_dir, tmp_path, job):
    first_result = job(spark, odd_dir, str(tmp_path)).toArrow()
    assert_same_rows(job(spark, odd_dir, str(tmp_path)).toArrow(), first_result)


def test_staged_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    def get_file_path(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    outer_path = get_file_path(stage(spark.range(3)))
    with staging_scope(spark):
        (scoped_path,) = together(spark, lambda: get_file_path(stage(spark.range(3))))
        assert scoped_path.exists()
    assert outer_path.exists() and not scoped_path.exists()
    assert outer_path.is_relative_to(urlparse(shared_folder(spark)).path)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
