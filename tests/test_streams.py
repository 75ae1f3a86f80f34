"""Streaming jobs end the same whatever the order of arrival, repeats across batches, or failures."""

import shutil
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from support import assert_same_rows, collect_row_counts, run_sql

from seedcast.plans import streams, streams_sql
from seedcast.plans.inputs import Inputs
from seedcast.storage import files
from seedcast.storage.workspace import together
from seedcast.streaming.deliveries import (
    DictionaryPublisher,
    RequestServer,
    SheetMerger,
    VcfTotals,
)
from seedcast.streaming.monitors import CheckpointRegistry, EpochMonitor, LogFollower


@pytest.fixture
def inputs(spark, odd_dir):
    return Inputs(spark, odd_dir)


@pytest.fixture
def deliver_badly(monkeypatch):
    """Deliver a table in three arbitrary parts. The job dies in the second, just after a table took its rows."""
    publish = files.publish

    def publish_and_die(*arguments):
        publish(*arguments)
        raise OSError("power cut")

    def deliver(job, rows, repeats=False):
        part = F.pmod(F.xxhash64(*rows.columns), F.lit(3))
        job.deliver(rows.filter(part == 0))
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(files, "publish", publish_and_die)
            job.deliver(rows.filter(part == 1))
        job.deliver(rows.filter(part != 1 if repeats else part == 2))
        return job.read().toArrow()

    return deliver


def test_vcf_totals(spark, inputs, tmp_path, deliver_badly):
    totals = deliver_badly(VcfTotals(spark, str(tmp_path)), inputs.table("vcf_lines"))
    assert_same_rows(totals, run_sql(streams_sql.STREAM_VCF_INGEST, inputs.data_dir))


def test_a_late_line_can_give_or_take_a_valid_header(spark, inputs, tmp_path):
    job = VcfTotals(spark, str(tmp_path))
    lines = inputs.table("vcf_lines").filter("file_id IN (4, 8)")
    late = "file_id = 4 AND line_no = -19 OR file_id = 8 AND line LIKE '#CHROM%'"
    job.deliver(lines.filter(f"NOT ({late})"))
    assert collect_row_counts(job.read(), "file_id", "n_variants") == {(4, 1): 1}
    job.deliver(lines.filter(late))
    assert collect_row_counts(job.read(), "file_id", "n_variants") == {(8, 7): 1}


def test_requests_are_served_once(spark, inputs, tmp_path, deliver_badly):
    job = RequestServer(spark, str(tmp_path), *inputs.vcf_and_predictor())
    served = deliver_badly(job, inputs.table("predict_requests"), repeats=True)
    assert_same_rows(
        served, run_sql(streams_sql.STREAM_PREDICT_REQUESTS, inputs.data_dir)
    )
    reasons = dict(job.refused.read().groupBy("reason").count().collect())
    assert reasons == {
        "no_traits": 3,
        "no_file": 2,
        "bad_file": 1,
        "unknown_trait": 2,
        "no_model": 1,
    }


def test_sheets_count_once(spark, inputs, tmp_path, deliver_badly):
    job = SheetMerger(spark, str(tmp_path), inputs.roles())
    merged = deliver_badly(job, inputs.table("trait_sheets"), repeats=True)
    assert_same_rows(
        merged, streams.stream_sheet_upsert(spark, inputs.data_dir).toArrow()
    )
    assert set(collect_row_counts(job.store.quarantine.read()).values()) == {1}


def test_dictionaries(spark, inputs, tmp_path, deliver_badly):
    published = deliver_badly(
        DictionaryPublisher(spark, str(tmp_path), inputs.roles()),
        inputs.table("phenotypes"),
    )
    assert_same_rows(
        published, run_sql(streams_sql.STREAM_TRAIT_DICTIONARIES, inputs.data_dir)
    )


def test_epoch_figures_and_quarantine(spark, inputs, tmp_path, deliver_badly):
    job = EpochMonitor(spark, str(tmp_path), inputs.dictionary())
    figures = deliver_badly(job, inputs.table("test_outputs"), repeats=True)
    assert_same_rows(
        figures, run_sql(streams_sql.STREAM_EPOCH_METRICS, inputs.data_dir)
    )
    reasons = dict(
        spark.read.parquet(f"{tmp_path}/quarantine").groupBy("reason").count().collect()
    )
    assert reasons == {
        "unknown_trait": 1,
        "bad_truth": 2,
        "unknown_level": 4,
        "bad_output": 4,
        "wrong_output_count": 2,
    }


def test_checkpoint_registry(spark, inputs, tmp_path, deliver_badly):
    job = CheckpointRegistry(spark, str(tmp_path), inputs.roles())
    registry = deliver_badly(job, inputs.table("epoch_history"), repeats=True)
    assert_same_rows(
        registry, run_sql(streams_sql.STREAM_BEST_CHECKPOINT, inputs.data_dir)
    )


def test_log_progress(spark, inputs, tmp_path, deliver_badly):
    progress = deliver_badly(
        LogFollower(spark, str(tmp_path), inputs.roles()),
        inputs.table("log_lines"),
        repeats=True,
    )
    assert_same_rows(
        progress, run_sql(streams_sql.STREAM_LOG_PROGRESS, inputs.data_dir)
    )


def test_a_second_backfill_adds_rows_with_earlier_and_equal_times(
    spark, odd_dir, tmp_path
):
    streamed = {
        streams.stream_vcf_ingest: ("vcf_lines", "received_at"),
        streams.stream_predict_requests: ("predict_requests", "requested_at"),
        streams.stream_sheet_upsert: ("trait_sheets", "received_at"),
        streams.stream_trait_dictionaries: ("phenotypes", "recorded_at"),
        streams.stream_epoch_metrics: ("test_outputs", "logged_at"),
        streams.stream_best_checkpoint: ("epoch_history", "logged_at"),
        streams.stream_log_progress: ("log_lines", "logged_at"),
    }

    def backfill_twice(job, table, time):
        partial_dir = shutil.copytree(odd_dir, tmp_path / table)
        out_dir = str(tmp_path / job.__name__)
        latest_first = pq.read_table(f"{odd_dir}/{table}.parquet").sort_by(
            [(time, "descending")]
        )
        pq.write_table(latest_first[::2], partial_dir / f"{table}.parquet")
        before = job(spark, str(partial_dir), out_dir).toArrow()
        after = job(spark, odd_dir, out_dir).toArrow()
        sql = getattr(streams_sql, job.__name__.upper(), None)
        assert_same_rows(
            after, run_sql(sql, odd_dir) if sql else job(spark, odd_dir).toArrow()
        )
        assert sorted(map(str, before.to_pylist())) != sorted(
            map(str, after.to_pylist())
        )

    together(
        spark,
        *[partial(backfill_twice, job, *source) for job, source in streamed.items()],
    )
