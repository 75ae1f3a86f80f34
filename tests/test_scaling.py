"""Test the properties that jobs rely on at scale: shuffle contents, scan pruning and skew handling."""

import re
import tracemalloc

import pyarrow as pa
import pytest
from odd_tables import timestamp_for_day, header, variant
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F
from support import assert_same_rows, collect_row_counts, run_sql

from seedcast.errors import LimitError
from seedcast.functions.calls import encode_calls
from seedcast.operators import genotype_checks, genotypes, joins
from seedcast.operators.bounded import collect_bounded, local_frame
from seedcast.operators.joins import Lookup, prefilter_with_bloom, salted_join
from seedcast.operators.ordering import with_running_aggregates
from seedcast.operators.vcf import VcfFiles
from seedcast.plans import datasets, evaluation, genotypes_sql, prediction, traits
from seedcast.plans.inputs import Inputs
from seedcast.sources.tables import SCHEMAS


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_shuffle_input_columns(plan):
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where a third of the rows have key 0 and some have a null key."""
    return spark.range(6000).selectExpr(
        "id", "IF(id % 3 = 0, 0, nullif(id % 500, 7)) AS key"
    )


@pytest.mark.parametrize(
    ("operator", "n_python_steps"),
    [
        (genotypes.model_inputs, 2),
        (genotypes.genotype_matrix, 2),
        (genotypes.long_calls, 1),
        (genotype_checks.codes_per_marker, 1),
        (genotype_checks.codes_per_sample, 1),
        (genotype_checks.recode_audit, 0),
        (genotype_checks.image_cells, 0),
    ],
)
def test_variants_are_encoded_once_and_never_shuffled_as_text(
    spark, odd_dir, tight_limits, plan_of, operator, n_python_steps
):
    plan = plan_of(operator(Inputs(spark, odd_dir).vcf()))
    assert len(re.findall(r"\) (?:ArrowEvalPython|MapInArrow)", plan)) == n_python_steps
    shuffle_inputs = get_shuffle_input_columns(plan)
    assert shuffle_inputs and not any(
        columns & {"line", "calls"} for columns in shuffle_inputs
    )


def test_blocks_past_variant_limit_are_pruned_before_encoding_without_broadcast_index(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr("seedcast.operators.vcf.BLOCK_LINES", 10)
    lines = [header("s"), *(variant("c", pos, "1/1") for pos in range(999))]
    rows = [
        (1, line_no, line, timestamp_for_day(0)) for line_no, line in enumerate(lines)
    ]
    captured_dfs = []
    VcfFiles.index(local_frame(spark, rows, SCHEMAS["vcf_lines"])).summarise_variants(
        lambda df: captured_dfs.append(df) or df, ["calls"], first=16
    )
    assert captured_dfs[0].count() == 20


def test_epoch_batches_does_not_encode_calls(spark, odd_dir, monkeypatch):
    monkeypatch.delattr(VcfFiles, "summarise_variants")
    assert datasets.epoch_batches(spark, odd_dir).count()


def test_prediction_shuffles_and_scores_genotypes_once(spark, small_dir, plan_of):
    plan = plan_of(prediction.top_candidates(spark, small_dir))
    assert (
        sum(
            bool(columns & {"marks", "codes"})
            for columns in get_shuffle_input_columns(plan)
        )
        == 1
    )
    assert len(re.findall(r"\) ArrowEvalPython", plan)) == 1
    assert re.search(r"WindowGroupLimit\n.*\n.*Partial", plan)


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_dir, plan_of):
    assert "notes" not in plan_of(traits.trait_levels(spark, small_dir))
    assert "acid" not in plan_of(evaluation.epoch_macro_metrics(spark, small_dir))
    filtered_df = Inputs(spark, small_dir).vcf().between(3, 9).variants("snp_id")
    assert re.search(
        r"vcf_lines.*\nPushedFilters:.*LessThanOrEqual\(file_id,9\)",
        plan_of(filtered_df),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, tight_limits, how):
    right_df = spark.range(400).selectExpr("id div 2 AS key", "id AS value")
    assert collect_row_counts(
        salted_join(skewed, right_df, ["key"], how)
    ) == collect_row_counts(skewed.join(right_df, "key", how))


def test_salting_spreads_hot_key_across_partitions(spark, skewed, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 50)
    joined_df = salted_join(skewed, spark.range(500).toDF("key"), ["key"])
    assert (
        max(collect_row_counts(joined_df.select(F.spark_partition_id())).values())
        < 6000 / 4
    )


@pytest.mark.parametrize(("n_words", "most"), [(1, 10_000), (128, 400)])
def test_bloom_prefilter_has_no_false_negatives(spark, monkeypatch, n_words, most):
    monkeypatch.setattr(joins, "FILTER_WORDS", n_words)
    keys_df = spark.range(0, 10_000, 100)
    filtered_rows = collect_row_counts(
        prefilter_with_bloom(spark.range(10_000), keys_df, ["id"])
    )
    assert (
        collect_row_counts(keys_df) <= filtered_rows and filtered_rows.total() <= most
    )


def test_lookups_are_broadcast_by_measured_size(spark, skewed, plan_of):
    def get_join_plan(string_length):
        # Repeated strings compress well, so file size would underestimate the broadcast size.
        lookup = Lookup.of(
            spark.range(500).selectExpr(
                "id AS key", f"repeat('3', {string_length}) AS codes"
            )
        )
        return plan_of(lookup.join_to(skewed, ["key"]))

    assert "BroadcastHashJoin" in get_join_plan(10)
    assert "Broadcast" not in get_join_plan(100_000)


def test_running_aggregates_match_window_functions(skewed, tight_limits):
    df = skewed.filter("key IS NOT NULL").selectExpr(
        "key", "id - 3000 AS place", "id % 7 AS n", "hash(id) AS height"
    )
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = df.select(
        "place",
        F.zeroifnull(F.sum("n").over(preceding_window)),
        F.max("height").over(preceding_window),
    )
    actual_df = with_running_aggregates(
        df, ["key"], "place", sums=["n"], maxima=["height"]
    )
    assert collect_row_counts(
        actual_df, "place", "n_before", "height_before"
    ) == collect_row_counts(expected_df)


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(5), 5, "traits")) == 5
    with pytest.raises(LimitError):
        collect_bounded(spark.range(6), 5, "traits")


def test_task_retries_do_not_drop_or_duplicate_rows(spark, odd_dir, tight_limits):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    def inject_task_failure(df):
        return df.mapInArrow(fail_first_attempt, df.schema)

    inputs = Inputs(spark, odd_dir)
    vcf = VcfFiles.index(inject_task_failure(inputs.table("vcf_lines")))
    cohort = Lookup.of(inject_task_failure(genotypes.cohort(vcf, inputs.panel())))
    assert_same_rows(
        cohort.table.toArrow(), run_sql(genotypes_sql.COHORT_GENOTYPES, odd_dir)
    )


def test_encoding_wide_lines_uses_less_memory_than_input_size():
    calls = pa.array([b"\t1/1\t0|1\t\t./.\t0/0:12" * 200_000] * 4)
    tracemalloc.start()
    encoded, offsets = encode_calls(calls, unphased=False)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert encoded.tobytes() == b"12_.3" * 800_000 and offsets.tolist() == list(
        range(0, 4_000_001, 1_000_000)
    )
    assert peak_bytes < calls.nbytes


def test_arrow_batch_size_is_bounded_for_wide_lines(spark):
    session = spark.newSession()
    prefix_expr = f"IF(id = 0, '{header('s')}', '{variant('c', 1, '1/1')}')"
    columns = (
        "1L AS file_id",
        "id AS line_no",
        f"concat({prefix_expr}, repeat('\t0/1', 50000)) AS line",
    )
    vcf = VcfFiles.index(
        session.range(0, 120, 1, 1).selectExpr(
            *columns, "current_timestamp() AS received_at"
        )
    )
    batch_bytes_udf = F.arrow_udf(
        lambda calls: pa.array([calls.nbytes] * len(calls)), "bigint"
    )
    batch_sizes_df = vcf.summarise_variants(
        lambda df: df.withColumn("n_bytes", batch_bytes_udf("calls")), ["calls"]
    )
    assert batch_sizes_df.agg(F.max("n_bytes")).first()[0] < 8 << 20
