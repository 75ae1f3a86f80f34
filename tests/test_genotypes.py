import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from odd_tables import timestamp_for_day, header, variant, write_tables
from pyspark.ml.functions import array_to_vector
from support import build_reference_tensor, collect_row_counts, run_sql

from seedcast.errors import InputError
from seedcast.functions.calls import split_into_stripes, encode_calls
from seedcast.operators import tiles
from seedcast.operators.genotypes import genotype_matrix, model_inputs
from seedcast.operators.panel import Panel
from seedcast.operators.vcf import VcfFiles
from seedcast.plans import genotypes, genotypes_sql
from seedcast.plans.inputs import Inputs
from seedcast.sources.tables import SCHEMAS


def index_vcf_files(spark, files, **read_options):
    rows = [
        (file_id, line_no, line, timestamp_for_day(0))
        for file_id, lines in files.items()
        for line_no, line in enumerate(lines)
    ]
    return VcfFiles.index(
        spark.createDataFrame(rows, SCHEMAS["vcf_lines"]), **read_options
    )


def mark(call):
    genotype_codes = {"1/1": "1", "1|1": "1", "0/1": "2", "0|1": "2"}
    return genotype_codes.get(call[:3]) or {"": "_", ".": "."}.get(call[:1], "3")


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.text("01/|.:é", max_size=5), max_size=7), max_size=5),
    st.integers(1, 4),
)
def test_batch_encoding_matches_per_call_encoding(lines, width):
    batch = pa.array(
        ["unused", *("".join(f"\t{call}" for call in calls) for calls in lines)]
    )[1:]
    encoded_lines = ["".join(map(mark, calls)) for calls in lines]
    expected = [
        [line[start : start + width] for start in range(0, len(line), width)]
        for line in encoded_lines
    ]
    assert (
        split_into_stripes(*encode_calls(batch, unphased=False), width).to_pylist()
        == expected
    )


@pytest.mark.parametrize(
    ("unphased", "codes"), [(False, "1122333311333"), (True, "1122223311333")]
)
def test_calls_map_to_expected_codes(spark, unphased, codes):
    calls = [
        "1/1",
        "1|1",
        "0/1",
        "0|1",
        "1|0",
        "1/0",
        "0/0",
        "./.",
        "1/1:99",
        "1/10",
        "1",
        "NA",
        "",
    ]
    vcf = index_vcf_files(
        spark,
        {1: [header("s"), *(variant("c", 1, call) for call in calls)]},
        unphased=unphased,
    )
    assert genotype_matrix(vcf).first().codes == codes


def test_genotypes_are_truncated_to_image_size_across_blocks(
    spark, odd_dir, tight_limits
):
    full_matrix = run_sql(genotypes_sql.VCF_GENOTYPE_MATRIX, odd_dir).to_pylist()
    truncated_df = model_inputs(Inputs(spark, odd_dir).vcf(), side=2)
    assert set(collect_row_counts(truncated_df)) == {
        (row["file_id"], row["sample_ord"], row["sample_id"], row["codes"][:4])
        for row in full_matrix
    }


@pytest.mark.parametrize("side", [2, 3, 206])
def test_stored_tensors_read_back_as_floats(spark, odd_dir, tmp_path, side):
    genotypes.genotype_tensor_export(spark, odd_dir, str(tmp_path), side=side)
    stored_df = genotypes.read_tensors(spark, f"{tmp_path}/tensors/tensors1/tensors")
    assert dict(stored_df.dtypes)["tensor"] == "array<float>"
    matrix_pdf = run_sql(genotypes_sql.VCF_GENOTYPE_MATRIX, odd_dir).to_pandas()
    joined_pdf = (
        stored_df.toArrow()
        .to_pandas()
        .merge(matrix_pdf, on=["file_id", "sample_ord"], how="outer")
    )
    for tensor, codes in zip(joined_pdf.tensor, joined_pdf.codes):
        np.testing.assert_array_equal(
            tensor, build_reference_tensor(codes, side).ravel()
        )


def test_features_convert_to_spark_ml_vectors(spark, odd_dir):
    (vector,) = (
        genotypes.genotype_feature_vectors(spark, odd_dir)
        .select(array_to_vector("features"))
        .first()
    )
    assert (len(vector), vector.values.sum()) == (21, 14)


def test_matrix_run_writes_marker_order_and_quarantines_rejected_lines(
    spark, odd_dir, tmp_path
):
    genotypes.vcf_genotype_matrix(spark, odd_dir, str(tmp_path))
    markers_df, quarantine_df = (
        spark.read.parquet(f"{tmp_path}/matrix/matrix1/{name}")
        for name in ("markers", "quarantine")
    )
    snp_ids = [
        row.snp_id
        for row in markers_df.where("file_id = 1").orderBy("variant_ord").collect()
    ]
    assert snp_ids == [
        "c1_3",
        "c1_1",
        "c1_3",
        "##late_1",
        None,
        None,
        "C1_4",
        "#CHROM_POS",
    ]
    assert quarantine_df.count() == len(
        run_sql(genotypes_sql.VCF_REJECTED_LINES, odd_dir)
    )


def test_restaging_a_file_overwrites_only_its_calls(spark, tmp_path):
    vcf_lines = [header("s"), variant("c", 1, "1/1"), variant("c", 2, "1/1")]
    genotypes.stage_calls(
        index_vcf_files(spark, dict.fromkeys((1, 2, 3), vcf_lines)), str(tmp_path)
    )
    genotypes.stage_calls(
        index_vcf_files(spark, {2: [header("t"), variant("c", 1, "0/1")], 3: ["torn"]}),
        str(tmp_path),
    )
    call_counts = collect_row_counts(
        genotypes.read_calls(spark, str(tmp_path)), "file_id", "sample_id", "code"
    )
    assert call_counts == {(1, "s", 1): 2, (2, "t", 2): 1}


@pytest.mark.parametrize(
    "job", [genotypes.vcf_rejected_lines, genotypes.genotype_calls]
)
def test_strict_mode_fails_only_on_malformed_files(spark, odd_dir, tmp_path, job):
    with pytest.raises(InputError):
        job(spark, odd_dir, strict=True)
    valid_rows = [
        (1, line_no, line, timestamp_for_day(0))
        for line_no, line in enumerate([header("s"), "", variant("c", 1, "./.")])
    ]
    job(spark, write_tables(tmp_path, vcf_lines=valid_rows), strict=True)


def test_panel_from_vcf_includes_markers_from_all_files(spark):
    long_file = [
        header("s"),
        *(variant("c", pos, "1/1") for pos in (5, 2, 5, "", 9, 1)),
    ]
    short_file = [header("s"), variant("c", 7, "1/1"), variant("c", 2, "1/1")]
    vcf = index_vcf_files(spark, {1: long_file, 2: short_file, 3: [header("s")]})
    assert Panel.from_vcf(vcf).snp_ids == ["c_5", "c_2", "c_9", "c_1", "c_7"]


def test_panel_can_exceed_image_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tiles, "PANEL_TILE_CALLS", 200_000)
    lines = [
        header("a", "b", "c"),
        variant("c", 0, "1/1", "0/1", "0/0"),
        variant("c", 149_999, "0/1", "0/0", "1/1"),
    ]
    panel = [(f"c_{pos}", pos, "A", "G") for pos in range(150_000)]
    rows = [
        (1, line_no, line, timestamp_for_day(0)) for line_no, line in enumerate(lines)
    ]
    cohort_df = genotypes.cohort_genotypes(
        spark, write_tables(tmp_path, vcf_lines=rows, marker_panel=panel)
    )
    expected = {
        sample_id: end_codes[0] + "3" * 149_998 + end_codes[1]
        for sample_id, end_codes in zip("abc", ("12", "23", "31"))
    }
    assert dict(cohort_df.select("sample_id", "codes").collect()) == expected


def test_approx_marker_counts_are_within_tolerance(spark, medium_dir):
    exact_by_chrom = {
        row["chrom"]: row
        for row in run_sql(genotypes_sql.EXACT_MARKER_CENSUS, medium_dir).to_pylist()
    }
    approx_rows = genotypes.approx_marker_census(spark, medium_dir).collect()
    assert {row.chrom: row.n_variants for row in approx_rows} == {
        chrom: row["n_variants"] for chrom, row in exact_by_chrom.items()
    }
    for row in approx_rows:
        expected = (
            exact_by_chrom[row.chrom]["n_markers"],
            exact_by_chrom[row.chrom]["n_files"],
        )
        assert (row.approx_markers, row.approx_files) == pytest.approx(
            expected, rel=0.05, abs=2
        )
