import gzip
from collections import Counter

import pytest
from odd_tables import timestamp_for_day, header, sheet_rows, variant, write_tables
from support import collect_row_counts

from seedcast.errors import InputError
from seedcast.operators.logs import QUANTITY_FOLDER
from seedcast.operators.traits import TraitRoles
from seedcast.operators.vcf import VcfFiles
from seedcast.plans import genotypes, logs, traits
from seedcast.plans.inputs import Inputs
from seedcast.sources.text_files import (
    path_partition_value,
    read_lines,
    read_lines_and_paths,
    write_lines,
    write_sorted_parts,
)
from seedcast.sources.trait_files import read_trait_csv
from seedcast.sources.vcf import read_vcf_and_paths


@pytest.fixture
def tiny_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", 700)
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, tiny_splits):
    lines_by_file = {
        name: [f"{name} {i} " + "x" * (i % 7 * 150) for i in range(n_lines)]
        for name, n_lines in [("a", 30), ("b", 3)]
    }
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_text("\n".join(lines))
    lines_df = read_lines(spark, str(tmp_path))
    assert lines_df.rdd.getNumPartitions() > 10
    expected = Counter(
        pair for lines in lines_by_file.values() for pair in enumerate(lines, 1)
    )
    assert collect_row_counts(lines_df, "line_no", "line") == expected
    assert lines_df.filter("line LIKE 'a 28 %'").first().line_no == 29


def test_line_numbers_are_stable_when_split_size_changes(spark, tmp_path, tiny_splits):
    """Split size can change on a cluster because it depends on the number of active executors."""
    (tmp_path / "lines").write_text(
        "\n".join(str(line_no) for line_no in range(1, 1001))
    )
    lines_df = read_lines(spark, str(tmp_path))
    spark.conf.set("spark.sql.files.maxPartitionBytes", 900)
    assert collect_row_counts(lines_df, "line_no", "line") == Counter(
        (line_no, str(line_no)) for line_no in range(1, 1001)
    )


def test_large_text_is_sorted_in_parallel_and_merged_into_one_file(spark, tmp_path):
    lines_df = spark.range(5000).selectExpr(
        "'a/b %' AS name", "-id AS line_no", "concat('\ufeff', id) AS line"
    )
    write_sorted_parts(lines_df, ["name"], f"{tmp_path}/parts")
    assert len(list(tmp_path.glob("parts/*/*.txt"))) == 8
    write_lines(lines_df, ["name"], f"{tmp_path}/whole")
    assert len(list(tmp_path.glob("whole/*/*"))) == 1
    actual_df = read_lines(
        spark, f"{tmp_path}/whole", name=path_partition_value("name")
    )
    assert collect_row_counts(
        actual_df.selectExpr("name", "line_no - 5000", "line")
    ) == collect_row_counts(lines_df)


def test_read_lines_materializes_only_split_offsets(spark, tmp_path):
    (tmp_path / "lines").write_text("first\nsecond")
    parquet_paths = [
        path
        for path in read_lines(spark, str(tmp_path)).inputFiles()
        if path.endswith(".parquet")
    ]
    assert spark.read.parquet(*parquet_paths).columns == [
        "path",
        "split_start",
        "shift",
    ]


def test_reads_gzip_and_crlf_vcf_files(spark, tmp_path):
    lines = [
        "##fileformat=VCFv4.3",
        header("a", "b"),
        variant("c", 1, "1/1", "0/1"),
        variant("c", 2, "0/0", "1|1"),
    ]
    (tmp_path / "plain +1.vcf").write_bytes("\r\n".join(lines).encode())
    (tmp_path / "packed.vcf.gz").write_bytes(gzip.compress("\n".join(lines).encode()))
    matrix_df = genotypes.store_genotype_matrix(
        spark, f"{tmp_path}/*.vcf*", str(tmp_path), strict=True
    )
    assert collect_row_counts(matrix_df, "sample_id", "codes") == {
        ("a", "13"): 2,
        ("b", "21"): 2,
    }
    paths = dict(spark.read.parquet(f"{tmp_path}/matrix/matrix1/paths").collect())
    assert {paths[row.file_id].rpartition("/")[2] for row in matrix_df.collect()} == {
        "plain%20+1.vcf",
        "packed.vcf.gz",
    }


def test_folder_report_scans_input_once(spark, tmp_path):
    def get_bytes_read():
        return (
            spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics()
            .get("file")
            .getLong("bytesRead")
        )

    path = tmp_path / "long.vcf"
    path.write_text(
        "\n".join([header(*"s" * 200), *[variant("c", 1, *["0/1"] * 200)] * 10_000])
    )
    assert spark.read.text(str(path)).count() == 10_001
    baseline_bytes = get_bytes_read()
    report_df = genotypes.scan_vcf_folder(spark, str(path))
    assert 1 <= (get_bytes_read() - baseline_bytes) / path.stat().st_size < 1.5
    assert collect_row_counts(report_df.drop("file_id")) == {
        ("ok", 10_001, 1, 200, 10_000, 0): 1
    }


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_folder_report_matches_vcf_index_summary(
    spark, tmp_path, tiny_splits, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("seedcast.operators.joins.BROADCAST_BYTES", broadcast_bytes)
    # The malformed content in these files is synthetic test data.
    body = [
        variant("c", 1, "1/1"),
        "",
        "torn",
        variant("c", 2, "0/1", "0/0"),
        "##late",
        header("s"),
    ] * 20
    file_contents = {
        "file_id=1/late header.vcf": "\n".join(
            ["##" + "x" * 90, ""] * 30 + [header("s"), *body]
        ),
        "file_id=2/one.vcf": "\r\n".join([header("s"), *body]),
        "file_id=2/same id.vcf": "\n".join([header("s"), *body[:9]]),
        "file_id=2/empty.vcf": "",
        "bad header.vcf": "\n".join(body),
        "no header.vcf": "\n\n##only\n",
        "packed.vcf.gz": "\ufeff" + header("s", "s"),
    }
    for name, text in file_contents.items():
        path = tmp_path / "in" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(
            gzip.compress(text.encode()) if path.suffix == ".gz" else text.encode()
        )
    report_df = genotypes.scan_vcf_folder(spark, f"{tmp_path}/in", str(tmp_path))
    lines_df, paths_df = read_vcf_and_paths(spark, f"{tmp_path}/in")
    assert collect_row_counts(report_df) == collect_row_counts(
        VcfFiles.index(lines_df).files().table.drop("file_time")
    )
    assert report_df.count() == 5 and (
        1,
        "ok",
        181,
        61,
        1,
        40,
        60,
    ) in collect_row_counts(report_df)
    assert collect_row_counts(
        spark.read.parquet(f"{tmp_path}/check/check1/paths")
    ) == collect_row_counts(paths_df, "file_id", "path")


def test_folder_report_counts_exported_null_and_duplicate_lines(spark, tmp_path):
    variant_line = variant("c", 1, "1/1")
    rows = [
        (1, None, None),
        (1, 1, header("s")),
        (1, 2, variant_line),
        (1, 2, variant_line),
        (None, 1, header("s")),
    ]
    report_df = genotypes.vcf_folder_scan(
        spark,
        write_tables(
            tmp_path, vcf_lines=[(*row, timestamp_for_day(0)) for row in rows]
        ),
    )
    assert collect_row_counts(report_df.drop("file_id")) == {
        ("ok", 4, 2, 1, 2, 0): 1,
        ("no_variants", 1, 1, 1, 0, 0): 1,
    }


def test_trait_csv_is_typed_by_role_and_numbered_in_file_order(
    spark, tmp_path, tiny_splits
):
    # The second byte of the first character is a backslash in GBK.
    raw_levels = ["乗", '"褐, ""色"""', "NA", " x "]
    records = [
        f"{i:04d},{raw_levels[i % 4]},other,{i if i % 5 else '4d'}" for i in range(200)
    ]
    path = tmp_path / "traits.csv"
    path.write_bytes("\r\n".join(["acid,花.色,unused,starch", *records]).encode("gbk"))
    records_df = read_trait_csv(
        spark, str(path), TraitRoles(("starch", "absent"), ("花.色",))
    ).records
    assert records_df.dtypes == [
        ("record_id", "bigint"),
        ("acid", "string"),
        ("starch", "double"),
        ("花.色", "string"),
    ]
    expected_levels = ["乗", '褐, "色"', None, " x "]
    assert set(collect_row_counts(records_df)) == {
        (i + 1, f"{i:04d}", float(i) if i % 5 else None, expected_levels[i % 4])
        for i in range(200)
    }
    labels_df = traits.convert_traits(spark, str(path), TraitRoles((), ("花.色",)))
    assert collect_row_counts(
        labels_df.filter("record_id < 6"), "record_id", "label"
    ).keys() == {(1, 0), (2, 1), (4, 2), (5, 0)}


@pytest.mark.parametrize(
    "note", ['"line one\nline two, more, x"', '"one line, ""quoted"""', 'a 5" pod']
)
def test_trait_csv_parses_multiline_fields_and_quarantines_ragged_records(
    spark, tmp_path, note
):
    lines = [
        "acid,notes,petal,starch",
        f"a,{note},红,1",
        "b,,white,2,surplus",
        "c,short",
        "",
        "d,,white,3",
        "e,,,",
    ]
    (tmp_path / "traits.csv").write_bytes("\n".join(lines).encode("gbk"))
    labels_df = traits.convert_traits(
        spark,
        f"{tmp_path}/traits.csv",
        TraitRoles(("starch",), ("petal",)),
        str(tmp_path),
    )
    assert collect_row_counts(labels_df, "record_id", "acid", "label") == {
        (1, "a", 0): 2,
        (4, "d", 1): 2,
    }
    ragged_rows = spark.read.parquet(
        f"{tmp_path}/convert/convert1/ragged_records"
    ).collect()
    assert {row.record_id: row.record.strip() for row in ragged_rows} == {
        2: lines[2],
        3: lines[3],
    }


def test_trait_level_can_contain_newline(spark, tmp_path):
    path = tmp_path / "traits.csv"
    path.write_bytes('acid,petal\na,"褐\n色"\nb,x\n'.encode("gbk"))
    records_df = read_trait_csv(spark, str(path), TraitRoles((), ("petal",))).records
    assert set(collect_row_counts(records_df)) == {(1, "a", "褐\n色"), (2, "b", "x")}


def test_trait_csv_requires_acid_column(spark, tmp_path):
    (tmp_path / "traits.csv").write_text("id,starch\na,1\n")
    with pytest.raises(InputError):
        read_trait_csv(spark, str(tmp_path / "traits.csv"), TraitRoles(("starch",)))


def test_sheet_ingestion_from_folder_matches_ingestion_from_bytes(
    spark, odd_dir, tmp_path
):
    for sheet_id, content, _ in sheet_rows():
        (tmp_path / f"{sheet_id}.csv").write_bytes(content)
    ingested_df = traits.ingest_sheets(
        spark, str(tmp_path), Inputs(spark, odd_dir).roles()
    )
    assert collect_row_counts(ingested_df.drop("sheet_id")) == collect_row_counts(
        traits.trait_sheet_ingest(spark, odd_dir).drop("sheet_id")
    )


def test_reads_logs_from_plain_directory_tree(spark, tmp_path):
    log_dir = tmp_path / "12" / QUANTITY_FOLDER
    log_dir.mkdir(parents=True)
    for size in (2000, 5000):
        body = [f"epoch 1 of d1 | a:1,b:2,r:0.{size}", "epoch 1 of rd1 | a:3,b:4,r:0.9"]
        (log_dir / f"{size}_out.txt").write_text(
            "\n".join(["starting"] * 16 + body + ["done"] * 2)
        )
    comparison_df = logs.compare_curves(
        spark, str(tmp_path), ["d1"], QUANTITY_FOLDER
    ).filter("metric = 'r'")
    assert set(collect_row_counts(comparison_df)) == {
        (12, "d1", 1, "r", 0.2, 0.5, None, None, 0.6)
    }
    substring_match_df = logs.report_curves(
        spark, str(log_dir / "2000_out.txt"), ["d1"], QUANTITY_FOLDER, whole_words=False
    )
    assert set(collect_row_counts(substring_match_df, "epoch", "r")) == {
        (1, 0.2),
        (2, 0.9),
    }


def test_many_small_files_are_written_once_and_read_in_few_partitions(spark, tmp_path):
    lines_df = spark.range(3000).selectExpr(
        "string(id div 5) AS name", "id % 5 + 1 AS line_no", "string(id) AS line"
    )
    parts_df = write_sorted_parts(
        lines_df, ["name"], f"{tmp_path}/parts", f"{tmp_path}/some"
    )
    assert parts_df.count() == len(list(tmp_path.glob("parts/*/*.txt"))) <= 16
    write_lines(lines_df, ["name"], f"{tmp_path}/all")
    session = spark.newSession()
    session.conf.unset("spark.sql.files.openCostInBytes")
    session.conf.set("spark.sql.files.maxPartitionBytes", "16m")
    actual_df, paths_df = read_lines_and_paths(
        session, f"{tmp_path}/all", name=path_partition_value("name")
    )
    assert (
        actual_df.rdd.getNumPartitions() <= 10 + spark.sparkContext.defaultParallelism
    )
    assert (
        collect_row_counts(actual_df, "name", "line_no", "line")
        == collect_row_counts(lines_df)
        and paths_df.count() == 600
    )
    assert session.conf.get("spark.sql.files.openCostInBytes", None) is None


def test_lines_are_not_shuffled_when_paths_exceed_broadcast_threshold(
    spark, tmp_path, monkeypatch, capsys
):
    for i in range(20):
        (tmp_path / str(i)).write_text("first\nsecond")
    monkeypatch.setattr("seedcast.operators.joins.BROADCAST_BYTES", 500)
    lines_df = read_lines(spark, str(tmp_path))
    lines_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert collect_row_counts(lines_df, "line_no", "line") == {
        (1, "first"): 20,
        (2, "second"): 20,
    }


def test_log_report_does_not_reread_source_files(spark, tmp_path):
    log_path = tmp_path / "12" / QUANTITY_FOLDER / "2000_out.txt"
    log_path.parent.mkdir(parents=True)
    log_path.write_text(
        "\n".join(
            ["starting"] * 16 + ["epoch 1 of d1 | a:1,b:2,r:0.5"] * 150 + ["done"] * 2
        )
    )
    report_df = logs.validate_log_folder(spark, str(tmp_path), ["d1"])
    log_path.write_text("")
    assert collect_row_counts(report_df, "n_lines", "complete") == {(168, True): 1}
