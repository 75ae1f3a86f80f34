"""Tests for trait sheet ingestion, checked against a pure-Python reference parser, and for trait dictionaries."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from support import collect_row_counts, run_sql

from seedcast.errors import InputError
from seedcast.functions.text import split_csv_fields, split_csv_records
from seedcast.operators.bounded import local_frame
from seedcast.operators.dictionary import TraitDictionary
from seedcast.plans import datasets, streams, traits, traits_sql

NULL_TOKENS = {
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "<NA>",
    "NaN",
    "nan",
    "null",
    "NULL",
    "None",
}


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def parse_csv(text):
    records = []
    fields = []
    field = ""
    record_start = 0
    pos = 0
    while pos <= len(text):
        if text.startswith('"', pos) and (pos == record_start or text[pos - 1] == ","):
            pos += 1
            while pos < len(text) and (text[pos] != '"' or text.startswith('""', pos)):
                field = field + text[pos]
                pos = pos + (2 if text[pos] == '"' else 1)
            pos = min(pos + 1, len(text))
        if pos == len(text) or text.startswith(("\n", "\r\n"), pos):
            records += [[*fields, field]] if pos > record_start else []
            record_start = pos = pos + (2 if text.startswith("\r\n", pos) else 1)
            fields, field = [], ""
        elif text[pos] == ",":
            fields, field, pos = [*fields, field], "", pos + 1
        else:
            field, pos = field + text[pos], pos + 1
    return records


def parse_number(field):
    if re.fullmatch(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", field
    ) and math.isfinite(float(field)):
        return float(field)
    return None


def read_sheet(csv_bytes, roles):
    """Return a sheet's validation status and counts, and its values as (row_no, trait, acid, level_name, amount)."""
    try:
        columns, *records = parse_csv(csv_bytes.decode("gbk"))
    except ValueError as error:
        return (
            "bad_encoding" if isinstance(error, UnicodeError) else "empty",
            *[None] * 6,
        ), []
    if "acid" not in columns or len(set(columns)) < len(columns):
        return ("repeated_column" if "acid" in columns else "no_acid", *[None] * 6), []
    well_formed = {
        row_no: dict(zip(columns, fields))
        for row_no, fields in enumerate(records, 1)
        if len(fields) == len(columns)
    }
    valid_records = {
        row_no: record
        for row_no, record in well_formed.items()
        if record["acid"] not in NULL_TOKENS
    }
    cells = [
        (
            row_no,
            trait,
            record["acid"],
            *((field, None) if roles[trait] == "p" else (None, parse_number(field))),
        )
        for row_no, record in valid_records.items()
        for trait, field in record.items()
        if trait in roles and field not in NULL_TOKENS
    ]
    values = [cell for cell in cells if cell[3:] != (None, None)]
    n_duplicates = len(valid_records) - len(
        {record["acid"] for record in valid_records.values()}
    )
    counts = (
        len(records),
        len(records) - len(well_formed),
        len(well_formed) - len(valid_records),
        n_duplicates,
        len(cells) - len(values),
    )
    return ("ok", len(set(columns) - {"acid", *roles}), *counts), values


def read_sheets(data_dir):
    """Return the validation reports and parsed values for all sheets, oldest first."""
    role_rows = run_sql(
        "SELECT * FROM trait_roles WHERE trait_role IN ('n', 'p')", data_dir
    ).to_pylist()
    reports, values = [], []
    for sheet in run_sql(
        "SELECT * FROM trait_sheets ORDER BY received_at, sheet_id", data_dir
    ).to_pylist():
        report, sheet_values = read_sheet(
            sheet["csv_bytes"], {row["trait"]: row["trait_role"] for row in role_rows}
        )
        reports.append((sheet["sheet_id"], *report))
        values += [(sheet["sheet_id"], *value) for value in sheet_values]
    return reports, values


def observations(data_dir):
    return run_sql(
        f"WITH {traits_sql.OBSERVATION_CTES} SELECT * FROM observations ORDER BY record_id",
        data_dir,
    ).to_pylist()


@settings(deadline=None, database=None, max_examples=15)
@given(st.lists(st.text('a,"\r\n', max_size=12), min_size=40, max_size=40))
def test_csv_splitting_matches_reference_parser(spark, texts):
    parsed_col = F.transform(
        split_csv_records(F.col("text")), lambda record: split_csv_fields(record)
    )
    for text, records in (
        local_frame(spark, [(text,) for text in texts], "text string")
        .select("text", parsed_col)
        .collect()
    ):
        assert records == parse_csv(text)


def test_csv_splitting_handles_very_long_fields_and_records(spark):
    text = '"' + 'a""\n' * 50_000 + '",' + "b\r" * 50_000 + "," * 50_000
    (fields,) = (
        local_frame(spark, [(text,)], "text string")
        .select(split_csv_fields(split_csv_records(F.col("text"))[0]))
        .first()
    )
    assert (len(fields), fields[0], fields[1]) == (
        50_002,
        'a"\n' * 50_000,
        "b\r" * 50_000,
    )


def test_sheet_validation(spark, data_dir):
    assert collect_row_counts(
        traits.trait_sheet_validation(spark, data_dir)
    ) == Counter(read_sheets(data_dir)[0])


def test_sheet_ingest_and_quarantine(spark, data_dir, tmp_path):
    reports, values = read_sheets(data_dir)
    assert collect_row_counts(
        traits.trait_sheet_ingest(spark, data_dir, str(tmp_path))
    ) == Counter(values)
    expected_errors = Counter()
    for sheet_id, status, _, _, bad_width, blank_acid, _, bad_number in reports:
        counts = dict(bad_width=bad_width, blank_acid=blank_acid, bad_number=bad_number)
        counts = counts if status == "ok" else {status: 1}
        expected_errors += Counter(
            {(sheet_id, reason): count for reason, count in counts.items()}
        )
    assert (
        collect_row_counts(
            spark.read.parquet(f"{tmp_path}/ingest/ingest1/quarantine"),
            "sheet_id",
            "reason",
        )
        == expected_errors
    )


def test_phenotype_upsert_merges_sheets_into_existing_observations(spark, data_dir):
    initial_values = {
        (row["acid"], row["trait"]): (row["level_name"], row["amount"])
        for row in observations(data_dir)
    }
    expected = {
        key: (*value, None, "unchanged")
        for key, value in initial_values.items()
        if key[0] is not None
    }
    for sheet_id, _, trait, acid, *value in read_sheets(data_dir)[1]:
        initial_value = initial_values.get((acid, trait))
        outcome = (
            "inserted"
            if initial_value is None
            else "unchanged" if initial_value == tuple(value) else "updated"
        )
        expected[acid, trait] = (*value, sheet_id, outcome)
    assert collect_row_counts(traits.phenotype_upsert(spark, data_dir)) == Counter(
        (*key, *row) for key, row in expected.items()
    )


def test_stream_sheet_upsert(spark, data_dir):
    expected, counts = {}, Counter()
    for sheet_id, _, trait, acid, *value in read_sheets(data_dir)[1]:
        counts[acid, trait] += 1
        expected[acid, trait] = (acid, trait, sheet_id, *value, counts[acid, trait])
    assert collect_row_counts(streams.stream_sheet_upsert(spark, data_dir)) == Counter(
        expected.values()
    )


def test_saved_dictionaries_decode_labels_to_original_values(spark, odd_dir, tmp_path):
    labels = traits.trait_conversion_run(spark, odd_dir, str(tmp_path)).collect()
    dictionary = TraitDictionary.load(spark, f"{tmp_path}/convert/convert1/configs")
    observations_by_key = {
        (row["record_id"], row["trait"]): row for row in observations(odd_dir)
    }
    for row in labels:
        observation = observations_by_key[row.record_id, row.trait]
        if row.trait_role == "p":
            assert (
                dictionary.levels[row.trait][int(row.label)]
                == observation["level_name"]
            )
        else:
            low, high = dictionary.ranges[row.trait]
            assert (row.label or 0) * (high - low) + low == pytest.approx(
                observation["amount"], rel=1e-12
            )
    missing_traits_df = spark.read.parquet(
        f"{tmp_path}/convert/convert1/traits_without_column"
    )
    assert set(collect_row_counts(missing_traits_df)) == {
        ("no column", "n"),
        ("harvest", "p"),
    }


def test_handwritten_dictionaries_load_levels_as_strings(spark, tmp_path):
    (tmp_path / "levels.yaml").write_text("habit:\n  2: no\n  0: 007\n")
    (tmp_path / "ranges.yaml").write_text("starch:\n  max: 57\n  min: 1e-1\n")
    assert TraitDictionary.load(spark, str(tmp_path)) == TraitDictionary(
        {"habit": ["007", None, "no"]}, {"starch": (0.1, 57)}
    )


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    numeric_rows = [row for row in observations(data_dir) if row["trait_role"] == "n"]
    estimates = traits.approx_trait_quantiles(spark, data_dir).collect()
    assert len(estimates) == 7 * len({row["trait"] for row in numeric_rows})
    for row in estimates:
        amounts = np.array(
            [
                observation["amount"]
                for observation in numeric_rows
                if observation["trait"] == row.trait
            ]
        )
        assert row.n_observed == len(amounts) and row.amount in amounts
        assert (
            (amounts < row.amount).mean() - 0.005
            <= row.pct / 100
            <= (amounts <= row.amount).mean() + 0.005
        )


def test_strict_mode_fails_on_accessions_without_genotype(spark, odd_dir):
    with pytest.raises(InputError, match="no genotype"):
        traits.unmatched_samples(spark, odd_dir, strict=True)


def test_levels_over_collect_limit_produce_same_labels_batches_and_dictionary(
    spark, odd_dir, tmp_path, monkeypatch
):
    def collect_labels_and_batches():
        labels_df = traits.trait_conversion_run(spark, odd_dir, str(tmp_path))
        return collect_row_counts(labels_df), collect_row_counts(
            datasets.epoch_batches(spark, odd_dir, epochs=1)
        )

    expected = collect_labels_and_batches()
    with monkeypatch.context() as patch:
        patch.setattr("seedcast.operators.dictionary.MAX_ENTRIES", 6)
        assert collect_labels_and_batches() == expected
    first_dictionary, second_dictionary = (
        TraitDictionary.load(spark, f"{tmp_path}/convert/convert{run}/configs")
        for run in (1, 2)
    )
    assert (
        first_dictionary == second_dictionary
        and sum(map(len, first_dictionary.levels.values())) > 6
    )
