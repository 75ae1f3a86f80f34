"""Parsing and validation of trait sheets: whole CSV files with varying columns and possibly malformed records."""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seedcast.functions.numbers import finite, parse_number
from seedcast.functions.text import (
    split_csv_fields,
    split_csv_records,
    decode_batch,
    is_blank,
)
from seedcast.operators.traits import TraitRoles
from seedcast.storage.workspace import stage

RECORDS_TOGETHER = 1024


def _decode_sheets_with_headers(
    sheets_df: DataFrame, roles: TraitRoles, encoding: str
) -> DataFrame:
    def decode_sheets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.drop_columns("csv_bytes").append_column(
                "text", decode_batch(batch["csv_bytes"], encoding)
            )

    status_expr = """CASE WHEN records IS NULL THEN 'bad_encoding' WHEN header IS NULL THEN 'empty'
                     WHEN NOT array_contains(header, 'acid') THEN 'no_acid'
                     WHEN size(array_distinct(header)) < size(header) THEN 'repeated_column' ELSE 'ok' END"""
    n_unknown_columns = F.array_size(
        F.array_except("header", F.lit(["acid", *roles.traits]))
    )
    return (
        sheets_df.select("sheet_id", "received_at", "csv_bytes")
        .mapInArrow(
            decode_sheets, "sheet_id bigint, received_at timestamp, text string"
        )
        .withColumn("records", split_csv_records(F.col("text")))
        .withColumn("header", split_csv_fields(F.get("records", 0)))
        .withColumns(
            {"status": F.expr(status_expr), "n_unknown_columns": n_unknown_columns}
        )
    )


def parse_records(
    sheets_df: DataFrame, roles: TraitRoles, encoding: str = "gbk"
) -> DataFrame:
    """Parse sheets (sheet_id, csv_bytes, received_at) into one row per record, splitting large sheets across tasks.

    Row 0 represents the sheet itself and is the only row for a rejected sheet. Each record has either a `problem` or
    `entries`, the non-blank cells of known traits. An unparseable number has a null `level_name` and `amount`.
    """
    records_df = (
        _decode_sheets_with_headers(sheets_df, roles, encoding)
        .selectExpr(
            "*",
            "posexplode(IF(status = 'ok', records, array(get(records, 0)))) AS (row_no, record)",
        )
        .drop("text", "records")
        .repartition("sheet_id", F.expr(f"row_no div {RECORDS_TOGETHER}"))
        .withColumn("cells", split_csv_fields(F.expr("IF(row_no > 0, record, NULL)")))
        .selectExpr("*", "get(cells, int(array_position(header, 'acid')) - 1) AS acid")
    )
    is_ragged = F.expr("array_size(cells) != size(header)")
    rejection_reason = F.when(is_ragged, "bad_width").when(
        is_blank(F.col("acid")), "blank_acid"
    )
    non_blank_cells = F.filter(
        F.expr("IF(problem IS NULL, arrays_zip(header, cells), NULL)"),
        lambda pair: pair["header"].isin(*roles.traits) & ~is_blank(pair["cells"]),
    )
    entries = F.transform(
        non_blank_cells,
        lambda pair: F.struct(
            pair["header"].alias("trait"),
            F.when(pair["header"].isin(*roles.quality), pair["cells"]).alias(
                "level_name"
            ),
            F.when(
                pair["header"].isin(*roles.quantity),
                finite(parse_number(pair["cells"])),
            ).alias("amount"),
        ),
    )
    columns = (
        "sheet_id",
        "received_at",
        "status",
        "n_unknown_columns",
        "row_no",
        "record",
        "acid",
        "problem",
    )
    return records_df.withColumn("problem", rejection_reason).select(
        *columns, entries.alias("entries")
    )


@dataclass(frozen=True)
class Sheets:
    """Views over the materialized output of `parse_records`."""

    records: DataFrame

    @classmethod
    def parse(
        cls, sheets_df: DataFrame, roles: TraitRoles, encoding: str = "gbk"
    ) -> "Sheets":
        return cls(stage(parse_records(sheets_df, roles, encoding)))

    def values(self) -> DataFrame:
        """Return one row per valid value: sheet_id, row_no, trait, acid, level_name, amount and received_at."""
        valid_df = self._entries().filter(
            "level_name IS NOT NULL OR amount IS NOT NULL"
        )
        return valid_df.select(
            "sheet_id", "row_no", "trait", "acid", "level_name", "amount", "received_at"
        )

    def quarantine(self) -> DataFrame:
        """Return rejected sheets, rejected records and unparseable numbers, each with a reason and the raw record."""
        rejected_df = self.records.filter(
            "status != 'ok' OR problem IS NOT NULL"
        ).selectExpr(
            "sheet_id",
            "row_no",
            "string(NULL) AS trait",
            "coalesce(problem, status) AS reason",
            "record",
        )
        unparseable_df = self._entries().filter("level_name IS NULL AND amount IS NULL")
        return rejected_df.unionByName(
            unparseable_df.selectExpr(
                "sheet_id", "row_no", "trait", "'bad_number' AS reason", "record"
            )
        )

    def report(self) -> DataFrame:
        """Return one row per sheet with its status and, for accepted sheets, counts of data quality issues."""
        n_bad_numbers_expr = "array_size(filter(entries, entry -> entry.level_name IS NULL AND entry.amount IS NULL))"
        count_exprs = {
            "n_unknown_columns": "max(n_unknown_columns)",
            "n_records": "max(row_no)",
            "n_bad_width": "count_if(problem = 'bad_width')",
            "n_blank_acid": "count_if(problem = 'blank_acid')",
            "n_repeated_acid": "count(accepted_acid) - count(DISTINCT accepted_acid)",
            "n_bad_numbers": f"coalesce(sum({n_bad_numbers_expr}), 0)",
        }
        return (
            self.records.selectExpr(
                "*", "IF(problem IS NULL, acid, NULL) AS accepted_acid"
            )
            .groupBy("sheet_id", "status")
            .agg(
                *[
                    F.expr(f"IF(status = 'ok', int({expr}), NULL) AS {name}")
                    for name, expr in count_exprs.items()
                ]
            )
        )

    def _entries(self) -> DataFrame:
        return self.records.selectExpr("*", "inline(entries)")
