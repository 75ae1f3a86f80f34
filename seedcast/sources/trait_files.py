"""Readers for trait CSV files, which are usually GBK-encoded."""

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seedcast.errors import InputError
from seedcast.functions.numbers import parse_number
from seedcast.functions.text import decode_batch, is_blank, has_unclosed_quote
from seedcast.operators.bounded import local_frame
from seedcast.operators.traits import TraitRoles
from seedcast.sources.text_files import with_file_row_number
from seedcast.storage.workspace import stage

# Spark 4 only reads GBK with a legacy flag. Latin-1 preserves every byte, and a GBK trail byte is never
# a comma, quote or line terminator, so Spark can parse the fields and Python only has to decode them.
_BYTE_PRESERVING = "ISO-8859-1"


class TraitRecords(NamedTuple):
    """Parsed trait records, plus the `record_id`, `reason` and raw text of records with the wrong field count."""

    records: DataFrame
    ragged: DataFrame


def read_trait_csv(
    spark: SparkSession, path: str, roles: TraitRoles, encoding: str = "gbk"
) -> TraitRecords:
    """Read a single trait CSV as `record_id` (the record number), `acid` and any trait columns listed in `roles`.

    Columns are cast by role; blank fields and unparseable numbers become null. Quoted fields may contain line breaks,
    but such multiline files are not splittable.
    """
    is_multiline = (
        not spark.read.text(path).filter(has_unclosed_quote(F.col("value"))).isEmpty()
    )
    options = {"encoding": _BYTE_PRESERVING, "escape": '"', "multiLine": is_multiline}
    untyped_df = spark.read.options(**options).csv(path)
    header = [
        (name or "").encode(_BYTE_PRESERVING).decode(encoding)
        for name in untyped_df.head() or ()
    ]
    if "acid" not in header or len(untyped_df.inputFiles()) > 1:
        raise InputError(f"{path} is not a single CSV file with an acid column")
    output_cols = [
        name for name in dict.fromkeys(("acid", *roles.traits)) if name in header
    ]
    raw_cols = [
        *(untyped_df.columns[header.index(name)] for name in output_cols),
        "ragged",
    ]

    def decode_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            decoded = {col: decode_batch(batch[col], encoding) for col in raw_cols}
            if any(decoded[col].null_count > batch[col].null_count for col in raw_cols):
                raise InputError(f"{path} is not valid {encoding}")
            yield pa.record_batch({"record_id": batch["record_id"], **decoded})

    def cast_by_role(name: str, raw_col: str) -> Column:
        text = F.when(~is_blank(F.col(raw_col)), F.col(raw_col))
        return (parse_number(text) if name in roles.quantity else text).alias(name)

    reader = spark.read.options(**options).schema(
        f"{untyped_df.schema.toDDL()}, ragged string"
    )
    scan_df = reader.csv(path, header=True, columnNameOfCorruptRecord="ragged")
    binary_cols = [F.encode(col, _BYTE_PRESERVING).alias(col) for col in raw_cols]
    raw_df = with_file_row_number(scan_df, "record_id").select(
        "record_id", *binary_cols
    )
    df = stage(
        raw_df.mapInArrow(
            decode_fields,
            ", ".join(["record_id bigint", *[f"{col} string" for col in raw_cols]]),
        )
    )
    return TraitRecords(
        df.filter("ragged IS NULL").select(
            "record_id", *map(cast_by_role, output_cols, raw_cols)
        ),
        df.filter("ragged IS NOT NULL").selectExpr(
            "record_id", "'wrong_cell_count' AS reason", "ragged AS record"
        ),
    )


def as_records(
    spark: SparkSession, source: str | DataFrame, roles: TraitRoles
) -> TraitRecords:
    if isinstance(source, str):
        return read_trait_csv(spark, source, roles)
    return TraitRecords(
        source, local_frame(spark, [], "record_id bigint, reason string, record string")
    )


def read_sheets(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of CSV files as (sheet_id, csv_bytes, received_at, path). `sheet_id` is a hash of the path."""
    sheets_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return sheets_df.selectExpr(
        "xxhash64(path) AS sheet_id",
        "content AS csv_bytes",
        "modificationTime AS received_at",
        "path",
    )


def as_sheets(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    return read_sheets(spark, source) if isinstance(source, str) else source
