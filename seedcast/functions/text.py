"""Text helpers for trait files: decoding, CSV parsing and missing value detection."""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that represent a missing value.
NULL_VALUES = (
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
)

# A field is an optional quoted section followed by unquoted text. An unclosed quote extends to the end of the input.
# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_PLAIN_TEXT = r"(?:[^,\r\n]++|\r(?!\n))*+"
_CELL = rf'(?:"{_QUOTED_TEXT}"?+)?+{_PLAIN_TEXT}'
_RECORD = rf"({_CELL}(?:,{_CELL})*+)(?:\r?\n|\z)"


def quote_identifier(name: str) -> str:
    """Quote a column name that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def is_blank(field: Column) -> Column:
    return field.isin(*NULL_VALUES)


def decode_batch(batch: pa.Array, encoding: str) -> pa.Array:
    """Decode binary values to strings, returning null for values that are invalid in `encoding`."""

    def decode(raw: bytes | None) -> str | None:
        try:
            return None if raw is None else raw.decode(encoding)
        except UnicodeDecodeError:
            return None

    return pa.array(map(decode, batch.to_pylist()), pa.string(), size=len(batch))


def has_unclosed_quote(line: Column) -> Column:
    """Check whether the first line of a record ends inside a quoted field."""
    return line.contains('"') & line.rlike(rf'\A(?:{_CELL},)*+"{_QUOTED_TEXT}\z')


def split_csv_records(text: Column) -> Column:
    """Split CSV text into records, stripping line terminators and skipping empty lines."""
    return F.array_remove(F.regexp_extract_all(text, F.lit(_RECORD), 1), "")


def split_csv_fields(record: Column) -> Column:
    """Split a CSV record into fields and unquote them."""
    pattern = rf'(?s)\A"({_QUOTED_TEXT})"?+(.*)'

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.regexp_extract(field, pattern, 1), F.lit('""'), F.lit('"')
        )
        return F.when(
            field.startswith('"'),
            F.concat(unescaped, F.regexp_extract(field, pattern, 2)),
        ).otherwise(field)

    return F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({_CELL})"), 1),
        unquote,
    )
