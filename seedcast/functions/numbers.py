"""Numeric column functions that return null, rather than NaN or an error, when a result is undefined."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal with optional sign, point and exponent. Spark's own cast would also accept `nan`, `inf` and `41d`.
NUMBER = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def is_finite(value: Column) -> Column:
    """Return false for positive or negative infinity and for NaN, which Spark orders above infinity."""
    return F.abs(value) < float("inf")


def finite(value: Column) -> Column:
    return F.when(is_finite(value), value)


def parse_number(text: Column, prefix: str = "", suffix: str = r"\z") -> Column:
    """Parse the number in `text` between the regex patterns `prefix` and `suffix`, ignoring surrounding spaces.

    Values that overflow a double become infinite.
    """
    matched = F.regexp_extract(text, rf"\A{prefix} *+({NUMBER}) *+{suffix}", 1)
    return F.nullif(matched, F.lit("")).cast("double")


def pearson(x: str, y: str) -> Column:
    """Return the Pearson correlation as an aggregate, or null if either column is constant (`corr` would raise)."""
    return F.expr(
        f"IF(min({x}) < max({x}) AND min({y}) < max({y}),"
        f" try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y})), NULL)"
    )


def scale(value: Column, low: Column, high: Column) -> Column:
    """Min-max scale from [low, high] to [0, 1] without clipping. Return null if `low` equals `high`."""
    return F.try_divide(value - low, high - low)


def unscale(value: Column, low: Column, high: Column) -> Column:
    """Rescale from [0, 1] back to [low, high] without clipping. Return null unless all inputs are finite."""
    return finite(value * (high - low) + low)


def utc_month(timestamp_col: str) -> Column:
    """Format a timestamp column as `yyyy-MM` in UTC, regardless of the session time zone."""
    return F.expr(
        f"date_format(date_from_unix_date(int(floor(unix_seconds({timestamp_col}) / 86400))), 'yyyy-MM')"
    )
