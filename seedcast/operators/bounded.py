"""Size-limited transfer of configuration data, such as panels and dictionaries, between Spark and the driver."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from seedcast.errors import InputError, LimitError


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect `df` to the driver, raising `LimitError` if it has more than `limit` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise LimitError(f"more than {limit:,} {description}")
    return rows


def arrow_table(rows: Iterable[Sequence], schema: pa.Schema) -> pa.Table:
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.table(
        [pa.array(column, field.type) for column, field in zip(columns, schema)],
        schema=schema,
    )


def local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame backed by a local relation, which has exact size statistics and needs no Python workers."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        arrow_table(rows, to_arrow_schema(spark_schema)), spark_schema
    )


def require_empty(invalid_df: DataFrame, message: str) -> None:
    """Raise `InputError` with a few example rows if `invalid_df` is not empty. Used in strict mode."""
    examples = [str(row)[:200] for row in invalid_df.take(3)]
    if examples:
        raise InputError(f"{message}, such as {'; '.join(examples)}")
