"""Join strategies for skewed keys and lookup tables that may be too large to broadcast."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType

from seedcast.operators.bounded import local_frame
from seedcast.session import get_shuffle_partitions
from seedcast.storage.workspace import stage_with_metrics

BROADCAST_BYTES = 32 << 20
ROWS_PER_SALT = 1 << 17
SALTED_KEYS = 10_000
FILTER_WORDS = 1 << 19


def _value_bytes(value_expr: str, kind: DataType) -> str:
    if isinstance(kind, (StringType, BinaryType)):
        return f"16 + coalesce(octet_length({value_expr}), 0)"
    if isinstance(kind, ArrayType):
        item_bytes = _value_bytes("item", kind.elementType)
        return f"24 + coalesce(aggregate({value_expr}, 0L, (so_far, item) -> so_far + {item_bytes}), 0)"
    return "8"


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with a size estimate, for joining to data with potentially skewed keys."""

    table: DataFrame
    n_bytes: int

    @classmethod
    def of(cls, rows: DataFrame, path: str | None = None) -> "Lookup":
        """Stage `rows`, or write them to `path`, estimating their in-memory size during the write."""
        row_bytes = " + ".join(
            _value_bytes(field.name, field.dataType) for field in rows.schema
        )
        table, metrics = stage_with_metrics(rows, path, n_bytes=row_bytes)
        return cls(table, metrics["n_bytes"])

    @property
    def fits_broadcast(self) -> bool:
        return self.n_bytes <= BROADCAST_BYTES

    def select(self, *columns: str) -> "Lookup":
        """Select or rename columns, keeping the original size estimate as an upper bound."""
        return Lookup(self.table.selectExpr(*columns), self.n_bytes)

    def join_to(
        self, rows: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join `rows` to this table, using a broadcast join if it is small enough and a salted join otherwise."""
        if self.fits_broadcast:
            return rows.join(F.broadcast(self.table), list(keys), how)
        return salted_join(rows, self.table, keys, how)


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    fan_out: int = 1,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting the hot keys of `rows` to spread them across tasks.

    Each row with a hot key gets one of several salts, and matching rows in `other` are replicated per salt. Other
    keys are joined as usual; a hot key left unsalted accounts for at most 1 / `SALTED_KEYS` of the rows. `fan_out` is
    the expected number of matches per row. The salt is a row hash, so partitioning is deterministic on task retries.
    """
    key_hash = F.xxhash64(*keys)
    rows_per_salt = max(ROWS_PER_SALT // fan_out, 1)
    key_counts = (
        rows.groupBy(key_hash.alias("key_hash"))
        .count()
        .filter(F.col("count") > rows_per_salt)
    )
    hot_keys = key_counts.orderBy(F.desc("count")).limit(SALTED_KEYS).collect()
    if not hot_keys:
        return rows.join(other.hint("merge"), list(keys), how)
    n_partitions = get_shuffle_partitions(rows)
    salt_counts = [
        (hash_value, min(-(-n_rows // rows_per_salt), 4 * n_partitions))
        for hash_value, n_rows in hot_keys
    ]
    salt_lookup = F.broadcast(
        local_frame(rows.sparkSession, salt_counts, "key_hash bigint, n_salts bigint")
    )

    def with_salt_count(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("key_hash", key_hash)
            .join(salt_lookup, "key_hash", "left")
            .fillna({"n_salts": 1})
        )

    left = with_salt_count(rows).withColumn(
        "salt", F.pmod(F.xxhash64(*rows.columns), "n_salts")
    )
    right = with_salt_count(other).withColumn(
        "salt", F.expr("explode(sequence(0L, n_salts - 1))")
    )
    # An explicit partition count stops AQE from coalescing small input partitions whose join output is large.
    left, right = (
        df.drop("key_hash", "n_salts").repartition(n_partitions, *keys, "salt")
        for df in (left, right)
    )
    return left.join(right.hint("merge"), [*keys, "salt"], how).drop("salt")


def prefilter_with_bloom(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter `rows` with a Bloom filter of the join keys in `other`, to reduce the shuffle in a subsequent join.

    All matching rows are kept, plus a few false positives; rows with the same key are kept or dropped together.
    Each key in `other` sets three bits in one word of a broadcast bitmap with at most `FILTER_WORDS` rows.
    Join keys must have the same types on both sides.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = f"pmod(shiftright({key_hash}, 18), {FILTER_WORDS}) AS word_no"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    bitmap = other.groupBy(F.expr(word_index)).agg(F.expr(f"bit_or({bitmask}) AS word"))
    candidates = rows.selectExpr("*", word_index).join(F.broadcast(bitmap), "word_no")
    return candidates.filter(f"~word & ({bitmask}) = 0").drop("word_no", "word")
