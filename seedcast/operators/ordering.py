"""Row numbers and running aggregates for groups that may be too large for one task.

A plain window sorts an entire group in one task. This module splits each group into ordered buckets, runs one window
within each bucket and another over the bucket totals, and combines the results. `rows` is read twice, so it should be
materialized or come directly from a shuffle. Keys must not be null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seedcast.session import get_shuffle_partitions

BUCKET_SPAN = 1 << 16
RANDOM_BUCKETS_PER_TASK = 4


def _bucket_expr(order_col: str) -> Column:
    """Return a non-null bucket id, so Spark adds no null filter to either read of `rows` and can reuse the shuffle."""
    return F.expr(f"coalesce({order_col} div {BUCKET_SPAN}, 0)")


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_col: str,
    *,
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
    bucket: Column | None = None,
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """For each column c in `sums` or `maxima`, add `c_before` (the group's preceding rows) and `c_overall` (all of it).

    `order_col` is an integer column. `bucket` must be non-decreasing in it and defaults to fixed-width ranges of it.
    """
    agg_funcs = {**dict.fromkeys(sums, F.sum), **dict.fromkeys(maxima, F.max)}
    rows = rows.withColumn(
        "bucket", _bucket_expr(order_col) if bucket is None else bucket
    )

    group_window = Window.partitionBy(*keys).orderBy("bucket")
    preceding_buckets = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_buckets = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals_df = rows.groupBy(*keys, "bucket").agg(
        *[func(name).alias(name) for name, func in agg_funcs.items()]
    )
    offsets_df = totals_df.select(
        *keys,
        "bucket",
        *[
            func(name).over(preceding_buckets).alias(f"{name}_before")
            for name, func in agg_funcs.items()
        ],
        *[
            func(name).over(all_buckets).alias(f"{name}_overall")
            for name, func in agg_funcs.items()
        ],
    )

    bucket_window = Window.partitionBy(*keys, "bucket").orderBy(order_col, *tie_break)
    preceding_rows = bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    running_exprs = {}
    for name in sums:
        running_exprs[f"{name}_before"] = F.zeroifnull(f"{name}_before") + F.zeroifnull(
            F.sum(name).over(preceding_rows)
        )
    for name in maxima:
        running_exprs[f"{name}_before"] = F.greatest(
            f"{name}_before", F.max(name).over(preceding_rows)
        )
    # The join and the per-bucket window need the same partitioning, so `rows` is shuffled only once.
    return (
        rows.join(offsets_df.hint("shuffle_hash"), [*keys, "bucket"])
        .withColumns(running_exprs)
        .drop("bucket")
    )


def with_position(
    rows: DataFrame,
    keys: Sequence[str],
    order_col: str,
    bucket: Column | None = None,
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Add each row's zero-based `position` within its group, ordered by `order_col`, and the `group_size`."""
    ones_df = rows.withColumn("one", F.lit(1))
    counted_df = with_running_aggregates(
        ones_df, keys, order_col, sums=["one"], bucket=bucket, tie_break=tie_break
    )
    return counted_df.withColumnsRenamed(
        {"one_before": "position", "one_overall": "group_size"}
    ).drop("one")


def with_random_position(
    rows: DataFrame, keys: Sequence[str], id_col: str, seed: str
) -> DataFrame:
    """Apply `with_position` in a pseudorandom order determined only by `seed`, the keys and `id_col`."""
    hashed_df = rows.withColumn("draw", F.xxhash64(F.lit(seed), *keys, id_col))
    bucket = F.shiftright(
        "draw",
        64 - (RANDOM_BUCKETS_PER_TASK * get_shuffle_partitions(rows)).bit_length(),
    )
    return with_position(hashed_df, keys, "draw", bucket, tie_break=[id_col]).drop(
        "draw"
    )


def top_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    count: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `count` rows per group, ranked from 1. Spark applies the limit per partition before shuffling."""
    ranked_df = rows.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(F.col(rank_col) <= count)
