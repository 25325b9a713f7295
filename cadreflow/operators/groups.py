"""Add group aggregates to rows, handling skewed groups that would overload a window task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadreflow.operators.joins import collect_hot_key_rows, salted_join
from cadreflow.operators.sizing import fits_broadcast, get_salt_bucket_count
from cadreflow.sources.workspace import materialize

# Keys are counted by hash bucket, so each task emits at most this many counts.
_NUM_BUCKETS = 4096

# Number of narrow rows a task can sort in memory, even after each expands into several.
_ROWS_PER_TASK = 500_000


def in_shared_groups(rows: DataFrame, key: str, **facts: Column) -> DataFrame:
    """Return rows with a duplicate `key`, adding the group ``size`` and the aggregates in `facts`.

    Each task partially aggregates its rows first, and the group sizes determine which keys to salt
    when joining the aggregates back. `rows` is evaluated twice.
    """
    agg_exprs = (
        expr.alias(name) for name, expr in {"size": F.count("*"), **facts}.items()
    )
    non_null_df = rows.filter(F.col(key).isNotNull())
    group_stats = materialize(
        non_null_df.groupBy(key).agg(*agg_exprs).filter("size > 1")
    )
    if fits_broadcast(group_stats):
        return non_null_df.join(F.broadcast(group_stats), key)
    hot_keys = {
        row[key]: row.parts
        for row in collect_hot_key_rows(group_stats.select(key, "size"))
    }
    return salted_join(non_null_df, group_stats, [key], "inner", hot_left=hot_keys)


def split_skewed_groups(
    rows: DataFrame, key: str
) -> tuple[DataFrame, DataFrame | None]:
    """Split narrow `rows` into non-skewed groups and potentially skewed groups.

    No group spans both outputs. The first is repartitioned by `key`, so windows within its groups
    need no further shuffle. The second is materialized for use with `in_shared_groups`, or is None
    if there is no skew. `rows` is evaluated up to three times.
    """
    spark = rows.sparkSession
    num_buckets = max(_NUM_BUCKETS, get_salt_bucket_count(spark))
    bucket = F.pmod(F.xxhash64(key), F.lit(num_buckets))
    bucket_sizes = materialize(
        rows.groupBy(bucket.alias("bucket")).agg(F.count("*").alias("size"))
    )
    total_rows = bucket_sizes.agg(F.sum("size")).first()[0] or 0
    hot_buckets = [
        row.bucket
        for row in collect_hot_key_rows(
            bucket_sizes.filter(F.col("size") > 2 * total_rows / num_buckets)
        )
    ]
    num_partitions = max(
        spark.sparkContext.defaultParallelism, total_rows // _ROWS_PER_TASK
    )
    if not hot_buckets:
        return rows.repartition(num_partitions, key), None
    is_skewed = bucket.isin(hot_buckets)
    return rows.filter(~is_skewed).repartition(num_partitions, key), materialize(
        rows.filter(is_skewed)
    )


def in_gathered_groups(
    rows: DataFrame, key: str, *, within: str, **facts: Column
) -> DataFrame:
    """Compute `in_shared_groups` with a window and no extra shuffle.

    Groups must be nested in `within`, the key that `split_skewed_groups` partitioned `rows` by.
    """
    group_window = Window.partitionBy(*dict.fromkeys((within, key)))
    window_cols = {
        name: expr.over(group_window)
        for name, expr in {"size": F.count("*"), **facts}.items()
    }
    return (
        rows.filter(F.col(key).isNotNull()).withColumns(window_cols).filter("size > 1")
    )
