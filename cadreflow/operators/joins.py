"""Equi-joins that handle data skew by salting hot keys.

Adaptive query execution splits a skewed partition only on the preserved side of an outer join, and
only if both sides come directly from a shuffle. These joins salt hot keys instead: a key's rows are
split across salt buckets on the skewed side and replicated to every bucket on the other side. All
other keys join as usual, so the result matches an unsalted join.
"""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Mapping, Sequence
from functools import reduce
from types import MappingProxyType
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cadreflow.operators.sizing import (
    fits_broadcast,
    get_salt_bucket_count,
    get_shuffle_partitions,
)

# Maps each hot key to its number of salt buckets.
HotKeys = Mapping[Hashable, int]
NO_HOT_KEYS: HotKeys = MappingProxyType({})

# A key is hot if it has more than HOT_KEY_ROWS rows. Only the largest MAX_HOT_KEYS are salted;
# any remaining key holds less than 0.1% of the rows.
HOT_KEY_ROWS = 1000
MAX_HOT_KEYS = 1000

# The random suffix avoids collisions with the caller's column names.
_SALT_COLUMN = f"_salt_{uuid4().hex[:8]}"


def union_all(parts: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames in `parts` by column name."""
    return reduce(lambda acc, df: acc.unionByName(df), parts)


def shuffled(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join, which can spill to disk, for a join input that grows with the data.

    Spark scales a table's file size down to account for pruned columns. For a narrow projection of
    a wide table that estimate is far too low, and Spark would broadcast millions of rows.
    """
    return rows.hint("merge")


def collect_hot_key_rows(key_counts: DataFrame) -> list[Row]:
    """Collect rows whose ``size`` indicates a hot key, with salt bucket counts in ``parts``."""
    spark = key_counts.sparkSession
    # Raise the threshold on very large clusters, whose many tasks would return too many candidates.
    threshold = max(HOT_KEY_ROWS, get_shuffle_partitions(spark))
    num_buckets = F.least(
        F.ceil(F.col("size") / threshold), F.lit(get_salt_bucket_count(spark))
    )
    hot_keys_df = key_counts.filter(F.col("size") > threshold).withColumn(
        "parts", num_buckets
    )
    return hot_keys_df.orderBy(F.desc("size")).take(MAX_HOT_KEYS)


def find_hot_keys(rows: DataFrame, key: str) -> HotKeys:
    """Map hot values of `key`, including null, to salt bucket counts. Reads only that column."""
    key_counts = rows.groupBy(key).agg(F.count("*").alias("size"))
    return {row[key]: row.parts for row in collect_hot_key_rows(key_counts)}


def _salt_bucket_count(key: str, hot_keys: HotKeys) -> Column:
    """Return the number of salt buckets for each row's key, which is 1 unless the key is hot."""
    key_col = F.col(key)
    num_buckets = F.when(key_col.isNull(), hot_keys.get(None, 1))
    if non_null_keys := {
        value: count for value, count in hot_keys.items() if value is not None
    }:
        bucket_counts = F.create_map(
            *(F.lit(item) for pair in non_null_keys.items() for item in pair)
        )
        # Map lookups are linear scans, so check set membership first.
        num_buckets = num_buckets.when(
            key_col.isin(*non_null_keys), F.element_at(bucket_counts, key_col)
        )
    return num_buckets.otherwise(1)


def _get_hashable_columns(rows: DataFrame) -> list[str]:
    """Return the quoted names of columns whose types contain no map or variant."""
    hashable_cols = (
        name
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    )
    return ["`{}`".format(name.replace("`", "``")) for name in hashable_cols]


def _with_salt(
    rows: DataFrame, key: str, divided: HotKeys, copied: HotKeys
) -> DataFrame:
    salt = F.lit(0)
    if divided:
        # The partition id spreads out duplicate rows and, unlike a random salt, is stable on retry.
        row_hash = F.hash(*_get_hashable_columns(rows), F.spark_partition_id())
        num_buckets = _salt_bucket_count(key, divided)
        salt = F.when(num_buckets > 1, F.pmod(row_hash, num_buckets)).otherwise(0)
    rows = rows.withColumn(_SALT_COLUMN, salt)
    if copied:
        max_salt = F.col(_SALT_COLUMN) + _salt_bucket_count(key, copied) - 1
        rows = rows.withColumn(
            _SALT_COLUMN, F.explode(F.sequence(_SALT_COLUMN, max_salt))
        )
    return rows


def _join_salted(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str, hot_right: HotKeys
) -> DataFrame:
    """Join already salted inputs, dropping left rows replicated to an empty salt bucket."""
    if how == "inner" or not hot_right:
        return left.join(shuffled(right), [*on, _SALT_COLUMN], how)
    joined_df = left.join(
        shuffled(right.withColumn("_matched", F.lit(True))), [*on, _SALT_COLUMN], how
    )
    return joined_df.filter(
        F.col("_matched") | (_salt_bucket_count(on[0], hot_right) == 1)
    ).drop("_matched")


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    *,
    hot_left: HotKeys = NO_HOT_KEYS,
    hot_right: HotKeys = NO_HOT_KEYS,
) -> DataFrame:
    """Perform an inner or left sort-merge join, salting the given values of the first `on` column.

    A key that is hot on both sides is split on the side with more salt buckets. For a left join,
    every key in `hot_right` must be present in `right`.
    """
    if how not in ("inner", "left") or (how == "left" and hot_right and len(on) > 1):
        raise ValueError(f"cannot salt a {how} join on {on}")
    hot_right = {
        k: n for k, n in hot_right.items() if k is not None and n > hot_left.get(k, 1)
    }
    hot_left = {k: n for k, n in hot_left.items() if k not in hot_right}
    if not hot_left and not hot_right:
        return left.join(shuffled(right), list(on), how)
    left = _with_salt(left, on[0], divided=hot_left, copied=hot_right)
    right = _with_salt(right, on[0], divided=hot_right, copied=hot_left)
    return _join_salted(left, right, on, how, hot_right).drop(_SALT_COLUMN)


def left_join_all(
    rows: DataFrame, right_tables: Sequence[tuple[DataFrame, HotKeys]], key: str
) -> DataFrame:
    """Left-join several tables to `rows` on one key, shuffling each table only once.

    Each table is paired with the hot keys to split on its side. No key may be listed twice.
    """
    hot_keys = {
        value: num_buckets
        for _, split_keys in right_tables
        for value, num_buckets in split_keys.items()
    }
    if not hot_keys:
        for right, _ in right_tables:
            rows = rows.join(shuffled(right), key, "left")
        return rows
    rows = _with_salt(rows, key, NO_HOT_KEYS, copied=hot_keys)
    for right, split_keys in right_tables:
        replicated_keys = {
            value: num_buckets
            for value, num_buckets in hot_keys.items()
            if value not in split_keys
        }
        rows = _join_salted(
            rows,
            _with_salt(right, key, split_keys, replicated_keys),
            [key],
            "left",
            split_keys,
        )
    return rows.drop(_SALT_COLUMN)


def with_lookups(
    rows: DataFrame, lookups: Mapping[str, DataFrame], how: str = "left"
) -> DataFrame:
    """Join `rows` to `lookups`, which maps each join column to a table with unique keys.

    A lookup is broadcast if it is small enough. Otherwise the hot keys in `rows` are salted.
    """
    joined_df = rows
    for key, lookup in lookups.items():
        if fits_broadcast(lookup):
            joined_df = joined_df.join(F.broadcast(lookup), key, how)
        else:
            joined_df = salted_join(
                joined_df, lookup, [key], how, hot_left=find_hot_keys(rows, key)
            )
    return joined_df


def lookup_join(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join a single lookup table using `with_lookups`."""
    return with_lookups(rows, {key: lookup}, how)


def unique_key_join(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Perform a left `lookup_join` without skew handling, for `rows` with unique join keys."""
    return rows.join(
        (F.broadcast if fits_broadcast(lookup) else shuffled)(lookup), key, "left"
    )
