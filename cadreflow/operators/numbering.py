"""Assign consecutive global row numbers without moving all data to a single partition.

Rows are range-partitioned, sorted and materialized, so each row's partition and index within it
remain stable after executor loss. A row's number is that index plus the total size of the
preceding partitions. Only the partition sizes are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadreflow.sources.workspace import materialize

POSITION_COLUMN = "_position"

# monotonically_increasing_id stores the row's index within its partition in the lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


class NumberedRows(NamedTuple):
    """Rows with a zero-based `POSITION_COLUMN`, and the total number of positions assigned."""

    rows: DataFrame
    total: int


def number_rows(
    df: DataFrame, order_by: Sequence[str], weight: str | None = None
) -> NumberedRows:
    """Number rows by the `order_by` columns, ascending with nulls first.

    With a `weight` column, each row spans that many consecutive positions and is assigned the first.
    Ties are broken by input partition id, so tied rows stay spread across partitions.
    """
    sort_keys = [*order_by, "_origin"]
    sorted_df = (
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("_origin")
    )
    return number_presorted_rows(sorted_df, weight)


def number_presorted_rows(df: DataFrame, weight: str | None = None) -> NumberedRows:
    """Number rows in their existing order, such as that produced by an ORDER BY."""
    row_index = F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    indexed_df = df.withColumns({"_part": F.spark_partition_id(), "_place": row_index})
    materialized_df = materialize(indexed_df, compression="zstd")
    if weight is None:
        size_expr = F.count("*")
        local_offset = F.col("_place")
    else:
        size_expr = F.sum(weight)
        local_offset = size_expr.over(
            Window.partitionBy("_part").orderBy("_place")
        ) - F.col(weight)

    partition_sizes = dict(materialized_df.groupBy("_part").agg(size_expr).collect())
    partition_ids = range(max(partition_sizes, default=0) + 1)
    *offsets, total = accumulate(
        (partition_sizes.get(partition_id, 0) for partition_id in partition_ids),
        initial=0,
    )
    partition_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_part]"
    )
    return NumberedRows(
        materialized_df.withColumn(
            POSITION_COLUMN, partition_offset + local_offset
        ).drop("_part", "_place"),
        total,
    )
