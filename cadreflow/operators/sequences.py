"""Process each staff id's messages in offset order while avoiding data skew.

A window partitioned by staff id sends all of an id's messages to one task, and a single id may
account for a third of a topic. Offsets are therefore split into blocks. A first window runs within
each id and block. A second, partitioned by id, reads only the first and last row of each block and
propagates values across block boundaries. The boundaries are offset quantiles, so blocks are
balanced regardless of the offset distribution.

Inputs have the columns ``staffid``, ``msg_offset`` and ``record``, a struct of the values.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadreflow.operators.joins import shuffled
from cadreflow.operators.sizing import get_salt_bucket_count
from cadreflow.schemas import KEY
from cadreflow.sources.workspace import materialize

_SAMPLES_PER_BLOCK = 10


def compute_offset_boundaries(messages: DataFrame) -> list[int]:
    """Return offsets that split `messages` into roughly equal blocks. Reads only msg_offset.

    Like Spark's range partitioning, this uses a fixed-size sample. The choice of boundaries does
    not affect query results.
    """
    sample_size = _SAMPLES_PER_BLOCK * get_salt_bucket_count(messages.sparkSession)
    sample_df = messages.select("msg_offset").sample(
        sample_size / max(sample_size, messages.count()), seed=0
    )
    return sorted(row.msg_offset for row in sample_df.collect())[
        _SAMPLES_PER_BLOCK::_SAMPLES_PER_BLOCK
    ]


def _with_block_id(df: DataFrame, boundaries: Sequence[int]) -> DataFrame:
    splits = [
        -math.inf,
        *sorted({float(boundary) for boundary in boundaries} or {0.0}),
        math.inf,
    ]
    return Bucketizer(
        splits=splits, inputCol="msg_offset", outputCol="_block"
    ).transform(df)


def with_previous_record(df: DataFrame, boundaries: Sequence[int]) -> DataFrame:
    """Add ``previous``, the preceding record for the same staff id, or null for its first row.

    Null offsets sort first, so a row with a null offset can supply a stored initial state.
    """
    block_window = Window.partitionBy(KEY, "_block").orderBy("msg_offset")
    lagged_df = _with_block_id(df, boundaries).withColumns(
        {
            "previous": F.lag("record").over(block_window),
            "_next": F.lead("msg_offset").over(block_window),
        }
    )
    is_boundary = F.col("previous").isNull() | F.col("_next").isNull()
    cross_block_lag = F.lag("record").over(
        Window.partitionBy(KEY).orderBy("msg_offset")
    )
    boundary_df = lagged_df.filter(is_boundary).withColumn(
        "previous", F.coalesce("previous", cross_block_lag)
    )
    return (
        lagged_df.filter(~is_boundary).unionByName(boundary_df).drop("_block", "_next")
    )


def build_record_versions(df: DataFrame, boundaries: Sequence[int]) -> DataFrame:
    """Collapse consecutive identical records per staff id into one version. Requires msg_time.

    Returns staffid, record, version_no, from_offset, from_time, to_offset and messages, where
    to_offset is the offset at which the next version starts.
    """
    segments = materialize(_collapse_runs_within_blocks(df, boundaries))
    is_boundary = (F.col("piece_no") == 1) | F.col("to_offset").isNull()
    boundary_segments = _assign_block_boundary_versions(segments.filter(is_boundary))

    boundary_versions = boundary_segments.groupBy(KEY, "version_no").agg(
        F.any_value("record").alias("record"),
        F.min("from_offset").alias("from_offset"),
        F.min_by("from_time", "from_offset").alias("from_time"),
        F.max_by("to_offset", "from_offset").alias("to_offset"),
        F.sum("messages").alias("messages"),
    )
    block_starts = boundary_segments.filter("piece_no = 1").selectExpr(
        KEY, "_block", "version_no AS opening"
    )
    interior_versions = (
        segments.filter(~is_boundary)
        .join(shuffled(block_starts), [KEY, "_block"])
        .withColumn("version_no", F.expr("opening + piece_no - 1"))
    )
    columns = [
        KEY,
        "record",
        "version_no",
        "from_offset",
        "from_time",
        "to_offset",
        "messages",
    ]
    return boundary_versions.select(*columns).unionByName(
        interior_versions.select(*columns)
    )


def _collapse_runs_within_blocks(df: DataFrame, boundaries: Sequence[int]) -> DataFrame:
    """Return one row per segment: a staff id's run of identical records within one block."""
    block_window = Window.partitionBy(KEY, "_block")
    ordered_window = block_window.orderBy("msg_offset")
    flagged_df = _with_block_id(df, boundaries).withColumns(
        {
            "place": F.row_number().over(ordered_window),
            "block_size": F.count("*").over(block_window),
            "repeats": F.col("record").eqNullSafe(F.lag("record").over(ordered_window)),
        }
    )
    next_segment_start = F.coalesce(
        F.lead("place").over(ordered_window), F.col("block_size") + 1
    )
    return flagged_df.filter(~F.col("repeats")).select(
        KEY,
        "_block",
        "record",
        F.row_number().over(ordered_window).alias("piece_no"),
        F.col("msg_offset").alias("from_offset"),
        F.col("msg_time").alias("from_time"),
        F.lead("msg_offset").over(ordered_window).alias("to_offset"),
        (next_segment_start - F.col("place")).alias("messages"),
    )


def _assign_block_boundary_versions(boundary_segments: DataFrame) -> DataFrame:
    """Assign versions to each block's first and last segments, and fill in the last's to_offset."""
    staff_window = Window.partitionBy(KEY).orderBy("from_offset")
    is_unchanged = F.col("record").eqNullSafe(F.lag("record").over(staff_window))
    version_increment = (
        F.when(F.col("piece_no") > 1, F.col("piece_no") - 1)
        .when(is_unchanged, 0)
        .otherwise(1)
    )
    to_offset = F.coalesce("to_offset", F.lead("from_offset").over(staff_window))
    increments_df = boundary_segments.withColumns(
        {"new_versions": version_increment, "to_offset": to_offset}
    )
    return increments_df.withColumn(
        "version_no", F.sum("new_versions").over(staff_window)
    )
