"""Per-file min/max statistics for a numeric column, used to skip Parquet files on read."""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cadreflow.sources.folders import Folder

FILE_COLUMN = "_file"


class FileStats(NamedTuple):
    """A file's path, minimum and maximum column value, and row count."""

    path: str
    low: int
    high: int
    rows: int


def select_with_file_path(df: DataFrame, column: str) -> DataFrame:
    """Select `column` and the file path as `FILE_COLUMN`. `df` must be read directly from files."""
    return df.select(column, F.col("_metadata.file_path").alias(FILE_COLUMN))


def compute_file_stats(values_df: DataFrame) -> list[FileStats]:
    """Compute per-file statistics from the output of `select_with_file_path`."""
    column = values_df.columns[0]
    rows = (
        values_df.groupBy(FILE_COLUMN)
        .agg(F.min(column), F.max(column), F.count("*"))
        .collect()
    )
    return sorted(FileStats(unquote(path), *rest) for path, *rest in rows)


def load_or_compute_file_stats(
    folder: Folder, schema: StructType, column: str
) -> list[FileStats]:
    """Return file statistics for an immutable folder, caching them there on first use."""
    cache_file = folder / f"_extents-{column}.json"
    if not cache_file.exists():
        file_stats = compute_file_stats(
            select_with_file_path(folder.read(schema), column)
        )
        cache_file.write_json(
            [(path.rpartition("/")[2], *rest) for path, *rest in file_stats]
        )
    return [
        FileStats((folder / name).path, *rest) for name, *rest in cache_file.read_json()
    ]


def prune_files_by_values(
    file_stats: Sequence[FileStats], values_df: DataFrame
) -> list[FileStats]:
    """Return the files whose min/max range contains any value in `values_df`.

    `values_df` has a single column and may be arbitrarily large.
    """
    if not file_stats:
        return []
    # Rounding to doubles preserves order, so it may keep extra files but never drops a match.
    ranges = [
        (float(stats.low), math.nextafter(stats.high, math.inf)) for stats in file_stats
    ]
    splits = [
        -math.inf,
        *sorted({bound for bounds in ranges for bound in bounds}),
        math.inf,
    ]
    bucketizer = Bucketizer(
        splits=splits, inputCol=values_df.columns[0], outputCol="_bucket"
    )
    buckets = (
        bucketizer.transform(values_df.dropna()).select("_bucket").distinct().collect()
    )
    bucket_starts = sorted(splits[int(bucket)] for (bucket,) in buckets)
    return [
        stats
        for stats, (low, high_exclusive) in zip(file_stats, ranges)
        if bisect_left(bucket_starts, low) < bisect_left(bucket_starts, high_exclusive)
    ]


def read_files(
    spark: SparkSession, schema: StructType, file_stats: Sequence[FileStats]
) -> DataFrame:
    """Read only the given Parquet files, escaping glob characters in their paths."""
    escaped_paths = (
        re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", stats.path) for stats in file_stats
    )
    return spark.read.schema(schema).parquet(*escaped_paths)


def find_compaction_start(sizes: Sequence[int]) -> int:
    """Return the index of the first table part to compact, given part sizes oldest first.

    The last two parts are always included. A part much larger than all newer parts combined is
    skipped to limit write amplification.
    """
    start = max(0, len(sizes) - 2)
    while start and sizes[start - 1] <= 4 * sum(sizes[start:]):
        start -= 1
    return start
