"""Size estimates for broadcast and partitioning decisions. None of these triggers a Spark job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Parquet row groups are not splittable, so inputs with fewer bytes per core leave cores idle.
_TARGET_BYTES_PER_CORE = 32 << 20
_MIN_BYTES_PER_TASK = 256 << 10

# Approximate ratio of a narrow numeric row's size in a hash table to its size in Parquet.
_PARQUET_COMPRESSION_RATIO = 5

# Broadcast size of a row holding a key and one or two numeric values.
_KEY_ROW_BYTES = 32

# Bitmaps have a separate limit because each broadcast bit avoids shuffling an entire row.
_MAX_BROADCAST_BITS = 8 * (32 << 20)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: file sizes for stored tables, very large if unknown."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def _estimate_input_bytes(df: DataFrame) -> int:
    """Return the larger of `estimate_size_bytes` and the total input size.

    Spark's size estimates for projections are unreliable.
    """
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    input_sizes = (leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))
    return max(estimate_size_bytes(df), sum(int(str(size)) for size in input_sizes))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the tables behind `rows` are within ``spark.sql.autoBroadcastJoinThreshold``."""
    return _estimate_input_bytes(df) <= _get_broadcast_threshold(df.sparkSession)


def fits_broadcast_with_margin(df: DataFrame) -> bool:
    """Like `fits_broadcast`, with a safety margin for narrow rows that compress well in Parquet."""
    return _PARQUET_COMPRESSION_RATIO * _estimate_input_bytes(
        df
    ) <= _get_broadcast_threshold(df.sparkSession)


def is_cached(df: DataFrame) -> bool:
    """Return whether `df` is deterministic and reads only cached tables, so reads are repeatable."""
    plan = df._jdf.queryExecution().optimizedPlan()
    leaves = plan.collectLeaves()
    leaf_names = {leaves.apply(i).nodeName() for i in range(leaves.size())}
    return leaf_names == {"InMemoryRelation"} and plan.deterministic()


def get_file_bytes_per_task(df: DataFrame) -> list[int] | None:
    """Return the bytes read by each task, or None unless `df` is an unfiltered scan of unsplit files."""
    plan = df._jdf.queryExecution().sparkPlan()
    while plan.nodeName() == "Project":
        plan = plan.child()
    if plan.getClass().getSimpleName() not in ("FileSourceScanExec", "RDDScanExec"):
        return None
    partition_sizes = []
    for partition in plan.inputRDD().partitions():
        if partition.getClass().getSimpleName() != "FilePartition":
            return None
        files = list(partition.files())
        # A single split may contain all of a file's rows.
        if any(file.length() < file.fileSize() for file in files):
            return None
        partition_sizes.append(sum(file.length() for file in files))
    return partition_sizes


def keys_fit_broadcast(spark: SparkSession, num_keys: int) -> bool:
    """Return whether `num_keys` keys fit within the broadcast threshold."""
    return num_keys * _KEY_ROW_BYTES <= _get_broadcast_threshold(spark)


def bits_fit_broadcast(spark: SparkSession, bits: int) -> bool:
    """Return whether a bitmap of length `bits` can be broadcast. False if broadcasts are disabled."""
    return _get_broadcast_threshold(spark) >= 0 and bits <= _MAX_BROADCAST_BITS


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_salt_bucket_count(spark: SparkSession) -> int:
    """Return the number of salt buckets needed to spread a hot key across all shuffle partitions."""
    return 4 * get_shuffle_partitions(spark)


def repartition_if_small(df: DataFrame, unique_column: str) -> DataFrame:
    """Repartition a small input across the available cores before expensive per-row work.

    A large input already has enough partitions and is returned unchanged, without a shuffle.
    """
    size_bytes = estimate_size_bytes(df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)
    if num_partitions < 2 or size_bytes >= num_cores * _TARGET_BYTES_PER_CORE:
        return df
    return df.repartition(num_partitions, unique_column)
