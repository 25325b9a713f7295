"""Approximate aggregates. Each scans its table once and shuffles only bounded-size summaries."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadreflow.functions.text import card_number
from cadreflow.operators.codec import decode
from cadreflow.schemas import KEY, RAW_TOPIC, REPORTING_TABLE
from cadreflow.sources.tables import Source, read_messages, read_table
from cadreflow.sources.workspace import materialize

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14
# A frequent-items sketch with this many counters has an error below 0.04% of all messages.
_MAX_TRACKED_IDS = 10_000
# Each scan task builds its own sketches, which are merged in this many buckets before the final
# merge.
_NUM_MERGE_BUCKETS = 256

_WAIT_QUANTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}


def _with_merge_bucket(df: DataFrame) -> DataFrame:
    return df.withColumn("lane", F.spark_partition_id() % _NUM_MERGE_BUCKETS)


def approx_people_reached(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the count of distinct card numbers per province and for the whole programme."""
    partial_sketches = (
        _with_merge_bucket(
            read_table(spark, source, "registration").select("province_id", "nrc")
        )
        .groupBy("province_id", "lane")
        .agg(
            F.count("*").alias("registrations"),
            F.hll_sketch_agg(card_number("nrc"), _REGISTER_BITS).alias("cards"),
        )
    )
    merge_aggs = [
        F.coalesce(F.sum("registrations"), F.lit(0)).alias("registrations"),
        F.hll_union_agg("cards").alias("cards"),
    ]
    provinces = partial_sketches.groupBy("province_id").agg(*merge_aggs)
    estimate_expr = "hll_sketch_estimate(cards) AS people"
    return provinces.selectExpr(
        "false AS is_total", "province_id", "registrations", estimate_expr
    ).union(
        provinces.agg(*merge_aggs).selectExpr(
            "true", "NULL", "registrations", estimate_expr
        )
    )


def approx_days_to_post_test(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the p50, p90 and p99 days from registration to post-test for each province.

    Waits are whole days, so their histogram is as small as a sketch and gives exact quantiles.
    """
    province_window = Window.partitionBy("isocode")
    quantile_aggs = (
        F.min(
            F.when(F.col("so_far") >= quantile * F.col("trainees"), F.col("wait"))
        ).alias(name)
        for name, quantile in _WAIT_QUANTILES.items()
    )
    return (
        read_table(spark, source, REPORTING_TABLE)
        .select("isocode", F.datediff("posttestdate", "reg_date").alias("wait"))
        .filter("wait >= 0")
        .groupBy("isocode", "wait")
        .count()
        .withColumn("so_far", F.sum("count").over(province_window.orderBy("wait")))
        .withColumn("trainees", F.sum("count").over(province_window))
        .groupBy("isocode", "trainees")
        .agg(*quantile_aggs)
    )


def approx_hot_staff(
    spark: SparkSession, source: Source, share: float = 0.01
) -> DataFrame:
    """Find heavy-hitter staff ids in the raw topic, such as shared or demo accounts.

    Reports every id with at least `share` of the keyed messages, and none with under half of that.
    """
    if not 20 / _MAX_TRACKED_IDS <= share <= 1:
        raise ValueError(
            f"the sketch can find shares from {20 / _MAX_TRACKED_IDS} to 1, not {share}"
        )
    keyed_df = (
        decode(read_messages(spark, source, RAW_TOPIC), (KEY,)).select(KEY).dropna()
    )
    # An id outside a bucket's top k has less than a tenth of `share` of that bucket's messages.
    top_k = F.expr(
        f"approx_top_k({KEY}, {math.ceil(10 / share)}, {_MAX_TRACKED_IDS}) AS frequent"
    )
    bucket_stats = materialize(
        _with_merge_bucket(keyed_df)
        .groupBy("lane")
        .agg(top_k, F.count("*").alias("rows"))
    )
    return (
        bucket_stats.select(F.inline("frequent").alias(KEY, "messages"))
        .groupBy(KEY)
        .agg(F.sum("messages").alias("messages"))
        .withColumn("keyed_messages", bucket_stats.select(F.sum("rows")).scalar())
        .filter(F.col("messages") >= 0.75 * share * F.col("keyed_messages"))
    )
