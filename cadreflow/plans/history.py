"""Reconstruct the history that upserts discard: record versions, changes and late arrivals."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadreflow.functions.records import differing_fields, record_values
from cadreflow.functions.times import timestamp_ntz_literal
from cadreflow.operators.sequences import (
    compute_offset_boundaries,
    build_record_versions,
    with_previous_record,
)
from cadreflow.operators.sizing import repartition_if_small
from cadreflow.operators.validation import filter_valid_messages, validate
from cadreflow.schemas import CURATED_TOPIC, KEY, REPORTING_TABLE
from cadreflow.sources.tables import Source, read_table, read_tables
from cadreflow.sources.workspace import resolve_output_folder, save


def _extract_valid_records(messages: DataFrame) -> DataFrame:
    records = filter_valid_messages(
        validate(repartition_if_small(messages, "msg_offset"))
    )
    return records.select(
        KEY, "msg_offset", "msg_time", record_values().alias("record")
    )


def _union_with_stored(target: DataFrame, messages: DataFrame) -> DataFrame:
    """Union the valid message records with the existing target rows, which get a null offset."""
    existing_records = target.select(KEY, record_values().alias("record"))
    return _extract_valid_records(messages).unionByName(
        existing_records, allowMissingColumns=True
    )


def upsert_change_feed(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write a change feed that classifies each valid message as insert, update or unchanged."""
    messages, target = read_tables(
        spark, source, (CURATED_TOPIC, REPORTING_TABLE)
    ).values()
    change_type = (
        F.when(F.col("previous").isNull(), "insert")
        .when(F.col("changed_columns").isNull(), "unchanged")
        .otherwise("update")
    )
    change_feed = (
        with_previous_record(
            _union_with_stored(target, messages), compute_offset_boundaries(messages)
        )
        .filter(F.col("msg_offset").isNotNull())
        .withColumn("changed_columns", differing_fields("record", "previous"))
        .select("msg_offset", KEY, change_type.alias("effect"), "changed_columns")
    )
    return save(change_feed, resolve_output_folder(spark, output, "change_feed"))


def staff_history(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write every version of each staff record with its effective offset range (SCD Type 2)."""
    messages = read_table(spark, source, CURATED_TOPIC)
    history = build_record_versions(
        _extract_valid_records(messages), compute_offset_boundaries(messages)
    ).select(
        KEY,
        "record.*",
        "version_no",
        "from_offset",
        "from_time",
        "to_offset",
        "messages",
    )
    return save(history, resolve_output_folder(spark, output, "history"))


def target_as_of(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    cutoff: datetime = datetime(2025, 8, 1),
) -> DataFrame:
    """Write a separate snapshot of the reporting table by replaying messages sent before `cutoff`.

    ``source_offset`` identifies the row's source message, or is null if the existing row was kept.
    """
    messages, target = read_tables(
        spark, source, (CURATED_TOPIC, REPORTING_TABLE)
    ).values()
    snapshot = (
        _union_with_stored(
            target, messages.filter(F.col("msg_time") < timestamp_ntz_literal(cutoff))
        )
        .groupBy(KEY)
        .agg(
            # Use a struct so that an existing row's null offset sorts first and is not skipped.
            F.max_by("record", F.struct("msg_offset")).alias("record"),
            F.max("msg_offset").alias("source_offset"),
        )
        .select(KEY, "record.*", "source_offset")
    )
    return save(snapshot, resolve_output_folder(spark, output, "table_as_of"))


def stale_overwrites(spark: SparkSession, source: Source) -> DataFrame:
    """Return staff whose latest record was overwritten by an older, late-arriving message."""
    message = F.struct("msg_offset", "msg_time", "record")
    return (
        _extract_valid_records(read_table(spark, source, CURATED_TOPIC))
        .groupBy(KEY)
        .agg(
            F.max_by(message, "msg_offset").alias("winner"),
            F.max_by(message, F.struct("msg_time", "msg_offset")).alias("newest"),
        )
        .filter("winner.msg_time < newest.msg_time")
        .selectExpr(
            KEY,
            "winner.msg_offset AS winner_offset",
            "winner.msg_time AS winner_time",
            "newest.msg_offset AS newest_offset",
            "newest.msg_time AS newest_time",
            "NOT winner.record <=> newest.record AS values_differ",
        )
    )
