"""Audit data loss, conversions and rejections between the topics and the reporting table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadreflow.functions.text import strict_integer
from cadreflow.operators.codec import explode_json_members
from cadreflow.operators.joins import union_all
from cadreflow.operators.numbering import POSITION_COLUMN, number_rows
from cadreflow.operators.validation import MALFORMED, is_valid_after_curation, validate
from cadreflow.schemas import (
    BIGINT,
    CURATED_TOPIC,
    FIELDS,
    INT,
    INTEGER_FIELDS,
    KEY,
    RAW_TOPIC,
    REPORTING_TABLE,
    TOPICS,
)
from cadreflow.settings import STRICT_BATCH_SIZE, require_positive
from cadreflow.sources.tables import Source, read_messages, read_table
from cadreflow.sources.workspace import materialize

_OUTCOMES = ("json_null", "lost", "converted", "intact")


def message_schema_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the JSON keys and types in both topics to find fields that the fixed schema drops."""
    json_members = union_all(
        explode_json_members(read_messages(spark, source, topic)).withColumn(
            "topic", F.lit(topic)
        )
        for topic in TOPICS
    )
    return (
        json_members.groupBy("topic", "field_name", "json_kind")
        .agg(
            F.count("field_name").alias("messages"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
        )
        .filter("messages > 0")
        .withColumn("in_schema", F.col("field_name").isin(*FIELDS))
    )


def curation_field_loss(spark: SparkSession, source: Source) -> DataFrame:
    """Count curation outcomes per field: absent, null, lost, converted or intact."""
    name = F.col("field_name")
    text = F.col("text")
    json_type = F.col("json_kind")
    parsed_int = F.when(name == KEY, strict_integer(text, BIGINT)).otherwise(
        strict_integer(text, INT)
    )
    is_integer_field = name.isin(*INTEGER_FIELDS)
    outcome = (
        F.when(json_type == "null", "json_null")
        .when(is_integer_field & parsed_int.isNull(), "lost")
        .when(is_integer_field == (json_type == "string"), "converted")
        .otherwise("intact")
    )
    # Group unknown keys under null, which limits field_name to 29 distinct values.
    counts = (
        explode_json_members(read_messages(spark, source, RAW_TOPIC))
        .groupBy(
            F.when(name.isin(*FIELDS), name).alias("field_name"),
            outcome.alias("outcome"),
        )
        .agg(F.count("*").alias("members"), F.count_if("closes").alias("objects"))
    )
    map_entry = F.when(
        name.isNotNull(), F.struct(F.struct("field_name", "outcome"), "members")
    )
    summary = counts.agg(
        F.coalesce(F.sum("objects"), F.lit(0)).alias("objects"),
        F.map_from_entries(F.collect_list(map_entry)).alias("found"),
    )
    return (
        summary.withColumn("field_name", F.explode(F.lit(list(FIELDS))))
        .selectExpr(
            "field_name",
            "objects",
            *(
                f"coalesce(found[struct(field_name, '{label}' AS outcome)], 0) AS {label}"
                for label in _OUTCOMES
            ),
        )
        .selectExpr(
            "field_name", f"objects - {' - '.join(_OUTCOMES)} AS absent", *_OUTCOMES
        )
    )


def upsert_batch_log(
    spark: SparkSession, source: Source, batch_size: int = STRICT_BATCH_SIZE
) -> DataFrame:
    """Summarize each consumer batch, including the first rejection that would fail a strict run."""
    require_positive(batch_size=batch_size)
    validated = validate(read_messages(spark, source, CURATED_TOPIC)).selectExpr(
        "msg_offset", f"if(reasons IS NULL, {KEY}, NULL) AS accepted_id"
    )
    # Materialize first so that sampling for the sort does not parse every message a second time.
    numbered = number_rows(materialize(validated), ["msg_offset"]).rows
    rejected_offset = F.when(F.col("accepted_id").isNull(), F.col("msg_offset"))
    return numbered.groupBy(
        F.expr(f"{POSITION_COLUMN} div {batch_size} + 1").alias("batch_no")
    ).agg(
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.count("*").alias("messages"),
        F.count(rejected_offset).alias("rejected"),
        F.min(rejected_offset).alias("first_rejected_offset"),
        F.count_distinct("accepted_id").alias("distinct_staff"),
    )


def stage_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Return a single row counting raw messages as dropped, rejected, superseded or upserted."""
    messages = validate(read_messages(spark, source, RAW_TOPIC)).select(
        KEY,
        F.when(F.col("reasons") == MALFORMED, "dropped")
        .when(is_valid_after_curation(), "accepted")
        .otherwise("rejected")
        .alias("fate"),
    )
    target_keys = read_table(spark, source, REPORTING_TABLE).selectExpr(
        KEY, "'stored' AS fate"
    )
    statuses = ("dropped", "rejected", "accepted", "stored")
    return (
        messages.unionByName(target_keys)
        .groupBy(KEY)
        .agg(
            *(F.count_if(F.col("fate") == status).alias(status) for status in statuses)
        )
        .selectExpr(
            "sum(dropped + rejected + accepted) AS raw_messages",
            "sum(dropped) AS dropped",
            "sum(rejected) AS rejected",
            "sum(greatest(accepted - 1, 0)) AS superseded",
            "count_if(accepted > 0 AND stored = 0) AS inserted",
            "count_if(accepted > 0 AND stored > 0) AS updated",
            "count_if(accepted > 0 OR stored > 0) AS final_rows",
        )
        .fillna(0)
    )


def bypass_difference(spark: SparkSession, source: Source) -> DataFrame:
    """Return staff whose latest valid message would differ if curation were bypassed."""
    offset = F.col("msg_offset")
    return (
        validate(read_messages(spark, source, RAW_TOPIC))
        .filter(is_valid_after_curation())
        .groupBy(KEY)
        .agg(
            F.max(offset).alias("curated_offset"),
            F.max(F.when(F.col("reasons").isNull(), offset)).alias("bypass_offset"),
        )
        .filter("NOT curated_offset <=> bypass_offset")
    )


def rejection_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Count invalid messages by topic and rejection reason to help prioritize fixes.

    A message with several reasons is counted under each. ``staff`` counts distinct valid IDs.
    """
    rejections = union_all(
        validate(read_messages(spark, source, topic)).selectExpr(
            f"'{topic}' AS topic",
            "explode(split(reasons, ',')) AS reason",
            KEY,
            "msg_offset",
        )
        for topic in TOPICS
    )
    return rejections.groupBy("topic", "reason").agg(
        F.count("*").alias("messages"),
        F.count_distinct(KEY).alias("staff"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    )


def blocked_staff(spark: SparkSession, source: Source) -> DataFrame:
    """Return staff whose latest curated message was rejected, leaving their row stale or missing.

    Only these quarantined messages need repair; the others are superseded by later messages.
    ``accepted_offset`` is the offset of the latest valid message, or null if there is none.
    """
    offset = F.col("msg_offset")
    return (
        validate(read_messages(spark, source, CURATED_TOPIC))
        .groupBy(KEY)
        .agg(
            F.max(F.when(F.col(KEY).isNotNull(), offset)).alias("rejected_offset"),
            F.max_by("reasons", offset).alias("reasons"),
            F.max(F.when(F.col("reasons").isNull(), offset)).alias("accepted_offset"),
        )
        .filter("rejected_offset IS NOT NULL AND reasons IS NOT NULL")
    )
