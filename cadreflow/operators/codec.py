"""Encode rows as JSON messages and decode them. Supports batch and streaming, with no shuffles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cadreflow.functions.json_text import (
    is_json_value,
    json_kind,
    to_json_object,
    parse_object_fields,
    parse_tagged_members,
    strip_tag,
)
from cadreflow.functions.text import strict_integer
from cadreflow.schemas import (
    FIELDS,
    INTEGER_FIELDS,
    KEY,
    MESSAGE_COLUMNS,
    PARTITION,
    RECORD_TYPES,
)


def evaluate_once(value: Column) -> Column:
    """Wrap `value` in a single-row generator so that it is evaluated only once.

    Spark inlines a column's expression into each filter on it, but not through a generator.
    """
    return F.explode_outer(F.array(value))


def encode(rows: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Serialize each row's `fields` as a JSON message, keeping its offset, time and any partition."""
    value = to_json_object(StructType([rows.schema[name] for name in fields]))
    partition_cols = [PARTITION] if PARTITION in rows.columns else []
    return rows.select(
        "msg_offset", "msg_time", value.alias("msg_value"), *partition_cols
    )


def parse(messages: DataFrame, fields: tuple[str, ...] = FIELDS) -> DataFrame:
    """Add ``body``, a struct of `fields` as strings, or null if msg_value is not a JSON object."""
    return messages.withColumn(
        "body", evaluate_once(parse_object_fields(F.col("msg_value"), fields))
    )


def explode_json_members(messages: DataFrame) -> DataFrame:
    """Explode JSON objects into one row per top-level key: msg_offset, field_name, text, json_kind.

    Duplicate keys keep their last value, and an empty object yields a row with a null field_name.
    ``closes`` is true for exactly one row per object.
    """
    parsed_df = messages.select(
        "msg_offset",
        evaluate_once(parse_tagged_members(F.col("msg_value"))).alias("object"),
    )
    keys = F.col("object.key")
    has_duplicate_keys = F.size(F.array_distinct(keys)) < F.size(keys)
    return (
        parsed_df.filter("object IS NOT NULL")
        .withColumns(
            {
                "size": F.size(keys),
                "backwards": F.when(has_duplicate_keys, F.reverse(keys)),
            }
        )
        .selectExpr("msg_offset", "size", "backwards", "posexplode_outer(object)")
        .filter("backwards IS NULL OR array_position(backwards, col.key) = size - pos")
        .select(
            "msg_offset",
            F.expr("size = 0 OR pos = size - 1").alias("closes"),
            strip_tag(F.col("col.key")).alias("field_name"),
            strip_tag(F.col("col.value")).alias("text"),
            json_kind(F.col("col.value")).alias("json_kind"),
        )
    )


def integer_field(name: str) -> Column:
    """Extract the staff id or a score from the ``body`` added by `parse`, or null if invalid."""
    return strict_integer(F.col(f"body.{name}"), RECORD_TYPES[name])


def with_staff_id(messages: DataFrame) -> DataFrame:
    """Add the decoded staff id to every message, using null for those that `decode` would drop."""
    return parse(messages, (KEY,)).withColumn(KEY, integer_field(KEY)).drop("body")


def decode(messages: DataFrame, fields: tuple[str, ...] = FIELDS) -> DataFrame:
    """Leniently decode each message's `fields` into columns.

    Messages that aren't JSON objects are dropped. Invalid staff ids and scores, including
    fractional values, become null. Dates keep their original string values.
    """
    objects_df = (
        parse(messages, fields).filter(F.col("body").isNotNull()).select("*", "body.*")
    )
    integer_cols = {
        name: integer_field(name) for name in fields if name in INTEGER_FIELDS
    }
    return objects_df.withColumns(integer_cols).drop("body")


def dead_letters(messages: DataFrame) -> DataFrame:
    """Return the messages that `decode` drops, with the reason in ``cause``."""
    value = F.col("msg_value")
    cause = (
        F.when(value.isNull(), "null_value")
        .when(value.rlike(r"\A[ \t\r\n]*\z"), "blank")
        .when(is_json_value(value), "not_object")
        .otherwise("malformed")
    )
    invalid_df = parse(messages, (KEY,)).filter(F.col("body").isNull())
    return invalid_df.select(*MESSAGE_COLUMNS, cause.alias("cause"))
