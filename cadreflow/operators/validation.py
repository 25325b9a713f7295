"""Validate messages against the reporting table's constraints before writing them.

A message is rejected for one or more of these reasons:

- ``malformed``: the payload is not exactly one JSON object;
- ``null:staffid``: the key is missing or null;
- ``int:FIELD``, ``time:FIELD``: the value cannot be cast to the column's type;
- ``length:FIELD``: the value exceeds the column's maximum length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cadreflow.functions.records import concat_matching_labels
from cadreflow.functions.text import strict_integer
from cadreflow.functions.times import strict_time
from cadreflow.operators.codec import evaluate_once, parse
from cadreflow.schemas import (
    BIGINT,
    FIELDS,
    KEY,
    REPORTING_SCHEMA,
    SCORE_FIELDS,
    TEXT,
    TEXT_LIMITS,
    TIME,
    build_schema,
)

MALFORMED = "malformed"
QUARANTINE_SCHEMA = build_schema(
    {"msg_offset": BIGINT, "msg_value": TEXT, "reasons": TEXT}
)


def validate(messages: DataFrame, schema: StructType = REPORTING_SCHEMA) -> DataFrame:
    """Add the 28 parsed fields, cast to `schema`, and ``reasons`` (null for valid messages)."""
    casts = {}
    checks = {
        MALFORMED: "body IS NULL",
        f"null:{KEY}": f"body IS NOT NULL AND body.{KEY} IS NULL",
    }
    for name in FIELDS:
        dtype = schema[name].dataType
        cast_failed = f"body.{name} IS NOT NULL AND {name} IS NULL"
        if dtype == TEXT:
            checks[f"length:{name}"] = f"char_length({name}) > {TEXT_LIMITS[name]}"
        elif dtype == TIME:
            casts[name], checks[f"time:{name}"] = strict_time(F.col(name)), cast_failed
        else:
            casts[name], checks[f"int:{name}"] = (
                strict_integer(F.col(name), dtype),
                cast_failed,
            )
    records = parse(messages).select("*", "body.*").withColumns(casts)
    return records.withColumn(
        "reasons", evaluate_once(concat_matching_labels(checks))
    ).drop("body")


def filter_valid_messages(validated: DataFrame) -> DataFrame:
    """Return the messages that passed `validate`, with their typed fields."""
    return validated.filter(F.col("reasons").isNull()).drop("reasons")


def filter_rejected_messages(validated: DataFrame) -> DataFrame:
    """Return the messages that failed `validate`, in the quarantine schema."""
    return validated.filter(F.col("reasons").isNotNull()).select(
        *QUARANTINE_SCHEMA.names
    )


def repair_messages(validated: DataFrame) -> DataFrame:
    """Return the messages from `validate` that have a valid key, setting invalid fields to null."""
    string_columns = (
        field.name for field in validated.schema if field.dataType == TEXT
    )
    # Values that failed to cast are already null.
    length_checked_columns = {
        name: F.when(F.char_length(name) <= TEXT_LIMITS[name], F.col(name))
        for name in string_columns
        if name in TEXT_LIMITS
    }
    return validated.filter(F.col(KEY).isNotNull()).withColumns(length_checked_columns)


def drop_valid_payloads(validated: DataFrame) -> DataFrame:
    """Null out msg_value on valid rows: it dominates row size and only the quarantine needs it."""
    return validated.withColumn(
        "msg_value", F.expr("if(reasons IS NULL, NULL, msg_value)")
    )


def is_valid_after_curation() -> Column:
    """Return a predicate for messages from `validate` that would be valid if curated first.

    Curation sets invalid scores to null but does not fix any other validation error.
    """
    fixable_reasons = F.array(*(F.lit(f"int:{name}") for name in SCORE_FIELDS))
    remaining_reasons = F.array_except(F.split("reasons", ","), fixable_reasons)
    return F.col("reasons").isNull() | (F.size(remaining_reasons) == 0)
