"""Repair quarantined messages and upsert them after the load."""

from __future__ import annotations

import logging
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadreflow.operators.joins import unique_key_join
from cadreflow.operators.validation import repair_messages, validate
from cadreflow.schemas import KEY, VALUE_FIELDS
from cadreflow.settings import FIXED_CLOCK_TIME
from cadreflow.sources.folders import BatchId
from cadreflow.sources.workspace import materialize, resolve_output_folder
from cadreflow.streaming.consumer import Consumer, consumer_of_copy

log = logging.getLogger(__name__)


class RedriveResult(NamedTuple):
    """Message counts by redrive outcome, plus the applied `records` with their rejection reasons."""

    records: DataFrame
    applied: int
    superseded: int
    unrepairable: int

    def __str__(self) -> str:
        return "{} messages applied, {} superseded, {} unrepairable".format(*self[1:])


def redrive_quarantine(consumer: Consumer, clock: datetime) -> RedriveResult:
    """Upsert the messages quarantined by a stopped `consumer`, with invalid fields set to null.

    The latest repairable message per staff id is applied unless the table has a newer record, so
    the redrive is idempotent. The quarantine, including all rejection reasons, is left unchanged.
    """
    table = consumer.table
    writer_id = consumer.checkpoint().name
    quarantined_df = consumer.rejections()
    message = F.struct("msg_offset", "reasons", *VALUE_FIELDS)
    latest_df = materialize(
        repair_messages(validate(quarantined_df.drop("reasons"), table.schema))
        .groupBy(KEY)
        .agg(
            F.max_by(message, "msg_offset").alias("last"),
            F.count("*").alias("messages"),
        )
        .select(KEY, "last.*", "messages")
    )
    updates_df = materialize(table.still_new(latest_df, writer_id))
    applied_count = (
        0
        if updates_df.isEmpty()
        else table.apply(updates_df, BatchId(writer_id, None), clock)
    )
    repairable_count = latest_df.agg(F.sum("messages")).first()[0] or 0
    result = RedriveResult(
        updates_df,
        applied_count,
        repairable_count - applied_count,
        quarantined_df.count() - repairable_count,
    )
    log.info("%s", result)
    return result


def quarantine_redrive(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    clock: datetime = FIXED_CLOCK_TIME,
    redrive_clock: datetime = FIXED_CLOCK_TIME + timedelta(days=1),
) -> DataFrame:
    """Load a copy of the table, redrive the quarantine, and flag the redriven rows."""
    consumer = consumer_of_copy(
        data_dir, resolve_output_folder(spark, output, "redrive"), clock=clock
    )
    consumer.run()
    redriven_df = redrive_quarantine(consumer, redrive_clock).records.selectExpr(
        KEY, "msg_offset AS redriven_offset", "reasons AS redriven_reasons"
    )
    return unique_key_join(consumer.table.read(), redriven_df, KEY)
