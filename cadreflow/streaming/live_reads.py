"""Filtered queries on the reporting table while the consumer is loading it."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadreflow.operators.joins import union_all
from cadreflow.schemas import (
    BIGINT,
    CURATED_TOPIC,
    KEY,
    REPORTING_SCHEMA,
    REPORTING_TABLE,
    TEXT,
    build_schema,
)
from cadreflow.settings import FIXED_CLOCK_TIME
from cadreflow.sources.folders import BatchId, Folder
from cadreflow.sources.reporting_table import ReportingTable
from cadreflow.sources.tables import read_table
from cadreflow.sources.topics import open_stored_topic
from cadreflow.sources.workspace import resolve_output_folder
from cadreflow.streaming.consumer import Consumer

_OUTPUT_COLUMNS = (
    KEY,
    "fullname",
    "reg_date",
    "financialyear",
    "quarters",
    "isocode",
    "updated_at",
)
_RESULT_SCHEMA = build_schema(
    {"batch_no": BIGINT, "read_by": TEXT}
    | {n: REPORTING_SCHEMA[n].dataType for n in _OUTPUT_COLUMNS}
)


@dataclass(kw_only=True)
class ServingConsumer(Consumer):
    """After each batch, run the named queries in `reads` and append their results to `answers`.

    Each query is specified as keyword arguments to `ReportingTable.find`.
    """

    table: ReportingTable
    reads: Mapping[str, Mapping[str, str | datetime]]
    answers: Folder

    def open(self) -> DataFrame:
        self.answers.create()
        return super().open()

    def write_batch(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        super().write_batch(batch_df, batch_id)
        batch_number = F.lit(batch_id.number + 1).cast(BIGINT).alias("batch_no")
        result_dfs = (
            self.table.find(_OUTPUT_COLUMNS, **filters).select(
                batch_number, F.lit(name).alias("read_by"), *_OUTPUT_COLUMNS
            )
            for name, filters in self.reads.items()
        )
        self.answers.append(union_all(result_dfs), batch_id)


def live_table_reads(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    clock: datetime = FIXED_CLOCK_TIME,
    batch_size: int | None = None,
    financialyear: str = "2024",
    isocode: str = "LSK",
    start: datetime = datetime(2025, 1, 1),
    end: datetime = datetime(2025, 4, 1),
) -> DataFrame:
    """Load a copy of the table and return per-batch query results by year, province and date.

    By default the curated topic is loaded in four batches.
    """
    work_dir = resolve_output_folder(spark, output, "live_reads")
    topic = open_stored_topic(spark, data_dir, CURATED_TOPIC)
    table = ReportingTable(work_dir / "table")
    table.create(read_table(spark, data_dir, REPORTING_TABLE))
    queries = {
        "financialyear": {"financialyear": financialyear},
        "isocode": {"isocode": isocode},
        "reg_date": {"start": start, "end": end},
    }
    rows_per_batch = batch_size or max(1, (topic.read().count() + 3) // 4)
    results_dir = work_dir / "answers"
    ServingConsumer.within(
        work_dir,
        topic,
        table,
        clock=clock,
        batch_size=rows_per_batch,
        reads=queries,
        answers=results_dir,
    ).run()
    return results_dir.read(_RESULT_SCHEMA)
