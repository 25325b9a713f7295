"""End-to-end pipeline: export, curation and the consumer, each tracking its own progress."""

from __future__ import annotations

import logging
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadreflow.plans.export import export_records
from cadreflow.schemas import CURATED_TOPIC, RAW_TOPIC, SOURCE_TABLES
from cadreflow.settings import PAGE_SIZE, FIXED_CLOCK_TIME
from cadreflow.sources.folders import BatchId, Folder
from cadreflow.sources.reporting_table import RecordStore, ReportingTable
from cadreflow.sources.tables import Source, read_table, read_tables
from cadreflow.sources.topics import FolderTopic, Topic, open_stored_topic
from cadreflow.sources.workspace import resolve_output_folder
from cadreflow.streaming.consumer import Consumer
from cadreflow.streaming.curation import Curation

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StreamingPipeline:
    """The curation and consumer jobs, coupled only by the curated topic."""

    curation: Curation
    consumer: Consumer

    @classmethod
    def within(
        cls,
        work_dir: Folder,
        table: RecordStore,
        raw: Topic | None = None,
        curated: Topic | None = None,
        clock: datetime | None = None,
        batch_size: int | None = None,
    ) -> StreamingPipeline:
        """Create a pipeline with its checkpoints, quarantine and default topics in `work_dir`."""
        raw = raw or FolderTopic(work_dir / "raw")
        curated = curated or FolderTopic(work_dir / "curated")
        checkpoint_root = work_dir / "curation_progress"
        return cls(
            Curation(
                raw=raw,
                curated=curated,
                progress=checkpoint_root,
                batch_size=batch_size,
            ),
            Consumer.within(
                work_dir, curated, table, clock=clock, batch_size=batch_size
            ),
        )

    def drain(self) -> None:
        """Load all available messages from the raw topic into the table, then stop."""
        self.curation.run()
        self.consumer.run()

    def follow(self, interval: str) -> None:
        """Run both streaming queries concurrently until one fails or is stopped."""
        with ExitStack() as stack:
            queries = []
            for stage in (self.curation, self.consumer):
                queries.append(stage.start(interval))
                stack.callback(queries[-1].stop)
            while not any(query.awaitTermination(1) for query in queries):
                continue

    def load(self, source: Source, page_size: int = PAGE_SIZE) -> int:
        """Export the source tables, call `drain`, and return the number of messages sent.

        If interrupted at any stage, a rerun completes the load: the new export is appended to the
        topic after the old one, and both streams resume from their checkpoints.
        """
        spark = self.curation.progress.spark
        clock = self.consumer.clock or datetime.now()
        sent_count = export_records(
            spark, source, self.curation.raw, clock, page_size
        ).total
        self.drain()
        log.info(
            "%d messages sent, %d rows upserted", sent_count, self.consumer.upserted
        )
        return sent_count


def raw_to_target_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    clock: datetime = FIXED_CLOCK_TIME,
) -> DataFrame:
    """Curate the raw topic in `data_dir` into a copy of its reporting table; return the copy."""
    work_dir = resolve_output_folder(spark, output, "chain")
    raw = open_stored_topic(spark, data_dir, RAW_TOPIC)
    table = ReportingTable.copied_from(data_dir, work_dir / "table")
    StreamingPipeline.within(work_dir, table, raw, clock=clock).drain()
    return table.read()


def source_to_target(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    clock: datetime = FIXED_CLOCK_TIME,
) -> DataFrame:
    """Export, curate and upsert the source tables into a copy of the reporting table."""
    tables = read_tables(spark, source, SOURCE_TABLES)
    work_dir = resolve_output_folder(spark, output, "load")
    table = ReportingTable.copied_from(source, work_dir / "table")
    StreamingPipeline.within(work_dir, table, clock=clock).load(tables)
    return table.read()


def backlog_catch_up(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    clock: datetime = FIXED_CLOCK_TIME,
) -> DataFrame:
    """Load both topic backlogs and a new export, working on copies of the table and topics.

    ``origin`` gives the source of each row: the export, the raw backlog, the curated backlog or
    the stored table. Rerun with the same `output` to complete an interrupted load.
    """
    tables = read_tables(spark, data_dir, SOURCE_TABLES)
    work_dir = resolve_output_folder(spark, output, "catch_up")
    table = ReportingTable.copied_from(data_dir, work_dir / "table")
    pipeline = StreamingPipeline.within(work_dir, table, clock=clock)
    backlog_end_offsets = {}
    for name, topic_copy in (
        (RAW_TOPIC, pipeline.curation.raw),
        (CURATED_TOPIC, pipeline.curation.curated),
    ):
        topic_copy.publish(read_table(spark, data_dir, name), BatchId("backlog", 0))
        backlog_end_offsets[name] = open_stored_topic(
            spark, data_dir, name
        ).next_offset()
    pipeline.load(tables)

    offset = F.col("msg_offset")
    origin = (
        F.when(offset.isNull(), "stored")
        .when(offset < backlog_end_offsets[CURATED_TOPIC], "curated")
        .when(
            offset
            < backlog_end_offsets[RAW_TOPIC] + pipeline.curation.renumbering().shift,
            "raw",
        )
        .otherwise("export")
    )
    loaded_df = table.read_with_offsets(
        pipeline.consumer.checkpoint().name, "msg_offset"
    )
    return loaded_df.withColumn("origin", origin).drop("msg_offset")
