"""Streaming monitors for the raw topic: message volume, invalid messages and export runs.

Messages can arrive months late and must still be counted, so there is no watermark. The state is
still small: one row per non-empty 15-minute window, or at most about 35,000 rows a year.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadreflow.operators.codec import integer_field, parse
from cadreflow.schemas import BIGINT, KEY, RAW_TOPIC, TIME, build_schema
from cadreflow.sources.folders import BatchId, Folder
from cadreflow.sources.keyed_table import KeyedTable
from cadreflow.sources.topics import Topic, open_stored_topic
from cadreflow.sources.workspace import cached, resolve_output_folder
from cadreflow.streaming.job import StatefulJob

_WINDOW_SCHEMA = build_schema(
    {
        "window_start": TIME,
        "messages": BIGINT,
        "dropped": BIGINT,
        "without_key": BIGINT,
        "total_bytes": BIGINT,
    }
)
_RUN_SCHEMA = build_schema(
    {
        "run_start": TIME,
        "run_end": TIME,
        "messages": BIGINT,
        "first_offset": BIGINT,
        "last_offset": BIGINT,
    }
)
_SLICE_SCHEMA = build_schema(
    {"slice_start": TIME, **{f.name: f.dataType for f in _RUN_SCHEMA}}
)


@dataclass(kw_only=True)
class IngestMonitor(StatefulJob):
    """Count messages, invalid messages and bytes per event-time window."""

    topic: Topic
    output: Folder
    window: str = "15 minutes"
    output_mode = "update"

    @property
    def _table(self) -> KeyedTable:
        return KeyedTable(self.output, _WINDOW_SCHEMA, "window_start")

    def read(self) -> DataFrame:
        """Return the counts as of the latest batch."""
        return self._table.read()

    def open(self) -> DataFrame:
        self._table.create()
        is_malformed = F.col("body").isNull()
        return (
            parse(self.topic.stream(self.batch_size), (KEY,))
            .groupBy(F.window("msg_time", self.window)["start"].alias("window_start"))
            .agg(
                F.count("*").alias("messages"),
                F.count_if(is_malformed).alias("dropped"),
                F.count_if(~is_malformed & integer_field(KEY).isNull()).alias(
                    "without_key"
                ),
                F.sum(F.coalesce(F.octet_length("msg_value"), F.lit(0))).alias(
                    "total_bytes"
                ),
            )
        )

    def is_written(self, batch_id: BatchId) -> bool:
        return self._table.has(batch_id)

    def write_result(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        self._table.upsert(batch_df, batch_id)


@dataclass(kw_only=True)
class ExportRunMonitor(StatefulJob):
    """Sessionize messages into export runs, with no gap longer than `gap_seconds` within a run.

    The stream aggregates messages into tumbling windows (slices) of the gap length, so a slice
    never spans two runs. The slices are merged into runs after each batch, so a late message may
    combine two runs. Each month is sessionized separately, and only its first and last runs can
    then be merged with those of other months.
    """

    topic: Topic
    output: Folder
    gap_seconds: int = 900
    output_mode = "update"

    @property
    def _table(self) -> KeyedTable:
        return KeyedTable(self.output, _RUN_SCHEMA, "run_start")

    @property
    def _slices(self) -> KeyedTable:
        return KeyedTable(self.checkpoint() / "slices", _SLICE_SCHEMA, "slice_start")

    def read(self) -> DataFrame:
        """Return the export runs as of the latest batch."""
        return self._table.read()

    def open(self) -> DataFrame:
        self._table.create()
        time_slice = F.window("msg_time", f"{self.gap_seconds} seconds")
        return (
            self.topic.stream(self.batch_size)
            .groupBy(time_slice["start"].alias("slice_start"))
            .agg(
                F.min("msg_time").alias("run_start"),
                F.max("msg_time").alias("run_end"),
                F.count("*").alias("messages"),
                F.min("msg_offset").alias("first_offset"),
                F.max("msg_offset").alias("last_offset"),
            )
        )

    def is_written(self, batch_id: BatchId) -> bool:
        return self._slices.has(batch_id)

    def write_result(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        slice_table = self._slices
        slice_table.upsert(batch_df, batch_id)
        slices_df = slice_table.read().withColumn(
            "month", F.trunc("run_start", "month")
        )
        with cached(self._merged(slices_df, "month")) as runs_df:
            gap = F.make_dt_interval(secs=F.lit(self.gap_seconds))
            padded_start = F.col("run_start") - gap
            padded_end = F.col("run_end") + gap
            within_month = F.trunc(padded_start, "month") == F.trunc(
                padded_end, "month"
            )
            boundary_runs_df = self._merged(runs_df.filter(~within_month))
            self._table.overwrite(
                runs_df.filter(within_month).unionByName(boundary_runs_df), batch_id
            )

    def _merged(self, intervals_df: DataFrame, *group_keys: str) -> DataFrame:
        duration_seconds = F.expr("CAST(run_end - run_start AS DECIMAL(18, 6))")
        session_gap = F.make_interval(secs=duration_seconds + self.gap_seconds)
        return (
            intervals_df.groupBy(
                *group_keys, F.session_window("run_start", session_gap)
            )
            .agg(
                F.min("run_start").alias("run_start"),
                F.max("run_end").alias("run_end"),
                F.sum("messages").alias("messages"),
                F.min("first_offset").alias("first_offset"),
                F.max("last_offset").alias("last_offset"),
            )
            .select(*_RUN_SCHEMA.names)
        )


def _run_monitor(
    job_cls: type[IngestMonitor | ExportRunMonitor], data_dir: str, work_dir: Folder
) -> DataFrame:
    topic = open_stored_topic(work_dir.spark, data_dir, RAW_TOPIC)
    monitor = job_cls(
        topic=topic, output=work_dir / "table", progress=work_dir / "progress"
    )
    monitor.run()
    return monitor.read()


def stream_ingest_windows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return volume and invalid message counts per 15 minutes for the raw topic in `data_dir`."""
    return _run_monitor(
        IngestMonitor, data_dir, resolve_output_folder(spark, output, "ingest_windows")
    )


def stream_export_runs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the export runs in the raw topic of `data_dir`, to spot missing or truncated runs."""
    return _run_monitor(
        ExportRunMonitor, data_dir, resolve_output_folder(spark, output, "export_runs")
    )
