"""Topics: ordered logs of (msg_offset, msg_time, msg_value), backed by a folder or by Kafka."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cadreflow.schemas import PARTITION, TOPIC_SCHEMA
from cadreflow.sources.backlog import Backlog, FileBacklog
from cadreflow.sources.extents import FILE_COLUMN, select_with_file_path
from cadreflow.sources.folders import BatchId, Folder
from cadreflow.sources.kafka import BrokerConfig, KafkaTopic
from cadreflow.sources.tables import read_table, get_table_folder

KAFKA_SCHEME = "kafka:"

# Topic reads are parallelized by file, so small files keep all cores busy without a shuffle.
MESSAGES_PER_FILE = 100_000

# Sidecar file with the min and max offsets, if any, of an immutable published batch.
_END_OFFSETS_FILE = "_offsets.json"


class Topic(Protocol):
    """The interface that jobs use to read from and publish to a topic."""

    def create(self) -> None:
        """Create the topic if it does not exist."""

    def read(self) -> DataFrame:
        """Return all messages currently in the topic, including the partition column."""

    def stream(
        self, batch_size: int | None = None, *, in_order: bool = False
    ) -> DataFrame:
        """Stream from the earliest message, in micro-batches of about `batch_size` messages.

        With `in_order`, micro-batches follow offset order and must be read through `backlog`.
        """

    def backlog(self, micro_batch: DataFrame) -> Backlog:
        """Return the messages for one micro-batch of `stream`."""

    def may_have_partitions(self) -> bool:
        """Return False if offsets are known to define a total order over the topic's messages."""

    def parts_by_others(self, writer: str) -> int:
        """Count the parts from other writers. `writer` is free to assign offsets while it is 0."""

    def first_offset(self) -> int:
        """Return the earliest offset, or 0 if the topic is empty."""

    def next_offset(self) -> int:
        """Return the starting offset that a publisher should use for new messages."""

    def publish(self, messages: DataFrame, batch: BatchId) -> None:
        """Publish messages, preserving offset order for each staff ID."""


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed `Topic` with publisher-assigned offsets and exactly-once batch writes."""

    folder: Folder

    def create(self) -> None:
        self.folder.create()

    def read(self) -> DataFrame:
        return self.folder.read(TOPIC_SCHEMA).fillna({PARTITION: 0})

    def stream(
        self, batch_size: int | None = None, *, in_order: bool = False
    ) -> DataFrame:
        if in_order:
            # Files are not ordered by offset, so stream just the paths and offsets of all new ones.
            return select_with_file_path(
                self.folder.stream(TOPIC_SCHEMA, undivided=True), "msg_offset"
            )
        return self.folder.stream(TOPIC_SCHEMA, batch_size).fillna({PARTITION: 0})

    def backlog(self, micro_batch: DataFrame) -> Backlog:
        return (FileBacklog if FILE_COLUMN in micro_batch.columns else Backlog)(
            micro_batch
        )

    def may_have_partitions(self) -> bool:
        """Check the first file for a partition column. An empty topic may be partitioned later."""
        if not self.folder.names():
            return True
        stored_df = self.folder.spark.read.parquet(
            self.folder.path, recursiveFileLookup=True
        )
        return PARTITION in stored_df.columns

    def parts_by_others(self, writer: str) -> int:
        return sum(writer not in name for name in self.folder.names())

    def first_offset(self) -> int:
        if (offset_bounds := self._batch_ends()) is not None:
            return min(offset_bounds, default=0)
        return self.read().agg(F.min("msg_offset")).first()[0] or 0

    def next_offset(self) -> int:
        if (offset_bounds := self._batch_ends()) is not None:
            return max(offset_bounds, default=-1) + 1
        max_offset = self.read().agg(F.max("msg_offset")).first()[0]
        return 0 if max_offset is None else max_offset + 1

    def publish(self, messages: DataFrame, batch: BatchId) -> None:
        batch_folder = self.folder.part(batch)
        observation = Observation()
        already_published = batch_folder.exists()
        observed_df = messages.observe(
            observation, F.min("msg_offset"), F.max("msg_offset")
        )
        # Zstandard compresses JSON to about half the size that Snappy does.
        written = self.folder.append(
            observed_df, batch, compression="zstd", maxRecordsPerFile=MESSAGES_PER_FILE
        )
        if not already_published:
            offsets = observation.get.values() if written else ()
            (batch_folder / _END_OFFSETS_FILE).write_json(
                [offset for offset in offsets if offset is not None]
            )

    def _batch_ends(self) -> list[int] | None:
        """Return the min and max offsets of every batch, or None if the data must be scanned.

        A scan is needed for external files, or if a publisher stopped before writing its sidecar.
        """
        offset_bounds = []
        for name in self.folder.names():
            offsets_file = self.folder / name / _END_OFFSETS_FILE
            if not name.startswith("batch=") or not offsets_file.exists():
                return None
            offset_bounds += offsets_file.read_json()
        return offset_bounds


def open_topic(spark: SparkSession, location: str) -> Topic:
    """Open the topic at `location`: ``kafka:NAME`` on the configured broker, or a folder path."""
    if location.startswith(KAFKA_SCHEME):
        return KafkaTopic(
            spark, location.removeprefix(KAFKA_SCHEME), BrokerConfig.configured(spark)
        )
    return FolderTopic(Folder(spark, location))


def open_stored_topic(spark: SparkSession, data_dir: str, name: str) -> FolderTopic:
    """Open the topic stored as table `name` in `data_dir`, after validating its columns."""
    read_table(spark, data_dir, name)
    return FolderTopic(get_table_folder(spark, data_dir, name))
