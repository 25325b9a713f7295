"""Base class for jobs that read a topic in fixed-size batches and rely on ordering per staff id."""

from __future__ import annotations

from abc import abstractmethod
from dataclasses import dataclass, field
from itertools import chain
from typing import ClassVar, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadreflow.operators.codec import decode
from cadreflow.operators.sizing import get_file_bytes_per_task, repartition_if_small
from cadreflow.schemas import BIGINT, INT, KEY, PARTITION, build_schema
from cadreflow.settings import get_default_batch_size
from cadreflow.sources.folders import BatchId
from cadreflow.sources.journal import Journal
from cadreflow.sources.keyed_table import KeyedTable
from cadreflow.sources.layout import RangeSortedLayout
from cadreflow.sources.tables import SourceError
from cadreflow.sources.topics import Topic
from cadreflow.sources.workspace import cached
from cadreflow.streaming.job import StreamJob

_KEY_PARTITION_SCHEMA = build_schema({KEY: BIGINT, PARTITION: INT})


def repartition_batch_if_skewed(messages_df: DataFrame) -> DataFrame:
    """Apply `repartition_if_small` if any task has more than twice the average load per core."""
    repartitioned_df = repartition_if_small(messages_df, "msg_offset")
    if repartitioned_df is messages_df:
        return messages_df
    num_cores = messages_df.sparkSession.sparkContext.defaultParallelism
    if (sizes := get_file_bytes_per_task(messages_df)) is None:
        sizes = [
            size
            for _, size in messages_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    return (
        messages_df
        if num_cores * max(sizes, default=0) <= 2 * sum(sizes)
        else repartitioned_df
    )


class _OffsetRange(NamedTuple):
    """Offsets of batch `number` in a micro-batch: `after` (exclusive) to `last` (inclusive)."""

    number: int
    micro_batch: int
    after: int | None = None
    last: int | None = None


@dataclass(kw_only=True)
class TopicJob(StreamJob):
    """Process a topic in offset-ordered batches of exactly `batch_size` messages, if set.

    Only the last available batch may be smaller, and messages that share an offset across
    partitions are never split. Each offset range is checkpointed before its batch is written, so a
    restart replays only that batch. Without a `batch_size`, batches are large and follow file
    boundaries unless `needs_order` is set.
    """

    needs_order: ClassVar[bool] = False
    _partitioned: bool = field(default=False, init=False, repr=False)

    @property
    @abstractmethod
    def source(self) -> Topic:
        """The topic that the job reads."""

    def open(self) -> DataFrame:
        self.source.create()
        self._partitioned = self.source.may_have_partitions()
        if self.needs_order or self.batch_size:
            return self.source.stream(self._step(), in_order=True)
        return self.source.stream()

    def partition_offsets(self) -> dict[int, int]:
        """Return the highest offset written from each partition of a partitioned topic."""
        return dict(Journal(self.checkpoint() / "partitions").last() or ())

    def _step(self) -> int:
        return self.batch_size or get_default_batch_size(self.progress.spark)

    def _write_micro_batch(self, df: DataFrame, micro_batch_id: BatchId) -> None:
        backlog = self.source.backlog(df)
        range_journal = Journal(self.checkpoint() / "ranges")
        if backlog.is_known_empty():
            return

        def write_range(offset_range: _OffsetRange) -> None:
            messages_df = backlog.between(offset_range.after, offset_range.last)
            self._write_checked(
                messages_df, BatchId(micro_batch_id.writer, offset_range.number)
            )

        offset_range = _OffsetRange(*range_journal.last() or (-1, -1))
        if offset_range.micro_batch == micro_batch_id.number:
            write_range(offset_range)
            if offset_range.last is None:
                return
        for end_offset in chain(backlog.cuts(self._step(), offset_range.last), [None]):
            offset_range = _OffsetRange(
                offset_range.number + 1,
                micro_batch_id.number,
                offset_range.last,
                end_offset,
            )
            range_journal.append(offset_range, offset_range.number)
            write_range(offset_range)

    def _write_checked(self, messages_df: DataFrame, batch_id: BatchId) -> None:
        if not self._partitioned:
            self.write_batch(messages_df.drop(PARTITION), batch_id)
            return
        with cached(messages_df):
            max_offsets = self.partition_offsets()
            for partition, offset in (
                messages_df.groupBy(PARTITION).max("msg_offset").collect()
            ):
                max_offsets[partition] = max(offset, max_offsets.get(partition, offset))
            if len(max_offsets) > 1:
                self._refuse_scattered_ids(messages_df, batch_id)
            self.write_batch(messages_df, batch_id)
        Journal(self.checkpoint() / "partitions").append(list(max_offsets.items()))

    def _refuse_scattered_ids(self, messages_df: DataFrame, batch_id: BatchId) -> None:
        """Raise if a staff id spans partitions, since offsets are not comparable across them."""
        partition_index = KeyedTable(
            self.checkpoint() / "homes",
            _KEY_PARTITION_SCHEMA,
            KEY,
            layout=RangeSortedLayout(KEY),
        )
        # Keys are not indexed while there is one partition, so the first check scans the whole topic.
        decoded_df = decode(
            messages_df if partition_index.exists() else self.source.read(), (KEY,)
        )
        with cached(
            decoded_df.select(KEY, PARTITION).dropna().distinct()
        ) as incoming_df:
            existing_df = (
                partition_index.read(keys=incoming_df)
                if partition_index.exists()
                else incoming_df.limit(0)
            )
            partition_ranges = incoming_df.unionByName(existing_df).groupBy(KEY)
            partition_ranges = partition_ranges.agg(
                F.min(PARTITION).alias("one"), F.max(PARTITION).alias("other")
            )
            if conflict := partition_ranges.filter("one < other").first():
                raise SourceError(
                    f"staff id {conflict[KEY]} has messages in partitions {conflict.one} and "
                    f"{conflict.other}, so their order is unknown; key the topic by staff id"
                )
            partition_index.upsert(
                incoming_df.join(existing_df, KEY, "left_anti"), batch_id
            )
