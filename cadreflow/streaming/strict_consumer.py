"""Fail-fast consumer that applies full batches in offset order and halts at an invalid message."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime
from threading import Lock
from typing import NamedTuple
from uuid import uuid4

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cadreflow.operators.validation import MALFORMED, filter_valid_messages
from cadreflow.schemas import CURATED_TOPIC, MESSAGE_COLUMNS, MESSAGE_SCHEMA
from cadreflow.settings import (
    STRICT_BATCH_SIZE,
    FIXED_CLOCK_TIME,
    get_default_batch_size,
    require_positive,
)
from cadreflow.sources.folders import BatchId, Folder
from cadreflow.sources.journal import Journal
from cadreflow.sources.reporting_table import ReportingTable
from cadreflow.sources.tables import SourceError
from cadreflow.sources.topics import open_stored_topic
from cadreflow.sources.workspace import cached, resolve_output_folder, save
from cadreflow.streaming.consumer import TableLoader

log = logging.getLogger(__name__)

_HALT_ERROR_MESSAGE = "halted at a bad message"


class HaltInfo(NamedTuple):
    """Offset and rejection reasons of the message that halted a `StrictConsumer`."""

    msg_offset: int
    reasons: str


class ConsumerLag(NamedTuple):
    """Lag metrics for a `StrictConsumer`, including the blocking message, if any."""

    arrived: int
    committed: int
    lag_messages: int
    committed_offset: int | None
    table_rows: int
    blocking_offset: int | None
    blocking_reasons: str | None


class _ConsumerPosition(NamedTuple):
    """Checkpoint after a `window`: commit progress and the folder of any buffered partial batch."""

    window: int = -1
    offset: int | None = None
    committed: int = 0
    waiting: str | None = None
    halt: tuple[int, str] | None = None


@dataclass(kw_only=True)
class StrictConsumer(TableLoader):
    """Apply batches of `batch_size` messages in offset order, up to the first invalid message.

    A constraint violation fails its entire batch. A malformed message never enters a batch, so
    all earlier messages are applied. A partial batch is buffered until more messages arrive or
    `stop` is called. The topic must have a single partition and is read in windows of `window_size`
    messages. Each window is decoded once, and its valid batches are committed together.
    """

    batch_size: int = STRICT_BATCH_SIZE
    window_size: int | None = None
    needs_order = True
    _writing: Lock = field(default_factory=Lock, init=False, repr=False)

    def __post_init__(self) -> None:
        require_positive(batch_size=self.batch_size, window_size=self.window_size)

    def checkpoint(self) -> Folder:
        # Use a separate checkpoint, since a `Consumer` may take over with the same progress folder.
        base_folder = super().checkpoint()
        return base_folder / f"{base_folder.name}-strict"

    def run(self, interval: str | None = None) -> HaltInfo | None:
        """Consume available messages, or poll every `interval`. Return the halt info, if any."""
        query = self.start(interval)
        try:
            with _suppress_halt_error():
                query.awaitTermination()
        finally:
            halt = self.stop(query)
        return halt

    def catch_up(self, query: StreamingQuery) -> None:
        """Block until the query from `start` has processed all available messages or halted."""
        with _suppress_halt_error():
            query.processAllAvailable()

    def stop(self, query: StreamingQuery) -> HaltInfo | None:
        """Stop the query and, unless it halted or failed, flush any buffered partial batch."""
        query.stop()
        with self._writing:
            position = self._position()
            if position.waiting and not position.halt and not query.exception():
                position = self._consume(
                    position, self._waiting(position), batch_size=1
                )
        return HaltInfo(*position.halt) if position.halt else None

    def lag(self) -> ConsumerLag:
        """Return current lag metrics from the topic, the checkpoint and the table."""
        position = self._position()
        message_count = self.topic.read().count()
        row_count = self.table.read().count() if self.table.exists() else 0
        lag_messages = message_count - position.committed
        halt = position.halt or (None, None)
        return ConsumerLag(
            message_count,
            position.committed,
            lag_messages,
            position.offset,
            row_count,
            *halt,
        )

    def write_batch(self, df: DataFrame, batch_id: BatchId) -> None:
        with self._writing:
            position, pending_df = self._position(), df.select(*MESSAGE_COLUMNS)
            is_replay = position.window == batch_id.number
            if is_replay and not position.halt:
                return
            if position.waiting:
                pending_df = pending_df.unionByName(self._waiting(position))
            if is_replay and position.offset is not None:
                pending_df = pending_df.filter(F.col("msg_offset") > position.offset)
            position = position._replace(window=batch_id.number)
            if halt := self._consume(position, pending_df, self.batch_size).halt:
                # Raise so that Spark does not commit this window and replays it on restart.
                raise RuntimeError(
                    f"{_HALT_ERROR_MESSAGE}: offset {halt[0]}, {halt[1]}"
                )

    def _step(self) -> int:
        return self.window_size or get_default_batch_size(self.progress.spark)

    def _refuse_scattered_ids(self, messages_df: DataFrame, batch_id: BatchId) -> None:
        raise SourceError("stopping on errors needs a topic with a single partition")

    def _position(self) -> _ConsumerPosition:
        return _ConsumerPosition(*Journal(self.checkpoint() / "positions").last() or ())

    def _waiting(self, position: _ConsumerPosition) -> DataFrame:
        return (self.checkpoint() / position.waiting).read(MESSAGE_SCHEMA)

    def _consume(
        self, position: _ConsumerPosition, pending_df: DataFrame, batch_size: int
    ) -> _ConsumerPosition:
        """Commit eligible messages to the table, and only then checkpoint the new position."""
        offset = F.col("msg_offset")
        error_col = F.when(F.col("reasons").isNotNull(), F.struct(offset, "reasons"))
        with cached(self._validated(pending_df)) as validated_df:
            summary = validated_df.agg(
                F.min(error_col), F.min(offset), F.count("*")
            ).first()
            halt, min_offset, valid_count = summary
            if (
                None not in (min_offset, position.offset)
                and min_offset <= position.offset
            ):
                raise SourceError(
                    f"offset {min_offset} arrived after {position.offset} was committed"
                )
            valid_df = (
                validated_df.filter(offset < halt.msg_offset) if halt else validated_df
            )
            valid_count = valid_df.count() if halt else valid_count
            remainder = (
                0 if halt and halt.reasons == MALFORMED else valid_count % batch_size
            )
            if valid_count > remainder:
                end_offset = (
                    valid_df.select(offset)
                    .orderBy(offset.desc())
                    .offset(remainder)
                    .first()[0]
                )
                batch_id = BatchId(self.checkpoint().name, end_offset)
                upsert_count = self._apply(
                    filter_valid_messages(validated_df.filter(offset <= end_offset)),
                    batch_id,
                )
                log.info("%d rows upserted, up to offset %d", upsert_count, end_offset)
                committed_count = position.committed + valid_count - remainder
                position = position._replace(
                    offset=end_offset, committed=committed_count
                )
                valid_df = valid_df.filter(offset > end_offset)
            if not halt:
                position = position._replace(
                    waiting=self._set_aside(valid_df) if remainder else None
                )
        position = position._replace(halt=halt and tuple(halt))
        Journal(self.checkpoint() / "positions").append(position)
        return position

    def _set_aside(self, messages_df: DataFrame) -> str:
        buffer_path = f"waiting/{uuid4().hex}"
        save(
            messages_df.select(*MESSAGE_COLUMNS).hint("rebalance"),
            self.checkpoint() / buffer_path,
        )
        return buffer_path


@contextmanager
def _suppress_halt_error() -> Iterator[None]:
    try:
        yield
    except StreamingQueryException as exc:
        if f"RuntimeError: {_HALT_ERROR_MESSAGE}" not in str(exc):
            raise


def upsert_until_failure(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    clock: datetime = FIXED_CLOCK_TIME,
    batch_size: int = STRICT_BATCH_SIZE,
) -> DataFrame:
    """Run the fail-fast consumer on a copy of the reporting table and return the updated copy."""
    output_folder = resolve_output_folder(spark, output, "strict_upsert")
    topic = open_stored_topic(spark, data_dir, CURATED_TOPIC)
    table = ReportingTable.copied_from(data_dir, output_folder / "table")
    consumer = StrictConsumer(
        topic=topic,
        table=table,
        progress=output_folder / "progress",
        batch_size=batch_size,
        clock=clock,
    )
    if halt := consumer.run():
        log.warning("halted at offset %d: %s", *halt)
    return table.read()
