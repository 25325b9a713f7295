"""Base classes for streaming jobs, with checkpointing and idempotent micro-batch writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cadreflow.settings import require_positive
from cadreflow.sources.folders import BatchId, Folder
from cadreflow.sources.workspace import scratch_scope

_RUN_PREFIX = "pass-"


def _list_run_checkpoints(checkpoint_root: Folder) -> list[str]:
    return [name for name in checkpoint_root.names() if name.startswith(_RUN_PREFIX)]


def reset_progress(checkpoint_root: Folder) -> Folder:
    """Reset a stopped job to the earliest message, leaving its output unchanged.

    Each run (one pass over the input) has its own Spark checkpoint under `checkpoint_root`, so a
    reset just creates a new one. A job running in another application cannot be detected here:
    stop it first.
    """
    checkpoint_names = _list_run_checkpoints(checkpoint_root)
    if any(
        str(query.name).startswith(tuple(checkpoint_names))
        for query in checkpoint_root.spark.streams.active
    ):
        raise RuntimeError(
            f"stop the job that uses {checkpoint_root.path} before resetting it"
        )
    checkpoint = (
        checkpoint_root
        / f"{_RUN_PREFIX}{len(checkpoint_names) + 1:05d}-{uuid4().hex[:12]}"
    )
    checkpoint.create()
    return checkpoint


def get_current_checkpoint(checkpoint_root: Folder) -> Folder:
    """Return the current checkpoint folder. Its unique name identifies the job to its sinks."""
    checkpoint_names = _list_run_checkpoints(checkpoint_root)
    return (
        checkpoint_root / checkpoint_names[-1]
        if checkpoint_names
        else reset_progress(checkpoint_root)
    )


@dataclass(kw_only=True)
class StreamJob(ABC):
    """A streaming job that writes micro-batches of about `batch_size` rows with `write_batch`.

    Spark commits a batch only after `write_batch` returns, and otherwise replays it with the same
    rows and batch id. Sinks skip batch ids that they have already written.
    """

    progress: Folder
    batch_size: int | None = None
    output_mode: ClassVar[str] = "append"

    def __post_init__(self) -> None:
        require_positive(batch_size=self.batch_size)

    @abstractmethod
    def open(self) -> DataFrame:
        """Prepare the outputs and return the stream to process."""

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        """Write one micro-batch of the stream."""

    def checkpoint(self) -> Folder:
        """Return this run's checkpoint and state folder. Its name is the batches' writer id."""
        return get_current_checkpoint(self.progress)

    def _write_micro_batch(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        self.write_batch(batch_df, batch_id)

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query in the background, triggering every `interval`, such as "10 seconds".

        Without an interval, process all available input, including a final partial batch, and stop.
        """
        checkpoint = self.checkpoint()
        trigger = {"processingTime": interval} if interval else {"availableNow": True}

        def process_batch(batch_df: DataFrame, batch_number: int) -> None:
            with scratch_scope():
                self._write_micro_batch(
                    batch_df, BatchId(checkpoint.name, batch_number)
                )

        return (
            self.open()
            .writeStream.queryName(checkpoint.name)
            .option("checkpointLocation", checkpoint.path)
            .outputMode(self.output_mode)
            .trigger(**trigger)
            .foreachBatch(process_batch)
            .start()
        )

    def run(self, interval: str | None = None) -> None:
        """Like `start`, but block until the query terminates."""
        query = self.start(interval)
        try:
            query.awaitTermination()
        finally:
            query.stop()


@dataclass(kw_only=True)
class StatefulJob(StreamJob):
    """A streaming job with an aggregation or join that stores state in its checkpoint."""

    @abstractmethod
    def write_result(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        """Write the stateful operator's output for one micro-batch."""

    @abstractmethod
    def is_written(self, batch_id: BatchId) -> bool:
        """Return whether the sink already has this batch, so `write_result` won't evaluate it."""

    def write_batch(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        if self.is_written(batch_id):
            # Force evaluation: Spark commits a batch's state only if all its rows are computed.
            batch_df.write.format("noop").mode("append").save()
        self.write_result(batch_df, batch_id)
