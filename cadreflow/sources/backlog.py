"""Split the messages of a micro-batch into smaller batches by offset range."""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadreflow.operators.numbering import POSITION_COLUMN, number_rows
from cadreflow.schemas import PARTITION, TOPIC_SCHEMA
from cadreflow.sources.extents import (
    compute_file_stats,
    read_files,
    load_or_compute_file_stats,
)
from cadreflow.sources.layout import RangeSortedLayout
from cadreflow.sources.workspace import create_scratch_folder

_MAX_BOUNDARIES_PER_FETCH = 10_000


class Backlog:
    """Pending messages that the source has already limited to a single batch."""

    def __init__(self, messages: DataFrame) -> None:
        self._messages = messages

    def is_known_empty(self) -> bool:
        """Return whether the backlog is known to be empty without reading any messages."""
        return False

    def cuts(self, batch_size: int, start: int | None) -> Iterator[int]:
        """Yield the end offset of each batch after offset `start`, except the final batch."""
        return iter(())

    def between(self, start: int | None, end: int | None) -> DataFrame:
        """Return messages in the offset range (`start`, `end`]. None means unbounded."""
        messages = self._covering(start, end)
        if start is not None:
            messages = messages.filter(F.col("msg_offset") > start)
        return messages if end is None else messages.filter(F.col("msg_offset") <= end)

    def _covering(self, start: int | None, end: int | None) -> DataFrame:
        return self._messages


class FileBacklog(Backlog):
    """A backlog of any number of new files. A batch reads only the files in its offset range.

    `offsets` is the output of `select_with_file_path` for the offset column.
    """

    def __init__(self, offsets: DataFrame) -> None:
        self._spark = offsets.sparkSession
        self._extents = compute_file_stats(offsets)

    def is_known_empty(self) -> bool:
        return not self._extents

    def cuts(self, batch_size: int, start: int | None) -> Iterator[int]:
        if sum(stats.rows for stats in self._extents) <= batch_size:
            return
        self._untangle()
        offsets, total = number_rows(
            self.between(start, None).select("msg_offset"), ["msg_offset"]
        )
        row_num = F.col(POSITION_COLUMN) + 1
        step = batch_size * _MAX_BOUNDARIES_PER_FETCH
        for pos in range(0, total, step):
            is_boundary = row_num.between(pos + 1, min(pos + step, total - 1)) & (
                row_num % batch_size == 0
            )
            yield from sorted(
                {row.msg_offset for row in offsets.filter(is_boundary).collect()}
            )

    def _untangle(self) -> None:
        """Sort by offset once if file ranges overlap heavily, so batches can skip files."""
        _, min_offsets, max_offsets, _ = zip(*self._extents)
        if sum(max_offsets) - sum(min_offsets) > 2 * (
            max(max_offsets) - min(min_offsets)
        ):
            sorted_dir = create_scratch_folder(self._spark) / "messages"
            RangeSortedLayout("msg_offset").write(
                self.between(None, None), sorted_dir, whole=True
            )
            self._extents = load_or_compute_file_stats(
                sorted_dir, TOPIC_SCHEMA, "msg_offset"
            )

    def _covering(self, start: int | None, end: int | None) -> DataFrame:
        low = -math.inf if start is None else start
        high = math.inf if end is None else end
        matched_files = [
            stats for stats in self._extents if stats.high > low and stats.low <= high
        ]
        return read_files(self._spark, TOPIC_SCHEMA, matched_files).fillna(
            {PARTITION: 0}
        )
