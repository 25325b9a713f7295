"""An append-only table with file pruning, so each micro-batch reads only the relevant files."""

from __future__ import annotations

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cadreflow.sources.extents import (
    FileStats,
    prune_files_by_values,
    find_compaction_start,
    read_files,
    load_or_compute_file_stats,
)
from cadreflow.sources.folders import BatchId, Folder
from cadreflow.sources.journal import Journal
from cadreflow.sources.layout import RangeSortedLayout


@dataclass(frozen=True)
class SortedLog:
    """A single-writer log of up to `most_parts` parts, each sorted by the numeric `column`."""

    folder: Folder
    schema: StructType
    column: str
    most_parts: int = 16

    def has(self, batch: BatchId) -> bool:
        """Return whether `batch` has been committed."""
        return batch.number <= self._state()["batch"]

    def append(self, df: DataFrame, batch: BatchId) -> None:
        """Append a batch, compacting if needed. The batch must not already be committed."""
        parts = [*self._state()["parts"], self._write(df)]
        if len(parts) > self.most_parts:
            start = find_compaction_start(
                [sum(stats.rows for stats in self._extents([part])) for part in parts]
            )
            parts[start:] = [self._write(self._read(self._extents(parts[start:])))]
        Journal(self.folder / "_versions").append(
            {"batch": batch.number, "parts": parts}
        )

    def read(self, values_df: DataFrame) -> DataFrame:
        """Read the files whose `column` may match `values_df`, including any non-matching rows."""
        return self._read(
            prune_files_by_values(self._extents(self._state()["parts"]), values_df)
        )

    def _state(self) -> dict:
        return Journal(self.folder / "_versions").last() or {"batch": -1, "parts": []}

    def _write(self, df: DataFrame) -> str:
        part_folder = self.folder / uuid4().hex
        RangeSortedLayout(self.column).write(df, part_folder, whole=False)
        return part_folder.name

    def _extents(self, parts: list[str]) -> list[FileStats]:
        folders = (self.folder / part for part in parts)
        return [
            stats
            for folder in folders
            for stats in load_or_compute_file_stats(folder, self.schema, self.column)
        ]

    def _read(self, file_stats: list[FileStats]) -> DataFrame:
        return read_files(self.folder.spark, self.schema, file_stats)
