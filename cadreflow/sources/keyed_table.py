"""Merge-on-read upserts for plain Parquet, which does not support MERGE.

A keyed table consists of a snapshot and subsequent change batches, each in its own folder, plus a
commit log listing the active folders. An upsert writes only its batch, regardless of table size.
A read excludes the changed keys from the snapshot and unions in the changed rows, so filters are
pushed down to both scans. Files are never overwritten or deleted, so concurrent reads are safe.
Only one job may write to a table at a time.

For large change sets, the latest rows are selected using only the key and precedence columns, then
read by row location. Full rows are shuffled only when they must inherit values from an older row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cadreflow.operators.joins import shuffled, union_all
from cadreflow.operators.places import (
    ROW_LOCATION_COLUMNS,
    filter_by_locations,
    is_valid_location_column,
    exclude_locations,
    with_row_locations_from_column,
    with_row_locations,
)
from cadreflow.operators.sizing import (
    bits_fit_broadcast,
    estimate_size_bytes,
    is_cached,
    keys_fit_broadcast,
)
from cadreflow.schemas import BIGINT, build_schema
from cadreflow.sources.extents import (
    prune_files_by_values,
    find_compaction_start,
    read_files,
    load_or_compute_file_stats,
)
from cadreflow.sources.folders import BatchId, Folder
from cadreflow.sources.journal import Journal
from cadreflow.sources.layout import Layout, RangeSortedLayout
from cadreflow.sources.tables import SourceError, conform_to_schema
from cadreflow.sources.workspace import materialize, scratch_scope

# The latest row sorts highest on these columns. An era is a run of consecutive batches from one
# writer. Within an era the higher offset wins, regardless of batch. Offsets are not comparable
# across writers (a different topic, or a replay of the same one), so a later era always wins.
_PRECEDENCE = build_schema({"_era": BIGINT, "_offset": BIGINT, "_commit": BIGINT})
_RANK = f"struct({', '.join(_PRECEDENCE.names)})"

# Part types: a full snapshot, a link to an external table (shallow clone), or a change batch.
_SNAPSHOT = "snapshot"
_LINK = "link"
_CHANGES = "changes"

# Rewriting the snapshot is not worth the cost until the changes reach this fraction of its size.
_SMALL_CHANGE_RATIO = 0.1

# Up to this size, shuffling the full batch is faster than materializing and filtering it.
SMALL_BATCH_BYTES = 32 << 20


class _TablePart(NamedTuple):
    """Metadata and precedence bounds for a part written by commit `number`, with unique keys."""

    kind: str
    name: str
    number: int
    rows: int | None = None
    first_era: int = 0
    last_era: int = 0
    lowest_offset: int = 0
    highest_offset: int = 0

    def may_outrank(self, later_part: _TablePart) -> bool:
        return (
            self.last_era >= later_part.first_era
            and self.highest_offset > later_part.lowest_offset
        )


class _TableVersion(NamedTuple):
    """Table state after a commit: active parts, each era's writer, and each writer's last batch."""

    number: int = -1
    parts: Sequence[_TablePart] = ()
    eras: Sequence[str] = ()
    batches: Sequence[tuple[str, int]] = ()

    def has(self, batch: BatchId) -> bool:
        last_committed = dict(self.batches).get(batch.writer)
        return (
            None not in (last_committed, batch.number)
            and batch.number <= last_committed
        )

    def followed_by(self, batch: BatchId) -> _TableVersion:
        is_same_era = self.eras and self.eras[-1] == batch.writer
        batches = dict(self.batches)
        if batch.number is not None:
            batches[batch.writer] = batch.number
        eras = self.eras if is_same_era else [*self.eras, batch.writer]
        return _TableVersion(self.number + 1, self.parts, eras, list(batches.items()))

    def eras_of(self, writer: str) -> list[int]:
        return [era for era, name in enumerate(self.eras) if name == writer]


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per `key`. The `keep_first` columns retain their first written value.

    Above `compact_after` parts, the most recent parts are compacted. The snapshot is rewritten only
    if the changes are large relative to it. Each writer must use increasing batch numbers.
    """

    folder: Folder
    schema: StructType
    key: str
    keep_first: tuple[str, ...] = ()
    compact_after: int = 32
    layout: Layout = Layout()

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return bool(self._version().parts)

    def create(self, df: DataFrame | None = None) -> None:
        """Create the table if it does not exist, optionally populating it from `df`."""
        if self.exists():
            return
        if df is None:
            snapshot_folder = self._new_folder(_SNAPSHOT, 0)
            snapshot_folder.create()
            self._start_with(_TablePart(_SNAPSHOT, snapshot_folder.name, 0, rows=0))
        else:
            self.overwrite(df, BatchId.fresh("create"))

    def create_as_clone(self, source_folder: Folder) -> None:
        """Create the table, if it does not exist, as a shallow clone of a plain Parquet table.

        The source is never modified. Its files must remain unchanged until `compact` has run.
        """
        if not self.exists():
            self._start_with(_TablePart(_LINK, source_folder.uri, 0))

    def has(self, batch: BatchId) -> bool:
        """Return whether `batch` has been committed."""
        return self._version().has(batch)

    def upsert(
        self, changes_df: DataFrame, batch: BatchId, offset: str | None = None
    ) -> int:
        """Atomically insert or replace rows and return the number of keys written.

        Rows are deduplicated by key, keeping the highest value in the `offset` column. Without
        `offset`, keys must be unique. Already committed batches are skipped.
        """
        previous_version = self._version()
        if previous_version.has(batch):
            return 0
        version = previous_version.followed_by(batch)
        versioned_df = self._stamp(
            changes_df, len(version.eras) - 1, version.number, offset
        )
        with scratch_scope():
            latest_df = self._newest_of_batch(versioned_df) if offset else versioned_df
            part = self._write(_CHANGES, latest_df, version)
        version = self._commit(version, [*previous_version.parts, part])
        if len(version.parts) > max(2, self.compact_after):
            self._merge_batches(version)
        return part.rows

    def overwrite(self, df: DataFrame, batch: BatchId) -> None:
        """Replace the table contents with `df`, unless `batch` is already committed."""
        if not (previous_version := self._version()).has(batch):
            version = previous_version.followed_by(batch)
            versioned_df = self._stamp(df, len(version.eras) - 1, version.number)
            self._commit(version, [self._write(_SNAPSHOT, versioned_df, version)])

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to those matching `keys`.

        With a `RangeSortedLayout` on the key, files that cannot contain those keys are skipped.
        """
        return self._current(keys).selectExpr(*self.schema.names)

    def read_with_offsets(self, writer: str, offset: str) -> DataFrame:
        """Return the current rows with an `offset` column, null unless `writer` wrote the row."""
        is_from_writer = F.col("_era").isin(self._version().eras_of(writer))
        df = self._current().withColumn(
            offset, F.when(is_from_writer, F.col("_offset"))
        )
        return df.selectExpr(*self.schema.names, offset)

    def not_superseded(
        self, changes_df: DataFrame, writer: str, offset: str
    ) -> DataFrame:
        """Return the late-arriving changes from `writer` that would not overwrite newer rows."""
        writer_eras = self._version().eras_of(writer)
        era = F.col("_era")
        existing_df = self._current(changes_df.select(self.key)).select(
            self.key, "_era", "_offset"
        )
        is_from_later_writer = era > min(writer_eras) if writer_eras else F.lit(False)
        is_superseded = F.when(
            era.isin(writer_eras), F.col("_offset") >= F.col(offset)
        ).otherwise(is_from_later_writer)
        joined_df = changes_df.join(shuffled(existing_df), self.key, "left")
        return joined_df.filter(era.isNull() | ~is_superseded).drop("_era", "_offset")

    def compact(self) -> None:
        """Rewrite the current rows as a snapshot so that reads no longer need to merge."""
        previous_version = self._version()
        current_df = self._current()
        if previous_version.parts[-1].kind != _SNAPSHOT:
            self._restate(previous_version, 0, _SNAPSHOT, current_df)

    def obsolete_paths(self) -> list[str]:
        """Return superseded folders, which can be deleted once no active read needs them."""
        version = self._version()
        active_names = {part.name for part in version.parts}
        # A folder with a higher commit number may belong to an in-progress write.
        candidate_names = (
            name for name in self.folder.names() if int(name[:10]) <= version.number
        )
        return [
            (self.folder / name).path
            for name in candidate_names
            if name not in active_names
        ]

    @property
    def _journal(self) -> Journal:
        return Journal(self.folder / "_versions")

    def _version(self) -> _TableVersion:
        if entry := self._journal.last():
            return _TableVersion(
                **entry | {"parts": [_TablePart(*part) for part in entry["parts"]]}
            )
        if not (self.folder / "_versions").exists() and self.folder.names():
            raise SourceError(
                f"{self.folder.path} holds something other than a keyed table"
            )
        return _TableVersion()

    def _commit(
        self, version: _TableVersion, parts: Sequence[_TablePart]
    ) -> _TableVersion:
        version = version._replace(parts=parts)
        self._journal.append(version._asdict(), version.number)
        return version

    def _start_with(self, part: _TablePart) -> None:
        self._commit(_TableVersion().followed_by(BatchId.fresh("create")), [part])

    def _new_folder(self, kind: str, commit: int) -> Folder:
        # Mark the folder as a keyed table in case the first write is interrupted.
        (self.folder / "_versions").create()
        return self.folder / f"{commit:010d}.{kind}.{uuid4().hex[:12]}"

    def _write(self, kind: str, df: DataFrame, version: _TableVersion) -> _TablePart:
        folder = self._new_folder(kind, version.number)
        metrics = self.layout.write(
            df,
            folder,
            kind == _SNAPSHOT,
            size=F.count("*"),
            first_era=F.min("_era"),
            last_era=F.max("_era"),
            lowest_offset=F.min("_offset"),
            highest_offset=F.max("_offset"),
        )
        row_count = metrics.pop("size", 0)
        return _TablePart(
            kind,
            folder.name,
            version.number,
            row_count,
            **(metrics if row_count else {}),
        )

    def _merge_batches(self, version: _TableVersion) -> None:
        snapshot_parts = version.parts[:1]
        change_parts = version.parts[1:]
        threshold_bytes = _SMALL_CHANGE_RATIO * estimate_size_bytes(
            self._scan(snapshot_parts)
        )
        if estimate_size_bytes(self._scan(change_parts)) >= threshold_bytes:
            self.compact()
        else:
            start = find_compaction_start([part.rows for part in change_parts])
            self._restate(
                version,
                1 + start,
                _CHANGES,
                self._newest(self._scan(change_parts[start:])),
            )

    def _restate(
        self, previous_version: _TableVersion, start: int, kind: str, df: DataFrame
    ) -> None:
        """Replace the parts from `start` onward with the compacted `df`, keeping writer and era."""
        version = previous_version._replace(number=previous_version.number + 1)
        self._commit(
            version, [*previous_version.parts[:start], self._write(kind, df, version)]
        )

    def _stamp(
        self, df: DataFrame, era: int, commit: int, offset: str | None = None
    ) -> DataFrame:
        precedence_exprs = (
            f"{era}L AS _era",
            f"{offset or '0L'} AS _offset",
            f"{commit}L AS _commit",
        )
        return df.selectExpr(*self.schema.names, *precedence_exprs)

    def _scan(
        self, parts: Sequence[_TablePart], keys: DataFrame | None = None
    ) -> DataFrame:
        spark = self.folder.spark
        folders = [self.folder / part.name for part in parts]
        storage_schema = StructType([*self.schema, *_PRECEDENCE, *self.layout.helpers])
        if parts[0].kind == _LINK:
            source_df = conform_to_schema(
                spark.read.parquet(parts[0].name), self.schema, parts[0].name
            )
            df = self.layout.with_helpers(self._stamp(source_df, era=0, commit=0))
        elif keys is not None and self.layout == RangeSortedLayout(self.key):
            file_stats = [
                stats
                for folder in folders
                for stats in load_or_compute_file_stats(
                    folder, storage_schema, self.key
                )
            ]
            df = read_files(
                spark,
                storage_schema,
                prune_files_by_values(file_stats, keys.select(self.key)),
            )
        else:
            df = spark.read.schema(storage_schema).parquet(
                *(folder.path for folder in folders)
            )
        return df if keys is None else df.join(keys, self.key, "left_semi")

    def _current(
        self, keys: DataFrame | None = None, unused_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Return the current rows. `keep_first` columns in `unused_columns` may not be restored."""
        if not (parts := self._version().parts):
            raise SourceError(f"there is no table at {self.folder.path}")
        base_part, *change_parts = parts
        snapshot_df, change_parts = self._scan([base_part], keys), [
            part for part in change_parts if part.rows
        ]
        if not change_parts:
            return snapshot_df
        spark = self.folder.spark
        row_count = sum(part.rows for part in change_parts)
        can_broadcast = keys_fit_broadcast(spark, row_count)
        if (
            not can_broadcast
            and keys is None
            and (len(change_parts) > 1 or base_part.rows != 0)
        ):
            row_count += (
                snapshot_df.count() if base_part.rows is None else base_part.rows
            )
            if bits_fit_broadcast(spark, row_count):
                keep_first = (
                    () if {*self.keep_first} <= {*unused_columns} else self.keep_first
                )
                return self._current_by_place(
                    base_part, snapshot_df, self._scan(change_parts), keep_first
                )
        join_hint = F.broadcast if can_broadcast else shuffled
        latest_df = changes_df = self._scan(change_parts, keys)
        replaced_keys_df = changes_df.select(self.key)
        matched_df = snapshot_df.join(
            join_hint(replaced_keys_df), self.key, "left_semi"
        )

        # Deduplicate on the key and precedence columns only, so filter pushdown still applies.
        base_may_outrank = any(map(base_part.may_outrank, change_parts))
        if base_may_outrank or len(change_parts) > 1:
            candidates_df = (
                changes_df.unionByName(matched_df) if base_may_outrank else changes_df
            )
            latest_commits_df = candidates_df.groupBy(self.key).agg(
                F.expr(f"max({_RANK})._commit AS _commit")
            )
            latest_df = changes_df.join(
                join_hint(latest_commits_df), [self.key, "_commit"], "left_semi"
            )
            if base_may_outrank:
                replaced_keys_df = latest_commits_df.filter(
                    F.col("_commit") > base_part.number
                ).select(self.key)
        if self.keep_first and (len(change_parts) > 1 or base_part.rows != 0):
            # Spark eliminates this join when the query uses none of the `keep_first` columns.
            first_values_df = (
                changes_df.unionByName(matched_df)
                .groupBy(self.key)
                .agg(*self._first_values())
            )
            latest_df = latest_df.drop(*self.keep_first).join(
                join_hint(first_values_df), self.key, "left"
            )
        if base_part.rows == 0:
            return latest_df
        return snapshot_df.join(
            join_hint(replaced_keys_df), self.key, "left_anti"
        ).unionByName(latest_df)

    def _current_by_place(
        self,
        base_part: _TablePart,
        snapshot_df: DataFrame,
        changes_df: DataFrame,
        keep_first: Sequence[str],
    ) -> DataFrame:
        """Select the current rows by location when there are too many changed keys to broadcast."""
        snapshot_df = with_row_locations(snapshot_df)
        changes_df = with_row_locations(changes_df)
        candidates_df = changes_df.unionByName(snapshot_df).filter(
            F.col(self.key).isNotNull()
        )
        # A key has at most one row per part, so its window stays small even if it changes often.
        precedence = F.struct(*_PRECEDENCE.names, *ROW_LOCATION_COLUMNS)
        key_window = Window.partitionBy(self.key)
        windowed_df = candidates_df.repartition(self.key).withColumns(
            {
                "_newest": F.max(precedence).over(key_window),
                "_first": F.min(F.struct("_commit", *keep_first)).over(key_window),
            }
        )
        affected_df = windowed_df.filter(F.col("_newest._commit") > base_part.number)
        is_latest = precedence == F.col("_newest")
        is_replaced = F.col("_commit") <= base_part.number
        has_first_values = F.lit(True)
        for name in keep_first:
            has_first_values &= F.col(name).eqNullSafe(F.col("_first")[name])

        # The changes and snapshot are in separate files, so both scans can share one broadcast.
        locations_df = affected_df.filter((is_latest & has_first_values) | is_replaced)
        result_dfs = [filter_by_locations(changes_df, locations_df)]
        if keep_first:
            to_restore_df = affected_df.filter(is_latest & ~has_first_values)
            df = filter_by_locations(changes_df, to_restore_df).drop(*keep_first)
            # Grouping proves the keys unique, so Spark drops this join if its columns are unused.
            first_values_df = to_restore_df.groupBy(self.key).agg(
                F.min("_first").alias("_first")
            )
            first_values_df = first_values_df.select(self.key, "_first.*").drop(
                "_commit"
            )
            result_dfs.append(df.join(shuffled(first_values_df), self.key, "left"))
        if base_part.rows != 0:
            result_dfs.append(exclude_locations(snapshot_df, locations_df))
        return union_all(result_dfs)

    def _newest_of_batch(self, df: DataFrame) -> DataFrame:
        """Deduplicate one batch. Staging in Parquet takes far less space than a full shuffle."""
        if estimate_size_bytes(df) <= SMALL_BATCH_BYTES:
            return self._newest(df)
        if is_cached(df) and is_valid_location_column(df, "_offset"):
            # Offsets uniquely identify rows, so the latest can be selected without materializing.
            latest_locations_df = df.groupBy(self.key).agg(
                F.max("_offset").alias("_offset")
            )
            return filter_by_locations(
                with_row_locations_from_column(df, "_offset"),
                with_row_locations_from_column(latest_locations_df, "_offset"),
            )
        staged_df = materialize(df, compression="zstd")
        if not bits_fit_broadcast(self.folder.spark, staged_df.count()):
            return self._newest(staged_df)
        located_df = with_row_locations(staged_df)
        latest_locations_df = located_df.groupBy(self.key).agg(
            F.max(F.struct("_offset", *ROW_LOCATION_COLUMNS)).alias("_newest")
        )
        return filter_by_locations(located_df, latest_locations_df.select("_newest.*"))

    def _first_values(self) -> list[Column]:
        return [F.min_by(name, "_commit").alias(name) for name in self.keep_first]

    def _newest(self, df: DataFrame) -> DataFrame:
        """Return the latest row per key, using partial aggregation to reduce the shuffle."""
        stored_columns = (*self.schema.names, *_PRECEDENCE.names)
        value_columns_sql = ", ".join(
            name for name in stored_columns if name not in (self.key, *self.keep_first)
        )
        latest_row = F.expr(f"max_by(struct({value_columns_sql}), {_RANK}) AS newest")
        aggregated_df = df.groupBy(self.key).agg(latest_row, *self._first_values())
        return aggregated_df.select(self.key, "newest.*", *self.keep_first)
