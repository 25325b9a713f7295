"""Curation: normalize raw messages to a 28-field schema and publish them to the curated topic."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadreflow.functions.records import record_values
from cadreflow.operators.codec import dead_letters, decode, encode
from cadreflow.operators.joins import shuffled
from cadreflow.operators.sequences import (
    compute_offset_boundaries,
    with_previous_record,
)
from cadreflow.schemas import (
    BIGINT,
    FIELDS,
    INT,
    KEY,
    RAW_TOPIC,
    SCORE_FIELDS,
    TEXT,
    VALUE_FIELDS,
    build_schema,
)
from cadreflow.sources.folders import BatchId, Folder
from cadreflow.sources.keyed_table import KeyedTable
from cadreflow.sources.layout import RangeSortedLayout
from cadreflow.sources.tables import SourceError
from cadreflow.sources.topics import FolderTopic, Topic, open_stored_topic
from cadreflow.sources.workspace import cached, resolve_output_folder
from cadreflow.streaming.topic_job import TopicJob, repartition_batch_if_skewed

_PAYLOAD_SCHEMA = build_schema(
    {name: INT if name in SCORE_FIELDS else TEXT for name in VALUE_FIELDS}
)
_LAST_SEEN_SCHEMA = build_schema(
    {KEY: BIGINT, "msg_offset": BIGINT, "record": _PAYLOAD_SCHEMA}
)


class OffsetMapping(NamedTuple):
    """Maps raw offsets at or above `lowest` to curated offsets by adding `shift`."""

    lowest: int | None = None
    shift: int = 0


@dataclass(kw_only=True)
class Curation(TopicJob):
    """Decode each raw message permissively and republish it. Malformed input never fails the job.

    Messages that aren't JSON objects are dropped, or written to the `dropped` dead-letter folder
    if one is given.
    """

    raw: Topic
    curated: Topic
    dropped: Folder | None = None

    @property
    def source(self) -> Topic:
        return self.raw

    def open(self) -> DataFrame:
        self.curated.create()
        return super().open()

    def write_batch(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        messages_df = repartition_batch_if_skewed(batch_df)
        if self.dropped is not None:
            self.dropped.append(dead_letters(messages_df).hint("rebalance"), batch_id)
        self._pass_on(decode(messages_df), batch_id)

    def renumbering(self) -> OffsetMapping:
        """Return the mapping from raw to curated offsets.

        Offsets are preserved if this run is the curated topic's only writer, and otherwise shifted
        past all existing offsets. The mapping is persisted and stays valid until another run or
        producer writes to the curated topic.
        """
        checkpoint = self.checkpoint()
        if not (other_writer_parts := self.curated.parts_by_others(checkpoint.name)):
            return OffsetMapping()
        mapping_file = checkpoint / f"renumbering-{other_writer_parts}.json"
        if not mapping_file.exists():
            min_offset = self.raw.first_offset()
            mapping_file.write_json(
                OffsetMapping(min_offset, self.curated.next_offset() - min_offset)
            )
        return OffsetMapping(*mapping_file.read_json())

    def _pass_on(self, records_df: DataFrame, batch_id: BatchId) -> None:
        (min_offset, shift), offset = self.renumbering(), F.col("msg_offset")
        if min_offset is not None:
            offset_error = F.raise_error(
                f"a message arrived below offset {min_offset}; reset the curation"
            )
            shifted_offset = F.when(offset >= min_offset, offset + shift).otherwise(
                offset_error
            )
            records_df = records_df.withColumn("msg_offset", shifted_offset)
        self.curated.publish(encode(records_df), batch_id)


@dataclass(kw_only=True)
class ChangeFilter(Curation):
    """Curation that publishes a message only if it differs from the previous one for its staff id.

    The latest record per id is stored in a state table in the checkpoint folder rather than in a
    per-key state function, so that messages for a hot key can be compared in parallel.

    Batches are processed in offset order. A late message, below an offset already processed for its
    staff id, would invalidate earlier comparisons, so it fails the job. Reset the job to include it.
    """

    needs_order = True

    def _pass_on(self, records_df: DataFrame, batch_id: BatchId) -> None:
        state_dir = self.checkpoint() / "last_seen"
        state_table = KeyedTable(
            state_dir, _LAST_SEEN_SCHEMA, KEY, layout=RangeSortedLayout(KEY)
        )
        if state_table.has(batch_id):
            return
        keyed_df = records_df.filter(F.col(KEY).isNotNull()).withColumn(
            "record", record_values()
        )
        with cached(keyed_df.drop("msg_value", *VALUE_FIELDS)) as new_df:
            if state_table.exists():
                min_offsets_df = new_df.groupBy(KEY).agg(
                    F.min("msg_offset").alias("first")
                )
                with cached(state_table.read(keys=min_offsets_df)) as known:
                    _raise_on_late_messages(min_offsets_df, known)
                    self._pass_changes(new_df, known, batch_id)
            else:
                self._pass_changes(new_df, new_df.limit(0), batch_id)
            state_table.upsert(new_df, batch_id, offset="msg_offset")

    def _pass_changes(
        self, new_df: DataFrame, known: DataFrame, batch_id: BatchId
    ) -> None:
        combined_df = new_df.unionByName(
            known.drop("msg_offset"), allowMissingColumns=True
        )
        changes_df = with_previous_record(
            combined_df, compute_offset_boundaries(new_df)
        ).filter("msg_offset IS NOT NULL AND NOT record <=> previous")
        super()._pass_on(changes_df.select("*", "record.*"), batch_id)


def _raise_on_late_messages(min_offsets_df: DataFrame, known: DataFrame) -> None:
    processed_offsets_df = shuffled(known.select(KEY, "msg_offset"))
    if (
        late_row := min_offsets_df.join(processed_offsets_df, KEY)
        .filter("first <= msg_offset")
        .first()
    ):
        raise SourceError(
            f"offset {late_row['first']} of staff id {late_row[KEY]} arrived after offset "
            f"{late_row.msg_offset}; reset the job to compare the whole topic again"
        )


def _run_and_read_curated(
    job_cls: type[Curation | ChangeFilter], data_dir: str, work_dir: Folder
) -> DataFrame:
    raw = open_stored_topic(work_dir.spark, data_dir, RAW_TOPIC)
    curated = FolderTopic(work_dir / "curated")
    job_cls(raw=raw, curated=curated, progress=work_dir / "progress").run()
    return decode(curated.read()).selectExpr("msg_offset", *FIELDS)


def curate_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Curate the raw topic in `data_dir` and return the published records with their offsets."""
    return _run_and_read_curated(
        Curation, data_dir, resolve_output_folder(spark, output, "curation")
    )


def stream_changes_only(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Like `curate_stream`, but drop the unchanged records that every export resends."""
    return _run_and_read_curated(
        ChangeFilter, data_dir, resolve_output_folder(spark, output, "changes")
    )
