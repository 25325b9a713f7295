"""Streaming trainee totals per financial year and province."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from cadreflow.operators.sizing import repartition_if_small
from cadreflow.operators.validation import filter_valid_messages, validate
from cadreflow.schemas import BIGINT, CURATED_TOPIC, INT, KEY, TEXT, build_schema
from cadreflow.sources.folders import BatchId, Folder
from cadreflow.sources.keyed_table import KeyedTable
from cadreflow.sources.layout import RangeSortedLayout
from cadreflow.sources.topics import Topic, open_stored_topic
from cadreflow.sources.workspace import cached, resolve_output_folder
from cadreflow.streaming.topic_job import TopicJob

_REGION_SCHEMA = build_schema({"financialyear": TEXT, "isocode": TEXT})
_CONTRIBUTION_SCHEMA = build_schema(
    {"msg_offset": BIGINT, "region": _REGION_SCHEMA, "post_score": INT}
)
_STAFF_STATE_SCHEMA = build_schema({KEY: BIGINT, "standing": _CONTRIBUTION_SCHEMA})
_TOTALS_SCHEMA = build_schema(
    {
        "region": _REGION_SCHEMA,
        "trainees": BIGINT,
        "post_tested": BIGINT,
        "post_points": BIGINT,
        "mean_post": DoubleType(),
    }
)


@dataclass(kw_only=True)
class RegionTotals(TopicJob):
    """Incrementally aggregate the latest record for each staff id.

    A state table stores each staff id's contribution to the totals. A newer record retracts the
    previous contribution and adds its own, so a batch reads and aggregates only the keys it
    contains. Duplicate and out-of-order messages have no effect.
    """

    topic: Topic
    output: Folder

    @property
    def source(self) -> Topic:
        return self.topic

    @property
    def _people(self) -> KeyedTable:
        return KeyedTable(
            self.output / "people",
            _STAFF_STATE_SCHEMA,
            KEY,
            layout=RangeSortedLayout(KEY),
        )

    @property
    def _totals(self) -> KeyedTable:
        return KeyedTable(self.output / "totals", _TOTALS_SCHEMA, "region")

    def read(self) -> DataFrame:
        """Return the totals as of the latest batch."""
        return self._totals.read().select(
            "region.*", "trainees", "post_tested", "mean_post"
        )

    def open(self) -> DataFrame:
        self._people.create()
        self._totals.create()
        return super().open()

    def write_batch(self, df: DataFrame, batch_id: BatchId) -> None:
        if self._people.has(batch_id):
            return
        with cached(_get_latest_contributions(df)) as incoming_df, cached(
            self._moves(incoming_df)
        ) as changes_df:
            # Write the staff state last, so a retry before that commit computes the same changes.
            self._totals.overwrite(
                _apply_deltas(self._totals.read(), changes_df), batch_id
            )
            self._people.upsert(changes_df, batch_id)

    def _moves(self, incoming_df: DataFrame) -> DataFrame:
        """Return the new (``standing``) and old (``former``) contribution per new or updated id."""
        previous_df = self._people.read(keys=incoming_df).withColumnRenamed(
            "standing", "former"
        )
        return incoming_df.join(previous_df, KEY, "left").filter(
            "former IS NULL OR standing.msg_offset > former.msg_offset"
        )


def _get_latest_contributions(messages_df: DataFrame) -> DataFrame:
    """Return each staff id's contribution to the totals, from its latest valid message."""
    contribution = F.struct(
        "msg_offset",
        F.struct(*_REGION_SCHEMA.names).alias("region"),
        F.when(F.col("posttestdate").isNotNull(), F.col("posttestscore")).alias(
            "post_score"
        ),
    )
    valid_df = filter_valid_messages(
        validate(repartition_if_small(messages_df, "msg_offset"))
    )
    return valid_df.groupBy(KEY).agg(
        F.max_by(contribution, "msg_offset").alias("standing")
    )


def _apply_deltas(totals_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Return the totals with previous contributions subtracted and new ones added."""
    deltas_df = (
        changes_df.selectExpr(
            "explode(map(1L, standing, -1L, former)) AS (sign, entry)"
        )
        .filter("entry IS NOT NULL")
        .selectExpr(
            "entry.region",
            "sign AS trainees",
            "if(entry.post_score IS NULL, 0, sign) AS post_tested",
            "sign * coalesce(entry.post_score, 0) AS post_points",
        )
    )
    return (
        deltas_df.unionByName(totals_df.drop("mean_post"))
        .groupBy("region")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("trainees", "post_tested", "post_points")
            )
        )
        .filter("trainees > 0")
        .withColumn("mean_post", F.try_divide("post_points", "post_tested"))
    )


def stream_region_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return trainee counts and mean post-test scores by year and province from the curated topic."""
    output_folder = resolve_output_folder(spark, output, "region_totals")
    topic = open_stored_topic(spark, data_dir, CURATED_TOPIC)
    job = RegionTotals(
        topic=topic, output=output_folder / "table", progress=output_folder / "progress"
    )
    job.run()
    return job.read()
