"""Streaming jobs on the source tables, for results that shouldn't wait for the next export.

Both jobs append to their output. After `reset_progress`, use a new output folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadreflow.operators.enrich import score_attempts, staff_profiles
from cadreflow.operators.joins import find_hot_keys, salted_join, union_all
from cadreflow.operators.sizing import fits_broadcast_with_margin, repartition_if_small
from cadreflow.schemas import (
    BIGINT,
    INT,
    KEY,
    LOOKUP_TABLES,
    POST_TEST,
    PRE_TEST,
    PROFILE_TYPES,
    RECORD_TYPES,
    REGISTRATION_SCHEMA,
    TEXT,
    TIME,
    Assessment,
    build_schema,
)
from cadreflow.sources.folders import BatchId, Folder
from cadreflow.sources.sorted_log import SortedLog
from cadreflow.sources.tables import read_tables, get_table_folder
from cadreflow.sources.workspace import cached, resolve_output_folder
from cadreflow.streaming.job import StreamJob

_PAIR_FIELDS = (KEY, PRE_TEST.date, PRE_TEST.score, POST_TEST.date, POST_TEST.score)
_PAIR_SCHEMA = build_schema(
    {name: RECORD_TYPES[name] for name in _PAIR_FIELDS} | {"gain": INT}
)
_PAPER_STATE_SCHEMA = build_schema(
    {KEY: BIGINT, "sat": TIME, "score": INT, "test": TEXT, "day": INT}
)


@dataclass(kw_only=True)
class RegistrationEnricher(StreamJob):
    """Enrich each new registration in `data_dir` and append the resulting staff profile.

    Lookup tables are reloaded for each micro-batch, so newly added facilities are picked up.
    """

    data_dir: str
    output: Folder

    def read(self) -> DataFrame:
        """Return the profiles written so far."""
        return self.output.read(build_schema(PROFILE_TYPES))

    def open(self) -> DataFrame:
        spark = self.output.spark
        read_tables(spark, self.data_dir, ("registration", *LOOKUP_TABLES))
        self.output.create()
        input_folder = get_table_folder(spark, self.data_dir, "registration")
        return input_folder.stream(REGISTRATION_SCHEMA, self.batch_size)

    def write_batch(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        lookups = read_tables(batch_df.sparkSession, self.data_dir, LOOKUP_TABLES)
        self.output.append(
            staff_profiles(
                {"registration": repartition_if_small(batch_df, "id"), **lookups}
            ),
            batch_id,
        )


@dataclass(kw_only=True)
class PaperMatcher(StreamJob):
    """Join each pre-test to the same person's post-tests taken up to `max_days` days later.

    Attempts can arrive in any order and arbitrarily late, so no watermark could safely evict the
    state of a stream-stream join. Scored attempts are instead stored in a state table in the
    checkpoint folder, sorted by day. Each batch reads only the files within `max_days` of its own
    dates, and salts skewed join keys.
    """

    data_dir: str
    output: Folder
    max_days: int = 30

    def read(self) -> DataFrame:
        """Return the pairs written so far."""
        return self.output.read(_PAIR_SCHEMA)

    def open(self) -> DataFrame:
        read_tables(self.output.spark, self.data_dir, (PRE_TEST.table, POST_TEST.table))
        self.output.create()
        return self._arriving(PRE_TEST).unionByName(self._arriving(POST_TEST))

    def write_batch(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        attempt_log = SortedLog(
            self.checkpoint() / "papers", _PAPER_STATE_SCHEMA, "day"
        )
        if attempt_log.has(batch_id):
            return
        with cached(batch_df) as new_df:
            # The count also materializes the cache, giving accurate size statistics for the joins.
            if not new_df.count():
                return
            day_range = F.sequence(
                F.col("day") - self.max_days, F.col("day") + self.max_days
            )
            history_df = attempt_log.read(
                new_df.select("day").distinct().select(F.explode(day_range))
            )
            pair_dfs = [self._pairs(new_df, new_df.unionByName(history_df))]
            if history_df.inputFiles():
                pair_dfs.append(self._pairs(history_df, new_df))
            self.output.append(union_all(pair_dfs), batch_id)
            # Write the state last, so that a retry before this point produces the same pairs.
            attempt_log.append(new_df, batch_id)

    def _arriving(self, assessment: Assessment) -> DataFrame:
        folder = get_table_folder(self.output.spark, self.data_dir, assessment.table)
        return (
            score_attempts(
                folder.stream(assessment.schema, self.batch_size), assessment
            )
            .toDF(KEY, "sat", "score")
            .filter("sat IS NOT NULL")
            .withColumns(
                {"test": F.lit(assessment.table), "day": F.unix_date(F.to_date("sat"))}
            )
        )

    def _pairs(self, left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        """Join the pre-tests in `left_df` to the matching post-tests in `right_df`."""

        def select_attempts(
            assessment: Assessment, attempts_df: DataFrame
        ) -> DataFrame:
            return attempts_df.filter(F.col("test") == assessment.table).selectExpr(
                KEY,
                f"sat AS {assessment.date}",
                f"score AS {assessment.score}",
                f"floor(day / {max(1, self.max_days)}) AS period",
            )

        # A post-test can only match pre-tests in the same or the previous period.
        pre_df = select_attempts(PRE_TEST, left_df)
        post_df = select_attempts(POST_TEST, right_df)
        post_df = post_df.withColumn(
            "period", F.expr("explode(array(period, period - 1))")
        )
        join_keys = [KEY, "period"]
        if fits_broadcast_with_margin(left_df):
            candidates_df = post_df.join(F.broadcast(pre_df), join_keys)
        elif fits_broadcast_with_margin(right_df):
            candidates_df = pre_df.join(F.broadcast(post_df), join_keys)
        else:
            pre_hot_keys = find_hot_keys(pre_df, KEY)
            post_hot_keys = find_hot_keys(post_df, KEY)
            candidates_df = salted_join(
                pre_df,
                post_df,
                join_keys,
                "inner",
                hot_left=pre_hot_keys,
                hot_right=post_hot_keys,
            )

        deadline = F.col(PRE_TEST.date) + F.make_dt_interval(F.lit(self.max_days))
        gain = F.col(POST_TEST.score) - F.col(PRE_TEST.score)
        in_window = F.col(POST_TEST.date).between(F.col(PRE_TEST.date), deadline)
        return candidates_df.filter(in_window).select(*_PAIR_FIELDS, gain.alias("gain"))


def stream_enrich_registrations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream registrations and return them with lookup names, periods and province codes."""
    work_dir = resolve_output_folder(spark, output, "profiles")
    job = RegistrationEnricher(
        data_dir=data_dir, output=work_dir / "table", progress=work_dir / "progress"
    )
    job.run()
    return job.read()


def stream_test_pairs(
    spark: SparkSession, data_dir: str, output: str | None = None, max_days: int = 30
) -> DataFrame:
    """Pair pre-tests with post-tests and compute score gains while a course is still running."""
    work_dir = resolve_output_folder(spark, output, "paper_pairs")
    job = PaperMatcher(
        data_dir=data_dir,
        output=work_dir / "table",
        progress=work_dir / "progress",
        max_days=max_days,
    )
    job.run()
    return job.read()
