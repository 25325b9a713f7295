"""Validation and maintenance jobs for the reporting table.

Jobs that modify the table write a new copy. Their output folder can then be used as a source.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadreflow.functions.records import (
    differing_fields,
    concat_matching_labels,
    record_values,
)
from cadreflow.functions.scoring import ScoringMode
from cadreflow.functions.text import strict_integer
from cadreflow.functions.times import timestamp_ntz_literal
from cadreflow.operators.enrich import (
    score_attempts,
    derived_columns,
    build_joined_profiles,
    get_latest_results,
)
from cadreflow.operators.joins import shuffled
from cadreflow.operators.sizing import repartition_if_small
from cadreflow.schemas import (
    ASSESSMENTS,
    KEY,
    REPORTING_SCHEMA,
    REPORTING_TABLE,
    SOURCE_TABLES,
    TRACKS,
)
from cadreflow.settings import FIXED_CLOCK_TIME
from cadreflow.sources.folders import Folder
from cadreflow.sources.layout import read_reporting_layout, write_reporting_layout
from cadreflow.sources.tables import Source, SourceError, read_table, read_tables
from cadreflow.sources.workspace import materialize, resolve_output_folder, save


def _save_table(df: DataFrame, output_dir: Folder) -> None:
    save(repartition_if_small(df, KEY), output_dir / f"{REPORTING_TABLE}.parquet")


def verify_target(
    spark: SparkSession, source: Source, sample_size: int = 10
) -> DataFrame:
    """Return the first rows with their derived columns and the total count, to verify a load."""
    target_df = read_table(spark, source, REPORTING_TABLE)
    sample_df = target_df.select(
        KEY, "fullname", "financialyear", "quarters", "isocode"
    )
    total_rows = target_df.select(F.count("*")).scalar()
    return (
        sample_df.orderBy(KEY).limit(sample_size).withColumn("total_rows", total_rows)
    )


def target_layout_read(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    financialyear: str | None = "2025",
    isocode: str | None = "LSK",
    start: datetime | None = datetime(2025, 1, 1),
    end: datetime | None = datetime(2025, 4, 1),
) -> DataFrame:
    """Write the table in a layout optimized for year, province and date filters, then query it."""
    output_dir = resolve_output_folder(spark, output, "arranged_table")
    write_reporting_layout(read_table(spark, source, REPORTING_TABLE), output_dir)
    return read_reporting_layout(
        output_dir, financialyear=financialyear, isocode=isocode, start=start, end=end
    )


def target_test_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find stored test results with invalid scores, or with missing or out-of-order dates."""
    checks = {}
    for track in TRACKS:
        for test in (track.pre, track.post):
            checks |= {
                f"{test.prefix}:score_null": f"{test.score} IS NULL",
                f"{test.prefix}:score_range": f"{test.score} NOT BETWEEN 0 AND {test.questions}",
                f"{test.prefix}:score_without_date": f"{test.score} > 0 AND {test.date} IS NULL",
                f"{test.prefix}:before_registration": f"{test.date} < reg_date",
            }
        checks[f"{track.post.prefix}:before_pretest"] = (
            f"{track.post.date} < {track.pre.date}"
        )
    return (
        read_table(spark, source, REPORTING_TABLE)
        .select(
            KEY, F.explode(F.split(concat_matching_labels(checks), ",")).alias("label")
        )
        .selectExpr(
            KEY,
            "split_part(label, ':', 1) AS test_name",
            "split_part(label, ':', 2) AS finding",
        )
    )


def source_target_reconcile(
    spark: SparkSession, source: Source, marking: ScoringMode = ScoringMode.EXACT
) -> DataFrame:
    """Reconcile the table with the source and return missing, extra or mismatched staff ids."""
    tables = read_tables(spark, source, (*SOURCE_TABLES, REPORTING_TABLE))
    scored_dfs = {
        test: score_attempts(tables[test.table], test, marking) for test in ASSESSMENTS
    }
    results_df = shuffled(get_latest_results(tables["registration"], scored_dfs))
    expected_df = build_joined_profiles(
        tables, lambda staff_df: staff_df.join(results_df, KEY)
    )
    joined_df = expected_df.select(KEY, record_values().alias("expected")).join(
        tables[REPORTING_TABLE].select(KEY, record_values().alias("stored")),
        KEY,
        "full",
    )
    status = (
        F.when(F.col("stored").isNull(), "missing")
        .when(F.col("expected").isNull(), "extra")
        .otherwise("differs")
    )
    differing_columns = differing_fields("expected", "stored")
    return joined_df.filter("NOT expected <=> stored").select(
        KEY, status.alias("status"), differing_columns.alias("differing_columns")
    )


def target_derived_repair(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    clock: datetime = FIXED_CLOCK_TIME,
) -> DataFrame:
    """Write the table with year, quarter and province code recomputed, and report each row.

    `updated_at` is set to `clock` only on repaired rows.
    """
    derived = derived_columns()
    needs_repair = ~F.array(*derived.values()).eqNullSafe(F.array(*derived))
    updated_at = F.when(F.col("repaired"), timestamp_ntz_literal(clock)).otherwise(
        F.col("updated_at")
    )
    repaired_df = (
        read_table(spark, source, REPORTING_TABLE)
        .withColumn("repaired", needs_repair)
        .withColumns({**derived, "updated_at": updated_at})
    )
    _save_table(
        repaired_df.drop("repaired"),
        resolve_output_folder(spark, output, "repaired_table"),
    )
    return repaired_df.select(KEY, *derived, "repaired", "updated_at")


def target_age_migration(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the table with age cast to integer, quarantine invalid ages, and report each row."""
    output_dir = resolve_output_folder(spark, output, "age_migration")
    status = (
        F.when(F.col("age_text").isNull(), "missing")
        .when(F.col("age").isNull(), "invalid")
        .otherwise("converted")
    )
    migrated_df = (
        read_table(spark, source, REPORTING_TABLE)
        .withColumns({"age_text": F.col("age"), "age": strict_integer(F.col("age"))})
        .withColumn("status", status)
    )
    _save_table(migrated_df.selectExpr(*REPORTING_SCHEMA.names), output_dir)
    invalid_df = migrated_df.filter("status = 'invalid'").select(KEY, "age_text")
    save(invalid_df.hint("rebalance"), output_dir / "invalid_ages")
    return migrated_df.select(KEY, "age_text", "age", "status")


def target_prune_deleted(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the table without the staff deleted at the source, and archive and return their rows.

    Upserts never delete, so these rows would otherwise be counted indefinitely. Finding them
    shuffles only ids; full rows are shuffled only if there are too many deleted ids to broadcast.
    Raises SourceError if registration is empty and the table is not, as that most likely
    indicates a failed copy.
    """
    target_df, registration = read_tables(
        spark, source, (REPORTING_TABLE, "registration")
    ).values()
    if registration.isEmpty() and not target_df.isEmpty():
        raise SourceError(
            "registration is empty, so pruning would archive the whole table"
        )
    output_dir = resolve_output_folder(spark, output, "pruned_table")
    registered_ids = shuffled(registration.selectExpr(f"id AS {KEY}"))
    deleted_ids = materialize(
        target_df.select(KEY).join(registered_ids, KEY, "left_anti")
    )
    _save_table(target_df.join(deleted_ids, KEY, "left_anti"), output_dir)
    return save(
        target_df.join(deleted_ids, KEY, "left_semi").hint("rebalance"),
        output_dir / "archive",
    )
