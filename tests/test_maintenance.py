"""Test the data that the maintenance jobs write, in addition to the DataFrames they return."""

import pytest

from cadreflow.plans.table_care import (
    source_target_reconcile,
    target_age_migration,
    target_derived_repair,
    target_prune_deleted,
)
from cadreflow.schemas import (
    INTEGER_AGE_SCHEMA,
    REPORTING_TABLE,
    SOURCE_TABLES,
)
from cadreflow.sources.tables import read_table, read_tables, read_stored_table
from tests.builders import DAY_TWO, collect_sorted_rows


def test_repair_updates_only_derived_columns_and_is_idempotent(
    spark, awkward_dir, work
):
    first_run_df = target_derived_repair(spark, awkward_dir, work.path)
    second_run_df = target_derived_repair(spark, work.path, clock=DAY_TWO)
    assert not first_run_df.filter("repaired").isEmpty()
    assert second_run_df.filter("repaired").isEmpty()
    assert collect_sorted_rows(second_run_df.drop("repaired")) == collect_sorted_rows(
        first_run_df.drop("repaired")
    )

    repairable_columns = ("financialyear", "quarters", "isocode", "updated_at")
    before_df, after_df = (
        read_table(spark, path, REPORTING_TABLE) for path in (awkward_dir, work.path)
    )
    assert collect_sorted_rows(
        after_df.drop(*repairable_columns)
    ) == collect_sorted_rows(before_df.drop(*repairable_columns))


def test_age_migration_preserves_all_rows_and_quarantines_invalid_ages(
    spark, awkward_dir, work
):
    result_df = target_age_migration(spark, awkward_dir, work.path)
    before_df = read_table(spark, awkward_dir, REPORTING_TABLE)
    after_df = read_stored_table(spark, work.path, REPORTING_TABLE)
    assert after_df.schema == INTEGER_AGE_SCHEMA
    assert collect_sorted_rows(after_df.drop("age")) == collect_sorted_rows(
        before_df.drop("age")
    )
    assert collect_sorted_rows(after_df, "staffid", "age") == collect_sorted_rows(
        result_df, "staffid", "age"
    )

    invalid_rows = collect_sorted_rows(
        result_df.filter("status = 'invalid'"), "staffid", "age_text"
    )
    assert (
        invalid_rows
        and collect_sorted_rows(spark.read.parquet((work / "invalid_ages").path))
        == invalid_rows
    )


def test_pruning_archives_exactly_the_deleted_staff(spark, awkward_dir, work):
    archive_df = target_prune_deleted(spark, awkward_dir, work.path)
    pruned_df = read_table(spark, work.path, REPORTING_TABLE)
    tables = read_tables(spark, awkward_dir, (*SOURCE_TABLES, REPORTING_TABLE))
    assert collect_sorted_rows(pruned_df.union(archive_df)) == collect_sorted_rows(
        tables[REPORTING_TABLE]
    )
    mismatches_df = source_target_reconcile(
        spark, tables | {REPORTING_TABLE: pruned_df}
    )
    assert mismatches_df.filter("status = 'extra'").isEmpty()


def test_pruning_rejects_empty_registration_table(spark, awkward_dir, work):
    tables = read_tables(spark, awkward_dir, ("registration", REPORTING_TABLE))
    tables["registration"] = tables["registration"].limit(0)
    with pytest.raises(ValueError, match="registration is empty"):
        target_prune_deleted(spark, tables, work.path)
    assert not work.exists()
