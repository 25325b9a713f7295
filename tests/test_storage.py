"""Tests for folders, keyed tables and the read-optimized layout of the reporting table."""

import random
from datetime import datetime, timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from cadreflow.schemas import BIGINT, REPORTING_TABLE, TEXT, build_schema
from cadreflow.sources.folders import BatchId, Folder
from cadreflow.sources.journal import Journal
from cadreflow.sources.keyed_table import KeyedTable
from cadreflow.sources.layout import (
    RangeSortedLayout,
    read_reporting_layout,
    write_reporting_layout,
)
from cadreflow.sources.sorted_log import SortedLog
from cadreflow.sources.tables import SourceError, read_table
from cadreflow.sources.workspace import (
    materialize,
    save,
    create_scratch_folder,
    scratch_scope,
    get_shared_folder,
)
from tests.builders import fail_first_task_attempt, make_dataframe, collect_sorted_rows

SCHEMA = build_schema({"k": BIGINT, "v": TEXT, "born": TEXT})


@pytest.fixture
def table(work):
    return KeyedTable(work, SCHEMA, "k", keep_first=("born",), compact_after=3)


def upsert(table, writer, batch_number, *rows):
    changes_df = table.folder.spark.createDataFrame(
        rows, "k long, v string, born string, at long"
    )
    return table.upsert(changes_df, BatchId(writer, batch_number), offset="at")


def test_folder_lists_visible_names_with_special_characters(spark, tmp_path):
    folder = Folder(spark, str(tmp_path / "a, b"))
    names = ["100%", "a,b", "c d", "{é}"]
    assert folder.names() == []
    for name in [*names, "_draft", ".hidden"]:
        (folder / name).create()
    assert folder.names() == names
    assert (folder / "a,b").names() == []


def test_batch_append_is_idempotent(spark, work):
    df = spark.range(5)
    assert [
        work.append(df, BatchId("job", batch_number)) for batch_number in (0, 0, 1)
    ] == [5, 0, 5]
    assert work.read(df.schema).count() == spark.read.parquet(work.path).count() == 10


def test_failed_write_commits_no_rows(spark, work):
    failing_df = spark.range(0, 8, 1, 8).select(
        F.expr("if(id < 7, id, raise_error('lost')) AS id")
    )
    with pytest.raises(Exception, match="lost"):
        work.append(failing_df, BatchId("job", 0))
    assert work.read(failing_df.schema).count() == 0
    assert work.append(spark.range(8), BatchId("job", 0)) == 8


def test_retried_tasks_write_and_count_rows_exactly_once(spark, work):
    df = spark.range(0, 800, 1, 8)
    assert work.append(fail_first_task_attempt(df), BatchId("job", 0)) == 800
    assert collect_sorted_rows(work.read(df.schema)) == collect_sorted_rows(df)


def test_save_does_not_overwrite_existing_data(spark, work):
    save(spark.range(3), work)
    with pytest.raises(Exception, match="already exists"):
        save(spark.range(9), work)
    assert spark.read.parquet(work.path).count() == 3


def test_materialize_writes_to_shared_folder(spark):
    [file] = materialize(spark.range(0, 3, 1, 1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_read_table_enforces_declared_schema(spark):
    source_df = spark.sql("SELECT 'x' AS note, 'Lusaka' AS PROVINCE_NAME, 1 AS id")
    province_df = read_table(spark, {"province": source_df}, "province")
    assert province_df.dtypes == [("id", "bigint"), ("province_name", "string")]
    with pytest.raises(SourceError, match="lacks the columns id"):
        read_table(spark, {"province": source_df.drop("id")}, "province")


def test_upsert_keeps_highest_offset_across_batches(table):
    table.create()
    first_batch = [(1, "old", "first", 5), (1, None, "first", 9), (2, "x", None, 1)]
    assert upsert(table, "a", 0, *first_batch) == 2
    upsert(table, "a", 1, (1, "late", "second", 7), (2, "y", "second", 2))
    assert collect_sorted_rows(table.read()) == [(1, None, "first"), (2, "y", None)]


def test_last_writer_wins_regardless_of_offset(table):
    for batch_number, (writer, offset) in enumerate(
        [("a", 900), ("b", 9000), ("a", 901), ("c", 1)]
    ):
        upsert(
            table, writer, batch_number, (1, f"write {batch_number}", writer, offset)
        )
        assert collect_sorted_rows(table.read()) == [(1, f"write {batch_number}", "a")]


def test_create_and_upsert_are_idempotent(spark, table):
    table.create(spark.createDataFrame([(1, "kept", None)], SCHEMA))
    table.create()
    upsert(table, "a", 0, (2, "x", None, 1))
    assert upsert(table, "a", 0, (2, "repeat", None, 2)) == 0
    assert collect_sorted_rows(table.read(), "v") == [("kept",), ("x",)]


def test_compaction_preserves_rows_and_source_offsets(table):
    table.create()
    for batch_number in range(3):
        upsert(
            table,
            "a",
            batch_number,
            (batch_number, "new", str(batch_number), 10),
            (0, "new", "again", 20),
        )
    assert len(table.obsolete_paths()) == 4
    assert all(Path(path).exists() for path in table.obsolete_paths())
    assert all(".snapshot." in file for file in table.read().inputFiles())
    upsert(table, "a", 3, (1, "stale", "3", 9))
    assert collect_sorted_rows(table.read()) == [
        (0, "new", "again"),
        (1, "new", "1"),
        (2, "new", "2"),
    ]


def test_read_applies_small_upsert_to_large_snapshot(spark, table):
    table.create(
        spark.range(20_000).selectExpr("id AS k", "md5(string(id)) AS v", "'0' AS born")
    )
    upsert(table, "a", 0, (5, "changed", "1", 1), (-1, "added", "1", 2))
    assert table.read().count() == 20_001
    changed_rows = collect_sorted_rows(table.read().filter("length(v) < 32"))
    assert changed_rows == [(-1, "added", "1"), (5, "changed", "0")]
    assert collect_sorted_rows(table.read(keys=spark.sql("SELECT 5L AS k"))) == [
        (5, "changed", "0")
    ]


def test_small_upserts_are_compacted_without_rewriting_large_snapshot(spark, table):
    table.create(
        spark.range(20_000).selectExpr("id AS k", "md5(string(id)) AS v", "'0' AS born")
    )
    for batch_number in range(8):
        label = f"batch {batch_number}"
        upsert(
            table,
            "a",
            batch_number,
            (5, label, label, -abs(batch_number - 4)),
            (-1, label, label, batch_number),
        )
    assert sum(".snapshot." in name for name in table.folder.names()) == 1
    assert (
        len(table.folder.names()) - len(table.obsolete_paths()) <= table.compact_after
    )
    assert table.read().count() == 20_001
    changed_rows = collect_sorted_rows(table.read().filter("length(v) < 32"))
    assert changed_rows == [(-1, "batch 7", "batch 0"), (5, "batch 4", "0")]


def test_clone_leaves_source_unchanged_and_is_independent_after_compaction(
    spark, table, tmp_path
):
    source = Folder(spark, str(tmp_path / "an original"))
    before = [(1, "a", None), (2, "b", "0")]
    save(spark.createDataFrame(before, SCHEMA), source)
    table.create_as_clone(source)
    assert collect_sorted_rows(table.read()) == before

    upsert(table, "a", 0, (1, None, "1", -7), (3, "c", "1", 1))
    table.create_as_clone(source)
    after = [(1, None, None), (2, "b", "0"), (3, "c", "1")]
    assert (
        collect_sorted_rows(table.read()),
        collect_sorted_rows(source.read(SCHEMA)),
    ) == (after, before)

    table.compact()
    assert collect_sorted_rows(table.read()) == after
    assert all(table.folder.path in file for file in table.read().inputFiles())


def test_create_rejects_folder_with_non_table_content(spark, table):
    save(spark.range(1), table.folder)
    with pytest.raises(ValueError, match="other than a keyed table"):
        table.create()


def test_reporting_layout_preserves_rows_and_isocodes(spark, awkward_dir, work):
    reporting_df = read_table(spark, awkward_dir, REPORTING_TABLE)
    write_reporting_layout(reporting_df, work)
    assert collect_sorted_rows(read_reporting_layout(work)) == collect_sorted_rows(
        reporting_df
    )
    for code in ("", "lsk", "other", "a/b=c"):
        expected_df = reporting_df.filter(F.col("isocode") == code)
        assert collect_sorted_rows(
            read_reporting_layout(work, isocode=code)
        ) == collect_sorted_rows(expected_df)


def test_reporting_layout_supports_data_skipping(spark, work, as_if_large):
    start_date = datetime(2025, 1, 1)
    rows = [
        {
            "staffid": n,
            "isocode": ("LSK", "EP")[n % 2],
            "reg_date": start_date + timedelta(days=n),
        }
        for n in range(2000)
    ]
    write_reporting_layout(make_dataframe(spark, REPORTING_TABLE, rows), work)

    def count_returned_and_scanned(df):
        returned = len(df.collect())
        scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return returned, scan.metrics().apply("numOutputRows").value()

    assert count_returned_and_scanned(read_reporting_layout(work, isocode="EP")) == (
        1000,
        1000,
    )
    returned, scanned = count_returned_and_scanned(
        read_reporting_layout(work, end=start_date + timedelta(days=10))
    )
    assert returned == 10 and scanned < 800


def test_upsert_does_not_list_previous_commits(table, monkeypatch):
    table.create()
    monkeypatch.setattr(
        Folder, "names", lambda folder: pytest.fail(f"listed {folder.path}")
    )
    for batch_number in range(4):
        upsert(table, "a", batch_number, (1, str(batch_number), None, batch_number))
    assert collect_sorted_rows(table.read(), "v") == [("3",)]


def test_journal_returns_last_entry_and_rejects_conflicting_write(work):
    assert Journal(work).last() is None
    for entry in range(1, 21):
        Journal(work).append(entry)
        assert len(Journal(work)) == Journal(work).last() == entry
    with pytest.raises(OSError):
        Journal(work).append("rival", 19)


def test_journal_is_readable_with_only_latest_entry(work):
    (work / "0000000041.json").write_json("latest")
    assert (len(Journal(work)), Journal(work).last()) == (42, "latest")


def test_scratch_scope_removes_only_folders_created_in_scope(spark):
    existing_folder = create_scratch_folder(spark)
    with scratch_scope():
        scoped_folder = create_scratch_folder(spark)
        save(spark.range(1), scoped_folder / "rows")
    assert existing_folder.exists() and not scoped_folder.exists()


def test_random_upserts_with_compaction_match_in_memory_model(spark, work):
    rng = random.Random(1)
    table = KeyedTable(work, SCHEMA, "k", ("born",), 3, RangeSortedLayout("k"))
    table.create(
        spark.range(30_000).selectExpr("id AS k", "md5(string(id)) AS v", "'' AS born")
    )
    expected, epoch, last_writer = {}, 0, None
    for batch_number, writer in enumerate("aaaabbaaaa"):
        epoch = epoch + (writer != last_writer)
        last_writer = writer
        keys = rng.sample(range(-4, 4), 4)
        rows = [
            (k, f"{k}@{batch_number}", str(batch_number), rng.randrange(-9, 9))
            for k in keys
        ]
        upsert(table, writer, batch_number, *rows)
        for k, v, first_seen, offset in rows:
            version, _, first_seen = expected.get(
                k, ((0, 0), None, first_seen if k < 0 else "")
            )
            if (epoch, offset) >= version:
                expected[k] = ((epoch, offset), v, first_seen)
        if batch_number in (1, 7):
            table.compact()
        actual_df = table.read(
            keys=spark.sql(f"SELECT explode(array({str([*expected])[1:-1]})) AS k")
        )
        assert collect_sorted_rows(actual_df) == sorted(
            (k, v, first_seen) for k, (_, v, first_seen) in expected.items()
        )


def test_sorted_log_compacts_parts_without_losing_rows(spark, work):
    log = SortedLog(work, build_schema({"id": BIGINT}), "id", most_parts=2)
    for batch_number in range(5):
        log.append(spark.range(batch_number, 10), BatchId("a", batch_number))
    all_rows_df = log.read(spark.range(10))
    assert all_rows_df.count() == 40 and len(all_rows_df.inputFiles()) <= 2
    assert log.has(BatchId("a", 4)) and not log.has(BatchId("a", 5))
    assert log.read(spark.range(50, 60)).inputFiles() == []
