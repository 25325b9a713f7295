"""Builders for small test tables and messages. All people and values are synthetic."""

from __future__ import annotations

import json
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from cadreflow.schemas import RAW_TOPIC, TABLE_SCHEMAS

DEFAULT_MESSAGE_TIME = datetime(2025, 9, 1, 12)
DAY_ONE, DAY_TWO, DAY_THREE = (datetime(2025, 12, day) for day in (1, 2, 3))


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the declared schema of `table_name`. Omitted columns are null."""
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table_name]))


def make_dataframe(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write each table as a single Parquet file and return the folder path."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(
            make_arrow_table(table_name, rows), folder / f"{table_name}.parquet"
        )
    return str(folder)


def add_file(folder: str | Path, rows: list[dict], table_name: str = RAW_TOPIC) -> None:
    """Atomically add a Parquet part file with the schema of `table_name` to `folder`."""
    folder = Path(folder)
    folder.mkdir(parents=True, exist_ok=True)
    temp_path = folder / "_draft"
    pq.write_table(make_arrow_table(table_name, rows), temp_path)
    temp_path.rename(folder / f"part-{len(list(folder.iterdir())):05d}.parquet")


def make_raw_message(
    offset: int, payload: str | None, sent_at: datetime = DEFAULT_MESSAGE_TIME
) -> dict:
    return {"msg_offset": offset, "msg_time": sent_at, "msg_value": payload}


def make_message(
    offset: int,
    staffid: object,
    sent_at: datetime = DEFAULT_MESSAGE_TIME,
    **fields: object,
) -> dict:
    return make_raw_message(offset, json.dumps({"staffid": staffid, **fields}), sent_at)


def make_paper(
    staffid: int | None, test_date: datetime | None, score: int, num_questions: int = 10
) -> dict:
    """Build an assessment row whose first `score` responses are correct."""
    question_numbers = range(1, num_questions + 1)
    responses = {f"question_{k}": "A" if k <= score else "B" for k in question_numbers}
    return {
        "id": staffid,
        "test_date": test_date,
        **responses,
        **{f"answer_{k}": "A" for k in question_numbers},
    }


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect `columns` (all by default) as tuples, sorted ascending with nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def count_files_read(df: DataFrame, column: str) -> int:
    """Execute `df` and count the files read by scans that include `column`."""
    with spark_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    nodes = (leaves.apply(i) for i in range(leaves.size()))
    scans = (
        n for n in nodes if "Scan" in n.nodeName() and column in n.schema().fieldNames()
    )
    return sum(scan.metrics().apply("numFiles").value() for scan in scans)


@contextmanager
def spark_settings(spark: SparkSession, settings: dict[str, str]):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def failing_after(owner: type, method: str, calls: int = 1):
    """Simulate a crash by raising right after `method` has completed `calls` times."""
    original, results = getattr(owner, method), []

    def call_and_maybe_fail(*args, **kwargs):
        result = original(*args, **kwargs)
        results.append(result)
        if len(results) == calls:
            raise RuntimeError("stopped on purpose")
        return result

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, method, call_and_maybe_fail)
        with pytest.raises(Exception, match="stopped on purpose"):
            yield


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail each task's first attempt after it emits partial output."""

    def inject_failure(batches):
        for batch in batches:
            yield batch.slice(0, len(batch) // 2)
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("stopped on purpose")
            yield batch.slice(len(batch) // 2)

    return df.mapInArrow(inject_failure, df.schema)
