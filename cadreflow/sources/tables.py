"""Read input tables by name and validate them against their declared schemas."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cadreflow.operators.sizing import repartition_if_small
from cadreflow.schemas import TABLE_SCHEMAS
from cadreflow.sources.folders import Folder

# A folder containing each table as <name>.parquet, or a mapping of table names to DataFrames.
Source = str | Mapping[str, DataFrame]


class SourceError(ValueError):
    """Raised when a required table or column is missing."""


def get_table_folder(spark: SparkSession, data_dir: str, name: str) -> Folder:
    """Return the location of table `name` in `data_dir`, either a Parquet file or a folder."""
    folder = Folder(spark, str(data_dir)) / f"{name}.parquet"
    if not folder.exists():
        raise SourceError(f"table {name} is missing: nothing at {folder.path}")
    return folder


def conform_to_schema(df: DataFrame, schema: StructType, name: str) -> DataFrame:
    """Select the columns of `schema` in order and cast them to their declared types."""
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    missing_columns = [column for column in schema.names if column not in actual_types]
    if missing_columns:
        raise SourceError(
            f"table {name} lacks the columns {', '.join(missing_columns)}"
        )
    casts = {
        field.name: F.col(field.name).cast(field.dataType)
        for field in schema
        if actual_types[field.name] != field.dataType
    }
    if df.columns != schema.names:
        df = df.select(*schema.names)
    return df.withColumns(casts) if casts else df


def read_stored_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read a table with all its stored columns."""
    if not isinstance(source, Mapping):
        return spark.read.parquet(get_table_folder(spark, source, name).path)
    try:
        return source[name]
    except KeyError:
        raise SourceError(f"table {name} is missing") from None


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read a table with its declared schema. Any `SourceError` is raised before rows are read.

    The stored schema is validated because the Parquet reader would fill missing columns with nulls.
    """
    return conform_to_schema(
        read_stored_table(spark, source, name), TABLE_SCHEMAS[name], name
    )


def read_tables(
    spark: SparkSession, source: Source, names: Sequence[str]
) -> dict[str, DataFrame]:
    """Read multiple tables by name, listing files and validating schemas concurrently."""
    with ThreadPoolExecutor() as pool:
        futures = {
            name: pool.submit(
                inheritable_thread_target(spark)(read_table), spark, source, name
            )
            for name in names
        }
    return {name: future.result() for name, future in futures.items()}


def read_messages(spark: SparkSession, source: Source, topic: str) -> DataFrame:
    """Read a topic's messages, repartitioning if needed to spread decoding across all cores."""
    return repartition_if_small(read_table(spark, source, topic), "msg_offset")
