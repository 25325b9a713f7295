"""Table file layouts that enable data skipping for common queries."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from cadreflow.functions.times import timestamp_ntz_literal
from cadreflow.schemas import KEY, REPORTING_SCHEMA, TEXT, build_schema
from cadreflow.sources.folders import Folder

# Lookups read entire files, so keep the files of a sorted table small.
SORTED_FILE_ROWS = 500_000


class Layout:
    """The default, unsorted layout. Subclasses sort rows and may add helper columns (`helpers`)."""

    helpers = StructType()
    order = ()

    def with_helpers(self, df: DataFrame) -> DataFrame:
        """Return `df` with the layout's derived helper columns."""
        return df

    def write(
        self, df: DataFrame, folder: Folder, whole: bool, **metrics: Column
    ) -> dict:
        """Write a full table (if `whole`) or a batch to a new folder and return its `metrics`."""
        df = self._divided(self.with_helpers(df), whole)
        observation = Observation()
        if metrics:
            df = df.observe(
                observation, *(metric.alias(name) for name, metric in metrics.items())
            )
        # Sort last so that the writer detects the ordering and does not add its own sort.
        df = df.sortWithinPartitions(*self.order) if self.order else df
        self._writer(df, whole).parquet(folder.path, mode="errorifexists")
        return observation.get if metrics else {}

    def _divided(self, df: DataFrame, whole: bool) -> DataFrame:
        return df

    def _writer(self, df: DataFrame, whole: bool) -> DataFrameWriter:
        return df.write


@dataclass(frozen=True)
class RangeSortedLayout(Layout):
    """A layout in which each file holds a sorted range of the numeric `column`."""

    column: str

    @property
    def order(self) -> tuple[str]:
        return (self.column,)

    def _divided(self, df: DataFrame, whole: bool) -> DataFrame:
        # Salt with the input partition ID to split skewed values across tasks.
        salted_df = df.withColumn("_origin", F.spark_partition_id())
        return salted_df.repartitionByRange(self.column, "_origin").drop("_origin")

    def _writer(self, df: DataFrame, whole: bool) -> DataFrameWriter:
        return df.write.option("maxRecordsPerFile", SORTED_FILE_ROWS)


class ReportingLayout(Layout):
    """The reporting table layout, sorted by financial year, province code and registration date.

    Full-table writes are also partitioned by year and code. The original columns stay in the files
    because partition paths cannot distinguish null from an empty string.
    """

    # Spark pushes down date filters for Parquet row group skipping, but not TIMESTAMP_NTZ filters.
    helpers = build_schema(
        {"reg_day": DateType(), "year_folder": TEXT, "code_folder": TEXT}
    )
    order = ("year_folder", "code_folder", "reg_date", KEY)

    def with_helpers(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                "reg_day": F.to_date("reg_date"),
                "year_folder": _to_partition_value(F.col("financialyear")),
                "code_folder": _to_partition_value(F.col("isocode")),
            }
        )

    def _divided(self, df: DataFrame, whole: bool) -> DataFrame:
        # Range partitioning spreads a large province across multiple tasks.
        return df.repartitionByRange(*self.order) if whole else df

    def _writer(self, df: DataFrame, whole: bool) -> DataFrameWriter:
        writer = df.write.option("compression", "zstd")
        return writer.partitionBy("year_folder", "code_folder") if whole else writer


def _to_partition_value(label: Column) -> Column:
    """Use well-formed labels as partition values and map the rest, including null, to "other"."""
    return F.when(label.rlike(r"\A[A-Z0-9]{1,4}\z"), label).otherwise("other")


def build_report_filter(
    financialyear: str | None = None,
    isocode: str | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
) -> Column:
    """Build a `ReportingLayout` filter on year, province and `reg_date` in [`start`, `end`)."""
    predicate = F.lit(True)
    for column, partition_column, label in (
        ("financialyear", "year_folder", financialyear),
        ("isocode", "code_folder", isocode),
    ):
        if label is not None:
            predicate &= (
                F.col(partition_column) == _to_partition_value(F.lit(label))
            ) & (F.col(column) == label)
    reg_day = F.col("reg_day")
    reg_timestamp = F.col("reg_date")
    if start is not None:
        predicate &= (reg_day >= F.to_date(timestamp_ntz_literal(start))) & (
            reg_timestamp >= timestamp_ntz_literal(start)
        )
    if end is not None:
        predicate &= (reg_day <= F.to_date(timestamp_ntz_literal(end))) & (
            reg_timestamp < timestamp_ntz_literal(end)
        )
    return predicate


def write_reporting_layout(df: DataFrame, folder: Folder) -> None:
    """Write a plain Parquet copy of the reporting table using `ReportingLayout`."""
    ReportingLayout().write(df, folder, whole=True)


def read_reporting_layout(
    folder: Folder, **filters: str | datetime | None
) -> DataFrame:
    """Read a `ReportingLayout` copy, applying `filters` through `build_report_filter`."""
    storage_schema = StructType([*REPORTING_SCHEMA, *ReportingLayout.helpers])
    df = folder.spark.read.schema(storage_schema).parquet(folder.path)
    return df.filter(build_report_filter(**filters)).drop(
        *ReportingLayout.helpers.names
    )
