"""Open tables from a location string: a folder path, a ``jdbc:`` URL or ``kafka:NAME``."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cadreflow.schemas import (
    REPORTING_SCHEMA,
    REPORTING_TABLE,
    SOURCE_TABLES,
    TABLE_SCHEMAS,
)
from cadreflow.settings import get_setting
from cadreflow.sources.database import JDBC_SCHEME, Database, land_tables
from cadreflow.sources.database_table import DatabaseTable
from cadreflow.sources.folders import Folder
from cadreflow.sources.reporting_table import RecordStore, ReportingTable
from cadreflow.sources.tables import read_stored_table
from cadreflow.sources.topics import open_topic
from cadreflow.sources.workspace import create_scratch_folder


def open_table(
    spark: SparkSession, location: str, definition: StructType = REPORTING_SCHEMA
) -> RecordStore:
    """Open the reporting table at a ``jdbc:`` URL or folder path.

    The `definition` schema is used only if the table does not exist yet.
    """
    if location.startswith(JDBC_SCHEME):
        table_name = get_setting(spark, "target.table") or REPORTING_TABLE
        return DatabaseTable(
            Database.configured(spark, location, "target"), table_name, definition
        )
    return ReportingTable(Folder(spark, location), definition)


class Inputs(Mapping[str, DataFrame]):
    """A `Source` spanning multiple locations. Tables are opened lazily on first access.

    `location_overrides` sets separate locations for the reporting table or topics. Other tables
    come from `source`: a folder of tables, or a database whose tables are staged in scratch space.
    """

    def __init__(
        self, spark: SparkSession, source: str | None, **location_overrides: str | None
    ):
        self._spark, self._source = spark, source
        self._live = {
            name: location for name, location in location_overrides.items() if location
        }
        self._opened: dict[str, DataFrame] = {}
        self._opening = Lock()
        self._names = set(self._live)
        if source:
            self._names.update(
                SOURCE_TABLES if source.startswith(JDBC_SCHEME) else TABLE_SCHEMAS
            )

    def __iter__(self) -> Iterator[str]:
        return iter(sorted(self._names))

    def __len__(self) -> int:
        return len(self._names)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        # Open one table at a time so that concurrent callers stay within the connection limit.
        with self._opening:
            if name not in self._opened:
                self._opened[name] = self._open(name)
        return self._opened[name]

    def _open(self, name: str) -> DataFrame:
        if name in self._live:
            opener = open_table if name == REPORTING_TABLE else open_topic
            return opener(self._spark, self._live[name]).read()
        if self._source.startswith(JDBC_SCHEME):
            database = Database.configured(self._spark, self._source, "source")
            return land_tables(database, create_scratch_folder(self._spark), [name])[
                name
            ]
        return read_stored_table(self._spark, self._source, name)
