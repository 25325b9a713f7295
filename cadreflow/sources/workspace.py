"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import logging
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from cadreflow.sources.folders import Folder, TemporaryFolder

log = logging.getLogger(__name__)

_local_folders_by_context: WeakKeyDictionary[SparkContext, str] = WeakKeyDictionary()
_scoped_temp_folders: ContextVar[list[TemporaryFolder]] = ContextVar("made_in_scope")


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return the working folder accessible to all executors.

    A checkpoint directory is required except in local mode, which falls back to a temporary
    folder that is deleted when the application ends.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        if sc not in _local_folders_by_context:
            local_temp_folder = Folder(spark, f"file://{tempfile.gettempdir()}")
            _local_folders_by_context[sc] = local_temp_folder.temporary_child().path
        path = _local_folders_by_context[sc]
    return Folder(spark, path) / "cadreflow"


def resolve_output_folder(
    spark: SparkSession, output_path: str | None, job_name: str
) -> Folder:
    """Return the folder at `output_path`, defaulting to a unique path under the shared folder."""
    folder = (
        Folder(spark, output_path)
        if output_path
        else get_shared_folder(spark) / f"{job_name}-{uuid4().hex}"
    )
    log.info("%s writes to %s", job_name, folder.path)
    return folder


def save(rows: DataFrame, folder: Folder, **options: str) -> DataFrame:
    """Write `rows` as a new Parquet table and read it back. Fails if the path already exists."""
    rows.write.mode("errorifexists").options(**options).parquet(folder.path)
    return folder.read(rows.schema)


def create_scratch_folder(spark: SparkSession) -> Folder:
    """Create a folder for intermediate results, deleted when its scope or the application ends."""
    folder = (get_shared_folder(spark) / "scratch").temporary_child()
    _scoped_temp_folders.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit so they do not accumulate in streaming jobs."""
    token = _scoped_temp_folders.set(temp_folders := [])
    try:
        yield
    finally:
        _scoped_temp_folders.reset(token)
        for folder in temp_folders:
            folder.remove()


def materialize(rows: DataFrame, **options: str) -> DataFrame:
    """Materialize `rows` as Parquet to truncate lineage in a way that survives executor loss.

    Unlike ``checkpoint()``, this preserves column pruning, filter pushdown and accurate size
    statistics for the planner. `options` are passed to the Parquet writer.
    """
    return save(rows, create_scratch_folder(rows.sparkSession) / "rows", **options)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` within the block for reuse across writes. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
