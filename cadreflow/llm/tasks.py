"""Helpers for running NumPy and Arrow code on size-bounded slices inside Spark tasks."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from cadreflow.llm.arrays import iter_bounded_slices
from cadreflow.sources.workspace import create_scratch_folder

# Intermediate arrays are many times larger than the input text, so slice batches to bound memory.
SLICE_BYTES = 1 << 20

Batches = Iterable[pa.RecordBatch]

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext, so they need not install it."""
    if spark.sparkContext in _shipped_contexts:
        return
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    # If the package is not a directory, it was submitted as an archive that Spark already distributes.
    if package_dir.is_dir():
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        folder = create_scratch_folder(spark)
        archive_path = folder / f"{package_dir.name}-{folder.name}.zip"
        archive_path.write_bytes(buffer.getvalue())
        spark.sparkContext.addPyFile(archive_path.uri)
    _shipped_contexts.add(spark.sparkContext)


def sanitize_text(text: Column | str) -> Column:
    """Cast to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.make_valid_utf8(column.cast("string")), F.lit(""))


def make_unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield slices of roughly `slice_bytes` bytes without splitting any individual text."""
    return iter_bounded_slices(pc.binary_length(texts).to_numpy(), slice_bytes)


def map_arrays(
    column: Column,
    func: Callable[[pa.Array], Iterable[pa.Array]],
    return_type: DataType | str,
) -> Column:
    """Apply `func` to `column` as an Arrow UDF. It may yield multiple arrays per input batch."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from func(batch)

    ship_package(SparkSession.active())
    return F.arrow_udf(process_batches, return_type)(column)


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: DataType | str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func` to size-bounded slices of complete texts, treating nulls as empty strings."""

    def process_slices(texts: pa.Array) -> Iterator[pa.Array]:
        return (func(texts[chunk]) for chunk in iter_text_slices(texts, slice_bytes))

    return map_arrays(sanitize_text(text), process_slices, return_type)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: DataType | str
) -> DataFrame:
    """Ship this package to the executors, then apply `func` with ``mapInArrow``."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.RecordBatch], Batches], schema: str
) -> DataFrame:
    """Apply `func` to batches of complete groups, sorted by the integer column `key`.

    Unlike ``applyInArrow``, per-group overhead is negligible. The caller must bound group sizes.
    """

    def process_groups(batches: Batches) -> Batches:
        pending: list[pa.RecordBatch] = []
        for batch in batches:
            keys = batch[key].to_numpy()
            last_group_start = np.searchsorted(keys, keys[-1])
            if last_group_start or (pending and pending[0][key][0].as_py() != keys[-1]):
                yield from func(pa.concat_batches([*pending, batch[:last_group_start]]))
                pending = []
            pending.append(batch[last_group_start:])
        if pending:
            yield from func(pa.concat_batches(pending))

    return map_batches(
        df.repartition(key).sortWithinPartitions(key), process_groups, schema
    )
