"""Filter wide Parquet rows by location without shuffling them.

Rows are selected using a few narrow columns and `ROW_LOCATION_COLUMNS`: the file and row index.
The selected locations are encoded as bitmaps, one bit per row, and broadcast to a second scan of
the same files. Callers should first check `bits_fit_broadcast` with those files' total row count.

For rows not backed by files, `with_row_locations_from_column` derives locations from a unique
integer column, such as an offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadreflow.operators.sizing import bits_fit_broadcast

ROW_LOCATION_COLUMNS = ("_in_file", "_at_row")

# Number of 64-bit words per bitmap. Each bitmap covers a contiguous range of rows in one file.
_BITMAP_WORDS = 16
_RUN = f"_at_row div {64 * _BITMAP_WORDS}"
_WORD = f"_at_row div 64 % {_BITMAP_WORDS}"
_BIT = "int(_at_row % 64)"


def with_row_locations(parquet_df: DataFrame) -> DataFrame:
    """Add `ROW_LOCATION_COLUMNS` to a DataFrame read directly from Parquet files."""
    location_exprs = F.xxhash64("_metadata.file_path"), F.col("_metadata.row_index")
    return parquet_df.withColumns(dict(zip(ROW_LOCATION_COLUMNS, location_exprs)))


def with_row_locations_from_column(df: DataFrame, id_col: str) -> DataFrame:
    """Derive `ROW_LOCATION_COLUMNS` from an integer column that passes `is_valid_location_column`."""
    row_id = F.col(id_col).cast("bigint")
    location_exprs = F.shiftright(row_id, 32), row_id.bitwiseAND((1 << 32) - 1)
    return df.withColumns(dict(zip(ROW_LOCATION_COLUMNS, location_exprs)))


def is_valid_location_column(df: DataFrame, id_col: str) -> bool:
    """Return whether `id_col` holds unique, non-null integers whose range fits a broadcast bitmap."""
    min_id, max_id, row_count = df.agg(
        F.min(id_col), F.max(id_col), F.count("*")
    ).first()
    if not isinstance(min_id, int) or not bits_fit_broadcast(
        df.sparkSession, max_id - min_id + 1
    ):
        return False
    set_bit_count = F.aggregate(
        "_words", F.lit(0), lambda acc, word: acc + F.bit_count(word)
    )
    return (
        _build_location_bitmaps(with_row_locations_from_column(df, id_col))
        .agg(F.sum(set_bit_count))
        .first()[0]
        == row_count
    )


def filter_by_locations(df: DataFrame, locations: DataFrame) -> DataFrame:
    """Keep rows whose location, as added by `with_row_locations`, is in `locations`."""
    return _joined(df, locations, "left_semi")


def exclude_locations(df: DataFrame, locations: DataFrame) -> DataFrame:
    """Drop rows whose location is in `locations`. This is the complement of `filter_by_locations`."""
    return _joined(df, locations, "left_anti")


def _build_location_bitmaps(locations: DataFrame) -> DataFrame:
    word_exprs = (
        F.expr(f"bit_or(if({_WORD} = {i}, shiftleft(1L, {_BIT}), 0L))")
        for i in range(_BITMAP_WORDS)
    )
    grouped_by_range = locations.groupBy(
        F.col("_in_file").alias("_run_file"), F.expr(_RUN).alias("_run")
    )
    return grouped_by_range.agg(F.array(*word_exprs).alias("_words"))


def _joined(df: DataFrame, locations: DataFrame, how: str) -> DataFrame:
    join_condition = f"_in_file = _run_file AND {_RUN} = _run AND getbit(_words[{_WORD}], {_BIT}) = 1"
    return df.join(
        F.broadcast(_build_location_bitmaps(locations)), F.expr(join_condition), how
    ).drop(*ROW_LOCATION_COLUMNS)
