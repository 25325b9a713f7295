"""Pack short string columns into a single value to reduce shuffle size.

A shuffled row uses eight bytes per column and pads each string to a multiple of eight bytes. For
codes and short labels this overhead exceeds the data itself, and it compresses poorly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_JOINED, _APART = "_joined_texts", "_texts_apart"
_SEPARATOR, _NULL = "\x1f", "\x1e"


def pack_text_columns(df: DataFrame, text_cols: Sequence[str]) -> DataFrame:
    """Pack `text_cols` into one delimited string. Use `unpack_text_columns` to restore them.

    The rare rows containing the separator, the null sentinel or invalid UTF-8 fall back to an array.
    """
    if not text_cols:
        return df
    values = F.array(*text_cols)
    content = F.concat_ws(" ", *text_cols)
    is_packable = (
        F.is_valid_utf8(content)
        & ~content.contains(_SEPARATOR)
        & ~content.contains(_NULL)
    )
    packed_value = F.when(is_packable, F.array_join(values, _SEPARATOR, _NULL))
    return df.withColumns(
        {_JOINED: packed_value, _APART: F.when(~is_packable, values)}
    ).drop(*text_cols)


def unpack_text_columns(df: DataFrame, text_cols: Sequence[str]) -> DataFrame:
    """Restore the `text_cols` packed by `pack_text_columns`."""
    if not text_cols:
        return df

    def unpack_column(index: int) -> Column:
        value = F.col(_JOINED)[index]
        return F.when(value != _NULL, value).otherwise(F.col(_APART)[index])

    split_df = df.withColumn(_JOINED, F.split(_JOINED, _SEPARATOR))
    return split_df.withColumns(
        {name: unpack_column(i) for i, name in enumerate(text_cols)}
    ).drop(_JOINED, _APART)
