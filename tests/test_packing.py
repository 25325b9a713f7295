"""Test that text column packing is lossless, using synthetic edge-case and corrupted strings."""

from itertools import product

from pyspark.sql import functions as F

from cadreflow.operators.packing import pack_text_columns, unpack_text_columns
from tests.builders import collect_sorted_rows

TEXTS = ["a", "b", "c"]


def test_pack_unpack_round_trip_preserves_bytes_and_nulls(spark):
    values = [
        None,
        b"",
        b" x ",
        "é😀".encode(),
        b"\x00",
        b"\x1e",
        b"x\x1fy",
        b"\xc3",
        b"\xa9",
    ]
    rows = [(n, *texts) for n, texts in enumerate(product(values, repeat=len(TEXTS)))]
    df = spark.createDataFrame(rows, "n long, a binary, b binary, c binary")
    df = df.withColumns({name: F.col(name).cast("string") for name in TEXTS})
    unpacked_df = unpack_text_columns(
        pack_text_columns(df, TEXTS).repartition("n"), TEXTS
    )
    assert unpacked_df.dtypes == df.dtypes
    binary_df = unpacked_df.withColumns(
        {name: F.col(name).cast("binary") for name in TEXTS}
    )
    assert collect_sorted_rows(binary_df) == rows
