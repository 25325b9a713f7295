"""Unit tests for the column functions that implement the business rules."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from cadreflow.functions.regions import PROVINCE_CODES, province_code
from cadreflow.functions.scoring import ScoringMode, paper_marks, paper_score
from cadreflow.functions.text import (
    card_number,
    clean_label,
    name_letters,
    strict_integer,
)
from cadreflow.functions.times import (
    financial_year,
    quarter_label,
    strict_time,
    timestamp_ntz_literal,
    time_text,
    year_label,
)
from cadreflow.schemas import PRE_TEST
from tests.builders import make_dataframe


@pytest.fixture
def check(spark):
    """Return a helper asserting that a column function maps each key of `expected` to its value."""

    def assert_mapping(function, expected, data_type="string"):
        inputs = [None if value is None else str(value) for value in expected]
        result_df = spark.range(1).select(
            *(function(F.lit(text).cast(data_type)) for text in inputs)
        )
        assert dict(zip(expected, result_df.first())) == expected

    return assert_mapping


def test_year_label_uses_fixed_cutoff_and_maps_null_to_later_year(check):
    expected = {
        datetime(1999, 1, 1): "2024",
        datetime(2024, 9, 30, 23, 59, 59, 999999): "2024",
        datetime(2024, 10, 1): "2025",
        datetime(2031, 1, 1): "2025",
        None: "2025",
    }
    check(year_label, expected, "timestamp_ntz")


def test_financial_year_and_quarters_start_in_october(check):
    quarters = "Q2 Q2 Q2 Q3 Q3 Q3 Q4 Q4 Q4 Q1 Q1 Q1".split()
    months = [datetime(2024, month, 1) for month in range(1, 13)]
    check(quarter_label, {**dict(zip(months, quarters)), None: None}, "timestamp_ntz")
    check(
        financial_year, {months[8]: 2024, months[9]: 2025, None: None}, "timestamp_ntz"
    )


def test_time_text_has_six_fractional_digits_or_none(check):
    timestamps = [
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 1, 1, 0, 0, 0, 500000),
        datetime(1969, 12, 31, 23, 59, 59, 1),
        datetime(33, 4, 3),
    ]
    check(time_text, {ts: str(ts) for ts in timestamps} | {None: None}, "timestamp_ntz")


def test_strict_time_parses_only_valid_timestamps_in_message_format(check):
    valid = {
        "2024-02-29": datetime(2024, 2, 29),
        "2025-03-09T02:30:00.5": datetime(2025, 3, 9, 2, 30, 0, 500000),
        "1582-10-10 23:59:59": datetime(1582, 10, 10, 23, 59, 59),
    }
    invalid = [
        "",
        "2025",
        "2025-02-29",
        "2025-1-1",
        " 2025-01-01",
        "2025-01-01\n",
        "0000-01-01",
    ]
    invalid += [
        f"2025-01-01 {time}" for time in ("24:00:00", "10:00", "10:00:60", "10:00:00Z")
    ]
    check(strict_time, valid | dict.fromkeys(invalid))


def test_timestamp_ntz_literal_rejects_timezone_aware_datetime():
    with pytest.raises(ValueError, match="without zone"):
        timestamp_ntz_literal(datetime(2025, 1, 1, tzinfo=timezone.utc))


def test_strict_integer(check):
    valid = {" +034 ": 34, "-2147483648": -(2**31), "0" * 30 + "7": 7}
    invalid = [None, "", "+", "3 4", "34.0", "1e3", "\t34", "34\n", "٣٤", "2147483648"]
    check(strict_integer, valid | dict.fromkeys(invalid))


def test_province_code_ignores_only_case_and_surrounding_spaces(check):
    known = {f" {name.title()} ": code for name, code in PROVINCE_CODES.items()}
    check(
        province_code,
        known | dict.fromkeys([None, "", "Southern\t", "Eastern\xa0", "North"]),
    )


def test_text_normalization(check):
    check(
        clean_label,
        {" E-Learning ": "e-learning", "A\t": "a\t", "  ": None, None: None},
    )
    check(
        card_number,
        {"012/3-4 ": "01234", "000/0": None, "N/A": None, "٣": None, None: None},
    )
    check(
        name_letters, {' Zoë "Zo"\t': "zoe", "Zoë": "zoe", "O'Ná": "ona", "😀": None}
    )


def test_assessment_scoring(spark):
    pairs = [
        ("A", "A"),
        ("a", "A"),
        ("A ", "A"),
        (" A", "A"),
        (None, None),
        ("", ""),
        ("e", "é"),
    ]
    row = {}
    for k, (response, answer) in enumerate(pairs, start=1):
        row |= {f"question_{k}": response, f"answer_{k}": answer}
    scored_df = make_dataframe(spark, PRE_TEST.table, [row]).select(
        paper_marks(PRE_TEST),
        paper_score(PRE_TEST),
        paper_score(PRE_TEST, ScoringMode.IGNORE_CASE_AND_PADDING),
    )
    assert tuple(scored_df.first()) == ([1, 0, 0, 0, 0, 1, 0, 0, 0, 0], 2, 4)
