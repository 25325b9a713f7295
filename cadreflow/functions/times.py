"""Financial periods, and formatting and parsing of message timestamps.

All timestamps are timezone-naive, so nothing here depends on the session time zone.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Records get one of two fixed year labels: the first before the cutoff, otherwise the second.
YEAR_CUTOFF = datetime(2024, 10, 1)
YEAR_LABELS = ("2024", "2025")

# The financial year starts in October.
FISCAL_YEAR_START_MONTH = 10

_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"(?:[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?)?\z"
)


def timestamp_ntz_literal(moment: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal. ``F.lit`` would shift `moment` by the system time zone."""
    if moment.tzinfo is not None:
        raise ValueError(f"expected a time without zone, got {moment}")
    return F.lit(moment.isoformat(" ")).cast("timestamp_ntz")


def time_text(moment: Column) -> Column:
    """Format a timestamp as ``YYYY-MM-DD HH:MM:SS``, with six-digit microseconds if nonzero."""
    text = moment.cast("string")
    dot_position = F.instr(text, ".")
    return F.when(dot_position > 0, F.rpad(text, dot_position + 6, "0")).otherwise(text)


def strict_time(text: Column) -> Column:
    """Parse ``YYYY-MM-DD`` with an optional time after a space or T; null if invalid."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def year_label(
    moment: Column,
    cutoff: datetime = YEAR_CUTOFF,
    labels: tuple[str, str] = YEAR_LABELS,
) -> Column:
    """Return a record's financial year label. Null timestamps get the later label."""
    earlier_label, later_label = labels
    return F.when(moment < timestamp_ntz_literal(cutoff), earlier_label).otherwise(
        later_label
    )


def financial_year(moment: Column) -> Column:
    """Return the financial year containing `moment`, as the calendar year in which it ends."""
    return F.year(moment) + (F.month(moment) >= FISCAL_YEAR_START_MONTH).cast("int")


def quarter_label(moment: Column) -> Column:
    """Return the financial quarter (Q1 to Q4), or null if `moment` is null."""
    months_into_year = F.pmod(F.month(moment) - FISCAL_YEAR_START_MONTH, 12)
    return F.concat(F.lit("Q"), (F.floor(months_into_year / 3) + 1).cast("string"))
