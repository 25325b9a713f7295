"""Normalization and strict parsing of free text."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from cadreflow.schemas import INT

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"

# Lowercase letters of the Latin-1 and Latin Extended blocks, and their unaccented equivalents.
_ACCENTED = "".join(
    letter for letter in map(chr, range(0xE0, 0x250)) if letter.islower()
)
_UNACCENTED = "".join(unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED)


def clean_label(text: Column | str) -> Column:
    """Trim and lowercase `text`, converting empty strings to null."""
    return F.nullif(F.lower(F.trim(text)), F.lit(""))


def strict_integer(text: Column, kind: DataType = INT) -> Column:
    """Parse `text` as the integer type `kind`, returning null on invalid input or overflow.

    Accepts only ASCII digits with an optional sign and surrounding spaces. A plain cast would
    also accept tabs and control characters.
    """
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(kind.simpleString()))


def card_number(nrc: Column | str) -> Column:
    """Extract the ASCII digits of an ID card number; null for placeholders such as N/A or zeros."""
    digits = F.regexp_replace(nrc, "[^0-9]+", "")
    return F.when(digits.rlike("[1-9]"), digits)


def name_letters(name: Column | str) -> Column:
    """Normalize a name to unaccented lowercase letters without quoted nicknames; null if empty."""
    letters = F.regexp_replace(F.lower(name), r'\s"[^"]*"|\P{L}', "")
    return F.nullif(F.translate(letters, _ACCENTED, _UNACCENTED), F.lit(""))


def full_name(first_name: Column | str, last_name: Column | str) -> Column:
    """Join the first and last names with a space; null if either is null."""
    return F.concat(first_name, F.lit(" "), last_name)
