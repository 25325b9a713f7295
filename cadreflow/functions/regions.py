"""Province codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ten provinces and the codes that regional reports use for them.
PROVINCE_CODES = {
    "LUSAKA": "LSK",
    "COPPERBELT": "CBP",
    "EASTERN": "EP",
    "CENTRAL": "CP",
    "NORTH-WESTERN": "NW",
    "MUCHINGA": "MP",
    "WESTERN": "WP",
    "LUAPULA": "LP",
    "SOUTHERN": "SP",
    "NORTHERN": "NP",
}


def province_code(name: Column | str) -> Column:
    """Look up a province's code by name, ignoring case and surrounding spaces; null if unknown."""
    codes = F.create_map(
        *(F.lit(text) for pair in PROVINCE_CODES.items() for text in pair)
    )
    return F.try_element_at(codes, F.upper(F.trim(name)))
