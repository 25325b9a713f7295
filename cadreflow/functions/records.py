"""Expressions over all the fields of a training record."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from cadreflow.schemas import VALUE_FIELDS


def record_values() -> Column:
    """Return the 27 non-key fields as a struct for whole-record comparison."""
    return F.expr(f"struct({', '.join(VALUE_FIELDS)})")


def _concat_labels(conditions: Mapping[str, str]) -> Column:
    label_exprs = ", ".join(
        f"if({conditions[label]}, '{label}', NULL)" for label in sorted(conditions)
    )
    return F.expr(f"concat_ws(',', {label_exprs})")


def concat_matching_labels(conditions: Mapping[str, str]) -> Column:
    """Return the sorted, comma-separated labels whose SQL condition is true, or null if none."""
    return F.nullif(_concat_labels(conditions), F.lit(""))


def differing_fields(left: str, right: str) -> Column:
    """Return the sorted, comma-separated fields that differ between two `record_values` columns.

    Field comparison is null-safe. The result is null if the records are equal or either is null.
    """
    conditions = {
        name: f"NOT {left}.{name} <=> {right}.{name}" for name in VALUE_FIELDS
    }
    return F.when(F.col(left) != F.col(right), _concat_labels(conditions))
