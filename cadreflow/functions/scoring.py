"""Expressions that score a test paper from its question_k and answer_k columns."""

from __future__ import annotations

from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F

from cadreflow.schemas import Assessment


class ScoringMode(Enum):
    """How a response is compared with the correct answer. Nulls never match."""

    EXACT = "{}"
    IGNORE_CASE_AND_PADDING = "lower(rtrim({}))"


def _build_question_score_exprs(test: Assessment, marking: ScoringMode) -> list[str]:
    normalize = marking.value.format
    return [
        f"if({normalize(f'question_{k}')} = {normalize(f'answer_{k}')}, 1, 0)"
        for k in test.question_numbers
    ]


def paper_marks(test: Assessment) -> Column:
    """Return an array of scores in question order: 1 for a correct response, otherwise 0."""
    return F.expr(
        f"array({', '.join(_build_question_score_exprs(test, ScoringMode.EXACT))})"
    )


def paper_pattern(test: Assessment) -> Column:
    """Encode `paper_marks` as a bitmask, with the first question in the least significant bit."""
    score_exprs = _build_question_score_exprs(test, ScoringMode.EXACT)
    return F.expr(
        " + ".join(f"{1 << bit} * {expr}" for bit, expr in enumerate(score_exprs))
    )


def paper_replies(test: Assessment) -> Column:
    """Return an array of the responses in question order."""
    return F.expr(f"array({', '.join(f'question_{k}' for k in test.question_numbers)})")


def paper_score(test: Assessment, marking: ScoringMode = ScoringMode.EXACT) -> Column:
    """Count the correct responses."""
    return F.expr(" + ".join(_build_question_score_exprs(test, marking)))


def paper_fingerprint(test: Assessment) -> Column:
    """Encode all responses and answers as a compact, collision-free binary fingerprint.

    The bytes used as the delimiter and null marker never occur in UTF-8.
    """
    value_exprs = ", ".join(
        f"coalesce({prefix}_{k}, string(X'FE'))"
        for prefix in ("question", "answer")
        for k in test.question_numbers
    )
    return F.expr(f"binary(concat_ws(string(X'FF'), {value_exprs}))")
