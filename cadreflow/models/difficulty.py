"""Estimate question difficulty independently of trainee ability, using the Rasch model.

The odds of a correct response are ability divided by difficulty. Conditioning on a paper's total
score cancels out ability, so the fit needs only the number of papers with each response pattern.
Spark aggregates these counts; a test has at most 1024 patterns, regardless of the number of papers.
"""

from __future__ import annotations

import logging
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cadreflow.functions.scoring import paper_pattern
from cadreflow.plans.assessments import compute_paper_measures
from cadreflow.schemas import ASSESSMENTS
from cadreflow.sources.tables import Source

log = logging.getLogger(__name__)

_RESULT_SCHEMA = pa.schema(
    {
        "test_name": pa.string(),
        "question_no": pa.int32(),
        "difficulty": pa.float64(),
        "papers_used": pa.int64(),
    }
)
_TOLERANCE = 1e-9
_MAX_STEPS = 500


def question_difficulty_fit(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each question's difficulty, normalised to a geometric mean of 1 per test.

    All of a test's difficulties are null if its papers give no finite estimate. ``papers_used``
    excludes papers with a zero or perfect score, which carry no information about difficulty.
    """
    papers_df = compute_paper_measures(spark, source, pattern=paper_pattern)
    pattern_rows = papers_df.groupBy("test_name", "pattern").count().collect()
    rows = []
    for test in ASSESSMENTS:
        informative_patterns = range(1, 2**test.questions - 1)
        test_rows = [
            row
            for row in pattern_rows
            if row.test_name == test.table and row.pattern in informative_patterns
        ]
        bitmasks = np.array([row.pattern for row in test_rows], dtype=int)
        patterns = (bitmasks[:, np.newaxis] >> np.arange(test.questions)) & 1
        paper_counts = np.array([row["count"] for row in test_rows])
        difficulties = (
            fit_difficulties(patterns, paper_counts) or [None] * test.questions
        )
        rows += [
            dict(
                zip(
                    _RESULT_SCHEMA.names,
                    (test.table, question_no, difficulty, int(paper_counts.sum())),
                )
            )
            for question_no, difficulty in zip(test.question_numbers, difficulties)
        ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, _RESULT_SCHEMA))


def fit_difficulties(
    patterns: np.ndarray, paper_counts: np.ndarray
) -> list[float] | None:
    """Fit conditional maximum-likelihood difficulties using Newton's method in log space.

    `patterns` has one binary response pattern for each entry of `paper_counts`.
    """
    if not _is_estimable(patterns):
        return None
    num_questions = patterns.shape[1]
    all_patterns = np.array(list(product((0.0, 1.0), repeat=num_questions)))
    scores = all_patterns.sum(axis=1).astype(int)
    score_counts = np.bincount(patterns.sum(axis=1), paper_counts, num_questions + 1)
    observed = paper_counts @ patterns

    log_difficulties = np.zeros(num_questions)
    for _ in range(_MAX_STEPS):
        expected = np.zeros(num_questions)
        information = np.zeros((num_questions, num_questions))
        for score in np.flatnonzero(score_counts):
            score_patterns = all_patterns[scores == score]
            probabilities = np.exp(-score_patterns @ log_difficulties)
            probabilities /= probabilities.sum()
            deviations = score_patterns - probabilities @ score_patterns
            expected += score_counts[score] * probabilities @ score_patterns
            information += (
                score_counts[score] * (deviations.T * probabilities) @ deviations
            )
        # Only differences are identifiable, so fix the first question as the reference.
        # Damp large steps to avoid overshooting.
        step = np.linalg.solve(information[1:, 1:], (expected - observed)[1:])
        step_norm = np.abs(step).max()
        log_difficulties[1:] += step / max(1.0, 2 * step_norm)
        log_difficulties -= log_difficulties.mean()
        if step_norm < _TOLERANCE:
            break
    else:
        log.warning(
            "the difficulties still moved by %g after %d steps", step_norm, _MAX_STEPS
        )
    return np.exp(log_difficulties).tolist()


def _is_estimable(patterns: np.ndarray) -> bool:
    """Check Fischer's (1981) condition that the question graph is strongly connected.

    There is an edge from i to j if some pattern has question i correct and question j incorrect.
    """
    num_questions = patterns.shape[1]
    adjacency = (patterns.T @ (1 - patterns) > 0) | np.eye(num_questions, dtype=bool)
    return bool(np.linalg.matrix_power(adjacency, num_questions).all())
