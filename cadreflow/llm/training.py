"""Shared classifier training utilities: folds, bounded sampling and logistic regression."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadreflow.llm.tasks import sanitize_text
from cadreflow.sources.workspace import materialize


def in_fold(id_column: str, folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the id string modulo `folds` is `fold`. False for null ids."""
    return (F.crc32(F.col(id_column).cast("string").cast("binary")) % folds).eqNullSafe(
        fold
    )


def bounded_sample(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Sample up to `limit` rows by lowest hash of the unique `key`, regardless of partitioning."""
    row_count = df.count()
    if row_count <= limit:
        return df
    uniform_hash = F.xxhash64(key) / 2.0**64 + 0.5
    # Pre-filter so that each task does not send its own top `limit` rows to the final task.
    return (
        df.filter(uniform_hash < (2 * limit + 100) / row_count)
        .orderBy(uniform_hash, key)
        .limit(limit)
    )


def binary_labels(labels: DataFrame, key: str, label: str) -> DataFrame:
    """Return the maximum ``label`` per non-null ``key``, ignoring labels other than 0 and 1."""
    keyed_df = labels.select(
        F.col(key).alias("key"), F.col(label).cast("double").alias("label")
    )
    valid_df = keyed_df.filter("key IS NOT NULL AND label IN (0, 1)")
    return valid_df.groupBy("key").agg(F.max("label").alias("label"))


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    limit: int,
    id_column: str,
    text: str,
) -> DataFrame:
    """Return a materialized sample of at most `limit` distinct texts as ``text`` and ``label``.

    Ids are sampled first, so the corpus is scanned once and only the sample is shuffled.
    """
    sampled_labels = bounded_sample(
        binary_labels(labels, id_column, label), "key", limit
    )
    texts = docs.select(
        F.col(id_column).alias("key"), sanitize_text(text).alias("text")
    )
    examples = binary_labels(
        texts.join(F.broadcast(sampled_labels), "key"), "text", "label"
    )
    # Sample again, because duplicate ids can fan out the join beyond the limit.
    return bounded_sample(materialize(examples), "key", limit).withColumnRenamed(
        "key", "text"
    )


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format. Duplicate entries are summed."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def transpose(self) -> SparseMatrix:
        return SparseMatrix(self.columns, self.rows, self.values, self.shape[::-1])

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_logistic(
    features: SparseMatrix | np.ndarray,
    labels: np.ndarray,
    *,
    counts: np.ndarray | float = 1.0,
    lasso: float = 0.0,
    ridge: float = 0.0,
    steps: int = 600,
) -> tuple[np.ndarray, float]:
    """Return the weights and intercept that minimise the total log loss plus L1 and L2 penalties.

    `counts` gives each row's sample weight. Uses accelerated proximal gradient descent with
    backtracking (FISTA; Beck and Teboulle, 2009), so the lasso can set weights to exactly zero.
    """

    def log_loss(logits: np.ndarray) -> float:
        return np.sum(counts * (np.logaddexp(0, logits) - labels * logits))

    # The intercept is the last coefficient, and is not penalised.
    penalty_mask = np.append(np.ones(features.shape[1]), 0)
    coefs = lookahead = np.zeros(len(penalty_mask))
    logits = lookahead_logits = np.zeros(len(labels))
    step_size = 1.0
    for step in range(steps):
        residuals = counts * (sigmoid(lookahead_logits) - labels)
        gradient = np.append(features.transpose() @ residuals, residuals.sum())
        lookahead_loss = log_loss(lookahead_logits)
        step_size = min(1.0, 1.1 * step_size)
        while True:
            updated = lookahead - step_size * gradient
            thresholded = np.sign(updated) * np.maximum(
                np.abs(updated) - step_size * lasso * penalty_mask, 0
            )
            candidate = thresholded / (1 + step_size * ridge * penalty_mask)
            delta = candidate - lookahead
            candidate_logits = features @ candidate[:-1] + candidate[-1]
            if (
                log_loss(candidate_logits)
                <= lookahead_loss
                + np.sum(delta * (gradient + delta / (2 * step_size)))
                + 1e-9
            ):
                break
            step_size /= 2
        momentum = step / (step + 3)
        lookahead = candidate + momentum * (candidate - coefs)
        coefs = candidate
        lookahead_logits, logits = (
            candidate_logits + momentum * (candidate_logits - logits),
            candidate_logits,
        )
    return coefs[:-1], float(coefs[-1])
