"""Allow or block URLs using explicit rules, falling back to a classifier.

The classifier is logistic regression on hashed character n-grams of the host and of the path. It
generalises from a small labelled table to sites that are not yet on any list.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadreflow.llm.ngrams import Ngrams, iter_character_ngrams
from cadreflow.llm.tasks import SLICE_BYTES, map_texts, sanitize_text
from cadreflow.llm.training import (
    SparseMatrix,
    binary_labels,
    bounded_sample,
    fit_logistic,
    sigmoid,
)

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """A verdict for a lower-case `host` and its subdomains, on paths that start with `path`."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column | str) -> Column:
    """Extract the host with ASCII letters lower-cased, or an empty string if there is none.

    The host runs from the first ``://`` up to ``/``, ``?`` or ``#``.
    """
    host = F.regexp_extract(sanitize_text(url), _HOST_AND_PATH_PATTERN, 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """Extract the path, up to ``?`` or ``#``, or an empty string if there is none."""
    return F.regexp_extract(sanitize_text(url), _HOST_AND_PATH_PATTERN, 2)


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression model with one weight for each of 2 ** `bits` n-gram hash buckets."""

    orders: tuple[int, ...]
    bits: int
    weights: np.ndarray
    intercept: float

    def score(self, url: Column | str = "url") -> Column:
        """Return the probability that the URL should be blocked."""
        return map_texts(
            _concat_host_and_path(url), self._scores, "double", SLICE_BYTES // 4
        )

    def _scores(self, addresses: pa.Array) -> pa.Array:
        features = _extract_features(addresses, self.orders, self.bits)
        return pa.array(sigmoid(features @ self.weights + self.intercept))


def fit_url_model(
    labelled_df: DataFrame,
    *,
    url: str = "url",
    label: str = "blocked",
    orders: tuple[int, ...] = (3, 4, 5),
    bits: int = 18,
    max_examples: int = 20_000,
    ridge: float = 0.1,
) -> UrlModel:
    """Fit the classifier on at most `max_examples` URLs labelled 1 (block) or 0 (allow).

    Null labels are ignored, URLs are deduplicated by host and path, and conflicting labels resolve
    to 1. If there are no positive examples, every URL scores 0.
    """
    addresses = labelled_df.select(
        _concat_host_and_path(url).alias("address"), F.col(label).alias("label")
    )
    examples = bounded_sample(
        binary_labels(addresses, "address", "label"), "key", max_examples
    )
    table = examples.toArrow().sort_by("key")
    labels = table["label"].to_numpy()
    weights = np.zeros(1 << bits)
    if not labels.any():
        return UrlModel(orders, bits, weights, -np.inf)
    features = _extract_features(table["key"].combine_chunks(), orders, bits)
    # Fit only the buckets that occur in the training data; the others keep a weight of 0.
    active_buckets, columns = np.unique(features.columns, return_inverse=True)
    active_features = SparseMatrix(
        features.rows, columns, features.values, (len(labels), len(active_buckets))
    )
    weights[active_buckets], intercept = fit_logistic(
        active_features, labels, ridge=ridge, steps=200
    )
    return UrlModel(orders, bits, weights, intercept)


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    *,
    url: str = "url",
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``score`` and ``verdict`` to `pages` without a shuffle.

    The longest matching rule takes precedence; ties go to the longer host, then to a block rule.
    If no rule matches, URLs scoring at least `threshold` are blocked. A URL that is null or lacks
    ``://`` is treated as an empty host and path, and long URLs are not truncated. Duplicate rows
    are preserved. Existing columns with the same names as the new ones are overwritten.
    """
    host = url_host(url)
    path = url_path(url)
    score = model.score(url)
    rule_name = verdict = F.when(F.lit(False), "")
    for rule in sorted(
        rules, key=lambda r: (-len(r.name), -len(r.host), r.verdict != BLOCK)
    ):
        if rule.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"the rule for {rule.name} must say {ALLOW} or {BLOCK}")
        host_matches = (F.col("host") == rule.host) | F.col("host").endswith(
            f".{rule.host}"
        )
        is_match = host_matches & F.col("path").startswith(rule.path)
        rule_name = rule_name.when(is_match, rule.name)
        verdict = verdict.when(is_match, rule.verdict)
    verdict = verdict.when(F.col("score") >= threshold, BLOCK).otherwise(ALLOW)
    scored_df = pages.withColumns({"host": host, "path": path, "score": score})
    return scored_df.withColumns({"rule": rule_name, "verdict": verdict})


def _concat_host_and_path(url: Column | str) -> Column:
    """Concatenate the host and path with a ``#`` delimiter, which neither can contain."""
    return F.concat_ws("#", url_host(url), url_path(url))


def _extract_features(
    addresses: pa.Array, orders: tuple[int, ...], bits: int
) -> SparseMatrix:
    """Hash and normalise host and path n-grams separately, so a long path cannot dominate."""
    parts, entries = pc.split_pattern(addresses, "#"), []
    for part_index in (0, 1):
        ngrams = Ngrams.joined(
            iter_character_ngrams(
                pc.list_element(parts, part_index), orders, part_index + 1
            )
        )
        values = np.bincount(ngrams.string)[ngrams.string] ** -0.5
        entries.append((ngrams.string, ngrams.buckets(bits), values))
    return SparseMatrix(
        *map(np.concatenate, zip(*entries)), (len(addresses), 1 << bits)
    )
