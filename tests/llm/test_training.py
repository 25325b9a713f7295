"""Test sampling, fold assignment, n-gram extraction and the logistic regression solver."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from cadreflow.llm import ngrams
from cadreflow.llm.ngrams import Ngrams, iter_character_ngrams, split_words
from cadreflow.llm.training import (
    bounded_sample,
    fit_logistic,
    in_fold,
    sample_labelled_texts,
    sigmoid,
)
from tests.builders import collect_sorted_rows
from tests.llm.texts import table


def test_fold_assignment_uses_crc32_of_id(spark):
    ids = [None, *range(-20, 20), 2**63 - 1]
    fold_df = table(spark, "id long", zip(ids)).filter(in_fold("id", 4, 2))
    assert collect_sorted_rows(fold_df) == [
        (n,) for n in ids[1:] if zlib.crc32(str(n).encode()) % 4 == 2
    ]


def test_sample_has_requested_size_and_is_independent_of_partitioning(spark):
    first, second = (
        collect_sorted_rows(bounded_sample(spark.range(0, 9000, 1, n), "id", 50))
        for n in (1, 7)
    )
    assert first == second and len(first) == 50


def test_labelled_sample_deduplicates_texts_and_drops_invalid_labels(spark):
    docs = [(1, "a"), (1, "a"), (2, "a"), (3, None), (4, "b"), (5, "c"), (None, "d")]
    labels = [(1, 0), (2, 1), (3, 0), (3, 0), (4, None), (5, 7), (None, 1), (9, 1)]
    input_dfs = table(spark, "id long, body string", docs), table(
        spark, "id long, mark int", labels
    )
    assert collect_sorted_rows(
        sample_labelled_texts(*input_dfs, "mark", 99, "id", "body")
    ) == [("", 0.0), ("a", 1.0)]


def test_labelled_sample_respects_limit_when_all_texts_share_an_id(spark):
    docs_df = spark.range(500).selectExpr("1 AS id", "string(id) AS body")
    labels_df = spark.sql("SELECT 1 AS id, 1 AS mark")
    assert (
        sample_labelled_texts(docs_df, labels_df, "mark", 20, "id", "body").count()
        == 20
    )


@pytest.mark.parametrize("portion", [3, 1000])
def test_ngram_hashes_are_consistent_and_collision_free(monkeypatch, portion):
    monkeypatch.setattr(ngrams, "_CHARACTERS_AT_ONCE", portion)
    strings = ["abab", "", "b", "é😀ab"]
    actual = Ngrams.joined(iter_character_ngrams(pa.array(strings), (2, 4)))
    expected = [
        (string_id, f" {string} "[start : start + n])
        for string_id, string in enumerate(strings)
        for start in range(len(string) + 2)
        for n in (2, 4)
        if start + n <= len(string) + 2
    ]
    assert actual.string.tolist() == [string_id for string_id, _ in expected]
    pairs = {
        (ngram, ngram_hash) for (_, ngram), ngram_hash in zip(expected, actual.hashes)
    }
    assert len(pairs) == len(dict(pairs)) == len(set(actual.hashes))


def test_split_words_returns_lowercased_runs_of_character_class():
    words = split_words(pa.array([" Ab,ÉB ab ", "", "12", "éb"]), r"\pL")
    assert words.vocabulary.take(words.entry).to_pylist() == ["ab", "éb", "ab", "éb"]
    assert words.text.tolist() == [0, 0, 0, 3]


def test_solver_converges_to_optimum_of_penalised_loss():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(500, 12))
    labels = (
        rng.random(500) < sigmoid(2 * features[:, 0] - features[:, 1] + 1)
    ).astype(float)
    weights, intercept = fit_logistic(features, labels, lasso=25, ridge=1)
    residuals = sigmoid(features @ weights + intercept) - labels
    gradient = features.T @ residuals + weights
    assert np.flatnonzero(weights).tolist() == [0, 1]
    assert np.allclose([residuals.sum(), *gradient[:2]], [0, -25, 25], atol=1e-2)
    assert np.abs(gradient[2:]).max() < 25
