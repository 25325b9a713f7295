"""Test the toxicity model on held-out texts with synthetic insults."""

import random

import numpy as np
import pyarrow as pa
import pytest

from cadreflow.llm.ngrams import NgramIndex, Ngrams, iter_character_ngrams
from cadreflow.llm.toxicity import fit_toxicity
from tests.builders import collect_sorted_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    add_conflicting_columns,
    make_documents,
    insert_insults,
    get_physical_plan,
    prose,
    table,
)


def generate_examples(seed, count):
    rng = random.Random(seed)
    texts = [prose(rng, rng.randint(3, 120)) for _ in range(count)]
    return [
        (insert_insults(rng, text), 1) if n % 5 == 0 else (text, 0)
        for n, text in enumerate(texts)
    ]


def fit_model(spark, labelled, **options):
    train_df = table(spark, "doc_id long, text string, toxic int", labelled)
    return fit_toxicity(
        add_conflicting_columns(train_df), add_conflicting_columns(train_df), **options
    )


def predict_scores(spark, model, texts):
    scored_df = add_conflicting_columns(make_documents(spark, texts)).select(
        "doc_id", model.score()
    )
    return [score for _, score in collect_sorted_rows(scored_df)]


@pytest.fixture(scope="module")
def model(spark):
    return fit_model(
        spark, [(n, *example) for n, example in enumerate(generate_examples(1, 800))]
    )


def test_classifies_unseen_texts(spark, model):
    texts, labels = zip(*generate_examples(2, 300))
    assert (
        np.mean((np.array(predict_scores(spark, model, texts)) >= 0.5) == labels)
        >= 0.99
    )


def test_detects_insults_in_long_texts_and_spelling_variants(spark, model):
    long_text = prose(random.Random(3), 200_000)
    clean_score, *toxic_scores = predict_scores(
        spark, model, [long_text, f"{long_text} grobnax", "VEXWORTS!!!"]
    )
    assert clean_score < 0.5 < min(toxic_scores)


def test_edge_case_texts_are_non_toxic_and_duplicates_score_equally(spark, model):
    scores = predict_scores(spark, model, EDGE_CASE_TEXTS * 2)
    assert scores == scores[: len(EDGE_CASE_TEXTS)] * 2
    assert scores[0] == scores[1] and 0 < max(scores) < 0.5
    assert predict_scores(spark, model, []) == []


def test_features_are_scaled_by_log_count_ratios(spark):
    labelled = [(1, "ab", 1), (2, "aab", 1), (3, "abb", 1), (4, "abbb", 1)]
    labelled += [(n, "b" * n, 0) for n in range(5, 9)]
    model = fit_model(spark, labelled, orders=(1,), lasso=0)
    # Add-one smoothed counts of "a", "b" and space are 5, 5, 5 (toxic) and 1, 5, 5 (non-toxic).
    assert model.ngrams.tolist() == [
        next(iter_character_ngrams(pa.array(["a"]), (1,))).hashes[1]
    ]
    assert model.ratios == pytest.approx([np.log((5 / 15) / (1 / 11))])


@pytest.mark.parametrize(
    "labelled", [[], [(1, None, 0), (2, "kalo", None), (None, "x", 1)]]
)
def test_scores_are_zero_without_toxic_examples(spark, labelled):
    assert predict_scores(spark, fit_model(spark, labelled), ["grobnax", None]) == [
        0,
        0,
    ]


def test_predicts_base_rate_when_toxic_examples_share_no_ngrams(spark):
    model = fit_model(
        spark, [(1, "grobnax", 1), (2, "kalomi", 0), (3, "", 0), (4, "tunesi", 0)]
    )
    assert predict_scores(spark, model, ["grobnax", None]) == pytest.approx(
        [0.25, 0.25], abs=1e-3
    )


@pytest.mark.parametrize("size", [0, 1, 5000])
def test_index_finds_exactly_the_known_ngrams(size):
    random_hashes = np.random.default_rng(4).integers(0, 2**64, 10_000, np.uint64)
    # Adjacent hashes share their leading bits, so only a full comparison distinguishes them.
    hashes = np.concatenate([random_hashes, random_hashes + 1, random_hashes - 1])
    string_ids, positions = NgramIndex(random_hashes[:size]).find(
        Ngrams(np.arange(len(hashes)), hashes)
    )
    assert string_ids.tolist() == positions.tolist() == [*range(size)]


def test_scoring_does_not_shuffle(spark, model):
    assert "Exchange" not in get_physical_plan(
        make_documents(spark, ["a"]).filter(model.score() < 0.5)
    )
