"""Test language identification on three synthetic languages."""

import random

import numpy as np
import pytest

from cadreflow.llm.language import fit_languages, infer_mixture
from tests.builders import collect_sorted_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    add_conflicting_columns,
    make_documents,
    prose,
    table,
)

LABELLED_SCHEMA = "lang string, text string"
UNKNOWN_LANGUAGE_RESULT = ("und", 0.0, [])


def predict_languages(spark, model, texts, **options):
    df = add_conflicting_columns(make_documents(spark, texts)).select(
        "doc_id", model.identify(**options)
    )
    return [prediction for _, prediction in collect_sorted_rows(df)]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [(lang, prose(rng, 100, lang)) for lang in [*SYLLABLES] * 5 + ["aa"] * 200]
    rows += [(None, "unlabelled"), ("wordless", "123"), ("aa", None)]
    return fit_languages(add_conflicting_columns(table(spark, LABELLED_SCHEMA, rows)))


def test_identifies_unseen_monolingual_texts_despite_class_imbalance(spark, model):
    rng = random.Random(2)
    languages = [*SYLLABLES] * 50
    texts = [prose(rng, rng.randint(2, 200), lang) for lang in languages]
    assert model.languages == ("aa", "bb", "cc")
    assert predict_languages(spark, model, texts) == [
        (lang, 1.0, [(lang, 1.0)]) for lang in languages
    ]


def test_mixture_proportions_cover_entire_long_text(spark, model):
    rng = random.Random(3)
    word_counts = {"aa": 20_000, "cc": 60_000, "bb": 120_000}
    text = " ".join(prose(rng, count, lang) for lang, count in word_counts.items())
    [prediction] = predict_languages(spark, model, [text])
    assert [lang for lang, _ in prediction.mixture] == ["bb", "cc", "aa"]
    assert [share for _, share in prediction.mixture] == pytest.approx(
        [0.6, 0.3, 0.1], abs=0.01
    )


def test_penalty_prevents_single_foreign_word_from_adding_language(spark, model):
    texts = [prose(random.Random(4), 200) + " жище"]
    assert len(predict_languages(spark, model, texts)[0].mixture) == 1
    assert len(predict_languages(spark, model, texts, penalty=0)[0].mixture) == 2


def test_inferred_mixture_maximises_likelihood():
    log_likelihoods = np.random.default_rng(5).normal(size=(2, 400)) * 3 + [[1], [0]]
    grid = np.linspace(0, 1, 1001)[:, None]
    grid_scores = np.log(
        grid * np.exp(log_likelihoods[0]) + (1 - grid) * np.exp(log_likelihoods[1])
    ).sum(axis=1)
    assert infer_mixture(log_likelihoods, 1)[0] == pytest.approx(
        grid[grid_scores.argmax(), 0], abs=0.005
    )


def test_text_without_letters_is_undetermined(spark, model):
    texts = [*EDGE_CASE_TEXTS, "\N{COMBINING ACUTE ACCENT}"] * 2
    is_identified = [
        prediction != UNKNOWN_LANGUAGE_RESULT
        for prediction in predict_languages(spark, model, texts)
    ]
    assert is_identified == [any(map(str.isalpha, text or "")) for text in texts]
    assert predict_languages(spark, model, [None, ""]) == [UNKNOWN_LANGUAGE_RESULT] * 2
    assert predict_languages(spark, model, []) == []


def test_ties_break_alphabetically_and_empty_model_returns_undetermined(spark):
    tied_model = fit_languages(
        table(spark, LABELLED_SCHEMA, [("zz", "same"), ("yy", "same")])
    )
    assert predict_languages(spark, tied_model, ["same"])[0].lang == "yy"
    assert predict_languages(
        spark, fit_languages(table(spark, LABELLED_SCHEMA, [])), ["same"]
    ) == [UNKNOWN_LANGUAGE_RESULT]


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="only 256 languages"):
        fit_languages(spark.range(300).selectExpr("id AS lang", "'a' AS text"))
