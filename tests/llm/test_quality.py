"""Test text statistics and the quality rule ensemble, using synthetic low-quality text."""

import math
import random

import numpy as np
import pytest

from cadreflow.llm.quality import Condition, QualityModel, Rule, fit_quality
from cadreflow.llm.text_statistics import STATISTICS, text_statistics
from cadreflow.llm.training import sigmoid
from tests.builders import collect_sorted_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    add_conflicting_columns,
    make_documents,
    junk,
    get_physical_plan,
    prose,
    table,
)

LABELLED_SCHEMA = "doc_id long, text string, quality int"


def generate_examples(seed, count):
    rng = random.Random(seed)
    generators = [(prose, 1), (prose, 1), (junk, 0)]
    return [
        (n, generators[n % 3][0](rng, rng.randint(8, 300)), generators[n % 3][1])
        for n in range(count)
    ]


def values(spark, column, texts):
    df = add_conflicting_columns(make_documents(spark, texts)).select("doc_id", column)
    return [value for _, value in collect_sorted_rows(df)]


@pytest.fixture(scope="module")
def model(spark):
    train_df = add_conflicting_columns(
        table(spark, LABELLED_SCHEMA, generate_examples(1, 600))
    )
    return fit_quality(train_df, train_df)


def test_text_statistics_match_expected_values(spark):
    texts = ["Éa b. 7%!\nb.\nb.\n", None, "", "\n"]
    stats, *empty_stats = values(spark, text_statistics("text"), texts)
    assert stats.asDict() == pytest.approx(
        {
            "words": 5,
            "word_length": 11 / 5,
            "letter_share": 5 / 11,
            "capital_share": 1 / 5,
            "digit_share": 1 / 11,
            "symbols_per_word": 1 / 5,
            "exclamations_per_word": 1 / 5,
            "stops_per_word": 3 / 5,
            "distinct_word_share": 3 / 5,
            "vocabulary_growth": math.log(4) / math.log(6),
            "words_per_line": 5 / 3,
            "distinct_line_share": 2 / 3,
        }
    )
    assert empty_stats == [(0,) * len(STATISTICS)] * 3


def test_classifies_unseen_texts_with_few_rules(spark, model):
    _, texts, labels = zip(*generate_examples(2, 300))
    assert (
        np.mean((np.array(values(spark, model.score(), texts)) >= 0.7) == labels)
        >= 0.99
    )
    assert 0 < len(model.weights) < 20
    assert len(str(model).splitlines()) == len(model.weights) + 1


def test_compiled_expression_sums_weights_of_matching_rules(spark, model):
    texts = [
        *EDGE_CASE_TEXTS * 2,
        prose(random.Random(3), 100_000),
        *(e[1] for e in generate_examples(4, 30)),
    ]
    margins = [
        model.intercept
        + sum(w for rule, w in model.weights.items() if rule.holds(statistics))
        for statistics in values(spark, text_statistics("text"), texts)
    ]
    assert values(spark, model.score(), texts) == pytest.approx(
        sigmoid(np.array(margins))
    )
    assert values(spark, model.score(), []) == []


def test_filter_computes_only_required_statistics_once_in_jvm(spark, sample_dir):
    rules = {Rule((Condition("words", True, n),)): 1.0 for n in (5, 50, 500)}
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    plan = get_physical_plan(docs_df.filter(QualityModel(rules, -1.0).score() >= 0.7))
    condition = plan.splitlines()[0]
    assert condition.count(r"\s+") == 1 and r"\p{Lu}" not in condition
    assert "Python" not in plan and "Exchange" not in plan


def test_training_is_independent_of_row_order(spark, model):
    train_df = table(
        spark, LABELLED_SCHEMA, generate_examples(1, 600)[::-1] * 2
    ).repartition(3)
    assert fit_quality(train_df, train_df) == model


@pytest.mark.parametrize(
    ("labelled", "score"),
    [([], 1), ([(1, None, 1), (2, "a", None)], 1), ([(1, "a", 1), (2, "b", 0)], 0.5)],
    ids=["no examples", "no bad one", "nothing to split by"],
)
def test_degenerate_training_data_yields_constant_score(spark, labelled, score):
    train_df = table(spark, LABELLED_SCHEMA, labelled)
    assert (
        values(spark, fit_quality(train_df, train_df).score(), ["a", None])
        == [score] * 2
    )
