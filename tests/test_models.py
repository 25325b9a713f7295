"""Test results with no exact SQL equivalent, using brute force, error bounds or held-out rows.

All people and card numbers are synthetic test data.
"""

import math
import random
import re
import string
from collections import Counter
from functools import cache
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadreflow.models.difficulty import fit_difficulties, question_difficulty_fit
from cadreflow.models.dropout import dropout_model, load_dropout_model, with_risk
from cadreflow.models.estimates import (
    approx_days_to_post_test,
    approx_hot_staff,
    approx_people_reached,
)
from cadreflow.models.matching import MATCH_RULES, fuzzy_trainee_matching
from cadreflow.models.post_score import post_score_model
from cadreflow.schemas import ASSESSMENTS, RAW_TOPIC, REPORTING_TABLE
from cadreflow.sources.tables import read_table
from tests.builders import (
    DEFAULT_MESSAGE_TIME,
    make_dataframe,
    make_message,
    make_raw_message,
    collect_sorted_rows,
)
from tests.comparison import run_sql


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_people_reached_is_within_five_percent(spark, data_dir):
    exact_rows = run_sql(
        """SELECT grouping(province_id) = 1 AS is_total, province_id, count(*) AS registrations,
                  count(DISTINCT regexp_replace(nrc, '[^0-9]', '', 'g'))
                  FILTER (regexp_matches(nrc, '[1-9]')) AS people
           FROM registration GROUP BY ROLLUP (province_id) ORDER BY 1, 2 NULLS FIRST""",
        data_dir,
    ).to_pylist()
    for actual, expected in zip(
        collect_sorted_rows(approx_people_reached(spark, data_dir)),
        exact_rows,
        strict=True,
    ):
        *exact_values, distinct_count = expected.values()
        assert actual == (
            *exact_values,
            pytest.approx(distinct_count, rel=0.05, abs=2 if distinct_count else 0),
        )


def test_days_to_post_test_quantiles_are_within_half_percent_rank_error(
    spark, data_dir
):
    exact_rows = run_sql(
        """SELECT isocode, list(wait ORDER BY wait) AS waits
           FROM (SELECT isocode, posttestdate::DATE - reg_date::DATE AS wait FROM capacity_building)
           WHERE wait >= 0 GROUP BY isocode ORDER BY isocode NULLS FIRST""",
        data_dir,
    ).to_pylist()
    for actual, expected in zip(
        collect_sorted_rows(approx_days_to_post_test(spark, data_dir)),
        exact_rows,
        strict=True,
    ):
        wait_days = expected["waits"]
        count = len(expected["waits"])
        assert actual[:2] == (expected["isocode"], count)
        for days, q in zip(actual[2:], (0.5, 0.9, 0.99)):
            min_rank = max(1, math.floor((q - 0.005) * count))
            assert days in wait_days[min_rank - 1 : math.ceil((q + 0.005) * count)]


def test_hot_staff_are_detected_when_cardinality_exceeds_sketch_capacity(
    spark, empty_dir
):
    ids = [1] * 10_000 + ["1"] * 3000 + [2] * 400 + [3] * 199 + list(range(100, 26_501))
    random.Random(1).shuffle(ids)
    messages = [make_message(*entry) for entry in enumerate(ids)]
    messages += [make_message(-1, None), make_raw_message(-2, "{")]
    actual = collect_sorted_rows(
        approx_hot_staff(spark, {RAW_TOPIC: make_dataframe(spark, RAW_TOPIC, messages)})
    )
    expected_counts = {1: 13_000, 2: 400}
    assert actual == [
        (staffid, pytest.approx(count, abs=200), 40_000)
        for staffid, count in expected_counts.items()
    ]
    assert approx_hot_staff(spark, empty_dir).count() == 0


def test_difficulties_solve_likelihood_equations(spark, sample_dir):
    fitted = collect_sorted_rows(question_difficulty_fit(spark, sample_dir))
    for assessment in ASSESSMENTS:
        marks_sql = ", ".join(
            f"if(question_{k} = answer_{k}, 1, 0)" for k in assessment.question_numbers
        )
        submissions = run_sql(
            f"SELECT [{marks_sql}] FROM (SELECT DISTINCT * FROM {assessment.table})",
            sample_dir,
        )
        informative_rows = [
            row
            for row in submissions[0].to_pylist()
            if 0 < sum(row) < assessment.questions
        ]
        assessment_fit = [row for row in fitted if row[0] == assessment.table]
        easiness = [1 / difficulty for _, _, difficulty, _ in assessment_fit]
        assert {row[3] for row in assessment_fit} == {len(informative_rows)}
        assert math.prod(easiness) == pytest.approx(1)

        expected = np.zeros(assessment.questions)
        for score, count in Counter(map(sum, informative_rows)).items():
            response_patterns = combinations(range(assessment.questions), score)
            odds = {
                correct_items: math.prod(easiness[k] for k in correct_items)
                for correct_items in response_patterns
            }
            for correct_items, weight in odds.items():
                expected[list(correct_items)] += count * weight / sum(odds.values())
        assert expected == pytest.approx(np.sum(informative_rows, axis=0), rel=1e-8)


def test_two_question_fit_matches_closed_form_at_extreme_odds():
    fitted = fit_difficulties(np.array([[1, 0], [0, 1]]), np.array([10**10, 1]))
    assert fitted == pytest.approx([1e-5, 1e5], rel=1e-5)


def test_difficulties_are_null_when_no_finite_estimate_exists(
    spark, awkward_dir, empty_dir
):
    separated_patterns = np.array(
        [[1, 0, 0, 0], [0, 1, 0, 0], [1, 1, 1, 0], [1, 1, 0, 1]]
    )
    assert fit_difficulties(separated_patterns, np.ones(4)) is None
    # No submission in the edge-case dataset answers the second question correctly.
    for data_dir in (awkward_dir, empty_dir):
        assert (
            collect_sorted_rows(question_difficulty_fit(spark, data_dir), "difficulty")
            == [(None,)] * 36
        )


def test_post_score_model_saves_coefficients_and_uses_zero_slope_for_zero_variance(
    spark, work
):
    scores = [
        ("A", 2, 5),
        (" a", 4, 9),
        ("a", 9, None),
        ("", 3, 4),
        (None, 3, 6),
        (None, 8, None),
    ]
    dates = {"pretestdate": DEFAULT_MESSAGE_TIME, "posttestdate": DEFAULT_MESSAGE_TIME}
    rows = [
        {
            "staffid": n,
            "training_type": training_type,
            "pretestscore": pre,
            "posttestscore": post,
            **dates,
        }
        for n, (training_type, pre, post) in enumerate([*scores, ("new", 1, None)])
    ]
    source = {REPORTING_TABLE: make_dataframe(spark, REPORTING_TABLE, rows)}
    predicted = [
        row[-1]
        for row in collect_sorted_rows(post_score_model(spark, source, work.path))
    ]
    assert predicted == pytest.approx([5, 9, 19, 5, 5, 5, None])
    assert collect_sorted_rows(spark.read.parquet(work.path)) == [
        (None, 5, 0, 2),
        ("a", 1, 2, 2),
    ]


def test_dropout_model_beats_baseline_without_holdout_leakage(spark, sample_dir, work):
    reporting_df = read_table(spark, sample_dir, REPORTING_TABLE)
    risks_df = dropout_model(spark, sample_dir, work.path)
    risks_pdf = risks_df.join(
        reporting_df.select("staffid", "training_type"), "staffid"
    ).toPandas()
    train_pdf = risks_pdf[~risks_pdf.held_out]
    holdout_pdf = risks_pdf[risks_pdf.held_out]
    dropout_rates = train_pdf.groupby("training_type").dropped_out.mean()
    baseline = holdout_pdf.training_type.map(dropout_rates).fillna(
        train_pdf.dropped_out.mean()
    )
    metrics = {
        "held_out": len(holdout_pdf),
        "model_error": ((holdout_pdf.risk - holdout_pdf.dropped_out) ** 2).mean(),
        "baseline_error": ((baseline - holdout_pdf.dropped_out) ** 2).mean(),
    }
    assert metrics["model_error"] < 0.95 * metrics["baseline_error"]
    assert (work / "evaluation.json").read_json() == pytest.approx(metrics)

    expected = pytest.approx(
        dict(collect_sorted_rows(risks_df, "staffid", "risk")), abs=1e-9
    )
    altered_df = reporting_df.withColumn(
        "posttestdate", F.expr("if(staffid % 5 = 0, NULL, posttestdate)")
    )
    refitted_df = dropout_model(spark, {REPORTING_TABLE: altered_df})
    assert dict(collect_sorted_rows(refitted_df, "staffid", "risk")) == expected
    rescored_df = with_risk(
        reporting_df.dropna(subset="pretestdate"), load_dropout_model(work)
    )
    assert dict(collect_sorted_rows(rescored_df, "staffid", "risk")) == expected


@pytest.mark.parametrize(
    "ids", [[], [5], [1, 2, 5]], ids=["empty", "no training", "one outcome"]
)
def test_dropout_model_returns_valid_risks_for_degenerate_training_data(spark, ids):
    rows = [
        {"staffid": n, "pretestdate": DEFAULT_MESSAGE_TIME, "education": f"unseen {n}"}
        for n in ids
    ]
    risks_df = dropout_model(
        spark, {REPORTING_TABLE: make_dataframe(spark, REPORTING_TABLE, rows)}
    )
    assert [0 < risk < 1 for (risk,) in collect_sorted_rows(risks_df, "risk")] == [
        True
    ] * len(ids)


def generate_person(rng, given_names):
    return {
        "first_name": rng.choice(given_names),
        "last_name": rng.choice(given_names) + rng.choice(["son", "ova", "ez"]),
        "nrc": "".join(rng.choices(string.digits, k=12)),
        "facility_id": rng.choice([1, rng.randrange(200), rng.randrange(200)]),
        "sex": rng.choice("FM"),
        "age": str(rng.randrange(20, 60)),
    }


def add_typo(rng, text, alphabet):
    pos = rng.randrange(len(text) - 1)
    new_char = rng.choice(alphabet)
    prefix = text[:pos]
    first = text[pos]
    second = text[pos + 1]
    suffix = text[pos + 2 :]
    return (
        prefix
        + rng.choice(
            [second, new_char + second, second + first, first + new_char + second]
        )
        + suffix
    )


def test_matching_finds_injected_duplicates_with_high_precision_and_recall(spark):
    rng = random.Random(2)
    letters = string.ascii_lowercase
    given_names = ["".join(rng.choices(letters, k=6)) for _ in range(400)]
    people = [generate_person(rng, given_names) for _ in range(3000)]
    duplicates = []
    for person in people[:600]:
        first_name = person["first_name"]
        last_name = person["last_name"]
        mistyped_nrc = add_typo(rng, person["nrc"], string.digits)
        mutations = [
            {"last_name": "Married", "facility_id": None},
            {"nrc": mistyped_nrc, "facility_id": 999},
            {"nrc": mistyped_nrc, "first_name": add_typo(rng, first_name, letters)},
            {"nrc": mistyped_nrc, "last_name": "Married"},
            {"nrc": "N/A", "last_name": add_typo(rng, last_name, letters)},
            {
                "nrc": None,
                "first_name": f" {last_name.upper()}",
                "last_name": f"{first_name}́",
            },
        ]
        duplicates.append(person | rng.choice(mutations))
    rows = [
        row | {"id": n}
        for n, row in enumerate([*people, *duplicates, {}, {"nrc": "000"}, {}])
    ]

    matches_df = fuzzy_trainee_matching(
        spark, {"registration": make_dataframe(spark, "registration", rows)}
    )
    actual = set(collect_sorted_rows(matches_df, "staffid", "matched_staffid"))
    expected = {(3000 + n, n) for n in range(600)}
    assert len(actual & expected) >= 0.99 * len(expected)
    assert len(actual & expected) >= 0.99 * len(actual)


@cache
def edit_distance(a, b):
    """Count the substitutions, insertions, deletions and adjacent transpositions from a to b."""
    if not a or not b:
        return len(a + b)
    if a[0] == b[0]:
        return edit_distance(a[1:], b[1:])
    steps = [(1, 1), (1, 0), (0, 1), *[(2, 2)] * (a[:2] == b[1::-1])]
    return 1 + min(edit_distance(a[i:], b[j:]) for i, j in steps)


def satisfies_match_rule(left, right, rule, edits):
    if not all(
        left[field] is not None and left[field] == right[field] for field in rule.same
    ):
        return False
    if rule.slip is None:
        return True
    a, b = left[rule.slip], right[rule.slip]
    return bool(a and b) and edit_distance(a, b) <= edits


def cluster_linked_records(links, num_records):
    cluster_ids = list(range(num_records))
    for left, right in links:
        target_id, source_id = sorted((cluster_ids[left], cluster_ids[right]))
        cluster_ids = [
            target_id if cluster_id == source_id else cluster_id
            for cluster_id in cluster_ids
        ]
    return cluster_ids


@pytest.mark.usefixtures("as_if_large")
def test_matching_agrees_with_brute_force_pairwise_comparison(spark):
    rng = random.Random(4)

    def generate_string(alphabet, max_length):
        return "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))

    records = [
        {
            "card": generate_string("12", 12) or None,
            "given_name": generate_string("ab", 5) or None,
            "surname": generate_string("ab", 5) or None,
            "facility": rng.choice([1, 1, 2, None]),
            "sex": rng.choice(["f", "f", "m", None]),
            "age": rng.choice(["30", "31", None]),
        }
        for _ in range(700)
    ]
    columns = ("nrc", "first_name", "last_name", "facility_id", "sex", "age")
    rows = [
        dict(zip(columns, record.values()), id=n) for n, record in enumerate(records)
    ]
    for record in records:
        names = (record["given_name"], record["surname"])
        record["names"] = sorted(names) if all(names) else None

    source = {"registration": make_dataframe(spark, "registration", rows)}
    links = fuzzy_trainee_matching(spark, source, min_confidence=0).collect()
    for rule in MATCH_RULES:
        pairs = combinations(range(len(rows)), 2)
        expected = {
            (a, b)
            for a, b in pairs
            if satisfies_match_rule(records[a], records[b], rule, edits=1)
        }
        actual = {
            (r.matched_staffid, r.staffid)
            for r in links
            if rule.name in r.rules.split(",")
        }
        # Fuzzy matching also allows one deletion from each string, so permit two edits.
        assert actual and all(
            satisfies_match_rule(records[a], records[b], rule, edits=2)
            for a, b in actual
        )
        cluster_ids = cluster_linked_records(actual, len(rows))
        assert all(cluster_ids[a] == cluster_ids[b] for a, b in expected)


@pytest.mark.parametrize("size", [1000, 100_000])
def test_matching_links_rare_card_and_short_misspelled_name_at_any_table_size(
    spark, size
):
    shared_fields = {"last_name": "Mwale", "facility_id": 5, "sex": "M"}
    duplicates = [
        {"id": -4, "nrc": "123456789", "first_name": "Ann"},
        {"id": -3, "nrc": "123456789", "first_name": "Beatrice"},
        {"id": -2, "first_name": "John", **shared_fields},
        {"id": -1, "first_name": "Jhon", **shared_fields},
    ]
    filler_df = spark.range(size).selectExpr(
        "id",
        "string(200000000 + 7919 * id) AS nrc",
        "translate(string(id), '0123456789', 'abcdefghij') AS last_name",
        "id % 100 AS facility_id",
    )
    registration_df = make_dataframe(spark, "registration", duplicates).unionByName(
        filler_df, allowMissingColumns=True
    )
    matches_df = fuzzy_trainee_matching(spark, {"registration": registration_df})
    assert collect_sorted_rows(matches_df, "staffid", "matched_staffid") == [
        (-3, -4),
        (-1, -2),
    ]


def test_matching_does_not_link_on_high_frequency_card_number_alone(spark):
    rng = random.Random(6)
    given_names = [
        "".join(rng.choices(string.ascii_lowercase, k=8)) for _ in range(50_000)
    ]
    people = [
        generate_person(rng, given_names) | {"nrc": "123456789012"} for _ in range(60)
    ]
    registration_df = make_dataframe(
        spark,
        "registration",
        [r | {"id": n} for n, r in enumerate([*people, people[7]])],
    )
    matches_df = fuzzy_trainee_matching(spark, {"registration": registration_df})
    assert collect_sorted_rows(matches_df, "staffid", "matched_staffid") == [(60, 7)]


@pytest.mark.usefixtures("as_if_large")
def test_matching_links_each_exact_duplicate_once(spark):
    demo_account = {
        "first_name": "Demo",
        "last_name": "Account",
        "nrc": "123456789012",
        "facility_id": 1,
    }
    registration_df = make_dataframe(
        spark, "registration", [demo_account | {"id": n} for n in range(500)]
    )
    matches_df = fuzzy_trainee_matching(spark, {"registration": registration_df})
    assert collect_sorted_rows(matches_df, "staffid", "matched_staffid") == [
        (n, 0) for n in range(1, 500)
    ]


@pytest.mark.usefixtures("as_if_large")
def test_matching_without_skew_shuffles_only_by_id_and_block(spark, capsys):
    rng = random.Random(8)
    given_names = [
        "".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(400)
    ]
    people = [generate_person(rng, given_names) for _ in range(100)]
    duplicate = people[3] | {"nrc": add_typo(rng, people[3]["nrc"], string.digits)}
    registration_df = make_dataframe(
        spark,
        "registration",
        [r | {"id": n} for n, r in enumerate([*people, duplicate])],
    )
    matches_df = fuzzy_trainee_matching(spark, {"registration": registration_df})
    matches_df.explain()
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((\w+)#", capsys.readouterr().out
    )
    assert shuffle_keys == ["id", "block"]
    assert collect_sorted_rows(matches_df, "staffid", "matched_staffid") == [(100, 3)]
