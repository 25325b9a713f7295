"""Test URL parsing, filter rules and the classifier on synthetic URLs."""

import random

import pytest

from cadreflow.llm.url_filter import ALLOW, BLOCK, UrlRule, fit_url_model, classify_urls
from tests.builders import collect_sorted_rows
from tests.llm.texts import add_conflicting_columns, prose, table

LABELLED_SCHEMA = "url string, blocked int"


def generate_examples(seed, count):
    rng = random.Random(seed)
    for _ in range(count):
        site, page = prose(rng, 2).split()
        yield rng.choice(
            [
                (f"http://{site}.test/{page}", 0),
                (f"https://www.{site}.test/news/{page}", 0),
                (f"http://{site}-casino.test/{page}", 1),
                (f"https://www.{site}.test/buy-pills/{page}", 1),
            ]
        )


def collect_url_verdicts(spark, model, urls, columns, rules=()):
    pages_df = add_conflicting_columns(
        table(spark, "page_id long, url string", enumerate(urls))
    )
    verdicts_df = classify_urls(pages_df, model, rules)
    return [
        row[1:] for row in collect_sorted_rows(verdicts_df, "page_id", *columns.split())
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_url_model(
        add_conflicting_columns(
            table(spark, LABELLED_SCHEMA, [*generate_examples(1, 200), (None, None)])
        )
    )


def test_classifies_unseen_urls_by_host_and_path(spark, model):
    urls, labels = zip(*generate_examples(2, 200))
    assert collect_url_verdicts(spark, model, urls, "verdict") == [
        ((ALLOW, BLOCK)[label],) for label in labels
    ]


def test_parses_host_and_path_of_edge_case_urls(spark, model):
    parts_by_url = {
        None: ("", ""),
        "": ("", ""),
        "no.scheme/path": ("", ""),
        "://": ("", ""),
        "HTTP://User@ÉX.Test:80/A/b.html?q=/x#y": ("user@Éx.test:80", "/A/b.html"),
        "a://b?c=d://e/f": ("b", ""),
        "a://b#/c": ("b", ""),
        "x\n://a\nb/c\nd://e": ("a\nb", "/c\nd://e"),
        "a://b/" + "c" * 300_000: ("b", "/" + "c" * 300_000),
    }
    assert (
        collect_url_verdicts(spark, model, [*parts_by_url] * 2, "host path")
        == [*parts_by_url.values()] * 2
    )
    assert all(
        0 < score < 1
        for (score,) in collect_url_verdicts(spark, model, parts_by_url, "score")
    )
    assert collect_url_verdicts(spark, model, [], "verdict") == []


def test_longest_matching_rule_overrides_model(spark, model):
    rules = [
        UrlRule(BLOCK, "site.test", "/en/"),
        UrlRule(ALLOW, "www.site.test", "/en/"),
        UrlRule(ALLOW, "test", "/"),
        UrlRule(BLOCK, "tie.test", "/"),
        UrlRule(ALLOW, "tie.test", "/"),
    ]
    expected_by_url = {
        "http://ka-casino.test/": ("test/", ALLOW),
        "http://ka-casino.test": (None, BLOCK),
        "http://SITE.test/en/x": ("site.test/en/", BLOCK),
        "http://a.www.site.test/en/": ("www.site.test/en/", ALLOW),
        "http://awww.site.test/en/": ("site.test/en/", BLOCK),
        "http://site.test/EN/": ("test/", ALLOW),
        "http://tie.test/": ("tie.test/", BLOCK),
    }
    assert collect_url_verdicts(
        spark, model, expected_by_url, "rule verdict", rules
    ) == [*expected_by_url.values()]
    with pytest.raises(ValueError, match="must say"):
        collect_url_verdicts(spark, model, [], "rule", [UrlRule("deny", "test", "/")])


def test_allows_all_urls_without_training_examples(spark):
    untrained_model = fit_url_model(table(spark, LABELLED_SCHEMA, []))
    assert collect_url_verdicts(
        spark, untrained_model, ["http://casino.test/"], "score verdict"
    ) == [(0, ALLOW)]
