"""Test benchmark passage search against a full alignment, using synthetic items and edits."""

import random

import pytest

from cadreflow.llm import passage_search
from cadreflow.llm.decontamination import drop_contaminated, with_contamination_spans
from cadreflow.llm.passage_search import PassageIndex, MatchTolerance
from tests.builders import collect_sorted_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    add_conflicting_columns,
    make_documents,
    get_physical_plan,
    prose,
    table,
)

BENCHMARK_SCHEMA = "item_id long, text string"
BENCHMARK_ITEMS = [prose(random.Random(n), 40) for n in range(6)]


def min_substring_edit_distance(pattern, text):
    """Return the minimum edit distance between `pattern` and any substring of `text`."""
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, start=1):
        prev_row, row = row, [i]
        for j, char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


def apply_random_edits(rng, text, num_edits, alphabet):
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        char = rng.choice(alphabet)
        text = text[:pos] + rng.choice(["", char, char + text[pos]]) + text[pos + 1 :]
    return text


@pytest.mark.parametrize(("alphabet", "q"), [("ab", 4), ("abcd", 3), ("abcdefgh", 5)])
def test_qgram_filter_matches_full_alignment(monkeypatch, alphabet, q):
    monkeypatch.setattr(passage_search, "_HITS_AT_ONCE", 200)
    monkeypatch.setattr(passage_search, "_BANDS_AT_ONCE", 50)
    rng = random.Random(q)
    tolerance = MatchTolerance(length=30, error_rate=0.17, q=q, min_length=12)

    def noise(min_length, max_length):
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    items = [noise(12, 30) for _ in range(8)]
    copies = (
        apply_random_edits(rng, rng.choice(items), rng.randrange(8), alphabet)
        for _ in range(250)
    )
    texts = [noise(0, 20) + copy + noise(0, 20) * rng.randrange(2) for copy in copies]
    texts += [items[0][:8], "", items[0][8:]]
    for text, leaks in zip(texts, PassageIndex(items, tolerance).search(texts)):
        distances = {
            n: min_substring_edit_distance(item, text) for n, item in enumerate(items)
        }
        expected = {
            n: d for n, d in distances.items() if d <= tolerance.edits(len(items[n]))
        }
        assert {
            leak.item: leak.edits for leak in sorted(leaks, key=lambda x: -x.edits)
        } == expected
        assert all(
            min_substring_edit_distance(items[x.item], text[x.start : x.end]) <= x.edits
            for x in leaks
        )


@pytest.mark.parametrize("limit", [10**6, 400], ids=["one index", "several"])
def test_reports_spans_only_for_contaminated_texts(spark, as_if_large, limit):
    rng = random.Random(9)
    prefix = "É😀  " + prose(rng, 200_000) + " "
    contaminated = [
        f"{prefix}{BENCHMARK_ITEMS[0]} and more",
        BENCHMARK_ITEMS[1].upper().replace(" ", "!!\n"),
        apply_random_edits(rng, BENCHMARK_ITEMS[2], 12, "xyz"),
        f"{prose(rng, 20)} {BENCHMARK_ITEMS[3][50:160]}",
        f"{BENCHMARK_ITEMS[5]} {BENCHMARK_ITEMS[4]} {prose(rng, 20)} {BENCHMARK_ITEMS[5]}",
    ]
    clean = [
        *EDGE_CASE_TEXTS,
        BENCHMARK_ITEMS[0][:40],
        "a short item",
        *(prose(rng, 200) for _ in range(50)),
    ]
    items = [
        *enumerate(BENCHMARK_ITEMS),
        (0, BENCHMARK_ITEMS[0]),
        (7, None),
        (8, ""),
        (9, "a short item"),
    ]
    docs_df = add_conflicting_columns(make_documents(spark, contaminated + clean))
    benchmark_df = table(spark, BENCHMARK_SCHEMA, items)
    result_df = with_contamination_spans(
        docs_df, add_conflicting_columns(benchmark_df), index_characters=limit
    )
    actual = [leaks for _, leaks in collect_sorted_rows(result_df, "doc_id", "leaks")]
    assert [[x.item_id for x in leaks] for leaks in actual[:5]] == [
        [0],
        [1],
        [2],
        [3],
        [4, 5, 5],
    ]
    assert actual[0] == [
        (0, len(prefix), len(prefix) + len(BENCHMARK_ITEMS[0]), 0, 1.0)
    ]
    assert actual[3][0].coverage < 0.5 and actual[5:] == [[]] * len(clean)


def test_detects_any_70_character_excerpt():
    item = BENCHMARK_ITEMS[0].replace(".", "")
    excerpts = [item[start : start + 70] for start in range(len(item) - 69)]
    assert all(PassageIndex([item], MatchTolerance()).search(excerpts))


def test_repetitive_text_yields_single_match():
    [leaks] = PassageIndex(["ha " * 30], MatchTolerance()).search(["ha " * 5000])
    assert [(leak.item, leak.edits) for leak in leaks] == [(0, 0)]


def test_drop_contaminated_preserves_clean_rows_and_columns_without_shuffle(spark):
    rows = [
        (1, "clean"),
        (1, "clean"),
        (1, BENCHMARK_ITEMS[0]),
        (None, BENCHMARK_ITEMS[0]),
        (None, None),
    ]
    docs_df = add_conflicting_columns(table(spark, "doc_id long, text string", rows))
    clean_df = drop_contaminated(
        docs_df, table(spark, BENCHMARK_SCHEMA, [(None, BENCHMARK_ITEMS[0])])
    )
    assert clean_df.columns == docs_df.columns and "Exchange" not in get_physical_plan(
        clean_df
    )
    assert collect_sorted_rows(clean_df, "doc_id", "leaks") == [
        (None, "extra"),
        (1, "extra"),
        (1, "extra"),
    ]
    assert drop_contaminated(
        docs_df, table(spark, BENCHMARK_SCHEMA, [])
    ).count() == len(rows)
