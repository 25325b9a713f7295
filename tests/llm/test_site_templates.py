"""Test main text extraction on synthetic web pages, including malformed ones."""

import random
import time

import pytest

from cadreflow.llm.html_blocks import parse_page
from cadreflow.llm.site_templates import extract_main_text
from tests.builders import collect_sorted_rows
from tests.llm.texts import add_conflicting_columns, get_physical_plan, prose, table

PAGE_SCHEMA = "page_id long, url string, html string"
MENU_HTML = "<div><div><a>Home</a> <a>About</a></div><div>Sign in</div></div>"


def extract_page_texts(spark, pages, **options):
    pages_df = add_conflicting_columns(
        table(spark, PAGE_SCHEMA, [(n, *page) for n, page in enumerate(pages)])
    )
    result_df = extract_main_text(pages_df, **options)
    assert sorted(result_df.columns) == sorted(
        [*pages_df.columns, "text", "template_blocks"]
    )
    return [text for _, text in collect_sorted_rows(result_df, "page_id", "text")]


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("", []),
        ("plain &amp; simple &lt;p&gt; &#233; &am", ["plain & simple <p> é &am"]),
        (
            "<P> a \n\t b&nbsp;c<b>d</b><p>e<br>f</P>1 < 2",
            ["a b cd", "e", "f", "1 < 2"],
        ),
        (
            '<title>t</title><script>"</p>"</script><style>p{}</style><!-- <p>x -->a',
            ["a"],
        ),
        ("<p title='a > b'>c<svg/>d<svg><text>e</text></svg><img alt=x>", ["cd"]),
        (
            "<ul><li>a<li class=share>b<li>c</ul><table><tr><td>d<td>e",
            ["a", "c", "d", "e"],
        ),
        (
            "<header>a</header><nav>b</nav><div id=cookie-notice>c</div>d<footer>e",
            ["d"],
        ),
        (
            "a<article><header><h1 id=nav>b</h1></header><form>c</form>d</article>e",
            ["b", "d"],
        ),
        ("<article>a</article><div class=comments><article>b</article></div>", ["a"]),
        ("<form><div class=has-sidebar><main>a<p hidden>b</main></div>c</form>", ["a"]),
        ("<p>a<span class=ad><span>b</span>c</span>d", ["ad"]),
        ("<b><p>a</b>b</div></p>c<!-- open", ["ab", "c"]),
        ("&#" + "9" * 5000 + ";", ["\N{REPLACEMENT CHARACTER}"]),
    ],
    ids=lambda value: str(value)[:20],
)
def test_parse_page_extracts_text_blocks(html, blocks):
    assert [*parse_page(html, "site").blocks.values()] == blocks


@pytest.mark.parametrize(
    "piece", ["<div>a", "<b>", "<a b='", "<!--", "<script ", "</p>", "<", "&"]
)
def test_parses_pathological_markup_in_linear_time(piece):
    start_time = time.process_time()
    parse_page(piece * 100_000, "site")
    assert time.process_time() - start_time < 10


@pytest.mark.parametrize("limit", [1000, 0], ids=["broadcast", "joined"])
def test_removes_recurring_blocks_per_host(spark, as_if_large, limit):
    def make_page(number):
        return f"{MENU_HTML}<div><p>Story {number}</p><p>Rare {number % 10}</p></div><div>Imprint</div>"

    pages = [(f"http://Big.test/{n}", make_page(n)) for n in [*range(30), *[0] * 20]]
    pages += [
        ("http://small.test/", make_page(0)),
        *((None, make_page(n)) for n in range(6)),
    ]
    expected = [f"Story {n}\nRare {n % 10}" for n in [*range(30), *[0] * 20]]
    expected += [
        f"Home About\nSign in\nStory {n}\nRare {n}\nImprint" for n in [0, *range(6)]
    ]
    assert extract_page_texts(spark, pages, broadcast_limit=limit) == expected


def test_removes_article_blocks_only_if_on_nearly_every_page(spark):
    rng = random.Random(1)
    bodies = [[prose(rng, 30), *["A common saying"] * (n < 10)] for n in range(20)]
    pages = [
        ("http://site.test/", f"<article><p>{'<p>'.join(body)}<p>Follow us</article>")
        for body in bodies
    ]
    assert extract_page_texts(spark, pages) == ["\n".join(body) for body in bodies]


def test_near_duplicate_articles_are_not_treated_as_templates(spark):
    story = prose(random.Random(2), 50)
    pages = [
        ("http://site.test/", f"<article><p>{story}<p>{n}</article>") for n in range(9)
    ]
    assert extract_page_texts(spark, pages) == [f"{story}\n{n}" for n in range(9)]


def test_null_empty_and_long_pages(spark):
    lines = [f"line {n}" for n in range(100_000)]
    pages = [
        (None, None),
        ("http://site.test/", ""),
        ("http://site.test/", "<p>".join(lines)),
    ]
    assert extract_page_texts(spark, pages) == ["", "", "\n".join(lines)]
    assert extract_page_texts(spark, []) == []


def test_small_template_set_does_not_shuffle_pages(spark):
    plan = get_physical_plan(
        extract_main_text(table(spark, PAGE_SCHEMA, [(1, "http://a/", "b")]))
    )
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
