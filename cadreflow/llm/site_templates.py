"""Main text extraction from web pages by removing site-wide boilerplate.

Each element subtree is hashed, Spark counts the pages containing each hash per host, and frequent
subtrees are removed as the site's template, following Gibson, Punera and Tomkins, "The Volume and
Evolution of Web Page Templates" (2005). Frequency cannot identify boilerplate that varies between
pages, such as ads and comments, so elements marked up as such are also removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh64_intdigest

from cadreflow.llm.html_blocks import Page, parse_page
from cadreflow.llm.tasks import (
    map_arrays,
    sanitize_text,
    make_unique_column_name,
    iter_text_slices,
)
from cadreflow.llm.url_filter import url_host
from cadreflow.operators.joins import lookup_join
from cadreflow.sources.workspace import materialize

# Added to every page's subtree hashes so the same aggregation also counts total pages per host.
_WHOLE_PAGE_SENTINEL = -1

_OUTLINE_TYPE = pa.struct({"content": pa.int64(), "subtrees": pa.list_(pa.int64())})
_EXTRACTION_TYPE = pa.struct({"text": pa.string(), "template_blocks": pa.int32()})


def site_templates(
    pages: DataFrame,
    *,
    url: str = "url",
    html: str = "html",
    min_pages: int = 5,
    min_share: float = 0.1,
) -> DataFrame:
    """Find ``subtree`` hashes that occur on at least `min_pages` and `min_share` of a host's pages.

    Each hash is returned with its ``share`` of pages. Pages with identical text count once, so
    duplicate articles are not mistaken for templates. Pages without a host are ignored. Only hashes
    are shuffled, partitioned by hash value, so large hosts do not cause skew.
    """
    pages_with_host = pages.select(_build_page_struct(url, html).alias("page")).where(
        "page.host <> ''"
    )
    outlines = pages_with_host.select(
        F.xxhash64("page.host").alias("host"), _compute_outline("page").alias("own")
    )
    subtrees = outlines.select(
        "host", "own.content", F.explode_outer("own.subtrees").alias("subtree")
    )
    counts = subtrees.groupBy("host", "subtree").agg(
        F.count_distinct("content").alias("pages")
    )
    counts = materialize(counts.where(F.col("pages") >= min_pages))
    is_sentinel = F.col("subtree") == _WHOLE_PAGE_SENTINEL
    host_totals = counts.where(is_sentinel).withColumnsRenamed(
        {"pages": "total", "subtree": "stand_in"}
    )
    shares = lookup_join(counts.where(~is_sentinel), host_totals, "host", "inner")
    return shares.selectExpr("subtree", "pages / total AS share").where(
        F.col("share") >= min_share
    )


def extract_main_text(
    pages: DataFrame,
    *,
    url: str = "url",
    html: str = "html",
    min_pages: int = 5,
    min_share: float = 0.1,
    article_share: float = 0.8,
    broadcast_limit: int = 1_000_000,
) -> DataFrame:
    """Add the main ``text`` and the number of removed ``template_blocks`` to `pages`.

    The text has one line per block, with character references decoded and whitespace collapsed.
    Subtrees identified by `site_templates` are removed. If a page has article markup, only the
    article is used, and its subtrees are removed only if they occur on at least `article_share` of
    the host's pages. An article that would lose more than half its text this way is treated as a
    near-duplicate of other articles and left intact.

    Up to `broadcast_limit` template hashes (16 bytes each) are sent to every task, which avoids
    shuffling the pages. Above that limit, each page is joined to its matching templates.

    Null or empty HTML produces an empty string. Long or malformed HTML is parsed in full. Pages
    without a host have no template. Duplicate rows are preserved, and existing columns with the
    output names are overwritten.
    """
    templates = materialize(
        site_templates(
            pages, url=url, html=html, min_pages=min_pages, min_share=min_share
        )
    )
    join_key, templates_column, result_column = (
        make_unique_column_name(pages, name)
        for name in ("page_key", "templates", "extract")
    )
    page, common = _build_page_struct(url, html), None
    if templates.count() <= broadcast_limit:
        common = templates.toArrow().sort_by("subtree").combine_chunks()
    else:
        # Join key collisions are harmless: a page only gets extra hashes that match none of its subtrees.
        outlines = pages.select(
            F.xxhash64(page).alias("key"), _compute_outline(page).alias("own")
        )
        subtrees = outlines.select(
            "key", F.explode_outer("own.subtrees").alias("subtree")
        )
        subtrees = materialize(subtrees.where(F.col("subtree") != _WHOLE_PAGE_SENTINEL))
        matches = lookup_join(subtrees, templates, "subtree", "inner")
        page_templates = matches.groupBy("key").agg(
            F.collect_set(F.struct("subtree", "share"))
        )
        keyed_pages = pages.withColumn(join_key, F.xxhash64(page))
        pages = lookup_join(
            keyed_pages,
            materialize(page_templates.toDF(join_key, templates_column)),
            join_key,
        )
        page = page.withField("templates", F.col(templates_column))
    extract = partial(_extract_text_batches, common=common, article_share=article_share)
    extracted = pages.withColumn(
        result_column, map_arrays(page, extract, from_arrow_type(_EXTRACTION_TYPE))
    )
    output_columns = {
        name: F.col(result_column)[name] for name in _EXTRACTION_TYPE.names
    }
    return extracted.withColumns(output_columns).drop(
        join_key, templates_column, result_column
    )


def _build_page_struct(url: str, html: str) -> Column:
    return F.struct(url_host(url).alias("host"), sanitize_text(html).alias("html"))


def _parse_pages(pages: pa.StructArray) -> Iterator[Page]:
    return map(
        parse_page, pages.field("html").to_pylist(), pages.field("host").to_pylist()
    )


def _compute_outline(page: Column | str) -> Column:
    """Return a struct of the page's text hash (``content``) and subtree hashes (``subtrees``)."""

    def hash_page(page: Page) -> tuple[int, list[int]]:
        content_hash = xxh64_intdigest("\n".join(page.blocks.values()).encode()) >> 1
        return content_hash, [
            _WHOLE_PAGE_SENTINEL,
            *{subtree.hash for subtree in page.subtrees},
        ]

    def hash_pages(pages: pa.StructArray) -> Iterator[pa.Array]:
        for chunk in iter_text_slices(pages.field("html")):
            yield pa.array(map(hash_page, _parse_pages(pages[chunk])), _OUTLINE_TYPE)

    return map_arrays(page, hash_pages, from_arrow_type(_OUTLINE_TYPE))


def _extract_text_batches(
    pages: pa.StructArray, common: pa.Table | None, article_share: float
) -> Iterator[pa.Array]:
    templates = common
    if templates is None:
        page_templates = pc.list_flatten(pages.field("templates"))
        templates = pa.Table.from_struct_array(page_templates).sort_by("subtree")
    hashes = templates["subtree"].to_numpy()
    shares = templates["share"].to_numpy()

    def extract_page_text(page: Page) -> tuple[str, int]:
        removed_block_ids: set[int] = set()
        indices = np.searchsorted(
            hashes, np.array([s.hash for s in page.subtrees], np.int64)
        )
        for subtree, index in zip(page.subtrees, indices.tolist()):
            is_template = index < len(hashes) and hashes[index] == subtree.hash
            if is_template and (not page.marked or shares[index] >= article_share):
                removed_block_ids.update(subtree.blocks)
        content_blocks = [
            text
            for block_id, text in page.blocks.items()
            if block_id not in removed_block_ids
        ]
        if page.marked and 2 * sum(map(len, content_blocks)) < sum(
            map(len, page.blocks.values())
        ):
            content_blocks = list(page.blocks.values())
        return "\n".join(content_blocks), len(page.blocks) - len(content_blocks)

    for chunk in iter_text_slices(pages.field("html")):
        yield pa.array(
            map(extract_page_text, _parse_pages(pages[chunk])), _EXTRACTION_TYPE
        )
