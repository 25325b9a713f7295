"""Detect and remove documents that contain passages from an evaluation benchmark."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from cadreflow.llm.passage_search import PassageIndex, MatchTolerance
from cadreflow.llm.tasks import (
    SLICE_BYTES,
    map_texts,
    sanitize_text,
    make_unique_column_name,
)
from cadreflow.operators.joins import lookup_join, union_all
from cadreflow.operators.numbering import POSITION_COLUMN, number_rows
from cadreflow.sources.workspace import materialize


def with_contamination_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    output: str = "leaks",
    tolerance: MatchTolerance = MatchTolerance(),
    index_characters: int = 1_000_000,
) -> DataFrame:
    """Return `docs` with an array column `output` of the spans that match a `benchmark` item.

    Each span has the ``item_id``, zero-based ``start`` and ``end`` character offsets, the ``edits``
    of its best passage and its ``coverage`` of the item. `tolerance` defines a match; case,
    punctuation and whitespace are always ignored. Texts and items are never truncated.

    For a benchmark of up to `index_characters`, the index is sent to every task and the corpus is
    not shuffled. A larger benchmark is split into shards of that size, and the corpus is scanned
    once per shard.

    Null or empty texts and items match nothing, so an empty benchmark yields empty arrays.
    Duplicate documents are preserved, and duplicate items count once. An existing `output` column
    is replaced.
    """
    items = benchmark.select(
        F.col(item_id).alias("id"), sanitize_text(item_text).alias("text")
    )
    *prior_shards, last_shard = _split_benchmark(items.distinct(), index_characters)
    if not prior_shards:
        return docs.withColumn(
            output, F.sort_array(_find_contamination_spans(last_shard, text, tolerance))
        )

    join_key = make_unique_column_name(docs, "text_digest")
    prior_spans_col = make_unique_column_name(docs, "earlier_leaks")
    keyed_df = docs.withColumn(join_key, F.sha2(sanitize_text(text), 256))

    def search_shard(shard: DataFrame) -> DataFrame:
        exploded_df = keyed_df.select(
            join_key,
            F.explode_outer(_find_contamination_spans(shard, text, tolerance)).alias(
                "leak"
            ),
        )
        return materialize(exploded_df.where("leak IS NOT NULL"))

    prior_spans_df = (
        union_all(map(search_shard, prior_shards))
        .groupBy(join_key)
        .agg(F.collect_set("leak").alias(prior_spans_col))
    )
    spans = F.concat(
        F.coalesce(prior_spans_col, F.array()),
        _find_contamination_spans(last_shard, text, tolerance),
    )
    joined_df = lookup_join(keyed_df, materialize(prior_spans_df), join_key)
    return joined_df.withColumn(output, F.sort_array(spans)).drop(
        join_key, prior_spans_col
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return uncontaminated rows unchanged. `options` are passed to `with_contamination_spans`."""
    spans_col = make_unique_column_name(docs, "leaks")
    annotated_df = with_contamination_spans(
        docs, benchmark, output=spans_col, **options
    )
    return annotated_df.where(F.size(spans_col) == 0).drop(spans_col)


def _split_benchmark(items: DataFrame, shard_size: int) -> list[DataFrame]:
    """Split `items` into shards of up to `shard_size` characters; each last item may overrun."""
    sized_df = items.withColumn("size", F.length("text") + 1)
    if (sized_df.agg(F.sum("size")).first()[0] or 0) <= shard_size:
        return [items]
    numbered_df, total_size = number_rows(sized_df, ["id", "size"], weight="size")
    starts = range(0, total_size, shard_size)
    return [
        numbered_df.where(F.col(POSITION_COLUMN).between(start, start + shard_size - 1))
        for start in starts
    ]


def _find_contamination_spans(
    shard: DataFrame, text: str, tolerance: MatchTolerance
) -> Column:
    items = shard.select("id", "text").toArrow()
    index = PassageIndex(items["text"].to_pylist(), tolerance)
    item_ids = items["id"].to_pylist()
    span_fields = dict.fromkeys(("start", "end", "edits"), pa.int32())
    result_type = pa.list_(
        pa.struct(
            {"item_id": items["id"].type, **span_fields, "coverage": pa.float64()}
        )
    )

    def search(texts: pa.Array) -> pa.Array:
        matches = index.search(texts.to_pylist())
        return pa.array(
            [
                [(item_ids[item_idx], *rest) for item_idx, *rest in spans]
                for spans in matches
            ],
            result_type,
        )

    return map_texts(text, search, from_arrow_type(result_type), SLICE_BYTES // 2)
