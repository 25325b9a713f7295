"""Near-duplicate vector detection using random-hyperplane LSH and exact cosine verification.

Each distinct vector gets a sketch of its sign bits against 256 random hyperplanes (Charikar, 2002).
Each hash table buckets vectors by its own random subset of those bits. Only sketches are shuffled
to the buckets; a full vector is joined in only when its bucket has a candidate with a similar
sketch. A pair is checked in the first table where it collides, so it is counted once. Tasks emit
link counts and spanning star edges rather than all pairs in a group. The dense core of a large
group is a known clique, so its pairs skip verification.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadreflow.llm.arrays import to_list_array, iter_duplicate_key_groups
from cadreflow.llm.clusters import find_connected_components, compute_star_edges
from cadreflow.llm.sign_tables import NUM_HYPERPLANES, SKETCH_WORDS, LshTables
from cadreflow.llm.tasks import Batches, map_arrays, map_groups
from cadreflow.llm.vectors import (
    NO_CLIQUE,
    as_matrix,
    assign_clique,
    compute_hot_bucket_centroids,
    to_scaled_matrix,
)
from cadreflow.operators.joins import lookup_join, shuffled, union_all
from cadreflow.sources.workspace import materialize

# Large inputs need hundreds of hash tables. Processing them in passes keeps each shuffle
# proportional to the input, and limits recomputation after executor loss to part of one pass.
_SHUFFLES_PER_PASS = 24


def embedding_groups(
    embeddings: DataFrame,
    *,
    id_column: str = "vec_id",
    vector: str = "embedding",
    within: str | None = None,
    threshold: float = 0.93,
    miss_rate: float = 1e-4,
    block_size: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Group near-duplicates, returning each row's id, ``n_links``, ``component_id`` and ``kept``.

    Two rows are linked if their double-precision cosine similarity is at least `threshold` and they
    match on the optional `within` column. There are no false positives. At any table size, a link
    at the threshold is missed with probability at most `miss_rate`, and closer pairs far less often.
    ``component_id`` is the lowest id in the connected component; the row with that id is ``kept``.

    Identical vectors are searched once. A bucket with more than `block_size` distinct vectors is
    split into blocks, and block pairs run in separate tasks. The cost of a large near-duplicate
    group scales with its size times the number of members outside its core.

    A row has no links if its id, `within` value or vector is null, or if the vector is empty, zero
    or has a null or non-finite component. Vectors of different lengths never link. Duplicate rows
    are preserved and link to each other. Other columns are ignored; empty input gives empty output.
    """
    if not 0 < threshold <= 1 or not 0 < miss_rate < 1:
        raise ValueError("threshold and miss_rate must lie between 0 and 1")
    hashed_df = _with_content_hash(embeddings, id_column, vector, within)
    nodes = _deduplicate_vectors(hashed_df, seed)
    max_scope_size = nodes.groupBy("scope").count().agg(F.max("count")).first()[0] or 0
    tables = LshTables.plan(threshold, miss_rate, max_scope_size, seed)

    sketches, clique_edges = _with_cliques(
        nodes, tables, threshold, crowd=block_size // 2
    )
    candidates = union_all(_iter_candidate_passes(sketches, tables, block_size))
    candidate_vectors = candidates.join(shuffled(nodes.drop("content", "id")), "node")
    verify = partial(_verify_tiles, tables=tables, threshold=threshold)
    verified_edges = map_groups(
        candidate_vectors, "tile", verify, "a long, b long, links long"
    )
    edges = materialize(verified_edges.unionByName(clique_edges))

    link_counts = edges.groupBy(F.col("a").alias("node")).agg(
        F.sum("links").alias("links")
    )
    linked_nodes = link_counts.join(
        shuffled(find_connected_components(nodes, edges)), "node"
    )
    groups = materialize(
        nodes.join(shuffled(linked_nodes), "node", "left")
        .selectExpr(
            "content",
            "copies - 1 + coalesce(links, 0) AS n_links",
            "coalesce(component_id, id) AS component_id",
        )
        .filter("n_links > 0")
    )
    component_id = F.coalesce("component_id", "id")
    return lookup_join(hashed_df.select("id", "content"), groups, "content").select(
        F.col("id").alias(id_column),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def _with_content_hash(
    embeddings: DataFrame, id_column: str, vector: str, within: str | None
) -> DataFrame:
    """Add ``content``, a 128-bit hash of the label and vector, or null for invalid rows."""
    df = embeddings.select(
        F.col(id_column).alias("id"),
        F.col(vector).alias("vector"),
        (F.col(within) if within else F.lit(0)).alias("label"),
    )
    is_valid = F.expr(
        "id IS NOT NULL AND label IS NOT NULL AND exists(vector, x -> x <> 0)"
        " AND forall(vector, x -> abs(double(x)) < double('inf'))"
    )
    hash_parts = (F.hex(F.xxhash64(F.lit(salt), "label", "vector")) for salt in (1, 2))
    scope = F.xxhash64("label", F.size("vector"))
    return df.withColumns(
        {"scope": scope, "content": F.when(is_valid, F.concat_ws("-", *hash_parts))}
    )


def _deduplicate_vectors(rows: DataFrame, seed: int) -> DataFrame:
    """Materialize one ``node`` per content hash, with its lowest id, ``copies`` and sketch."""
    first_values = (F.first(name).alias(name) for name in ("scope", "vector"))
    distinct_df = (
        rows.filter("content IS NOT NULL")
        .groupBy("content")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"), *first_values)
    )
    sketch = map_arrays(
        F.col("vector"), partial(_compute_sketches, seed=seed), "array<long>"
    )
    sketched_df = distinct_df.withColumn("sketch", sketch)
    return materialize(sketched_df.withColumn("node", F.monotonically_increasing_id()))


@lru_cache(maxsize=4)
def _generate_hyperplanes(dimensions: int, seed: int) -> np.ndarray:
    return np.random.default_rng([seed, dimensions]).standard_normal(
        (dimensions, NUM_HYPERPLANES)
    )


def _compute_sketches(vectors: pa.ListArray, seed: int) -> Iterator[pa.Array]:
    lengths = pc.list_value_length(vectors).to_numpy()
    signs = np.zeros((len(vectors), NUM_HYPERPLANES), bool)
    for length in np.unique(lengths).tolist():
        mask = lengths == length
        signs[mask] = (
            to_scaled_matrix(vectors.filter(mask)) @ _generate_hyperplanes(length, seed)
            > 0
        )
    yield to_list_array(
        np.packbits(signs).view(np.int64), np.full(len(vectors), SKETCH_WORDS)
    )


def _with_cliques(
    nodes: DataFrame, tables: LshTables, threshold: float, crowd: int
) -> tuple[DataFrame, DataFrame]:
    """Return sketches with their ``clique``, and intra-clique edges in `_verify_tiles` format."""
    columns = ("node", "scope", "sketch", "copies")
    if centroids := compute_hot_bucket_centroids(
        tables.entries(nodes, range(1)), crowd
    ):
        assigned_df = materialize(
            nodes.select(*columns, assign_clique(centroids, threshold).alias("clique"))
        )
    else:
        assigned_df = nodes.select(*columns, F.lit(NO_CLIQUE).alias("clique"))
    members = assigned_df.filter(F.col("clique") != NO_CLIQUE)
    clique_stats = members.groupBy("clique").agg(
        F.min("node").alias("b"), F.sum("copies").alias("rows")
    )
    joined_df = members.join(F.broadcast(clique_stats), "clique")
    return assigned_df.drop("copies"), joined_df.selectExpr(
        "node AS a", "b", "rows - copies AS links"
    )


def _iter_candidate_passes(
    sketches: DataFrame, tables: LshTables, block_size: int
) -> Iterator[DataFrame]:
    """Yield the materialized `_prefilter_tiles` output for each pass over a subset of tables."""
    prefilter = partial(_prefilter_tiles, tables=tables)
    schema = "tile long, table int, side int, node long, clique int"
    for table_ids in tables.passes(_SHUFFLES_PER_PASS):
        tiles = _tiles(
            tables.promising_entries(sketches, table_ids, block_size), block_size
        )
        yield materialize(map_groups(tiles, "tile", prefilter, schema))


def _tiles(entries: DataFrame, block_size: int) -> DataFrame:
    """Assign entries to tiles. A ``tile`` is a whole bucket, or a pair of blocks of a hot bucket.

    A tile's two blocks have ``side`` -1 and 1; a block paired with itself has side 0. A bucket's
    largest clique (its core) occupies the last blocks, which are paired only with non-core blocks.
    """
    clique = F.col("clique")
    largest_clique = F.max(
        F.when(clique != NO_CLIQUE, F.struct("count", "clique"))
    ).alias("core")
    clique_sizes = entries.groupBy("bucket", "clique").count().groupBy("bucket")
    hot_buckets = clique_sizes.agg(F.sum("count").alias("size"), largest_clique).filter(
        F.col("size") > block_size
    )

    core_size = F.coalesce("core.count", F.lit(0))
    core_blocks = F.ceil(core_size / block_size)
    non_core_blocks = F.coalesce(
        F.ceil((F.col("size") - core_size) / block_size), F.lit(1)
    )
    in_core = clique == F.col("core.clique")
    node_hash = F.xxhash64("node")
    other_block = F.col("other")
    block = F.when(in_core, non_core_blocks + F.pmod(node_hash, core_blocks))
    block = block.otherwise(F.pmod(node_hash, non_core_blocks))
    num_tiles = non_core_blocks + F.when(in_core, 0).otherwise(core_blocks)
    return (
        lookup_join(entries, materialize(hot_buckets), "bucket")
        .withColumn(
            "other",
            F.explode(F.when(num_tiles > 0, F.sequence(F.lit(0), num_tiles - 1))),
        )
        .select(
            F.xxhash64(
                "bucket", F.least(block, other_block), F.greatest(block, other_block)
            ).alias("tile"),
            "table",
            F.signum(block - other_block).cast("int").alias("side"),
            "node",
            "clique",
            "sketch",
        )
    )


def _find_candidate_pairs(
    tile: pa.RecordBatch, tables: LshTables
) -> tuple[np.ndarray, np.ndarray]:
    clique = tile["clique"].to_numpy()
    side = tile["side"].to_numpy()
    return tables.candidates(
        tile["table"][0].as_py(), as_matrix(tile["sketch"]), clique, side
    )


def _prefilter_tiles(batch: pa.RecordBatch, tables: LshTables) -> Batches:
    """Keep entries that have a candidate in their tile, since only their vectors are needed."""
    candidates = [batch[:0]]
    for tile in iter_duplicate_key_groups(batch, "tile"):
        a, b = _find_candidate_pairs(tile, tables)
        if len(a):
            candidates.append(tile.take(np.union1d(a, b)))
    yield pa.concat_batches(candidates).drop_columns("sketch")


def _verify_tiles(
    batch: pa.RecordBatch, tables: LshTables, threshold: float
) -> Batches:
    """Yield each tile's linked nodes ``a`` with their local root ``b`` and linked row count."""
    edges = []
    for tile in iter_duplicate_key_groups(batch, "tile"):
        # Tile ids are hashes, so they can collide across scopes.
        for rows in iter_duplicate_key_groups(tile.sort_by("scope"), "scope"):
            a, b = _find_candidate_pairs(rows, tables)
            vectors = to_scaled_matrix(rows["vector"])
            products = vectors @ vectors.T
            is_match = (
                products[a, b] / np.sqrt(products[a, a] * products[b, b]) >= threshold
            )
            a, b = a[is_match], b[is_match]
            nodes = rows["node"].to_numpy()
            copies = rows["copies"].to_numpy()
            links = np.bincount(a, copies[b], len(rows)) + np.bincount(
                b, copies[a], len(rows)
            )
            members, roots = compute_star_edges(a, b)
            root_nodes = nodes.copy()
            root_nodes[members] = nodes[roots]
            edges.append(
                np.stack([nodes, root_nodes, links.astype(np.int64)])[:, links > 0]
            )
    if edges:
        yield pa.record_batch(list(np.hstack(edges)), names=["a", "b", "links"])
