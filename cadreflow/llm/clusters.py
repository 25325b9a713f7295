"""Cluster near-duplicates into connected components without enumerating all pairs in a cluster."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadreflow.llm.tasks import Batches, map_batches
from cadreflow.operators.components import connected_components
from cadreflow.operators.joins import lookup_join, shuffled
from cadreflow.operators.sizing import estimate_size_bytes
from cadreflow.sources.workspace import materialize

# Number of edges a task reduces at a time, and their approximate size on disk.
_EDGE_BATCH_SIZE = 1 << 19
_STORED_BYTES_PER_TASK = 8 << 20


def compute_star_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a graph to stars: one edge from each non-root node to its component's minimum node."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    left, right = np.split(node_indices, 2)
    parent = np.arange(len(nodes))
    while (needs_union := parent[left] != parent[right]).any():
        left = parent[left[needs_union]]
        right = parent[right[needs_union]]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
    is_non_root = nodes[parent] != nodes
    return nodes[is_non_root], nodes[parent[is_non_root]]


def find_connected_components(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Assign a ``root`` and ``component_id`` to each connected ``node``.

    ``root`` is the component's minimum node and ``component_id`` is its minimum id. `nodes_df` maps
    each ``node`` to its ``id``, and `edges_df` is a materialized table of node pairs ``a``, ``b``.
    Each task first reduces its partition of the edges to stars, which speeds up the global pass.
    """
    num_partitions = 1 + estimate_size_bytes(edges_df) // _STORED_BYTES_PER_TASK
    coalesced_df = edges_df.select("a", "b").coalesce(num_partitions)
    stars_df = connected_components(
        map_batches(coalesced_df, _reduce_to_stars, "a long, b long")
    )
    members_df = stars_df.unionByName(
        stars_df.selectExpr("root AS node", "root").distinct()
    )
    members_df = materialize(
        members_df.join(shuffled(nodes_df.select("node", "id")), "node")
    )
    component_ids_df = materialize(
        members_df.groupBy("root").agg(F.min("id").alias("component_id"))
    )
    return lookup_join(members_df, component_ids_df, "root").select(
        "node", "root", "component_id"
    )


def _reduce_to_stars(batches: Batches) -> Batches:
    def reduce_buffer(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        edges = pa.concat_batches(buffer)
        star_edges = compute_star_edges(edges["a"].to_numpy(), edges["b"].to_numpy())
        return pa.record_batch(list(star_edges), names=["a", "b"])

    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _EDGE_BATCH_SIZE:
            yield reduce_buffer(buffer)
            buffer = []
    if buffer:
        yield reduce_buffer(buffer)
