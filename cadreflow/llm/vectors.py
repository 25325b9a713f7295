"""Convert Arrow list arrays to matrices and assign vectors to cliques.

A clique is a set of vectors so close to one centroid that all pairs meet the similarity threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadreflow.llm.tasks import map_arrays

NO_CLIQUE = -1

# Cliques are only an optimisation. A group without a centroid is compared pairwise, with the same
# result.
_MAX_CENTROIDS = 256

# Safety margin in radians, well above the floating-point error of an angle.
_ANGLE_MARGIN = 1e-6


def as_matrix(lists: pa.ListArray) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Return a float64 matrix with each row rescaled to near 1, so squaring cannot overflow.

    Scaling by powers of two avoids rounding error.
    """
    values = as_matrix(vectors).astype(np.float64)
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def compute_hot_bucket_centroids(
    entries: DataFrame, crowd: int
) -> list[tuple[int, np.ndarray]]:
    """Return (``scope``, unit centroid) per ``bucket`` with over `crowd` rows, largest first."""
    bucket_sizes = entries.groupBy("bucket").count().filter(F.col("count") > crowd)
    hot_buckets = [
        row.bucket
        for row in bucket_sizes.orderBy(F.desc("count"), "bucket").take(_MAX_CENTROIDS)
    ]
    if not hot_buckets:
        return []
    vector_sums = (
        entries.filter(F.col("bucket").isin(hot_buckets))
        .withColumn(
            "norm", F.expr("sqrt(aggregate(vector, 0D, (sum, x) -> sum + pow(x, 2)))")
        )
        .select("bucket", "scope", "norm", F.posexplode("vector"))
        .groupBy("bucket", "scope", "pos")
        .agg(F.expr("coalesce(sum(try_divide(col, norm)), 0D) AS total"))
        .groupBy("bucket", "scope")
        .agg(F.expr("sort_array(collect_list(struct(pos, total))).total"))
    )
    sorted_sums = sorted(
        vector_sums.collect(), key=lambda row: hot_buckets.index(row.bucket)
    )
    return [
        (scope, total / np.linalg.norm(total))
        for _, scope, total in sorted_sums
        if any(total)
    ]


def assign_clique(centres: list[tuple[int, np.ndarray]], threshold: float) -> Column:
    """Return the index of the first centroid in the row's ``scope`` that is near its ``vector``.

    A vector must be within half the threshold angle of the centroid, which guarantees that any two
    members of a clique are within the threshold angle of each other.
    """
    half_angle = math.acos(threshold) / 2 - _ANGLE_MARGIN
    if half_angle <= 0:
        return F.lit(NO_CLIQUE)
    assign_batch = partial(
        _assign_clique_batch, centres=centres, least_cosine=math.cos(half_angle)
    )
    return map_arrays(F.struct("scope", "vector"), assign_batch, "int")


def _assign_clique_batch(
    rows: pa.StructArray, centres: list[tuple[int, np.ndarray]], least_cosine: float
) -> Iterator[pa.Array]:
    scopes = rows.field("scope").to_numpy()
    cliques = np.full(len(rows), NO_CLIQUE, np.int32)
    centroid_scopes = np.array([scope for scope, _ in centres])
    for scope in np.intersect1d(scopes, centroid_scopes):
        centroid_ids, in_scope = (
            np.flatnonzero(centroid_scopes == scope),
            scopes == scope,
        )
        vectors = to_scaled_matrix(rows.field("vector").filter(in_scope))
        dot_products = vectors @ np.column_stack([centres[i][1] for i in centroid_ids])
        is_close = dot_products >= least_cosine * np.linalg.norm(
            vectors, axis=1, keepdims=True
        )
        cliques[in_scope] = np.where(
            is_close.any(axis=1), centroid_ids[is_close.argmax(axis=1)], NO_CLIQUE
        )
    yield pa.array(cliques)
