"""Near-duplicate text detection using SimHash and covering locality-sensitive hashing (LSH).

Fingerprints are bucketed using the bit masks from Pagh, "Locality-sensitive Hashing without False
Negatives" (2016). For any pair within the Hamming radius, at least one mask clears all differing
bits, so the pair is guaranteed to share a bucket. Oversized buckets are split by covering the bits
their mask still excludes, which preserves the guarantee and terminates within a few levels.
"""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cadreflow.llm.clusters import find_connected_components, compute_star_edges
from cadreflow.llm.tasks import (
    Batches,
    map_groups,
    map_texts,
    sanitize_text,
    make_unique_column_name,
)
from cadreflow.operators.joins import lookup_join, shuffled, union_all
from cadreflow.sources.workspace import materialize

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = (1 << 16) - 1

# Radius r requires 2 ** (r + 1) - 1 masks.
_MAX_RADIUS = 7


def simhash(text: Column | str = "text", shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of the full text as a signed long.

    Text is lowercased (A-Z only) and split on ASCII whitespace. A bit is set if it is set in the
    XXH64 hash of more than half the shingles, including duplicates. Text with fewer than
    `shingle_words` words forms a single shingle. Null text or text with no words returns 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        packed = b"".join(
            _compute_fingerprint(text_bytes, shingle_words) for text_bytes in encoded
        )
        return pa.array(np.frombuffer(packed, "<i8"))

    return map_texts(text, compute_fingerprints, "long")


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_HASH_SEED))
    hash_bytes = np.fromiter(hashes, "<u8").view(np.uint8).reshape(-1, 8)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hash_bytes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hash_bytes[start : start + _SHINGLE_BATCH_SIZE]).reshape(
            -1, 64
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hash_bytes)).tobytes()


def build_covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Build signed masks extending `base_mask` so that some mask clears any `radius` other bits.

    Bits outside `base_mask` are assigned nonzero binary vectors of length `radius` + 1, round-robin.
    The mask for a vector v includes the bits whose vector has an odd dot product with v. No `radius`
    vectors can span the whole space, so some v has an even dot product with all of them.
    """
    vectors = range(1, 2 << radius)
    free_bits = [bit for bit in range(64) if not base_mask >> bit & 1]
    bit_vectors = {bit: vectors[i % len(vectors)] for i, bit in enumerate(free_bits)}
    masks = (
        sum(1 << b for b in free_bits if (bit_vectors[b] & v).bit_count() % 2)
        for v in vectors
    )
    return [base_mask | (mask - (mask >> 63 << 64)) for mask in masks]


def simhash_groups(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    radius: int = 2,
    bucket_limit: int = 256,
) -> DataFrame:
    """Return the ID, ``fingerprint`` and ``component_id`` for each row of `docs`.

    Fingerprints within Hamming distance `radius` share an edge, with no false negatives.
    ``component_id`` is the minimum ID in the connected component. Fingerprints are deduplicated
    before the search and buckets with more than `bucket_limit` distinct values are split, so no
    task holds a large group of duplicates.

    Null texts and texts with no words have fingerprint 0 and are matched like any other. Duplicate
    rows are preserved. ``component_id`` is null only if every ID in the component is null. Other
    columns are ignored, and empty input produces an empty result.
    """
    fingerprints = _fingerprint_documents(docs, id_column, text, shingle_words)
    nodes, edges = _link_near_fingerprints(fingerprints, radius, bucket_limit)
    components = find_connected_components(nodes, edges)
    # Most fingerprints occur once and have no edges, so they can be left out of the lookup.
    duplicates = nodes.join(shuffled(components), "node", "left").filter(
        "copies > 1 OR root IS NOT NULL"
    )
    groups = materialize(
        duplicates.selectExpr("node", "coalesce(component_id, id) AS component_id")
    )
    return lookup_join(fingerprints, groups, "node").select(
        F.col("id").alias(id_column),
        F.col("node").alias("fingerprint"),
        F.coalesce("component_id", "id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    radius: int = 2,
    bucket_limit: int = 256,
) -> DataFrame:
    """Deduplicate `docs` to exactly one row per `simhash_groups` group, preserving all columns.

    The row with the lowest ID is kept. Null IDs sort last, and only one row is kept on a tie.
    """
    fingerprints = _fingerprint_documents(docs, id_column, text, shingle_words)
    nodes, edges = _link_near_fingerprints(fingerprints, radius, bucket_limit)
    clustered = nodes.join(
        shuffled(find_connected_components(nodes, edges)), "node", "left"
    )
    representatives = (
        clustered.groupBy(F.coalesce("root", "node"))
        .agg(_representative_row())
        .select("first.*")
    )
    id_hash = make_unique_column_name(docs, "id_hash")
    text_hash = make_unique_column_name(docs, "text_hash")
    retained_keys = representatives.select(
        F.xxhash64("id").alias(id_hash), F.col("text_hash").alias(text_hash)
    )
    join_keys = {
        id_hash: F.xxhash64(id_column),
        text_hash: F.xxhash64(sanitize_text(text)),
    }
    # Duplicate rows are reduced map-side, and the join reuses that shuffle, so text is shuffled once.
    deduplicated = docs.withColumns(join_keys).dropDuplicates(list(join_keys))
    return deduplicated.join(
        shuffled(retained_keys), list(join_keys), "left_semi"
    ).drop(*join_keys)


def _fingerprint_documents(
    docs: DataFrame, id_column: str, text: str, shingle_words: int
) -> DataFrame:
    return materialize(
        docs.select(
            F.col(id_column).alias("id"),
            F.xxhash64(sanitize_text(text)).alias("text_hash"),
            simhash(text, shingle_words).alias("node"),
        )
    )


def _representative_row() -> Column:
    return F.min(F.struct(F.col("id").isNull(), "id", "text_hash")).alias("first")


def _link_near_fingerprints(
    fingerprints: DataFrame, radius: int, bucket_limit: int
) -> tuple[DataFrame, DataFrame]:
    """Return distinct fingerprints with their representative rows, and near-duplicate edges."""
    if not 0 <= radius <= _MAX_RADIUS or bucket_limit < 2**radius:
        raise ValueError(
            f"radius must be 0 to {_MAX_RADIUS}, and 2 ** radius <= bucket_limit"
        )
    representatives = fingerprints.groupBy("node").agg(
        _representative_row(), F.count("*").alias("copies")
    )
    nodes = materialize(
        representatives.select("node", "first.id", "first.text_hash", "copies")
    )
    entries = _build_bounded_buckets(nodes, radius, bucket_limit).select(
        "bucket", "node"
    )
    edges = map_groups(
        entries, "bucket", partial(_link_buckets, radius=radius), "a long, b long"
    )
    return nodes, materialize(edges)


def _build_bounded_buckets(
    nodes: DataFrame, radius: int, bucket_limit: int
) -> DataFrame:
    """Build buckets of at most `bucket_limit` fingerprints so each pair within `radius` shares one."""
    pending, masks, completed = nodes.selectExpr("node", "0L AS mask"), [0], []
    while True:
        map_args = (
            f"{m}L, array({'L, '.join(map(str, build_covering_masks(radius, m)))}L)"
            for m in masks
        )
        refined = pending.selectExpr(
            "node", f"explode(map({', '.join(map_args)})[mask]) AS mask"
        )
        entries = refined.withColumn("bucket", F.expr("xxhash64(mask, node & mask)"))
        bucket_sizes = entries.groupBy("bucket").agg(F.count("*").alias("size"))
        oversized = materialize(bucket_sizes.filter(F.col("size") > bucket_limit))
        if oversized.isEmpty():
            return union_all([*completed, entries])
        flagged = lookup_join(entries, oversized, "bucket")
        completed.append(flagged.filter("size IS NULL").drop("size"))
        pending = materialize(flagged.filter("size IS NOT NULL").select("node", "mask"))
        masks = [row.mask for row in pending.select("mask").distinct().collect()]


def _link_buckets(batch: pa.RecordBatch, radius: int) -> Batches:
    """Yield near-duplicate edges by comparing all pairs in each bucket at increasing row offsets."""
    buckets = batch["bucket"].to_numpy()
    fingerprints = batch["node"].to_numpy()
    indices = np.arange(len(batch))
    offset = 0
    matches = []
    while len(indices):
        offset += 1
        indices = indices[indices + offset < len(batch)]
        indices = indices[buckets[indices] == buckets[indices + offset]]
        pairs = np.stack([fingerprints[indices], fingerprints[indices + offset]])
        distances = np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64))
        matches.append(pairs[:, distances <= radius])
    yield pa.record_batch(
        list(compute_star_edges(*np.hstack(matches))), names=["a", "b"]
    )
