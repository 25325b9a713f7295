"""Random-hyperplane LSH tables and candidate pair generation over sign-bit sketches.

A large input needs hundreds of tables, too many to shuffle separately. Tables are therefore grouped
into families that share some sign bits. Each sketch is shuffled once per family, keyed on the
shared bits, and the receiving task probes all of the family's tables. The sketch is emitted only
for tables in which it has a candidate pair or falls into an oversized bucket.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadreflow.llm.arrays import iter_duplicate_key_groups
from cadreflow.llm.tasks import Batches, map_groups
from cadreflow.llm.vectors import NO_CLIQUE, as_matrix
from cadreflow.operators.joins import lookup_join
from cadreflow.sources.workspace import materialize

NUM_HYPERPLANES = 256
SKETCH_WORDS = NUM_HYPERPLANES // 64

# Tables use enough sign bits to leave about this many unrelated vectors per bucket.
_BUCKET_SIZE = 128
_FEWEST_SIGNS, _MOST_FAMILIES = 6, 4096

# Extra tables in a family add no shuffle, so each table uses more bits to reduce comparisons.
_EXTRA_SIGN_BITS = 4

# A family grows until its table-specific bits miss few of the pairs that match on its shared bits.
_MOST_OWN_SIGNS = 15
_LARGEST_FAMILY = 24
_PARTED_SHARE = 0.06

# Maximum sketches per family bucket in a task (about 70 MB). Larger buckets are shuffled per table.
_FAMILY_BUCKET_LIMIT = 1 << 20


@dataclass(frozen=True)
class LshTables:
    """Masks for the sign bits each table uses, and for the subset `common` to its family.

    A pair is a candidate if the Hamming distance of its sketches is at most `most_differences`.
    """

    masks: np.ndarray
    common: np.ndarray
    family_size: int
    most_differences: int

    @classmethod
    def plan(
        cls, threshold: float, miss_rate: float, n_vectors: int, seed: int
    ) -> LshTables:
        """Plan the fewest families that achieve `miss_rate` for a pair exactly at `threshold`."""
        n_bits = max(
            _FEWEST_SIGNS, math.ceil(math.log2(max(1, n_vectors / _BUCKET_SIZE)))
        )
        if n_bits > _FEWEST_SIGNS:
            n_bits += _EXTRA_SIGN_BITS
        local_bits = min(_MOST_OWN_SIGNS, n_bits - _FEWEST_SIGNS)
        p_flip = math.acos(threshold) / math.pi
        n = NUM_HYPERPLANES
        p_miss = 1 - (1 - p_flip) ** local_bits
        family_size = 1 + sum(
            p_miss**k > _PARTED_SHARE for k in range(1, _LARGEST_FAMILY)
        )

        # For each Hamming distance: its probability, and the chance of colliding within a family.
        pmf = np.array(
            [
                math.comb(n, d) * p_flip**d * (1 - p_flip) ** (n - d)
                for d in range(n + 1)
            ]
        )
        p_any_table = (
            1
            - (
                1
                - _compute_collision_probabilities(
                    local_bits, among=n - n_bits + local_bits
                )
            )
            ** family_size
        )
        p_family = (
            _compute_collision_probabilities(n_bits - local_bits, among=n) * p_any_table
        )
        max_distance = int(np.searchsorted(np.cumsum(pmf), 1 - miss_rate / 100))
        p_family[max_distance + 1 :] = 0
        feasible = (
            f
            for f in range(1, _MOST_FAMILIES)
            if pmf @ (1 - p_family) ** f <= miss_rate
        )
        if (n_families := next(feasible, None)) is None:
            raise ValueError(
                f"sign hashing cannot reach this miss rate at a cosine of {threshold}"
            )

        rng = np.random.default_rng(seed)
        base_masks = np.tile(np.arange(n) < n_bits - local_bits, (n_families, 1))
        common = rng.permuted(base_masks, axis=1).repeat(family_size, axis=0)
        # Each table selects the shared bits first, then the rest at random.
        selected = (rng.random(common.shape) - common).argsort().argsort() < n_bits
        masks, common = (
            np.packbits(bits, axis=1).view(np.int64) for bits in (selected, common)
        )
        return cls(masks, common, family_size, max_distance)

    def passes(self, shuffles: int) -> list[range]:
        """Split the table ids into passes of whole families, costing about `shuffles` per sketch."""
        # A third of the sketches may be in oversized buckets, which are shuffled once per table.
        family_cost = 1 + (self.family_size - 1) / 3
        table_ids = range(len(self.masks))
        step = self.family_size * math.ceil(shuffles / family_cost)
        return [table_ids[start : start + step] for start in table_ids[::step]]

    def entries(self, nodes: DataFrame, table_ids: range) -> DataFrame:
        """Return one row per node and ``table`` in `table_ids`, with the node's ``bucket``."""
        return _with_bucket(_explode_tables(nodes, table_ids), self.masks, table_ids)

    def promising_entries(
        self, nodes: DataFrame, table_ids: range, crowd: int
    ) -> DataFrame:
        """Return a superset of the `entries` with a candidate or a bucket larger than `crowd`."""
        if self.family_size == 1:
            return self.entries(nodes, table_ids)
        exploded_df = _explode_tables(nodes, table_ids[:: self.family_size])
        family_df = _with_bucket(exploded_df, self.common, table_ids)
        bucket_sizes = family_df.groupBy("bucket").agg(F.count("*").alias("size"))
        oversized = materialize(
            bucket_sizes.filter(F.col("size") > _FAMILY_BUCKET_LIMIT)
        )
        joined_df = lookup_join(family_df, oversized, "bucket")
        prune = partial(self._thin_families, crowd=crowd)
        schema = "node long, scope long, sketch array<long>, clique int, table int"
        pruned_df = materialize(
            map_groups(joined_df.filter("size IS NULL"), "bucket", prune, schema)
        )
        family_tables = F.explode(
            F.sequence("table", F.col("table") + self.family_size - 1)
        )
        skewed_df = joined_df.filter("size IS NOT NULL").withColumn(
            "table", family_tables
        )
        return _with_bucket(
            pruned_df.union(skewed_df.select(pruned_df.columns)), self.masks, table_ids
        )

    def candidates(
        self, table: int, sketches: np.ndarray, clique: np.ndarray, side: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return row pairs with close `sketches` that share no clique or earlier table's bucket.

        Rows with `side` -1 are paired with rows on side 1, and rows on side 0 with each other.
        """
        left = np.flatnonzero(side <= 0)
        right = np.flatnonzero(side >= 0)
        distances = np.zeros((len(left), len(right)), np.uint16)
        for word in sketches.view(np.uint64).T:
            distances += np.bitwise_count(word[left, None] ^ word[right])
        row, column = np.divmod(
            np.flatnonzero(distances <= self.most_differences), len(right)
        )
        a, b = left[row], right[column]
        dedup_mask = (side[a] != 0) | (a < b)
        return self._new_pairs(table, sketches, clique, a[dedup_mask], b[dedup_mask])

    def _new_pairs(
        self,
        table: int,
        sketches: np.ndarray,
        clique: np.ndarray,
        a: np.ndarray,
        b: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        is_new = (clique[a] != clique[b]) | (clique[a] == NO_CLIQUE)
        a, b = a[is_new], b[is_new]
        for mask in self.masks[:table]:
            if not len(a):
                break
            buckets_differ = ((sketches[a] ^ sketches[b]) & mask).any(axis=1)
            a, b = a[buckets_differ], b[buckets_differ]
        return a, b

    def _thin_families(self, batch: pa.RecordBatch, crowd: int) -> Batches:
        # Bucket keys are hashes, so two families could collide on the same key.
        buckets = (
            bucket.sort_by("table")
            for bucket in iter_duplicate_key_groups(batch, "bucket")
        )
        for family in (
            group
            for bucket in buckets
            for group in iter_duplicate_key_groups(bucket, "table")
        ):
            first_table = family["table"][0].as_py()
            sketches = as_matrix(family["sketch"])
            clique = family["clique"].to_numpy()
            for table in range(first_table, first_table + self.family_size):
                rows = self._with_company(table, sketches, clique, crowd)
                pruned = family.select(["node", "scope", "sketch", "clique"]).take(rows)
                yield pruned.append_column(
                    "table", pa.array(np.full(len(rows), table, np.int32))
                )

    def _with_company(
        self, table: int, sketches: np.ndarray, clique: np.ndarray, crowd: int
    ) -> np.ndarray:
        """Return the indices of rows with a candidate or a bucket larger than `crowd` in `table`.

        All input rows must agree on the family's shared bits.
        """
        local_bits = np.flatnonzero(
            np.unpackbits((self.masks[table] ^ self.common[table]).view(np.uint8))
        )
        sketch_bytes = sketches.view(np.uint8)
        buckets = np.zeros(len(sketches), np.uint16)
        for bit in local_bits.tolist():
            buckets = buckets << 1 | sketch_bytes[:, bit // 8] >> 7 - bit % 8 & 1
        order = np.argsort(buckets, kind="stable")
        sizes = np.bincount(buckets)
        keep_mask = sizes.take(buckets) > crowd
        bucket_ends = np.cumsum(sizes).repeat(sizes)
        words = sketches.view(np.uint64).T.take(order, axis=1)
        indices = np.flatnonzero(~keep_mask[order])
        # Compare each row with the next row in its bucket, then the one after that, and so on.
        for gap in range(1, sizes.max(where=sizes <= crowd, initial=0)):
            indices = indices[indices + gap < bucket_ends.take(indices)]
            distances = np.zeros(len(indices), np.uint16)
            for word in words:
                distances += np.bitwise_count(
                    word.take(indices) ^ word[gap:].take(indices)
                )
            matches = indices[distances <= self.most_differences]
            a, b = self._new_pairs(
                table, sketches, clique, order[matches], order[matches + gap]
            )
            keep_mask[a] = keep_mask[b] = True
        return np.flatnonzero(keep_mask)


def _compute_collision_probabilities(n_bits: int, among: int) -> np.ndarray:
    """Return, per Hamming distance, the probability that `n_bits` of `among` bits all match.

    The bits are sampled uniformly without replacement.
    """
    counts = (
        math.comb(max(0, among - distance), n_bits)
        for distance in range(NUM_HYPERPLANES + 1)
    )
    return np.array([count / math.comb(among, n_bits) for count in counts])


def _explode_tables(nodes: DataFrame, table_ids: range) -> DataFrame:
    return nodes.withColumn("table", F.explode(F.lit(list(table_ids))))


def _with_bucket(entries: DataFrame, masks: np.ndarray, table_ids: range) -> DataFrame:
    """Add a ``bucket`` column that hashes each entry's scope, table and masked sketch bits."""
    masked_words = (
        f"sketch[{word}] & array({'L, '.join(map(str, word_masks))}L)[`table` - {table_ids.start}]"
        for word, word_masks in enumerate(
            masks[table_ids.start : table_ids.stop].T.tolist()
        )
    )
    return entries.withColumn(
        "bucket", F.expr(f"xxhash64(scope, `table`, {', '.join(masked_words)})")
    )
