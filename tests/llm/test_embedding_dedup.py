"""Test near-duplicate embedding groups against a brute-force pairwise comparison."""

import math
from collections import Counter

import numpy as np
import pytest

from cadreflow.llm import embedding_dedup, sign_tables
from cadreflow.llm.embedding_dedup import embedding_groups
from cadreflow.llm.sign_tables import NUM_HYPERPLANES, LshTables
from tests.builders import collect_sorted_rows, spark_settings
from tests.llm.texts import add_conflicting_columns, find_component_min_ids, table

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_components(vectors, labels, threshold):
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    edges = np.argwhere(
        np.triu(
            (normalized @ normalized.T >= threshold) & (labels[:, None] == labels), 1
        )
    )
    degrees = Counter(edges.ravel())
    component_ids = find_component_min_ids(range(len(vectors)), edges)
    return [(n, degrees[n], root, n == root) for n, root in component_ids.items()]


@pytest.fixture(params=["single tables", "families of tables"])
def in_passes(request, spark, monkeypatch):
    """Force multiple passes with buckets spanning batches. Table families need a large-input plan."""
    monkeypatch.setattr(embedding_dedup, "_SHUFFLES_PER_PASS", 10)
    if request.param == "families of tables":
        monkeypatch.setattr(embedding_dedup, "_SHUFFLES_PER_PASS", 50)
        monkeypatch.setattr(sign_tables, "_BUCKET_SIZE", 0.25)
        monkeypatch.setattr(sign_tables, "_FAMILY_BUCKET_LIMIT", 90)
    with spark_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}):
        yield


@pytest.mark.usefixtures("as_if_large", "in_passes")
def test_cluster_chain_and_exact_duplicates_match_brute_force(spark):
    rng = np.random.default_rng(1)
    cluster = rng.normal(size=24) + rng.uniform(0, 0.35, (150, 1)) * rng.normal(
        size=(150, 24)
    )
    angles = 0.3 * np.arange(18)
    chain = np.pad(np.column_stack([np.cos(angles), np.sin(angles)]), ((0, 0), (0, 22)))
    vectors = np.vstack(
        [cluster, chain, cluster[[0] * 40 + [1, 2]], rng.normal(size=(200, 24))]
    )
    labels = (np.arange(len(vectors)) % 150 > 130).astype(int)
    order = rng.permutation(len(vectors))
    vectors, labels = vectors[order], labels[order]
    df = table(
        spark, VECTOR_SCHEMA, zip(range(len(order)), vectors.tolist(), labels.tolist())
    )
    groups_df = embedding_groups(df, within="label", block_size=24, miss_rate=1e-6)
    assert collect_sorted_rows(groups_df) == brute_force_components(
        vectors, labels, 0.93
    )


def test_large_near_duplicate_clique_avoids_pairwise_expansion(spark, monkeypatch):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(9000, 32))
    vectors[:3000] = vectors[-1] + 0.03 * vectors[:3000]
    original_tiles = embedding_dedup._tiles
    expansion_ratios = []

    def tiles_spy(entries_df, block_size):
        tiles_df = original_tiles(entries_df, block_size)
        expansion_ratios.append(
            tiles_df.filter("clique >= 0").count()
            / entries_df.filter("clique >= 0").count()
        )
        return tiles_df

    monkeypatch.setattr(embedding_dedup, "_tiles", tiles_spy)
    df = table(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    linked_df = embedding_groups(df).filter("n_links > 0")
    assert Counter(collect_sorted_rows(linked_df, "n_links", "component_id")) == {
        (3000, 0): 3001
    }
    assert 0 < max(expansion_ratios) <= 1


def test_edge_case_rows_and_threshold_boundary(spark):
    def vector_with_cosine(cosine):
        return [cosine, math.sqrt(1 - cosine**2)]

    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    rows = [(100 + n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    rows += [
        (1, [1.0, 0.0], 1),
        (1, [1.0, 0.0], 1),
        (2, [1e300, 0.0], 1),
        (3, [1e-300, 0.0], 1),
    ]
    rows += [(None, [1.0, 0.0], 1), (4, [1.0, 0.0, 0.0], 1)]
    rows += [(5, [1.0, 0.0], None), (6, [1.0, 0.0], None)]
    rows += [(7, [1.0, 0.0], 2), (8, vector_with_cosine(0.93 + 1e-12), 2)]
    rows += [(9, [1.0, 0.0], 3), (10, vector_with_cosine(0.93 - 1e-12), 3)]
    actual = collect_sorted_rows(
        embedding_groups(
            add_conflicting_columns(table(spark, VECTOR_SCHEMA, rows)), within="label"
        )
    )
    linked_rows = [(1, 3, 1, True)] * 2 + [(2, 3, 1, False), (3, 3, 1, False)]
    assert [row for row in actual if row[1]] == [
        *linked_rows,
        (7, 1, 7, True),
        (8, 1, 7, False),
    ]
    singleton_ids = [None, 4, 5, 6, 9, 10, *range(100, 112)]
    assert [row for row in actual if not row[1]] == [
        (n, 0, n, True) for n in singleton_ids
    ]


def test_empty_input_returns_no_groups(spark):
    assert collect_sorted_rows(embedding_groups(table(spark, VECTOR_SCHEMA, []))) == []


@pytest.mark.parametrize("vectors", [10**3, 10**6, 10**10])
def test_lsh_tables_meet_target_miss_rate_at_any_scale(vectors):
    tables = LshTables.plan(0.93, 0.01, vectors, seed=0)
    flipped_bits = (
        np.random.default_rng(2).random((20_000, NUM_HYPERPLANES))
        < math.acos(0.93) / math.pi
    )
    differences = np.packbits(flipped_bits, axis=1).view(np.int64)
    shares_bucket = np.any(
        [~(differences & mask).any(axis=1) for mask in tables.masks], axis=0
    )
    assert (
        np.mean(shares_bucket & (flipped_bits.sum(axis=1) <= tables.most_differences))
        > 0.987
    )


def test_lsh_tables_share_shuffles_for_ten_million_vectors():
    tables = LshTables.plan(0.93, 1e-4, 10**7, seed=0)
    assert len(tables.masks) > 120 and len(np.unique(tables.common, axis=0)) < 30
    assert np.array_equal(tables.masks & tables.common, tables.common)
    assert [n for table_ids in tables.passes(20) for n in table_ids] == [
        *range(len(tables.masks))
    ]
