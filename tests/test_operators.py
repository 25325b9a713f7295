"""Test the distributed operators against reference implementations on small, skewed tables."""

import random
from collections import defaultdict
from itertools import accumulate, groupby, pairwise

import pytest
from pyspark.sql import functions as F

from cadreflow.operators.components import connected_components
from cadreflow.operators.groups import (
    split_skewed_groups,
    in_gathered_groups,
    in_shared_groups,
)
from cadreflow.operators.joins import (
    find_hot_keys,
    left_join_all,
    lookup_join,
    salted_join,
)
from cadreflow.operators.numbering import (
    POSITION_COLUMN,
    number_presorted_rows,
    number_rows,
)
from cadreflow.operators.sequences import (
    compute_offset_boundaries,
    build_record_versions,
    with_previous_record,
)
from tests.builders import fail_first_task_attempt, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


def get_max_partition_size(df):
    sizes_df = df.groupBy(F.spark_partition_id()).count()
    return sizes_df.agg(F.max("count")).first()[0]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, how):
    rng = random.Random(5)
    left = [(rng.choice([None, 1, 1, 2, 3, 4]), rng.randrange(5)) for _ in range(80)]
    right = [(rng.choice([None, 1, 2, 2, 3, 5]), rng.randrange(5)) for _ in range(60)]
    left = spark.createDataFrame(left, "k long, a int")
    right = spark.createDataFrame(right, "k long, b int")
    hot_left = {None: 32, 1: 32, 3: 2, 4: 32}
    hot_right = {1: 32, 2: 32, 3: 7, 5: 32, None: 32}
    salted_df = salted_join(
        left, right, ["k"], how, hot_left=hot_left, hot_right=hot_right
    )
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        left.join(right, "k", how)
    )


def test_left_join_all_matches_chained_left_joins(spark):
    rng = random.Random(6)
    df = spark.range(6).toDF("k")
    a_df, b_df = (
        spark.createDataFrame(
            [(k, rng.randrange(4)) for k in keys], f"k long, {name} int"
        )
        for name, keys in (
            ("a", [1] * 30 + [2, 2, 3, None]),
            ("b", [2, 4] * 15 + [1, 1, 9]),
        )
    )
    joined_df = left_join_all(df, [(a_df, {1: 32}), (b_df, {2: 5, 4: 32, 9: 3})], "k")
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(a_df, "k", "left").join(b_df, "k", "left")
    )


def test_in_shared_groups_adds_aggregates_and_spreads_large_group_across_partitions(
    spark,
):
    group_key = F.expr(
        "CASE WHEN id < 2000 THEN 0 WHEN id < 2002 THEN 1 WHEN id < 2990 THEN id END"
    )
    result_df = in_shared_groups(
        spark.range(3000).withColumn("k", group_key), "k", last=F.max("id")
    )
    expected = [(n, 2000, 1999) for n in range(2000)] + [
        (2000, 2, 2001),
        (2001, 2, 2001),
    ]
    assert collect_sorted_rows(result_df, "id", "size", "last") == expected
    assert get_max_partition_size(result_df) < 900


def test_split_skewed_groups_isolates_hot_key_and_keeps_other_groups_intact(spark):
    df = spark.range(3000).withColumn("k", F.expr("if(id < 2000, 0, id div 3)"))
    non_skewed_df, skewed_df = split_skewed_groups(df, "k")
    assert skewed_df.filter("k = 0").count() == 2000
    assert non_skewed_df.count() == 3000 - skewed_df.count() > 900
    aggregations = {"last": F.max("id")}
    non_skewed_result_df = in_gathered_groups(
        non_skewed_df, "k", within="k", **aggregations
    )
    combined_df = non_skewed_result_df.unionByName(
        in_shared_groups(skewed_df, "k", **aggregations)
    )
    columns = ("id", "size", "last")
    assert collect_sorted_rows(combined_df, *columns) == collect_sorted_rows(
        in_shared_groups(df, "k", **aggregations), *columns
    )


@pytest.mark.parametrize("hot", [1, None])
def test_lookup_join_spreads_hot_key_across_partitions(spark, hot):
    join_key = F.when(F.col("id") < 2000, hot).otherwise(F.col("id"))
    df = spark.range(3000).withColumn("k", join_key)
    assert find_hot_keys(df, "k") == {hot: 32}
    joined_df = lookup_join(
        df, spark.range(2500).selectExpr("id AS k", "-id AS name"), "k"
    )
    assert joined_df.filter("name = -k").count() == (2500 if hot else 500)
    assert joined_df.count() == 3000
    assert get_max_partition_size(joined_df) < 900


def test_row_numbers_are_contiguous_and_sorted_nulls_first(spark):
    rng = random.Random(7)
    rows = [
        (rng.choice([None, 5, 5, rng.randrange(99)]), rng.randrange(3))
        for _ in range(900)
    ]
    df = spark.createDataFrame(rows, "a int, b int")
    numbered_df, total = number_rows(df, ["a", "b"])
    assert total == 900
    assert collect_sorted_rows(numbered_df, POSITION_COLUMN, "a", "b") == [
        (n, *r) for n, r in enumerate(collect_sorted_rows(df))
    ]


def test_identical_rows_are_numbered_by_multiple_tasks(spark):
    numbered_df = number_rows(
        spark.range(0, 4000, 1, 8).select(F.lit(1).alias("a")), ["a"]
    ).rows
    assert collect_sorted_rows(numbered_df, POSITION_COLUMN) == [
        (n,) for n in range(4000)
    ]
    assert len(numbered_df.inputFiles()) >= 4


def test_row_numbers_are_correct_after_task_retries(spark):
    sorted_df = spark.range(4000).repartitionByRange(8, "id").sortWithinPartitions("id")
    numbered_df, total = number_presorted_rows(fail_first_task_attempt(sorted_df))
    assert total == 4000
    assert collect_sorted_rows(numbered_df, "id", POSITION_COLUMN) == [
        (n, n) for n in range(4000)
    ]


def test_weighted_row_positions_are_prefix_sums_of_weights(spark):
    weights = [1, 3, 2**33, 1, 5] * 20
    df = spark.createDataFrame(list(enumerate(weights)), "a int, w long")
    numbered_df, total = number_rows(df, ["a"], weight="w")
    assert [
        *(n for (n,) in collect_sorted_rows(numbered_df, POSITION_COLUMN)),
        total,
    ] == [0, *accumulate(weights)]


@pytest.fixture
def log():
    """Return (staffid, msg_offset, msg_time, record) tuples.

    The data includes long runs of identical records, and both negative and positive offsets.
    """
    rng = random.Random(11)
    offsets = sorted(rng.sample(range(-300, 300), 400))
    return [
        (
            rng.choice([1, 1, 1, 2, 3, offset]),
            offset,
            -offset,
            (rng.choice([*"aaaaaab", None]),),
        )
        for offset in offsets
    ]


LOG_SCHEMA = "staffid long, msg_offset long, msg_time long, record struct<v: string>"


@pytest.mark.parametrize("width", [1, 7, 40, 10**6])
def test_with_previous_record_adds_preceding_record_per_staffid(spark, log, width):
    latest_records, expected = {}, []
    for staffid, offset, _, record in log:
        expected.append((offset, latest_records.get(staffid)))
        latest_records[staffid] = record
    lagged_df = with_previous_record(
        spark.createDataFrame(log, LOG_SCHEMA), range(-300, 300, width)
    )
    assert collect_sorted_rows(lagged_df, "msg_offset", "previous") == expected


@pytest.mark.parametrize("width", [1, 7, 40, 10**6])
def test_consecutive_identical_records_form_one_version(spark, log, width):
    expected = []
    for staffid, staff_rows in groupby(sorted(log), key=lambda row: row[0]):
        runs = [list(run) for _, run in groupby(staff_rows, key=lambda row: row[3])]
        for version, (run, next_run) in enumerate(pairwise([*runs, None]), start=1):
            _, start_offset, start_time, record = run[0]
            end_offset = next_run[0][1] if next_run else None
            expected.append(
                (
                    staffid,
                    record,
                    version,
                    start_offset,
                    start_time,
                    end_offset,
                    len(run),
                )
            )
    actual = build_record_versions(
        spark.createDataFrame(log, LOG_SCHEMA), range(-300, 300, width)
    ).collect()
    assert sorted(map(tuple, actual), key=lambda row: (row[0], row[2])) == expected


def test_hot_key_with_uneven_offsets_is_spread_across_partitions(spark):
    offset_sql = (
        "CASE WHEN id < 2000 THEN id WHEN id < 3990 THEN id * 100000 ELSE id << 50 END"
    )
    log_df = spark.range(4000).selectExpr(
        "1 AS staffid", f"{offset_sql} AS msg_offset", "id AS record"
    )
    lagged_df = with_previous_record(log_df, compute_offset_boundaries(log_df))
    assert lagged_df.filter("previous = record - 1").count() == 3999
    assert get_max_partition_size(lagged_df) < 1200


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(13)
    edges = [*pairwise(range(200)), *pairwise(rng.sample(range(200, 400), 200))]
    edges += [(499, leaf) for leaf in range(400, 499)] + [(-1, -1), (3, 4), (4, 3)]
    edges += [(rng.randrange(500, 900), rng.randrange(500, 900)) for _ in range(220)]

    adjacency, roots = defaultdict(set), {}
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    for start in sorted(adjacency):
        frontier = [start]
        while frontier:
            if (node := frontier.pop()) not in roots:
                roots[node] = start
                frontier += adjacency[node]

    components_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert collect_sorted_rows(components_df, "node", "root") == sorted(
        (n, r) for n, r in roots.items() if n != r
    )
