"""Test operators against brute-force results, with thresholds lowered to cover every branch."""

import random
from collections import defaultdict
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, desc, expr, spark_partition_id

from playtally.operators import graph
from playtally.operators.graph import connected_components, nearest_targets, page_rank
from playtally.operators.joins import salted_join
from playtally.operators.minhash import find_similar_sets
from playtally.operators.quantiles import exact_median
from playtally.operators.ranking import with_global_row_number
from playtally.operators.running import (
    max_before,
    min_after,
    sum_before,
    with_running_aggregates,
)
from playtally.operators.skew import split_hot_keys
from playtally.sources.scratch import materialize
from playtally.sources.tables import Tables
from tests.support import assert_same_rows, make_df, collect_sorted_rows


def make_skewed_df(spark, num_rows=120_000):
    return spark.range(0, num_rows, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )


def test_sampling_detects_only_the_hot_key(spark):
    non_hot_df, hot_df = split_hot_keys(make_skewed_df(spark), "key")
    assert (non_hot_df.count(), collect_sorted_rows(hot_df.groupBy("key").count())) == (
        80_000,
        [(0, 40_000)],
    )
    assert split_hot_keys(make_skewed_df(spark), "id").hot is None


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_on_a_cluster, how):
    df = make_skewed_df(spark, 300).withColumn("key", expr("if(id % 5 = 1, NULL, key)"))
    lookup = make_df(
        spark, "key bigint, name string", [(0, "a"), (0, "b"), (2, "c"), (None, "d")]
    )
    assert collect_sorted_rows(
        salted_join(df, lookup, "key", how)
    ) == collect_sorted_rows(df.join(lookup, "key", how))


def test_salted_join_distributes_hot_key_across_partitions(spark, as_on_a_cluster):
    joined_df = salted_join(make_skewed_df(spark), spark.range(10).toDF("key"), "key")
    hot_df = joined_df.withColumn("task", spark_partition_id()).filter("key = 0")
    assert hot_df.select("task").distinct().count() > 1


def test_rows_are_numbered_across_partitions(spark, as_on_a_cluster):
    numbered = with_global_row_number(spark.range(0, 1000, 1, 7), [desc("id")])
    assert len(numbered.inputFiles()) > 1
    assert collect_sorted_rows(numbered) == [(i, 1000 - i) for i in range(1000)]


def test_running_aggregates_span_time_buckets(spark):
    rng = random.Random(1)
    rows = [
        (key, time, rng.choice([None, 1, 5, -2]))
        for key in "ab"
        for time in range(0, 90, 3)
    ]
    value_col = col("value")
    result = with_running_aggregates(
        make_df(spark, "key string, time int, value int", rows),
        keys=["key"],
        order=["time"],
        section=expr("time div 7"),
        total=sum_before(value_col),
        highest=max_before(value_col),
        lowest=min_after(value_col),
    )
    expected = []
    for key, time, value in rows:
        preceding = [v for k, t, v in rows if k == key and t < time and v is not None]
        following = [v for k, t, v in rows if k == key and t > time and v is not None]
        expected.append(
            (
                key,
                time,
                value,
                sum(preceding),
                max(preceding, default=None),
                min(following, default=None),
            )
        )
    assert_same_rows(collect_sorted_rows(result), expected)


@pytest.mark.parametrize(
    "values",
    [
        [0.25],
        [0.1, 0.2, 0.3, 0.4],
        [0.0, 1.0, 1.0],
        [0.5 + step * 1e-15 for step in range(99)] + [1.0],
    ],
)
def test_exact_median_is_an_observed_value(spark, values):
    df = make_df(spark, "value double", [(value,) for value in values])
    assert exact_median(df, "value", 0.0, 1.0) == sorted(values)[(len(values) - 1) // 2]


def test_oversized_lsh_buckets_do_not_drop_pairs(spark):
    common_elements = [0, 1, 2, 3]
    duplicate_sets = {set_id: [*common_elements, 4] for set_id in range(12)}
    overlapping_sets = {
        set_id: [*common_elements, set_id] for set_id in range(100, 400)
    }
    isolated_pair = {set_id: range(900, 910) for set_id in (500, 501)}
    sets = duplicate_sets | overlapping_sets | isolated_pair
    members = make_df(
        spark,
        "owner int, element int",
        [(set_id, e) for set_id in sets for e in sets[set_id]],
    )
    pairs = find_similar_sets(materialize(members), 0.5, 5, block_size=30)
    expected = [(*pair, 5, 1.0) for pair in combinations(duplicate_sets, 2)] + [
        (500, 501, 10, 1.0)
    ]
    assert collect_sorted_rows(pairs) == expected


def test_similar_pairs_are_independent_of_block_size(spark):
    rng = random.Random(5)
    rows = [
        (set_id, element)
        for set_id in range(150)
        for element in rng.sample(range(12), 8)
    ]
    members = materialize(make_df(spark, "owner int, element int", rows))
    small_block_pairs, large_block_pairs = (
        collect_sorted_rows(find_similar_sets(members, 0.5, 5, 2, 1, size))
        for size in (7, 1000)
    )
    assert small_block_pairs == large_block_pairs != []


def test_page_rank_with_sharded_hub_and_dangling_nodes(spark):
    edges = [(0, node, node) for node in range(1, 12)] + [
        (1, 0, 2),
        (2, 0, 1),
        (2, 3, 5),
    ]
    adjacency = np.zeros((12, 12))
    for source, target, weight in edges:
        adjacency[source, target] = weight
    adjacency[adjacency.sum(axis=1) == 0] = 1
    scores = np.full(12, 1 / 12)
    for _ in range(3):
        scores = 0.15 / 12 + 0.85 * scores @ (
            adjacency / adjacency.sum(axis=1, keepdims=True)
        )
    edges_df = make_df(spark, "src int, dst int, weight bigint", edges)
    ranks = page_rank(edges_df, iterations=3, damping=0.85, links_per_shard=3)
    assert_same_rows(
        collect_sorted_rows(ranks, "node", "score"), enumerate(scores.tolist())
    )


def test_shortest_paths_break_ties_by_lowest_target_then_next_hop(spark):
    edges = [
        ("s", "a"),
        ("a", "t2"),
        ("s", "c"),
        ("s", "b"),
        ("b", "t1"),
        ("c", "t1"),
        ("t1", "x"),
    ]
    edges += [("far", "s"), ("s", "far"), ("loop", "x"), ("x", "loop")]
    targets = make_df(spark, "node string", [("t1",), ("t2",)])
    paths = nearest_targets(make_df(spark, "src string, dst string", edges), targets)
    assert collect_sorted_rows(paths.filter("steps > 1")) == [
        ("far", 3, "t1", "s"),
        ("s", 2, "t1", "b"),
    ]


def test_long_path_is_fully_traversed(spark):
    chain = spark.range(25).selectExpr("id AS src", "id + 1 AS dst")
    paths = nearest_targets(chain, make_df(spark, "node bigint", [(25,)]))
    assert collect_sorted_rows(paths.filter("node = 0")) == [(0, 25, 25, 1)]
    scratch_dirs = {file.rpartition("/")[0] for file in paths.inputFiles()}
    assert len(scratch_dirs) == paths.count() == 26


def test_connected_components_of_long_chains_and_star_graph(spark):
    shuffled_nodes = random.Random(4).sample(range(1000, 1300), 300)
    components = [list(range(300)), shuffled_nodes]
    edges = [edge for chain in components for edge in zip(chain, chain[1:])]
    components.append(list(range(2000, 2050)))
    edges += [(2025, node) for node in components[-1]]
    nodes_by_component = defaultdict(list)
    for node, component_id in collect_sorted_rows(
        connected_components(make_df(spark, "src int, dst int", edges))
    ):
        nodes_by_component[component_id].append(node)
    assert nodes_by_component == {min(nodes): sorted(nodes) for nodes in components}


@pytest.mark.parametrize(
    "edges, expected, passes",
    [
        ([], [], 0),
        ([(4, 4)], [], 0),
        ([(1, 2), (3, 1), (8, 9)], [(1, 1), (2, 1), (3, 1), (8, 8), (9, 8)], 1),
        ([(1, 3), (2, 3)], [(1, 1), (2, 1), (3, 1)], 2),
    ],
)
def test_connected_components_stops_on_convergence(spark, edges, expected, passes):
    with patch.object(graph, "_large_star", wraps=graph._large_star) as large_star_spy:
        result = connected_components(make_df(spark, "src int, dst int", edges))
    assert (
        collect_sorted_rows(result) == expected and large_star_spy.call_count == passes
    )
