"""Test the generic operators against brute-force reference results on skewed inputs."""

import itertools
import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    lit,
    nullif,
    row_number,
    spark_partition_id,
    when,
)

from snapdrift.operators import (
    diff,
    graphs,
    joins,
    masking,
    merge,
    ordering,
    similarity,
)
from snapdrift.operators.graphs import by_joins
from snapdrift.sources.scratch import materialize
from tests.support import assert_rows_equal


def make_group_window():
    return Window.partitionBy("key").orderBy(desc("id"))


@pytest.fixture
def lopsided(spark, many_partitions):
    """Return a skewed DataFrame where two thirds of the rows share a key and some keys are null."""
    key = when(col("id") % 3 > 0, 0).otherwise(nullif(col("id") % 11, lit(5)))
    return spark.range(900, numPartitions=9).select(
        "id", key.alias("key"), nullif(col("id") % 7, lit(3)).alias("value")
    )


def test_number_rows_matches_row_number_window(lopsided):
    numbered_df = ordering.number_rows(lopsided, [desc("id")], ["key"])
    assert_rows_equal(
        numbered_df,
        lopsided.withColumn("row_no", row_number().over(make_group_window())),
    )


def test_number_rows_without_groups_is_consecutive_across_ties(lopsided):
    numbered_rows = (
        ordering.number_rows(lopsided, ["key"], keep=["key"])
        .orderBy("row_no")
        .collect()
    )
    assert [row.row_no for row in numbered_rows] == list(range(1, 901))
    assert [row.key for row in numbered_rows] == [
        row.key for row in lopsided.orderBy("key").collect()
    ]


def test_number_rows_handles_empty_input(lopsided):
    assert ordering.number_rows(lopsided.filter("id < 0"), ["id"], ["key"]).isEmpty()


def test_sort_evenly_splits_hot_key_across_partitions(lopsided):
    sorted_df = ordering.sort_evenly(lopsided.select("key"), ["key"])
    partition_sizes = sorted_df.groupBy(spark_partition_id()).count()
    assert partition_sizes.agg(F.max("count")).first()[0] < 300


@pytest.mark.parametrize("aggregate", [F.sum, F.min])
def test_aggregate_preceding_matches_window_aggregate(lopsided, aggregate):
    order_by = [desc("id")]
    running_df = ordering.aggregate_preceding(
        lopsided, order_by, ["key"], "value", aggregate, "x"
    )
    window = make_group_window().rowsBetween(Window.unboundedPreceding, -1)
    assert_rows_equal(
        running_df, lopsided.withColumn("x", aggregate("value").over(window))
    )


def test_collect_preceding_values_spans_block_boundaries(lopsided, monkeypatch):
    monkeypatch.setattr(ordering, "BLOCK_ROWS", 6)
    result_df = ordering.collect_preceding_values(
        lopsided, [desc("id")], ["key"], "value", 4, "x"
    )
    expected = collect_list("value").over(make_group_window().rowsBetween(-4, -1))
    assert_rows_equal(result_df, lopsided.withColumn("x", expected))


def test_join_many_to_many_matches_inner_join(lopsided, monkeypatch):
    monkeypatch.setattr(joins, "TILE_ROWS", 10)
    left = lopsided.filter("id < 90").select("key", "id")
    right = lopsided.filter("id < 120").select("key", "value")
    assert_rows_equal(
        joins.join_many_to_many(left, right, ["key"]), left.join(right, "key")
    )


@pytest.mark.parametrize("words", [1, 1024], ids=["saturated", "sparse"])
def test_bloom_filter_joins_are_exact(lopsided, monkeypatch, words):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    on = ["id", "key"]
    small_df = lopsided.filter("id % 9 = 0").select(*on)
    assert_rows_equal(
        joins.join_few(lopsided, small_df, on), lopsided.join(small_df, on)
    )
    assert_rows_equal(
        joins.bloom_anti_join(lopsided, small_df, on),
        lopsided.join(small_df, on, "left_anti"),
    )


def test_joins_match_int_and_bigint_keys(lopsided):
    int_keys_df = lopsided.filter("id < 20").select(col("id").cast("int"))
    for join in (joins.join_skewed, joins.join_few):
        assert_rows_equal(
            join(lopsided, int_keys_df, ["id"]), lopsided.filter("id < 20")
        )


def bfs_distances(edges: set[tuple], start: int) -> dict[int, int]:
    distances, frontier = {start: 0}, {start}
    for distance in itertools.count(1):
        frontier = {dst for src, dst in edges if src in frontier} - set(distances)
        if not frontier:
            return distances
        distances |= dict.fromkeys(frontier, distance)


@pytest.fixture(scope="module")
def sample_graphs() -> dict[int, set[tuple]]:
    rng = random.Random(0)
    random_graphs = {
        graph: {(rng.randint(-5, 14), rng.randint(-5, 14)) for _ in range(4 * graph)}
        for graph in range(1, 11)
    }
    chain = {(node, node + 1) for node in range(70)}
    back_edges = {(node + 1, node) for node in range(0, 70, 2)}
    return random_graphs | {
        11: chain,
        12: chain | {(70, 0)},
        13: chain | back_edges,
        14: {(0, 0)},
    }


def create_edges_df(spark, edges_by_graph):
    rows = [(graph, *edge) for graph, edges in edges_by_graph.items() for edge in edges]
    return spark.createDataFrame(
        rows + rows[:5], "graph bigint, src bigint, dst bigint"
    )


PARAMETRIZE_GRAPH_METHODS = pytest.mark.parametrize(
    "task_edges", [1000, 6], ids=["in_task", "mostly_by_joins"]
)


@PARAMETRIZE_GRAPH_METHODS
def test_graph_layers(spark, sample_graphs, task_edges):
    expected = []
    for graph, edges in sample_graphs.items():
        nodes = set(itertools.chain(*edges))
        reachable = {node: bfs_distances(edges, node) for node in nodes}
        acyclic_edges = [(src, dst) for src, dst in edges if src not in reachable[dst]]
        levels = dict.fromkeys(nodes, 0)
        for _, (src, dst) in itertools.product(nodes, acyclic_edges):
            levels[src] = max(levels[src], levels[dst] + 1)
        undirected_edges = edges | {(dst, src) for src, dst in edges}
        for node in nodes:
            component = min(
                other for other in reachable[node] if node in reachable[other]
            )
            expected.append(
                (
                    graph,
                    node,
                    component,
                    levels[node],
                    min(bfs_distances(undirected_edges, node)),
                )
            )
    assert_rows_equal(
        graphs.compute_layers(create_edges_df(spark, sample_graphs), task_edges),
        expected,
    )


def test_graph_reachability(spark, sample_graphs):
    expected = [
        (graph, node, distances.count(1), len(distances) - 1, max(distances))
        for graph, edges in sample_graphs.items()
        for node in {src for src, dst in edges if src != dst}
        for distances in [list(bfs_distances(edges, node).values())]
    ]
    assert_rows_equal(graphs.reach(create_edges_df(spark, sample_graphs)), expected)


def test_reachability_on_long_chain_is_distributed_across_tasks(spark):
    reach_df = graphs.reach(
        create_edges_df(spark, {1: [(node, node + 1) for node in range(1_000)]})
    )
    assert "InArrow" not in reach_df._jdf.queryExecution().executedPlan().toString()
    assert_rows_equal(
        reach_df, [(1, node, 1, 1_000 - node, 1_000 - node) for node in range(1_000)]
    )


def test_scc_on_long_bidirectional_chain_converges_in_few_steps(spark, monkeypatch):
    steps = []
    monkeypatch.setattr(
        by_joins, "materialize", lambda df: steps.append(df) or materialize(df)
    )
    chain = {
        edge for node in range(500) for edge in ((node, node + 1), (node + 1, node))
    }
    components = graphs.strongly_connected_components(
        create_edges_df(spark, {1: chain}), task_edges=1
    )
    assert_rows_equal(components.groupBy("component").count(), [(0, 501)])
    assert len(steps) < 20


def jaccard_similarity(left, right) -> float:
    return len(set(left) & set(right)) / max(len(set(left) | set(right)), 1)


@pytest.mark.parametrize("threshold", [0.3, 0.5])
def test_find_best_matches_agrees_with_brute_force(spark, threshold):
    rng = random.Random(0)

    def generate_rows(prefix: str) -> list[tuple]:
        def sample_tokens() -> list[int]:
            common_tokens = rng.sample(range(5), rng.randint(0, 4))
            return common_tokens + rng.sample(range(5, 120), rng.randint(0, 4))

        return [
            (f"{prefix}{index}", rng.choice("aab"), sample_tokens())
            for index in range(300)
        ]

    left = generate_rows("l")
    right = generate_rows("r")
    expected = []
    for left_id, block, tokens in left:
        neg_score, right_id = min(
            (-jaccard_similarity(tokens, r[2]), r[0]) for r in right if r[1] == block
        )
        if -neg_score >= threshold:
            expected.append((left_id, right_id, -neg_score))
    dfs = (
        spark.createDataFrame(rows, "id string, block string, tokens array<bigint>")
        for rows in (left, right)
    )
    assert_rows_equal(similarity.find_best_matches(*dfs, threshold), expected)


def test_find_similar_pairs_has_no_false_positives_and_high_recall(spark):
    rng = random.Random(0)
    base_sets = [rng.sample(range(400), 12) for _ in range(40)]
    token_sets = [
        rng.sample(base_set, rng.randint(8, 12))
        for base_set in base_sets
        for _ in range(4)
    ]
    token_sets += [base_sets[0]] * 30 + [[1, 2]] * 2
    token_rows = [
        (index, token)
        for index, tokens in enumerate(token_sets)
        for token in tokens * 2
    ]

    pairs_df = similarity.find_similar_pairs(
        spark.createDataFrame(token_rows, "id int, token int"), 0.6, 5
    )

    actual = [tuple(row) for row in pairs_df.collect()]
    expected = {
        (a, b, jaccard_similarity(token_sets[a], token_sets[b]))
        for a, b in itertools.combinations(range(len(token_sets) - 2), 2)
        if jaccard_similarity(token_sets[a], token_sets[b]) >= 0.6
    }
    assert len(actual) == len(set(actual))
    assert {pair for pair in expected if pair[2] == 1} <= set(actual) <= expected
    assert len(actual) >= 0.99 * len(expected)


@pytest.mark.parametrize(
    ("policy", "arguments", "matched"),
    [
        (merge.merge_insert_only, [], [("A", 1, "old"), ("b", 2, "old")]),
        (merge.merge_keep_values, [["value"]], [("A", 1, None), ("b", 2, "new")]),
        (
            merge.merge_if_changed,
            ["value", ["note"]],
            [("A", None, None), ("b", 2, "old")],
        ),
        (merge.merge_overwrite, [["value"]], [("A", None, "old"), ("b", 2, "old")]),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_merge_applies_policy_and_is_idempotent(spark, policy, arguments, matched):
    schema = "name string, value int, note string"
    target = spark.createDataFrame(
        [("A", 1, "old"), ("b", 2, "old"), ("c", 3, None)], schema
    )
    source_rows = [
        ("a", None, None),
        ("B", 2, "new"),
        ("D", 4, "new"),
        (None, 5, "placeholder"),
    ]
    source = spark.createDataFrame(source_rows, schema)
    merged_df = policy(target, source, ["name"], *arguments).drop("change")
    assert_rows_equal(merged_df, [*matched, ("c", 3, None), ("D", 4, "new")])
    assert_rows_equal(
        policy(merged_df, source, ["name"], *arguments).drop("change"), merged_df
    )


def test_diff_by_key_handles_null_nan_and_signed_zero(spark):
    schema = "id int, `a.b` double, text string"
    before = [
        (None, math.nan, None),
        (1, -0.0, ""),
        (2, None, ""),
        (3, 1.0, "x"),
        (4, 1.0, "x"),
    ]
    after = [(None, math.nan, None), (1, 0.0, ""), (2, math.nan, None), (5, 1.0, "x")]
    dfs = (
        spark.createDataFrame(rows + [before[-1]], schema) for rows in (before, after)
    )
    assert_rows_equal(
        diff.diff_by_key(*dfs, ["id"]),
        [
            (2, "changed", "a.b,text"),
            (3, "removed", None),
            (4, "ambiguous", None),
            (5, "added", None),
        ],
    )


def test_mask_columns_masks_nulls_and_rejects_unknown_columns(spark):
    schema = "id int, name string, pay double, pin string"
    df = spark.createDataFrame([(1, None, 2.5, "x")], schema)
    masked_df = masking.mask_columns(df, mask=["NAME", "pay", "pin"], exclude=["Pin"])
    assert_rows_equal(masked_df, [(1, "***", None)])
    with pytest.raises(ValueError, match="nmae"):
        masking.mask_columns(df, mask=["nmae"])
