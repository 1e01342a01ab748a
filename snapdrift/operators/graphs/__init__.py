"""Cycle detection, levels and reachability for many directed graphs at once.

Edges are rows of `graph`, `src` and `dst`, all bigint. Most graphs are tiny and a few are huge,
so edges are counted per graph first. Linear-time algorithms run in a single task for graphs with
at most `task_edges` edges. Everything else uses iterative joins and stays distributed.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from snapdrift.operators.graphs import by_joins, in_task
from snapdrift.sources.scratch import materialize

MAX_TASK_EDGES = 50_000


def _dispatch_by_size(
    edges: DataFrame,
    task_edges: int,
    solve_small: Callable[[DataFrame], DataFrame],
    solve_large: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    edges = materialize(edges.select("graph", "src", "dst").distinct())
    large_graphs = edges.groupBy("graph").count().filter(col("count") > task_edges)
    if large_graphs.isEmpty():
        return solve_small(edges)
    large_graphs = materialize(large_graphs)
    small_results = solve_small(edges.join(large_graphs, "graph", "left_anti"))
    large_results = solve_large(
        materialize(edges.join(large_graphs, "graph", "left_semi"))
    )
    return small_results.unionByName(large_results)


def strongly_connected_components(
    edges: DataFrame, task_edges: int = MAX_TASK_EDGES
) -> DataFrame:
    """Label each `node` that has an edge with its `component`: the lowest node id in its SCC."""
    return _dispatch_by_size(
        edges, task_edges, in_task.strong_components, by_joins.strong_components
    )


def compute_layers(edges: DataFrame, task_edges: int = MAX_TASK_EDGES) -> DataFrame:
    """Return the SCC (`component`), `level` and `cluster` of each `node` that has an edge.

    The level is the length of the longest path from the node using only edges outside any cycle.
    The cluster is the lowest node id in its weakly connected component.
    """
    return _dispatch_by_size(edges, task_edges, in_task.layers, by_joins.layers)


def reach(edges: DataFrame) -> DataFrame:
    """Return `n_direct`, `n_total` and `max_distance` for each `node` that reaches other nodes.

    Even a small graph can have quadratically many paths, so this always uses iterative joins.
    """
    non_loop_edges = edges.select("graph", "src", "dst").filter(
        col("src") != col("dst")
    )
    return by_joins.reach(materialize(non_loop_edges.distinct()))
