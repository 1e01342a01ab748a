"""In-memory graph algorithms for graphs that are known to fit in a single task."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from snapdrift.functions.workers import register_pickle_by_value

register_pickle_by_value(__name__)

Edges = list[tuple[int, int]]
Successors = dict[int, list[int]]


def _build_adjacency_list(edges: Edges) -> Successors:
    successors: Successors = {node: [] for edge in edges for node in edge}
    for src, dst in edges:
        successors[src].append(dst)
    return successors


def _postorder(
    roots: Iterable[int], successors: Successors, visited: set[int]
) -> Iterator[int]:
    stack = [(None, iter(roots))]
    while stack:
        node, pending = stack[-1]
        child = next(
            (candidate for candidate in pending if candidate not in visited), None
        )
        if child is not None:
            visited.add(child)
            stack.append((child, iter(successors[child])))
        else:
            stack.pop()
            if node is not None:
                yield node


def _kosaraju_components(edges: Edges) -> dict[int, int]:
    """Find SCCs with Kosaraju's algorithm: search the reversed graph in reverse DFS postorder."""
    forward = _build_adjacency_list(edges)
    backward = _build_adjacency_list([(dst, src) for src, dst in edges])
    component: dict[int, int] = {}
    visited: set[int] = set()
    for root in reversed(list(_postorder(forward, forward, set()))):
        members = list(_postorder([root], backward, visited))
        component.update(dict.fromkeys(members, min(members, default=root)))
    return component


def _compute_layers(edges: Edges) -> Iterator[tuple]:
    component = _kosaraju_components(edges)
    cluster = _kosaraju_components(edges + [(dst, src) for src, dst in edges])
    dag = _build_adjacency_list(
        [edge for edge in edges if component[edge[0]] != component[edge[1]]]
    )
    level = dict.fromkeys(component, 0)
    for node in _postorder(dag, dag, set()):
        level[node] = max((level[dst] + 1 for dst in dag[node]), default=0)
    return ((node, component[node], level[node], cluster[node]) for node in component)


def _apply_per_graph(
    edges: DataFrame, solve: Callable[[Edges], Iterable[tuple]], metrics_ddl: str
) -> DataFrame:
    schema = StructType.fromDDL(f"graph bigint, node bigint, {metrics_ddl}")
    arrow_schema = to_arrow_schema(schema)

    def solve_graph(table: pa.Table) -> pa.Table:
        graph_id = table["graph"][0].as_py()
        edge_list = list(zip(table["src"].to_pylist(), table["dst"].to_pylist()))
        return pa.table(
            list(zip(*((graph_id, *row) for row in solve(edge_list)))),
            schema=arrow_schema,
        )

    return edges.groupBy("graph").applyInArrow(solve_graph, schema)


def strong_components(edges: DataFrame) -> DataFrame:
    """Return each node's strongly connected component."""
    return _apply_per_graph(
        edges,
        lambda edge_list: _kosaraju_components(edge_list).items(),
        "component bigint",
    )


def layers(edges: DataFrame) -> DataFrame:
    """Return each node's component, level and cluster."""
    return _apply_per_graph(
        edges, _compute_layers, "component bigint, level int, cluster bigint"
    )
