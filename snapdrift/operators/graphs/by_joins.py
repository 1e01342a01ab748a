"""Graph algorithms implemented with iterative joins, for graphs of any size.

Each iteration is materialized to shared storage, which truncates lineage and survives executor
loss. Nodes follow shortcuts from earlier iterations as well as edges (pointer jumping), so a long
chain needs far fewer iterations than it has edges.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    when,
    xxhash64,
)

from snapdrift.functions.columns import or_zero
from snapdrift.operators.joins import (
    join_many_to_many,
    join_skewed,
    never_broadcast,
    union_all,
)
from snapdrift.session import run_concurrently
from snapdrift.sources.scratch import materialize

# BFS advances one hop per iteration up to this depth, which is cheapest for typical shallow
# graphs, and then doubles its depth on each iteration.
SINGLE_STEPS = 8


def _reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.withColumns({"src": col("dst"), "dst": col("src")})


def _distinct_nodes(edges: DataFrame) -> DataFrame:
    return edges.select("graph", explode(array("src", "dst")).alias("node")).distinct()


def _edge_struct(src: Column, dst: Column) -> Column:
    return struct(src.alias("src"), dst.alias("dst"))


def _join_node_attribute(edges: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    """Join a node attribute onto each edge, as `src_<column>` and `dst_<column>`."""
    for endpoint in ("src", "dst"):
        values = nodes.select("graph", "node", column).toDF(
            "graph", endpoint, f"{endpoint}_{column}"
        )
        edges = edges.join(never_broadcast(values), ["graph", endpoint])
    return edges


def _find_leaders(edges: DataFrame) -> DataFrame:
    """Return each node's leader `pair`: its minimum-hash descendant and ancestor, itself included.

    Ranking by hash instead of id keeps shortcuts long when ids increase along a chain. The previous
    pair is also used as a shortcut, so a better leader propagates back to the former leader.
    """
    node = col("node")

    def leader_pair(descendant: Column, ancestor: Column) -> Column:
        return struct(descendant.alias("ahead"), ancestor.alias("behind"))

    def min_by_hash(leader: str) -> Column:
        return min_by(leader, when(col(leader).isNotNull(), xxhash64(leader)))

    shortcuts = array(
        *(
            _edge_struct(node, col(f"{pair_col}.ahead"))
            for pair_col in ("pair", "before")
        ),
        *(
            _edge_struct(col(f"{pair_col}.behind"), node)
            for pair_col in ("pair", "before")
        ),
    )
    initial_pair = leader_pair(node, node)
    state = materialize(
        _distinct_nodes(edges).withColumns(
            {"pair": initial_pair, "before": initial_pair}
        )
    )
    while True:
        current = state.select("graph", "node", "pair")
        hops = edges.union(state.select("graph", inline(array_distinct(shortcuts))))
        senders = never_broadcast(current)
        messages = [
            hops.join(
                senders.withColumnRenamed("node", sender), ["graph", sender]
            ).select("graph", col(receiver).alias("node"), f"pair.{leader}")
            for receiver, sender, leader in (
                ("src", "dst", "ahead"),
                ("dst", "src", "behind"),
            )
        ]
        self_messages = current.select(
            "graph", "node", "pair.*", col("pair").alias("before")
        )
        state = materialize(
            union_all([self_messages, *messages])
            .groupBy("graph", "node")
            .agg(
                leader_pair(min_by_hash("ahead"), min_by_hash("behind")).alias("pair"),
                F.max("before").alias("before"),
            )
        )
        if state.filter(col("pair") != col("before")).isEmpty():
            return state.drop("before")


def strong_components(edges: DataFrame) -> DataFrame:
    """Return each node's strongly connected component.

    A node whose two leaders match is in the same component as that leader. An edge whose endpoints
    have different leaders is not on any cycle, and is dropped before the next iteration.
    """
    nodes = _distinct_nodes(edges)
    leaders_match = col("pair.ahead") == col("pair.behind")
    resolved = []
    while not resolved or not edges.isEmpty():
        leaders = _find_leaders(edges)
        resolved.append(
            leaders.filter(leaders_match).select("graph", "node", "pair.ahead")
        )
        edges = materialize(
            _join_node_attribute(edges, leaders.filter(~leaders_match), "pair")
            .filter(col("src_pair") == col("dst_pair"))
            .select("graph", "src", "dst")
        )
    members = union_all(resolved)
    min_node_ids = members.groupBy("graph", "ahead").agg(F.min("node").alias("lowest"))
    labelled = join_skewed(members, never_broadcast(min_node_ids), ["graph", "ahead"])
    return nodes.join(never_broadcast(labelled), ["graph", "node"], "left").select(
        "graph", "node", coalesce("lowest", "node").alias("component")
    )


def _longest_paths(edges: DataFrame) -> DataFrame:
    """Return the length (`level`) and last node (`end`) of each node's longest path in a DAG."""
    initial_state = _distinct_nodes(edges).withColumns(
        {"end": col("node"), "level": lit(0)}
    )
    state = materialize(initial_state)
    while True:
        current = state.select("graph", "node", "end", "level")
        shortcuts = current.toDF("graph", "src", "dst", "length")
        hops = edges.withColumn("length", lit(1)).unionByName(shortcuts)
        senders = never_broadcast(current.withColumnRenamed("node", "dst"))
        messages = hops.join(senders, ["graph", "dst"]).select(
            "graph",
            col("src").alias("node"),
            "end",
            (col("length") + col("level")).alias("level"),
        )
        candidates = union_all([messages, current.withColumn("before", col("level"))])
        state = materialize(
            candidates.groupBy("graph", "node").agg(
                max_by("end", "level").alias("end"),
                F.max("level").alias("level"),
                F.max("before").alias("before"),
            )
        )
        if state.filter(col("level") != col("before")).isEmpty():
            return state.drop("before")


def _weakly_connected_components(edges: DataFrame) -> DataFrame:
    undirected_edges = edges.unionByName(_reverse_edges(edges))
    return strong_components(undirected_edges).withColumnRenamed("component", "cluster")


def _levels(edges: DataFrame) -> DataFrame:
    components = materialize(strong_components(edges))
    acyclic_edges = materialize(
        _join_node_attribute(edges, components, "component")
        .filter(col("src_component") != col("dst_component"))
        .select("graph", "src", "dst")
    )
    paths = never_broadcast(_longest_paths(acyclic_edges))
    return components.join(paths, ["graph", "node"], "left").select(
        "graph", "node", "component", or_zero("level").alias("level")
    )


def layers(edges: DataFrame) -> DataFrame:
    """Return each node's component, level and cluster."""
    levels, clusters = run_concurrently(
        edges.sparkSession,
        lambda: _levels(edges),
        lambda: _weakly_connected_components(edges),
    )
    return levels.join(never_broadcast(clusters), ["graph", "node"])


def reach(edges: DataFrame) -> DataFrame:
    """Count the nodes reachable from each node, using a breadth-first search from all at once."""
    direct_paths = edges.withColumn("distance", lit(1))
    path_dfs, depth = [direct_paths], 1
    while not (frontier := path_dfs[-1].filter(col("distance") == depth)).isEmpty():
        visited = union_all(path_dfs)
        extensions, stride = (
            (direct_paths, 1) if depth < SINGLE_STEPS else (visited, depth)
        )
        frontier_paths = frontier.select("graph", "src", col("dst").alias("via"))
        new_paths = (
            join_many_to_many(
                frontier_paths,
                extensions.withColumnRenamed("src", "via"),
                ["graph", "via"],
            )
            .filter(col("src") != col("dst"))
            .groupBy("graph", "src", "dst")
            .agg((F.min("distance") + depth).alias("distance"))
            .join(visited, ["graph", "src", "dst"], "left_anti")
        )
        path_dfs.append(materialize(new_paths))
        depth += stride
    return (
        union_all(path_dfs)
        .groupBy("graph", col("src").alias("node"))
        .agg(
            count_if(col("distance") == 1).alias("n_direct"),
            count("*").alias("n_total"),
            F.max("distance").alias("max_distance"),
        )
    )
