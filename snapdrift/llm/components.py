"""Join-based connected components for skewed graphs, where a node may have a third of all edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, least

from snapdrift.operators.joins import join_skewed
from snapdrift.sources.scratch import materialize


def _reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.select(col("root").alias("node"), col("node").alias("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node points to a single root, and that no root has an outgoing edge."""
    assignments = edges.unionByName(edges.select(col("root").alias("node"), "root"))
    conflicts = assignments.groupBy("node").agg(
        (F.min("root") != F.max("root")).alias("is_disputed")
    )
    return conflicts.filter("is_disputed").isEmpty()


def _with_min_neighbour(edges: DataFrame, adjacency: DataFrame) -> DataFrame:
    min_neighbours = adjacency.groupBy("node").agg(
        F.min(least("node", "root")).alias("least")
    )
    return join_skewed(edges, min_neighbours, "node")


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Run one large-star step and one small-star step.

    These link a node's larger and then its smaller neighbours to the minimum of its neighbourhood.
    """
    symmetric_edges = edges.unionByName(_reverse_edges(edges))
    larger_neighbours = _with_min_neighbour(
        symmetric_edges.filter(col("root") > col("node")), symmetric_edges
    )
    large_star = larger_neighbours.select(
        col("root").alias("node"), col("least").alias("root")
    ).distinct()
    return (
        _with_min_neighbour(large_star, large_star)
        .select(
            explode(array("node", "root")).alias("node"), col("least").alias("root")
        )
        .filter(col("node") != col("root"))
        .distinct()
    )


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Reduce undirected edges (`node`, `root`) to one row per node, with its component's root.

    The roots themselves have no row. This alternates the large-star and small-star steps of Kiveris
    et al. (2014), which never increase the edge count and halve the length of a path each round.
    """
    edges = materialize(edges.filter(col("node") != col("root")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_contract_edges(edges))
    return edges
