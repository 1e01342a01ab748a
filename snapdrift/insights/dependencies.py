"""Dependency graph analysis of database objects."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    explode,
    lit,
    lower,
    regexp_extract_all,
)

from snapdrift.catalog import model
from snapdrift.catalog.model import OBJECT_KEY
from snapdrift.functions.columns import or_zero
from snapdrift.functions.names import QUOTED_IDENTIFIER_PATTERN, qualified
from snapdrift.operators import graphs
from snapdrift.operators.joins import join_skewed, never_broadcast
from snapdrift.sources.scratch import materialize

# The lookahead allows overlapping matches, such as both pairs in `[db].[dbo].[Truck]`.
_QUALIFIED_NAME_PATTERN = (
    rf"(?=({QUOTED_IDENTIFIER_PATTERN}\.{QUOTED_IDENTIFIER_PATTERN}))\["
)


def _to_edges(df: DataFrame, src: str, dst: str) -> DataFrame:
    return df.select("db_id", src, dst).toDF("graph", "src", "dst")


def _rename_to_object_key(node_metrics: DataFrame) -> DataFrame:
    return node_metrics.withColumnsRenamed({"graph": "db_id", "node": "object_id"})


def get_foreign_key_edges(objects: DataFrame) -> DataFrame:
    """Return the foreign keys between user tables, including disabled ones."""
    tables = never_broadcast(
        model.get_user_objects(objects, model.TABLE).select(*OBJECT_KEY)
    )
    fk_edges = objects.filter(model.is_kind(model.FOREIGN_KEY))
    for endpoint in ("parent_id", "referenced_id"):
        fk_edges = fk_edges.join(
            tables.toDF("db_id", endpoint), ["db_id", endpoint], "left_semi"
        )
    return fk_edges.select(
        "db_id", col("object_id").alias("fk_id"), "parent_id", "referenced_id"
    )


def _filter_cycle_edges(fk_edges: DataFrame, components: DataFrame) -> DataFrame:
    """Keep edges whose tables are in the same component, and add that component as `group_id`."""
    groups = never_broadcast(components.select("graph", "node", "component"))
    return fk_edges.join(
        groups.toDF("db_id", "parent_id", "group_id"), ["db_id", "parent_id"]
    ).join(
        groups.toDF("db_id", "referenced_id", "group_id"),
        ["db_id", "referenced_id", "group_id"],
    )


def find_cyclic_edges(
    objects: DataFrame, max_task_edges: int = graphs.MAX_TASK_EDGES
) -> DataFrame:
    """Find foreign keys that are part of a cycle.

    `group_id` is the lowest table id in the strongly connected component; `n_tables` is its size.
    """
    fk_edges = get_foreign_key_edges(objects)
    edges = _to_edges(fk_edges, "parent_id", "referenced_id")
    components = materialize(
        graphs.strongly_connected_components(edges, max_task_edges)
    )
    sizes = (
        components.groupBy("graph", "component")
        .count()
        .toDF("db_id", "group_id", "n_tables")
    )
    cyclic = join_skewed(
        _filter_cycle_edges(fk_edges, components), sizes, ["db_id", "group_id"]
    )
    return cyclic.select(*fk_edges.columns, "group_id", "n_tables")


def compute_load_levels(
    objects: DataFrame, max_task_edges: int = graphs.MAX_TASK_EDGES
) -> DataFrame:
    """Compute each user table's topological load level, deferred foreign key count and cluster."""
    fk_edges = materialize(get_foreign_key_edges(objects))
    layers = materialize(
        graphs.compute_layers(
            _to_edges(fk_edges, "parent_id", "referenced_id"), max_task_edges
        )
    )
    deferred = (
        _filter_cycle_edges(fk_edges, layers).groupBy("db_id", "parent_id").count()
    )
    return (
        model.get_user_objects(objects, model.TABLE)
        .join(never_broadcast(_rename_to_object_key(layers)), OBJECT_KEY, "left")
        .join(
            never_broadcast(deferred.toDF(*OBJECT_KEY, "n_deferred")),
            OBJECT_KEY,
            "left",
        )
        .select(
            *OBJECT_KEY,
            or_zero("level").alias("load_level"),
            or_zero("n_deferred").alias("n_deferred"),
            coalesce("cluster", "object_id").alias("cluster_id"),
        )
    )


def find_module_references(objects: DataFrame) -> DataFrame:
    """Find `[schema].[name]` references from a module (`user_id`) to a table or module (`used_id`).

    Each definition is scanned once for all quoted names, which are then resolved by an equi-join.
    """
    referenced_names = regexp_extract_all(
        lower("definition"), lit(_QUALIFIED_NAME_PATTERN), 1
    )
    references = model.get_user_objects(objects, *model.MODULE_KINDS).select(
        "db_id",
        col("object_id").alias("user_id"),
        explode(array_distinct(referenced_names)).alias("name"),
    )
    object_names = model.get_user_objects(
        objects, model.TABLE, *model.MODULE_KINDS
    ).select(
        "db_id", col("object_id").alias("used_id"), lower(qualified()).alias("name")
    )
    return references.join(object_names, ["db_id", "name"]).drop("name")


def compute_change_impact(objects: DataFrame) -> DataFrame:
    """Count the direct and transitive dependents of each table and module, with their max depth."""
    reachability = graphs.reach(
        _to_edges(find_module_references(objects), "used_id", "user_id")
    )
    metric_cols = ("n_direct", "n_total", "max_distance")
    return (
        model.get_user_objects(objects, model.TABLE, *model.MODULE_KINDS)
        .join(_rename_to_object_key(reachability), OBJECT_KEY, "left")
        .select(*OBJECT_KEY, *(or_zero(name).alias(name) for name in metric_cols))
    )
