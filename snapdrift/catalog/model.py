"""Shared constants, filters and joins for the raw catalogs.

Ids are unique only within a database, so every join key includes both the database id and an object
id. This also spreads even the largest database across all tasks. Any reference may dangle, because
catalogs are not read in a single transaction. The largest group ever collected is one object's
columns, indexes or constraints, which is bounded by the database server's limits.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    get,
    map_from_entries,
    min_by,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from snapdrift.functions.columns import ColumnOrName, as_column, entries, reused
from snapdrift.operators.joins import join_skewed, never_broadcast

OBJECT_KEY = ["db_id", "object_id"]
COLUMN_KEY = [*OBJECT_KEY, "column_id"]

TABLE, VIEW, PROCEDURE = "U", "V", "P"
SCALAR_FUNCTION = "FN"
INLINE_FUNCTION = "IF"
TABLE_FUNCTION = "TF"
TRIGGER, DATABASE_TRIGGER = "TR", "DT"
SCHEMA = "SC"
ALIAS_TYPE = "AT"
TABLE_TYPE = "TT"
SEQUENCE = "SO"
SYNONYM = "SN"
FOREIGN_KEY, CHECK = "F", "C"

FUNCTION_KINDS = (SCALAR_FUNCTION, INLINE_FUNCTION, TABLE_FUNCTION)
ROUTINE_KINDS = (PROCEDURE, *FUNCTION_KINDS)
TRIGGER_KINDS = (TRIGGER, DATABASE_TRIGGER)
MODULE_KINDS = (VIEW, *ROUTINE_KINDS, *TRIGGER_KINDS)
CATALOG_KINDS = (TABLE, VIEW, *ROUTINE_KINDS)

# Extended properties that have a special meaning to SQL Server tooling.
DESCRIPTION_PROPERTY = "MS_Description"
TOOL_SUPPORT_PROPERTY = "microsoft_database_tools_support"


@reused
def is_kind(*kinds: str) -> Column:
    """Return whether the object's `kind` is one of `kinds`."""
    return col("kind").isin(*kinds)


def _get_extended_property(name: str, column_id: Column | int) -> Column:
    matches = F.filter(
        "properties",
        lambda prop: (prop["column_id"] == column_id) & (prop["property_name"] == name),
    )
    return get(matches, 0)


def description(column_id: Column | int = 0) -> Column:
    """Return a column's description from `properties`, or the object's if `column_id` is 0."""
    return _get_extended_property(DESCRIPTION_PROPERTY, column_id)["property_value"]


@reused
def is_user_object() -> Column:
    """Return whether the object was neither shipped with the server nor created by its tools."""
    return (
        ~col("is_shipped") & _get_extended_property(TOOL_SUPPORT_PROPERTY, 0).isNull()
    )


def get_user_objects(objects: DataFrame, *kinds: str) -> DataFrame:
    """Return user objects of the given kinds, or all user objects if no kinds are given."""
    return (objects.filter(is_kind(*kinds)) if kinds else objects).filter(
        is_user_object()
    )


def alias_objects_for_join(
    objects: DataFrame, role: str, *extra_cols: ColumnOrName
) -> DataFrame:
    """Project objects for a join on `<role>_id`, exposing `<role>_schema` and `<role>_name`."""
    return never_broadcast(objects).select(
        "db_id",
        col("object_id").alias(f"{role}_id"),
        col("schema_name").alias(f"{role}_schema"),
        col("object_name").alias(f"{role}_name"),
        *extra_cols,
    )


def join_related_object(
    df: DataFrame, objects: DataFrame, role: str, how: str = "left"
) -> DataFrame:
    """Add the schema and name of the object referenced by each row's `<role>_id`."""
    return df.join(alias_objects_for_join(objects, role), ["db_id", f"{role}_id"], how)


def with_alias_base_type(columns: DataFrame, objects: DataFrame) -> DataFrame:
    """Add `alias_base`, the built-in type underlying a column's alias type, if known.

    Most columns have no alias type, so they bypass the join to avoid skew on the null join key.
    """
    alias_types = never_broadcast(objects.filter(col("base_type").isNotNull())).select(
        "db_id",
        col("object_id").alias("user_type_id"),
        col("base_type").alias("alias_base"),
    )
    has_alias = col("user_type_id").isNotNull()
    resolved = columns.filter(has_alias).join(
        alias_types, ["db_id", "user_type_id"], "left"
    )
    return columns.filter(~has_alias).unionByName(resolved, allowMissingColumns=True)


def filter_physical_indexes(indexes: DataFrame) -> DataFrame:
    """Filter out heaps, unnamed indexes and hypothetical indexes."""
    return indexes.filter(
        col("index_name").isNotNull()
        & (col("index_type") > 0)
        & ~col("is_hypothetical")
    )


def build_column_name_map(columns: DataFrame, role: str = "object") -> DataFrame:
    """Return one row per object (`<role>_id`) with a column id-to-name map (`<role>_columns`)."""
    name_map = map_from_entries(collect_list(struct("column_id", "column_name")))
    # Rename after aggregating so that all roles in a query plan reuse the same shuffle.
    maps_by_object = columns.groupBy(*OBJECT_KEY).agg(name_map)
    return never_broadcast(
        maps_by_object.toDF("db_id", f"{role}_id", f"{role}_columns")
    )


def with_index_columns(indexes: DataFrame, columns: DataFrame) -> DataFrame:
    """Resolve each index's entries to column names, skipping entries whose column is missing.

    Adds three arrays of entries, with `column_name` set on each entry: `key_columns` in key order,
    and `included_columns` and `all_columns` in entry order.
    """

    def add_column_name(entry: Column) -> Column:
        name = try_element_at("object_columns", entry["column_id"])
        return entry.withField("column_name", name)

    def compare_key_ordinals(left: Column, right: Column) -> Column:
        return left["key_ordinal"] - right["key_ordinal"]

    resolved = transform(sort_array(entries("index_columns")), add_column_name)
    return (
        indexes.join(build_column_name_map(columns), OBJECT_KEY, "left")
        .withColumn(
            "all_columns", F.filter(resolved, lambda e: e["column_name"].isNotNull())
        )
        .withColumns(
            {
                "key_columns": array_sort(
                    F.filter("all_columns", lambda e: e["key_ordinal"] > 0),
                    compare_key_ordinals,
                ),
                "included_columns": F.filter(
                    "all_columns", lambda e: e["is_included"] & (e["key_ordinal"] == 0)
                ),
            }
        )
        .drop("object_columns")
    )


def get_primary_keys(indexes: DataFrame, columns: DataFrame) -> DataFrame:
    """Return each object's primary `key_columns`, using the lowest `index_id` if it has several."""
    primary_keys = (
        filter_physical_indexes(indexes)
        .filter("is_primary_key")
        .groupBy(*OBJECT_KEY)
        .agg(min_by("index_columns", "index_id").alias("index_columns"))
    )
    return with_index_columns(primary_keys, columns).select(*OBJECT_KEY, "key_columns")


def foreign_keys(objects: DataFrame, parents: DataFrame | None = None) -> DataFrame:
    """Return the foreign keys of `parents` (default: user tables) whose referenced object exists.

    Adds the schema and name of both the `parent` and the `referenced` object.
    """
    parents = get_user_objects(objects, TABLE) if parents is None else parents
    fks = join_related_object(
        objects.filter(is_kind(FOREIGN_KEY)), objects, "referenced", "inner"
    )
    return join_related_object(fks, parents, "parent", "inner")


def with_key_column_names(fks: DataFrame, columns: DataFrame) -> DataFrame:
    """Add the `parent_columns` and `referenced_columns` arrays to foreign keys.

    Both hold column names in key order, with null for any missing column.
    """
    column_pairs = sort_array(entries("fk_columns"))

    def lookup_names(role: str, column_ids: Column) -> Column:
        return transform(
            column_ids, lambda column_id: try_element_at(f"{role}_columns", column_id)
        )

    referenced_names = build_column_name_map(columns, "referenced")
    return (
        join_skewed(fks, referenced_names, ["db_id", "referenced_id"], "left")
        .join(build_column_name_map(columns, "parent"), ["db_id", "parent_id"], "left")
        .withColumns(
            {
                "parent_columns": lookup_names("parent", column_pairs["column_id"]),
                "referenced_columns": lookup_names(
                    "referenced", column_pairs["referenced_column_id"]
                ),
            }
        )
    )


def checks(objects: DataFrame) -> DataFrame:
    """Return check constraints on user tables and table types, with parent schema, name and kind."""
    parents = get_user_objects(objects, TABLE, TABLE_TYPE)
    return objects.filter(is_kind(CHECK)).join(
        alias_objects_for_join(parents, "parent", col("kind").alias("parent_kind")),
        ["db_id", "parent_id"],
    )


def null_if_system_named(
    name: ColumnOrName, flag: ColumnOrName = "is_system_named"
) -> Column:
    """Return `name`, or null if it is system-generated, since such names differ between copies."""
    return when(~as_column(flag), as_column(name))
