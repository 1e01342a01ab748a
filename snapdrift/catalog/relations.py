"""Normalize the raw catalogs into relations of user objects, with ids resolved to names."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    inline,
    lit,
    row_number,
    struct,
    transform,
    when,
)

from snapdrift.catalog import model
from snapdrift.catalog.model import COLUMN_KEY, OBJECT_KEY, is_kind, get_user_objects
from snapdrift.functions.names import (
    TYPE_FIELDS,
    comma_list,
    dotted,
    quoted,
    quoted_list,
    type_text,
)
from snapdrift.functions.text import text_if
from snapdrift.operators.joins import never_broadcast, union_all
from snapdrift.sources.scratch import materialize


class Relation(NamedTuple):
    """A DataFrame and the key columns that uniquely identify a row within a database."""

    rows: DataFrame
    key: list[str]


def key_list() -> Column:
    """Format an index's key columns as `[a] ASC, [b] DESC`, or return null if it has none."""

    def format_key_column(entry: Column) -> Column:
        direction = text_if(entry["is_descending"], " DESC", " ASC")
        return concat(quoted(entry["column_name"]), direction)

    return comma_list(transform("key_columns", format_key_column))


def build_object_rows(objects: DataFrame) -> DataFrame:
    """Return tables and modules with their parent, history table, SET options and trigger state."""
    df = get_user_objects(objects, model.TABLE, *model.MODULE_KINDS)
    df = model.join_related_object(
        model.join_related_object(df, objects, "parent"), objects, "history"
    )
    return df.select(
        *OBJECT_KEY,
        "kind",
        when(~is_kind(model.DATABASE_TRIGGER), col("schema_name")).alias("schema_name"),
        "object_name",
        dotted("parent_schema", "parent_name").alias("parent_name"),
        dotted("history_schema", "history_name").alias("history_name"),
        col("history_id").isNotNull().alias("is_versioned"),
        when(is_kind(*model.TRIGGER_KINDS), col("is_disabled")).alias("is_disabled"),
        coalesce("uses_ansi_nulls", lit(True)).alias("uses_ansi_nulls"),
        coalesce("uses_quoted_identifier", lit(True)).alias("uses_quoted_identifier"),
        when(~is_kind(model.TABLE), col("definition").isNotNull()).alias("is_readable"),
        "definition",
    )


def build_column_rows(objects: DataFrame, columns: DataFrame) -> DataFrame:
    """Return columns with their declared and base types, default, expression and description."""
    parents = get_user_objects(
        objects,
        model.TABLE,
        model.VIEW,
        model.INLINE_FUNCTION,
        model.TABLE_FUNCTION,
        model.TABLE_TYPE,
    )
    base_type = when(col("user_type_id").isNull(), col("declared_type")).otherwise(
        type_text("alias_base")
    )
    user_columns = (
        model.with_alias_base_type(columns, objects)
        .join(never_broadcast(parents.select(*OBJECT_KEY, "properties")), OBJECT_KEY)
        .withColumns(
            {
                "description": model.description(col("column_id")),
                "declared_type": type_text(),
            }
        )
    )
    return user_columns.select(
        *COLUMN_KEY,
        "column_name",
        row_number()
        .over(Window.partitionBy(*OBJECT_KEY).orderBy("column_id"))
        .alias("position"),
        "declared_type",
        base_type.alias("base_type"),
        "is_nullable",
        col("identity_info.start_value").alias("identity_start"),
        col("identity_info.step_value").alias("identity_step"),
        col("computed_info.definition").alias("computed_text"),
        col("computed_info.is_persisted").alias("is_persisted"),
        col("default_info.default_name").alias("default_name"),
        col("default_info.definition").alias("default_text"),
        "is_sparse",
        "is_rowguid",
        "is_hidden",
        "period_kind",
        "description",
    )


def _get_user_indexes(
    objects: DataFrame, columns: DataFrame, indexes: DataFrame
) -> DataFrame:
    parents = get_user_objects(objects, model.TABLE, model.VIEW, model.TABLE_TYPE)
    user_indexes = model.filter_physical_indexes(indexes).join(
        never_broadcast(parents), OBJECT_KEY, "left_semi"
    )
    return model.with_index_columns(user_indexes, columns)


def build_index_rows(
    objects: DataFrame, columns: DataFrame, indexes: DataFrame
) -> DataFrame:
    """Return indexes with their role and their key, included and full column lists."""
    index_role = (
        when(col("is_primary_key"), "primary_key")
        .when(col("is_unique_constraint"), "unique_constraint")
        .otherwise("index")
    )
    return _get_user_indexes(objects, columns, indexes).select(
        *OBJECT_KEY,
        "index_id",
        "index_name",
        index_role.alias("index_role"),
        key_list().alias("key_list"),
        quoted_list("included_columns.column_name").alias("included_list"),
        quoted_list("all_columns.column_name").alias("full_list"),
        "index_type",
        "is_unique",
        "is_system_named",
        "ignore_dup_key",
        "filter_definition",
    )


def build_index_column_rows(
    objects: DataFrame, columns: DataFrame, indexes: DataFrame
) -> DataFrame:
    """Return one row per index column, skipping entries whose column is missing."""
    user_indexes = _get_user_indexes(objects, columns, indexes)
    return user_indexes.select(*OBJECT_KEY, "index_id", inline("all_columns"))


def build_foreign_key_rows(fks: DataFrame) -> DataFrame:
    """Return the foreign keys from `model.foreign_keys` with their tables, actions and state."""
    return fks.select(
        "db_id",
        col("object_id").alias("fk_id"),
        model.null_if_system_named("object_name").alias("fk_name"),
        "parent_id",
        dotted("parent_schema", "parent_name").alias("parent_table"),
        "referenced_id",
        dotted("referenced_schema", "referenced_name").alias("referenced_table"),
        "fk_info.*",
        "is_disabled",
        "fk_columns",
    )


def build_foreign_key_column_rows(fks: DataFrame, columns: DataFrame) -> DataFrame:
    """Return one row per foreign key column pair, with both names and whether the types match."""

    def alias_columns_for_join(role: str, id_col: str) -> DataFrame:
        return never_broadcast(columns).select(
            "db_id",
            col("object_id").alias(f"{role}_id"),
            col("column_id").alias(id_col),
            col("column_name").alias(f"{role}_column"),
            struct(*TYPE_FIELDS).alias(f"{role}_type"),
        )

    column_pairs = (
        build_foreign_key_rows(fks).select("*", inline("fk_columns")).drop("fk_columns")
    )
    for role, id_col in (
        ("parent", "column_id"),
        ("referenced", "referenced_column_id"),
    ):
        column_pairs = column_pairs.join(
            alias_columns_for_join(role, id_col),
            ["db_id", f"{role}_id", id_col],
            "left",
        )
    return column_pairs.select(
        "db_id",
        "fk_id",
        "ordinal",
        "fk_name",
        "parent_table",
        "parent_column",
        "referenced_table",
        "referenced_column",
        (type_text("parent_type") == type_text("referenced_type")).alias("same_type"),
        "delete_action",
        "update_action",
    )


def build_check_rows(checks: DataFrame) -> DataFrame:
    """Return the check constraints from `model.checks`, with `object_id` set to the table's id."""
    return checks.select(
        "db_id",
        col("parent_id").alias("object_id"),
        dotted("parent_schema", "parent_name").alias("parent_table"),
        col("object_id").alias("check_id"),
        col("object_name").alias("check_name"),
        "is_system_named",
        "definition",
        "is_disabled",
    )


def build_property_rows(objects: DataFrame) -> DataFrame:
    """Return object-level (`column_id` 0) and column-level extended properties."""
    parents = get_user_objects(objects, *model.CATALOG_KINDS, model.TRIGGER)
    return parents.select(
        *OBJECT_KEY, dotted().alias("owner_name"), inline("properties")
    )


def build_parameter_rows(objects: DataFrame) -> DataFrame:
    """Return procedure and function parameters with their types, excluding the return value."""
    return (
        get_user_objects(objects, *model.ROUTINE_KINDS)
        .select(*OBJECT_KEY, dotted().alias("owner_name"), inline("parameters"))
        .filter(col("parameter_id") > 0)
        .withColumn("declared_type", type_text())
        .drop(*TYPE_FIELDS)
    )


def build_named_object_rows(objects: DataFrame) -> dict[str, DataFrame]:
    """Return DataFrames of schemas, types, sequences and synonyms, keyed by relation name."""
    common_cols = [*OBJECT_KEY, "schema_name", "object_name"]
    base_type = type_text("base_type").alias("base_type")
    is_nullable = when(is_kind(model.ALIAS_TYPE), col("definition") == "NULL")
    return {
        "schemas": get_user_objects(objects, model.SCHEMA).select(
            *OBJECT_KEY, "object_name", "owner_name"
        ),
        "types": get_user_objects(objects, model.ALIAS_TYPE, model.TABLE_TYPE).select(
            *common_cols,
            is_kind(model.TABLE_TYPE).alias("is_table_type"),
            base_type,
            is_nullable.alias("is_nullable"),
        ),
        "sequences": get_user_objects(objects, model.SEQUENCE).select(
            *common_cols, base_type, "sequence_info.*"
        ),
        "synonyms": get_user_objects(objects, model.SYNONYM).select(
            *common_cols, col("definition").alias("target")
        ),
    }


def build_staging_relations(
    objects: DataFrame, columns: DataFrame, indexes: DataFrame
) -> dict[str, Relation]:
    """Return all 13 staging relations by name, each with its per-database unique key."""
    fks = model.foreign_keys(objects).filter(model.is_user_object())
    checks = model.checks(objects).filter(model.is_user_object())
    named_object_dfs = build_named_object_rows(objects)
    return {
        **{name: Relation(df, ["object_id"]) for name, df in named_object_dfs.items()},
        "objects": Relation(build_object_rows(objects), ["object_id"]),
        "columns": Relation(
            build_column_rows(objects, columns), ["object_id", "column_id"]
        ),
        "indexes": Relation(
            build_index_rows(objects, columns, indexes), ["object_id", "index_id"]
        ),
        "index_columns": Relation(
            build_index_column_rows(objects, columns, indexes),
            ["object_id", "index_id", "index_column_id"],
        ),
        "foreign_keys": Relation(
            build_foreign_key_rows(fks).drop("fk_columns"), ["fk_id"]
        ),
        "foreign_key_columns": Relation(
            build_foreign_key_column_rows(fks, columns), ["fk_id", "ordinal"]
        ),
        "checks": Relation(build_check_rows(checks), ["check_id"]),
        "properties": Relation(
            build_property_rows(objects), ["object_id", "column_id", "property_name"]
        ),
        "parameters": Relation(
            build_parameter_rows(objects), ["object_id", "parameter_id"]
        ),
    }


def count_unique_keys(relations: dict[str, Relation]) -> DataFrame:
    """Return `n_rows` per database and `relation`, raising ValueError on any duplicate key."""
    keys = union_all(
        relation.rows.select("db_id", lit(name).alias("relation"), *relation.key)
        for name, relation in relations.items()
    )
    counts = materialize(
        keys.groupBy(*keys.columns)
        .count()
        .groupBy("db_id", "relation")
        .agg(
            F.sum("count").alias("n_rows"), (F.max("count") > 1).alias("repeats_a_key")
        )
    )
    if violation := counts.filter("repeats_a_key").first():
        raise ValueError(
            f"Relation {violation.relation} of database {violation.db_id} repeats a key."
        )
    return counts.drop("repeats_a_key")
