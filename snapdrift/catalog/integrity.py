"""Referential integrity checks for the raw catalogs.

Dangling references occur when a database changes or fails while its catalog is being read.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct

from snapdrift.catalog.model import COLUMN_KEY, OBJECT_KEY
from snapdrift.functions.columns import ColumnOrName, as_column
from snapdrift.operators.joins import never_broadcast, union_all


def _reference_struct(
    rule: str, object_id_col: str, column_id_col: ColumnOrName | None = None
) -> Column:
    column_id = (
        lit(None).cast("int") if column_id_col is None else as_column(column_id_col)
    )
    return struct(
        lit(rule).alias("rule"),
        col(object_id_col).alias("missing_object_id"),
        column_id.alias("missing_column_id"),
    )


def _explode_references(
    df: DataFrame, id_cols: list[ColumnOrName], *references: Column
) -> DataFrame:
    return df.select(*OBJECT_KEY, *id_cols, inline(array(*references)))


def _object_references(
    objects: DataFrame, columns: DataFrame, indexes: DataFrame
) -> DataFrame:
    object_refs = _explode_references(
        objects,
        [],
        _reference_struct("parent_missing", "parent_id"),
        _reference_struct("history_missing", "history_id"),
        _reference_struct("target_missing", "referenced_id"),
    )
    column_refs = _explode_references(
        columns,
        ["column_id"],
        _reference_struct("column_without_object", "object_id"),
        _reference_struct("alias_missing", "user_type_id"),
    )
    index_refs = _explode_references(
        indexes, ["index_id"], _reference_struct("index_without_object", "object_id")
    )
    return union_all([object_refs, column_refs, index_refs]).dropna(
        subset=["missing_object_id"]
    )


def _column_references(objects: DataFrame, indexes: DataFrame) -> DataFrame:
    index_refs = _explode_references(
        indexes.select(*OBJECT_KEY, "index_id", inline("index_columns")),
        ["index_id", col("index_column_id").cast("string").alias("entry")],
        _reference_struct("index_column_missing", "object_id", "column_id"),
    )
    property_refs = _explode_references(
        objects.select(*OBJECT_KEY, inline("properties")).filter(col("column_id") > 0),
        ["column_id", col("property_name").alias("entry")],
        _reference_struct("property_column_missing", "object_id", "column_id"),
    )
    fk_refs = _explode_references(
        objects.select(*OBJECT_KEY, "parent_id", "referenced_id", inline("fk_columns")),
        [col("ordinal").cast("string").alias("entry")],
        _reference_struct("fk_column_missing", "parent_id", "column_id"),
        _reference_struct("fk_column_missing", "referenced_id", "referenced_column_id"),
    )
    return union_all([index_refs, property_refs, fk_refs])


def find_integrity_violations(
    objects: DataFrame, columns: DataFrame, indexes: DataFrame
) -> DataFrame:
    """Return one row per catalog row or array entry that violates a `rule`, with the missing ids.

    A violation is identified by its object key and, where applicable, `column_id`, `index_id` and
    `entry`. All references are checked with two anti-joins, against objects and against columns.
    """
    object_join_key = ["db_id", "missing_object_id"]
    column_join_key = [*object_join_key, "missing_column_id"]
    known_objects = never_broadcast(objects.select(*OBJECT_KEY).toDF(*object_join_key))
    known_columns = never_broadcast(columns.select(*COLUMN_KEY).toDF(*column_join_key))
    dangling_refs = union_all(
        [
            _object_references(objects, columns, indexes).join(
                known_objects, object_join_key, "anti"
            ),
            _column_references(objects, indexes).join(
                known_columns, column_join_key, "anti"
            ),
        ]
    )
    # Deduplicate: a foreign key column pair can dangle on both sides but counts as one violation.
    missing_ids = F.min(struct("missing_object_id", "missing_column_id")).alias(
        "missing"
    )
    violation_key = [*OBJECT_KEY, "column_id", "index_id", "entry", "rule"]
    return (
        dangling_refs.groupBy(*violation_key)
        .agg(missing_ids)
        .select(*violation_key, "missing.*")
    )
