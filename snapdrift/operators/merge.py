"""Upserts for plain Parquet tables.

Each merge returns the table's next state with a `change` column: inserted, updated or untouched.
Merges are idempotent and never delete rows. The source must have one row per key (deduplicate it
with `latest_per_key`); rows with a null key are placeholders and are skipped. String keys match
case-insensitively and keep the target's casing.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, lower, max_by, struct, when
from pyspark.sql.types import StringType

INSERTED = "inserted"
UPDATED = "updated"
UNTOUCHED = "untouched"


def normalized_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return the key columns as a struct, with strings lowercased."""
    return struct(
        *(
            (
                lower(key).alias(key)
                if isinstance(df.schema[key].dataType, StringType)
                else key
            )
            for key in keys
        )
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row that sorts last by `order`."""
    latest = max_by(struct(*df.columns), struct(*order)).alias("latest")
    return df.groupBy(normalized_key(df, keys)).agg(latest).select("latest.*")


def merge(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update_columns: Sequence[str] = (),
    update_condition: Column | None = None,
) -> DataFrame:
    """Insert new keys and overwrite `update_columns` on matched rows, even with null.

    `update_condition` restricts which matches are updated; it can use the structs `old` and `new`.
    """
    columns = target.columns

    def to_keyed_struct(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            normalized_key(df, keys).alias("key"), struct(*columns).alias(name)
        )

    old = col("old")
    new = col("new")
    change = col("change")
    should_update = new.isNotNull() & lit(bool(update_columns))
    if update_condition is not None:
        should_update &= update_condition
    joined = to_keyed_struct(target, "old").join(
        to_keyed_struct(source.dropna(subset=list(keys)), "new"), "key", "full"
    )
    classified = joined.withColumn(
        "change",
        when(old.isNull(), INSERTED).when(should_update, UPDATED).otherwise(UNTOUCHED),
    )

    def merge_column(column: str) -> Column:
        use_source = (
            change != UNTOUCHED if column in update_columns else change == INSERTED
        )
        return when(use_source, new[column]).otherwise(old[column]).alias(column)

    return classified.select(*map(merge_column, columns), "change")


def merge_insert_only(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Insert new keys and leave existing rows unchanged."""
    return merge(target, source, keys)


def merge_keep_values(
    target: DataFrame, source: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Upsert defaults: on matched rows, update every non-key column except `values`."""
    return merge(
        target, source, keys, [c for c in target.columns if c not in (*keys, *values)]
    )


def merge_if_changed(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    watch: str,
    stamps: Sequence[str],
) -> DataFrame:
    """Upsert, updating `watch` and the audit columns `stamps` only where `watch` has changed."""
    has_changed = ~col("old")[watch].eqNullSafe(col("new")[watch])
    return merge(target, source, keys, [watch, *stamps], has_changed)


def merge_overwrite(
    target: DataFrame, source: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Upsert, overwriting the listed columns of matched rows, even with null."""
    return merge(target, source, keys, columns)
