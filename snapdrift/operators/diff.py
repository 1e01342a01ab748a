"""Operators for diffing two snapshots of a table.

The two sides are unioned and aggregated rather than joined. Duplicate rows and keys are therefore
counted before the shuffle, and null = null, NaN = NaN and -0.0 = 0.0 hold without special handling.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    conv,
    count_if,
    greatest,
    lag,
    lead,
    lit,
    sha2,
    struct,
    substring,
    when,
)

from snapdrift.functions.columns import column_named
from snapdrift.functions.text import null_if_empty_string

_SIDE = "_is_after"


def _union_sides(before: DataFrame, after: DataFrame) -> DataFrame:
    return before.withColumn(_SIDE, lit(False)).unionByName(
        after.withColumn(_SIDE, lit(True))
    )


def _counts() -> list[Column]:
    return [count_if(~col(_SIDE)).alias("n_before"), count_if(_SIDE).alias("n_after")]


def count_row_occurrences(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return every distinct row with its count on each side, as `n_before` and `n_after`."""
    return (
        _union_sides(before, after)
        .groupBy(*map(column_named, before.columns))
        .agg(*_counts())
    )


def surplus_count(count_col: str, other_col: str) -> Column:
    """Sum the rows one side has in excess of the other, over `count_row_occurrences` output."""
    return coalesce(F.sum(greatest(col(count_col) - col(other_col), lit(0))), lit(0))


def diff_multisets(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the rows whose occurrence count differs between sides, for tables without a key."""
    return count_row_occurrences(before, after).filter(
        col("n_before") != col("n_after")
    )


def find_changed_groups(
    before: DataFrame, after: DataFrame, group_cols: Sequence[str], text: Column
) -> DataFrame:
    """Return the groups whose multiset of `text` values differs between sides, compared by hash.

    Row counts and 120 bits of each value's SHA-256 are summed map-side, so only a few numbers
    per group are shuffled.
    """
    sign = when(col(_SIDE), 1).otherwise(-1)
    digests = _union_sides(before, after).select(
        *group_cols, _SIDE, sha2(text, 256).alias("_digest")
    )
    hash_parts = (
        conv(substring("_digest", start, 15), 16, 10).cast("bigint")
        for start in (1, 16)
    )
    deltas = [
        F.sum((sign * value).cast("decimal(28,0)")) for value in (lit(1), *hash_parts)
    ]
    differs = greatest(*(delta != 0 for delta in deltas)).alias("_differs")
    return (
        digests.groupBy(*group_cols).agg(differs).filter("_differs").select(*group_cols)
    )


def align_by_key(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key, with each side's non-key columns in `before` and `after` structs.

    A struct is null if the key is missing from that side. `n_before` and `n_after` count the rows
    per key; for a duplicate key, the struct holds the minimum row.
    """
    values = struct(
        *(column_named(column) for column in before.columns if column not in keys)
    )
    return (
        _union_sides(before, after)
        .groupBy(*map(column_named, keys))
        .agg(
            F.min(when(~col(_SIDE), values)).alias("before"),
            F.min(when(col(_SIDE), values)).alias("after"),
            *_counts(),
        )
    )


def changed_field_names(fields: Sequence[str]) -> Column:
    """Return the comma-separated names of changed fields in `align_by_key` output; null if none."""
    before, after = col("before"), col("after")
    names = [when(~before[field].eqNullSafe(after[field]), field) for field in fields]
    return when(
        before.isNotNull() & after.isNotNull(),
        null_if_empty_string(concat_ws(",", *names)),
    )


def diff_by_key(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that were added, removed or changed, with their `changed_columns`.

    A key that is duplicated on either side cannot be matched and is reported as ambiguous.
    """
    changed_columns = changed_field_names(
        [column for column in before.columns if column not in keys]
    )
    change_type = (
        when(greatest("n_before", "n_after") > 1, "ambiguous")
        .when(col("n_before") == 0, "added")
        .when(col("n_after") == 0, "removed")
        .when(changed_columns.isNotNull(), "changed")
    )
    return (
        align_by_key(before, after, keys)
        .withColumn("change", change_type)
        .filter(col("change").isNotNull())
        .select(
            *map(column_named, keys),
            "change",
            when(col("change") == "changed", changed_columns).alias("changed_columns"),
        )
    )


def split_successive_states(
    df: DataFrame,
    series_cols: Sequence[str],
    time_col: str,
    states: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split a history into before and after DataFrames, both labelled with the later time.

    A state is all rows of one series at one time. Each state except the first is paired with its
    predecessor. Pass `states` explicitly if some states may have no rows.
    """
    join_keys = [*series_cols, time_col]
    window = Window.partitionBy(*series_cols).orderBy(time_col)
    transitions = (
        (df if states is None else states)
        .select(*join_keys)
        .distinct()
        .withColumns(
            {"_last": lag(time_col).over(window), "_next": lead(time_col).over(window)}
        )
    )
    joined = df.join(transitions, join_keys)
    before = joined.filter(col("_next").isNotNull()).withColumn(time_col, col("_next"))
    after = joined.filter(col("_last").isNotNull())
    return before.select(*df.columns), after.select(*df.columns)
