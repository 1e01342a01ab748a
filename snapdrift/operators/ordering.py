"""Row numbers and running aggregates over groups of any size.

A window function sends a whole group to one task. These operators instead range-partition on the
group and sort columns, splitting a large group into slices, and then propagate each slice's
aggregate to the slices that follow it.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    spark_partition_id,
    struct,
)

from snapdrift.functions.columns import ColumnOrName, column_named, or_zero
from snapdrift.sources.scratch import materialize

BLOCK_ROWS = 10_000


def sort_evenly(
    df: DataFrame, order: Sequence[ColumnOrName], num_partitions: int | None = None
) -> DataFrame:
    """Sort globally, allowing rows with the same sort key to span several partitions.

    Ties are split by input partition id. Unlike a random salt, this is deterministic across task
    retries.
    """
    return (
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(
            *([num_partitions] if num_partitions else []), *order, "_origin"
        )
        .sortWithinPartitions(*order)
        .drop("_origin")
    )


def _sort_into_slices(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[ColumnOrName],
    keep: Sequence[ColumnOrName] = ("*",),
) -> DataFrame:
    """Sort rows and add `_slice` (the partition id) and `_place` (consecutive within a slice)."""
    sorted_df = sort_evenly(df, [*groups, *order]).select(
        *keep,
        spark_partition_id().alias("_slice"),
        monotonically_increasing_id().alias("_place"),
    )
    # Range bounds are sampled, so two consumers of the same plan could see different slices.
    return materialize(sorted_df)


def _preceding_rows_window(partition_cols: Sequence[str], order: str) -> WindowSpec:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def number_rows(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    groups: Sequence[str] = (),
    name: str = "row_no",
    keep: Sequence[ColumnOrName] = ("*",),
) -> DataFrame:
    """Number the rows of each group consecutively from 1.

    `keep` selects the output columns and must include the group columns. It is applied right after
    the sort, so values used only for ordering, such as masked ones, are never materialized.
    """
    rows = _sort_into_slices(df, groups, order, keep)
    columns = [column_named(column) for column in rows.columns[:-2]]
    # Wrap the group columns in a struct to make the join null-safe.
    rows = rows.withColumn("_group", struct(*groups) if groups else lit(0))
    slice_stats = rows.groupBy("_group", "_slice").agg(
        F.count("*").alias("n_rows"), F.min("_place").alias("first_place")
    )
    n_preceding = or_zero(
        F.sum("n_rows").over(_preceding_rows_window(["_group"], "_slice"))
    )
    offsets = slice_stats.select(
        "_group", "_slice", (n_preceding - col("first_place")).alias("_shift")
    )
    # Without groups there is only one offset per partition, so broadcasting is safe at any scale.
    return rows.join(
        offsets if groups else broadcast(offsets), ["_group", "_slice"]
    ).select(*columns, (col("_place") + col("_shift") + 1).alias(name))


def aggregate_preceding(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    groups: Sequence[str],
    column: str,
    aggregate: Callable[[str], Column],
    name: str,
) -> DataFrame:
    """Add the aggregate of `column` over the group's preceding rows; null for its first row.

    `aggregate` must be able to combine its own partial results, like `sum`, `min` and `max`.
    """
    rows = _sort_into_slices(df, groups, order)
    slice_no = col("_slice")
    position = col("_place")
    return aggregate_over_slices(
        rows, slice_no, position, groups, column, aggregate, name
    )


def aggregate_over_slices(
    df: DataFrame,
    slice_no: Column,
    position: Column,
    groups: Sequence[str],
    column: str,
    aggregate: Callable[[str], Column],
    name: str,
) -> DataFrame:
    """Like `aggregate_preceding`, but skip the sort for rows already in task-sized slices.

    Rows are ordered by `slice_no`, then by `position`, which must not be null.
    """
    rows = df.withColumns({"_slice": slice_no, "_place": position})
    slice_totals = rows.groupBy(*groups, "_slice").agg(aggregate(column).alias(column))
    carry_rows = slice_totals.withColumn(
        column, aggregate(column).over(_preceding_rows_window(groups, "_slice"))
    )
    # Carry-over rows have a null `_place`, so they sort before the slice's own rows.
    return (
        rows.unionByName(
            carry_rows.filter(col(column).isNotNull()), allowMissingColumns=True
        )
        .withColumn(
            name,
            aggregate(column).over(
                _preceding_rows_window([*groups, "_slice"], "_place")
            ),
        )
        .filter(col("_place").isNotNull())
        .drop("_slice", "_place")
    )


def collect_preceding_values(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    groups: Sequence[str],
    column: str,
    count: int,
    name: str,
) -> DataFrame:
    """Add an array of the non-null values of `column` in the group's `count` preceding rows."""
    block_size = max(BLOCK_ROWS, count)
    primary_block = floor(col("_row_no") / block_size)
    # Replicate each block's last rows into the next block, whose first rows need them for lookback.
    blocks = sequence(primary_block, floor((col("_row_no") + count) / block_size))
    lookback_window = (
        Window.partitionBy(*groups, "_block").orderBy("_row_no").rowsBetween(-count, -1)
    )
    return (
        number_rows(df, order, groups, "_row_no")
        .withColumn("_block", explode(blocks))
        .withColumn(name, collect_list(column).over(lookback_window))
        .filter(col("_block") == primary_block)
        .drop("_row_no", "_block")
    )


def top_n_per_group(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    groups: Sequence[str],
    limit: int,
    name: str,
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1."""
    threshold = df.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if limit <= int(threshold):
        # Spark pushes this limit down before the shuffle, so a skewed group stays small.
        window = Window.partitionBy(*groups).orderBy(*order)
        return df.withColumn(name, row_number().over(window)).filter(col(name) <= limit)
    numbered = number_rows(df, order, groups, name).filter(col(name) <= limit)
    return numbered.withColumn(name, col(name).cast("int"))
