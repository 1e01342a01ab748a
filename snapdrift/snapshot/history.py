"""Track changes between consecutive deliveries of a scope."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    lag,
    lead,
    lit,
    max_by,
    sha2,
    when,
)

from snapdrift.catalog import stored
from snapdrift.functions.text import normalized
from snapdrift.operators import diff
from snapdrift.operators.joins import join_skewed
from snapdrift.snapshot.deliveries import (
    CATALOG,
    DELIVERY_KEY,
    FILE_KEY,
    SCOPE_KEY,
    hash_delivered_files,
    build_delivery_timeline,
)
from snapdrift.sources.scratch import materialize


def file_versions(deliveries: DataFrame) -> DataFrame:
    """Build SCD Type 2 history: one row per file and streak of deliveries with unchanged text.

    A version is valid from `from_run_id` (inclusive) to `to_run_id` (exclusive).
    """
    files = (
        hash_delivered_files(deliveries)
        .distinct()
        .join(build_delivery_timeline(deliveries), DELIVERY_KEY)
    )
    window = Window.partitionBy(*FILE_KEY).orderBy("run_id")
    is_unchanged = (lag("run_id").over(window) == col("previous_run_id")) & (
        lag("text_hash").over(window) == col("text_hash")
    )
    is_in_next_delivery = lead("run_id").over(window) == col("next_run_id")
    ended_by = when(is_in_next_delivery, "changed").when(
        col("next_run_id").isNotNull(), "removed"
    )
    return (
        files.withColumns(
            {"starts": when(is_unchanged, 0).otherwise(1), "ended_by": ended_by}
        )
        .withColumn("version_no", F.sum("starts").over(window).cast("int"))
        .groupBy(*FILE_KEY, "version_no")
        .agg(
            F.min("run_id").alias("from_run_id"),
            max_by("next_run_id", "run_id").alias("to_run_id"),
            max_by("ended_by", "run_id").alias("ended_by"),
            F.min("text_hash").alias("text_hash"),
        )
    )


def deduplicate_texts(deliveries: DataFrame) -> DataFrame:
    """Return each distinct normalized `text`, keyed by `text_hash`."""
    texts = deliveries.select(normalized("content").alias("text")).distinct()
    return texts.select(sha2("text", 256).alias("text_hash"), "text")


def snapshot_as_of(versions: DataFrame, texts: DataFrame, run_id: int) -> DataFrame:
    """Return the files and their `text` as of the given run."""
    is_expired = coalesce(col("to_run_id") <= run_id, lit(False))
    valid_versions = versions.filter((col("from_run_id") <= run_id) & ~is_expired)
    return valid_versions.join(texts, "text_hash").select(*FILE_KEY, "text")


def find_column_changes(deliveries: DataFrame) -> DataFrame:
    """Find columns added, dropped or retyped between the catalog files of consecutive deliveries.

    Most lines do not change between runs, so each distinct line is parsed once and tagged with the
    runs that contain it. If a delivery has several catalog files, the minimum path is used; if a
    column is duplicated, the minimum type is used.
    """
    catalogs = deliveries.filter(col("object_type") == CATALOG)
    selected_files = catalogs.groupBy(*DELIVERY_KEY).agg(
        F.min("file_path").alias("file_path")
    )
    # Split files into lines before the shuffle to avoid shuffling a whole file as a single value.
    all_lines = stored.explode_file_lines(catalogs, selected_files.columns)
    grouped_lines = join_skewed(
        all_lines, selected_files, selected_files.columns
    ).groupBy(*SCOPE_KEY, "line")
    columns = materialize(
        stored.explode_table_columns(
            grouped_lines.agg(collect_set("run_id").alias("runs"))
        )
    )
    columns = columns.withColumn("run_id", explode("runs")).drop("runs")
    before, after = diff.split_successive_states(
        columns, SCOPE_KEY, "run_id", states=catalogs
    )
    old_type = col("before.column_type")
    new_type = col("after.column_type")
    change = (
        when(old_type.isNull(), "added")
        .when(new_type.isNull(), "dropped")
        .otherwise("retyped")
    )
    join_keys = [*DELIVERY_KEY, "table_key", "column_key"]
    return (
        diff.align_by_key(before, after, join_keys)
        .filter(~old_type.eqNullSafe(new_type))
        .select(
            *join_keys,
            change.alias("change"),
            old_type.alias("old_type"),
            new_type.alias("new_type")
        )
    )


def count_file_changes(files: DataFrame, timeline: DataFrame) -> DataFrame:
    """Count the added, removed, changed and unchanged paths for each delivery in `timeline`.

    `timeline` provides each delivery's `previous_run_id`; `files` comes from `hash_delivered_files`.
    """
    pair_key = [*DELIVERY_KEY, "previous_run_id"]
    before = files.withColumnRenamed("run_id", "previous_run_id").join(
        timeline.select(*pair_key), [*SCOPE_KEY, "previous_run_id"]
    )
    after = files.join(timeline.select(*pair_key), DELIVERY_KEY)
    return (
        diff.align_by_key(before, after, [*pair_key, "file_path"])
        .groupBy(*pair_key)
        .agg(
            count_if(col("before").isNull()).alias("n_added"),
            count_if(col("after").isNull()).alias("n_removed"),
            count_if(col("before") != col("after")).alias("n_changed"),
            count_if(col("before") == col("after")).alias("n_same"),
        )
    )
