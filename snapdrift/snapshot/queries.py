"""Spark jobs over the snapshot and the delivery history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    encode,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    length,
    lit,
    octet_length,
    percentile_approx,
    sha2,
    when,
    xxhash64,
)

from snapdrift.control.targets import build_server_profiles
from snapdrift.drift.compare import compute_file_digests
from snapdrift.functions.text import format_template, normalized
from snapdrift.functions.times import timestamp_lit
from snapdrift.operators import diff
from snapdrift.operators.documents import compute_file_hashes
from snapdrift.operators.joins import union_all
from snapdrift.plans.state import State
from snapdrift.runs.log import BUILDER, INFO, to_log_rows
from snapdrift.session import run_concurrently
from snapdrift.snapshot import history, manifest
from snapdrift.snapshot.deliveries import (
    DELIVERY_KEY,
    FILE_KEY,
    SCOPE_KEY,
    get_snapshot_files,
)
from snapdrift.sources.fleet import Fleet
from snapdrift.sources.scratch import materialize
from snapdrift.sources.warehouse import Warehouse

DEFAULT_BATCH_START = "2025-03-30 00:00:00"

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8 percent.
SKETCH_BITS = 14
QUANTILE_ACCURACY = 10_000


def fingerprint_artifacts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the character count and two hashes for each snapshot file.

    `content_hash` hashes the raw text as UTF-16LE, matching SQL Server's HASHBYTES. `text_hash`
    ignores line ending style and the byte order mark (BOM).
    """
    state = State.open(spark, data_dir, out_dir)
    n_chars = length("content").cast("bigint")
    hash_inputs = {
        "content_hash": encode("content", "UTF-16LE"),
        "text_hash": normalized("content"),
    }
    if state.has_own_snapshot():
        parts = state.snapshot()
        sizes = parts.groupBy(*FILE_KEY, "object_type").agg(
            F.sum(n_chars).alias("n_chars")
        )
        return sizes.join(compute_file_hashes(parts, FILE_KEY, **hash_inputs), FILE_KEY)
    hash_cols = (sha2(expr, 256).alias(name) for name, expr in hash_inputs.items())
    hashed_deliveries = state.fleet.deliveries.select(
        *DELIVERY_KEY, "file_path", "object_type", n_chars.alias("n_chars"), *hash_cols
    )
    return get_snapshot_files(hashed_deliveries).drop("run_id")


def replace_scopes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_start: str = DEFAULT_BATCH_START,
) -> DataFrame:
    """Merge deliveries received at or after `batch_start` into the `snapshot` table.

    If the table does not exist, it is initialized from the earlier deliveries. A scope is fully
    overwritten if the batch has a newer run for it; other scopes keep their last good files and are
    not rewritten. Returns the change type (`effect`) of each file.
    """
    state = State.open(spark, data_dir, out_dir)
    table = state.snapshot_table
    deliveries = state.fleet.deliveries
    is_new = col("received_at") >= timestamp_lit(batch_start)
    if not state.has_own_snapshot():
        table.merge(deliveries.filter(~is_new))
    previous_snapshot = table.read()
    table.merge(deliveries.filter(is_new))

    before, after = col("before"), col("after")
    change_type = (
        when(before.isNull(), "added")
        .when(after.isNull(), "dropped")
        .when(before["run_id"] == after["run_id"], "kept")
        .when(before["text_hash"] == after["text_hash"], "same")
        .otherwise("changed")
    )
    digests = (
        compute_file_digests(files).drop("path_key")
        for files in (previous_snapshot, table.read())
    )
    versions = map(table.dated, digests)
    return diff.align_by_key(*versions, FILE_KEY).select(
        *FILE_KEY, change_type.alias("effect"), "after.run_id"
    )


def artifact_versions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each file's version history to `file_versions` and deduplicated texts to `file_texts`.

    `history.snapshot_as_of` uses these two tables for point-in-time snapshot lookups.
    """
    deliveries = Fleet(spark, data_dir).deliveries
    warehouse = Warehouse(spark, out_dir)
    versions, _ = run_concurrently(
        spark,
        lambda: warehouse.table("file_versions").write(
            history.file_versions(deliveries)
        ),
        lambda: warehouse.table("file_texts").write(
            history.deduplicate_texts(deliveries)
        ),
    )
    return versions


def schema_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of column additions, drops and type changes in delivered catalog files."""
    return history.find_column_changes(Fleet(spark, data_dir).deliveries)


def snapshot_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate file sizes and distinct path and content counts per object type to plan storage.

    File contents are scanned once, and only fixed-size sketches are shuffled.
    """
    files = Fleet(spark, data_dir).deliveries.select(
        "object_type",
        octet_length("content").cast("bigint").alias("size"),
        xxhash64("file_path").alias("paths"),
        xxhash64("content").alias("contents"),
    )
    quantiles = percentile_approx("size", [0.5, 0.99], QUANTILE_ACCURACY)
    profile = files.rollup("object_type").agg(
        (grouping("object_type") == 1).alias("is_total"),
        count("*").alias("n_rows"),
        F.sum("size").alias("n_bytes"),
        *(
            hll_sketch_estimate(hll_sketch_agg(name, SKETCH_BITS)).alias(
                f"approx_{name}"
            )
            for name in ("paths", "contents")
        ),
        quantiles[0].alias("p50_bytes"),
        quantiles[1].alias("p99_bytes"),
    )
    # A rollup over empty input produces no grand total row, so add one for that case.
    fallback_total = files.agg(lit(True).alias("is_total"), count("*").alias("n_rows"))
    zero_defaults = dict.fromkeys(["n_bytes", "approx_paths", "approx_contents"], 0)
    return union_all([profile, fallback_total.filter("n_rows = 0")]).fillna(
        {"object_type": "", **zero_defaults}
    )
