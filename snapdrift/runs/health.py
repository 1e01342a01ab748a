"""Export health per database: attempts, outages and staleness."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from snapdrift.control.targets import OFF
from snapdrift.functions.columns import is_true, or_zero
from snapdrift.functions.text import text_if
from snapdrift.operators.joins import join_skewed, union_all
from snapdrift.operators.ordering import aggregate_preceding
from snapdrift.runs.log import BUILDER, DATABASE_KEY, ERROR, INFO
from snapdrift.runs.order import run_sort_key
from snapdrift.snapshot.deliveries import get_latest_runs

ATTEMPT_KEY = [*DATABASE_KEY, "run_id"]


def merge_attempts(partial_attempts: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate partial records into one row per attempt, including any `extra_aggs`."""
    return partial_attempts.groupBy(*ATTEMPT_KEY).agg(
        F.min("logged_at").alias("logged_at"),
        F.max("has_info").alias("has_info"),
        F.max("has_error").alias("has_error"),
        *extra_aggs,
    )


def attempts(log: DataFrame) -> DataFrame:
    """Return one row per export attempt (database and run), with its earliest log timestamp."""
    builder_log = log.filter(col("origin") == BUILDER).dropna(subset=ATTEMPT_KEY)
    level = col("log_level")
    return merge_attempts(
        builder_log.withColumns(
            {"has_info": level == INFO, "has_error": level == ERROR}
        )
    )


def attempt_outcome() -> Column:
    """Return an attempt's outcome. Warnings alone mean the database was missing or offline."""
    return text_if("has_error", "failed", text_if("has_info", "ok", "unavailable"))


def find_outages(attempts_df: DataFrame) -> DataFrame:
    """Return one row per streak of unsuccessful attempts, grouped by the next successful one."""
    sort_key = run_sort_key(attempts_df)
    success = when(attempt_outcome() == "ok", struct(sort_key, "logged_at"))
    return (
        aggregate_preceding(
            attempts_df.withColumn("good", success),
            [sort_key.desc()],
            DATABASE_KEY,
            "good",
            F.min,
            "recovery",
        )
        .filter(col("good").isNull())
        .groupBy(*DATABASE_KEY, "recovery")
        .agg(
            min_by("run_id", sort_key).alias("first_run_id"),
            max_by("run_id", sort_key).alias("last_run_id"),
            count("*").alias("n_runs"),
            count_if("has_error").alias("n_failed"),
            min_by("logged_at", sort_key).alias("began_at"),
        )
        .withColumn("recovered_at", col("recovery.logged_at"))
        .drop("recovery")
    )


def build_health_board(attempts_df: DataFrame) -> DataFrame:
    """Return each database's last attempt, last success and count of unsuccessful ones since."""
    last_success = attempts_df.groupBy(*DATABASE_KEY).agg(
        F.max(when(attempt_outcome() == "ok", col("run_id"))).alias("last_ok_run_id")
    )
    is_after_success = coalesce(col("run_id") > col("last_ok_run_id"), lit(True))
    return (
        join_skewed(attempts_df, last_success, DATABASE_KEY)
        .groupBy(*DATABASE_KEY)
        .agg(
            F.max("run_id").alias("last_run_id"),
            max_by(attempt_outcome(), "run_id").alias("last_outcome"),
            F.max("last_ok_run_id").alias("last_ok_run_id"),
            count_if(is_after_success).alias("n_bad_since"),
        )
    )


def update_health_board(
    previous_board: DataFrame, recent_attempts: DataFrame
) -> DataFrame:
    """Return updated health board rows for the databases in `recent_attempts`.

    `recent_attempts` must contain every attempt from some run onward, new or not. `is_undone` marks
    rows whose last success was invalidated; these must be recomputed from older attempts.
    """
    recent_stats = recent_attempts.groupBy(*DATABASE_KEY).agg(
        F.min("run_id").alias("since"), count_if("is_new").alias("n_new")
    )
    previous = previous_board.select(
        *DATABASE_KEY, struct("last_ok_run_id", "n_bad_since").alias("old")
    )
    has_no_success = col("last_ok_run_id").isNull()
    previous_ok_run_id = col("old.last_ok_run_id")
    n_unsuccessful = when(has_no_success, or_zero("old.n_bad_since") + col("n_new"))
    return (
        build_health_board(recent_attempts)
        .join(recent_stats, DATABASE_KEY)
        .join(previous, DATABASE_KEY, "left")
        .withColumns(
            {
                "last_ok_run_id": coalesce("last_ok_run_id", previous_ok_run_id),
                "n_bad_since": coalesce(n_unsuccessful, "n_bad_since"),
                "is_undone": has_no_success
                & is_true(previous_ok_run_id >= col("since")),
            }
        )
        .drop("since", "n_new", "old")
    )


def compute_staleness(
    sources: DataFrame, deliveries: DataFrame, runs: DataFrame
) -> DataFrame:
    """Compute how many runs and days each active source's snapshot is behind.

    Snapshots are unioned with their server's runs and sorted newest first, so the missed runs are
    a running count of the preceding rows. This avoids joining each source to every run.
    """
    run_cols = [name for name in ("run_id", "after_run_id") if name in runs.columns]
    latest_deliveries = (
        get_latest_runs(deliveries)
        .withColumnRenamed("scope_name", "database_name")
        .join(runs.select(*run_cols, "started_at"), "run_id", "left")
    )
    snapshots = (
        sources.filter("is_active")
        .join(latest_deliveries, DATABASE_KEY, "left")
        .select("db_id", "server_id", *run_cols, "started_at", lit(0).alias("n_runs"))
    )
    enabled_runs = runs.filter(col("export_mode") != OFF).select(
        "server_id", *run_cols, lit(1).cast("bigint").alias("n_runs")
    )
    order_by = [run_sort_key(runs).desc_nulls_last(), "n_runs"]
    as_of_date = runs.agg(F.max("started_at").cast("date")).scalar()
    freshness = (
        when(col("run_id").isNull(), "never")
        .when(col("n_missed") > 0, "stale")
        .otherwise("current")
    )
    return (
        aggregate_preceding(
            union_all([snapshots, enabled_runs]),
            order_by,
            ["server_id"],
            "n_runs",
            F.sum,
            "n_missed",
        )
        .filter(col("db_id").isNotNull())
        .select(
            "db_id",
            col("run_id").alias("snapshot_run_id"),
            or_zero("n_missed").alias("runs_behind"),
            datediff(as_of_date, col("started_at").cast("date")).alias("age_days"),
            freshness.alias("freshness"),
        )
    )
