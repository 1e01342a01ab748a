"""Jobs that analyze runs and logs from both the input tables and the nightly runs at `out_dir`."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, get, size, sort_array, when

from snapdrift.control.targets import OFF
from snapdrift.functions.columns import is_true
from snapdrift.functions.paths import file_name
from snapdrift.functions.times import seconds_between
from snapdrift.operators.ordering import collect_preceding_values
from snapdrift.plans.state import State
from snapdrift.runs import health
from snapdrift.runs.episodes import build_drift_episodes
from snapdrift.runs.log import get_drift_reports
from snapdrift.runs.order import run_sort_key, with_after_run_id

RECENT_RUNS = 10
MIN_RECENT_RUNS = 5
OUTLIER_FACTOR = 3
FREQUENT_SUPPORT_DIVISOR = 1_000


def source_outages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find each streak of runs in which a database could not be exported, and when it recovered."""
    state = State.open(spark, data_dir, out_dir)
    return health.find_outages(
        with_after_run_id(health.attempts(state.log()), state.warehouse)
    )


def stale_sources(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report each active source's snapshot age, since failed exports silently keep old files."""
    state = State.open(spark, data_dir, out_dir)
    return health.compute_staleness(
        state.fleet.sources, state.snapshot_listing(), state.runs()
    )


def run_duration_outliers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flag runs that took over three times the median of their server's ten preceding runs."""
    duration = seconds_between("started_at", "finished_at")
    runs = State.open(spark, data_dir, out_dir).runs()
    durations = runs.filter((col("export_mode") != OFF) & (duration >= 0)).select(
        "run_id",
        "server_id",
        duration.alias("duration"),
        run_sort_key(runs).alias("order"),
    )
    sorted_recent = sort_array("recent")
    n_recent = size("recent")
    lower, upper = (
        get(sorted_recent, (n / 2).cast("int")) for n in (n_recent - 1, n_recent)
    )
    median = when(n_recent >= MIN_RECENT_RUNS, (lower + upper) / 2)
    runs = collect_preceding_values(
        durations, ["order"], ["server_id"], "duration", RECENT_RUNS, "recent"
    )
    return runs.select(
        "run_id",
        "server_id",
        col("duration").cast("double").alias("duration_s"),
        median.cast("double").alias("usual_s"),
        is_true(col("duration") > median * OUTLIER_FACTOR).alias("is_outlier"),
    )


def drift_episodes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report when each file's drift began, how many checks it lasted and when it was resolved."""
    state = State.open(spark, data_dir, out_dir)
    return build_drift_episodes(state.runs(), state.log())


def frequent_drift_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find the file names that make up at least 0.1 percent of all drift reports.

    Deduplicating log rows already requires a shuffle, so exact counts cost no more than an
    approximate sketch would.
    """
    reports = get_drift_reports(State.open(spark, data_dir, out_dir).log())
    counts = reports.groupBy(file_name("path_key").alias("file_name")).agg(
        count_distinct("log_id").alias("approx_count")
    )
    return counts.withColumn(
        "n_reports", counts.agg(F.sum("approx_count")).scalar()
    ).filter(col("approx_count") * FREQUENT_SUPPORT_DIVISOR >= col("n_reports"))
