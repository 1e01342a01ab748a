"""Group nightly drift messages into episodes of continuous drift per file."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, min_by, row_number

from snapdrift.control.targets import DRIFT_CHECK
from snapdrift.operators.ordering import number_rows
from snapdrift.runs.log import WRITER, get_drift_reports
from snapdrift.runs.order import run_sort_key


def build_drift_episodes(runs: DataFrame, log: DataFrame) -> DataFrame:
    """Return one row per server, path and streak of consecutive checks that report drift for it.

    A run counts as a check only if the writer logged something; otherwise missing log rows would
    be mistaken for a clean result. `resolved_run_id` is the first check after the episode.
    """
    check_runs = runs.filter(col("export_mode") == DRIFT_CHECK).join(
        log.filter(col("origin") == WRITER).select("run_id").distinct(), "run_id"
    )
    order_by = [run_sort_key(runs)]
    checks = number_rows(
        check_runs, order_by, ["server_id"], "check_no", ["server_id", "run_id"]
    )
    reports = (
        get_drift_reports(log)
        .select("run_id", "path_key")
        .distinct()
        .join(checks, "run_id")
    )
    # Gaps and islands: both numbers increment within an episode, so their difference identifies it.
    report_no = row_number().over(
        Window.partitionBy("server_id", "path_key").orderBy("check_no")
    )
    return (
        reports.withColumn("stretch", col("check_no") - report_no)
        .groupBy("server_id", "path_key", "stretch")
        .agg(
            min_by("run_id", "check_no").alias("first_run_id"),
            max_by("run_id", "check_no").alias("last_run_id"),
            count("*").alias("n_checks"),
            (F.max("check_no") + 1).alias("check_no"),
        )
        .join(checks, ["server_id", "check_no"], "left")
        .withColumnRenamed("run_id", "resolved_run_id")
        .drop("stretch", "check_no")
    )
