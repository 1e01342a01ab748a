"""Tables maintained incrementally from the log stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_dt_interval

from snapdrift.functions.times import seconds_between
from snapdrift.operators.joins import join_skewed
from snapdrift.runs import health
from snapdrift.runs.incidents import INCIDENT_GAP_SECONDS, incidents
from snapdrift.runs.log import DATABASE_KEY, ERROR, WARN
from snapdrift.session import run_concurrently
from snapdrift.sources.scratch import materialize
from snapdrift.sources.warehouse import Warehouse

LATE_AFTER_SECONDS = 24 * 60 * 60


class HealthBoard:
    """Tracks each database's last attempt, last success and failures since that success.

    A batch reads only the attempts from its earliest run onward and merges them into the existing
    board. Older attempts are retained for the rare case where a late error invalidates a
    database's last success.
    """

    name = "health_board"

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.scoped_table(self.name, DATABASE_KEY)
        self._attempts = warehouse.history("attempts", "run_id")

    def absorb(self, batch_df: DataFrame, tag: str) -> None:
        attempts = health.attempts(batch_df).withColumn("batch", lit(tag))
        new_attempts = self._attempts.append(tag, lambda: attempts)
        if not self.table.n_versions():
            self.table.replace(health.build_health_board(new_attempts), tag=tag)
            return

        first_runs = new_attempts.groupBy(*DATABASE_KEY).agg(
            F.min("run_id").alias("since")
        )
        recent_attempts = join_skewed(
            self._attempts.read_from(new_attempts), first_runs, DATABASE_KEY
        )
        is_new = F.min(col("batch") == tag).alias("is_new")
        recent_attempts = health.merge_attempts(
            recent_attempts.filter("run_id >= since"), is_new
        )
        board_df = materialize(
            health.update_health_board(self.table.read(), recent_attempts)
        )
        invalidated_df = board_df.filter("is_undone")
        updates_df = board_df.filter(~col("is_undone")).drop("is_undone")
        if not invalidated_df.isEmpty():
            full_history = join_skewed(
                self._attempts.read(), invalidated_df, DATABASE_KEY, "left_semi"
            )
            updates_df = updates_df.unionByName(
                health.build_health_board(health.merge_attempts(full_history))
            )
        self.table.replace(updates_df, tag=tag)


class Incidents:
    """Groups each server's warnings and errors into incidents.

    Rows that arrive more than a day after being logged are routed to `late_log_rows` instead, to
    avoid raising stale alerts.
    """

    name = "incidents"

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.scoped_table(self.name, ["server_id", "first_at"])
        self._alerts = warehouse.history("alert_rows", "logged_at")
        self._late = warehouse.history("late_log_rows", "logged_at")
        self._spark = warehouse.spark

    def absorb(self, batch_df: DataFrame, tag: str) -> None:
        alerts = batch_df.filter(col("log_level").isin(WARN, ERROR))
        is_late = seconds_between("logged_at", "received_at") > LATE_AFTER_SECONDS
        on_time_alerts = alerts.filter(~is_late).select(
            "log_id", *DATABASE_KEY, "logged_at", "log_level"
        )
        new_alerts, _ = run_concurrently(
            self._spark,
            lambda: self._alerts.append(tag, lambda: on_time_alerts),
            lambda: self._late.append(
                tag, lambda: self._unseen(alerts.filter(is_late))
            ),
        )
        if not self.table.n_versions():
            self.table.replace(incidents(new_alerts), tag=tag)
            return

        # New alerts can only extend or merge incidents still open at the earliest new alert.
        first_alerts = new_alerts.groupBy("server_id").agg(
            F.min("logged_at").alias("since")
        )
        incident_gap = make_dt_interval(secs=lit(INCIDENT_GAP_SECONDS))
        is_recent = (
            col("last_at") >= new_alerts.agg(F.min("logged_at") - incident_gap).scalar()
        )
        reopened_keys = materialize(
            join_skewed(self.table.read().filter(is_recent), first_alerts, "server_id")
            .filter(seconds_between("last_at", "since") <= INCIDENT_GAP_SECONDS)
            .select("server_id", "first_at")
        )
        start_times = (
            first_alerts.union(reopened_keys)
            .groupBy("server_id")
            .agg(F.min("since").alias("since"))
        )
        bounds_df = new_alerts.select("logged_at").union(
            reopened_keys.select("first_at")
        )
        recent_alerts = join_skewed(
            self._alerts.read_from(bounds_df), start_times, "server_id"
        )
        recent_alerts = recent_alerts.filter(col("logged_at") >= col("since"))
        self.table.replace(incidents(recent_alerts), reopened_keys, tag)

    def _unseen(self, late_df: DataFrame) -> DataFrame:
        if self._late.n_versions():
            late_df = late_df.join(self._late.read_from(late_df), "log_id", "left_anti")
        return late_df.dropDuplicates(["log_id"])
