"""Group warnings and errors into incidents, so that a burst of failures raises a single alert."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, floor, lag, when

from snapdrift.functions.columns import count_matching
from snapdrift.functions.times import epoch_seconds, seconds_between
from snapdrift.runs.log import DATABASE_KEY, ERROR, WARN

INCIDENT_GAP_SECONDS = 30 * 60


def incidents(alerts: DataFrame) -> DataFrame:
    """Sessionize each server's log rows into incidents, splitting on gaps of over 30 minutes.

    Rows in the same 30-minute bucket always belong to the same incident, so they are aggregated
    first. The window then processes at most 48 rows per server per day, regardless of log volume.
    """
    bucket = (
        floor(epoch_seconds("logged_at") / INCIDENT_GAP_SECONDS)
        .cast("bigint")
        .alias("slot")
    )
    bucket_counts = (
        alerts.select("log_id", *DATABASE_KEY, "logged_at", "log_level")
        .distinct()
        .groupBy(*DATABASE_KEY, bucket)
        .agg(
            F.min("logged_at").alias("first_at"),
            F.max("logged_at").alias("last_at"),
            count_matching("log_level", WARN).alias("n_warnings"),
            count_matching("log_level", ERROR).alias("n_errors"),
        )
    )
    time_range_aggs = [
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    ]
    window = Window.partitionBy("server_id").orderBy("slot")
    is_within_gap = (
        seconds_between(lag("last_at").over(window), "first_at") <= INCIDENT_GAP_SECONDS
    )
    incident_ids = (
        bucket_counts.groupBy("server_id", "slot")
        .agg(*time_range_aggs)
        .withColumn("starts", when(is_within_gap, 0).otherwise(1))
        .select("server_id", "slot", F.sum("starts").over(window).alias("incident"))
    )
    return (
        bucket_counts.join(incident_ids, ["server_id", "slot"])
        .groupBy("server_id", "incident")
        .agg(
            *time_range_aggs,
            F.sum("n_warnings").alias("n_warnings"),
            F.sum("n_errors").alias("n_errors"),
            count_distinct("database_name").alias("n_databases"),
        )
        .drop("incident")
    )
