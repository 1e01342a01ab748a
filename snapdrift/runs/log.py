"""Build and parse run log rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, lower, regexp_extract, upper, xxhash64

from snapdrift.functions.columns import ColumnOrName, as_column
from snapdrift.functions.text import format_template, null_if_empty_string
from snapdrift.functions.times import utc_now

INFO, WARN, ERROR = "INFO", "WARN", "ERROR"

# Values of `origin`: BUILDER for building a snapshot, WRITER for publishing or checking it.
BUILDER, WRITER = "T-SQL", "Writer"

DATABASE_KEY = ["server_id", "database_name"]

_DRIFT_MESSAGE_PATTERN = r"(?s)\ADrift: (?:CHANGED|MISSING|STORED_ONLY) (.+)"


def to_log_rows(
    events: DataFrame,
    origin: str,
    level: ColumnOrName = "log_level",
    message: ColumnOrName = "message",
) -> DataFrame:
    """Convert events to the `run_log` schema. `run_id` and `database_name` default to null.

    `log_id` is a hash of the row's values, so a retried task produces the same ID.
    """

    def column_or_null(name: str, data_type: str) -> Column:
        return (
            col(name)
            if name in events.columns
            else lit(None).cast(data_type).alias(name)
        )

    log_rows = events.select(
        column_or_null("run_id", "bigint"),
        "server_id",
        utc_now().alias("logged_at"),
        as_column(level).alias("log_level"),
        lit(origin).alias("origin"),
        column_or_null("database_name", "string"),
        as_column(message).alias("message"),
        utc_now().alias("received_at"),
    )
    return log_rows.select(xxhash64(*log_rows.columns).alias("log_id"), "*")


def drift_message(status: ColumnOrName, path: ColumnOrName) -> Column:
    """Format the log message for a drifted file."""
    return format_template("Drift: {} {}", upper(status), path)


def get_drift_reports(log: DataFrame) -> DataFrame:
    """Return the log rows that report drift, with the lowercased file path as `path_key`."""
    path = null_if_empty_string(
        lower(regexp_extract("message", _DRIFT_MESSAGE_PATTERN, 1))
    )
    candidates = log.filter(
        (col("origin") == WRITER) & col("message").startswith("Drift: ")
    )
    return candidates.withColumn("path_key", path).filter(col("path_key").isNotNull())
