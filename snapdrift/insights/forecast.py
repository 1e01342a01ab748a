"""Point-in-time features for predicting run failures from data available when each run started."""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, hour, lit, unix_date

from snapdrift.control.targets import DRIFT_CHECK, OFF
from snapdrift.functions.columns import is_true, or_zero
from snapdrift.insights import classifier
from snapdrift.operators.joins import union_all
from snapdrift.runs.log import BUILDER, ERROR
from snapdrift.sources.scratch import materialize

LOOKBACK_DAYS = (1, 2, 7, 28)
FEATURE_COLUMNS = [
    *(f"error_share_{days}d" for days in LOOKBACK_DAYS),
    "is_check",
    "is_daytime",
]

REG_PARAM = 0.01
MAX_ITER = 15


def _epoch_day(timestamp_col: str) -> Column:
    return unix_date(col(timestamp_col).cast("date")).alias("day")


def build_run_features(runs: DataFrame, log: DataFrame) -> DataFrame:
    """Build the `FEATURE_COLUMNS` and the `failed` label for each run whose mode is not `OFF`.

    An error share is the fraction of a server's logged days in the lookback window that had an
    error. Only days before the run's start date are used, to prevent data leakage. History is
    aggregated by day, so the window has one row per day regardless of how often a server runs.
    """
    runs = runs.filter(col("export_mode") != OFF).select("*", _epoch_day("started_at"))
    builder_log = log.filter(col("origin") == BUILDER)
    is_error = col("log_level") == ERROR
    had_error = is_error.cast("int").alias("had_error")
    error_flags = builder_log.select("server_id", _epoch_day("logged_at"), had_error)
    daily_history = (
        union_all([runs.select("server_id", "day"), error_flags])
        .groupBy("server_id", "day")
        .agg(F.max("had_error").alias("had_error"))
    )
    window = Window.partitionBy("server_id").orderBy("day")
    error_shares = {
        f"error_share_{days}d": or_zero(
            avg("had_error").over(window.rangeBetween(-days, -1))
        )
        for days in LOOKBACK_DAYS
    }
    failures = (
        builder_log.filter(is_error)
        .select("run_id", lit(True).alias("failed"))
        .distinct()
    )
    return (
        runs.join(daily_history.withColumns(error_shares), ["server_id", "day"])
        .join(failures, "run_id", "left")
        .select(
            "run_id",
            "server_id",
            "started_at",
            is_true("failed").alias("failed"),
            *error_shares,
            (col("export_mode") == DRIFT_CHECK).alias("is_check"),
            hour("started_at").between(6, 20).alias("is_daytime"),
        )
    )


def fit_failure_model(past_runs: DataFrame) -> PipelineModel:
    """Fit the model on `build_run_features` output, aggregating duplicate examples into weights."""
    examples = past_runs.groupBy(*FEATURE_COLUMNS, col("failed").alias("label")).agg(
        count("*").alias("weight")
    )
    assembler = VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features")
    return classifier.fit(materialize(examples), assembler, REG_PARAM, MAX_ITER)
