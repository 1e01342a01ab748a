"""Analytics and machine learning jobs over catalogs and logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from snapdrift.functions.times import timestamp_lit
from snapdrift.insights import (
    classifier,
    copies,
    dependencies,
    forecast,
    sensitivity,
    templates,
)
from snapdrift.session import run_concurrently
from snapdrift.sources.fleet import Fleet
from snapdrift.sources.scratch import materialize
from snapdrift.sources.warehouse import Warehouse

DEFAULT_FORECAST_START = "2025-03-24 00:00:00"


def foreign_key_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the foreign keys that form cycles, and so must be added after all their tables exist."""
    return dependencies.find_cyclic_edges(Fleet(spark, data_dir).sys_objects)


def table_load_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topologically sort each database's tables into load levels, referenced tables first.

    Cyclic foreign keys are deferred, and tables in different clusters can be rebuilt independently.
    """
    return dependencies.compute_load_levels(Fleet(spark, data_dir).sys_objects)


def change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the modules that a change to each object could break, directly or transitively."""
    return dependencies.compute_change_impact(Fleet(spark, data_dir).sys_objects)


def twin_database_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find databases that are copies of each other, to suggest which should share a folder."""
    return copies.find_similar_databases(Fleet(spark, data_dir).sys_objects)


def mask_suggestions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score the sensitivity of every table column, and suggest masking the likely sensitive ones.

    Saves the model to `mask_model`, and its metrics on held-out databases to `mask_model_quality`.
    """
    fleet = Fleet(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    scored = sensitivity.score_columns(
        fleet.sys_objects, fleet.sys_columns, warehouse.new_folder("mask_model")
    )
    warehouse.table("mask_model_quality").write(
        classifier.quality(scored, "is_sensitive")
    )
    return scored.withColumn("suggest_mask", col("score") >= 0.5)


def run_failure_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    forecast_start: str = DEFAULT_FORECAST_START,
) -> DataFrame:
    """Train on the runs before `forecast_start`, and predict the failure risk of each later run.

    Saves the model to `failure_model`, and its metrics on later runs to `failure_model_quality`.
    """
    fleet = Fleet(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    runs = materialize(forecast.build_run_features(fleet.export_runs, fleet.run_log))
    is_training = col("started_at") < timestamp_lit(forecast_start)
    model = forecast.fit_failure_model(runs.filter(is_training))
    scored = classifier.with_score(runs.filter(~is_training), model)
    metrics = classifier.quality(scored, "failed")
    run_concurrently(
        spark,
        lambda: model.save(warehouse.new_folder("failure_model")),
        lambda: warehouse.table("failure_model_quality").write(metrics),
    )
    return scored.select("run_id", "server_id", "failed", col("score").alias("risk"))


def log_message_templates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Mine message templates from the run log, and assign one to every log row.

    Writes a summary to `log_templates`, with each template's row count and an example message.
    """
    log = Fleet(spark, data_dir).run_log.withColumn(
        "shape", templates.mask_numeric_tokens("message")
    )
    shapes = materialize(
        log.groupBy("shape").agg(
            count_distinct("log_id").alias("n_rows"), F.min("message").alias("example")
        )
    )
    shape_templates = materialize(templates.learn_templates(shapes))
    summary = shape_templates.groupBy("template").agg(
        F.sum("n_rows").alias("n_rows"), F.min("example").alias("example")
    )
    template_counts = Warehouse(spark, out_dir).table("log_templates").write(summary)
    lookup = shape_templates.select("shape", "template").join(
        template_counts.drop("example"), "template"
    )
    log_rows = log.select("log_id", "log_level", "shape").distinct()
    return log_rows.join(lookup, "shape", "left").select(
        "log_id", "log_level", "template", "n_rows"
    )
