"""Jobs that query and update the control tables.

The merge jobs read the table under `out_dir` if a previous run wrote one, and fall back to the
input tables otherwise. Each returns the merged rows with their change type.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat

from snapdrift.control import requests, targets
from snapdrift.control.report import build_change_report
from snapdrift.control.tables import ControlTables, open_fleet
from snapdrift.session import run_concurrently
from snapdrift.sources.fleet import Fleet
from snapdrift.sources.warehouse import Warehouse


def export_targets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report each active source's export path and health status for the nightly refresh."""
    fleet, _ = open_fleet(spark, data_dir, out_dir)
    return targets.with_health_log_columns(
        targets.get_active_targets(fleet.servers, fleet.sources)
    ).select(
        "db_id",
        "server_id",
        "environment",
        "base_path",
        "health",
        "log_level",
        "message",
    )


def source_info(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Render the `database.json` metadata file for every healthy source on a known server."""
    fleet, _ = open_fleet(spark, data_dir, out_dir)
    healthy_targets = targets.get_active_targets(fleet.servers, fleet.sources).filter(
        (col("health") == "ok") & col("server_label").isNotNull()
    )
    return targets.render_source_info_files(healthy_targets).select(
        "db_id", concat("base_path", "sub_path").alias("file_path"), "content"
    )


def _open_control_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> ControlTables:
    return ControlTables(Fleet(spark, data_dir), Warehouse(spark, out_dir))


def merge_settings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply default settings to the servers without overwriting existing values."""
    return _open_control_tables(spark, data_dir, out_dir).merge_settings()


def merge_job_patterns(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert the requested job patterns that a server does not have yet."""
    return _open_control_tables(spark, data_dir, out_dir).merge_patterns()


def merge_sources(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Register requested databases and enable or disable existing ones, setting audit columns."""
    merged = _open_control_tables(spark, data_dir, out_dir).merge_sources()
    return merged.drop("db_id", "folder_name", "environment")


def merge_table_specs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the requested table specs, and reject those that match no source."""
    tables = _open_control_tables(spark, data_dir, out_dir)
    merged, _ = run_concurrently(
        spark, tables.merge_specs, tables.set_aside_spec_requests
    )
    return merged.drop(*requests.SOURCE_KEY)


def apply_configuration(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply all requests to the four control tables, and count the changes per server and table.

    Sources are merged before table specs, so one batch of requests can register a database and
    its tables. Requests that cannot be applied are written to `rejected_requests` with the reason.
    """
    tables = _open_control_tables(spark, data_dir, out_dir)
    sources = tables.merge_sources()
    settings, patterns, specs, rejected_requests = run_concurrently(
        spark,
        tables.merge_settings,
        tables.merge_patterns,
        tables.merge_specs,
        tables.set_aside_requests,
    )
    merged_tables = {
        requests.SETTING: settings,
        requests.SOURCE: sources,
        requests.TABLE_SPEC: specs,
        requests.JOB_PATTERN: patterns,
    }
    return build_change_report(tables.fleet.servers, merged_tables, rejected_requests)
