"""Input tables that describe a fleet of database servers."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from snapdrift.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which is either a single Parquet file or a directory of them."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """Return an empty input table. `limit(0)` lets the optimizer prune it from the query plan."""
    return spark.createDataFrame([], SCHEMAS[name]).limit(0)


def _lazy_table(name: str) -> cached_property[DataFrame]:
    def read_table(fleet: "Fleet") -> DataFrame:
        return fleet.spark.read.schema(SCHEMAS[name]).parquet(
            table_path(fleet.data_dir, name)
        )

    return cached_property(read_table)


class Fleet:
    """The input tables in one directory, each loaded lazily with its declared schema.

    Assign a DataFrame to an attribute to override that table.
    """

    servers = _lazy_table("servers")
    sources = _lazy_table("sources")
    config_requests = _lazy_table("config_requests")
    sys_objects = _lazy_table("sys_objects")
    sys_columns = _lazy_table("sys_columns")
    sys_indexes = _lazy_table("sys_indexes")
    agent_jobs = _lazy_table("agent_jobs")
    config_rows = _lazy_table("config_rows")
    deliveries = _lazy_table("deliveries")
    repo_files = _lazy_table("repo_files")
    export_runs = _lazy_table("export_runs")
    run_log = _lazy_table("run_log")

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
