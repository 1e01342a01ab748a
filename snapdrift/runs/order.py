"""Define a single ordering across server-initiated runs and nightly runs.

Servers assign their own run IDs independently of the nightly job. A nightly run therefore takes
its ID from a reserved range and records the latest server-initiated run as `after_run_id`. It
sorts after that run and after earlier nightly runs, but before the server's next run.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    lit,
    monotonically_increasing_id,
    when,
)

from snapdrift.operators.joins import join_skewed
from snapdrift.sources.warehouse import Warehouse

OPENED_RUNS = "opened_runs"
FIRST_NIGHT_RUN_ID = 10**15 + 1

_RUN_KEY = ["server_id", "run_id"]
_MIN_RUN_ID = -(2**63)


def last_server_run_id(runs: DataFrame) -> Column:
    """Return `run_id` for a server-initiated run and `after_run_id` for a nightly run."""
    return coalesce(
        *(name for name in ("after_run_id", "run_id") if name in runs.columns)
    )


def run_sort_key(runs: DataFrame) -> Column:
    """Return the key that sorts a server's runs oldest first. It is null if `run_id` is null."""
    if "after_run_id" not in runs.columns:
        return col("run_id")
    return when(col("run_id").isNotNull(), array(last_server_run_id(runs), "run_id"))


def with_after_run_id(df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Look up `after_run_id` by `server_id` and `run_id` for `run_sort_key`, if available."""
    if not warehouse.has(OPENED_RUNS):
        return df
    nightly_runs = (
        warehouse.table(OPENED_RUNS).read_all().select(*_RUN_KEY, "after_run_id")
    )
    return join_skewed(df, nightly_runs, _RUN_KEY, "left")


def assign_new_run_ids(servers: DataFrame, existing_runs: DataFrame) -> DataFrame:
    """Assign each server a `run_id` and `after_run_id` that sort after all `existing_runs`.

    IDs only need to be unique and increasing, so they may have gaps.
    """
    max_run_id = greatest(
        existing_runs.agg(F.max("run_id")).scalar(), lit(FIRST_NIGHT_RUN_ID - 1)
    )
    latest_runs = existing_runs.groupBy("server_id").agg(
        F.max(last_server_run_id(existing_runs)).alias("after_run_id")
    )
    return servers.join(latest_runs, "server_id", "left").withColumns(
        {
            "after_run_id": coalesce("after_run_id", lit(_MIN_RUN_ID)),
            "run_id": max_run_id + 1 + monotonically_increasing_id(),
        }
    )
