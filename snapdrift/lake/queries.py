"""Jobs over data lake tables. Each job also accepts custom tables and policies."""

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdrift.control.targets import DEFAULT_MAX_ROWS
from snapdrift.operators.joins import union_all
from snapdrift.plans.state import LAKE_LOG, State
from snapdrift.runs.log import BUILDER, WARN, to_log_rows
from snapdrift.session import run_concurrently
from snapdrift.sources import folders, text_files, tree
from snapdrift.sources.fleet import table_path
from snapdrift.sources.scratch import materialize
from snapdrift.sources.warehouse import Warehouse, writer_with_success_marker

logger = logging.getLogger(__name__)

LAKE_TABLES = (
    "region",
    "nation",
    "customer",
    "supplier",
    "part",
    "orders",
    "lineitem",
    "events",
    "documents",
    "embeddings",
    "pages",
    "benchmark",
    "labels",
    "conversations",
)

POLICIES = {}


def _open_state(spark: SparkSession, data_dir: str, out_dir: str | None) -> State:
    """Open the state at `out_dir`, with any delivered database files included in its snapshot."""
    state = State.open(spark, data_dir, out_dir)
    if out_dir and folders.exists(spark, table_path(data_dir, "deliveries")):
        state.adopt_deliveries()
    return state
