"""Streaming jobs that process all available input and return the table they maintain.

Each micro-batch reads at most `batch_bytes` of files. When rerun with the same `out_dir`, a job
resumes from its checkpoint and reads only new files. To run a job continuously, pass its maintainer
and a trigger to `runner.start`.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from snapdrift.operators.documents import compute_text_hashes
from snapdrift.plans.state import State
from snapdrift.snapshot.deliveries import FILE_KEY
from snapdrift.sources.fleet import Fleet
from snapdrift.sources.warehouse import ScopedTable, Warehouse
from snapdrift.streaming import runner
from snapdrift.streaming.deliveries import ChangeFeed, DriftFindings, LiveSnapshot
from snapdrift.streaming.log import HealthBoard, Incidents
from snapdrift.streaming.runner import BATCH_BYTES


def _process_backlog(
    fleet: Fleet,
    source_table: str,
    out_dir: str | None,
    batch_bytes: int,
    maintainer_factory: Callable[[Warehouse], runner.TableMaintainer],
) -> ScopedTable:
    warehouse = Warehouse(fleet.spark, out_dir, sole_writer=True)
    maintainer = maintainer_factory(warehouse)
    stream_df = runner.read_table_stream(fleet, source_table, warehouse, batch_bytes)
    runner.start(stream_df, maintainer, warehouse).awaitTermination()
    if not maintainer.table.n_versions():
        maintainer.absorb(getattr(fleet, source_table).limit(0), "empty")
    return maintainer.table


def stream_snapshot_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Update the `snapshot` table as deliveries arrive, tolerating late and duplicate ones.

    Nightly runs may write to the same table. A delivery from a run newer than those the nightly run
    knew of overwrites its rendered output; a delivery from an earlier run is treated as late.
    """
    snapshot = _process_backlog(
        Fleet(spark, data_dir), "deliveries", out_dir, batch_bytes, LiveSnapshot
    )
    return snapshot.dated(
        compute_text_hashes(snapshot.read(), [*FILE_KEY, "run_id", "object_type"])
    )


def stream_drift_check(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Check each database delivery against the stored tree as it arrives."""
    state = State.open(spark, data_dir, out_dir)
    maintainer_factory = partial(DriftFindings, stored_hashes=state.stored_hashes())
    return _process_backlog(
        state.fleet, "deliveries", out_dir, batch_bytes, maintainer_factory
    ).read()


def stream_artifact_changes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Maintain a per-delivery change feed, correcting it when an older delivery arrives late."""
    return _process_backlog(
        Fleet(spark, data_dir), "deliveries", out_dir, batch_bytes, ChangeFeed
    ).read()


def stream_source_health(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Track each database's last attempt, last success and failures since that success."""
    return _process_backlog(
        Fleet(spark, data_dir), "run_log", out_dir, batch_bytes, HealthBoard
    ).read()


def stream_log_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Group each server's warnings and errors into incidents as they stream in."""
    return _process_backlog(
        Fleet(spark, data_dir), "run_log", out_dir, batch_bytes, Incidents
    ).read()
