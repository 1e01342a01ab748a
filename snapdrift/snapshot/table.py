"""The persisted snapshot table, written by nightly runs, merges, streams and lake exports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from snapdrift.operators.joins import join_skewed, union_all
from snapdrift.runs.order import with_after_run_id
from snapdrift.session import run_concurrently
from snapdrift.snapshot.arrivals import CLEAN, CONTINUING, REPEATING, DeliveryBatch
from snapdrift.snapshot.deliveries import (
    DELIVERY_KEY,
    LAKE_SCOPE,
    SCOPE_KEY,
    as_snapshot_rows,
    get_latest_runs,
)
from snapdrift.snapshot.manifest import add_folders_to_manifests
from snapdrift.sources.warehouse import IS_ADDITION, ScopedTable, Warehouse

SNAPSHOT = "snapshot"


class SnapshotTable(ScopedTable):
    """Stores the files of all scopes as parts, each with the ID of the run that wrote it.

    A scope is rewritten only when its files change. A run that finds them unchanged only records a
    confirmation in `snapshot_runs`, which `dated` joins only to rows without file contents.
    """

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse.table(SNAPSHOT), SCOPE_KEY)
        self._confirmed = warehouse.table("snapshot_runs")
        self._warehouse = warehouse

    def replace(
        self, rows: DataFrame, scopes: DataFrame | None = None, tag: str | None = None
    ) -> DataFrame:
        return super().replace(as_snapshot_rows(rows), scopes, tag)

    def merge(
        self, batch: DataFrame, tag: str | None = None, continuing: bool = False
    ) -> None:
        """Merge a batch of delivered files in a single atomic write.

        Each scope is replaced by its latest delivery, unless that run or a later one is already
        stored. With `continuing`, files missing from the stored delivery are appended to it. A
        batch with no new data creates a version only if it is tagged or is the table's first.

        Servers are unaware of the lake files published on their behalf, so those folders are added
        to their manifests. Otherwise a script that is later removed would never be cleaned up.
        """
        if not self.n_versions():
            self.replace(DeliveryBatch(batch, None).replacements(), tag=tag)
            return
        stored_files = self.read()
        stored_runs = self.scope_runs()
        lake_files = stored_files.filter(col("scope_name").startswith(LAKE_SCOPE))
        incoming, has_no_lake_files = run_concurrently(
            stored_files.sparkSession,
            lambda: DeliveryBatch(batch, stored_runs),
            lake_files.isEmpty,
        )

        def to_stored_rows(files: DataFrame) -> DataFrame:
            return as_snapshot_rows(
                files
                if has_no_lake_files
                else add_folders_to_manifests(files, lake_files)
            )

        rows = to_stored_rows(incoming.replacements())
        has_additions = continuing and incoming.has(CONTINUING)
        if has_additions:
            additions = to_stored_rows(incoming.additions(stored_files))
            rows = union_all([rows, additions.withColumn(IS_ADDITION, lit(True))])
        if tag or has_additions or incoming.has(CLEAN, REPEATING):
            super().replace(rows, tag=tag)

    def dated(self, rows: DataFrame) -> DataFrame:
        """Set `run_id` on file metadata rows to the latest run that wrote or confirmed each file."""
        if not self._confirmed.versions():
            return rows
        joined = join_skewed(rows, self._confirmed.read(), DELIVERY_KEY, "left")
        run_id = coalesce("confirmed_by", "run_id")
        return joined.withColumn("run_id", run_id).select(rows.columns)

    def scope_runs(self) -> DataFrame:
        """Return each scope's latest `run_id`, with `after_run_id` if a nightly job started it."""
        return with_after_run_id(
            self.dated(get_latest_runs(self.read())), self._warehouse
        )

    def confirm(self, scopes: DataFrame, tag: str) -> None:
        """Record that each scope's `run_id` rendered the files already stored by `held_run_id`."""
        confirmations = scopes.selectExpr(
            *SCOPE_KEY, "held_run_id AS run_id", "run_id AS confirmed_by"
        )
        if self._confirmed.versions():
            confirmations = confirmations.unionByName(
                self._confirmed.read().join(scopes, SCOPE_KEY, "left_anti")
            )
        self._confirmed.write(confirmations, tag)

    def is_confirmed(self, tag: str) -> bool:
        """Return whether `confirm` has completed for this tag."""
        return self._confirmed.find(tag) is not None
