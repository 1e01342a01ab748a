"""Tables maintained incrementally from the delivery stream."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, explode

from snapdrift.drift import compare
from snapdrift.functions.paths import has_export_extension, leading_folder
from snapdrift.functions.text import format_template
from snapdrift.operators.joins import join_many_to_many, join_skewed
from snapdrift.snapshot import history
from snapdrift.snapshot.deliveries import (
    DELIVERY_KEY,
    SCOPE_KEY,
    SERVER_SCOPE,
    hash_delivered_files,
    build_delivery_timeline,
)
from snapdrift.snapshot.table import SnapshotTable
from snapdrift.sources.scratch import materialize
from snapdrift.sources.warehouse import Warehouse


class LiveSnapshot:
    """Maintains the snapshot, including file contents.

    A newer run overwrites its scope, while further rows from the same run are appended to it.
    """

    name = "live_snapshot"

    def __init__(self, warehouse: Warehouse):
        self.table = SnapshotTable(warehouse)

    def absorb(self, batch_df: DataFrame, tag: str) -> None:
        self.table.merge(batch_df, tag, continuing=True)


class DriftFindings:
    """Tracks the differences between each database delivery and a static stored tree.

    A delivery is compared with the export files in its own folders, excluding their Jobs
    directories, which belong to the server scope.
    """

    name = "drift_findings"

    def __init__(self, warehouse: Warehouse, stored_hashes: DataFrame):
        self.table = warehouse.scoped_table(self.name, DELIVERY_KEY)
        self._seen = warehouse.history("checked_files", "run_id")
        self._stored_hashes = stored_hashes

    @cached_property
    def _stored(self) -> DataFrame:
        return materialize(self._stored_hashes)

    def absorb(self, batch_df: DataFrame, tag: str) -> None:
        database_files = batch_df.filter(col("scope_name") != SERVER_SCOPE)
        new_digests = self._seen.append(
            tag, lambda: compare.compute_file_digests(database_files)
        )
        batch_keys = new_digests.select(*DELIVERY_KEY).distinct()
        recent_digests = self._seen.read_from(new_digests)
        expected_files = join_skewed(
            recent_digests, batch_keys, DELIVERY_KEY, "left_semi"
        )

        folder = leading_folder("path_key")
        in_jobs_dir = col("path_key").startswith(format_template("{}/jobs/", folder))
        export_files = self._stored.filter(
            has_export_extension("path_key") & ~in_jobs_dir
        )
        owned_files = join_many_to_many(
            expected_files.select(*DELIVERY_KEY, folder.alias("folder")).distinct(),
            export_files.select("path_key", folder.alias("folder")),
            ["folder"],
        ).drop("folder")
        statuses = compare.compare_files(
            expected_files, owned_files, self._stored, owner=DELIVERY_KEY
        )
        self.table.replace(
            statuses.filter(col("status") != compare.UNCHANGED), batch_keys, tag
        )


class ChangeFeed:
    """Tracks what each delivery added, changed and removed relative to the previous one.

    A late delivery updates both its own row and that of the next delivery. `recent_runs` stores the
    tail of each scope's timeline, so a batch does not have to scan runs older than its own.
    """

    name = "change_feed"

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.scoped_table(self.name, DELIVERY_KEY)
        self._seen = warehouse.history("delivered_hashes", "run_id")
        self._recent = warehouse.scoped_table("recent_runs", SCOPE_KEY)

    def absorb(self, batch_df: DataFrame, tag: str) -> None:
        batch_keys = (
            self._seen.append(tag, lambda: hash_delivered_files(batch_df))
            .select(*DELIVERY_KEY)
            .distinct()
        )
        known_keys = batch_keys
        if self.table.n_versions():
            min_run_id = batch_keys.agg(F.min("run_id")).scalar()
            recent_changes = self.table.read().filter(col("run_id") >= min_run_id)
            known_keys = known_keys.union(_with_predecessors(recent_changes)).union(
                self._recent.read()
            )
        first_runs = batch_keys.groupBy(*SCOPE_KEY).agg(F.min("run_id").alias("since"))
        timeline = materialize(
            build_delivery_timeline(known_keys)
            .join(first_runs, SCOPE_KEY)
            .filter("run_id >= since")
        )
        compared_runs = self._recent.replace(_with_predecessors(timeline))

        affected_runs = (
            timeline.withColumn("cause", explode(array("run_id", "previous_run_id")))
            .join(
                batch_keys.toDF(*SCOPE_KEY, "cause"), [*SCOPE_KEY, "cause"], "left_semi"
            )
            .select(*DELIVERY_KEY, "previous_run_id")
            .distinct()
        )
        self.table.replace(
            history.count_file_changes(
                self._seen.read_from(compared_runs), affected_runs
            ),
            tag=tag,
        )


def _with_predecessors(timeline: DataFrame) -> DataFrame:
    run_ids = array_compact(array("run_id", "previous_run_id"))
    return timeline.select(*SCOPE_KEY, explode(run_ids).alias("run_id"))
