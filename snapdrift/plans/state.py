"""Access to the pipeline state persisted by previous runs."""

import datetime
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdrift.control.tables import open_fleet
from snapdrift.drift import compare, ownership
from snapdrift.functions.paths import path_key
from snapdrift.functions.times import utc_now
from snapdrift.operators.documents import as_single_part, with_part_hashes
from snapdrift.operators.joins import union_all
from snapdrift.runs.order import OPENED_RUNS
from snapdrift.snapshot.deliveries import as_snapshot_rows, get_latest_delivery_rows
from snapdrift.snapshot.table import SNAPSHOT, SnapshotTable
from snapdrift.sources.fleet import Fleet
from snapdrift.sources.tree import ManagedTree, list_tree, read_parts
from snapdrift.sources.warehouse import ScopedTable, Warehouse

STORED_TREE = "stored_tree"
RUNS = "runs"
NIGHTS = "nights"
FINISHED_NIGHTS = "finished_nights"
EXPORT_LOG = "export_log"
PUBLISH_LOG = "publish_log"
CHECK_LOG = "check_log"
FOLDER_LOG, LAKE_LOG = "folder_log", "lake_log"


def as_tree_rows(files: DataFrame) -> DataFrame:
    """Project files onto the stored tree schema. Files without `part_no` become a single part."""
    parts = with_part_hashes(
        files if "part_no" in files.columns else as_single_part(files)
    )
    return parts.select(
        "file_path", "part_no", "content", "modified_at", path_key(), "part_hashes"
    )


@dataclass(frozen=True)
class State:
    """The current snapshot, stored tree, runs and log.

    Each is initially read from the input tables and is maintained in the warehouse once a run
    writes to it. Files are stored as parts; see `snapdrift.operators.documents`. If `other_tree` is
    set, comparisons use it instead of the stored tree. If `snapshot_version` is set, they read the
    snapshot as of that version.
    """

    fleet: Fleet
    warehouse: Warehouse
    other_tree: DataFrame | None = None
    snapshot_version: int | None = None

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None = None,
        root: str | None = None,
    ) -> "State":
        """Load the state at `out_dir`, including the configuration applied there.

        If `root` is given, the files on disk under that folder are used instead of the stored tree.
        """
        state = cls(*open_fleet(spark, data_dir, out_dir))
        return state.looking_at(root) if root else state

    def looking_at(self, root: str) -> "State":
        """Return a copy of this state whose tree is the files currently on disk under `root`."""
        files = read_parts(list_tree(self.spark, root)).withColumn(
            "modified_at", utc_now()
        )
        return replace(self, other_tree=as_tree_rows(files))

    @property
    def spark(self) -> SparkSession:
        return self.fleet.spark

    @cached_property
    def snapshot_table(self) -> SnapshotTable:
        return SnapshotTable(self.warehouse)

    @cached_property
    def tree_table(self) -> ScopedTable:
        return self.warehouse.scoped_table(STORED_TREE, ["path_key"])

    def has_own_snapshot(self) -> bool:
        """Return whether the snapshot is read from the warehouse rather than the deliveries."""
        return self.warehouse.has(SNAPSHOT)

    def snapshot(self) -> DataFrame:
        """Return all servers' files with their run IDs. Delivered rows may contain duplicates."""
        if self.has_own_snapshot():
            return self.snapshot_table.read(as_of=self.snapshot_version)
        return get_latest_delivery_rows(as_snapshot_rows(self.fleet.deliveries))

    def snapshot_listing(self) -> DataFrame:
        """Return the snapshot without file contents, with the last run that refreshed each file."""
        listing = self.snapshot().drop("content")
        return (
            self.snapshot_table.dated(listing) if self.has_own_snapshot() else listing
        )

    def adopt_deliveries(self) -> None:
        """Initialize the warehouse snapshot from the deliveries if it does not exist yet."""
        if not self.has_own_snapshot():
            self.snapshot_table.merge(self.fleet.deliveries)

    def snapshot_digests(self) -> DataFrame:
        """Return the path and hash of each snapshot file."""
        if self.has_own_snapshot():
            return compare.compute_file_digests(self.snapshot_listing())
        return get_latest_delivery_rows(
            compare.compute_file_digests(self.fleet.deliveries)
        )

    def _has_input_tree(self) -> bool:
        return self.other_tree is None and not self.warehouse.has(STORED_TREE)

    def tree(self) -> DataFrame:
        """Return the stored files, or `other_tree` if it is set."""
        if self._has_input_tree():
            return self.tree_at(0)
        return self.tree_table.read() if self.other_tree is None else self.other_tree

    def tree_at(self, version_number: int) -> DataFrame:
        """Return the stored files as of a table version. Version 0 returns the input files."""
        if version_number:
            return self.tree_table.read(as_of=version_number)
        return as_tree_rows(self.fleet.repo_files)

    def tree_digests(self) -> DataFrame:
        """Return the path and hash of each stored file."""
        files = self.fleet.repo_files if self._has_input_tree() else self.tree()
        return compare.compute_file_digests(files)

    def stored_hashes(self) -> DataFrame:
        """Return the hash for each stored path."""
        return compare.stored_hashes(self.tree_digests())

    def claims(self) -> DataFrame:
        """Return the folders that each server manages."""
        return ownership.get_folder_claims(self.snapshot(), self.tree())

    def file_statuses(self) -> DataFrame:
        """Return the `status` of each path that a server expects or claims."""
        claimed = ownership.get_claimed_paths(self.tree(), self.claims())
        expected = self.snapshot_digests()
        return compare.compare_files(
            expected, claimed, self.stored_hashes(), ["server_id"]
        )

    def own_checkout(self) -> ManagedTree:
        """Write the stored tree to a new folder on disk."""
        return ManagedTree(self.tree(), self.warehouse.new_folder("checkout"))

    def check_out(self) -> str:
        """Create a checkout with `own_checkout` and return its root path."""
        return self.own_checkout().root

    def check_in(self, root: str) -> None:
        """Overwrite the stored tree with the files under `root`, such as an edited working copy."""
        self.tree_table.replace_all(self.looking_at(root).tree())

    def runs(self) -> DataFrame:
        """Return all runs. `finished_at` is null for runs that were opened but never closed."""
        input_runs = self.fleet.export_runs
        if not self.warehouse.has(OPENED_RUNS):
            return input_runs
        nightly_runs = (
            self.warehouse.table(OPENED_RUNS).read_all().dropna(subset=["run_id"])
        )
        if self.warehouse.has(RUNS):
            finish_times = (
                self.warehouse.table(RUNS).read_all().select("run_id", "finished_at")
            )
            nightly_runs = nightly_runs.join(finish_times, "run_id", "left")
        return union_all([input_runs, nightly_runs]).select(
            *input_runs.columns, "after_run_id"
        )

    def own_log(self) -> list[DataFrame]:
        """Return the log tables that jobs have written to the warehouse."""
        names = (EXPORT_LOG, PUBLISH_LOG, CHECK_LOG, FOLDER_LOG, LAKE_LOG)
        return [
            self.warehouse.table(name).read_all()
            for name in names
            if self.warehouse.has(name)
        ]

    def log(self) -> DataFrame:
        """Return the union of the input log and the warehouse logs."""
        return union_all([self.fleet.run_log, *self.own_log()])

    def known_runs(self) -> DataFrame:
        """Return all runs in the run tables, deliveries and snapshot, including duplicates."""
        run_dfs = [self.runs(), self.fleet.deliveries.select("server_id", "run_id")]
        if self.has_own_snapshot():
            run_dfs.append(self.snapshot_table.scope_runs())
        return union_all(run_dfs)

    def _nights_in(self, table_name: str) -> list[str]:
        return [version.tag for version in self.warehouse.table(table_name).versions()]

    def last_night(self) -> str | None:
        """Return the night for which runs were most recently opened, if any."""
        return next(reversed(self._nights_in(OPENED_RUNS)), None)

    def did_both_steps(self, night: str | None) -> bool:
        """Return whether the night's snapshot has been built, then published and checked."""
        return night in self._nights_in(FINISHED_NIGHTS)

    def next_night(self, both_steps: bool = False) -> str:
        """Return the last night if its requested steps are incomplete, otherwise a new night.

        A new night is named after the first unused date following the last run in the input.
        """
        last_night = self.last_night()
        if last_night and last_night not in self._nights_in(RUNS):
            return last_night
        if (
            both_steps
            and last_night in self._nights_in(NIGHTS)
            and not self.did_both_steps(last_night)
        ):
            return last_night
        last_date = self.fleet.export_runs.agg(
            F.max("started_at").cast("date")
        ).first()[0]
        start_date = (
            last_date + datetime.timedelta(days=1)
            if last_date
            else datetime.date.today()
        )
        existing_nights = set(self._nights_in(OPENED_RUNS))
        candidates = (
            str(start_date + datetime.timedelta(days=offset)) for offset in count()
        )
        return next(night for night in candidates if night not in existing_nights)
