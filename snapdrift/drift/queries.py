"""Jobs that compare snapshots, the stored tree and environments.

If `out_dir` is set, they read the snapshot, tree and configuration that other jobs wrote there;
otherwise they read the input tables. If `root` is set, the files under it are used as the tree.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, greatest, lit

from snapdrift.configdata.policy import get_config_tables
from snapdrift.control.tables import open_fleet
from snapdrift.control.targets import get_active_targets, pair_environments
from snapdrift.drift import compare, ownership, rollout
from snapdrift.functions.columns import or_zero
from snapdrift.plans.state import State
from snapdrift.snapshot.deliveries import FILE_KEY
from snapdrift.sources import tree
from snapdrift.sources.fleet import Fleet
from snapdrift.sources.scratch import materialize


def _get_environment_pairs(fleet: Fleet) -> DataFrame:
    return pair_environments(get_active_targets(fleet.servers, fleet.sources))


def drift_check(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    root: str | None = None,
) -> DataFrame:
    """Compare each server's snapshot with the stored tree, file by file.

    Each file is classified as unchanged, changed or missing from the tree. An export file in one of
    the server's managed folders but not in its snapshot is classified as stored-only.
    """
    return State.open(spark, data_dir, out_dir, root).file_statuses()


def drift_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    root: str | None = None,
    limit: int = compare.REPORT_LIMIT,
) -> DataFrame:
    """Return each server's first `limit` differences in report order, and the number omitted."""
    statuses = drift_check(spark, data_dir, out_dir, root)
    differences = materialize(statuses.filter(col("status") != compare.UNCHANGED))
    omitted_counts = differences.groupBy("server_id").agg(
        greatest(count("*") - limit, lit(0)).alias("n_more")
    )
    return compare.get_first_differences(differences, limit).join(
        omitted_counts, "server_id"
    )


def managed_folders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the folders in which each server may delete files, with their stored file counts."""
    state = State.open(spark, data_dir, out_dir)
    files = state.tree().filter(col("part_no") == 0).select("path_key")
    return (
        state.claims()
        .join(
            ownership.explode_ancestor_folders(files).groupBy("folder").count(),
            "folder",
            "left",
        )
        .select("server_id", "folder", "listed_in", or_zero("count").alias("n_stored"))
    )


def folder_ownership_conflicts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find servers that manage the same folder, and the files they would overwrite or delete."""
    state = State.open(spark, data_dir, out_dir)
    return ownership.find_ownership_conflicts(state.snapshot_digests(), state.claims())


def orphaned_folders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find stored export folders that no server manages, and that no run will ever clean up."""
    state = State.open(spark, data_dir, out_dir)
    return ownership.find_orphaned_folders(
        state.snapshot(), state.tree(), state.claims()
    )


def artifact_tree_read(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    root: str | None = None,
) -> DataFrame:
    """Read the directory tree under `root`, defaulting to a fresh checkout of the stored tree.

    The checkout is written to `checkout` and skips paths that are invalid on a file system or would
    escape that directory. If both `root` and `out_dir` are set, the files become the stored tree.
    """
    state = State.open(spark, data_dir, out_dir)
    if root and out_dir:
        state.check_in(root)
    return tree.read_artifact_tree(spark, root or state.check_out())


def rollout_status(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    root: str | None = None,
) -> DataFrame:
    """Report each change's rollout stage: stored for TEST, deployed, promoted, or live in PROD.

    `waiting_for` is the first stage that the file's stored TEST content has not reached. A drop is
    tracked like any other change. `in_order` is false if a later stage has diverged.
    """
    state = State.open(spark, data_dir, out_dir, root)
    return rollout.compute_rollout_progress(
        state.tree_digests(), state.snapshot_digests()
    )
