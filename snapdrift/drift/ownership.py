"""Folder ownership: which server manages which folders of the shared tree."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    octet_length,
    when,
)

from snapdrift.control.targets import SERVER_ROOT
from snapdrift.functions.columns import ColumnOrName, as_column, or_zero, sole_value
from snapdrift.functions.paths import (
    ancestors,
    has_export_extension,
    leading_folder,
    path_key,
)
from snapdrift.operators.joins import join_many_to_many, join_skewed
from snapdrift.snapshot.deliveries import MANIFEST
from snapdrift.snapshot.manifest import MANIFEST_FILE, listed_folders
from snapdrift.sources.scratch import materialize


def may_match_manifest(manifests: DataFrame, key: ColumnOrName = "path_key") -> Column:
    """Prefilter stored paths by manifest file name; all pass if any manifest is named otherwise."""
    nonstandard = manifests.select("path_key").filter(
        ~col("path_key").endswith(MANIFEST_FILE)
    )
    return as_column(key).endswith(MANIFEST_FILE) | nonstandard.exists()


def get_folder_claims(snapshot: DataFrame, tree: DataFrame) -> DataFrame:
    """Return each server's managed folders, lower-cased.

    `listed_in` says whether a folder is in the new manifest, the old one or both. The old manifest,
    read from the stored tree, allows a retired database's folder to be cleaned up. A server without
    a new manifest manages no folders.
    """
    is_manifest = col("object_type") == MANIFEST
    new_manifests = snapshot.filter(is_manifest).select(
        "server_id", path_key(), "content"
    )
    candidates = tree.select(path_key(), "content").filter(
        may_match_manifest(new_manifests)
    )
    old_manifests = new_manifests.drop("content").join(candidates, "path_key")
    manifests = new_manifests.withColumn("listed_in", lit("new")).unionByName(
        old_manifests.withColumn("listed_in", lit("old"))
    )
    return (
        manifests.withColumn("folder", explode(listed_folders("content")))
        .groupBy("server_id", "folder")
        .agg(coalesce(sole_value("listed_in"), lit("both")).alias("listed_in"))
    )


def explode_ancestor_folders(files: DataFrame) -> DataFrame:
    """Explode each file into one row per ancestor `folder` that a manifest could list."""
    return files.withColumn("folder", explode(ancestors("path_key", min_segments=2)))


def get_claimed_paths(stored: DataFrame, claims: DataFrame) -> DataFrame:
    """Return each stored `path_key` that a server may delete, with one row per matching claim."""
    paths = stored.select("path_key").filter(has_export_extension("path_key"))
    return (
        explode_ancestor_folders(paths)
        .join(claims, "folder")
        .select("server_id", "path_key")
    )


def find_ownership_conflicts(digests: DataFrame, claims: DataFrame) -> DataFrame:
    """Find pairs of servers that manage the same folder, and compare their files under it.

    The self-joins produce only the server pairs and the paths that both servers have.
    """

    def build_join_sides(df: DataFrame, *columns: str) -> list[DataFrame]:
        renamed = df.withColumnRenamed("server_id", "server")
        names = ("server", *columns)
        return [
            renamed.withColumnsRenamed({n: f"{n}_{side}" for n in names})
            for side in "ab"
        ]

    def pair_servers(df: DataFrame, join_keys: list[str], column: str) -> DataFrame:
        paired = join_many_to_many(*build_join_sides(df, column), join_keys)
        return paired.filter(col("server_a") < col("server_b"))

    claims = claims.select("server_id", "folder")
    shared_folders = claims.groupBy("folder").count().filter(col("count") > 1)
    conflicts = materialize(join_skewed(claims, shared_folders, "folder", "left_semi"))
    files = materialize(
        explode_ancestor_folders(digests)
        .join(conflicts, ["server_id", "folder"])
        .groupBy("server_id", "folder", "path_key")
        .agg(sole_value("text_hash").alias("text"))
    )
    counts = conflicts.join(
        files.groupBy("server_id", "folder").count(), conflicts.columns, "left"
    )
    pair_key = ["folder", "server_a", "server_b"]
    overlaps = (
        pair_servers(files, ["folder", "path_key"], "text")
        .groupBy(*pair_key)
        .agg(
            count("*").alias("n_both"),
            count_if(col("text_a") == col("text_b")).alias("n_agree"),
        )
    )
    n_both = or_zero("n_both")
    n_agree = or_zero("n_agree")
    return (
        pair_servers(counts, ["folder"], "count")
        .join(overlaps, pair_key, "left")
        .select(
            *pair_key,
            (or_zero("count_a") - n_both).alias("n_only_a"),
            (or_zero("count_b") - n_both).alias("n_only_b"),
            n_agree.alias("n_agree"),
            (n_both - n_agree).alias("n_clash"),
        )
    )


def find_orphaned_folders(
    snapshot: DataFrame, tree: DataFrame, claims: DataFrame
) -> DataFrame:
    """Find folders with export files that are in no snapshot and are not managed by any server."""
    size = octet_length("content").alias("size")
    files = tree.select("path_key", "part_no", size, "modified_at")
    managed = claims.select("folder").distinct()
    claimed = join_skewed(
        explode_ancestor_folders(files), managed, "folder", "left_semi"
    )
    tracked_paths = claimed.select("path_key").union(snapshot.select(path_key()))
    is_server_file = col("path_key").startswith(f"{SERVER_ROOT.lower()}/")
    folder = when(is_server_file, leading_folder("path_key", 3)).otherwise(
        leading_folder("path_key")
    )
    # Use a left join: an anti-join would be pushed below the projection and shuffle file contents.
    known_paths = tracked_paths.distinct().withColumn("is_known", lit(True))
    return (
        files.filter(has_export_extension("path_key") & folder.isNotNull())
        .join(known_paths, "path_key", "left")
        .filter(col("is_known").isNull())
        .groupBy(folder.alias("folder"))
        .agg(
            count_if(col("part_no") == 0).alias("n_files"),
            F.sum("size").alias("n_bytes"),
            F.max("modified_at").alias("last_modified_at"),
        )
    )
