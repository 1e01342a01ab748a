"""Build and parse manifests, which list the folders a server has exclusive write access to."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_remove,
    array_union,
    col,
    collect_list,
    collect_set,
    concat,
    lit,
    lower,
    size,
    sort_array,
    split,
    transform,
    when,
)

from snapdrift.functions.columns import ColumnOrName, entries
from snapdrift.functions.paths import leading_folder
from snapdrift.functions.text import CRLF, format_template, filled_lines, to_single_line
from snapdrift.snapshot.deliveries import MANIFEST, SERVER_SCOPE

MANIFEST_FILE = "manifest.txt"

# Matches comments, absolute paths, drive letters and `..` path traversal, any of which could make
# a cleanup delete files outside the folders that a server owns.
_UNSAFE_LINE_PATTERN = r"\A(?:[#/\\]|[A-Za-z]:)|(?:\A|/)\.\.(?:/|\z)"


def build_manifest_files(profiles: DataFrame, database_files: DataFrame) -> DataFrame:
    """Build one manifest per server profile, listing its server folder and database folders.

    Folders are deduplicated before they are collected. That leaves about one entry per database,
    and a server can have at most 32,767 databases, so the array size is bounded.
    """
    database_folders = (
        database_files.select("server_id", leading_folder("file_path").alias("folder"))
        .distinct()
        .groupBy("server_id")
        .agg(collect_list("folder").alias("folders"))
    )
    all_folders = sort_array(array_union(entries("folders"), array("server_folder")))
    header = format_template(
        "# Folders that this server alone writes to and cleans up.\r\n"
        "# Server: {}\r\n# Environment: {}\r\n",
        to_single_line("server_label"),
        to_single_line("server_environment"),
    )
    return (
        profiles.join(database_folders, "server_id", "left")
        .withColumn("folders", all_folders)
        .withColumn("folder_lines", concat(array_join("folders", CRLF), lit(CRLF)))
        .select(
            "server_id",
            lit(SERVER_SCOPE).alias("scope_name"),
            format_template("{}/" + MANIFEST_FILE, "server_folder").alias("file_path"),
            lit(MANIFEST).alias("object_type"),
            lit("manifest").alias("object_name"),
            size("folders").cast("bigint").alias("n_folders"),
            "folder_lines",
            concat(header, "folder_lines").alias("content"),
        )
    )


def add_folders_to_manifests(files: DataFrame, other_files: DataFrame) -> DataFrame:
    """Return `files` with unlisted folders of `other_files` appended to each server's manifest."""
    folders = other_files.groupBy("server_id").agg(
        sort_array(collect_set(leading_folder("file_path"))).alias("folders")
    )
    unlisted = F.filter(
        entries("folders"),
        lambda folder: ~array_contains(listed_folders("content"), lower(folder)),
    )
    separator = when(col("content").rlike(r"[^\r\n]\z"), CRLF).otherwise("")
    new_content = concat("content", separator, array_join(unlisted, CRLF), lit(CRLF))
    is_manifest = col("object_type") == MANIFEST
    manifests = (
        files.filter(is_manifest)
        .join(folders, "server_id", "left")
        .withColumn(
            "content", when(size(unlisted) > 0, new_content).otherwise(col("content"))
        )
    )
    return files.filter(~is_manifest).unionByName(manifests.drop("folders"))


def listed_folders(content: ColumnOrName) -> Column:
    """Parse a manifest into lowercased folders of two or more segments, skipping unsafe lines."""
    safe_lines = F.filter(
        filled_lines(content), lambda line: ~line.rlike(_UNSAFE_LINE_PATTERN)
    )
    folders = transform(
        safe_lines,
        lambda line: array_join(array_remove(split(lower(line), "/"), ""), "/"),
    )
    return F.filter(folders, lambda folder: folder.contains("/"))
