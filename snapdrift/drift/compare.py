"""Compare snapshots with the stored file tree.

Paths are matched case-insensitively. Contents must match exactly, apart from line endings and a
byte order mark. Contents are hashed as they are read, so only paths and hashes are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, when

from snapdrift.functions.columns import sole_value
from snapdrift.functions.paths import path_key
from snapdrift.operators.documents import concat_parts, with_part_hashes
from snapdrift.operators.joins import union_all
from snapdrift.operators.ordering import top_n_per_group
from snapdrift.snapshot.deliveries import DELIVERY_KEY

UNCHANGED = "unchanged"
CHANGED = "changed"
MISSING = "missing"
STORED_ONLY = "stored_only"
REPORT_LIMIT = 200


def compute_file_digests(files: DataFrame) -> DataFrame:
    """Compute the `path_key` and `text_hash` of delivered or stored files, whole or multipart."""
    key_columns = [
        name for name in (*DELIVERY_KEY, "file_path") if name in files.columns
    ]
    hashed = with_part_hashes(files).withColumnRenamed("part_hashes", "text_hash")
    hashed = hashed.withColumn("path_key", path_key())
    if "part_no" in files.columns:
        # Partition by path_key so that comparing digests by path needs no second shuffle.
        hashed = concat_parts(
            hashed.repartition("path_key"), ["path_key", *key_columns], "text_hash"
        )
    return hashed.select(*key_columns, "path_key", "text_hash")


def stored_hashes(digests: DataFrame) -> DataFrame:
    """Return one `stored_hash` per `path_key`; null if files sharing the key differ in content."""
    return digests.groupBy("path_key").agg(
        sole_value("text_hash").alias("stored_hash"), lit(True).alias("is_stored")
    )


def compare_files(
    expected: DataFrame, owned_paths: DataFrame, stored: DataFrame, owner: Sequence[str]
) -> DataFrame:
    """Return the `status` of every expected or owned `path_key`, grouped by the `owner` columns.

    `expected` holds file digests, `owned_paths` holds the stored paths that each owner is
    responsible for, and `stored` is the output of `stored_hashes`.
    """
    paths = (
        union_all([expected.select(*owner, "path_key", "text_hash"), owned_paths])
        .groupBy(*owner, "path_key")
        .agg(
            sole_value("text_hash").alias("text_hash"),
            count("text_hash").alias("n_expected"),
        )
    )
    status = (
        when(col("n_expected") == 0, STORED_ONLY)
        .when(col("is_stored").isNull(), MISSING)
        .when(col("text_hash") == col("stored_hash"), UNCHANGED)
        .otherwise(CHANGED)
    )
    return paths.join(stored, "path_key", "left").select(
        *owner, "path_key", status.alias("status")
    )


def get_first_differences(statuses: DataFrame, limit: int = REPORT_LIMIT) -> DataFrame:
    """Return the first `limit` differences per server, with their `position`.

    Changed and missing files come before stored-only files, and each group is sorted by path.
    """
    differences = statuses.filter(col("status") != UNCHANGED)
    order_by = [col("status") == STORED_ONLY, "path_key"]
    top_differences = top_n_per_group(
        differences, order_by, ["server_id"], limit, "position"
    )
    return top_differences.select("server_id", "position", "path_key", "status")
