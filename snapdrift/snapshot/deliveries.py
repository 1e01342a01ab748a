"""Derive the current snapshot from deliveries.

A scope is a set of files that are replaced together: one database, or the server's own jobs and
manifest. A delivery is a full export of a scope in one run, and a server's snapshot is the latest
delivery of each of its scopes. Deliveries can be duplicated or arrive out of order.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, lead, lit, row_number

from snapdrift.functions.text import text_hash
from snapdrift.operators.documents import with_part_hashes

SCOPE_KEY = ["server_id", "scope_name"]
DELIVERY_KEY = [*SCOPE_KEY, "run_id"]
FILE_KEY = [*SCOPE_KEY, "file_path"]

SERVER_SCOPE = "(Server)"
# Each lake table is a separate scope, named with this prefix.
LAKE_SCOPE = "(Lake) "
MANIFEST, CATALOG = "Manifest", "Catalog"

FILE_COLUMNS = [
    "file_path",
    "object_type",
    "schema_name",
    "object_name",
    "part_no",
    "content",
]
SNAPSHOT_COLUMNS = [*DELIVERY_KEY, *FILE_COLUMNS, "part_hashes"]


def as_snapshot_rows(files: DataFrame) -> DataFrame:
    """Project files onto the snapshot schema, defaulting to a single part named after the scope."""
    defaults = {
        "part_no": lit(0),
        "schema_name": lit(None).cast("string"),
        "object_name": col("scope_name"),
    }
    missing_cols = {
        name: value for name, value in defaults.items() if name not in files.columns
    }
    return with_part_hashes(files.withColumns(missing_cols)).select(*SNAPSHOT_COLUMNS)


def get_latest_runs(deliveries: DataFrame) -> DataFrame:
    """Return the highest `run_id` for each scope."""
    return deliveries.groupBy(*SCOPE_KEY).agg(F.max("run_id").alias("run_id"))


def get_latest_delivery_rows(deliveries: DataFrame) -> DataFrame:
    """Return the rows of each scope's latest delivery, including duplicates.

    This uses an inner join because Spark would push a semi-join below a projection, shuffling the
    full file contents even when the caller has reduced them to hashes.
    """
    return deliveries.join(get_latest_runs(deliveries), DELIVERY_KEY)


def get_snapshot_files(deliveries: DataFrame) -> DataFrame:
    """Return one row per file in each scope's latest delivery."""
    return get_latest_delivery_rows(deliveries).dropDuplicates(FILE_KEY)


def hash_delivered_files(deliveries: DataFrame) -> DataFrame:
    """Return the delivery key, `file_path` and `text_hash` of every delivered row."""
    return deliveries.select(
        *DELIVERY_KEY, "file_path", text_hash("content").alias("text_hash")
    )


def build_delivery_timeline(deliveries: DataFrame) -> DataFrame:
    """Return one row per delivery with `previous_run_id`, `next_run_id` and `n_newer`.

    `n_newer` counts the scope's later deliveries. The window processes only one row per scope and
    run, regardless of the number of files.
    """
    newest_first = Window.partitionBy(*SCOPE_KEY).orderBy(desc("run_id"))
    return (
        deliveries.select(*DELIVERY_KEY)
        .distinct()
        .withColumns(
            {
                "previous_run_id": lead("run_id").over(newest_first),
                "next_run_id": lag("run_id").over(newest_first),
                "n_newer": row_number().over(newest_first).cast("bigint") - 1,
            }
        )
    )
