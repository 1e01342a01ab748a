"""Classify the deliveries in a batch and select the files to write.

Classification reads only key columns. File contents then go from the scan to the writer without a
shuffle, unless their delivery contains duplicate files or started in an earlier batch.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_distinct, when, xxhash64

from snapdrift.operators.joins import bloom_anti_join, join_few
from snapdrift.runs.order import last_server_run_id
from snapdrift.snapshot.deliveries import DELIVERY_KEY, FILE_KEY, SCOPE_KEY
from snapdrift.sources.scratch import materialize
from snapdrift.sources.warehouse import MAX_BROADCAST_KEYS

# The latest delivery overwrites its scope, either as is (CLEAN) or after deduplication (REPEATING).
# Further rows of the stored delivery are appended (CONTINUING), and anything older is OUTDATED.
CLEAN = "clean"
REPEATING = "repeating"
CONTINUING = "continuing"
OUTDATED = "outdated"


def classify_deliveries(batch: DataFrame, stored_runs: DataFrame | None) -> DataFrame:
    """Return each delivery's `n_rows` and status (`fate`), given the run stored for each scope.

    A nightly run's output is superseded by any later server-initiated run; see
    `snapdrift.runs.order`. The window processes only one row per scope and run.
    """
    # A hash collision between two paths only causes an unnecessary deduplication of their delivery.
    counts = batch.groupBy(*DELIVERY_KEY).agg(
        count("*").alias("n_rows"),
        count_distinct(xxhash64("file_path")).alias("n_files"),
    )
    run_id = col("run_id")
    status = when(run_id < F.max(run_id).over(Window.partitionBy(*SCOPE_KEY)), OUTDATED)
    if stored_runs is not None:
        run_cols = run_id.alias("held_run_id"), last_server_run_id(stored_runs).alias(
            "last_run_id"
        )
        counts = counts.join(
            stored_runs.select(*SCOPE_KEY, *run_cols), SCOPE_KEY, "left"
        )
        status = status.when(run_id == col("held_run_id"), CONTINUING)
        status = status.when(run_id <= col("last_run_id"), OUTDATED)
    status = status.when(col("n_rows") > col("n_files"), REPEATING).otherwise(CLEAN)
    return counts.select(*DELIVERY_KEY, "n_rows", status.alias("fate"))


class DeliveryBatch:
    """A batch of delivered files, classified by delivery status (the `fate` column)."""

    def __init__(self, batch: DataFrame, stored_runs: DataFrame | None):
        self._batch = batch
        self._fates = materialize(classify_deliveries(batch, stored_runs))
        totals = self._fates.groupBy("fate").agg(
            count("*").alias("n_deliveries"),
            F.sum("n_rows").alias("n_rows"),
            F.min("run_id").alias("first_run_id"),
            F.max("run_id").alias("last_run_id"),
        )
        self._totals = {row.fate: row for row in totals.collect()}

    def has(self, *statuses: str) -> bool:
        """Return whether any delivery has one of the given statuses."""
        return any(status in self._totals for status in statuses)

    def _of_fate(self, df: DataFrame, status: str) -> DataFrame:
        """Filter `df` to deliveries with the given status, broadcasting the keys if few enough."""
        if not self.has(status):
            return df.limit(0)
        keys = self._fates.filter(col("fate") == status).select(*DELIVERY_KEY)
        if self._totals[status].n_deliveries > MAX_BROADCAST_KEYS:
            return join_few(df, keys, DELIVERY_KEY)
        return df.join(broadcast(keys), DELIVERY_KEY, "left_semi")

    def _clean_files(self) -> DataFrame:
        """Return the files of clean deliveries.

        If there are too many keys to broadcast, only the smaller part of the batch is shuffled.
        """
        clean_totals = self._totals.get(CLEAN)
        n_rows = sum(row.n_rows for row in self._totals.values())
        if (
            clean_totals
            and clean_totals.n_deliveries > MAX_BROADCAST_KEYS
            and 2 * clean_totals.n_rows > n_rows
        ):
            excluded_keys = self._fates.filter(col("fate") != CLEAN).select(
                *DELIVERY_KEY
            )
            return bloom_anti_join(self._batch, excluded_keys, DELIVERY_KEY)
        return self._of_fate(self._batch, CLEAN)

    def replacements(self) -> DataFrame:
        """Return the deduplicated files of the deliveries that overwrite their scopes."""
        deduplicated = self._of_fate(self._batch, REPEATING).dropDuplicates(FILE_KEY)
        return self._clean_files().unionByName(deduplicated)

    def additions(self, stored_files: DataFrame) -> DataFrame:
        """Return the deduplicated files of continuing deliveries that are not in `stored_files`.

        Stored content is never read, so a delivery costs the same however many batches it spans.
        """
        incoming = self._of_fate(self._batch, CONTINUING)
        if not self.has(CONTINUING):
            return incoming
        totals = self._totals[CONTINUING]
        candidates = stored_files.filter(
            col("run_id").between(totals.first_run_id, totals.last_run_id)
        )
        existing_keys = self._of_fate(
            candidates.select(*FILE_KEY, "run_id"), CONTINUING
        )
        return incoming.dropDuplicates(FILE_KEY).join(
            existing_keys, FILE_KEY, "left_anti"
        )
