"""Read an input table as a stream and apply its micro-batches to a target table."""

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from snapdrift.sources import folders
from snapdrift.sources.fleet import Fleet, table_path
from snapdrift.sources.schemas import SCHEMAS
from snapdrift.sources.warehouse import ScopedTable, Warehouse

BATCH_BYTES = 4 << 30
MIN_SPLITS = 3


class TableMaintainer(Protocol):
    """Updates `table` incrementally. The tagged write to `table` must be each batch's last step."""

    name: str
    table: ScopedTable

    def absorb(self, batch_df: DataFrame, tag: str) -> None: ...


def read_table_stream(
    fleet: Fleet, table_name: str, warehouse: Warehouse, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read a table as a stream, limiting each micro-batch to `batch_bytes` or a single file.

    A directory is streamed in place, and files added later are picked up. A single-file table is
    first range-partitioned by arrival time into a landing table, with one file per micro-batch.
    """
    spark = fleet.spark
    path = table_path(fleet.data_dir, table_name)
    file_status = folders.stat_path(spark, path)
    reader = spark.readStream.schema(SCHEMAS[table_name]).option("maxFileAge", "36500d")
    if file_status.is_folder:
        return reader.option("maxBytesPerTrigger", batch_bytes).parquet(path)
    n_partitions = max(file_status.n_bytes // batch_bytes + 1, MIN_SPLITS)
    landing_table = warehouse.table(f"landed_{table_name}")
    partitioned_df = getattr(fleet, table_name).repartitionByRange(
        n_partitions, "received_at"
    )
    landing_table.write_once(str(file_status.modified_ms), lambda: partitioned_df)
    return reader.option("maxFilesPerTrigger", 1).parquet(f"{landing_table.path}/*")


def start(
    stream_df: DataFrame,
    maintainer: TableMaintainer,
    warehouse: Warehouse,
    **trigger: object,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to `maintainer`, resuming from its checkpoint.

    `trigger` takes the arguments of `DataStreamWriter.trigger`. By default the query processes all
    available data and then stops.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A new checkpoint restarts batch IDs at 0; the query ID distinguishes that from a replay.
        query_id = warehouse.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        tag = f"batch-{batch_id}.{query_id}"
        if not maintainer.table.has(tag):
            maintainer.absorb(batch_df, tag)

    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{warehouse.root}/checkpoints/{maintainer.name}")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
