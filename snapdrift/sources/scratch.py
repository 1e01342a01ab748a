"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from snapdrift.sources.folders import resolve_hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# The data is mostly scripts and hex digests, and Snappy cannot compress the digests at all.
PARQUET_CODEC = "zstd"

_temp_folder: ContextVar[str | None] = ContextVar("passing_folder", default=None)


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="snapdrift-"))
    return sc.getCheckpointDir()


def _app_scoped_path(spark: SparkSession, label: str) -> str:
    app_dir = f"snapdrift-{spark.sparkContext.applicationId}"
    return f"{_shared_folder(spark).rstrip('/')}/{app_dir}/{label}-{uuid.uuid4().hex}"


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under this application's subdirectory of the checkpoint directory."""
    temp_dir = _temp_folder.get()
    return (
        f"{temp_dir}/{label}-{uuid.uuid4().hex}"
        if temp_dir
        else _app_scoped_path(spark, label)
    )


@contextmanager
def passing_scratch(spark: SparkSession) -> Iterator[None]:
    """Redirect this thread's scratch paths to a temporary directory that is deleted on exit.

    DataFrames materialized inside the block cannot be used after it exits.
    """
    temp_dir = _app_scoped_path(spark, "passing")
    token = _temp_folder.set(temp_dir)
    try:
        yield
    finally:
        _temp_folder.reset(token)
        file_system, hadoop_path = resolve_hadoop_path(spark, temp_dir)
        file_system.delete(hadoop_path, True)


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path, compression=PARQUET_CODEC)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to scratch Parquet files and return a scan of them.

    This truncates lineage like a checkpoint, but downstream steps also get column pruning and
    accurate size statistics, which Spark uses to decide whether to broadcast the data.
    """
    return _stored(df, scratch_path(df.sparkSession, "step"))


def materialize_partitioned(df: DataFrame, column: str) -> DataFrame:
    """Like `materialize`, but partition by `column` so that filters on it prune partitions.

    Each value becomes a directory, so the column must have low cardinality and no empty strings.
    """
    path = scratch_path(df.sparkSession, "step")
    df.write.parquet(path, partitionBy=column, compression=PARQUET_CODEC)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def materialize_and_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build`, then delete the intermediate scratch data it wrote."""
    path = scratch_path(spark, "step")
    with passing_scratch(spark):
        return _stored(build(), path)
