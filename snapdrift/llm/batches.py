"""Running NumPy and Arrow code over texts, with memory that does not depend on the batch size."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import from_arrow_type

SLICE_BYTES = 2 << 20
BATCH_BYTES = 8_000_000
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Tool = TypeVar("Tool")


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Have Spark send Python `BATCH_BYTES` at a time, unless the session has its own setting.

    The default suits short rows. With whole texts, the JVM and each worker would hold several
    copies of a batch of 64 MB, all outside the executor's heap.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into runs that exceed `limit` by no more than the size of their first item."""
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // limit)) + 1
    return (slice(a, b) for a, b in pairwise([0, *cuts.tolist(), len(sizes)]) if b > a)


def slice_texts(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut a batch into runs of whole texts, of about `limit` bytes each."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy() + 1, limit)


def make_text_udf(
    compute: Callable[[pa.Array], pa.Array], result: pa.DataType
) -> Callable[[Column | str], Column]:
    """Turn a function from a few texts, none of them null, to their results into a column one."""

    def over_batch(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        parts = [compute(texts[rows]).cast(result) for rows in slice_texts(texts)]
        return pa.concat_arrays(parts) if parts else pa.array([], result)

    configure_arrow_batch_size(SparkSession.active())
    over_batch.__name__ = compute.__name__
    function = arrow_udf(over_batch, from_arrow_type(result))
    return lambda text: function(
        (col(text) if isinstance(text, str) else text).cast("string")
    )


def with_struct_fields(
    df: DataFrame, value: Column, fields: pa.StructType
) -> DataFrame:
    """Add each field of a struct as a column. Spark still computes the struct only once."""
    return df.withColumns({field.name: value[field.name] for field in fields})


def cache_per_worker(
    spark: SparkSession, data: object, build: Callable[..., Tool]
) -> Callable[[], Tool]:
    """Broadcast plain `data` of bounded size, and build a tool from it once per Python worker.

    A worker holds on to a broadcast value between tasks, so the tool's caches outlive a task too.
    """
    shared = spark.sparkContext.broadcast({"data": data})

    def tool() -> Tool:
        held = shared.value
        if "tool" not in held:
            held["tool"] = build(held["data"])
        return held["tool"]

    return tool


def to_python_strings(strings: pa.Array) -> list:
    """Arrow strings or bytes as a list. For many short ones, `to_pylist` is ten times slower."""
    return strings.to_numpy(zero_copy_only=False).tolist()


def struct_array(**fields) -> pa.StructArray:
    """An Arrow struct array with one field per argument."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def list_array(bounds: np.ndarray, values) -> pa.ListArray:
    """The Arrow lists `values[bounds[i]:bounds[i + 1]]`."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each item of consecutive runs, the number of its run."""
    return np.repeat(np.arange(len(lengths)), lengths)


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """For each item of consecutive runs, its place within its run."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], lengths)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each run of whole numbers; 0 for an empty run."""
    return np.diff(lengths_to_offsets(values)[bounds])
