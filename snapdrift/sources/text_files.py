"""Read and write tables as ordered text files: UTF-8 without a BOM, with CRLF line endings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    from_json,
    get,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_extract,
    size,
    split,
    struct,
    substr,
    to_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    NumericType,
    StructField,
    StructType,
    TimestampNTZType,
)

from snapdrift.functions.columns import ColumnOrName, as_column, column_named, or_zero
from snapdrift.functions.json import LOSSLESS_JSON_OPTIONS
from snapdrift.functions.text import CRLF, format_template
from snapdrift.operators.ordering import aggregate_over_slices, sort_evenly
from snapdrift.session import get_shuffle_partitions
from snapdrift.sources.folders import to_qualified_uri
from snapdrift.sources.scratch import materialize
from snapdrift.sources.warehouse import writer_with_success_marker

LINES_PER_FILE = 100_000

# For `file:` targets only: clients for other storage systems need the default local file system.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

_NULL = "null"
# These types round-trip losslessly through a cast to string.
_PLAIN_TYPES = (BooleanType, NumericType, DateType, TimestampNTZType)


def write_lines(
    df: DataFrame,
    line: ColumnOrName,
    path: str,
    order_by: Sequence[ColumnOrName] = (),
    partition_by: Sequence[str] = (),
    lines_per_file: int = LINES_PER_FILE,
    checksum_files: bool = True,
) -> None:
    """Write one line per row to a new directory, sorted by `order_by` across files in name order.

    On a local or mounted disk, Hadoop writes a hidden `.crc` file per output file, which only it
    reads. That doubles the cost of creating small files, so `checksum_files` can be disabled.
    """
    skip_checksums = not checksum_files and to_qualified_uri(
        df.sparkSession, path
    ).startswith("file:")
    # Opening many small files is slow regardless of their size, so partitions are not coalesced.
    num_partitions = get_shuffle_partitions(df.sparkSession) if partition_by else None
    rows = (
        sort_evenly(df, [*partition_by, *order_by], num_partitions) if order_by else df
    )
    (
        writer_with_success_marker(
            rows.select(*partition_by, as_column(line).alias("line"))
        )
        .option("maxRecordsPerFile", lines_per_file)
        .options(**(_NO_CHECKSUM_OPTIONS if skip_checksums else {}))
        .partitionBy(*partition_by)
        .text(path, lineSep=CRLF)
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of text files into a `line` column, in no guaranteed order."""
    return spark.read.text(path, lineSep=CRLF).withColumnRenamed("value", "line")


def read_numbered_lines(
    spark: SparkSession, path: str, columns: Sequence[ColumnOrName] = ("line",)
) -> DataFrame:
    """Read `write_lines` output, returning each line's `row_no` and `columns` derived from `line`.

    The files are scanned once, line by line. Row numbers are not stored, so inserting a row does
    not change every later line; they are computed from the line count preceding each file split.
    """
    split_cols = {
        "_file": col("_metadata.file_name"),
        "_offset": col("_metadata.file_block_start"),
    }
    indexed_lines = read_lines(spark, path).withColumns(
        {**split_cols, "_line": monotonically_increasing_id()}
    )
    rows = materialize(indexed_lines.select(*split_cols, "_line", *columns))
    # Task and file numbers can exceed their zero padding, which breaks lexicographic name order.
    task_no, file_no = (
        regexp_extract("_file", pattern, 1).try_cast("int")
        for pattern in (r"^part-(\d+)", r"c(\d+)\.txt")
    )
    split_stats = rows.groupBy(*split_cols).agg(
        count("*").alias("_size"), F.min("_line").alias("_first")
    )
    row_offsets = aggregate_over_slices(
        split_stats,
        task_no,
        struct(file_no, *split_cols),
        [],
        "_size",
        F.sum,
        "_earlier",
    )
    row_no = or_zero("_earlier") + col("_line") - col("_first") + 1
    return rows.join(materialize(row_offsets), list(split_cols)).select(
        row_no.alias("row_no"), *map(column_named, rows.columns[3:])
    )


def to_json_line(columns: Sequence[ColumnOrName]) -> Column:
    """Serialize columns as a JSON line. Nulls are omitted, keeping them distinct from any string."""
    return to_json(struct(*columns), LOSSLESS_JSON_OPTIONS)


def parse_json_line(line: ColumnOrName, schema: StructType) -> Column:
    """Parse `to_json_line` output once into one column per field, failing on a malformed line."""
    return inline(
        array(from_json(line, schema, {**LOSSLESS_JSON_OPTIONS, "mode": "FAILFAST"}))
    )


def to_tsv_line(columns: Sequence[Column], schema: StructType) -> Column:
    """Serialize column values as a tab-separated line, without column names.

    Numbers, booleans, dates and timestamps without a time zone are cast to string. Nulls and all
    other types are JSON-encoded, which escapes tabs and line breaks.
    """

    def serialize_field(value: Column, field: StructField) -> Column:
        if isinstance(field.dataType, _PLAIN_TYPES):
            return coalesce(value.cast("string"), lit(_NULL))
        json_array = to_json(array(value), LOSSLESS_JSON_OPTIONS)
        return substr(json_array, lit(2), length(json_array) - 2)

    return concat_ws("\t", *map(serialize_field, columns, schema))


def parse_tsv_line(line: ColumnOrName, schema: StructType) -> list[Column]:
    """Parse `to_tsv_line` output into one column per field, failing on a malformed line."""
    raw_values = split(line, "\t")
    parse_error = raise_error("A line does not hold one fitting value for each column.")

    def parse_field(index: int, field: StructField) -> Column:
        raw_value = get(raw_values, index)
        if isinstance(field.dataType, _PLAIN_TYPES):
            parsed = raw_value.try_cast(field.dataType)
        else:
            json_options = {**LOSSLESS_JSON_OPTIONS, "mode": "FAILFAST"}
            parsed = get(
                from_json(
                    format_template("[{}]", raw_value),
                    ArrayType(field.dataType),
                    json_options,
                ),
                0,
            )
        return (
            when(size(raw_values) != len(schema), parse_error)
            .when(raw_value != _NULL, coalesce(parsed, parse_error))
            .alias(field.name)
        )

    return [parse_field(*indexed_field) for indexed_field in enumerate(schema)]
