"""Parse stored catalog files, tolerating corruption from manual edits and merges."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    from_json,
    inline,
    lower,
    posexplode,
    row_number,
    size,
    struct,
    variant_get,
    when,
)

from snapdrift.catalog.records import RECORD_SCHEMA
from snapdrift.functions.columns import evaluate_once, entries
from snapdrift.functions.json import (
    STRICT_JSON_OPTIONS,
    is_json_object,
    variant_as_array,
    variant_as_string,
)
from snapdrift.functions.names import dotted
from snapdrift.functions.text import split_lines, trim_blanks

# Use variants so a wrongly typed field is distinguishable from a string and affects no other field.
_ENVELOPE_SCHEMA = (
    "type variant, schema variant, name variant, file variant, columns variant"
)


def explode_file_lines(files: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Explode file content into one row per non-blank `line`, with a 1-based `line_no`."""
    return (
        files.select(
            *key_cols, posexplode(split_lines("content")).alias("offset", "line")
        )
        .filter(trim_blanks("line") != "")
        .select(*key_cols, (col("offset") + 1).cast("bigint").alias("line_no"), "line")
    )


def _parse_envelope(lines: DataFrame) -> DataFrame:
    """Add the parsed envelope as `outline`, which is null unless the line is one JSON object."""
    envelope = when(
        is_json_object("line"), from_json("line", _ENVELOPE_SCHEMA, STRICT_JSON_OPTIONS)
    )
    return lines.withColumn("outline", evaluate_once(envelope))


def classify_lines(files: DataFrame) -> DataFrame:
    """Assign each catalog file line a `status`: `malformed`, `incomplete`, `repeated` or `ok`.

    `object_type`, `schema_name`, `object_name` and `n_columns` are populated for complete lines.
    """
    key_fields = {"object_type": "type", "schema_name": "schema", "object_name": "name"}
    key_exprs = {
        name: variant_as_string(f"outline.{field}")
        for name, field in key_fields.items()
    }
    is_complete = concat(
        *key_exprs.values(), variant_as_string("outline.file")
    ).isNotNull()
    summary = struct(
        *(expr.alias(name) for name, expr in key_exprs.items()),
        size(entries(variant_as_array("outline.columns"))).alias("n_columns"),
    )
    # Repartition before parsing to avoid skew, since one file can hold a large share of all lines.
    repartitioned = explode_file_lines(files, ["file_path"]).repartition(
        "file_path", "line_no"
    )
    lines = _parse_envelope(repartitioned).select(
        "file_path",
        "line_no",
        "line",
        col("outline").isNull().alias("is_malformed"),
        inline(array(when(is_complete, summary))),
    )
    is_invalid = col("object_type").isNull()
    # Invalid lines never count as duplicates, so each gets its own window partition.
    dedup_window = Window.partitionBy(
        "file_path", *key_fields, when(is_invalid, col("line_no"))
    )
    status = (
        when(col("is_malformed"), "malformed")
        .when(is_invalid, "incomplete")
        .when(row_number().over(dedup_window.orderBy("line_no")) > 1, "repeated")
        .otherwise("ok")
    )
    return lines.select(
        "file_path", "line_no", status.alias("status"), *key_fields, "n_columns", "line"
    )


def parse_typed_record() -> Column:
    """Parse `line` as JSON using the nested `RECORD_SCHEMA`."""
    return from_json("line", RECORD_SCHEMA, STRICT_JSON_OPTIONS)


def explode_table_columns(lines: DataFrame) -> DataFrame:
    """Explode each table record into one row per column.

    Replaces `line` with `table_key`, `column_key` and `column_type`, where the keys are lowercased
    names. Non-table lines and column entries without a name or type are skipped.
    """
    table_key = lower(
        dotted(variant_as_string("outline.schema"), variant_as_string("outline.name"))
    )
    column_name, column_type = (
        variant_as_string(variant_get("column", path, "variant"))
        for path in ("$.name", "$.type")
    )
    column_struct = struct(
        lower(column_name).alias("column_key"), column_type.alias("column_type")
    )
    return (
        _parse_envelope(lines)
        .filter(variant_as_string("outline.type") == "TABLE")
        .withColumn("table_key", table_key)
        .withColumn("column", explode(variant_as_array("outline.columns")))
        .select(*lines.drop("line").columns, "table_key", inline(array(column_struct)))
        .dropna()
    )
