"""Format and parse single-line, locale-independent T-SQL literals."""

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    from_json,
    get,
    instr,
    length,
    lit,
    map_entries,
    map_from_entries,
    nullif,
    pandas_udf,
    regexp_extract_all,
    rpad,
    sort_array,
    split,
    substr,
    to_json,
    transform,
    translate,
    unhex,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    FloatType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from snapdrift.functions.columns import ColumnOrName, as_column, map_lookup, reused
from snapdrift.functions.json import LOSSLESS_JSON_OPTIONS
from snapdrift.functions.text import format_template, format_or_empty, replace_literal
from snapdrift.functions.times import to_utc
from snapdrift.functions.workers import register_pickle_by_value

register_pickle_by_value(__name__)

# Field metadata key marking a string column that encodes another type, such as a GUID or a time.
SOURCE_TYPE = "source_type"

_QUOTED_STRING_PATTERN = r"N?'(?:[^']++|'')*+'"
_TEXT_FRAGMENT_PATTERN = rf"{_QUOTED_STRING_PATTERN}|NCHAR\(1[03]\)"
LITERAL_PATTERN = (
    rf"{_QUOTED_STRING_PATTERN}(?: \+ (?:{_TEXT_FRAGMENT_PATTERN}))*+|[-+.\w]++"
)

_LINE_BREAKS = {"NCHAR(13)": "\r", "NCHAR(10)": "\n"}
_NESTED_TYPES = (ArrayType, MapType, StructType)


def is_text(field: StructField) -> bool:
    """Check whether the field holds free text rather than another type encoded as a string."""
    return isinstance(field.dataType, StringType) and SOURCE_TYPE not in field.metadata


def multiline_literal(text: ColumnOrName) -> Column:
    """Format text as `N'...'`, escaping quotes and preserving line breaks. Null stays null."""
    return format_template("N'{}'", replace_literal(text, "'", "''"))


@reused
def text_literal(text: ColumnOrName) -> Column:
    """Format text as a single-line `N'...'`, with line breaks as NCHAR calls. Null stays null."""
    literal = replace_literal(
        multiline_literal(text), "\r\n", "' + NCHAR(13) + NCHAR(10) + N'"
    )
    literal = replace_literal(literal, "\r", "' + NCHAR(13) + N'")
    return replace_literal(literal, "\n", "' + NCHAR(10) + N'")


def _format_float(value: float) -> str | None:
    if not math.isfinite(value):
        return None
    mantissa, exponent = f"{value:.16e}".split("e")
    return f"{mantissa}e{int(exponent):+04d}"


def _format_floats(values: pd.Series) -> pd.Series:
    return pd.Series([_format_float(value) for value in values.tolist()], dtype=object)


def float_literal(value: Column) -> Column:
    """Format a float's exact binary value to 17 significant digits, or null if it is not finite.

    This uses a pandas UDF because the JVM zero-pads the shortest decimal representation instead.
    Only this column is sent to Python through Arrow.
    """
    return pandas_udf(_format_floats, StringType())(value.cast("double"))


def _format_iso_timestamp(timestamp: Column) -> Column:
    # Unlike date_format, a cast does not convert through the session time zone.
    parts = split(translate(timestamp.cast("string"), " ", "T"), r"\.")
    return concat(parts[0], format_or_empty(".{}", rpad(get(parts, 1), 6, "0")))


def sql_literal(value: ColumnOrName, field: StructField) -> Column:
    """Format a value as a T-SQL literal based on the field's type. Null becomes the string NULL."""
    value = as_column(value)
    match field.dataType:
        case BooleanType():
            literal = value.cast("int").cast("string")
        case FloatType() | DoubleType():
            literal = float_literal(value)
        case NumericType():
            literal = value.try_cast("string")
        case DateType():
            literal = format_template("'{}'", value.cast("string"))
        case TimestampNTZType():
            literal = format_template("'{}'", _format_iso_timestamp(value))
        case TimestampType():
            literal = format_template("'{}Z'", _format_iso_timestamp(to_utc(value)))
        case BinaryType():
            literal = format_template("0x{}", F.hex(value))
        case StringType() if not is_text(field):
            literal = substr(text_literal(value), lit(2))
        case MapType():
            sorted_map = map_from_entries(sort_array(map_entries(value)))
            literal = text_literal(to_json(sorted_map, LOSSLESS_JSON_OPTIONS))
        case ArrayType() | StructType():
            literal = text_literal(to_json(value, LOSSLESS_JSON_OPTIONS))
        case _:
            literal = text_literal(value.cast("string"))
    return coalesce(literal, lit("NULL"))


def _unquote_fragment(fragment: Column) -> Column:
    quote_pos = instr(fragment, "'")
    return replace_literal(
        substr(fragment, quote_pos + 1, length(fragment) - quote_pos - 1), "''", "'"
    )


def parse_text_literal(literal: Column) -> Column:
    """Parse the output of `text_literal`. Return null if the input is not a text literal."""
    fragments = transform(
        regexp_extract_all(literal, lit(_TEXT_FRAGMENT_PATTERN), 0),
        lambda fragment: coalesce(
            map_lookup(fragment, _LINE_BREAKS), _unquote_fragment(fragment)
        ),
    )
    return when(literal.contains("' + "), array_join(fragments, "")).when(
        literal.endswith("'"), _unquote_fragment(literal)
    )


def parse_sql_literal(literal: ColumnOrName, field: StructField) -> Column:
    """Parse the output of `sql_literal`. Return null for NULL or a value invalid for the type."""
    literal = as_column(literal)
    data_type = field.dataType
    if isinstance(data_type, BinaryType):
        return when(literal.startswith("0x"), unhex(substr(literal, lit(3))))
    if isinstance(data_type, (BooleanType, NumericType)):
        # Handle NULL first: each failed cast throws internally, and masked columns are all NULL.
        return nullif(literal, lit("NULL")).try_cast(data_type)
    if isinstance(data_type, _NESTED_TYPES):
        return from_json(parse_text_literal(literal), data_type, LOSSLESS_JSON_OPTIONS)
    if isinstance(data_type, StringType):
        return parse_text_literal(literal)
    return when(literal.endswith("'"), _unquote_fragment(literal)).try_cast(data_type)
