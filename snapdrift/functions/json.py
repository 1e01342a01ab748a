"""Helpers for lossless JSON serialization and strict JSON parsing."""

from pyspark.sql import Column
from pyspark.sql.functions import from_json, get, schema_of_variant, when, xxhash64

from snapdrift.functions.columns import ColumnOrName, as_column
from snapdrift.functions.text import format_template

# Spark's default formats truncate timestamps to milliseconds.
LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}

# Disable the non-standard extensions that Spark accepts by default.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(text: ColumnOrName) -> Column:
    """Check whether the text is exactly one standard JSON object.

    Spark ignores trailing content after the first value. To detect it, the text is wrapped in an
    array and followed by a sentinel. The sentinel is parsed as the second element only if the text
    is one complete value. It contains the hash of the text, so the input cannot forge it.
    """
    text = as_column(text)
    sentinel = xxhash64(text).cast("string")
    wrapped = format_template('[{},{"_seal":"{}"}]', text, sentinel)
    parsed = from_json(wrapped, "array<struct<_seal string>>", STRICT_JSON_OPTIONS)
    return text.rlike(r"\A[ \t\r\n]*\{") & get(parsed, 1)["_seal"].eqNullSafe(sentinel)


def variant_as_string(value: ColumnOrName) -> Column:
    """Cast a variant to a string if it holds a JSON string; return null for any other type."""
    return when(schema_of_variant(value) == "STRING", as_column(value).cast("string"))


def variant_as_array(value: ColumnOrName) -> Column:
    """Cast a variant to an array if it holds a JSON array; return null for any other type."""
    return as_column(value).try_cast("array<variant>")
