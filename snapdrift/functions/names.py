"""Format object, column and type names for use in scripts and file paths."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    floor,
    lower,
    split,
    transform,
    translate,
    trim,
    when,
)

from snapdrift.functions.columns import ColumnOrName, as_column, entries, reused
from snapdrift.functions.text import (
    format_template,
    replace_literal,
    text_if,
    null_if_empty_string,
)

# Characters that Windows forbids in file names.
UNSAFE_CHARACTERS = '\\/:*?"<>|'

# Built-in SQL Server types, grouped by the arguments that their declaration takes.
BYTE_LENGTH_TYPES = ("char", "varchar", "binary", "varbinary")
CHARACTER_LENGTH_TYPES = ("nchar", "nvarchar")
DECIMAL_TYPES = ("decimal", "numeric")
FRACTIONAL_SECOND_TYPES = ("datetime2", "time", "datetimeoffset")
DEFAULT_FLOAT_PRECISION = 53

TYPE_FIELDS = ("type_name", "type_schema", "max_length", "num_precision", "num_scale")

QUOTED_IDENTIFIER_PATTERN = r"\[(?:[^\]]++|\]\])*+\]"


@reused
def quoted(name: ColumnOrName) -> Column:
    """Quote an identifier as `[name]`, escaping closing brackets."""
    return format_template("[{}]", replace_literal(name, "]", "]]"))


@reused
def qualified(
    schema: ColumnOrName = "schema_name", name: ColumnOrName = "object_name"
) -> Column:
    """Return the quoted, schema-qualified name `[schema].[name]`."""
    return format_template("{}.{}", quoted(schema), quoted(name))


@reused
def dotted(
    schema: ColumnOrName = "schema_name", name: ColumnOrName = "object_name"
) -> Column:
    """Return the unquoted, schema-qualified name `schema.name`."""
    return format_template("{}.{}", schema, name)


def comma_list(items: ColumnOrName) -> Column:
    """Join the non-null items with commas, or return null if there are none."""
    return null_if_empty_string(array_join(items, ", "))


def quoted_list(names: ColumnOrName) -> Column:
    """Format the non-null names as `[a], [b]`, or return null if there are none."""
    return comma_list(transform(names, quoted))


@reused
def safe(name: ColumnOrName) -> Column:
    """Sanitize a name for use as a path segment by replacing unsafe characters with `_`."""
    return translate(as_column(name), UNSAFE_CHARACTERS, "_" * len(UNSAFE_CHARACTERS))


@reused
def name_list(text: ColumnOrName) -> Column:
    """Parse a list such as `[Secret], token` into unquoted, lower-cased names, keeping duplicates."""
    items = split(lower(translate(as_column(text), "[]", "")), ",")
    return entries(array_remove(transform(items, lambda item: trim(item)), ""))


@reused
def type_text(fields: ColumnOrName | None = None) -> Column:
    """Format a type declaration, such as `[nvarchar](50)`.

    `fields` is a struct containing the `TYPE_FIELDS`. If omitted, top-level columns are used.
    """
    get_field = col if fields is None else as_column(fields).getField
    name, schema, length, precision, scale = (
        get_field(field_name) for field_name in TYPE_FIELDS
    )
    declared_length = when(
        name.isin(*CHARACTER_LENGTH_TYPES), floor(length / 2)
    ).otherwise(length)
    type_args = (
        when(
            name.isin(*BYTE_LENGTH_TYPES, *CHARACTER_LENGTH_TYPES),
            text_if(length == -1, "(max)", format_template("({})", declared_length)),
        )
        .when(name.isin(*DECIMAL_TYPES), format_template("({},{})", precision, scale))
        .when(name.isin(*FRACTIONAL_SECOND_TYPES), format_template("({})", scale))
        .when(
            (name == "float") & (precision != DEFAULT_FLOAT_PRECISION),
            format_template("({})", precision),
        )
        .otherwise("")
    )
    return coalesce(qualified(schema, name), concat(quoted(name), type_args))
