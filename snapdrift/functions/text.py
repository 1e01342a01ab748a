"""Column expressions for formatting, normalizing and hashing text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    btrim,
    coalesce,
    concat,
    lit,
    nullif,
    replace,
    sha2,
    split,
    substr,
    transform,
    translate,
    when,
)

from snapdrift.functions.columns import ColumnOrName, as_column, constant, reused

BOM = "\ufeff"
CRLF = "\r\n"


def format_template(template: str, *values: ColumnOrName) -> Column:
    """Substitute values into the template's `{}` placeholders. Return null if any value is null."""
    prefix, *suffixes = template.split("{}")
    parts = [constant(prefix)]
    for value, suffix in zip(values, suffixes, strict=True):
        parts.append(as_column(value))
        if suffix:
            parts.append(constant(suffix))
    return concat(*parts)


def format_or_empty(template: str, *values: ColumnOrName) -> Column:
    """Format an optional clause: like `format_template`, but empty if any value is null."""
    return coalesce(format_template(template, *values), constant(""))


def text_if(
    condition: ColumnOrName, text: Column | str, otherwise: Column | str = ""
) -> Column:
    """Return `text` if the condition is true, else `otherwise`. Both treat strings as literals."""
    return when(as_column(condition), text).otherwise(otherwise)


def null_if_empty_string(text: ColumnOrName) -> Column:
    """Return the text, or null if it is empty."""
    return nullif(as_column(text), constant(""))


def replace_literal(text: ColumnOrName, old: str, new: str) -> Column:
    """Replace every occurrence of the literal string `old` with `new`."""
    return replace(as_column(text), constant(old), constant(new))


def strip_bom(text: ColumnOrName) -> Column:
    """Remove one leading byte order mark (BOM)."""
    text = as_column(text)
    return when(text.startswith(BOM), substr(text, lit(2))).otherwise(text)


@reused
def normalized(text: ColumnOrName) -> Column:
    """Normalize text for comparison: strip the BOM and convert line endings to LF."""
    text = replace_literal(strip_bom(text), CRLF, "\n")
    # A lone CR is rare, and checking for one is much faster than a no-op replace.
    return when(text.contains("\r"), replace_literal(text, "\r", "\n")).otherwise(text)


def to_published_format(text: ColumnOrName) -> Column:
    """Format text for writing to a file: strip the BOM and convert line endings to CRLF."""
    return replace_literal(normalized(text), "\n", CRLF)


@reused
def text_hash(text: ColumnOrName) -> Column:
    """Return the SHA-256 of the normalized text, so comparisons avoid shuffling file contents."""
    return sha2(normalized(text), 256)


def split_lines(text: ColumnOrName) -> Column:
    """Split the normalized text into lines. A trailing newline produces an empty last line."""
    return split(normalized(text), "\n")


def trim_blanks(line: ColumnOrName) -> Column:
    """Trim leading and trailing spaces and tabs."""
    return btrim(as_column(line), lit(" \t"))


@reused
def filled_lines(text: ColumnOrName) -> Column:
    """Return the trimmed, non-empty lines of the normalized text."""
    return array_remove(transform(split_lines(text), trim_blanks), "")


def to_single_line(text: ColumnOrName) -> Column:
    """Replace each CR and LF character with a space."""
    return translate(as_column(text), CRLF, "  ")
