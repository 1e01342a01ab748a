"""Column expressions for relative, `/`-separated file paths."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    left,
    length,
    lit,
    lower,
    sequence,
    size,
    split,
    substring_index,
    transform,
    when,
)

from snapdrift.functions.columns import ColumnOrName, as_column, reused

# Extensions of the files that an export writes. No other file is ever reported or deleted.
EXPORT_EXTENSIONS = ("sql", "jsonl", "json", "txt")


@reused
def path_key(path: ColumnOrName = "file_path") -> Column:
    """Return the join key for a path, lower-cased because the stored tree is case-insensitive."""
    return lower(path).alias("path_key")


def has_export_extension(key: ColumnOrName) -> Column:
    """Check whether a lower-cased path ends in one of the `EXPORT_EXTENSIONS`."""
    return as_column(key).rlike(rf"\.(?:{'|'.join(EXPORT_EXTENSIONS)})\z")


def file_name(path: ColumnOrName) -> Column:
    """Return the last segment of the path."""
    return substring_index(path, "/", -1)


def directory(path: ColumnOrName) -> Column:
    """Return the path up to and including the last `/`."""
    return left(path, length(path) - length(file_name(path)))


@reused
def leading_folder(path: ColumnOrName, segments: int = 2) -> Column:
    """Return the path prefix with the given number of segments, or null if no segment follows."""
    folder = substring_index(path, "/", segments)
    return when(folder != as_column(path), folder)


@reused
def ancestors(path: ColumnOrName, min_segments: int = 1) -> Column:
    """Return the path's ancestor folders, so that a prefix match can run as an equi-join."""
    max_depth = size(split(path, "/")) - 1
    depths = when(max_depth >= min_segments, sequence(lit(min_segments), max_depth))
    return transform(
        depths,
        lambda depth: call_function(
            "substring_index", as_column(path), lit("/"), depth
        ),
    )
