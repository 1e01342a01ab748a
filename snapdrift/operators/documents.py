"""Operators for files that may be too large to store in a single value.

A file assembled from lines, such as the catalog of a very large database, is stored as parts: rows
with a zero-based `part_no` whose contents, concatenated in order, form the file. Every part but
the last has exactly `PART_LINES` lines, so parts can be built, hashed and written in parallel, and
can still be compared with an unsplit copy of the file.
"""

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    floor,
    length,
    lit,
    max_by,
    octet_length,
    regexp_extract_all,
    sha2,
    substring_index,
    transform,
    when,
)

from snapdrift.functions.columns import ColumnOrName, collect_ordered_list, reused
from snapdrift.functions.text import CRLF, normalized
from snapdrift.operators.joins import bloom_anti_join, join_few
from snapdrift.sources.scratch import materialize

PART_LINES = 10_000
_HASH_DIGITS = 64


def assemble_parts(lines: DataFrame, file: Sequence[str]) -> DataFrame:
    """Concatenate `line` values into CRLF-terminated parts. `line_no` starts at 1 in each file."""
    part_no = floor((col("line_no") - 1) / PART_LINES).cast("int").alias("part_no")
    content = concat(
        array_join(collect_ordered_list("line", ["line_no"]), CRLF), lit(CRLF)
    )
    return lines.groupBy(*file, part_no).agg(content.alias("content"))


def as_single_part(files: DataFrame) -> DataFrame:
    """Convert one-row-per-file input to single-part files by adding a `part_no` of 0."""
    return files.withColumn("part_no", lit(0))


def concat_parts(
    parts: DataFrame, file: Sequence[str], column: str = "content"
) -> DataFrame:
    """Concatenate a column over each file's parts, returning one row per file."""
    return parts.groupBy(*file).agg(
        array_join(collect_ordered_list(column, ["part_no"]), "").alias(column)
    )


def part_hashes(content: ColumnOrName) -> Column:
    """Hash the normalized text in chunks of `PART_LINES` lines and concatenate the hashes.

    Concatenating the results for a file's parts gives the same value as for the whole file.
    """
    return _part_hashes(content, PART_LINES)


@reused
def _part_hashes(content: ColumnOrName, n_lines: int) -> Column:
    part_pattern = lit(rf"(?:[^\n]*+\n|[^\n]++){{1,{n_lines}}}+")

    def hash_parts(text: Column) -> Column:
        is_short = octet_length(text) < n_lines
        is_single_part = is_short | (substring_index(text, "\n", n_lines) == text)
        hashes = transform(
            regexp_extract_all(text, part_pattern, 0), lambda p: sha2(p, 256)
        )
        return when(is_single_part, sha2(text, 256)).otherwise(array_join(hashes, ""))

    # Bind the text to a lambda argument so it is normalized once rather than on every use.
    return transform(array(normalized(content)), hash_parts)[0]


def with_part_hashes(parts: DataFrame) -> DataFrame:
    """Add `part_hashes` if missing. Tables persist it so comparisons need not read contents."""
    if "part_hashes" in parts.columns:
        return parts
    return parts.withColumn("part_hashes", part_hashes("content"))


def compute_file_hashes(
    parts: DataFrame, file: Sequence[str], **exprs: Column
) -> DataFrame:
    """Compute a SHA-256 per file for each text expression, concatenated in part order.

    Multi-part files are hashed incrementally, so they are never held in a single value.
    """
    hash_cols = [sha2(expr, 256).alias(name) for name, expr in exprs.items()]
    multipart_files = parts.filter(col("part_no") == 1).select(*file)
    if multipart_files.isEmpty():
        return parts.select(*file, *hash_cols)
    names = list(exprs)

    def compute_running_hashes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        digests = {}
        for batch in batches:
            result = batch.drop_columns(names)
            for name in names:
                hashes = []
                for part_no, data in zip(batch["part_no"].to_pylist(), batch[name]):
                    if part_no == 0:
                        digests[name] = hashlib.sha256()
                    digests[name].update(data.as_buffer())
                    hashes.append(digests[name].hexdigest())
                result = result.append_column(name, pa.array(hashes, pa.string()))
            yield result

    multipart_files = materialize(multipart_files)
    binary_cols = (expr.cast("binary").alias(name) for name, expr in exprs.items())
    multipart_hashes = (
        join_few(parts, multipart_files, file)
        .select(*file, "part_no", *binary_cols)
        .repartition(*file)
        .sortWithinPartitions(*file, "part_no")
        .mapInArrow(
            compute_running_hashes, parts.select(*file, "part_no", *hash_cols).schema
        )
        .groupBy(*file)
        .agg(*(max_by(name, "part_no").alias(name) for name in names))
    )
    return (
        bloom_anti_join(parts, multipart_files, file)
        .select(*file, *hash_cols)
        .unionByName(multipart_hashes)
    )


def compute_text_hashes(parts: DataFrame, file: Sequence[str]) -> DataFrame:
    """Return each stored file's `text_hash`, reading contents only for files over `PART_LINES`."""
    is_long = (col("part_no") == 1) | (length("part_hashes") > _HASH_DIGITS)
    stored_hashes = parts.select(*file, col("part_hashes").alias("text_hash"))
    if parts.filter(is_long).isEmpty():
        return stored_hashes
    long_files = materialize(parts.filter(is_long).select(*file).distinct())
    computed_hashes = compute_file_hashes(
        join_few(parts, long_files, file), file, text_hash=normalized("content")
    )
    return stored_hashes.join(long_files, list(file), "left_anti").unionByName(
        computed_hashes
    )
