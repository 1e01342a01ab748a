"""Piece tables, which represent text as a list of descriptors over immutable buffers.

Each descriptor has a `buffer`, plus a `start` and a `length` in UTF-8 bytes. The `TEXT` buffer is
a column of the row, and `SENTINELS` is a constant shared by all rows. Splitting and reordering only
change descriptors, so their cost is independent of the text length.
"""

import hashlib
from collections.abc import Sequence
from itertools import accumulate, islice

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    concat,
    lit,
    octet_length,
    size,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from snapdrift.llm.batches import configure_arrow_batch_size

TEXT, SENTINELS = 0, 1


def _descriptor(
    buffer: Column | int, start: Column | int, length: Column | int
) -> Column:
    fields = {"buffer": buffer, "start": start, "length": length}
    return struct(
        *(lit(value).cast("int").alias(name) for name, value in fields.items())
    )


def from_text(text: Column) -> Column:
    """Build a piece table with a single piece covering the whole text."""
    return array(_descriptor(TEXT, 0, octet_length(text)))


def from_sentinels(sentinels: Sequence[str]) -> Column:
    """Build a piece table with one descriptor per string in the sentinel buffer."""
    lengths = [len(sentinel.encode()) for sentinel in sentinels]
    starts = accumulate(lengths, initial=0)
    return array(*(_descriptor(SENTINELS, *span) for span in zip(starts, lengths)))


def split_piece(table: Column, index: int, offsets: Column) -> Column:
    """Split one piece at ascending offsets from its start. Equal offsets produce an empty piece."""
    piece = table[index]
    parts = zip_with(
        concat(array(lit(0)), offsets),
        concat(offsets, array(piece["length"])),
        lambda start, end: _descriptor(
            piece["buffer"], piece["start"] + start, end - start
        ),
    )
    return concat(
        F.slice(table, 1, index), parts, F.slice(table, index + 2, size(table))
    )


def permute_pieces(table: Column, order: Sequence[int]) -> Column:
    """Reorder the pieces so that piece `i` of the result is `table[order[i]]`."""
    return array(*(table[index] for index in order))


def invert_permutation(order: Sequence[int]) -> list[int]:
    """Return the inverse of the permutation `order`."""
    return sorted(range(len(order)), key=order.__getitem__)


def render_pieces(table: Column, text: Column, sentinels: Sequence[str] = ()) -> Column:
    """Concatenate the pieces into the string that the table represents."""

    def render_piece(piece: Column) -> Column:
        buffer = (
            when(piece["buffer"] == TEXT, text)
            .otherwise("".join(sentinels))
            .cast("binary")
        )
        return substring(buffer, piece["start"] + 1, piece["length"]).cast("string")

    return array_join(transform(table, render_piece), "")


def sha256(table: Column, text: Column, sentinels: Sequence[str] = ()) -> Column:
    """Compute the hex SHA-256 of the `render_pieces` output without materializing the string.

    Pieces are hashed incrementally. A null table returns null, and null text is treated as empty.
    """
    sentinel_bytes = "".join(sentinels).encode()

    def stream_pieces(tables: pa.Array, texts: pa.Array) -> pa.Array:
        descriptors = zip(
            *(field.to_numpy().tolist() for field in tables.flatten().flatten())
        )
        digests = []
        for n_pieces, row_text in zip(
            pc.list_value_length(tables).to_pylist(), texts.fill_null(b"")
        ):
            buffers = {
                TEXT: memoryview(row_text.as_buffer()),
                SENTINELS: sentinel_bytes,
            }
            digest = hashlib.sha256()
            for buffer, start, length in islice(descriptors, n_pieces or 0):
                digest.update(buffers[buffer][start : start + length])
            digests.append(None if n_pieces is None else digest.hexdigest())
        return pa.array(digests, pa.string())

    configure_arrow_batch_size(SparkSession.active())
    return arrow_udf(stream_pieces, "string")(table, text.cast("string").cast("binary"))
