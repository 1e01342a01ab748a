"""The fill-in-the-middle (FIM) transformation (Bavarian et al., 2022), built on piece tables.

Each text is split into prefix, middle and suffix, and the middle is moved to the end, so that a
left-to-right model learns infilling. All randomness comes from a hash of the seed and the document
id, so reruns and task retries are deterministic, and a new seed gives a new epoch.
"""

from dataclasses import dataclass
from itertools import permutations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    exists,
    least,
    length,
    lit,
    octet_length,
    sha2,
    sort_array,
    substring,
    substring_index,
    transform,
    when,
)

from snapdrift.llm import pieces

PLAIN = "plain"

# A split document's piece table holds its three parts, followed by their three sentinels.
PREFIX, MIDDLE, SUFFIX = PARTS = range(3)
# The order of the parts in each FIM format.
FIM_FORMATS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}


@dataclass(frozen=True)
class InfillingConfig:
    """FIM settings: `percent` of documents are split, and `spm_percent` of those are suffix-first.

    The `sentinels` mark the start of the prefix, middle and suffix. No sentinel may contain another
    or end with the start of any sentinel, because a split could then create a spurious sentinel and
    the text could not be restored.
    """

    seed: int = 1
    percent: int = 90
    spm_percent: int = 20
    sentinels: tuple[str, str, str] = ("<P>", "<M>", "<S>")

    def __post_init__(self):
        nested = any(left in right for left, right in permutations(self.sentinels, 2))
        overlapping = any(
            right.startswith(left[start:])
            for left, right in product(self.sentinels, repeat=2)
            for start in range(1, len(left))
        )
        if len(self.sentinels) != len(PARTS) or nested or overlapping:
            raise ValueError(
                f"{self.sentinels} are not three sentinels that cannot overlap."
            )


def _part_permutation(fim_format: str) -> list[int]:
    """Return the permutation that orders the parts for a format, each preceded by its sentinel."""
    return [
        index for part in FIM_FORMATS[fim_format] for index in (len(PARTS) + part, part)
    ]


def _random_draws(seed: int) -> list[Column]:
    """Return four deterministic pseudo-random 32-bit integers per document."""
    digest = sha2(concat_ws("", lit(f"{seed}:"), col("doc_id").cast("string")), 256)
    return [
        conv(substring(digest, pos, 8), 16, 10).cast("long") for pos in range(1, 32, 8)
    ]


def fill_in_middle(
    docs: DataFrame, scheme: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Apply FIM, adding `form`, `output` and `pieces` (the output's piece table over `text`).

    `text_chars`, `prefix_chars` and `middle_chars` count code points. The last two are null for the
    plain format, whose output is the unchanged text. Null and empty texts stay plain, as do texts
    that contain a sentinel. If both split points coincide, the middle is empty. Rows with the same
    id and text get the same result, and a null id hashes like an empty one. Texts of any length can
    be split at any position, no shuffle is needed, and empty input gives empty output.
    """
    text = coalesce(col("text").cast("string"), lit(""))
    piece_table = col("pieces")
    *split_draws, fim_draw, spm_draw = _random_draws(scheme.seed)
    skip_fim = (text == "") | exists(
        lit(list(scheme.sentinels)), lambda sentinel: text.contains(sentinel)
    )
    fim_format = (
        when(skip_fim | (fim_draw % 100 >= scheme.percent), PLAIN)
        .when(spm_draw % 100 < scheme.spm_percent, "spm")
        .otherwise("psm")
    )
    splits = [
        when(col("form") != PLAIN, draw % (col("text_chars") + 1))
        for draw in split_draws
    ]
    part_ends = col("prefix_chars"), col("prefix_chars") + col("middle_chars")
    byte_offsets = array(
        *(octet_length(F.left(text, end.cast("int"))) for end in part_ends)
    )
    parts = pieces.split_piece(pieces.from_text(text), 0, byte_offsets)
    permuted = (
        when(
            col("form") == name,
            pieces.permute_pieces(piece_table, _part_permutation(name)),
        )
        for name in FIM_FORMATS
    )
    return (
        docs.withColumns({"text_chars": length(text).cast("long"), "form": fim_format})
        .withColumns(
            {
                "prefix_chars": least(*splits),
                "middle_chars": F.abs(splits[0] - splits[1]),
            }
        )
        .withColumn("pieces", concat(parts, pieces.from_sentinels(scheme.sentinels)))
        .withColumn("pieces", coalesce(*permuted, pieces.from_text(text)))
        .withColumn("output", pieces.render_pieces(piece_table, text, scheme.sentinels))
    )


def _segment_offsets(
    output: Column, fim_format: str, scheme: InfillingConfig
) -> Column:
    """Return the five byte offsets between sentinels and parts, or null if the format differs."""
    first, *rest = (scheme.sentinels[part] for part in FIM_FORMATS[fim_format])
    offsets = [lit(len(first.encode()))]
    for sentinel in rest:
        start = octet_length(substring_index(output, sentinel, 1))
        offsets += [start, start + len(sentinel.encode())]
    return when((col("form") == fim_format) & output.startswith(first), array(*offsets))


def restore_text(
    fim_docs: DataFrame, scheme: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Invert FIM using only `output` and `form`, adding `restored` and `restored_pieces`.

    `restored` is the original text, and `restored_pieces` is its piece table over `output`. Both
    are null if the output is null, the format is unknown, or a sentinel is missing or out of order.
    Everything after the last sentinel is treated as the middle.
    """
    output = col("output")
    piece_table = col("restored_pieces")
    segment_offsets = coalesce(
        *(_segment_offsets(output, name, scheme) for name in FIM_FORMATS)
    )

    def split_if_valid(offsets: Column) -> Column:
        is_valid = (offsets == sort_array(offsets)) & (
            array_max(offsets) <= octet_length(output)
        )
        return when(is_valid, pieces.split_piece(pieces.from_text(output), 0, offsets))

    in_text_order = (
        when(
            col("form") == name,
            pieces.permute_pieces(
                piece_table, pieces.invert_permutation(_part_permutation(name))
            ),
        )
        for name in FIM_FORMATS
    )
    parts = when(
        piece_table.isNotNull(), F.slice(coalesce(*in_text_order), 1, len(PARTS))
    )
    is_plain = (col("form") == PLAIN) & output.isNotNull()
    return (
        fim_docs.withColumn(
            "restored_pieces", transform(array(segment_offsets), split_if_valid)[0]
        )
        .withColumn("restored_pieces", parts.when(is_plain, pieces.from_text(output)))
        .withColumn("restored", pieces.render_pieces(piece_table, output))
    )
