"""Quality rules that filter out repetitive texts, detected with suffix arrays.

Each text is evaluated independently in the task that reads it, so no shuffle is needed.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from snapdrift.llm.batches import (
    list_array,
    segment_ids,
    segment_sums,
    struct_array,
    make_text_udf,
    with_struct_fields,
)
from snapdrift.llm.rows import pack_rows, unpack_rows
from snapdrift.llm.words import NOT_SPACE, Words, byte_class, split_words

SYMBOLS = byte_class(rb"[#*$%&|<>]")

_METRICS_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "word_chars": pa.int64(),
        "n_symbols": pa.int64(),
        "n_dup_lines": pa.int64(),
        "n_repeat_words": pa.int64(),
        "repeat_chars": pa.int64(),
        "longest_repeat": pa.int64(),
        "repeat_spans": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
    }
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filter.

    A repeat is a sequence of at least `min_repeat_words` words that occurs twice or more in a text.
    """

    min_words: int = 10
    min_repeat_words: int = 5
    max_word_percent: int = 20
    max_char_percent: int = 20
    max_repeat_words: int = 200


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the longest common prefix (LCP) lengths of adjacent suffixes.

    The last symbol must be unique. Each prefix-doubling step sorts only the suffixes that are still
    tied. Its ranks are reused later to check whether two suffixes match on the next 2^step symbols.
    """
    size = len(symbols)
    suffix_array = np.arange(size)
    tied = np.arange(size)
    keys = symbols
    rank = np.zeros(size, np.int32)
    ranks = []
    while len(tied):
        key_order = np.argsort(keys)
        suffix_array[tied] = suffixes = suffix_array[tied[key_order]]
        is_first = np.diff(keys[key_order], prepend=-1) != 0
        rank = rank.copy()
        rank[suffixes] = np.maximum.accumulate(np.where(is_first, tied, 0))
        tied = tied[~(is_first & np.append(is_first[1:], True))]
        suffixes = suffix_array[tied]
        keys = (
            rank[suffixes].astype(np.int64) * size + rank[suffixes + (1 << len(ranks))]
        )
        ranks.append(rank)

    lcp = np.zeros(size - 1, np.int64)
    candidates = np.flatnonzero(symbols[suffix_array[:-1]] == symbols[suffix_array[1:]])
    left = suffix_array[candidates]
    right = suffix_array[candidates + 1]
    for step, rank in reversed(list(enumerate(ranks))):
        matches = np.flatnonzero(rank[left] == rank[right])
        left[matches] += 1 << step
        right[matches] += 1 << step
    lcp[candidates] = left - suffix_array[candidates]
    return suffix_array, lcp


def compute_repeat_lengths(words: Words) -> np.ndarray:
    """Return the length of the longest sequence starting at each word that recurs in the same text.

    This is the depth of the innermost LCP interval containing the word's suffix. All texts can
    share one suffix array because each gets a disjoint alphabet and its own end sentinel.
    """
    text_ids = segment_ids(words.counts)
    positions = np.arange(len(words.ids)) + text_ids
    symbols = segment_ids(words.counts + 1) * (len(words.vocabulary) + 1)
    symbols[positions] += words.ids + 1
    suffix_array, lcp = build_suffix_array(symbols)
    depth = np.empty(len(symbols), np.int64)
    depth[suffix_array] = np.maximum(np.append(lcp, 0), np.append(0, lcp))
    return depth[positions]


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def _compute_metrics(texts: pa.Array, min_repeat_words: int) -> pa.StructArray:
    words = split_words(texts, NOT_SPACE, fold_case=False)
    text_ids = segment_ids(words.counts)
    lengths = compute_repeat_lengths(words)

    # A repeat is maximal unless it is a suffix of one that starts a word earlier.
    starts = np.flatnonzero(
        (lengths >= min_repeat_words) & (np.diff(lengths, prepend=0) >= 0)
    )
    ends = starts + lengths[starts]
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, text_ids[starts], lengths[starts])

    # Maximal repeats are sorted by both start and end, so merging only compares adjacent intervals.
    is_new_span = (starts > np.append(-1, ends)[:-1]) | (
        np.diff(text_ids[starts], prepend=-1) > 0
    )
    starts = starts[is_new_span]
    ends = ends[np.roll(is_new_span, -1)]
    span_bounds = np.searchsorted(starts, words.bounds)
    first_word = words.bounds[text_ids[starts]]

    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.ids]
    span_chars = segment_sums(word_lengths, np.column_stack([starts, ends]).ravel())[
        ::2
    ]
    is_symbol = np.frombuffer(words.data.translate(SYMBOLS), bool)
    return struct_array(
        n_words=words.counts,
        word_chars=segment_sums(word_lengths, words.bounds),
        n_symbols=np.diff(
            np.searchsorted(np.flatnonzero(is_symbol), words.text_offsets)
        ),
        n_dup_lines=pa.array(
            map(_count_duplicate_lines, texts.cast(pa.binary()).to_pylist())
        ),
        n_repeat_words=segment_sums(ends - starts, span_bounds),
        repeat_chars=segment_sums(span_chars, span_bounds),
        longest_repeat=longest_repeat,
        repeat_spans=list_array(
            span_bounds, struct_array(start=starts - first_word, end=ends - first_word)
        ),
    )


def judge_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add repetition metrics and quality flags to each document.

    Words are split on ASCII whitespace and compared case-sensitively. The added columns are:

    - `n_words`, `word_chars` (code points in words) and `n_symbols` (characters in `#*$%&|<>`);
    - `n_dup_lines`: non-blank lines that duplicate an earlier line;
    - `repeat_spans`: the union of all repeat occurrences, as word positions, end exclusive;
    - `n_repeat_words` and `repeat_chars` within those spans, and `longest_repeat` in words;
    - `base_failed`: the text has too few words, or too many of its words are in repeats;
    - `kept`: the text passes the base checks and the repeated-character and repeat-length limits.

    A value exactly at its threshold passes. A null or empty text gets all-zero metrics and fails.
    Duplicate rows get identical results, and existing columns with the same names are overwritten.
    Texts are never truncated, and an empty input produces an empty output.
    """

    def measure_repetition(texts: pa.Array) -> pa.Array:
        return _compute_metrics(texts, rules.min_repeat_words)

    base_failed = (col("n_words") < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_word_percent * col("n_words")
    )
    is_repetitive = (
        100 * col("repeat_chars") > rules.max_char_percent * col("word_chars")
    ) | (col("longest_repeat") > rules.max_repeat_words)
    metrics_df = with_struct_fields(
        docs, make_text_udf(measure_repetition, _METRICS_TYPE)("text"), _METRICS_TYPE
    )
    return metrics_df.withColumns(
        {"base_failed": base_failed, "kept": ~(base_failed | is_repetitive)}
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `judge_quality`, with their original columns."""
    return unpack_rows(
        judge_quality(pack_rows(docs, text=col("text")), rules).filter("kept")
    )
