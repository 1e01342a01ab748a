import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from snapdrift.llm.quality import (
    QualityRules,
    drop_low_quality,
    judge_quality,
    build_suffix_array,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, in_order, prose


def compute_expected_metrics(text: str | None) -> dict:
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^ \t-\r]", line)]
    repeated_positions, longest_repeat = set(), 0
    for i in range(len(words)):
        for j in range(i + 1, len(words)):
            n = 0
            while j + n < len(words) and words[i + n] == words[j + n]:
                n += 1
            if n >= 5:
                repeated_positions.update(range(i, i + n), range(j, j + n))
                longest_repeat = max(longest_repeat, n)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "repeat_chars": sum(len(words[pos]) for pos in repeated_positions),
        "longest_repeat": longest_repeat,
        "covered": sorted(repeated_positions),
    }


@settings(deadline=None)
@given(st.lists(st.integers(1, 3), max_size=60))
def test_suffix_array_is_sorted_with_correct_lcp_lengths(values):
    symbols = [*values, 0]
    suffix_array, lcp = build_suffix_array(np.array(symbols))
    assert suffix_array.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )
    for i, j, n in zip(suffix_array, suffix_array[1:], lcp):
        assert symbols[i : i + n] == symbols[j : j + n]
        assert symbols[i + n] != symbols[j + n]


def test_metrics_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a a a",
        "a a a a a a",
        "a b c d e A b c d e",
        "x <b> #1\n \nx <b> #1\n \nx <b> #1\r\néé & 5%",
        *(prose(seed, seed * 3, n_distinct=2 + seed % 3) for seed in range(40)),
    ]
    for text, row in zip(
        texts, in_order(judge_quality(documents(spark, texts))), strict=True
    ):
        repeated_positions = [pos for span in row.repeat_spans for pos in range(*span)]
        expected = compute_expected_metrics(text)
        assert {
            name: row.asDict().get(name, repeated_positions) for name in expected
        } == expected


def test_quality_thresholds_are_inclusive(spark):
    short_words = "a b c d e"
    long_words = " ".join(letter * 40 for letter in "abcde")
    expected_by_text = {
        prose(1, 10): (False, True),
        prose(1, 9): (True, False),
        f"{short_words} {prose(2, 40)} {short_words}": (False, True),
        f"{short_words} {prose(2, 39)} {short_words}": (True, False),
        f"{long_words} {prose(3, 100)} {long_words}": (False, False),
        f"{prose(4, 200)} {prose(5, 3000)} {prose(4, 200)}": (False, True),
        f"{prose(4, 201)} {prose(5, 3000)} {prose(4, 201)}": (False, False),
    }
    docs = documents(spark, expected_by_text)
    actual = [(row.base_failed, row.kept) for row in in_order(judge_quality(docs))]
    assert actual == list(expected_by_text.values())
    assert [row.doc_id for row in in_order(drop_low_quality(docs))] == [0, 2, 5]
    assert drop_low_quality(docs, QualityRules(min_words=5_000)).count() == 0


def test_measures_very_long_texts_without_truncation(spark):
    repeated_phrase = prose(1, 7)
    texts = [
        f"{repeated_phrase} {prose(2, 400_000)} {repeated_phrase}",
        "again " * 300_000,
    ]
    rows = in_order(judge_quality(documents(spark, texts)).drop("text"))
    assert [tuple(span) for span in rows[0].repeat_spans] == [
        (0, 7),
        (400_007, 400_014),
    ]
    assert (rows[1].n_repeat_words, rows[1].longest_repeat) == (300_000, 299_999)
