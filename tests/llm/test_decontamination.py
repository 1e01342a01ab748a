import re

import pytest

from snapdrift.llm import phrase_index
from snapdrift.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    find_contamination,
)
from snapdrift.llm.phrase_index import search_phrases, write_phrase_index
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, in_order, prose, table
from tests.support import assert_rows_equal

PHRASE_SCHEMA = "query_id long, terms array<string>"


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize("slop", [0, 2])
def test_phrase_search_matches_brute_force_across_shards_and_blocks(
    spark, tmp_path, slop
):
    texts = [None, "", *(prose(seed, seed, n_distinct=5) for seed in range(50))]
    phrases = [prose(100 + seed, seed % 7, n_distinct=6).split() for seed in range(60)]
    index = write_phrase_index(
        documents(spark, texts), str(tmp_path / "index"), shard_bytes=300
    )
    assert index.count() > 10
    queries = spark.createDataFrame(list(enumerate(phrases)), PHRASE_SCHEMA)
    matches = search_phrases(index, queries, slop, block_words=80).collect()
    spans = {(row.doc_id, row.query_id): set(map(tuple, row.spans)) for row in matches}
    assert len(spans) == len(matches)

    def is_phrase_match(words: list[str], terms: list[str]) -> bool:
        word_iter = iter(words)
        endpoints_match = (words[0], words[-1]) == (terms[0], terms[-1])
        return endpoints_match and all(term in word_iter for term in terms)

    for doc_id, words in enumerate((text or "").split() for text in texts):
        for query_id, terms in enumerate(phrases):
            expected = {
                (start, end)
                for start in range(len(words) if terms else 0)
                for end in range(
                    start + len(terms), min(start + len(terms) + slop, len(words)) + 1
                )
                if is_phrase_match(words[start:end], terms)
            }
            actual = spans.get((doc_id, query_id), set())
            assert actual <= expected and bool(actual) == bool(expected)
            assert slop or actual == expected


@pytest.mark.parametrize("block_words", [150, 10_000])
def test_window_search_matches_brute_force_across_passages_and_blocks(
    spark, tmp_path, monkeypatch, block_words
):
    monkeypatch.setattr(phrase_index, "PASSAGE_WINDOWS", 3)
    texts = ["w0 " * 9, *(prose(seed, seed, n_distinct=3) for seed in range(40))]
    phrases = [
        ["w0"] * 30,
        *(prose(100 + size, size, n_distinct=4).split() for size in range(20)),
    ]
    index = write_phrase_index(
        documents(spark, texts), str(tmp_path / "index"), shard_bytes=300
    )
    queries = spark.createDataFrame([*enumerate(phrases), (99, None)], PHRASE_SCHEMA)
    matches = search_phrases(
        index, queries, window=4, block_words=block_words
    ).collect()

    expected = set()
    for query_id, terms in enumerate(phrases):
        width = min(len(terms), 4)
        windows = [terms[i : i + width] for i in range(len(terms) - width + 1) if terms]
        for doc_id, words in enumerate(map(str.split, texts)):
            starts = (i for i in range(len(words)) if words[i : i + width] in windows)
            expected |= {(doc_id, query_id, start, start + width) for start in starts}
    assert {
        (row.doc_id, row.query_id, *span) for row in matches for span in row.spans
    } == expected


def test_long_benchmark_item_is_not_truncated(spark):
    item_words = prose(1, 200_000).split()
    passages = [item_words[-13:], item_words[490:520], item_words[-12:]]
    items = benchmark(spark, [(1, " ".join(item_words)), (2, "echo " * 50_000)])
    docs = documents(spark, [*map(" ".join, passages), "echo " * 50_000])
    assert [row.n_hit for row in in_order(find_contamination(docs, items))] == [
        13,
        30,
        0,
        50_000,
    ]


def test_rejects_zero_window_size():
    with pytest.raises(ValueError, match="window"):
        ContaminationRule(window_words=0)


def test_window_matching_ignores_case_and_punctuation(spark):
    item_words = prose(1, 20).split()
    passage = " ".join(item_words[2:15])
    short_passage = " ".join(item_words[:12])
    items = [
        (10, " ".join(item_words)),
        (9, passage),
        (8, "Café, au lait"),
        (7, "?!"),
        (6, None),
    ]
    rows = [
        (1, f"{prose(2, 247)} {passage.upper().replace(' ', ',_ ')}"),
        (2, f"{prose(2, 248)} {passage}"),
        (3, short_passage),
        (4, f"{item_words[12]} cafÉ au lait"),
        (5, f"{' '.join(item_words)} CAFé-au-lait"),
        (5, "an id twice"),
        (None, passage),
    ]
    docs = table(spark, [*rows, rows[0]])
    items = benchmark(spark, [*items, items[0]])
    result = find_contamination(docs, items)
    assert_rows_equal(
        result.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated"),
        [
            *[(1, 260, 13, [9, 10], True)] * 2,
            (2, 261, 13, [9, 10], False),
            (3, 12, 0, [], False),
            (4, 4, 0, [], False),
            (5, 23, 23, [8, 9, 10], True),
            (5, 3, 0, [], False),
            (None, 13, 13, [9, 10], True),
        ],
    )
    assert [tuple(span) for span in result.filter("doc_id = 2").first().spans] == [
        (248, 261)
    ]
    assert_rows_equal(
        drop_contaminated(docs, items).drop("source"), [*rows[1:4], rows[5]]
    )


def test_finds_passage_with_inserted_words_at_end_of_long_text(spark):
    item = prose(1, 13)
    perturbed_item = item.replace(" ", " um ", 2)
    docs = documents(spark, [f"{prose(2, 700_000)} {perturbed_item}", *EDGE_CASE_TEXTS])
    items = benchmark(spark, [(1, item)])
    long_row, *edge_case_rows = in_order(
        find_contamination(docs, items, ContaminationRule(slop=2))
    )
    assert [tuple(span) for span in long_row.spans] == [(700_000, 700_015)]
    word_pattern = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
    assert [row.n_words for row in edge_case_rows] == [
        len(re.findall(word_pattern, text or "")) for text in EDGE_CASE_TEXTS
    ]


def test_empty_benchmark_keeps_all_documents(spark):
    docs = documents(spark, EDGE_CASE_TEXTS)
    assert_rows_equal(drop_contaminated(docs, benchmark(spark, [])), docs)
