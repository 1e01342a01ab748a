import json
import zlib
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from snapdrift.llm import queries, tokenizing
from snapdrift.llm.token_counts import (
    TokenCounter,
    count_merges,
    count_tokens,
    load_merge_rules,
)
from snapdrift.llm.token_store import (
    MAGIC,
    TokenIdEncoder,
    read_token_store,
    write_token_store,
)
from snapdrift.llm.tokenizing import WordCache, read_tokenizer, get_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, in_order, prose, table

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"

TEXT_FRAGMENTS = [
    *" \n\t\r.,!?'\"#<|>_-1²\x1c\x85\xa0́İΣ՘क़　\U0001f600",
    *(
        "the",
        "Ing",
        "'s",
        "'ll",
        "  ",
        "é",
        "<|endoftext|>",
        "<|startoftext|>",
        "̸",
        "=",
    ),
]
edge_case_texts = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3), max_size=25
).map("".join)


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))


def get_reference_token_ids(text: str | None, name: str) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


@cache
def counter() -> TokenCounter:
    return TokenCounter(load_merge_rules(get_tokenizer_path(BYTES)))


@cache
def encoder(name: str) -> TokenIdEncoder:
    return TokenIdEncoder(read_tokenizer(get_tokenizer_path(name)), end_id=2)


def test_merges_lowest_rank_first_and_breaks_ties_leftmost():
    assert count_merges("abc", {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2}) == 1
    assert count_merges("abc", {("a", "b"): 0, ("b", "c"): 1, ("ab", "c"): 2}) == 2
    assert count_merges("aaa", {("a", "a"): 0, ("aa", "a"): 1}) == 2
    assert count_merges("aaa", {("a", "a"): 0, ("a", "aa"): 1}) == 1
    assert count_merges("", {}) == 0


@settings(max_examples=1_500, deadline=None)
@given(st.lists(edge_case_texts, min_size=1, max_size=3))
def test_counts_and_ids_match_reference_tokenizer(texts):
    assert counter().count(pa.array(texts)).tolist() == [
        len(get_reference_token_ids(text, BYTES)) for text in texts
    ]
    for name in (BYTES, WORDS):
        for text, serialized in zip(
            texts, encoder(name).serialize(pa.array(texts)), strict=True
        ):
            assert np.frombuffer(serialized, "<u2").tolist() == [
                *get_reference_token_ids(text, name),
                2,
            ]


def test_batch_encoding_preserves_per_word_ids():
    letters = [chr(code) for code in range(0x20000) if chr(code).isalpha()]
    # Normalization decomposes U+0958 into a letter and a combining mark, which count as two words.
    for alphabet in (letters[:400], letters[400::23], ["b", "c", "\u0958"]):
        texts = [f" a{letter}z" for letter in alphabet]
        actual = (
            np.frombuffer(serialized, "<u2")
            for serialized in encoder(WORDS).serialize(pa.array(texts))
        )
        assert [ids.tolist() for ids in actual] == [
            [*get_reference_token_ids(text, WORDS), 2] for text in texts
        ]


def test_unicode_whitespace_runs_are_not_split():
    spaces = [chr(code) for code in range(0x3100) if chr(code).isspace()]
    texts = [f"a{space}\n\n{space}  b{space}" for space in spaces]
    assert counter().count(pa.array(texts)).tolist() == [
        len(get_reference_token_ids(text, BYTES)) for text in texts
    ]


def test_counts_edge_case_and_long_texts_without_truncation(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a<|endoftext|> b",
        "ab" * 100_000,
        " " * 50_000,
        prose(1, 100_000),
    ]
    rows = in_order(
        count_tokens(documents(spark, texts), get_tokenizer_path(BYTES)).drop("text")
    )
    expected = [
        (len((text or "").encode()), len(get_reference_token_ids(text, BYTES)))
        for text in texts
    ]
    assert [(row.n_bytes, row.n_tokens) for row in rows] == expected


def test_token_limit_is_inclusive(spark, tmp_path):
    documents(spark, [" a" * 512, " a" * 513]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = in_order(queries.token_counts(spark, str(tmp_path)))
    assert [(row.n_tokens, row.over_limit) for row in rows] == [
        (512, False),
        (513, True),
    ]


def test_load_merge_rules_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_merge_rules(get_tokenizer_path(WORDS))


def test_word_cache_is_bounded(monkeypatch):
    monkeypatch.setattr(tokenizing, "MEMO_WORDS", 4)
    word_cache = WordCache(lambda words: list(map(len, words)))
    sizes = [1_000, 1, 2, 3, 4, 5]
    assert word_cache.look_up(["x" * size for size in sizes]) == sizes
    assert list(word_cache.known) == ["x", "xx", "xxx"]


def test_encoder_supports_context_dependent_tokenizer_and_uint32_ids():
    spec = json.loads(read_tokenizer(get_tokenizer_path(BYTES)))
    spec["pre_tokenizer"]["add_prefix_space"] = True
    text = "one, two.\nthree"
    [serialized] = TokenIdEncoder(json.dumps(spec), end_id=70_000).serialize(
        pa.array([text])
    )
    expected = Tokenizer.from_str(json.dumps(spec)).encode(text).ids
    assert np.frombuffer(serialized, "<u4").tolist() == [*expected, 70_000]


def test_token_store_round_trips_in_id_order_across_shards(
    spark, tmp_path, many_partitions
):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(0, 400_000),
        *(prose(seed, 30, 200) for seed in range(300)),
    ]
    rows = [(1_000 - 3 * i, text) for i, text in enumerate(texts)]
    rows += [(None, "no id"), (-5, "twice"), (-5, "twice")]
    store_dir = str(tmp_path / "store")
    write_token_store(
        table(spark, rows), store_dir, get_tokenizer_path(WORDS), end_id=2
    )

    rows.sort(key=lambda row: (row[0] is not None, row[0]))
    ids_per_doc = [[*get_reference_token_ids(text, WORDS), 2] for _, text in rows]
    offsets = accumulate(map(len, ids_per_doc), initial=0)
    expected = [
        (row[0], offset, len(ids), ids)
        for row, offset, ids in zip(rows, offsets, ids_per_doc)
    ]
    assert read_token_store(spark, store_dir).orderBy("start").collect() == expected
    assert len(list((tmp_path / "store/data").iterdir())) > 1

    expected_subset = [row for row in expected if row[0] in (100, 106, 1_000)]
    filtered_df = read_token_store(
        spark, store_dir, where=col("doc_id").isin(100, 106, 1_000)
    )
    assert in_order(filtered_df) == expected_subset

    short_doc_bytes_df = (
        spark.read.parquet(f"{store_dir}/index")
        .filter("n_tokens < 1000")
        .agg(F.sum("n_bytes"))
    )
    baseline_frames = (
        zstandard.compress(np.array(ids, "<u2").tobytes())
        for ids in ids_per_doc
        if len(ids) < 1_000
    )
    assert short_doc_bytes_df.first()[0] < 0.9 * sum(map(len, baseline_frames))
    with pytest.raises(FileExistsError):
        write_token_store(
            table(spark, rows), store_dir, get_tokenizer_path(WORDS), end_id=2
        )


@pytest.mark.parametrize(("n_words", "is_trained"), [(30_000, True), (3, False)])
def test_dictionary_trains_on_long_texts_and_reports_insufficient_data(
    spark, tmp_path, caplog, n_words, is_trained
):
    texts = [prose(seed, n_words, 200) for seed in range(2)]
    store_dir = str(tmp_path / "store")
    write_token_store(
        documents(spark, texts), store_dir, get_tokenizer_path(WORDS), end_id=2
    )
    metadata = spark.read.parquet(f"{store_dir}/dictionary").first()
    has_dict_id = (
        zstandard.ZstdCompressionDict(bytes(metadata.dictionary)).dict_id() > 0
    )
    assert (
        metadata.is_trained
        == has_dict_id
        == is_trained
        != ("no dictionary" in caplog.text)
    )
    actual = [row.ids for row in in_order(read_token_store(spark, store_dir))]
    assert actual == [[*get_reference_token_ids(text, WORDS), 2] for text in texts]


def test_token_store_ignores_orphaned_shards_and_detects_corruption(spark, tmp_path):
    store_dir = str(tmp_path / "store")
    write_token_store(
        documents(spark, [prose(1, 50)]), store_dir, get_tokenizer_path(WORDS), end_id=2
    )
    [shard] = (tmp_path / "store/data").iterdir()
    original = shard.read_bytes()
    # Simulate a partial file left by a failed task, then corruption by flipping bits.
    shard.with_name("000000-lost.bin").write_bytes(original[:50])
    assert read_token_store(spark, store_dir).first().ids == [
        *get_reference_token_ids(prose(1, 50), WORDS),
        2,
    ]
    for offset, message in (
        (len(MAGIC), "dictionary"),
        (len(original) - 1, "checksum"),
    ):
        shard.write_bytes(
            original[:offset] + bytes([original[offset] ^ 1]) + original[offset + 1 :]
        )
        with pytest.raises(PythonException, match=message):
            read_token_store(spark, store_dir).collect()


def test_jobs_match_reference_tokenizer_on_sample_data(spark, sample_dir):
    docs = in_order(queries.read_table(spark, sample_dir, "documents"))
    count_rows = in_order(queries.token_counts(spark, sample_dir))
    assert [row.n_tokens for row in count_rows] == [
        len(get_reference_token_ids(doc.text, BYTES)) for doc in docs
    ]

    ids_per_doc = [
        np.array([*get_reference_token_ids(doc.text, WORDS), 2], "<u4") for doc in docs
    ]
    offsets = accumulate(map(len, ids_per_doc), initial=0)
    expected = [
        (doc.doc_id, offset, len(ids), zlib.crc32(ids))
        for doc, offset, ids in zip(docs, offsets, ids_per_doc)
    ]
    assert in_order(queries.token_ids(spark, sample_dir)) == expected
