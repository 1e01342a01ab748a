"""Tests for the source divergence audit, checked against a dense integer reference."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from snapdrift.llm import divergence
from snapdrift.llm.divergence import SmoothingConfig, audit_sources
from snapdrift.llm.row_accumulation import SparseRows, compute_excess_distances
from tests.llm.corpus import EDGE_CASE_TEXTS, add_conflicting_columns
from tests.support import assert_rows_equal

CORPUS_SCHEMA = "lang string, source string, text string"
N_TERMS = 6

sparse_rows = st.lists(
    st.tuples(
        st.integers(0, 9),
        st.dictionaries(st.integers(0, N_TERMS - 1), st.integers(0, 20)),
    ),
    max_size=4,
)


def compute_dense_audit(
    rows: list[tuple], smoothing: SmoothingConfig, limit: int
) -> list[tuple]:
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for lang, source, text in ([value or "" for value in row] for row in rows):
        terms = re.findall("[a-z\x80-\U0010ffff]+", text.encode().lower().decode())
        term_counts[lang][source].update(terms)
        doc_freqs[lang].update(set(terms))

    def compute_masses(counts: Counter, vocab: list[str]) -> dict[str, int]:
        total = sum(counts[term] + smoothing.extra_uses for term in vocab)
        return {
            t: 1 + smoothing.scale * (counts[t] + smoothing.extra_uses) // total
            for t in vocab
        }

    def rank_by_value(values: dict[str, int]) -> list[tuple]:
        sorted_items = sorted(values, key=lambda item: (-values[item], item.encode()))
        return [
            (item, values[item], rank)
            for rank, item in enumerate(sorted_items, start=1)
        ]

    result = []
    for lang, sources in term_counts.items():
        vocab = [
            term for term, n in doc_freqs[lang].items() if n >= smoothing.min_documents
        ]
        lang_masses = compute_masses(sum(sources.values(), Counter()), vocab)
        source_masses = {
            source: compute_masses(counts, vocab) for source, counts in sources.items()
        }
        for source, p in source_masses.items():
            distances = {
                s: sum(abs(p[t] - q[t]) for t in vocab)
                for s, q in source_masses.items()
                if s != source
            }
            terms = {
                t: p[t] - lang_masses[t]
                for t in vocab
                if sources[source][t] and p[t] > lang_masses[t]
            }
            result += [(lang, source, "pair", *row) for row in rank_by_value(distances)]
            result += [
                (lang, source, "term", *row) for row in rank_by_value(terms)[:limit]
            ]
    return result


def make_skewed_corpus() -> list[tuple]:
    rng = random.Random(3)
    words = [
        "".join(rng.choices("abcDEé漢\U0001f600", k=rng.randint(1, 3)))
        for _ in range(90)
    ]
    rows = [
        (
            rng.choice(["en", "en", "de", None, ""]),
            rng.choice(
                ["hot"] * 8 + [None, "", "Z", "é", "￿", "\U0001f600", *"abcdef"]
            ),
            rng.choice(" _1").join(
                rng.choices(words, range(90, 0, -1), k=rng.randint(0, 25))
            ),
        )
        for _ in range(400)
    ]
    rows += [("en", "odd", text) for text in EDGE_CASE_TEXTS]
    rows += [("en", "mute", None), ("en", "mum", "12")]
    rows += [("en", "long", " ".join(words) * 3000)] + [
        ("de", "copies", "only here")
    ] * 4
    return rows + [
        ("rare", "a", "some words"),
        ("rare", "b", "other words"),
        ("lone", "a", "x"),
    ]


@given(sparse_rows, sparse_rows)
def test_sparse_distances_match_dense_reference(rows, peers):
    def to_sparse_rows(raw_rows: list) -> SparseRows:
        postings = [
            (i, *entry)
            for i, (_, masses) in enumerate(raw_rows)
            for entry in masses.items()
        ]
        columns = np.array(postings[::-1], np.int64).reshape(-1, 3).T
        return SparseRows(
            *columns, np.array([default for default, _ in raw_rows], np.int64)
        )

    excess_distances = compute_excess_distances(
        to_sparse_rows(rows), to_sparse_rows(peers), N_TERMS
    )
    for (row_idx, peer_idx), excess in np.ndenumerate(excess_distances):
        (row_default, row_masses), (peer_default, peer_masses) = (
            rows[row_idx],
            peers[peer_idx],
        )
        distance = sum(
            abs(row_masses.get(t, row_default) - peer_masses.get(t, peer_default))
            for t in range(N_TERMS)
        )
        assert excess + N_TERMS * abs(row_default - peer_default) == distance


@pytest.mark.parametrize(("block_sources", "shard_postings"), [(256, 200_000), (2, 40)])
def test_audit_is_exact_regardless_of_block_and_shard_size(
    spark, monkeypatch, many_partitions, block_sources, shard_postings
):
    monkeypatch.setattr(divergence, "BLOCK_SOURCES", block_sources)
    monkeypatch.setattr(divergence, "SHARD_POSTINGS", shard_postings)
    rows = make_skewed_corpus()
    smoothing = SmoothingConfig(min_documents=4)
    docs = add_conflicting_columns(spark.createDataFrame(rows, CORPUS_SCHEMA))
    docs = docs.withColumns(
        {name: lit(0) for name in ("term", "item", "value", "rank", "part")}
    )
    expected = compute_dense_audit(rows, smoothing, 7)
    assert ("rare", "a", "pair", "b", 0, 1) in expected
    assert_rows_equal(audit_sources(docs, smoothing, 7), expected)


@pytest.mark.parametrize("rows", [[], [(None, None, None), ("", "a", "")]])
def test_audit_handles_corpus_without_terms(spark, rows):
    result = audit_sources(spark.createDataFrame(rows, CORPUS_SCHEMA))
    assert result.dtypes[-3:] == [
        ("item", "string"),
        ("value", "bigint"),
        ("rank", "int"),
    ]
    assert_rows_equal(result, compute_dense_audit(rows, SmoothingConfig(), 50))


def test_mass_is_exact_when_int64_would_overflow(spark):
    term_count = 3 * 10**17 - 6
    total = 9 * 10**17 - 35
    n_terms = 7
    mass = SmoothingConfig().mass(lit(term_count), lit(total))
    [actual] = spark.range(n_terms, n_terms + 1).toDF("n_terms").select(mass).first()
    assert actual == 1 + 10**9 * (term_count + 5) // (total + 5 * n_terms)
