import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from snapdrift.llm import families, jaccard_join
from snapdrift.llm.components import find_component_roots
from snapdrift.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from snapdrift.llm.parity_sketches import (
    SimilarityRule,
    compute_block_keys,
    build_folded_sketch,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, edited, prose, table
from tests.support import assert_rows_equal


def shingles(text: str | None, width: int) -> frozenset:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return frozenset(tuple(words[start : start + width]) for start in starts)


def brute_force_jaccard_join(
    shingle_sets: dict[int, frozenset], min_percent: int
) -> list[tuple]:
    pairs = (
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in combinations(shingle_sets, 2)
    )
    return [
        pair for pair in pairs if pair[2] and 100 * pair[2] >= min_percent * pair[3]
    ]


def make_corpus() -> list[str | None]:
    """Build a shuffled corpus with similarities above and below the tested thresholds.

    Includes near-duplicate clusters, a chain of overlapping texts, texts that share a passage,
    and very short texts.
    """
    base_text = prose(1, 130)
    shared_passage = prose(2, 60)
    source_words = prose(3, 400).split()
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(edited(base_text, seed, seed % 6) for seed in range(70)),
        *(edited(edited(base_text, 999, 4), seed, 1) for seed in range(100, 120)),
        *(" ".join(source_words[start : start + 80]) for start in range(0, 160, 4)),
        *(" ".join(source_words[300 : 300 + size]) for size in range(1, 72)),
        *(f"{shared_passage} {prose(seed, seed % 25)}" for seed in range(200, 260)),
        *(prose(seed, seed % 16, n_distinct=2) for seed in range(300, 400)),
    ]
    random.Random(0).shuffle(texts)
    return texts


@settings(max_examples=300, deadline=None)
@given(
    st.integers(1, 300),
    st.sampled_from([30, 50, 80, 90, 100]),
    st.booleans(),
    st.data(),
)
def test_similar_sets_share_a_required_block_key(
    n_common, min_percent, fine_grained, data
):
    n_different = n_common * (100 - min_percent) // min_percent
    n_left_only = data.draw(st.integers(0, n_different))
    rng = np.random.default_rng(data.draw(st.integers(0, 1_000)))
    hashes = rng.integers(0, 2**64, n_common + n_different, np.uint64)
    hash_sets = [
        np.sort(hashes[: n_left_only + n_common]),
        np.sort(hashes[n_left_only:]),
    ]
    sketches = compute_block_keys(
        hash_sets, SimilarityRule(3, min_percent), fine_grained
    ).to_pylist()
    left_keys, right_keys = (
        {key for band in bands for key in band["keys"][: band["n_needed"]]}
        for bands in sketches
    )
    assert left_keys & right_keys
    if not fine_grained:
        left_keys, right_keys = (
            {key for band in bands for key in band["keys"]} for bands in sketches
        )
        for lowest_band, *_ in sketches:
            assert (
                len(left_keys & right_keys)
                > len(lowest_band["keys"]) - lowest_band["n_needed"]
            )
    hamming_distance = np.bitwise_count(
        build_folded_sketch(hash_sets[0], 4) ^ build_folded_sketch(hash_sets[1], 4)
    ).sum()
    assert hamming_distance <= n_different


@pytest.mark.parametrize(
    ("rule", "tile"), [(SimilarityRule(3, 90), 8), (SimilarityRule(), 1_000)]
)
def test_groups_match_brute_force(spark, monkeypatch, rule, tile):
    monkeypatch.setattr(jaccard_join, "TILE_TEXTS", tile)
    monkeypatch.setattr(families, "PILE_SETS", 4)
    shingle_sets = {
        doc_id: shingles(text, rule.shingle_words)
        for doc_id, text in enumerate(make_corpus())
    }
    group_ids = list(shingle_sets)
    for left_id, right_id, *_ in brute_force_jaccard_join(
        shingle_sets, rule.min_percent
    ):
        low, high = sorted((group_ids[left_id], group_ids[right_id]))
        group_ids = [low if group_id == high else group_id for group_id in group_ids]
    expected = [
        (doc_id, len(shingle_sets[doc_id]), group_ids[doc_id])
        for doc_id in shingle_sets
    ]
    assert_rows_equal(
        find_near_duplicate_groups(documents(spark, make_corpus()), rule), expected
    )


def test_pairs_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TILE_TEXTS", 5)
    shingle_sets = [shingles(text, 5) for text in make_corpus()]
    canonical_ids = [
        shingle_sets.index(shingle_set) if shingle_set else doc_id
        for doc_id, shingle_set in enumerate(shingle_sets)
    ]
    pairs, membership = find_similar_pairs(documents(spark, make_corpus()))
    assert_rows_equal(membership, enumerate(canonical_ids))
    assert_rows_equal(
        pairs,
        brute_force_jaccard_join(
            {doc_id: shingle_sets[doc_id] for doc_id in sorted(canonical_ids)}, 80
        ),
    )


@pytest.fixture
def seat_counts(monkeypatch) -> list[tuple[int, int]]:
    """Record the family tile assignment and candidate pair counts for each subsequent join."""
    counts, original_seats = [], families._seats

    def spy_seats(*args):
        assignments = original_seats(*args)
        tile_counts = (
            assignments.groupBy("leader", "tile").pivot("side", [0, 1]).count()
        )
        counts.append(
            tuple(tile_counts.selectExpr("sum(`0` + `1`)", "sum(`0` * `1`)").first())
        )
        return assignments

    monkeypatch.setattr(families, "_seats", spy_seats)
    return counts


def test_finds_all_similar_pairs_among_templated_pages(spark, monkeypatch, seat_counts):
    monkeypatch.setattr(jaccard_join, "TILE_TEXTS", 16)
    monkeypatch.setattr(families, "PILE_SETS", 8)
    template = prose(1, 300).split()
    rng = random.Random(2)
    texts = []
    for doc_id in range(400):
        slots = rng.sample(range(0, 300, 20), rng.choice([3, 4, 5, 5, 5, 5, 5, 6]))
        value = rng.choice([f"own{doc_id}"] * 9 + ["usual"])
        texts.append(
            " ".join(value if i in slots else word for i, word in enumerate(template))
        )
    shingle_sets = [shingles(text, 3) for text in texts]
    expected = brute_force_jaccard_join(
        {shingle_sets.index(shingle_set): shingle_set for shingle_set in shingle_sets},
        90,
    )
    assert_rows_equal(
        find_similar_pairs(documents(spark, texts), SimilarityRule(3, 90))[0], expected
    )
    assert len(expected) < seat_counts[0][1] < 400 * 399 / 2


def test_prunes_candidate_pairs_for_templated_pages(spark, monkeypatch, seat_counts):
    monkeypatch.setattr(families, "PILE_SETS", 64)
    template, n_pages = prose(1, 300), 4_000
    texts = (edited(template, seed, 5) for seed in range(n_pages))
    find_near_duplicate_groups(documents(spark, texts), SimilarityRule(3, 90))
    [(n_assignments, n_pairs)] = seat_counts
    assert n_assignments < 10 * n_pages and n_pairs < 100 * n_pages


def test_deduplication_keeps_one_row_per_group(spark):
    words = prose(1, 15).split()
    long_text = prose(2, 200_000)
    expected = [
        (1, " ".join(words[:14])),
        (3, prose(3, 30)),
        (3, prose(4, 30)),
        (4, long_text),
        (6, long_text[:600_000] + " " + prose(5, 100_000)),
        *[(7, None), (7, None), (8, "")],
        (None, prose(6, 30)),
    ]
    # The 12-word prefix shares 8 of the 14-word text's 10 shingles, exactly the 80% threshold.
    duplicates = [
        (2, " ".join(words[:12])),
        expected[1],
        (5, edited(long_text, 1, 50)),
        (None, prose(3, 30)),
    ]
    assert_rows_equal(
        drop_near_duplicates(table(spark, duplicates + expected)).drop("source"),
        expected,
    )


def test_connected_components_of_chain_and_star_graphs(spark):
    nodes = random.Random(1).sample(range(200), 200)
    edges = [
        *zip(nodes, nodes[1:]),
        *((1_500, leaf) for leaf in range(1_000, 1_100)),
        (5_000, 5_000),
    ]
    roots = dict(
        find_component_roots(
            spark.createDataFrame(edges, "node long, root long")
        ).collect()
    )
    components = [nodes, [1_500, *range(1_000, 1_100)], [5_000]]
    root_sets = [
        {roots.get(node, node) for node in component} for component in components
    ]
    assert all(
        len(root_set) == 1 and root_set <= set(component)
        for root_set, component in zip(root_sets, components)
    )


def test_rejects_zero_similarity_threshold():
    with pytest.raises(ValueError, match="min_percent"):
        SimilarityRule(min_percent=0)
