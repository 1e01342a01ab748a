import math
import random
from collections import Counter, defaultdict

import pytest

from snapdrift.llm import queries
from snapdrift.llm.mixing import (
    assign_copies,
    cyclic_weights,
    compute_document_sizes,
    weights_from_table,
    resample_documents,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, table
from tests.support import assert_rows_equal

SIZED_DOC_SCHEMA = "doc_id long, source string, size long"


def compute_expected_targets(source_sizes: dict) -> dict:
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    capped_targets = {}
    while True:
        remaining_budget = sum(source_sizes.values()) - sum(capped_targets.values())
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        over_cap = [
            source
            for source, share in shares.items()
            if share > 3 * source_sizes[source]
        ]
        if not over_cap:
            return capped_targets | shares
        for source in over_cap:
            capped_targets[source] = 3 * source_sizes[source]
            del weights[source]


def assert_balanced(rows: list) -> None:
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
    source_sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in compute_expected_targets(source_sizes).items():
        source_rows = rows_by_source[source]
        assert {row.source_size for row in source_rows} == {source_sizes[source]}
        assert source_rows[0].target == pytest.approx(target, rel=1e-12)
        assert sum(row.rate * row.size for row in source_rows) == pytest.approx(
            target, rel=1e-5
        )
        sampled_size = sum(row.copies * row.size for row in source_rows)
        assert abs(sampled_size - target) <= max(row.size for row in source_rows) / 2
        assert all(
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 3
            for row in source_rows
        )
        tilts = [
            math.log(row.rate) / row.size
            for row in source_rows
            if row.size and 1e-200 < row.rate < 3
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))


def test_exponentially_tilted_rates_meet_capped_targets(spark, many_partitions):
    rng = random.Random(1)
    doc_counts = {"B": 12, "a": 900, "b": 70, "c": 170, "d": 1, "é": 300, None: 250}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        (doc_id, source, int(rng.lognormvariate(4, 1.5)))
        for doc_id, source in enumerate(sources)
    ]
    sized_docs = spark.createDataFrame(
        [*rows, (-1, "empty", 0), (-2, "a", 40_000)], SIZED_DOC_SCHEMA
    )
    assignments = assign_copies(sized_docs, cyclic_weights([5, 2, 1])).collect()
    assert_balanced(assignments)
    assert_rows_equal(
        assign_copies(sized_docs.repartition(5), cyclic_weights([5, 2, 1])), assignments
    )


def test_source_mix_balances_sample_without_python_udfs(spark, sample_dir):
    result = queries.source_mix(spark, sample_dir)
    assert_balanced(result.collect())
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()


def test_excludes_unweighted_source_and_caps_other_sources(spark):
    sized_docs = spark.createDataFrame(
        [(1, "a", 10), (2, "b", 500), (3, None, 5), (4, "b", None)], SIZED_DOC_SCHEMA
    )
    weights = spark.createDataFrame(
        [("a", 1.0), (None, 0.5), ("z", 9.0)], ["source", "weight"]
    )
    assignments = assign_copies(sized_docs, weights_from_table(weights), max_copies=4)
    assert_rows_equal(
        assignments.select("doc_id", "target", "copies"),
        [(1, 40, 4), (2, 0, 0), (3, 20, 4), (4, 0, 1)],
    )


def test_resampling_repeats_each_row_by_assigned_copy_count(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(seed, 5 + seed) for seed in range(60)),
        prose(0, 200_000),
    ]
    rows = [(doc_id, text, "abc"[doc_id % 3]) for doc_id, text in enumerate(texts)]
    docs = table(spark, [*rows, rows[20]])
    weight_fn = cyclic_weights([5, 2, 1])
    sized_docs = compute_document_sizes(docs)
    assert [row.size for row in sized_docs.orderBy("doc_id").take(8)] == [
        0,
        0,
        0,
        1,
        2,
        2,
        8,
        3,
    ]
    expected = Counter()
    for row in assign_copies(sized_docs, weight_fn).collect():
        expected[rows[row.doc_id]] += row.copies
    assert_rows_equal(resample_documents(docs, weight_fn), expected.elements())
