"""Tests for the fill-in-the-middle (FIM) transformation and its piece tables."""

import hashlib

import pytest
from pyspark.sql.functions import col, concat, lit

from snapdrift.llm import pieces, queries
from snapdrift.llm.infilling import InfillingConfig, fill_in_middle, restore_text
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, in_order, prose, table

SENTINEL_LOOKALIKES = [
    "<<P<S<M>",
    "P>S>M><P<S<M",
    "<p><s><m>",
    "a<P>b",
    "<S>",
    "<",
    "\U0001f600é́",
]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def infill_by_slicing(
    doc_id: int | None, text: str | None, config: InfillingConfig
) -> tuple:
    """Return the expected (form, prefix length, middle length, output) using string slicing."""
    text, digest = text or "", sha256(
        f"{config.seed}:{'' if doc_id is None else doc_id}"
    )
    split_a, split_b, fim_draw, spm_draw = (
        int(digest[i : i + 8], 16) for i in range(0, 32, 8)
    )
    if (
        not text
        or any(s in text for s in config.sentinels)
        or fim_draw % 100 >= config.percent
    ):
        return "plain", None, None, text
    start, end = sorted([split_a % (len(text) + 1), split_b % (len(text) + 1)])
    parts = text[:start], text[start:end], text[end:]
    prefix, middle, suffix = (
        sentinel + part for sentinel, part in zip(config.sentinels, parts)
    )
    if spm_draw % 100 < config.spm_percent:
        return "spm", start, end - start, suffix + prefix + middle
    return "psm", start, end - start, prefix + suffix + middle


@pytest.mark.parametrize(
    "scheme",
    [
        InfillingConfig(),
        InfillingConfig(7, 100, 50, ("⟨début⟩", "<|middle|>", "⟨fin⟩")),
    ],
)
def test_infilling_matches_slicing_reference_and_round_trips(spark, scheme):
    texts = [*EDGE_CASE_TEXTS, *SENTINEL_LOOKALIKES] * 25 + [
        prose(seed, 150_000) for seed in range(3)
    ]
    rows = [
        *enumerate(texts, start=-5),
        (None, "no id"),
        (None, None),
        (9, "twice"),
        (9, "twice"),
    ]
    result = fill_in_middle(table(spark, rows), scheme)
    digest = pieces.sha256(col("pieces"), col("text"), scheme.sentinels)
    actual_rows = result.withColumn("digest", digest).collect()
    assert len(actual_rows) == len(rows) and {row.form for row in actual_rows} == {
        "plain",
        "psm",
        "spm",
    }
    assert any(row.middle_chars == 0 for row in actual_rows)
    for row in actual_rows:
        expected = infill_by_slicing(row.doc_id, row.text, scheme)
        assert (row.form, row.prefix_chars, row.middle_chars, row.output) == expected
        assert (row.text_chars, row.digest) == (len(row.text or ""), sha256(row.output))

    outputs = result.selectExpr(
        "sha2(coalesce(text, ''), 256) AS was", "output", "form"
    )
    digest = pieces.sha256(col("restored_pieces"), col("output"))
    for row in restore_text(outputs, scheme).withColumn("digest", digest).collect():
        assert sha256(row.restored) == row.digest == row.was


def test_malformed_output_restores_to_null(spark):
    # All cases except the first two are intentionally malformed.
    cases = [
        ("<P>a<S>c<M>b", "psm", "abc"),
        ("<S><P><M>", "spm", ""),
        ("<P>a<S>c<M>b", "spm", None),
        ("<P>a<M>b<S>c", "psm", None),
        ("<P>a<S>c", "psm", None),
        ("x<P>a<S>c<M>b", "psm", None),
        ("abc", "other", None),
        ("abc", None, None),
        (None, "plain", None),
    ]
    outputs = spark.createDataFrame(
        cases, "output string, form string, expected string"
    )
    digest = pieces.sha256(col("restored_pieces"), col("output"))
    for row in restore_text(outputs).withColumn("digest", digest).collect():
        assert row.restored == row.expected
        assert (row.digest is None) == (row.expected is None)


def test_split_and_permute_change_only_piece_descriptors(spark):
    text = lit("abcdéf")
    two_pieces = pieces.split_piece(pieces.from_text(text), 0, lit([2]))
    piece_table = concat(
        pieces.split_piece(two_pieces, 1, lit([1, 1, 4])),
        pieces.from_sentinels(["é", "|"]),
    )
    permutation = [4, 6, 0, 2, 3, 5, 1]
    permuted = pieces.permute_pieces(piece_table, permutation)
    restored = pieces.permute_pieces(permuted, pieces.invert_permutation(permutation))
    rendered = pieces.render_pieces(permuted, text, ["é", "|"])
    before, after, rendered_text = (
        spark.range(1).select(piece_table, restored, rendered).first()
    )
    expected_spans = [
        (0, 0, 2),
        (0, 2, 1),
        (0, 3, 0),
        (0, 3, 3),
        (0, 6, 1),
        (1, 0, 2),
        (1, 2, 1),
    ]
    assert before == after == expected_spans
    assert rendered_text == "f|abdééc"


@pytest.mark.parametrize(
    "sentinels",
    [("a", "a", "b"), ("", "b", "c"), ("<a>", "x<a>y", "c"), ("|a|", "b", "c")],
)
def test_rejects_empty_or_overlapping_sentinels(sentinels):
    with pytest.raises(ValueError, match="overlap"):
        InfillingConfig(sentinels=sentinels)


def test_different_seeds_produce_different_splits(spark):
    docs = documents(spark, [prose(1, 200)] * 20)
    rows_a, rows_b = (
        in_order(fill_in_middle(docs, InfillingConfig(seed, 100))) for seed in (1, 2)
    )
    assert all(a.output != b.output for a, b in zip(rows_a, rows_b))


def test_job_prunes_columns_and_avoids_shuffle(spark, sample_dir):
    result = queries.infilled_texts(spark, sample_dir)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "struct<doc_id:bigint,text:string>" in plan
    assert plan.count("ArrowEvalPython") == 1
