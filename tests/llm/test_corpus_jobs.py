"""Tests for behavior shared by all corpus operators, and for the five-stage corpus pipeline."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from snapdrift.llm import queries
from snapdrift.llm.infilling import fill_in_middle
from snapdrift.llm.jaccard_join import find_near_duplicate_groups
from snapdrift.llm.languages.identification import LanguageModel, identify_languages
from snapdrift.llm.languages.ngrams import NGramConfig
from snapdrift.llm.line_dedup import remove_boilerplate_lines
from snapdrift.llm.mixing import assign_copies, cyclic_weights, compute_document_sizes
from snapdrift.llm.quality import judge_quality
from snapdrift.llm.secret_scan import scan_for_secrets
from snapdrift.llm.token_counts import count_tokens
from snapdrift.llm.token_store import read_token_store
from snapdrift.llm.tokenizing import get_tokenizer_path
from snapdrift.llm.toxicity import Calibration, Lexicon, ToxicityModel, score_toxicity
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    edited,
    prose,
    table,
    add_conflicting_columns,
)
from tests.support import assert_agrees_with_sql, to_multiset

TOXICITY_MODEL = ToxicityModel(
    Lexicon(pa.array(["one"]), np.array([5.0, -0.1])), Calibration(0.01, 1, 0.1)
)
LANGUAGE_MODEL = LanguageModel(
    ["a", "b"], np.ones((2, 17), np.float32), NGramConfig(bucket_bits=4)
)
ROW_OPERATORS = {
    "languages": lambda docs: identify_languages(docs, LANGUAGE_MODEL),
    "quality": judge_quality,
    "secrets": scan_for_secrets,
    "token counts": lambda docs: count_tokens(
        docs, get_tokenizer_path("byte_bpe_50k.json")
    ),
    "toxicity": lambda docs: score_toxicity(docs, TOXICITY_MODEL),
}
BENCHMARK_ITEM = prose(999, 30)


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    benchmark_df = spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


@pytest.fixture(scope="module")
def awkward(spark):
    rows = [(doc_id, text, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(20, prose(1, 30), "a")] * 2 + [
        (None, prose(2, 30), "b"),
        (None, None, None),
    ]
    rows += [(21, prose(3, 120_000), "a")]
    return add_conflicting_columns(table(spark, rows))


@pytest.mark.parametrize(
    "job",
    [
        queries.benchmark_overlap,
        queries.infilled_texts,
        queries.quality_verdicts,
        queries.similar_documents,
        queries.source_divergence,
        queries.texts_without_boilerplate,
    ],
)
def test_job_matches_reference_sql(spark, sample_dir, job):
    assert_agrees_with_sql(spark, job, sample_dir)


@pytest.mark.parametrize(
    "operator", [*ROW_OPERATORS.values(), remove_boilerplate_lines, fill_in_middle]
)
def test_operator_preserves_extra_columns(awkward, operator):
    output_columns = set(operator(awkward.select("doc_id", "text", "source")).columns)
    result = operator(awkward)
    assert sorted(result.columns) == sorted({*awkward.columns, *output_columns})
    rows = result.collect()
    assert len(rows) == awkward.count()
    assert all(
        row[name] == f"own {name}"
        for row in rows
        for name in set(CONFLICTING_COLUMN_NAMES) - output_columns
    )
    assert operator(awkward.filter("doc_id < 0")).collect() == []


def test_empty_input_yields_no_duplicate_groups_or_copies(spark):
    empty_df = table(spark, [])
    assert find_near_duplicate_groups(empty_df).isEmpty()
    assert assign_copies(
        compute_document_sizes(empty_df), cyclic_weights([1])
    ).isEmpty()


@pytest.mark.parametrize("name", ROW_OPERATORS)
def test_row_operator_evaluates_udf_once_without_shuffle(spark, sample_dir, name):
    result = ROW_OPERATORS[name](queries.read_table(spark, sample_dir, "documents"))
    plan = (
        result.drop("lang", "source", "n_chars")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    [udf_calls] = re.findall(r"ArrowEvalPython \[(.*?)\]", plan)
    assert udf_calls.count("(") == 1
    assert "Exchange" not in plan and "struct<doc_id:bigint,text:string>" in plan


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(
    spark, data_dir, awkward, name, stage
):
    result = stage(spark, awkward, data_dir)
    if name == "token_output":
        assert to_multiset(result.select("doc_id")) == to_multiset(
            awkward.select("doc_id")
        )
    else:
        assert result.dtypes == awkward.dtypes
        assert (
            set(to_multiset(awkward.filter("doc_id = 21")))
            <= set(to_multiset(result))
            <= set(to_multiset(awkward))
        )
    empty_result = stage(spark, awkward.filter("doc_id < 0"), data_dir)
    assert (empty_result.columns, empty_result.collect()) == (result.columns, [])


def test_pipeline_applies_every_stage(spark, data_dir):
    valid_rows = [
        (doc_id, prose(doc_id, 100), "abc"[doc_id % 3]) for doc_id in range(48)
    ]
    invalid_rows = [
        (100, "too short", "a"),
        (101, prose(101, 10) * 9, "a"),
        (102, valid_rows[0][1], "a"),
        (103, edited(valid_rows[3][1], 1, 1), "a"),
        (104, f"{prose(104, 70)} {BENCHMARK_ITEM}", "a"),
    ]
    table(spark, valid_rows + invalid_rows).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    result = (
        corpus_pipeline.run(spark, data_dir, f"{data_dir}/tokens")
        .orderBy("start")
        .collect()
    )
    assert max(row.doc_id for row in result) < 100
    assert Counter("abc"[row.doc_id % 3] for row in result) == {
        "a": 30,
        "b": 12,
        "c": 6,
    }
    assert [row.start for row in result[1:]] == [
        row.start + row.n_tokens for row in result[:-1]
    ]
    assert read_token_store(spark, f"{data_dir}/tokens").count() == 48
