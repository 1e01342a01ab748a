"""Test approximations against exact results and ML models against held-out data."""

import itertools
import random
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from string import ascii_lowercase

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import expr

from snapdrift.insights import classifier, forecast, queries, sensitivity
from snapdrift.snapshot.queries import snapshot_size_profile
from snapdrift.sources.fleet import Fleet
from tests import observatory
from tests.fleets import at
from tests.support import assert_rows_equal, collect_as_dict, connect_duckdb


def area_under_roc(labeled_scores) -> float:
    negatives = sorted(score for label, score in labeled_scores if label is False)
    positives = [score for label, score in labeled_scores if label]
    u_statistic = (
        sum(bisect_left(negatives, s) + bisect_right(negatives, s) for s in positives)
        / 2
    )
    return u_statistic / (len(positives) * len(negatives))


def test_detects_sensitive_columns_without_label_leakage(spark, sample_dir, warehouse):
    scored_df = queries.mask_suggestions(spark, sample_dir, warehouse.root)

    auc = area_under_roc(scored_df.select("is_sensitive", "score").collect())
    assert auc >= 0.85
    metrics = warehouse.table("mask_model_quality").read().first()
    assert metrics.area_under_roc == pytest.approx(auc, abs=0.005)

    fleet = Fleet(spark, sample_dir)
    flipped_labels_df = fleet.sys_columns.withColumn(
        "is_sensitive", expr("is_sensitive <> (db_id = 1)")
    )
    rescored_df = sensitivity.score_columns(
        fleet.sys_objects, flipped_labels_df, warehouse.new_folder("other")
    )
    before, after = (
        [row.score for row in sorted(df.filter("db_id = 1").dropna().collect())]
        for df in (scored_df, rescored_df)
    )
    assert before and after == pytest.approx(before, abs=1e-6)


def test_scores_fall_back_to_prior_without_labels(spark, fleet):
    observatory.add_observatory(fleet)
    scores_df = queries.mask_suggestions(spark, fleet.write()).select(
        "score", "suggest_mask"
    )
    assert_rows_equal(scores_df.distinct(), [(classifier.PRIOR, False)])


def test_forecasts_failures_on_held_out_runs(spark, large_sample_dir, warehouse):
    forecast_df = queries.run_failure_forecast(spark, large_sample_dir, warehouse.root)
    assert area_under_roc(forecast_df.select("failed", "risk").collect()) >= 0.7
    assert (
        len(PipelineModel.load(f"{warehouse.root}/failure_model/v000001").stages) == 2
    )


def test_run_features_do_not_leak_future_data(spark, fleet):
    for day in range(3):
        fleet.run(day, started_at=at(days=day))
        fleet.log(day, "INFO", logged_at=at(days=day))
    fleet.log(1, "ERROR", logged_at=at(days=1, minutes=1))
    fleet.log(0, "ERROR", logged_at=at(days=2, minutes=1))
    tables = Fleet(spark, fleet.write())
    features_df = forecast.build_run_features(tables.export_runs, tables.run_log)
    assert collect_as_dict(features_df, "run_id", "error_share_7d") == {
        0: 0.0,
        1: 0.0,
        2: 0.5,
    }


def mine_log_templates(spark, fleet, messages: list[str]) -> list[str]:
    rows = [fleet.log(1, "INFO", message) for message in messages]
    templates_df = queries.log_message_templates(spark, fleet.write())
    templates = collect_as_dict(templates_df, "log_id", "template")
    assert collect_as_dict(templates_df, "template", "n_rows") == Counter(
        templates.values()
    )
    return [templates[row["log_id"]] for row in rows]


def test_log_templates_replace_variable_tokens_with_wildcards(spark, fleet):
    table_names = [*ascii_lowercase, "two words"]
    messages = [f"Table {name} was skipped." for name in table_names]
    for state, n in itertools.product(("ended", "failed"), (7, 81)):
        messages.append(f"Run {state} in {n} ms.\r\nDetail {n}")
    assert set(mine_log_templates(spark, fleet, messages)) == {
        "Table <*> was skipped.",
        "Run ended in <*> ms.",
        "Run failed in <*> ms.",
    }


def test_log_templates_match_noisy_messages_with_bounded_cardinality(spark, fleet):
    # Random synthetic messages as adversarial input for template mining.
    rng = random.Random(0)
    words = ["", "a", "B", "x1", "22", "<*>", "(.*", "\\", "é\t", "$"]
    messages = [" ".join(rng.choices(words, k=rng.randint(1, 6))) for _ in range(3000)]
    messages += ["Step " + " ".join(rng.choices("abc", k=6)) for _ in range(1000)]

    templates = mine_log_templates(spark, fleet, messages)

    for message, template in zip(messages, templates):
        assert re.fullmatch(".*".join(map(re.escape, template.split("<*>"))), message)
        first_word = message.split(" ")[0]
        assert re.search(r"\d", first_word) or template.split(" ")[0] == first_word
    assert len(set(templates)) <= 60 + 2 * (len(words) + 1)


def test_database_matching_approximates_exact_jaccard_pairs(spark, sample_dir):
    rows = connect_duckdb(sample_dir).sql("""
        SELECT db_id, list(DISTINCT (kind, lower(schema_name), lower(object_name))) AS names
        FROM sys_objects
        WHERE kind IN ('U', 'V', 'P') AND NOT is_shipped AND NOT coalesce(list_bool_or([
            p.column_id = 0 AND p.property_name = 'microsoft_database_tools_support'
            FOR p IN properties]), false)
        GROUP BY db_id HAVING len(names) >= 5 ORDER BY db_id
        """)
    object_sets = [(db_id, set(names)) for db_id, names in rows.fetchall()]
    expected_pairs = {
        (db_a, db_b, len(a & b) / len(a | b))
        for (db_a, a), (db_b, b) in itertools.combinations(object_sets, 2)
        if len(a & b) / len(a | b) >= 0.6
    }
    actual_pairs = set(
        map(tuple, queries.twin_database_matching(spark, sample_dir).collect())
    )
    assert actual_pairs <= expected_pairs
    assert len(actual_pairs) >= 0.95 * len(expected_pairs) > 0


def test_size_estimates_are_within_tolerance(spark, sample_dir):
    exact_stats = connect_duckdb(sample_dir).sql("""
        SELECT coalesce(object_type, ''), count(DISTINCT file_path), count(DISTINCT content),
            list(strlen(content) ORDER BY strlen(content))
        FROM deliveries GROUP BY ROLLUP (object_type)
        """)
    estimates = {
        row.object_type: row
        for row in snapshot_size_profile(spark, sample_dir).collect()
    }
    for object_type, n_paths, n_contents, sizes in exact_stats.fetchall():
        row = estimates[object_type]
        assert row.approx_paths == pytest.approx(n_paths, rel=0.05, abs=2)
        assert row.approx_contents == pytest.approx(n_contents, rel=0.05, abs=2)
        for quantile, size in ((0.5, row.p50_bytes), (0.99, row.p99_bytes)):
            ranks = range(bisect_left(sizes, size) + 1, bisect_right(sizes, size) + 1)
            assert (
                min(abs(rank - quantile * len(sizes)) for rank in ranks)
                <= 0.005 * len(sizes) + 1
            )
