"""Test merging delivery batches into the snapshot against a dict-based reference model."""

import random

import pytest
from pyspark.sql import DataFrame

from snapdrift.snapshot import arrivals
from snapdrift.snapshot.manifest import add_folders_to_manifests
from snapdrift.snapshot.table import SnapshotTable
from snapdrift.sources.scratch import materialize
from tests.support import assert_rows_equal, collect_as_dict

COLUMNS = ["scope_name", "run_id", "file_path"]


def delivered(spark, rows: list[tuple]) -> DataFrame:
    files_df = spark.createDataFrame(
        rows, "scope_name string, run_id long, file_path string"
    )
    deliveries_df = files_df.selectExpr(
        "*",
        "1L AS server_id",
        "'Table' AS object_type",
        "concat(run_id, file_path) AS content",
    )
    return materialize(deliveries_df.coalesce(2))


@pytest.mark.parametrize(
    ("continuing", "max_keys"), [(True, 100), (True, 0), (False, 100)]
)
def test_merge_keeps_latest_run_per_scope_regardless_of_batching(
    spark, warehouse, monkeypatch, continuing, max_keys
):
    monkeypatch.setattr(arrivals, "MAX_BROADCAST_KEYS", max_keys)
    monkeypatch.setattr("snapdrift.sources.warehouse.MAX_BROADCAST_KEYS", max_keys)
    monkeypatch.setattr("snapdrift.sources.warehouse.MERGE_FAN_IN", 2)
    rng = random.Random(5)
    table = SnapshotTable(warehouse)
    latest_by_scope = {}
    for batch_no in range(6):
        rows = [
            (
                rng.choice("aaabcdef"),
                batch_no // 3 + rng.randrange(2),
                rng.choice("uvwxyz"),
            )
            for _ in range(24 * (batch_no != 2))
        ]
        table.merge(delivered(spark, rows), f"batch-{batch_no}", continuing)

        for scope, run_id in sorted({row[:2] for row in rows}):
            files = {row for row in rows if row[:2] == (scope, run_id)}
            current_run_id, current_files = latest_by_scope.get(scope, (-1, set()))
            if run_id > current_run_id:
                latest_by_scope[scope] = run_id, files
            elif run_id == current_run_id and continuing:
                current_files |= files
        expected = [row for _, files in latest_by_scope.values() for row in files]
        assert_rows_equal(table.read().select(COLUMNS), expected)


def test_delivery_spanning_batches_writes_each_file_once(spark, warehouse):
    table = SnapshotTable(warehouse)
    rows = [("Shop", 1, f"{n}.sql") for n in range(30)]
    for batch in (rows[:10], rows[8:20], rows[20:] * 2, rows):
        table.merge(delivered(spark, batch), continuing=True)
    assert_rows_equal(table.read().select(COLUMNS), rows)
    assert warehouse.table("snapshot").read_all().count() == len(rows)
    assert_rows_equal(table.read(as_of=2).select(COLUMNS), rows[:20])

    table.replace(table.read().limit(0), delivered(spark, rows[:1]))
    assert table.read().isEmpty()


def test_empty_batch_initializes_table_and_late_batch_is_noop(spark, warehouse):
    table = SnapshotTable(warehouse)
    for rows in ([], [("Shop", 2, "new.sql")], [("Shop", 1, "old.sql")], []):
        table.merge(delivered(spark, rows))
    assert_rows_equal(table.read().select(COLUMNS), [("Shop", 2, "new.sql")])
    assert table.version_number() == 2


def test_only_missing_folders_are_added_to_manifests(spark):
    manifests = {1: "Db/PROD", 2: "Db/PROD\n", 3: "LAKE/prod\n", 4: "", 5: "Db/PROD"}
    rows = [(server_id, "Manifest", text) for server_id, text in manifests.items()] + [
        (1, "Job", "x")
    ]
    files_df = spark.createDataFrame(
        rows, "server_id long, object_type string, content string"
    )
    lake_df = spark.range(8).selectExpr(
        "id div 2 + 1 AS server_id", "'Lake/PROD/' || id AS file_path"
    )
    result_df = add_folders_to_manifests(files_df, lake_df)
    assert_rows_equal(result_df.filter("object_type = 'Job'"), rows[-1:])
    assert collect_as_dict(
        result_df.filter("object_type = 'Manifest'"), "server_id", "content"
    ) == manifests | {
        1: "Db/PROD\r\nLake/PROD\r\n",
        2: "Db/PROD\nLake/PROD\r\n",
        4: "Lake/PROD\r\n",
    }
