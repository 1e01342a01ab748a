"""Streams give the same tables however rows are cut into batches, and wherever they are stopped."""

import random
import shutil
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from snapdrift import sql
from snapdrift.sources.warehouse import History, ScopedTable
from snapdrift.streaming import queries
from tests.awkward import populate_edge_cases
from tests.fleets import at, write_table
from tests.support import assert_rows_equal, connect_duckdb

STREAMS = {
    queries.stream_snapshot_refresh: "deliveries",
    queries.stream_drift_check: "deliveries",
    queries.stream_artifact_changes: "deliveries",
    queries.stream_source_health: "run_log",
    queries.stream_log_alerts: "run_log",
}


def write_batch_files(folder: Path, table: str, *batches: list[dict]) -> str:
    """Add one file per batch to a table, and return the folder of the tables."""
    target = folder / f"{table}.parquet"
    for rows in batches:
        write_table(table, rows, target / f"{len(list(target.glob('*')))}.parquet")
    return str(folder)


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_shuffled_batches_and_stops_do_not_change_the_result(
    spark, fleet, warehouse, tmp_path, monkeypatch, job
):
    table = STREAMS[job]
    rows = populate_edge_cases(fleet, seed=4).tables[table]
    random.Random(0).shuffle(rows)
    write_batch_files(tmp_path, "repo_files", fleet.tables["repo_files"])
    data_dir = write_batch_files(tmp_path, table, rows[0::4], rows[1::4], rows[2::4])
    replace = ScopedTable.replace
    stops = {"batch-1": "before the write", "batch-2": "after the write"}

    def replace_or_stop(self, rows, scopes=None, tag=None):
        stop = stops.pop((tag or "").partition(".")[0], None)
        written = (
            None if stop == "before the write" else replace(self, rows, scopes, tag)
        )
        if stop:
            raise InterruptedError(stop)
        return written

    monkeypatch.setattr(ScopedTable, "replace", replace_or_stop)
    monkeypatch.setattr("snapdrift.sources.warehouse.MERGE_FAN_IN", 2)
    for stop in list(stops.values()):
        with pytest.raises(StreamingQueryException, match=stop):
            job(spark, data_dir, warehouse.root, batch_bytes=1)
    write_batch_files(tmp_path, table, rows[3::4] + rows[:10])

    expected = connect_duckdb(data_dir).sql(sql.load_full_result_sql(job)).fetchall()
    assert_rows_equal(job(spark, data_dir, warehouse.root, batch_bytes=1), expected)


def test_a_row_between_two_incidents_joins_them_unless_late(
    spark, fleet, warehouse, tmp_path
):
    first, last, other = (
        fleet.log(1, "WARN", logged_at=at(minutes=m)) for m in (0, 60, 120)
    )
    bridge = fleet.log(1, "ERROR", logged_at=at(minutes=30), database_name="Shop")
    late = fleet.log(1, "ERROR", logged_at=at(minutes=90), received_at=at(days=2))
    data_dir = write_batch_files(
        tmp_path, "run_log", [first, late], [last, other], [bridge, late, first]
    )

    incidents = queries.stream_log_alerts(
        spark, data_dir, warehouse.root, batch_bytes=1
    )

    assert_rows_equal(
        incidents,
        [(1, at(), at(hours=1), 2, 1, 1), (1, at(hours=2), at(hours=2), 1, 0, 0)],
    )
    set_aside = warehouse.history("late_log_rows", "logged_at").read()
    assert_rows_equal(set_aside.select("log_id"), [(late["log_id"],)])


def test_a_folder_can_grow_from_nothing_and_outlive_a_checkpoint(
    spark, fleet, warehouse, tmp_path
):
    def board(*batches, out_dir: str = warehouse.root) -> list:
        data_dir = write_batch_files(tmp_path, "run_log", *batches)
        return queries.stream_source_health(
            spark, data_dir, out_dir, batch_bytes=1
        ).collect()

    def attempt(run_id: int, level: str) -> list[dict]:
        return [fleet.log(run_id, level, database_name="Shop")]

    (tmp_path / "run_log.parquet").mkdir()
    assert board() == []
    assert_rows_equal(
        board(attempt(1, "INFO") + attempt(2, "INFO")), [(1, "Shop", 2, "ok", 2, 0)]
    )
    later = board(attempt(2, "ERROR"), attempt(3, "WARN"), attempt(1, "WARN"))
    assert_rows_equal(later, [(1, "Shop", 3, "unavailable", 1, 2)])

    restored = str(tmp_path / "restored")
    shutil.copytree(
        warehouse.root, restored, ignore=shutil.ignore_patterns("checkpoints")
    )
    write_batch_files(tmp_path, "run_log", attempt(4, "WARN"))
    assert_rows_equal(
        board(attempt(5, "INFO"), out_dir=restored), [(1, "Shop", 5, "ok", 5, 0)]
    )


def test_a_late_delivery_corrects_the_feed_but_not_the_snapshot(spark, fleet, tmp_path):
    def delivery(run_id: int, **files: str) -> list[dict]:
        return [
            fleet.delivered(f"S/P/{name}.sql", text, run_id)
            for name, text in files.items()
        ]

    write_batch_files(tmp_path, "repo_files", [fleet.stored("S/P/a.sql", "1")])
    batches = [
        delivery(1, a="1", b="1") + delivery(5, a="2"),
        delivery(5, c="") + delivery(3, b="2"),
    ]
    places = (spark, write_batch_files(tmp_path, "deliveries", *batches), None, 1)

    assert_rows_equal(
        queries.stream_snapshot_refresh(*places).select("file_path", "run_id"),
        [("S/P/a.sql", 5), ("S/P/c.sql", 5)],
    )
    assert_rows_equal(
        queries.stream_artifact_changes(*places).drop("server_id", "scope_name"),
        [(1, None, 2, 0, 0, 0), (3, 1, 0, 1, 1, 0), (5, 3, 2, 1, 0, 0)],
    )
    assert_rows_equal(
        queries.stream_drift_check(*places).drop("server_id", "scope_name"),
        [
            (1, "s/p/b.sql", "missing"),
            (3, "s/p/a.sql", "stored_only"),
            (3, "s/p/b.sql", "missing"),
            (5, "s/p/a.sql", "changed"),
            (5, "s/p/c.sql", "missing"),
        ],
    )


@pytest.mark.parametrize(
    "job",
    [queries.stream_source_health, queries.stream_artifact_changes],
    ids=lambda job: job.__name__,
)
def test_a_late_batch_reads_no_more_history_than_an_early_one(
    spark, fleet, warehouse, tmp_path, monkeypatch, configure, job
):
    configure({"spark.sql.adaptive.enabled": "false"})
    monkeypatch.setattr("snapdrift.sources.warehouse.MERGE_FAN_IN", 3)
    for night in range(6):
        fleet.log(night, "WARN", database_name="Shop")
        fleet.delivered("S/P/a.sql", "x", night)
    data_dir = write_batch_files(
        tmp_path, STREAMS[job], *([row] for row in fleet.tables[STREAMS[job]])
    )
    read_from, reads = History.read_from, []

    def measured(history, bounds):
        rows = read_from(history, bounds)
        rows.collect()
        scan = rows._jdf.queryExecution().executedPlan().collectLeaves().head()
        reads.append(
            (scan.metrics().apply("numOutputRows").value(), history.n_versions())
        )
        return rows

    monkeypatch.setattr(History, "read_from", measured)
    job(spark, data_dir, warehouse.root, batch_bytes=1)

    n_rows, n_versions = zip(*reads)
    assert len(reads) >= 5 and n_rows[-1] == n_rows[1] <= 2
    assert max(n_versions) <= 4


def test_a_table_of_one_file_arrives_in_several_batches(spark, sample_dir, warehouse):
    queries.stream_snapshot_refresh(spark, sample_dir, warehouse.root)
    assert len(warehouse.table("snapshot").versions()) == 3
