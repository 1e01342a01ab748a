"""Test the run and run-log jobs against hand-computed results."""

from snapdrift.runs import queries
from tests.fleets import at
from tests.support import assert_rows_equal


def test_outage_ends_at_next_successful_attempt(spark, fleet):
    rows = [
        (1, "INFO"),
        (2, "WARN"),
        (4, "INFO"),
        (4, "ERROR"),
        (5, "INFO"),
        (6, "WARN"),
    ]
    for run_id, level in rows:
        fleet.log(run_id, level, database_name="Db", logged_at=at(days=run_id))
    assert_rows_equal(
        queries.source_outages(spark, fleet.write()),
        [
            (1, "Db", 2, 4, 2, 1, at(days=2), at(days=5)),
            (1, "Db", 6, 6, 1, 0, at(days=6), None),
        ],
    )


def test_source_staleness_counts_missed_runs(spark, fleet):
    for run_id, mode in enumerate(["Export", "DriftCheck", "Export", "Off"], start=1):
        fleet.run(run_id, started_at=at(days=run_id), export_mode=mode)
    for db_id, (name, run_id) in enumerate(
        {"Fresh": 3, "Stale": 1, "Never": None}.items()
    ):
        fleet.source(db_id, name)
        if run_id:
            fleet.delivered("a.sql", "x", run_id, scope_name=name)
    assert_rows_equal(
        queries.stale_sources(spark, fleet.write()),
        [(0, 3, 0, 1, "current"), (1, 1, 2, 3, "stale"), (2, None, 3, None, "never")],
    )


def test_run_duration_above_three_times_median_is_outlier(spark, fleet):
    for run_id, seconds in enumerate([10, 50, 20, 40, 30, 90, 105.5]):
        fleet.run(run_id, finished_at=at(seconds=seconds))
    assert_rows_equal(
        queries.run_duration_outliers(spark, fleet.write()).filter("run_id >= 4"),
        [(4, 1, 30, None, False), (5, 1, 90, 30, False), (6, 1, 105.5, 35, True)],
    )


def test_drift_messages_are_aggregated_into_episodes_and_counts(spark, fleet):
    messages = [
        "Drift: CHANGED d/A.sql",
        "Drift: MISSING d/a.sql",
        "Clean.",
        "Drift: CHANGED d/a.sql",
    ]
    for run_id, message in enumerate(messages, start=1):
        fleet.run(run_id, export_mode="DriftCheck")
        fleet.log(run_id, "WARN", message, origin="Writer")
    fleet.log(4, "WARN", "Drift: STORED_ONLY b.sql", origin="Writer")
    data_dir = fleet.write()
    assert_rows_equal(
        queries.drift_episodes(spark, data_dir),
        [
            (1, "d/a.sql", 1, 2, 2, 3),
            (1, "d/a.sql", 4, 4, 1, None),
            (1, "b.sql", 4, 4, 1, None),
        ],
    )
    assert_rows_equal(
        queries.frequent_drift_files(spark, data_dir),
        [("a.sql", 3, 4), ("b.sql", 1, 4)],
    )
