"""Test snapshot, file tree and environment comparisons against hand-computed results."""

import json

import pytest

from snapdrift.drift import queries
from snapdrift.snapshot.queries import schema_change_history
from tests.fleets import at, make_table_spec
from tests.support import assert_rows_equal, collect_as_dict


def test_reports_drift_status_and_folder_ownership(spark, fleet):
    fleet.manifest("Db/PROD\n# No/Folder\nNew//PROD")
    fleet.stored("_server/prod/host1/manifest.txt", "db/prod\nOld/PROD")
    for name, (delivered, stored) in {
        "same": ("a\r\n", "a\n"),
        "edited": ("a", "A"),
    }.items():
        fleet.delivered(f"Db/PROD/{name}.sql", delivered)
        fleet.stored(f"DB/prod/{name}.sql", stored)
    fleet.delivered("Db/PROD/lost.sql", "")
    for path in (
        "Old/PROD/left.sql",
        "Db/PROD/notes.md",
        "Db/PROD2/a.sql",
        "Db/top.sql",
    ):
        fleet.stored(path, "é")
    fleet.stored("db/prod2/A.sql", "x", modified_at=at(days=1))
    data_dir = fleet.write()
    assert collect_as_dict(
        queries.drift_check(spark, data_dir), "path_key", "status"
    ) == {
        "_server/prod/host1/manifest.txt": "changed",
        "db/prod/same.sql": "unchanged",
        "db/prod/edited.sql": "changed",
        "db/prod/lost.sql": "missing",
        "old/prod/left.sql": "stored_only",
    }
    assert_rows_equal(
        queries.managed_folders(spark, data_dir),
        [
            (1, "db/prod", "both", 3),
            (1, "new/prod", "new", 0),
            (1, "old/prod", "old", 1),
        ],
    )
    assert_rows_equal(
        queries.orphaned_folders(spark, data_dir), [("db/prod2", 2, 3, at(days=1))]
    )


def test_detects_ownership_conflict_when_servers_share_a_folder(spark, fleet):
    files_by_server = {
        1: {"agree": "x", "clash": "x", "mine": "x"},
        2: {"AGREE": "x", "clash": "y"},
    }
    for server_id, files in files_by_server.items():
        fleet.manifest(f"Db/PROD\nOwn/{server_id}", server_id)
        for name, content in files.items():
            fleet.delivered(f"Db/PROD/{name}", content, server_id, server_id=server_id)
    conflicts_df = queries.folder_ownership_conflicts(spark, fleet.write())
    assert_rows_equal(conflicts_df, [("db/prod", 1, 2, 1, 0, 1, 1)])


@pytest.fixture
def twins(fleet):
    fleet.server(1)
    fleet.server(2, Environment="TEST")
    fleet.source(1, "Db", table_specs=[make_table_spec("T", mask_columns="text_value")])
    fleet.source(2, "DB", server_id=2, table_specs=[make_table_spec("t")])
    fleet.object(1, "U", "T", db_id=1)
    fleet.object(7, "U", "t", db_id=2)
    return fleet


def test_schema_change_history_tracks_columns_across_catalog_files(spark, fleet):
    for run_id, column_types in {
        1: {"a": "int", "b": "int"},
        4: {"A": "bigint", "c": "bit"},
    }.items():
        columns = [
            {"name": name, "type": data_type}
            for name, data_type in column_types.items()
        ]
        line = json.dumps(
            {"type": "TABLE", "schema": "dbo", "name": "T", "columns": columns}
        )
        fleet.delivered(
            "Db/PROD/catalog.jsonl", f"{line}\nnoise", run_id, object_type="Catalog"
        )
    assert_rows_equal(
        schema_change_history(spark, fleet.write()).drop("server_id", "scope_name"),
        [
            (4, "dbo.t", "a", "retyped", "int", "bigint"),
            (4, "dbo.t", "b", "dropped", "int", None),
            (4, "dbo.t", "c", "added", None, "bit"),
        ],
    )


def test_rollout_status_reports_first_pending_stage(spark, fleet):
    cases = {
        "done.sql": (["new\r\n", "new\n", "\ufeffnew\n", "new\r"], None, 1, True),
        "written.sql": (["new", "old", "old", "old"], "test_snapshot", 2, True),
        "views/tested.sql": (["new", "new", None, None], "prod_stored", 2, True),
        "dropped.sql": ([None, None, None, "old"], "prod_snapshot", 2, True),
        "untested.sql": (["new", "old", "new", "new"], "test_snapshot", 2, False),
        "hotfix.sql": (["new", "new", "old", "fix"], "prod_stored", 3, False),
        "empty.txt": (["", None, None, None], "test_snapshot", 2, True),
    }
    ignored_files = dict.fromkeys(
        ["database.json", "notes.md"], (["a", "b", "c", "d"],)
    )
    for sub_path, (texts, *_) in (cases | ignored_files).items():
        for stage, text in enumerate(texts):
            add_file = fleet.delivered if stage % 2 else fleet.stored
            if text is not None:
                add_file(f"Shop/{'TEST' if stage < 2 else 'Prod'}/{sub_path}", text)
    for server_id, text in ((2, "new"), (3, "new"), (4, "other")):
        fleet.delivered("Shop/TEST/split.sql", text, server_id=server_id)
    fleet.stored("SHOP/TEST/split.sql", "new")
    fleet.delivered("Alone/PROD/a.sql", "x")
    fleet.stored("Alone/TEST/a.sql", "y")

    expected = [("shop", sub_path, *status) for sub_path, (_, *status) in cases.items()]
    expected.append(("shop", "split.sql", "test_snapshot", 3, False))
    assert_rows_equal(queries.rollout_status(spark, fleet.write()), expected)
