"""Test the tables that jobs write to the warehouse and how reruns affect them."""

import hashlib
import json
from pathlib import Path

import pytest

from snapdrift.catalog import queries as catalog
from snapdrift.configdata import audit
from snapdrift.configdata.queries import secret_leak_scan
from snapdrift.control.queries import apply_configuration, export_targets
from snapdrift.snapshot import history
from snapdrift.snapshot import queries as snapshot
from snapdrift.sources.text_files import write_lines
from tests import observatory
from tests.awkward import populate_edge_cases
from tests.fleets import at
from tests.support import assert_agrees_with_sql, assert_rows_equal, collect_as_dict

CONTROL_TABLES = ("settings", "sources", "table_specs", "job_patterns")


def test_apply_configuration_is_idempotent(spark, fleet, warehouse):
    data_dir = populate_edge_cases(fleet, seed=5).write()
    apply_configuration(spark, data_dir, warehouse.root)
    first_run_dfs = {name: warehouse.table(name).read() for name in CONTROL_TABLES}

    counts = apply_configuration(spark, data_dir, warehouse.root)

    assert counts.filter("n_inserted > 0").isEmpty()
    for name in CONTROL_TABLES:
        assert len(warehouse.table(name).versions()) == 2
        assert_rows_equal(warehouse.table(name).read(), first_run_dfs[name])


def test_rejected_requests_are_recorded_with_reason(spark, fleet, warehouse):
    fleet.server(1)
    table_fields = {"schema_name": "dbo", "table_name": "T"}
    fleet.request("table_spec", "NEW", **table_fields)
    rejected_by_reason = {
        "superseded": fleet.request("source", "new"),
        "unregistered_database": fleet.request("table_spec", "Other", **table_fields),
        "placeholder": fleet.request("table_spec", "New"),
        "unknown_server": fleet.request("setting", "ExportMode", server_id=9),
        "unknown_target": fleet.request("login", "x"),
    }
    fleet.request("source", "New")

    apply_configuration(spark, fleet.write(), warehouse.root)

    rejected_df = (
        warehouse.table("rejected_requests").read().select("reason", "request_id")
    )
    assert_rows_equal(
        rejected_df,
        [(reason, row["request_id"]) for reason, row in rejected_by_reason.items()],
    )
    specs_df = warehouse.table("table_specs").read()
    assert_rows_equal(specs_df.select("database_name", "table_name"), [("New", "T")])


def test_failed_target_message_includes_error(spark, fleet):
    fleet.source(read_error="lock timeout")
    assert "lock timeout" in export_targets(spark, fleet.write()).first().message


def test_reloading_database_replaces_only_its_rows(spark, fleet, warehouse):
    for db_id in (1, 2):
        fleet.object(1, "SN", "Old", db_id=db_id)
    catalog.catalog_load(spark, fleet.write(), warehouse.root)
    fleet.tables["sys_objects"].clear()
    fleet.object(2, "V", "New", db_id=1)

    assert_rows_equal(
        catalog.catalog_load(spark, fleet.write(), warehouse.root), [(1, "objects", 1)]
    )

    synonyms_df = warehouse.scoped_table("staging_synonyms", ["db_id"]).read()
    assert_rows_equal(synonyms_df.select("db_id", "object_name"), [(2, "Old")])


def test_duplicate_key_fails_load_and_preserves_previous_version(
    spark, fleet, warehouse
):
    fleet.object(1, "U", "One")
    fleet.column(1, 1, "Id")
    fleet.index(1, 1, "IX", [1])
    catalog.catalog_load(spark, fleet.write(), warehouse.root)
    paths_before = set(Path(warehouse.root).rglob("*"))
    for name in ("sys_objects", "sys_columns", "sys_indexes"):
        fleet.tables[name] *= 2
        with pytest.raises(ValueError, match=name):
            catalog.catalog_load(spark, fleet.write(), warehouse.root)
        fleet.tables[name].pop()
    assert set(Path(warehouse.root).rglob("*")) == paths_before


def test_write_lines_handles_edge_cases_with_and_without_checksum_files(
    spark, tmp_path
):
    rows = [
        (1, 1, "twice"),
        (1, 1, "twice"),
        (1, 2, None),
        (2, 1, ""),
        (None, 1, "no key"),
    ]
    lines_df = spark.createDataFrame(rows, "key int, line_no int, text string")
    expected = {"1": "twice\r\ntwice\r\n\r\n", "2": "\r\n", "__HIVE_*": "no key\r\n"}

    for write_checksums in (False, True):
        folder = tmp_path / str(write_checksums)
        write_lines(
            lines_df,
            "text",
            str(folder),
            ["line_no"],
            ["key"],
            checksum_files=write_checksums,
        )

        assert any(folder.rglob("*.crc")) == write_checksums
        for key, text in expected.items():
            files = sorted(folder.glob(f"key={key}/part-*"))
            assert b"".join(map(Path.read_bytes, files)).decode() == text


def test_integrity_violations_are_written_with_missing_references(
    spark, fleet, warehouse
):
    fleet.object(1, "U", "T", history_id=7)
    fleet.index(1, 2, "IX", [5])
    catalog.catalog_integrity_check(spark, fleet.write(), warehouse.root)
    violations_df = warehouse.table("catalog_breaches").read()
    assert_rows_equal(
        violations_df.select(
            "rule", "index_id", "missing_object_id", "missing_column_id"
        ),
        [("history_missing", None, 7, None), ("index_column_missing", 2, 1, 5)],
    )


def test_replace_scopes_is_idempotent(spark, fleet, warehouse):
    fleet.delivered("old.sql", "x")
    fleet.delivered("new.sql", "x", run_id=2, received_at=at(days=30))
    data_dir = fleet.write()
    first_run_df = snapshot.replace_scopes(spark, data_dir, warehouse.root)
    second_run_df = snapshot.replace_scopes(spark, data_dir, warehouse.root)
    assert collect_as_dict(first_run_df, "file_path", "effect") == {
        "old.sql": "dropped",
        "new.sql": "added",
    }
    assert collect_as_dict(second_run_df, "file_path", "effect") == {"new.sql": "kept"}
    assert len(warehouse.table("snapshot").versions()) == 2


def test_snapshot_as_of_returns_point_in_time_state(spark, fleet, warehouse):
    files_by_run = {1: {"a": "x", "b": "x"}, 3: {"a": "y"}, 5: {"a": "x", "b": "x"}}
    for run_id, files in files_by_run.items():
        for path, content in files.items():
            fleet.delivered(path, content, run_id)
    versions_df = snapshot.artifact_versions(spark, fleet.write(), warehouse.root)
    texts_df = warehouse.table("file_texts").read()

    assert texts_df.count() == 2
    for run_id, files in {
        0: {},
        2: files_by_run[1],
        3: files_by_run[3],
        9: files_by_run[5],
    }.items():
        assert (
            collect_as_dict(
                history.snapshot_as_of(versions_df, texts_df, run_id),
                "file_path",
                "text",
            )
            == files
        )


def test_content_hash_is_sha256_of_raw_utf16_text(spark, fleet):
    contents = {"a": "\ufeff😀\r\nx ", "b": "😀\nx ", "c": ""}
    for path, content in contents.items():
        fleet.delivered(path, content)
    fingerprints_df = snapshot.fingerprint_artifacts(spark, fleet.write())
    assert collect_as_dict(fingerprints_df, "file_path", "content_hash") == {
        path: hashlib.sha256(content.encode("utf-16-le")).hexdigest()
        for path, content in contents.items()
    }


def test_databases_are_counted_once_across_common_and_rare_secrets(
    spark, fleet, monkeypatch
):
    monkeypatch.setattr(audit, "COMMON_SECRET_DATABASES", 2)
    # Map each fake secret to the databases that contain it.
    db_ids_by_secret = {
        "fake-aaa": [1, 2, 3],
        "fake-bbb": [3, 4, 5],
        "fake'ccc": [5, 6],
        "fake-ddd": [6],
    }
    for secret, db_ids in db_ids_by_secret.items():
        for db_id in db_ids:
            fleet.config_row(1, 1, db_id=db_id, secret=secret)
    literals = ["'" + secret.replace("'", "''") + "'" for secret in db_ids_by_secret]
    for subset_mask in range(16):
        fleet.stored(
            str(subset_mask),
            ",".join(x for i, x in enumerate(literals) if subset_mask >> i & 1),
        )
    assert_agrees_with_sql(spark, secret_leak_scan, fleet.write())


def test_secret_is_detected_at_end_of_large_file(spark, fleet):
    fleet.config_row(1, 1, secret=observatory.SECRET)
    fleet.stored(
        "long.sql", "N'some other text'\n" * 200_000 + f"N'{observatory.SECRET}'"
    )
    assert_rows_equal(secret_leak_scan(spark, fleet.write()), [("long.sql", 1, 1, 1)])
