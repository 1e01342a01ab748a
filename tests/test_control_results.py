"""Test control data against hand-computed results, and that downstream jobs use applied changes."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from snapdrift.control import queries
from snapdrift.snapshot import queries as snapshot
from snapdrift.sources.warehouse import Warehouse
from tests.fleets import START_TIME, FleetBuilder, at, make_table_spec, step
from tests.observatory import SECRET
from tests.support import assert_rows_equal


def test_export_targets_and_source_info(spark, fleet):
    fleet.server(1, Environment="Q:A", ServerLabel="north")
    fleet.source(1, 'a/"b"', compatibility_level=150)
    fleet.source(2, "Gone", db_state=None, folder_name="Other", environment="DEV")
    fleet.source(
        3, "Stray", server_id=9, folder_name="", db_state="RESTORING", read_error="x"
    )
    fleet.source(4, "Unwanted", is_active=False)
    data_dir = fleet.write()
    assert_rows_equal(
        queries.export_targets(spark, data_dir).drop("message"),
        [
            (1, 1, "Q:A", "a__b_/Q_A/", "ok", "INFO"),
            (2, 1, "DEV", "Other/DEV/", "absent", "WARN"),
            (3, 9, "PROD", "Stray/PROD/", "offline", "WARN"),
        ],
    )
    expected_json = r'{"database":"a/\"b\"","environment":"Q:A","server":"north","compatibilityLevel":150}'
    assert_rows_equal(
        queries.source_info(spark, data_dir),
        [(1, "a__b_/Q_A/database.json", expected_json + "\r\n")],
    )


def test_merge_settings_preserves_existing_values(spark, fleet):
    fleet.server(1, ExportMode=None, Environment="TEST")
    fleet.request("setting", "exportmode", setting_value="Off", description="how")
    fleet.request(
        "setting", "ServerLabel", setting_value="latest", requested_at=at(days=2)
    )
    fleet.request("setting", "serverlabel", setting_value="earlier")
    assert_rows_equal(
        queries.merge_settings(spark, fleet.write()),
        [
            (1, "ExportMode", None, "how", "updated"),
            (1, "Environment", "TEST", None, "untouched"),
            (1, "ServerLabel", "latest", None, "inserted"),
        ],
    )


def test_merge_job_patterns_is_insert_only(spark, fleet):
    fleet.server(1, {"ETL%": False})
    fleet.request("job_pattern", "etl%", description="ignored")
    fleet.request("job_pattern", "ETL_1", is_active=False, description="")
    assert_rows_equal(
        queries.merge_job_patterns(spark, fleet.write()),
        [(1, "ETL%", False, None, "untouched"), (1, "ETL_1", True, "", "inserted")],
    )


def test_merge_sources_updates_audit_columns_only_on_change(spark, fleet):
    fleet.source(1, "Same")
    fleet.source(2, "Flipped", description="stays")
    fleet.request("source", "same", description="ignored")
    fleet.request("source", "FLIPPED", is_active=False)
    fleet.request("source", "New", description="")
    assert_rows_equal(
        queries.merge_sources(spark, fleet.write()),
        [
            (1, "Same", True, None, START_TIME, "admin", "untouched"),
            (1, "Flipped", False, "stays", at(days=1), "operator", "updated"),
            (1, "New", True, None, at(days=1), "operator", "inserted"),
        ],
    )


def test_merge_table_specs_upserts_but_preserves_active_flag(spark, fleet):
    fleet.source(
        table_specs=[
            make_table_spec("A", is_active=False, mask_columns="x"),
            make_table_spec("B"),
        ]
    )
    fleet.request("table_spec", "shop", schema_name="DBO", table_name="a", order_by="k")
    fleet.request(
        "table_spec", "Shop", schema_name="dbo", table_name="C", is_active=False
    )
    assert_rows_equal(
        queries.merge_table_specs(spark, fleet.write()),
        [
            (1, "dbo", "A", False, "k", None, None, None, "updated"),
            (1, "dbo", "B", True, None, None, None, None, "untouched"),
            (1, "dbo", "C", True, None, None, None, None, "inserted"),
        ],
    )


@pytest.fixture(scope="module")
def applied(spark, tmp_path_factory) -> tuple:
    """Apply a column mask, a job pattern and a source deactivation, and return the job arguments."""
    fleet = FleetBuilder(tmp_path_factory.mktemp("input"))
    fleet.server(1)
    fleet.source(1, "Shop", table_specs=[make_table_spec("Keys")])
    fleet.source(2, "Old")
    fleet.object(1, "U", "Keys")
    fleet.config_row(1, 1, secret=SECRET)
    fleet.job("Archive", steps=[step(1, "Old")])
    for scope in ("Shop", "Old", "Forgotten", "(Server)"):
        fleet.delivered(f"{scope}/PROD/a.sql", "x", scope_name=scope)
    fleet.request(
        "table_spec",
        "Shop",
        schema_name="dbo",
        table_name="Keys",
        mask_columns="secret",
    )
    fleet.request("source", "Old", is_active=False)
    fleet.request("job_pattern", "arch%")
    job_args = (spark, fleet.write(), str(tmp_path_factory.mktemp("output")))
    assert_rows_equal(
        queries.apply_configuration(*job_args),
        [
            (1, "setting", 0, 0, 0, 0),
            (1, "source", 0, 1, 0, 1),
            (1, "table_spec", 0, 1, 0, 1),
            (1, "job_pattern", 1, 0, 0, 1),
        ],
    )
    return job_args


@pytest.fixture
def output(spark, applied) -> Warehouse:
    return Warehouse(spark, applied[2])
