"""Test the configuration data jobs against hand-computed results."""

from datetime import date
from decimal import Decimal

import pytest

from snapdrift.configdata import queries
from tests.fleets import FleetBuilder, make_table_spec, sql_type
from tests.observatory import SECRET
from tests.support import assert_rows_equal

FIRST, SECOND = date(2025, 3, 1), date(2025, 3, 2)


@pytest.fixture(scope="module")
def tariff_dir(tmp_path_factory) -> str:
    fleet = FleetBuilder(tmp_path_factory.mktemp("tariff"))
    fleet.server(1, ConfigDataMaxRows="3")
    column_policy = {
        "mask_columns": "[Secret], amount, secret, tpyo",
        "exclude_columns": "ratio, amount",
    }
    fleet.source(
        table_specs=[
            make_table_spec("TARIFF", order_by="secret", **column_policy),
            make_table_spec("Lost"),
        ]
    )
    fleet.object(1, "U", "Tariff")
    fleet.column(1, 1, "entry_key", **sql_type("xml"), is_sensitive=True)
    fleet.column(1, 2, "secret", **sql_type("nvarchar"), is_sensitive=True)
    fleet.column(1, 3, "amount")
    fleet.column(1, 4, "ratio", **sql_type("timestamp"))
    entries_by_day = {
        1: [(1, "a"), (2, "b"), (4, "d")],
        2: [(1, "A"), (3, "c"), (4, "d"), (4, "d")],
    }
    for day, entries in entries_by_day.items():
        for entry_no, key in entries:
            fleet.config_row(
                1, entry_no, day, entry_key=key, amount=Decimal(7), secret=SECRET
            )
    fleet.object(2, "U", "Unlisted")
    fleet.config_row(2, 9, secret=SECRET)
    return fleet.write()


def test_table_specs_are_resolved_and_audited(spark, tariff_dir):
    assert_rows_equal(
        queries.registered_table_scan(spark, tariff_dir).drop("db_id", "schema_name"),
        [
            ("TARIFF", 1, 3, 4, "capped", "WARN"),
            ("Lost", None, 3, None, "not_found", "WARN"),
        ],
    )
    assert_rows_equal(
        queries.export_column_plan(spark, tariff_dir).drop("db_id", "object_id"),
        [
            (1, "xml", "keep", None, None, False),
            (2, "nvarchar", "mask", "masked", "***", True),
            (3, "int", "drop", "excluded", None, False),
            (4, "timestamp", "drop", "row_version", None, False),
        ],
    )
    assert_rows_equal(
        queries.mask_policy_audit(spark, tariff_dir).select("finding", "column_key"),
        [
            ("unknown_mask", "tpyo"),
            ("repeated_mask", "secret"),
            ("masked_and_excluded", "amount"),
            ("sorted_by_hidden", "secret"),
            ("sensitive_in_clear", "entry_key"),
        ],
    )


def test_masked_rows_include_only_tables_with_a_spec(spark, tariff_dir):
    masked_df = queries.mask_config_rows(spark, tariff_dir).select(
        "entry_key", "amount", "secret"
    )
    assert_rows_equal(masked_df, [(key, None, "***") for key in "abdAcdd"])


def test_captures_are_diffed_by_key_and_as_multisets(spark, tariff_dir):
    assert_rows_equal(
        queries.diff_rows(spark, tariff_dir).drop("db_id", "object_id"),
        [
            (SECOND, 1, "changed", "entry_key"),
            (SECOND, 2, "removed", None),
            (SECOND, 3, "added", None),
            (SECOND, 4, "ambiguous", None),
        ],
    )
    assert_rows_equal(
        queries.diff_keyless_rows(spark, tariff_dir).drop(
            "db_id", "object_id", "captured_on"
        ),
        [
            (1, "a", 1, 0),
            (1, "A", 0, 1),
            (2, "b", 1, 0),
            (3, "c", 0, 1),
            (4, "d", 1, 2),
        ],
    )
