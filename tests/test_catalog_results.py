"""Test the catalog and definition jobs on a small catalog against hand-computed results."""

import pytest

from snapdrift.catalog import queries as catalog
from snapdrift.insights import queries as insights
from tests.fleets import FleetBuilder, make_property, make_table_spec, sql_type
from tests.support import assert_rows_equal

PIER, BERTH, CODE, MOOR, GUARD, TICKET, QUAY, DOCK, DEPTH, AT_PIER = range(1, 11)

COLUMN_LINES = [
    "[No] [int] IDENTITY(3,2) NOT NULL",
    "[Sign] [dbo].[Code] NULL CONSTRAINT [Blank] DEFAULT ('')",
    "[Pier]]] [bigint] NOT NULL",
    "[Twice] AS (2*[Pier]]]) PERSISTED NOT NULL",
]
KEY_LINE = "PRIMARY KEY NONCLUSTERED ([No] DESC)"
CHECK_LINE = "CONSTRAINT [Depth] CHECK (1>0)"


@pytest.fixture(scope="module")
def port_dir(tmp_path_factory) -> str:
    fleet = FleetBuilder(tmp_path_factory.mktemp("port"))
    fleet.source(1, "Port", table_specs=[make_table_spec("pier")])
    fleet.object(
        PIER,
        "U",
        "Pier",
        properties=[make_property("MS_Description", "On the gate", 4)],
    )
    fleet.column(PIER, 1, "No", identity_info={"start_value": "3", "step_value": "2"})
    default_info = {
        "default_name": "Blank",
        "definition": "('')",
        "is_system_named": False,
    }
    alias_type = sql_type("Code", schema="dbo")
    fleet.column(
        PIER,
        4,
        "Sign",
        **alias_type,
        user_type_id=CODE,
        is_nullable=True,
        default_info=default_info,
    )
    fleet.index(PIER, 0, None, index_type=0)
    fleet.index(PIER, 1, "PK__1", [-1], is_primary_key=True, is_system_named=True)
    fleet.index(PIER, 2, "BySign", [4], included=[1], is_unique=True)

    fleet.object(BERTH, "U", "Berth/A", history_id=99)
    fleet.column(BERTH, 1, "Pier]", **sql_type("bigint"))
    computed_info = {"definition": "(2*[Pier]]])", "is_persisted": True}
    fleet.column(BERTH, 2, "Twice", computed_info=computed_info)
    fleet.index(BERTH, 1, "Shape", [7], index_type=4)
    fleet.object(
        DEPTH, "C", "Depth", parent_id=BERTH, definition="(1>0)", is_disabled=True
    )
    fleet.foreign_key(AT_PIER, BERTH, PIER, is_disabled=True)

    output_parameter = {"parameter_name": "@at", **sql_type("time"), "is_output": True}
    parameters = [
        {"parameter_id": parameter_id, **output_parameter} for parameter_id in (0, 1)
    ]
    definition = "\r\n SELECT 1\nFROM [DBO].[pier]\t"
    fleet.object(
        MOOR,
        "P",
        "Moor",
        definition=definition,
        uses_ansi_nulls=False,
        parameters=parameters,
    )
    fleet.object(GUARD, "TR", "Guard", parent_id=PIER, is_disabled=True)
    fleet.object(CODE, "AT", "Code", base_type=sql_type("nchar", 6), definition="NULL")
    bounds = {
        "start_value": "9",
        "step_value": "-3",
        "min_value": "0",
        "max_value": "9",
    }
    sequence_info = {**bounds, "is_cycling": True, "is_cached": False}
    fleet.object(
        TICKET, "SO", "Ticket", base_type=sql_type(), sequence_info=sequence_info
    )
    fleet.object(QUAY, "SN", "Quay", definition="[dbo].[Pier]")
    fleet.object(DOCK, "SC", "dock")
    fleet.object(20, "U", "Vendor", is_shipped=True)
    fleet.object(
        21,
        "P",
        "Tool",
        properties=[make_property("microsoft_database_tools_support", "1")],
    )
    return fleet.write()


def test_foreign_key_with_null_target_reports_only_missing_columns(spark, fleet):
    fleet.object(1, "U", "T")
    fleet.column(1, 1, "Id")
    fleet.foreign_key(2, parent=1, target=None)
    assert_rows_equal(
        catalog.catalog_integrity_check(spark, fleet.write()),
        [(1, "fk_column_missing", 1, 2)],
    )


def test_load_levels_defer_cyclic_foreign_keys(spark, fleet):
    for table_id in range(1, 7):
        fleet.object(table_id, "U", f"T{table_id}")
    for fk_id, (parent, target) in enumerate(
        [(1, 2), (2, 1), (2, 3), (4, 2), (5, 5)], start=11
    ):
        fleet.foreign_key(fk_id, parent, target)
    data_dir = fleet.write()
    assert_rows_equal(
        insights.foreign_key_cycles(spark, data_dir).drop("db_id"),
        [(11, 1, 2, 1, 2), (12, 2, 1, 1, 2), (15, 5, 5, 5, 1)],
    )
    assert_rows_equal(
        insights.table_load_levels(spark, data_dir).drop("db_id"),
        [
            (1, 0, 1, 1),
            (2, 1, 1, 1),
            (3, 0, 0, 1),
            (4, 2, 0, 1),
            (5, 0, 1, 5),
            (6, 0, 0, 6),
        ],
    )
