"""Synthetic weather service database for tests. The secret key is fake."""

from decimal import Decimal

from tests.fleets import FleetBuilder, make_property, make_table_spec, sql_type

SECRET = "fake-uplink-key"
STATION = 11
READING = 12
UPLINK = 13
THRESHOLD = 14

EXPECTED_FILES = {
    "Schemas/field.sql",
    "Tables/field.Station.sql",
    "Tables/field.Reading.sql",
    "Tables/field.Uplink.sql",
    "Tables/field.Threshold.sql",
    "Views/field.Gusts km_h.sql",
    "StoredProcedures/field.Recalibrate.sql",
    "Functions/field.Beaufort.sql",
    "Triggers/field.Reading.RejectFuture.sql",
    "ConfigData/field.Uplink.sql",
    "ConfigData/field.Threshold.sql",
    "catalog.jsonl",
    "database.json",
}
N_CATALOG_OBJECTS = 7


def add_observatory(
    fleet: FleetBuilder, db_id: int = 1, name: str = "Weather", **source_fields
) -> None:
    """Register the database and add its catalog objects and configuration rows.

    Object IDs are offset by ``db_id`` so they differ between copies, as in real databases.
    """
    unused_columns = "is_enabled, valid_from, changed_at, row_guid, payload"
    specs = [
        make_table_spec(
            "uplink",
            "FIELD",
            mask_columns="[Secret]",
            exclude_columns=f"amount, {unused_columns}",
        ),
        make_table_spec(
            "Threshold",
            "field",
            exclude_columns=f"text_value, ratio, secret, {unused_columns}",
        ),
    ]
    fleet.source(db_id, name, table_specs=specs, **source_fields)
    id_offset = 100 * (db_id - 1)

    def add_object(base_id: int, kind: str, object_name: str, **fields) -> None:
        fleet.object(
            base_id + id_offset,
            kind,
            object_name,
            db_id=db_id,
            schema_name="field",
            **fields,
        )

    def add_columns(table_id: int, **column_specs: dict) -> None:
        for column_id, (column_name, fields) in enumerate(
            column_specs.items(), start=1
        ):
            fleet.column(
                table_id + id_offset, column_id, column_name, db_id=db_id, **fields
            )

    def add_index(table_id: int, *args, **fields) -> None:
        fleet.index(table_id + id_offset, *args, db_id=db_id, **fields)

    def add_config_row(table_id: int, entry_no: int, **values) -> None:
        fleet.config_row(table_id + id_offset, entry_no, db_id=db_id, **values)

    add_object(1, "SC", "field", owner_name="forecaster")
    add_object(
        2,
        "V",
        "Gusts km/h",
        definition="CREATE VIEW field.[Gusts km/h] AS SELECT 3.6 AS factor",
    )
    add_object(
        3, "P", "Recalibrate", definition="CREATE PROC field.Recalibrate AS RETURN"
    )
    add_object(4, "FN", "Beaufort")
    add_object(
        5,
        "TR",
        "RejectFuture",
        parent_id=READING + id_offset,
        definition="CREATE TRIGGER ...",
    )
    add_object(6, "V", "vendor_statistics", is_shipped=True)

    add_object(STATION, "U", "Station")
    add_columns(STATION, Altitude={"is_nullable": True}, Callsign=sql_type("char", 4))

    properties = [
        make_property("MS_Description", "The mast's raw values"),
        make_property("Unit", "m/s\r\nGO\r\nkn", 3),
    ]
    add_object(READING, "U", "Reading", properties=properties)
    add_columns(
        READING,
        Callsign=sql_type("char", 4),
        TakenAt=sql_type("datetimeoffset", scale=2),
        Wind={**sql_type("float", precision=24), "is_nullable": True},
    )
    add_index(
        READING,
        1,
        "OnePerMoment",
        [1, -2],
        index_type=1,
        is_primary_key=True,
        is_unique=True,
    )
    add_index(
        READING, 4, "Storms", [-3], included=[2], filter_definition="([Wind]>(20.8))"
    )
    check_constraint = {"definition": "([Wind]<(120))", "is_system_named": True}
    add_object(7, "C", "CK__7A1", parent_id=READING + id_offset, **check_constraint)
    add_object(
        8,
        "F",
        "TakenBy",
        parent_id=READING + id_offset,
        referenced_id=STATION + id_offset,
        fk_info={
            "delete_action": "NO_ACTION",
            "update_action": "CASCADE",
            "is_not_trusted": True,
        },
        fk_columns=[{"ordinal": 1, "column_id": 1, "referenced_column_id": 2}],
    )

    add_object(UPLINK, "U", "Uplink")
    add_columns(UPLINK, entry_no={}, entry_key=sql_type("varchar", 12))
    add_index(UPLINK, 1, "ByChannel", [-2], is_primary_key=True, is_unique=True)
    add_config_row(
        UPLINK, 31, entry_key="radio", text_value="ping\r\nGO", secret=SECRET
    )
    add_config_row(UPLINK, 32, entry_key="satellite", ratio=0.3)

    add_object(THRESHOLD, "U", "Threshold")
    add_columns(
        THRESHOLD,
        entry_no={"identity_info": {"start_value": "700", "step_value": "-1"}},
    )
    add_config_row(THRESHOLD, 700, entry_key="frost", amount=Decimal("-0.4"))
    add_config_row(THRESHOLD, 699, entry_key="gale", amount=Decimal("17.2"))
