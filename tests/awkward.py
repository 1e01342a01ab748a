"""Random fleet data for edge-case testing.

Values are sampled from small pools so that name collisions, dangling references and unusual values
are common. All data, including the secrets and malformed files, is synthetic.
"""

import json
import math
from datetime import date, datetime
from decimal import Decimal
from random import Random

from tests.fleets import (
    FleetBuilder,
    at,
    make_property,
    make_schedule,
    make_table_spec,
    sql_type,
    step,
)

SERVER_IDS = range(1, 8)
DATABASE_NAMES = ["Shop", "shop", "Büro", "a:b", "Mart"]
OBJECT_NAMES = [
    "Rate",
    "rate",
    "a/b",
    "a_b",
    "x]y",
    "it's",
    "ÜberSicht",
    "two words",
    "[odd",
    "P",
    "T9",
]
SCHEMA_NAMES = ["dbo", "dbo", "dbo", "DBO", "c]g"]
OBJECT_TYPES = (
    "U U U U U U V P FN IF TF TR TR DT SC AT TT SO SN F F F F F C C C IT".split()
)
COLUMN_NAMES = "entry_no Entry_Key text_value amount ratio is_enabled valid_from changed_at".split() + [
    "row_guid",
    "payload",
    "secret",
    "SECRET",
    "ownerEMail",
    "x]y",
]
SQL_TYPES = [
    sql_type(),
    sql_type("nvarchar", -1),
    sql_type("nchar", 21),
    sql_type("varbinary", 16),
    sql_type("decimal", 9, 19, 4),
    sql_type("float", 8, 53),
    sql_type("float", 4, 24),
    sql_type("time", 5, 0, 3),
    sql_type("xml"),
    sql_type("timestamp"),
    sql_type("varchar", 8, schema="c]g"),
]
SECRETS = ["fake-one-1", "it's-fake-2", "'fake''3'", "short", "fake-one-1x", "😀" * 8]
TEXT_VALUES = [
    "",
    "NULL",
    "a",
    "ab",
    "B",
    "it's",
    "x\r\nGO\r\ny",
    "\r",
    "a\n\nb",
    "\\n${x}",
]
# These two values sort differently by code point than by UTF-16 code unit.
TEXT_VALUES += ["😀", "\uffe0"]
VALUES_BY_COLUMN = {
    "entry_key": TEXT_VALUES,
    "text_value": [
        *TEXT_VALUES,
        "' + NCHAR(13) + N'",
        "'); --",
        "a, b",
        " pad ",
        "\u2028\x00",
    ],
    "amount": [
        Decimal(text) for text in ("0", "-0.5", "0.0001", "999999999999999.9999")
    ],
    "ratio": [0.0, 0.1, -2.5, 1e300, 5e-324, 2.0**-25, math.nan, math.inf, -math.inf],
    "is_enabled": [True, False],
    "valid_from": [
        date(1, 1, 1),
        date(1582, 10, 10),
        date(2025, 3, 4),
        date(9999, 12, 31),
    ],
    "changed_at": [
        datetime(2025, 3, 30, 2, 30),
        datetime(1969, 1, 2, 3, 4, 5, 250_000),
        at(),
    ],
    "row_guid": ["0A-1b", "it's"],
    "payload": [b"", b"\x00", b"\x00\x01", b"\x7f", b"\xff"],
    "secret": SECRETS,
}
LIKE_PATTERNS = [
    "%",
    "load%",
    "%[_]%",
    "[a-l]%",
    "[^a-l]%",
    "L_ad",
    "[",
    "%[]",
    "%.*",
    "%50[%]",
    "%(%",
]
JOB_NAMES = [
    "Load",
    "load",
    "Load_2",
    "Sync 50%",
    "a/b",
    "a_b",
    "x.*",
    "Re(do)",
    "Über",
]
SUBSYSTEMS = ["TSQL", "TSQL", "CmdExec"]
FOLDERS = [
    "Shop/PROD",
    "shop/prod",
    "Shop/PROD2",
    "Shop/TEST",
    "Mart/PROD",
    "Mart/TEST",
    "Old/DEV",
]
FILE_PATHS = [
    "Tables/a.sql",
    "Tables/A.SQL",
    *(f"Tables/{name}.sql" for name in "bcdefgh"),
    "Jobs/j.sql",
    "database.json",
    "notes.md",
    "_draft.txt",
    ".hidden",
    "50% #1 [x].sql.gz",
]
INVALID_PATHS = [
    "top.sql",
    "Shop/x.sql",
    "Shop//PROD/x.sql",
    "../up.sql",
    "Shop/PROD",
    "Shop/TEST/",
]
SCRIPT_LINES = [
    "GO",
    "go",
    " GO\t",
    "",
    "-- note",
    "SELECT 1",
    "SELECT 2",
    "END",
    "\u00a0",
]
MANIFEST_LINES = [
    *FOLDERS,
    " Shop//PROD/Tables/\t",
    "# Mart/PROD",
    "/Mart/PROD",
    "\\Mart/PROD",
    "R:/Mart",
    "Mart",
    "Mart/../Old",
    "_Server/PROD/host1",
]


class _RandomDataGenerator(Random):
    def chance(self, probability: float = 0.2) -> bool:
        return self.random() < probability

    def maybe(self, pool, probability: float = 0.75):
        return self.choice(pool) if self.chance(probability) else None

    def some(self, pool, max_size: int) -> list:
        return self.sample(list(pool), self.randint(0, max_size))

    def name_list(self) -> str | None:
        names = self.choices(
            [*COLUMN_NAMES, "typo", " ", "[ Secret ]"], k=self.randint(0, 3)
        )
        return self.maybe([", ".join(names)], 0.6)

    def policy(self) -> dict:
        return {
            name: self.name_list()
            for name in ("order_by", "exclude_columns", "mask_columns")
        }

    def file(self, lines: list[str]) -> str:
        return self.choice(["", "", "\ufeff"]) + self.choice(["\n", "\r\n", "\r"]).join(
            lines
        )

    def script(self) -> str:
        lines = ["SELECT 1", "GO", "END"]
        if self.chance(0.3):
            lines.insert(self.randint(0, 3), self.choice(SCRIPT_LINES))
        if self.chance(0.3):
            lines[self.randint(0, 2)] = self.choice(SCRIPT_LINES)
        return self.file(lines[::-1] if self.chance(0.1) else lines)

    def catalog(self) -> str:
        def make_record() -> str:
            columns = [
                {
                    "name": self.choice(["id", "ID", "x", 7]),
                    "type": self.choice(["int", "bit", None]),
                }
                for _ in range(3)
            ]
            fields = {
                "type": self.choice(["TABLE", "TABLE", "TABLE", "VIEW"]),
                "schema": self.choice(["dbo", "dbo", "dbo", 5]),
                "name": self.choice(["a", "A", "b"]),
                "file": self.maybe(["f"], 0.9),
                "columns": self.choice(
                    [columns, columns, [*columns, "x", None], "[1]", None]
                ),
            }
            return json.dumps(fields)

        malformed_lines = [
            "",
            " \t",
            "=======",
            "[1]",
            "null",
            "{}",
            make_record()[:-1],
            make_record() + " x",
        ]
        return self.file(
            [
                self.choice(malformed_lines) if self.chance() else make_record()
                for _ in range(6)
            ]
        )


def _add_control_data(fleet: FleetBuilder, rng: _RandomDataGenerator) -> None:
    setting_pools = {
        "ExportMode": [
            "Export",
            "Export",
            "Export",
            "DriftCheck",
            "Off",
            "",
            None,
            "export",
        ],
        "Environment": ["PROD", "TEST", "TEST", "", None, "a/b"],
        "ServerLabel": ["", None, 'one\\"two"'],
        "ConfigDataMaxRows": ["3", "5", " 3", "3\n", "-1", "9" * 19, None],
    }
    for server_id in SERVER_IDS[:-1]:
        settings = {
            key: rng.choice(pool)
            for key, pool in setting_pools.items()
            if rng.chance(0.8)
        }
        fleet.server(
            server_id,
            {p: rng.chance(0.7) for p in rng.some(LIKE_PATTERNS, 5)},
            **settings,
        )
    databases = rng.sample(
        [(s, name) for s in SERVER_IDS for name in DATABASE_NAMES], 18
    )
    for db_id, (server_id, name) in enumerate(databases, start=1):
        specs = [
            make_table_spec(table.upper(), is_active=rng.chance(0.9), **rng.policy())
            for table in rng.sample(OBJECT_NAMES[1:], 6)
        ]
        fleet.source(
            db_id,
            name,
            server_id=server_id,
            is_active=rng.chance(0.85),
            folder_name=rng.maybe(["", "SHOP"], 0.3),
            environment=rng.maybe(["", "TEST", "TEST", "TEST", "PROD", "test"]),
            db_state=rng.choice([*["ONLINE"] * 7, "OFFLINE", "online", None]),
            read_error=rng.maybe(["", "timeout"], 0.1),
            compatibility_level=rng.maybe([150]),
            collation_name=rng.maybe(["Latin\t1"]),
            table_specs=rng.maybe([specs], 0.9),
        )
    names_by_target = {
        "setting": [*setting_pools, "exportmode", "Other"],
        "source": [*DATABASE_NAMES, "New"],
        "table_spec": [*DATABASE_NAMES, "New"],
        "job_pattern": [*LIKE_PATTERNS[:3], "LOAD%"],
    }
    for target in rng.choices(list(names_by_target), k=120):
        fleet.request(
            target,
            rng.maybe(names_by_target[target], 0.9),
            server_id=rng.choice(SERVER_IDS),
            schema_name=rng.maybe(SCHEMA_NAMES, 0.9),
            table_name=rng.maybe(OBJECT_NAMES[:3], 0.9),
            setting_value=rng.maybe(["", "value"]),
            description=rng.maybe(["", "text"]),
            is_active=rng.chance(0.5),
            requested_at=at(days=rng.randint(1, 2)),
            **rng.policy(),
        )
    for server_id in SERVER_IDS:
        for name in rng.sample(JOB_NAMES, 5):
            steps = [
                step(
                    step_id, rng.maybe(DATABASE_NAMES), subsystem=rng.choice(SUBSYSTEMS)
                )
                for step_id in rng.some([1, 2], 2)
            ]
            schedules = [
                make_schedule(n, rng.choice("aaB")) for n in rng.some(range(9), 2)
            ]
            fleet.job(
                name,
                server_id=server_id,
                owner_name=rng.maybe(["sa"]),
                steps=rng.maybe([steps], 0.9),
                schedules=rng.maybe([schedules], 0.9),
            )


def _add_object(
    fleet: FleetBuilder,
    rng: _RandomDataGenerator,
    db_id: int,
    object_id: int,
    object_type: str,
) -> None:
    def random_object_id(probability: float) -> int | None:
        return rng.maybe([*range(1, 7), *range(1, 9), 99], probability)

    references = " ".join(
        f"{rng.choice(['', '[', '[db].'])}[dbo].[{name.replace(']', ']]')}]{rng.choice(' ;]')}"
        for name in rng.some(OBJECT_NAMES, 3)
    )
    properties = {
        (rng.randint(0, 5), rng.choice(["MS_Description", "Owner"])) for _ in range(2)
    }
    if rng.chance(0.1):
        properties.add((rng.randint(0, 1), "microsoft_database_tools_support"))
    sequence = dict(
        zip(["start_value", "step_value", "min_value", "max_value"], "1209")
    )
    fk_actions = ["NO_ACTION", "CASCADE", "SET_NULL", "SET_DEFAULT"]
    fleet.object(
        object_id,
        object_type,
        # Databases with even IDs avoid name collisions so that they can be exported.
        rng.choice(OBJECT_NAMES) if db_id % 2 else OBJECT_NAMES[3:][object_id % 8],
        db_id=db_id,
        schema_name="" if object_type == "DT" else rng.choice(SCHEMA_NAMES),
        is_shipped=rng.chance(0.08),
        is_disabled=rng.chance(0.4),
        is_system_named=rng.chance(0.3),
        parent_id=random_object_id(0.95 if object_type in ("TR", "F", "C") else 0.05),
        history_id=random_object_id(0.3 if object_type in ("U", "TT") else 0),
        referenced_id=random_object_id(0.95 if object_type == "F" else 0),
        definition=rng.maybe([f"\r\n\t (use {references})\u00a0 \n"], 0.9),
        uses_ansi_nulls=rng.maybe([True, False]),
        uses_quoted_identifier=rng.maybe([True, False]),
        owner_name=rng.maybe(OBJECT_NAMES),
        base_type=rng.maybe(SQL_TYPES, 0.9 if object_type in ("AT", "SO") else 0),
        sequence_info=rng.maybe(
            [
                sequence
                | {"is_cycling": rng.chance(), "is_cached": rng.chance(0.7)}
                | {"cache_size": rng.maybe([50], 0.5)}
            ]
        ),
        fk_info=rng.maybe(
            [(rng.choice(fk_actions), rng.choice(fk_actions), rng.chance())]
        ),
        fk_columns=rng.maybe(
            [
                [
                    (n, rng.randint(1, 5), rng.randint(1, 5))
                    for n in rng.some([1, 2, 3], 2)
                ]
            ],
            0.9 if object_type == "F" else 0,
        ),
        parameters=[
            {"parameter_id": n, "parameter_name": f"@p{n}", "is_output": rng.chance()}
            | rng.choice(SQL_TYPES)
            for n in rng.some(
                range(4), 3 if object_type in ("P", "FN", "IF", "TF") else 0
            )
        ],
        properties=rng.maybe(
            [
                [
                    make_property(name, rng.maybe(TEXT_VALUES + OBJECT_NAMES), column)
                    for column, name in sorted(properties)
                ]
            ]
        ),
    )


def _add_table_details(
    fleet: FleetBuilder, rng: _RandomDataGenerator, db_id: int, object_id: int
) -> None:
    for column_id in rng.sample(range(1, 7), rng.choice([0, 4, 5, 5, 6])):
        fleet.column(
            object_id,
            column_id,
            rng.choice(COLUMN_NAMES),
            db_id=db_id,
            user_type_id=rng.maybe([OBJECT_TYPES.index("AT") + 1, 99], 0.2),
            period_kind=rng.choice([0, 0, 0, 0, 1, 2]),
            identity_info=rng.maybe([("10", "-5")], 0.2),
            computed_info=rng.maybe([("([a]+(1))", rng.chance(0.5))], 0.15),
            default_info=rng.maybe(
                [("DF]", rng.choice(["((0))", "('a')"]), rng.chance())], 0.3
            ),
            is_sensitive=rng.maybe([True, False], 0.5),
            **{
                f"is_{flag}": rng.chance()
                for flag in ("nullable", "sparse", "rowguid", "hidden")
            },
            **rng.choice(SQL_TYPES),
        )
    for index_id in rng.some(range(5), 4):
        key_columns = [
            column * rng.choice([1, -1]) for column in rng.some(range(1, 8), 3)
        ]
        flags = "is_unique is_primary_key is_unique_constraint is_system_named ignore_dup_key"
        index = fleet.index(
            object_id,
            index_id,
            rng.maybe(OBJECT_NAMES, 0.9),
            key_columns,
            rng.some(range(1, 8), 2),
            db_id=db_id,
            index_type=rng.choice([0, 1, 1, 2, 2, 2, 3, 5, 6]),
            is_hypothetical=rng.chance(0.05),
            filter_definition=rng.maybe(["([a]>(0))"], 0.3),
            **{flag: rng.chance(0.35) for flag in flags.split()},
        )
        for index_column in index["index_columns"]:
            index_column["key_ordinal"] = index_column["key_ordinal"] and rng.randint(
                1, 3
            )
    row_pool = [
        {"entry_no": rng.maybe(range(-1, 7), 0.9)}
        | {name: rng.maybe(values) for name, values in VALUES_BY_COLUMN.items()}
        for _ in range(6)
    ]
    for day in rng.some(range(1, 6), 3):
        for row in rng.choices([*row_pool, {"entry_no": None}], k=rng.randint(1, 7)):
            fleet.config_row(object_id, day=day, db_id=db_id, **row)


def _add_files(fleet: FleetBuilder, rng: _RandomDataGenerator) -> None:
    for server_id in SERVER_IDS:
        run_ids = [night * 10 + server_id for night in range(1, 8)]
        for scope in rng.sample([*DATABASE_NAMES, "Gone", "(Server)"], 3):
            folder = rng.choice(FOLDERS[:-1])
            paths = [
                f"{folder}/{name}"
                for name in rng.sample(FILE_PATHS[:5] + FILE_PATHS[9:], 5)
            ]
            for run_id in rng.some(run_ids, 5):
                delivery_key = {
                    "run_id": run_id,
                    "server_id": server_id,
                    "scope_name": scope,
                }
                for path in rng.sample([*paths, rng.choice(INVALID_PATHS)], 4):
                    received_at = at(days=rng.choice([1, 2, 27]))
                    fleet.delivered(
                        path, rng.script(), received_at=received_at, **delivery_key
                    )
                for name in rng.some(["catalog.jsonl", "Catalog.jsonl"], 2):
                    path = f"{folder}/{name}"
                    fleet.delivered(
                        path, rng.catalog(), object_type="Catalog", **delivery_key
                    )
        for run_id in rng.some(run_ids[-3:], 3):
            content = rng.file(rng.some(MANIFEST_LINES, 5))
            manifest = fleet.manifest(content, server_id, run_id=run_id)
            if server_id == 2:
                manifest["file_path"] = "_Server/folders.lst"
        path = "FOLDERS.lst" if server_id == 2 else f"PROD/host{server_id}/manifest.txt"
        fleet.stored(f"_server/{path}", rng.file(rng.some(MANIFEST_LINES, 3)))
    all_paths = [f"{folder}/{name}" for folder in FOLDERS for name in FILE_PATHS]
    for path in [
        *rng.sample(all_paths, 55),
        *INVALID_PATHS,
        "_Server/PROD/old/Jobs/j.sql",
    ]:
        content = rng.maybe([rng.script()], 0.95) or ""
        fleet.stored(path, content, modified_at=at(days=rng.random()))
    for folder in FOLDERS:
        fleet.stored(f"{folder}/catalog.jsonl", rng.catalog())
        escaped_secrets = [
            secret.replace("'", "''") for secret in rng.sample(SECRETS, 3)
        ]
        fleet.stored(
            f"{folder}/leak.cmd",
            rng.choice(["'", "N'", ""]) + "'".join(escaped_secrets) + "';",
        )


def _add_runs(fleet: FleetBuilder, rng: _RandomDataGenerator) -> None:
    messages = [
        f"Drift: {status} {path}"
        for status in ("CHANGED", "MISSING")
        for path in FILE_PATHS[:3]
    ]
    for server_id, night in rng.sample(
        [(s, n) for s in SERVER_IDS[1:] for n in range(1, 15)], 75
    ):
        run_id, start_offset = night * 10 + server_id, {"days": night * 2 - 1}
        finish_times = [
            at(**start_offset, seconds=seconds) for seconds in (-0.5, 8, 9.25, 10, 4000)
        ]
        fleet.run(
            run_id,
            server_id=server_id,
            started_at=at(**start_offset),
            finished_at=rng.maybe(finish_times, 0.93),
            export_mode=rng.choice(
                ["Off", *["Export", "DriftCheck", "DriftCheck"] * 4]
            ),
        )
        for _ in range(rng.randint(0, 8)):
            log_offset = {
                **start_offset,
                "seconds": rng.choice([0, 1, 1800, 1801, 3600, 3602, 5400]),
            }
            origin = rng.choice(["T-SQL", "Writer"])
            fleet.log(
                rng.maybe([run_id], 0.95),
                rng.choice(["INFO", "INFO", "INFO", "WARN", "WARN", "WARN", "ERROR"]),
                rng.choice(
                    [*messages, "Drift: CHANGED ", "Drift: OTHER x", "", "Took 5 ms\nx"]
                ),
                server_id=server_id,
                origin=origin,
                database_name=rng.maybe(["Shop", "shop", "(Server)"]),
                logged_at=at(**log_offset),
                received_at=at(
                    **log_offset, hours=rng.choice([0, 0, 0, 20, 24, 24.001, 99])
                ),
            )


def populate_edge_cases(fleet: FleetBuilder, seed: int) -> FleetBuilder:
    """Populate all twelve tables, respecting the uniqueness constraints of the real ones."""
    rng = _RandomDataGenerator(seed)
    _add_control_data(fleet, rng)
    for db_id in [*range(1, 17), 99]:
        for object_id, object_type in enumerate(OBJECT_TYPES, start=1):
            _add_object(fleet, rng, db_id, object_id, object_type)
            if object_type in ("U", "V", "IF", "TT", "IT"):
                _add_table_details(
                    fleet, rng, db_id, object_id if object_type != "IT" else 99
                )
    _add_files(fleet, rng)
    _add_runs(fleet, rng)
    for name in ("config_requests", "deliveries", "run_log"):
        fleet.tables[name] += rng.sample(fleet.tables[name], 20)
    for rows in fleet.tables.values():
        rng.shuffle(rows)
    return fleet
