"""Builders for small test fleets. All names, texts and secrets in the tests are synthetic."""

from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from snapdrift.sources.schemas import SCHEMAS

START_TIME = datetime(2025, 3, 3, 2)


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from `START_TIME`."""
    return START_TIME + timedelta(**offset)


def sql_type(
    name: str = "int", length: int = 4, precision: int = 0, scale: int = 0, schema=None
):
    return {
        "type_name": name,
        "type_schema": schema,
        "max_length": length,
        "num_precision": precision,
        "num_scale": scale,
    }


def make_table_spec(table: str, schema: str = "dbo", **fields) -> dict:
    return {"schema_name": schema, "table_name": table, "is_active": True, **fields}


def make_property(name: str, value: str | None, column_id: int = 0) -> dict:
    return {"column_id": column_id, "property_name": name, "property_value": value}


def step(step_id: int, database: str | None, **fields) -> dict:
    flow_fields = "on_success_action on_success_step_id on_fail_action on_fail_step_id"
    defaults = dict.fromkeys(
        [*flow_fields.split(), "retry_attempts", "retry_interval", "flags"], 0
    )
    name_fields = {
        "step_name": f"step {step_id}",
        "subsystem": "TSQL",
        "database_name": database,
    }
    return {**defaults, **name_fields, "step_id": step_id, **fields}


def make_schedule(schedule_id: int, name: str, **fields) -> dict:
    numeric_fields = (
        "enabled freq_type freq_interval freq_subday_type freq_subday_interval "
        "freq_relative_interval freq_recurrence_factor active_start_date active_end_date "
        "active_start_time active_end_time"
    )
    id_fields = {"schedule_id": schedule_id, "schedule_name": name}
    return {**dict.fromkeys(numeric_fields.split(), 1), **id_fields, **fields}


def write_table(name: str, rows: list[dict], path: Path) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


class FleetBuilder:
    """Collects rows for the twelve input tables. Each builder method adds a row and returns it.

    Rows default to server 1 and database 1.
    """

    def __init__(self, folder: Path):
        self.tables: dict[str, list[dict]] = {name: [] for name in SCHEMAS}
        self._folders = (folder / str(number) for number in count(1))
        self._ids = count(1)

    def write(self) -> str:
        """Write a Parquet snapshot of all tables to a new directory and return its path."""
        folder = next(self._folders)
        for name, rows in self.tables.items():
            write_table(name, rows, folder / f"{name}.parquet")
        return str(folder)

    def _add(self, table: str, fields: dict, **defaults) -> dict:
        self.tables[table].append({**defaults, **fields})
        return self.tables[table][-1]

    def server(
        self, server_id: int = 1, patterns: dict | None = None, **settings
    ) -> dict:
        return self._add(
            "servers",
            {},
            server_id=server_id,
            server_name=f"host{server_id}",
            settings=[
                {"setting_key": k, "setting_value": v} for k, v in settings.items()
            ],
            job_patterns=[
                {"pattern": k, "is_active": v} for k, v in (patterns or {}).items()
            ],
        )

    def source(self, db_id: int = 1, name: str = "Shop", **fields) -> dict:
        return self._add(
            "sources",
            fields,
            db_id=db_id,
            server_id=1,
            database_name=name,
            is_active=True,
            modified_at=START_TIME,
            modified_by="admin",
            db_state="ONLINE",
        )

    def request(self, target: str, name: str | None, **fields) -> dict:
        return self._add(
            "config_requests",
            fields,
            request_id=next(self._ids),
            server_id=1,
            target=target,
            entry_name=name,
            is_active=True,
            requested_at=at(days=1),
            requested_by="operator",
        )

    def object(self, object_id: int, kind: str, name: str, **fields) -> dict:
        return self._add(
            "sys_objects",
            fields,
            db_id=1,
            object_id=object_id,
            kind=kind,
            schema_name="" if kind == "DT" else "dbo",
            object_name=name,
            is_shipped=False,
            is_disabled=False,
            is_system_named=False,
        )

    def column(self, object_id: int, column_id: int, name: str, **fields) -> dict:
        return self._add(
            "sys_columns",
            fields,
            db_id=1,
            object_id=object_id,
            column_id=column_id,
            column_name=name,
            period_kind=0,
            **dict.fromkeys(
                ["is_nullable", "is_sparse", "is_rowguid", "is_hidden"], False
            ),
            **sql_type(),
        )

    def index(
        self, object_id: int, index_id: int, name, keys=(), included=(), **fields
    ) -> dict:
        """Add an index. A negative column ID in `keys` marks a descending key."""
        index_columns = [
            {
                "index_column_id": ordinal,
                "column_id": abs(column_id),
                "key_ordinal": ordinal if ordinal <= len(keys) else 0,
                "is_descending": column_id < 0,
                "is_included": ordinal > len(keys),
            }
            for ordinal, column_id in enumerate([*keys, *included], start=1)
        ]
        flags = (
            "is_unique is_primary_key is_unique_constraint is_system_named is_hypothetical "
            "ignore_dup_key"
        )
        return self._add(
            "sys_indexes",
            fields,
            db_id=1,
            object_id=object_id,
            index_id=index_id,
            index_name=name,
            index_type=2,
            index_columns=index_columns[::-1],
            **dict.fromkeys(flags.split(), False),
        )

    def foreign_key(
        self, object_id: int, parent: int, target: int, pairs=((1, 1),), **fields
    ):
        fk_columns = [
            {
                "ordinal": ordinal,
                "column_id": column_id,
                "referenced_column_id": ref_column_id,
            }
            for ordinal, (column_id, ref_column_id) in enumerate(pairs, start=1)
        ]
        fk_fields = {
            "parent_id": parent,
            "referenced_id": target,
            "fk_columns": fk_columns[::-1],
        }
        return self.object(object_id, "F", f"FK_{object_id}", **fk_fields, **fields)

    def job(self, name: str, **fields) -> dict:
        return self._add(
            "agent_jobs",
            fields,
            job_id=f"job-{next(self._ids)}",
            server_id=1,
            job_name=name,
            is_enabled=True,
            category_name="Maintenance",
            notify_level_eventlog=0,
            notify_level_email=0,
            delete_level=0,
            start_step_id=1,
        )

    def config_row(
        self, object_id: int, entry_no: int | None, day: int = 1, **fields
    ) -> dict:
        return self._add(
            "config_rows",
            fields,
            db_id=1,
            object_id=object_id,
            captured_on=date(2025, 3, day),
            entry_no=entry_no,
            row_version=next(self._ids).to_bytes(8),
        )

    def delivered(self, path: str, content: str, run_id: int = 1, **fields) -> dict:
        return self._add(
            "deliveries",
            fields,
            run_id=run_id,
            server_id=1,
            scope_name="Shop",
            file_path=path,
            object_type="Table",
            object_name="name",
            content=content,
            received_at=START_TIME,
        )

    def manifest(self, content: str, server_id: int = 1, **fields) -> dict:
        metadata = {
            "server_id": server_id,
            "scope_name": "(Server)",
            "object_type": "Manifest",
        }
        path = f"_Server/PROD/host{server_id}/manifest.txt"
        return self.delivered(path, content, **metadata, **fields)

    def stored(self, path: str, content: str, **fields) -> dict:
        return self._add(
            "repo_files",
            fields,
            file_path=path,
            content=content,
            modified_at=START_TIME,
        )

    def run(self, run_id: int, **fields) -> dict:
        return self._add(
            "export_runs",
            fields,
            run_id=run_id,
            server_id=1,
            started_at=START_TIME,
            finished_at=at(minutes=5),
            export_mode="Export",
            started_by="scheduler",
        )

    def log(
        self, run_id: int | None, level: str, message: str = "Done.", **fields
    ) -> dict:
        logged_at = fields.get("logged_at", START_TIME)
        return self._add(
            "run_log",
            fields,
            log_id=next(self._ids),
            run_id=run_id,
            server_id=1,
            logged_at=logged_at,
            log_level=level,
            origin="T-SQL",
            message=message,
            received_at=logged_at,
        )
