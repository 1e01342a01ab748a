"""Read and write the control tables stored in the warehouse."""

from copy import copy
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, collect_list, struct

from snapdrift.control import requests
from snapdrift.control.requests import SOURCE_KEY
from snapdrift.sources.fleet import Fleet
from snapdrift.sources.scratch import materialize
from snapdrift.sources.warehouse import Warehouse


def _nest_as_list_column(
    parents: DataFrame, column: str, rows: DataFrame, keys: list[str]
) -> DataFrame:
    """Collect control table rows back into an array-of-structs column on their parent rows."""
    field_names = parents.schema[column].dataType.elementType.names
    nested = rows.groupBy(*keys).agg(collect_list(struct(*field_names)).alias("merged"))
    merged = parents.join(nested, keys, "left").withColumn(
        column, coalesce("merged", column)
    )
    return merged.select(*parents.columns)


def _with_registration(sources: DataFrame, registrations: DataFrame) -> DataFrame:
    """Override the input sources' columns with their non-null merged registration values."""
    value_columns = [name for name in registrations.columns if name not in SOURCE_KEY]
    overrides = registrations.select(
        *SOURCE_KEY, struct(*value_columns).alias("merged")
    )
    return (
        sources.join(overrides, SOURCE_KEY, "full")
        .withColumns({name: coalesce(f"merged.{name}", name) for name in value_columns})
        .select(*sources.columns)
    )


@dataclass(frozen=True)
class ControlTables:
    """Merges the fleet's requests into the stored tables, which are seeded from the fleet's input.

    Every merge writes a new table version and returns its rows with a `change` column.
    """

    fleet: Fleet
    warehouse: Warehouse

    def settings(self) -> DataFrame:
        table = self.warehouse.table("settings")
        return table.read_or(lambda: requests.build_settings_table(self.fleet.servers))

    def patterns(self) -> DataFrame:
        table = self.warehouse.table("job_patterns")
        return table.read_or(lambda: requests.build_patterns_table(self.fleet.servers))

    def sources(self) -> DataFrame:
        table = self.warehouse.table("sources")
        return table.read_or(lambda: requests.build_sources_table(self.fleet.sources))

    def specs(self) -> DataFrame:
        table = self.warehouse.table("table_specs")
        return table.read_or(lambda: requests.build_specs_table(self.fleet.sources))

    def merge_settings(self) -> DataFrame:
        updates = self.fleet.config_requests
        servers = self.fleet.servers
        return self._save(
            "settings", requests.upsert_settings(self.settings(), updates, servers)
        )

    def merge_patterns(self) -> DataFrame:
        updates = self.fleet.config_requests
        servers = self.fleet.servers
        merged = requests.insert_new_patterns(self.patterns(), updates, servers)
        return self._save("job_patterns", merged)

    def merge_sources(self) -> DataFrame:
        merged = requests.upsert_sources(self.sources(), self.fleet.config_requests)
        return self._save("sources", merged)

    def merge_specs(self) -> DataFrame:
        merged = requests.upsert_specs(
            self.specs(), self.fleet.config_requests, self.sources()
        )
        return self._save("table_specs", merged)

    def set_aside_requests(self) -> DataFrame:
        """Write the requests that no merge applies to `rejected_requests`, with the reason."""
        rejected = requests.get_rejected_requests(
            self.fleet.config_requests, self.sources(), self.fleet.servers
        )
        return self.warehouse.table("rejected_requests").write(rejected)

    def set_aside_spec_requests(self) -> DataFrame:
        """Like `set_aside_requests`, but only for table spec requests."""
        spec_requests = self.fleet.config_requests.filter(
            col("target") == requests.TABLE_SPEC
        )
        rejected = requests.get_rejected_requests(spec_requests, self.sources())
        return self.warehouse.table("rejected_requests").write(rejected)

    def configured_fleet(self) -> Fleet:
        """Return a copy of the fleet with all merged changes applied to its servers and sources.

        Database state still comes from the input, so a newly registered database is treated as
        absent until it appears there.
        """

        def any_table_exists(*names: str) -> bool:
            return any(map(self.warehouse.has, names))

        fleet = copy(self.fleet)
        if any_table_exists("settings", "job_patterns"):
            servers = _nest_as_list_column(
                fleet.servers, "settings", self.settings(), ["server_id"]
            )
            fleet.servers = _nest_as_list_column(
                servers, "job_patterns", self.patterns(), ["server_id"]
            )
        if any_table_exists("sources", "table_specs"):
            sources = _with_registration(fleet.sources, self.sources())
            fleet.sources = _nest_as_list_column(
                sources, "table_specs", self.specs(), SOURCE_KEY
            )
        return fleet

    def _save(self, name: str, merged: DataFrame) -> DataFrame:
        merged = materialize(merged)
        self.warehouse.table(name).write(merged.drop("change"))
        return merged


def open_fleet(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> tuple[Fleet, Warehouse]:
    """Return the fleet, configured from the control tables at `out_dir`, and that warehouse."""
    warehouse = Warehouse(spark, out_dir)
    return (
        ControlTables(Fleet(spark, data_dir), warehouse).configured_fleet(),
        warehouse,
    )
