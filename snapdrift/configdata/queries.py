"""Jobs that audit, mask, render and diff configuration table rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from snapdrift.catalog.model import OBJECT_KEY
from snapdrift.configdata import audit, policy
from snapdrift.configdata.policy import CAPTURE_KEY, VALUE_COLUMNS, VALUE_FIELDS
from snapdrift.control.tables import open_fleet
from snapdrift.control.targets import get_active_targets
from snapdrift.functions.columns import or_zero
from snapdrift.functions.text import format_template
from snapdrift.operators import diff
from snapdrift.operators.documents import concat_parts
from snapdrift.operators.joins import join_skewed
from snapdrift.operators.masking import mask_columns
from snapdrift.plans.state import State
from snapdrift.runs.log import BUILDER, WARN, to_log_rows
from snapdrift.session import run_concurrently
from snapdrift.sources import text_files
from snapdrift.sources.fleet import Fleet
from snapdrift.sources.scratch import materialize
from snapdrift.sources.warehouse import Warehouse


def _get_config_tables(fleet: Fleet) -> DataFrame:
    return policy.get_config_tables(fleet.sources, fleet.sys_objects)


def registered_table_scan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Resolve each active spec to its table, flagging those missing or over the row limit."""
    fleet, _ = open_fleet(spark, data_dir, out_dir)
    row_limits = get_active_targets(fleet.servers, fleet.sources).select(
        "db_id", "max_rows"
    )
    tables = (
        policy.get_tables_with_name_keys(fleet.sys_objects)
        .groupBy(*policy.TABLE_NAME_KEY)
        .agg(F.min("object_id").alias("object_id"))
    )
    is_found = col("object_id").isNotNull()
    status = (
        when(~is_found, "not_found")
        .when(col("n_rows") > col("max_rows"), "capped")
        .otherwise("exported")
    )
    return (
        policy.get_active_specs(fleet.sources)
        .join(row_limits, "db_id")
        .join(tables, policy.TABLE_NAME_KEY, "left")
        .join(policy.get_latest_captures(fleet.config_rows), OBJECT_KEY, "left")
        .select(
            "db_id",
            col("spec_schema").alias("schema_name"),
            col("spec_table").alias("table_name"),
            "object_id",
            "max_rows",
            when(is_found, or_zero("n_rows")).alias("n_rows"),
            status.alias("status"),
            when(status != "exported", WARN).alias("log_level"),
        )
    )


def export_column_plan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report whether an export would keep, mask or drop each column, and whether it is sortable."""
    fleet, _ = open_fleet(spark, data_dir, out_dir)
    return audit.build_column_plan(fleet.sources, fleet.sys_objects, fleet.sys_columns)


def mask_policy_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check specs for leak risks: unknown columns, duplicates and unmasked sensitive columns."""
    fleet, _ = open_fleet(spark, data_dir, out_dir)
    return audit.find_policy_issues(_get_config_tables(fleet), fleet.sys_columns)


def secret_leak_scan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    root: str | None = None,
) -> DataFrame:
    """Find stored files containing a plaintext configuration secret, without revealing it."""
    state = State.open(spark, data_dir, out_dir, root)
    return audit.find_leaking_files(state.fleet.config_rows, state.tree())


def mask_config_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return a masked, shareable copy of all captures, omitting tables that have no spec."""
    fleet, _ = open_fleet(spark, data_dir, out_dir)
    rows = fleet.config_rows.join(_get_config_tables(fleet), OBJECT_KEY)
    return rows.select(*CAPTURE_KEY, *map(policy.shareable_value, VALUE_FIELDS))


def render_inserts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Render each current configuration row as a one-line INSERT, masked by its table's spec."""
    fleet, _ = open_fleet(spark, data_dir, out_dir)
    tables = policy.with_insert_target(_get_config_tables(fleet))
    latest_captures = tables.join(
        policy.get_latest_capture_dates(fleet.config_rows), OBJECT_KEY
    )
    rows = fleet.config_rows.join(latest_captures, CAPTURE_KEY)
    return rows.select(*OBJECT_KEY, policy.render_masked_insert().alias("line"))


def _get_successive_captures(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    rows = Fleet(spark, data_dir).config_rows.select(*CAPTURE_KEY, *VALUE_COLUMNS)
    return diff.split_successive_states(rows, OBJECT_KEY, "captured_on")


def diff_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the entries added, removed or changed between successive captures, without values."""
    return diff.diff_by_key(
        *_get_successive_captures(spark, data_dir), [*CAPTURE_KEY, "entry_no"]
    )


def diff_keyless_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare successive captures as multisets of rows, for tables without a reliable key."""
    differences = diff.diff_multisets(*_get_successive_captures(spark, data_dir))
    return differences.select(
        *CAPTURE_KEY, "entry_no", "entry_key", "n_before", "n_after"
    )
