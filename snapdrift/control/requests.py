"""Merge change requests into the four control tables.

Each table has its own merge strategy. None of them deletes rows, so requests can safely be
reapplied at any time. Only the latest request per key is applied.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit, lower, struct, when

from snapdrift.functions.text import null_if_empty_string
from snapdrift.operators import merge
from snapdrift.operators.joins import join_skewed

SETTING = "setting"
SOURCE = "source"
TABLE_SPEC = "table_spec"
JOB_PATTERN = "job_pattern"
UNREGISTERED = "unregistered_database"

SOURCE_KEY = ["server_id", "database_name"]
SPEC_KEY = [*SOURCE_KEY, "schema_name", "table_name"]
SPEC_POLICY_COLUMNS = ["order_by", "exclude_columns", "mask_columns", "description"]

# Merge key of each target table. A request's entry_name maps to the second key column.
MERGE_KEYS = {
    SETTING: ["server_id", "setting_key"],
    SOURCE: SOURCE_KEY,
    TABLE_SPEC: SPEC_KEY,
    JOB_PATTERN: ["server_id", "pattern"],
}


def build_settings_table(servers: DataFrame) -> DataFrame:
    """Return one row per server and setting."""
    return servers.select("server_id", inline("settings"))


def build_patterns_table(servers: DataFrame) -> DataFrame:
    """Return one row per server and job pattern."""
    return servers.select("server_id", inline("job_patterns"))


def build_sources_table(sources: DataFrame) -> DataFrame:
    """Select each source's registration columns, excluding its observed database state."""
    return sources.select(
        "db_id",
        *SOURCE_KEY,
        "is_active",
        "folder_name",
        "environment",
        "description",
        "modified_at",
        "modified_by",
    )


def build_specs_table(sources: DataFrame) -> DataFrame:
    """Return one row per source and table spec."""
    return sources.select("db_id", *SOURCE_KEY, inline("table_specs"))


def _get_latest_requests(requests: DataFrame, target: str) -> DataFrame:
    """Return the latest request per key, with `entry_name` renamed to the target's key column."""
    keys = MERGE_KEYS[target]
    matching = requests.filter(col("target") == target).withColumnRenamed(
        "entry_name", keys[1]
    )
    return merge.latest_per_key(
        matching.dropna(subset=keys), keys, ["requested_at", "request_id"]
    )


def upsert_settings(
    settings: DataFrame, requests: DataFrame, servers: DataFrame
) -> DataFrame:
    """Insert missing settings and update descriptions, but never overwrite a value."""
    updates = _get_latest_requests(requests, SETTING).join(
        servers, "server_id", "left_semi"
    )
    return merge.merge_keep_values(
        settings, updates, MERGE_KEYS[SETTING], values=["setting_value"]
    )


def insert_new_patterns(
    patterns: DataFrame, requests: DataFrame, servers: DataFrame
) -> DataFrame:
    """Insert new job patterns as active, leaving existing ones unchanged."""
    updates = _get_latest_requests(requests, JOB_PATTERN).join(
        servers, "server_id", "left_semi"
    )
    active_patterns = updates.withColumn("is_active", lit(True))
    return merge.merge_insert_only(patterns, active_patterns, MERGE_KEYS[JOB_PATTERN])


def upsert_sources(sources: DataFrame, requests: DataFrame) -> DataFrame:
    """Insert new sources and update `is_active` on existing ones.

    Audit columns are updated only when `is_active` changes. A new source has no `db_id` until its
    catalog is first read.
    """
    updates = _get_latest_requests(requests, SOURCE).withColumns(
        {
            "db_id": lit(None).cast("bigint"),
            "folder_name": lit(None).cast("string"),
            "environment": lit(None).cast("string"),
            "description": null_if_empty_string("description"),
            "modified_at": col("requested_at"),
            "modified_by": col("requested_by"),
        }
    )
    return merge.merge_if_changed(
        sources,
        updates,
        SOURCE_KEY,
        watch="is_active",
        stamps=["modified_at", "modified_by"],
    )


def upsert_specs(
    specs: DataFrame, requests: DataFrame, sources: DataFrame
) -> DataFrame:
    """Upsert the policy columns of table specs, preserving `is_active` on existing rows.

    A request applies to every source whose name it matches. Unmatched requests are reported by
    `get_rejected_requests`.
    """
    database_key = lower("database_name").alias("database_key")
    source_lookup = sources.select("db_id", *SOURCE_KEY, database_key)
    updates = (
        _get_latest_requests(requests, TABLE_SPEC)
        .select(
            "server_id", database_key, "schema_name", "table_name", *SPEC_POLICY_COLUMNS
        )
        .join(source_lookup, ["server_id", "database_key"])
        .withColumn("is_active", lit(True))
    )
    # Wrap the source columns in a struct so they work as a merge key even when db_id is null.
    source_key = struct("db_id", *SOURCE_KEY)
    merged = merge.merge_overwrite(
        specs.withColumn("source", source_key),
        updates.withColumn("source", source_key),
        ["source", "schema_name", "table_name"],
        SPEC_POLICY_COLUMNS,
    )
    return merged.drop("source")


def get_rejected_requests(
    requests: DataFrame, sources: DataFrame, servers: DataFrame | None = None
) -> DataFrame:
    """Return the requests that no merge applies, deduplicated and with a rejection `reason`.

    `servers` is needed only if there are requests for settings or job patterns.
    """
    is_spec = col("target") == TABLE_SPEC
    table_key = when(is_spec, struct(lower("schema_name"), lower("table_name")))
    merge_key = struct("server_id", "target", lower("entry_name"), table_key)
    deduped = requests.dropDuplicates(["request_id"]).withColumn(
        "entry_key", lower("entry_name")
    )
    latest_requests = (
        requests.groupBy(merge_key)
        .agg(F.max(struct("requested_at", "request_id")).alias("last"))
        .select("last.request_id", lit(True).alias("is_latest"))
    )
    source_join_keys = ["server_id", "entry_key"]
    registered_sources = sources.select(
        "server_id",
        lower("database_name").alias("entry_key"),
        lit(True).alias("is_registered"),
    )
    known_servers = (requests if servers is None else servers).select(
        "server_id", lit(True).alias("is_known")
    )
    is_table_missing = col("schema_name").isNull() | col("table_name").isNull()
    needs_server = col("target").isin(SETTING, JOB_PATTERN)
    reason = (
        when(~col("target").isin(*MERGE_KEYS), "unknown_target")
        .when(col("entry_name").isNull() | (is_spec & is_table_missing), "placeholder")
        .when(needs_server & col("is_known").isNull(), "unknown_server")
        .when(is_spec & col("is_registered").isNull(), UNREGISTERED)
        .when(col("is_latest").isNull(), "superseded")
    )
    return (
        deduped.join(latest_requests, "request_id", "left")
        .transform(join_skewed, registered_sources.distinct(), source_join_keys, "left")
        .transform(join_skewed, known_servers.distinct(), "server_id", "left")
        .select(*requests.columns, reason.alias("reason"))
        .filter(col("reason").isNotNull())
    )
