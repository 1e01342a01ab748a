"""Export destinations and health status for each server and source."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    get,
    lit,
    lower,
    regexp_extract,
    struct,
    to_json,
    trim,
    when,
)

from snapdrift.functions.columns import (
    ColumnOrName,
    as_column,
    entries,
    map_lookup,
    reused,
)
from snapdrift.functions.names import safe
from snapdrift.functions.text import CRLF, format_template, null_if_empty_string
from snapdrift.operators.joins import join_many_to_many, join_skewed

EXPORT = "Export"
DRIFT_CHECK = "DriftCheck"
OFF = "Off"
EXPORT_MODES = (EXPORT, DRIFT_CHECK, OFF)

DEFAULT_ENVIRONMENT = "PROD"
DEFAULT_MAX_ROWS = 10_000
SERVER_ROOT = "_Server"
SOURCE_INFO_FILE = "database.json"
SMALL_PAIR_COUNT = 8

HEALTH_LEVELS = {"ok": "INFO", "absent": "WARN", "offline": "WARN", "failed": "ERROR"}


@reused
def _get_setting(key: str) -> Column:
    matches = F.filter("settings", lambda entry: entry["setting_key"] == key)
    return get(matches, 0)["setting_value"]


def build_server_profiles(servers: DataFrame) -> DataFrame:
    """Return each server's settings as columns, with defaults for those that are unset.

    `export_mode` is not validated here, so that an invalid value can be reported downstream.
    """
    environment = coalesce(
        null_if_empty_string(_get_setting("Environment")), lit(DEFAULT_ENVIRONMENT)
    )
    label = coalesce(null_if_empty_string(_get_setting("ServerLabel")), "server_name")
    max_rows_text = regexp_extract(
        _get_setting("ConfigDataMaxRows"), r"\A[0-9]{1,18}\z", 0
    )
    return servers.select(
        "server_id",
        label.alias("server_label"),
        environment.alias("server_environment"),
        coalesce(_get_setting("ExportMode"), lit(EXPORT)).alias("export_mode"),
        coalesce(max_rows_text.try_cast("bigint"), lit(DEFAULT_MAX_ROWS)).alias(
            "max_rows"
        ),
    ).withColumn(
        "server_folder",
        format_template(
            SERVER_ROOT + "/{}/{}", safe("server_environment"), safe("server_label")
        ),
    )


def get_export_roots(servers: DataFrame) -> DataFrame:
    """Return `ExportRoot` as `given_root` for servers in export or drift-check mode that set it."""
    is_enabled = coalesce(_get_setting("ExportMode"), lit(EXPORT)).isin(
        EXPORT, DRIFT_CHECK
    )
    export_root = trim(_get_setting("ExportRoot")).alias("given_root")
    return servers.filter(is_enabled).select("server_id", export_root).dropna()


def with_export_mode(servers: DataFrame, mode: str) -> DataFrame:
    """Override every server's `ExportMode` setting with `mode`."""
    other_settings = F.filter(
        entries("settings"), lambda x: x["setting_key"] != "ExportMode"
    )
    mode_setting = struct(lit("ExportMode"), lit(mode), lit(None))
    overrides = array(mode_setting).cast(servers.schema["settings"].dataType)
    return servers.withColumn("settings", concat(other_settings, overrides))


def get_active_targets(servers: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the active sources with their `folder`, `environment`, `base_path` and `health`.

    Each source is joined to its server's profile; sources on an unknown server use the defaults.
    """
    environment = coalesce(
        null_if_empty_string("environment"),
        "server_environment",
        lit(DEFAULT_ENVIRONMENT),
    )
    health = (
        when(col("db_state").isNull(), "absent")
        .when(col("db_state") != "ONLINE", "offline")
        .when(col("read_error").isNotNull(), "failed")
        .otherwise("ok")
    )
    return (
        sources.filter("is_active")
        .join(build_server_profiles(servers), "server_id", "left")
        .withColumns(
            {
                "folder": coalesce(
                    null_if_empty_string("folder_name"), "database_name"
                ),
                "environment": environment,
                "max_rows": coalesce("max_rows", lit(DEFAULT_MAX_ROWS)),
                "health": health,
            }
        )
        .withColumn(
            "base_path", format_template("{}/{}/", safe("folder"), safe("environment"))
        )
    )


def health_message(health: ColumnOrName = "health") -> Column:
    """Return the log message for a target's health status."""
    health = as_column(health)
    return (
        when(
            health == "absent", "The database does not exist; its last files are kept."
        )
        .when(
            health == "offline",
            format_template("The database is {}; its last files are kept.", "db_state"),
        )
        .when(
            health == "failed",
            format_template(
                "Reading failed; the last files are kept: {}", "read_error"
            ),
        )
        .otherwise("The database is ready for export.")
    )


def with_health_log_columns(targets: DataFrame) -> DataFrame:
    """Add `log_level` and `message` columns based on each target's health status."""
    return targets.withColumns(
        {"log_level": map_lookup("health", HEALTH_LEVELS), "message": health_message()}
    )


def render_source_info_files(targets: DataFrame) -> DataFrame:
    """Add each target's `database.json` as `sub_path` and `content`. The file has no timestamp."""
    metadata = struct(
        col("database_name").alias("database"),
        "environment",
        col("server_label").alias("server"),
        col("compatibility_level").alias("compatibilityLevel"),
        col("collation_name").alias("collation"),
    )
    metadata_json = to_json(metadata, {"ignoreNullFields": "true"})
    return targets.withColumns(
        {"sub_path": lit(SOURCE_INFO_FILE), "content": concat(metadata_json, lit(CRLF))}
    )


def pair_environments(
    targets: DataFrame, prod: str = "PROD", test: str = "TEST"
) -> DataFrame:
    """Pair the targets in the `prod` and `test` environments that export to the same folder.

    The output columns are `prod_db_id`, `prod_server_id`, `test_db_id` and `test_server_id`.
    """

    def select_env(environment: str, prefix: str) -> DataFrame:
        return targets.filter(col("environment") == environment).select(
            lower("folder").alias("folder"),
            col("db_id").alias(f"{prefix}_db_id"),
            col("server_id").alias(f"{prefix}_server_id"),
        )

    return join_many_to_many(
        select_env(prod, "prod"), select_env(test, "test"), ["folder"]
    ).drop("folder")


def get_paired_rows(
    pairs: DataFrame, rows: DataFrame, *keys: str
) -> tuple[DataFrame, DataFrame]:
    """Return the PROD rows and the TEST rows of each pair, labelled with the pair's columns.

    `pairs` must have `prod_<key>` and `test_<key>` columns for every key, and is read several
    times. Rows are replicated once per pair, so `join_many_to_many` is used if any key value
    appears in more than `SMALL_PAIR_COUNT` pairs.
    """
    prod, test = (
        pairs.select(*(f"{env}_{key}" for key in keys)) for env in ("prod", "test")
    )
    hot_keys = (
        prod.union(test)
        .groupBy(prod.columns)
        .count()
        .filter(col("count") > SMALL_PAIR_COUNT)
    )
    join_fn = join_skewed if hot_keys.isEmpty() else join_many_to_many

    def join_to_pairs(prefix: str) -> DataFrame:
        key_mapping = {key: f"{prefix}_{key}" for key in keys}
        return join_fn(
            rows.withColumnsRenamed(key_mapping), pairs, list(key_mapping.values())
        )

    return join_to_pairs("prod"), join_to_pairs("test")
