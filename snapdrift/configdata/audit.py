"""Pre- and post-export audits that detect exposure of sensitive data."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_position,
    array_union,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    element_at,
    explode,
    length,
    lit,
    lower,
    map_from_arrays,
    octet_length,
    sequence,
    sha2,
    size,
    split,
    transform,
    unhex,
    when,
    xxhash64,
)

from snapdrift.catalog import model
from snapdrift.catalog.model import COLUMN_KEY, OBJECT_KEY
from snapdrift.configdata import policy
from snapdrift.functions.columns import ColumnOrName, entries, is_true, or_zero
from snapdrift.functions.text import replace_literal, text_if
from snapdrift.operators.joins import join_skewed
from snapdrift.operators.masking import DROP, KEEP, MASK, MASKED
from snapdrift.sources.scratch import materialize

# Built-in SQL Server types: row version types, text types, and types that cannot be sorted.
ROW_VERSION_TYPES = ("timestamp", "rowversion")
TEXT_TYPES = ("char", "varchar", "nchar", "nvarchar", "text", "ntext", "sysname")
UNORDERABLE_TYPES = ("text", "ntext", "image", "xml", "geometry", "geography")

MIN_SECRET_LENGTH = 8
COMMON_SECRET_DATABASES = 100


def build_column_plan(
    sources: DataFrame, objects: DataFrame, columns: DataFrame
) -> DataFrame:
    """Return the export action (keep, mask or drop) and reason for each user table column."""
    tables = policy.get_tables_with_name_keys(objects).join(
        policy.get_active_specs(sources), policy.TABLE_NAME_KEY, "left"
    )
    base_type = col("base_type")
    action = col("action")
    reason = (
        when(col("computed_info").isNotNull(), "computed")
        .when(col("period_kind") != 0, "period")
        .when(base_type.isin(*ROW_VERSION_TYPES), "row_version")
        .when(array_contains("excluded", lower("column_name")), "excluded")
        .when(array_contains("masked", lower("column_name")), "masked")
    )
    action_expr = when(col("reason").isNull(), KEEP).when(
        col("reason") == "masked", MASKED
    )
    mask = text_if(base_type.isin(*TEXT_TYPES), MASK, "NULL")
    return (
        model.with_alias_base_type(columns, objects)
        .join(tables.select(*OBJECT_KEY, "excluded", "masked"), OBJECT_KEY)
        .withColumn("base_type", coalesce("alias_base.type_name", "type_name"))
        .withColumn("reason", reason)
        .withColumn("action", action_expr.otherwise(DROP))
        .select(
            *COLUMN_KEY,
            "base_type",
            "action",
            "reason",
            when(action == MASKED, mask).alias("mask_value"),
            ((action != DROP) & ~base_type.isin(*UNORDERABLE_TYPES)).alias(
                "is_orderable"
            ),
        )
    )


def find_policy_issues(tables: DataFrame, columns: DataFrame) -> DataFrame:
    """Validate the specs from `get_config_tables` against the catalog.

    Returns one row per table, `finding` and lower-cased column name.
    """
    column_key = lower("column_name")
    table_columns = (
        columns.join(tables, OBJECT_KEY, "left_semi")
        .groupBy(*OBJECT_KEY)
        .agg(
            collect_set(column_key).alias("known"),
            collect_set(when(col("is_sensitive"), column_key)).alias("sensitive"),
        )
    )
    known_cols = entries("known")
    hidden_cols = array_union("masked", "excluded")
    duplicate_masks = F.filter(
        "masked", lambda name, i: array_position("masked", name) <= i
    )
    findings = {
        "unknown_mask": array_except("masked", known_cols),
        "unknown_exclude": array_except("excluded", known_cols),
        "unknown_order": array_except("ordered", known_cols),
        "repeated_mask": array_distinct(duplicate_masks),
        "masked_and_excluded": array_intersect("masked", "excluded"),
        "sorted_by_hidden": array_intersect("ordered", hidden_cols),
        "sensitive_in_clear": array_except(entries("sensitive"), hidden_cols),
    }
    findings_map = map_from_arrays(lit(list(findings)), array(*findings.values()))
    return (
        tables.join(table_columns, OBJECT_KEY, "left")
        .select(*OBJECT_KEY, explode(findings_map).alias("finding", "column_keys"))
        .select(*OBJECT_KEY, "finding", explode("column_keys").alias("column_key"))
    )


def _digest(text: ColumnOrName, salt: str) -> Column:
    return unhex(sha2(concat(lit(salt), text), 256)).alias("digest")


def _hash_secrets_by_database(rows: DataFrame, salt: str) -> DataFrame:
    """Return one row per database and secret, across all captures.

    Downstream steps see only the secret's `digest`, never its plaintext.
    """
    latest_captures = policy.get_latest_capture_dates(rows).withColumn(
        "is_latest", lit(True)
    )
    escaped_secret = replace_literal("secret", "'", "''")
    width = size(split(escaped_secret, "'"))
    return (
        rows.filter(length("secret") >= MIN_SECRET_LENGTH)
        .select(
            *policy.CAPTURE_KEY, _digest(escaped_secret, salt), width.alias("width")
        )
        .join(latest_captures, policy.CAPTURE_KEY, "left")
        .groupBy("digest", "width", "db_id")
        .agg(is_true(F.max("is_latest")).alias("is_current"))
    )


def _hash_quoted_spans(files: DataFrame, widths: DataFrame, salt: str) -> DataFrame:
    """Return the `digest` of each candidate substring between two single quotes in each file.

    When a file is split on quotes, a secret spans consecutive tokens: one token, plus two for each
    quote inside the secret. Spans are generated only for the `widths` of actual secrets.
    """
    tokens, width = col("pieces"), col("width")
    last_start = size(tokens) - width

    def build_span(start: Column) -> Column:
        # Unlike slice, indexing does not copy the whole array each time.
        parts = transform(
            sequence(start, start + width - 1), lambda i: element_at(tokens, i)
        )
        return array_join(parts, "'")

    spans = transform(when(last_start >= 2, sequence(lit(2), last_start)), build_span)
    long_spans = F.filter(spans, lambda text: octet_length(text) >= MIN_SECRET_LENGTH)
    return (
        files.select(
            "file_path",
            split("content", "'").alias("pieces"),
            widths.agg(collect_set("width")).scalar().alias("widths"),
        )
        .select("file_path", "pieces", explode("widths").alias("width"))
        .select("file_path", explode(array_distinct(long_spans)).alias("span"))
        .select("file_path", _digest("span", salt))
    )


def _count_exposed_databases(leaks: DataFrame, db_secrets: DataFrame) -> DataFrame:
    """Count the databases that have contained any secret leaked by each file, as `n_databases`.

    A default password can appear in many files and databases, so joining them directly would be
    quadratic. Instead, files are grouped by a fingerprint of their common secrets (`blend`) and
    those databases are counted once per fingerprint. Each file then adds the databases exposed
    only by its rare secrets.
    """
    is_common = col("n_holders") > COMMON_SECRET_DATABASES
    db_digests = db_secrets.select("digest", "db_id")
    fingerprints = leaks.groupBy("file_path").agg(
        or_zero(bit_xor(when(is_common, xxhash64("digest")))).alias("blend")
    )
    fingerprinted_leaks = leaks.join(fingerprints, "file_path")
    common_secret_dbs = (
        fingerprinted_leaks.filter(is_common)
        .select("blend", "digest")
        .distinct()
        .join(db_digests, "digest")
        .select("blend", "db_id")
        .distinct()
    )
    rare_db_counts = (
        fingerprinted_leaks.filter(~is_common)
        .join(db_digests, "digest")
        .transform(join_skewed, common_secret_dbs, ["blend", "db_id"], "left_anti")
        .groupBy("file_path")
        .agg(count_distinct("db_id").alias("n_rare"))
    )
    return (
        join_skewed(
            fingerprints, common_secret_dbs.groupBy("blend").count(), "blend", "left"
        )
        .join(rare_db_counts, "file_path", "left")
        .select(
            "file_path", (or_zero("count") + or_zero("n_rare")).alias("n_databases")
        )
    )


def find_leaking_files(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Return the files that contain a secret from any configuration table as a quoted literal.

    A single equi-join on hashes checks every file for every secret, so plaintext secrets are never
    broadcast or written. Each call uses a new salt, so hashes left in scratch space cannot be used
    to guess a secret.
    """
    salt = uuid.uuid4().hex
    db_secrets = materialize(_hash_secrets_by_database(rows, salt))
    secrets = db_secrets.groupBy("digest").agg(
        count("*").alias("n_holders"), F.max("is_current").alias("is_current")
    )
    leaks = materialize(
        join_skewed(_hash_quoted_spans(files, db_secrets, salt), secrets, "digest")
    )
    return (
        leaks.groupBy("file_path")
        .agg(count("*").alias("n_secrets"), count_if("is_current").alias("n_current"))
        .join(_count_exposed_databases(leaks, db_secrets), "file_path")
        .select("file_path", "n_secrets", "n_databases", "n_current")
    )
