"""Spark jobs that process the catalogs of all databases."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, count, inline, lit, lower

from snapdrift.catalog import integrity, layout, model, relations, stored
from snapdrift.catalog.model import COLUMN_KEY, OBJECT_KEY
from snapdrift.configdata.policy import get_config_tables
from snapdrift.control.tables import open_fleet
from snapdrift.control.targets import get_active_targets
from snapdrift.operators.joins import union_all
from snapdrift.session import run_concurrently
from snapdrift.sources.fleet import Fleet
from snapdrift.sources.scratch import materialize
from snapdrift.sources.text_files import write_lines
from snapdrift.sources.warehouse import Warehouse


def filter_user_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List user-defined tables, table types and modules, excluding vendor and tooling objects."""
    objects = Fleet(spark, data_dir).sys_objects
    user_objects = model.get_user_objects(
        objects, model.TABLE, model.TABLE_TYPE, *model.MODULE_KINDS
    )
    return user_objects.select(*OBJECT_KEY, "kind", "schema_name", "object_name")


def catalog_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List user tables and modules with their parent, history table, flags and trigger state."""
    return relations.build_object_rows(Fleet(spark, data_dir).sys_objects).drop(
        "definition"
    )


def catalog_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the data dictionary: every column with its types, default and description."""
    fleet = Fleet(spark, data_dir)
    return relations.build_column_rows(fleet.sys_objects, fleet.sys_columns).select(
        *COLUMN_KEY,
        "column_name",
        "position",
        "declared_type",
        "base_type",
        "identity_start",
        "computed_text",
        "default_text",
        "description",
    )


def catalog_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every index with its role and its key, included and full column lists."""
    fleet = Fleet(spark, data_dir)
    return relations.build_index_rows(
        fleet.sys_objects, fleet.sys_columns, fleet.sys_indexes
    ).select(
        *OBJECT_KEY,
        "index_id",
        "index_name",
        "index_role",
        "key_list",
        "included_list",
        "full_list",
    )


def catalog_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve foreign keys to table and column names, and compare each column pair's types."""
    fleet = Fleet(spark, data_dir)
    fks = model.foreign_keys(fleet.sys_objects)
    return relations.build_foreign_key_column_rows(fks, fleet.sys_columns)


def catalog_attachments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List user objects' check constraints, extended properties and parameters in a common schema."""
    objects = Fleet(spark, data_dir).sys_objects
    null_flag = lit(None).cast("boolean")
    attachment_dfs = [
        relations.build_check_rows(model.checks(objects)).select(
            *OBJECT_KEY,
            lit("check"),
            "check_id",
            "check_name",
            "definition",
            "is_disabled",
        ),
        relations.build_property_rows(objects).select(
            *OBJECT_KEY,
            lit("property"),
            "column_id",
            "property_name",
            "property_value",
            null_flag,
        ),
        relations.build_parameter_rows(objects).select(
            *OBJECT_KEY,
            lit("parameter"),
            "parameter_id",
            "parameter_name",
            "declared_type",
            "is_output",
        ),
    ]
    output_cols = [*OBJECT_KEY, "relation", "item_id", "item_name", "item_text", "flag"]
    return union_all(df.toDF(*output_cols) for df in attachment_dfs)


def catalog_named_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List user schemas, types, sequences and synonyms with their settings as columns."""
    dfs_by_relation = relations.build_named_object_rows(
        Fleet(spark, data_dir).sys_objects
    )
    return union_all(
        df.select(lit(relation).alias("relation"), "*")
        for relation, df in dfs_by_relation.items()
    )


def catalog_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the raw catalogs into the 13 `staging_*` tables and return row counts per database.

    Overwrites all rows for the databases in the input and leaves other databases untouched. Fails
    before writing anything if the input or a staging relation contains a duplicate key.
    """
    fleet = Fleet(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    staging_relations = relations.build_staging_relations(
        fleet.sys_objects, fleet.sys_columns, fleet.sys_indexes
    )
    raw_relations = {
        "sys_objects": relations.Relation(fleet.sys_objects, ["object_id"]),
        "sys_columns": relations.Relation(
            fleet.sys_columns, ["object_id", "column_id"]
        ),
        "sys_indexes": relations.Relation(fleet.sys_indexes, ["object_id", "index_id"]),
    }
    relations.count_unique_keys(raw_relations)
    row_counts = relations.count_unique_keys(staging_relations)
    db_ids = fleet.sys_objects.select("db_id").distinct()

    def load_relation(name: str, relation: relations.Relation) -> None:
        warehouse.scoped_table(f"staging_{name}", ["db_id"]).replace(
            relation.rows, db_ids
        )

    run_concurrently(
        spark, *(partial(load_relation, *item) for item in staging_relations.items())
    )
    return row_counts


def catalog_integrity_check(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write dangling references to `catalog_breaches` and count them per database and rule."""
    fleet = Fleet(spark, data_dir)
    violations = integrity.find_integrity_violations(
        fleet.sys_objects, fleet.sys_columns, fleet.sys_indexes
    )
    return (
        Warehouse(spark, out_dir)
        .table("catalog_breaches")
        .write(violations)
        .groupBy("db_id", "rule")
        .agg(
            count("*").alias("n_breaches"), F.min("object_id").alias("first_object_id")
        )
    )


def artifact_paths(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Map each scripted object of an active source to its file path and flag path collisions."""
    fleet, _ = open_fleet(spark, data_dir, out_dir)
    targets = get_active_targets(fleet.servers, fleet.sources).select(
        "db_id", "base_path"
    )
    files = layout.get_scripted_objects(fleet.sys_objects).join(targets, "db_id")
    file_path = concat("base_path", "sub_path").alias("file_path")
    return layout.flag_path_collisions(
        materialize(files.select(*OBJECT_KEY, file_path, "object_type"))
    )


def catalog_jsonl_read(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the stored catalog files and return the validation status of each line.

    Valid lines are written to `catalog_records` as typed records, and the rest to `catalog_rejects`.
    """
    files = Fleet(spark, data_dir).repo_files
    catalog_files = files.filter(lower("file_path").endswith(f"/{layout.CATALOG_FILE}"))
    lines = materialize(stored.classify_lines(catalog_files))
    is_valid = col("status") == "ok"
    valid_records = lines.filter(is_valid).select(
        "file_path", "line_no", inline(array(stored.parse_typed_record()))
    )
    rejected_lines = lines.filter(~is_valid).select(
        "file_path", "line_no", col("status").alias("reason"), "line"
    )
    warehouse = Warehouse(spark, out_dir)
    run_concurrently(
        spark,
        lambda: warehouse.table("catalog_records").write(valid_records),
        lambda: warehouse.table("catalog_rejects").write(rejected_lines),
    )
    return lines.drop("line")
