"""Map each object to its output file, relative to the source's base path."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, when

from snapdrift.catalog import model
from snapdrift.functions.columns import ColumnOrName, map_lookup, reused
from snapdrift.functions.names import dotted, safe
from snapdrift.functions.paths import path_key
from snapdrift.functions.text import format_template
from snapdrift.operators.joins import join_skewed

CATALOG_FILE = "catalog.jsonl"

# Maps each object kind to its (output directory, object type).
FILE_KINDS = {
    model.TABLE: ("Tables", "Table"),
    model.VIEW: ("Views", "View"),
    model.PROCEDURE: ("StoredProcedures", "StoredProcedure"),
    model.SCALAR_FUNCTION: ("Functions", "Function"),
    model.INLINE_FUNCTION: ("Functions", "Function"),
    model.TABLE_FUNCTION: ("Functions", "Function"),
    model.TRIGGER: ("Triggers", "Trigger"),
    model.DATABASE_TRIGGER: ("Triggers", "DatabaseTrigger"),
    model.SCHEMA: ("Schemas", "Schema"),
    model.ALIAS_TYPE: ("Types", "AliasType"),
    model.TABLE_TYPE: ("Types", "TableType"),
    model.SEQUENCE: ("Sequences", "Sequence"),
    model.SYNONYM: ("Synonyms", "Synonym"),
}


def config_data_path() -> Column:
    """Return the relative path of the script that reloads a table's rows."""
    return format_template("ConfigData/{}.sql", safe(dotted()))


@reused
def sub_path(name: ColumnOrName | None = None) -> Column:
    """Return the relative path of an object's script. The file name defaults to `schema.name`."""
    directory = map_lookup("kind", {kind: spec[0] for kind, spec in FILE_KINDS.items()})
    return format_template(
        "{}/{}.sql", directory, safe(dotted() if name is None else name)
    )


@reused
def _script_file_name() -> Column:
    return (
        when(model.is_kind(model.SCHEMA), col("object_name"))
        .when(
            model.is_kind(model.DATABASE_TRIGGER),
            format_template("DB_{}", "object_name"),
        )
        .when(
            model.is_kind(model.TRIGGER),
            format_template("{}.{}.{}", "parent_schema", "parent_name", "object_name"),
        )
        .otherwise(dotted())
    )


def get_scripted_objects(objects: DataFrame) -> DataFrame:
    """Return the objects that are scripted to a file, with `sub_path` and `object_type` added.

    A table trigger is included only if its parent is a user object. Its file name is prefixed with
    the parent's schema and name, which are added as `parent_schema` and `parent_name`.
    """
    triggers = model.join_related_object(
        model.get_user_objects(objects, model.TRIGGER),
        model.get_user_objects(objects),
        "parent",
        "inner",
    )
    other_objects = model.get_user_objects(
        objects, *(kind for kind in FILE_KINDS if kind != model.TRIGGER)
    )
    return other_objects.unionByName(triggers, allowMissingColumns=True).withColumns(
        {
            "sub_path": sub_path(_script_file_name()),
            "object_type": map_lookup(
                "kind", {kind: spec[1] for kind, spec in FILE_KINDS.items()}
            ),
        }
    )


def flag_path_collisions(files: DataFrame) -> DataFrame:
    """Add a `collision` column that flags files that would overwrite each other.

    The value is `database` if another file with the same `db_id` has a matching `file_path`,
    `fleet` if the only matches are in other databases, and null otherwise.
    """
    keyed_files = files.select("*", path_key())
    db_counts = keyed_files.groupBy("path_key", "db_id").agg(count("*").alias("n_own"))
    path_counts = keyed_files.groupBy("path_key").agg(count("*").alias("n_all"))
    collisions = join_skewed(
        db_counts, path_counts.filter(col("n_all") > 1), "path_key"
    ).select(
        "path_key",
        "db_id",
        when(col("n_own") > 1, "database").otherwise("fleet").alias("collision"),
    )
    return keyed_files.join(collisions, ["path_key", "db_id"], "left").select(
        *files.columns, "collision"
    )
