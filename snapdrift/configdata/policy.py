"""Export policy: which tables have their rows exported, and which columns are masked or excluded.

Each table has its own spec. Specs are joined to the rows as data rather than compiled into one
query per table, so a single query plan covers all tables in the fleet.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    coalesce,
    col,
    inline,
    lit,
    lower,
    max_by,
    when,
)
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    TimestampNTZType,
)

from snapdrift.catalog import model
from snapdrift.catalog.model import OBJECT_KEY
from snapdrift.functions.literals import SOURCE_TYPE, is_text, sql_literal
from snapdrift.functions.names import name_list, qualified, quoted_list
from snapdrift.operators.inserts import insert_statement
from snapdrift.operators.masking import MASK, mask_value

CAPTURE_KEY = [*OBJECT_KEY, "captured_on"]

VALUE_FIELDS = [
    StructField("entry_no", LongType()),
    StructField("entry_key", StringType()),
    StructField("text_value", StringType()),
    StructField("amount", DecimalType(19, 4)),
    StructField("ratio", DoubleType()),
    StructField("is_enabled", BooleanType()),
    StructField("valid_from", DateType()),
    StructField("changed_at", TimestampNTZType()),
    StructField("row_guid", StringType(), metadata={SOURCE_TYPE: "uniqueidentifier"}),
    StructField("payload", BinaryType()),
    StructField("secret", StringType()),
]
VALUE_COLUMNS = [field.name for field in VALUE_FIELDS]

TABLE_NAME_KEY = ["db_id", "schema_key", "name_key"]


def get_active_specs(sources: DataFrame) -> DataFrame:
    """Return the active table specs with `ordered`, `excluded` and `masked` column name arrays."""
    return (
        sources.select("db_id", inline("table_specs"))
        .filter("is_active")
        .select(
            "db_id",
            lower("schema_name").alias("schema_key"),
            lower("table_name").alias("name_key"),
            col("schema_name").alias("spec_schema"),
            col("table_name").alias("spec_table"),
            name_list("order_by").alias("ordered"),
            name_list("exclude_columns").alias("excluded"),
            name_list("mask_columns").alias("masked"),
        )
    )


def get_tables_with_name_keys(objects: DataFrame) -> DataFrame:
    """Return the user tables with lower-cased schema and table names as join keys for specs."""
    return model.get_user_objects(objects, model.TABLE).select(
        *OBJECT_KEY,
        "schema_name",
        "object_name",
        lower("schema_name").alias("schema_key"),
        lower("object_name").alias("name_key"),
    )


def get_config_tables(sources: DataFrame, objects: DataFrame) -> DataFrame:
    """Return the user tables that have an active spec, with the spec's column lists."""
    tables = get_tables_with_name_keys(objects).join(
        get_active_specs(sources), TABLE_NAME_KEY
    )
    return tables.select(
        *OBJECT_KEY, "schema_name", "object_name", "ordered", "excluded", "masked"
    )


def get_latest_captures(rows: DataFrame) -> DataFrame:
    """Return the `captured_on` and `n_rows` of each table's latest complete capture."""
    return (
        rows.groupBy(*CAPTURE_KEY)
        .count()
        .groupBy(*OBJECT_KEY)
        .agg(
            F.max("captured_on").alias("captured_on"),
            max_by("count", "captured_on").alias("n_rows"),
        )
    )


def get_latest_capture_dates(rows: DataFrame) -> DataFrame:
    """Like `get_latest_captures`, but omit the row count to save a shuffle."""
    return rows.groupBy(*OBJECT_KEY).agg(F.max("captured_on").alias("captured_on"))


def filter_value_columns(columns: DataFrame) -> DataFrame:
    """Filter catalog columns to those in `VALUE_COLUMNS`; no others can affect an export."""
    return columns.filter(lower("column_name").isin(VALUE_COLUMNS))


def exported_columns() -> Column:
    """Return the names of the value columns that the spec does not exclude, in table order."""
    return array_except(lit(VALUE_COLUMNS), "excluded")


def column_list(names: Column) -> Column:
    """Format column names as `[a], [b]`, or as an empty string if there are none."""
    return coalesce(quoted_list(names), lit(""))


def shareable_value(field: StructField) -> Column:
    """Apply the row's spec to a value column: null if excluded, otherwise masked or unchanged."""
    return (
        when(array_contains("excluded", field.name), None)
        .when(array_contains("masked", field.name), mask_value(field))
        .otherwise(col(field.name))
        .alias(field.name)
    )


def with_insert_target(tables: DataFrame) -> DataFrame:
    """Add the parts of an INSERT that all rows of a table share: `table_name`, `column_list`."""
    return tables.withColumns(
        {"table_name": qualified(), "column_list": column_list(exported_columns())}
    )


def render_masked_insert() -> Column:
    """Render the masked INSERT statement for a row joined to the output of `with_insert_target`."""
    literals = [
        when(array_contains("excluded", field.name), None)
        .when(
            array_contains("masked", field.name),
            f"N'{MASK}'" if is_text(field) else "NULL",
        )
        .otherwise(sql_literal(field.name, field))
        for field in VALUE_FIELDS
    ]
    return insert_statement("table_name", "column_list", literals)
