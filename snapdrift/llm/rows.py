"""Helpers for passing input rows through joins without column name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, md5, struct, unhex


def text_key(text_col: str = "text") -> Column:
    """Return a 128-bit digest of a text column for use as a join key. Null is hashed as empty."""
    return unhex(md5(coalesce(col(text_col).cast("string"), lit(""))))


def pack_rows(df: DataFrame, **keys: Column) -> DataFrame:
    """Pack all columns into a `row` struct, and add `keys` as derived columns alongside it."""
    return df.select(
        struct("*").alias("row"), *(key.alias(name) for name, key in keys.items())
    )


def unpack_rows(df: DataFrame, **results: Column) -> DataFrame:
    """Reverse `pack_rows` and add the `results` columns, replacing any with the same name."""
    pending = dict(results)
    columns = []
    for name in df.schema["row"].dataType.names:
        if name.lower() in pending:
            columns.append(pending.pop(name.lower()).alias(name.lower()))
        else:
            columns.append(col("row").getField(name).alias(name))
    return df.select(*columns, *(value.alias(name) for name, value in pending.items()))
