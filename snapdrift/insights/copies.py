"""Detect copies of a database by schema similarity."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lower, struct, to_json, xxhash64

from snapdrift.catalog import model
from snapdrift.operators.similarity import find_similar_pairs

MIN_SIGNATURE_SIZE = 5
MIN_SIMILARITY = 0.6


def build_signatures(objects: DataFrame) -> DataFrame:
    """Hash the kind and name of each table, view and procedure to a `token` of database `id`."""
    object_key = to_json(struct("kind", lower("schema_name"), lower("object_name")))
    user_objects = model.get_user_objects(
        objects, model.TABLE, model.VIEW, model.PROCEDURE
    )
    return user_objects.select(
        col("db_id").alias("id"), xxhash64(object_key).alias("token")
    )


def find_similar_databases(objects: DataFrame) -> DataFrame:
    """Find pairs of databases that share most of their objects.

    Databases with fewer than `MIN_SIGNATURE_SIZE` objects are excluded.
    """
    pairs = find_similar_pairs(
        build_signatures(objects), MIN_SIMILARITY, MIN_SIGNATURE_SIZE
    )
    return pairs.toDF("db_a", "db_b", "similarity")
