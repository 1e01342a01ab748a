"""Summary counts of the changes that a batch of requests made to the control tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count_if, explode, lit

from snapdrift.control import requests
from snapdrift.functions.columns import count_matching, or_zero
from snapdrift.operators.joins import union_all
from snapdrift.operators.merge import INSERTED, UPDATED, normalized_key

_COUNT_COLUMNS = ("n_inserted", "n_updated", "n_rejected", "n_active")


def _count_changes_per_key(target: str, merged: DataFrame) -> DataFrame:
    """Count changes per merge key, as one request can match rows with names differing in case."""
    is_active = col("is_active") if "is_active" in merged.columns else lit(True)
    merge_key = normalized_key(merged, requests.MERGE_KEYS[target]).alias("key")
    return merged.groupBy("server_id", merge_key).agg(
        lit(target).alias("target"),
        bool_and(col("change") == INSERTED).cast("bigint").alias("n_inserted"),
        count_matching("change", UPDATED).alias("n_updated"),
        count_if(is_active).alias("n_active"),
    )


def build_change_report(
    servers: DataFrame, merged: Mapping[str, DataFrame], rejected_requests: DataFrame
) -> DataFrame:
    """Return one row of change counts per server and target, given each target's `merged` rows."""
    spec_key = normalized_key(
        rejected_requests, ["entry_name", "schema_name", "table_name"]
    )
    rejected = (
        rejected_requests.filter(col("reason") == requests.UNREGISTERED)
        .groupBy("server_id", "target", spec_key.alias("key"))
        .agg(lit(1).alias("n_rejected"))
    )
    key_counts = [
        *(_count_changes_per_key(target, df) for target, df in merged.items()),
        rejected,
    ]
    totals = (
        union_all(counts.drop("key") for counts in key_counts)
        .groupBy("server_id", "target")
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
    )
    return (
        servers.select("server_id", explode(lit(list(merged))).alias("target"))
        .join(totals, ["server_id", "target"], "left")
        .select(
            "server_id",
            "target",
            *(or_zero(name).alias(name) for name in _COUNT_COLUMNS)
        )
    )
