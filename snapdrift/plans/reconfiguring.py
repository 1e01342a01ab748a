"""Impact analysis of configuration changes on the snapshot."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode, lit, sha2, split, unhex, when

from snapdrift.configdata.scripts import OBJECT_TYPE
from snapdrift.control import requests
from snapdrift.control.targets import get_active_targets
from snapdrift.functions.columns import or_zero
from snapdrift.functions.paths import path_key
from snapdrift.functions.text import CRLF
from snapdrift.operators import diff
from snapdrift.operators.inserts import is_insert
from snapdrift.operators.joins import join_few
from snapdrift.plans.rendering import is_ready
from snapdrift.snapshot.deliveries import MANIFEST, SCOPE_KEY
from snapdrift.sources.fleet import Fleet
from snapdrift.sources.scratch import materialize

_PATH_KEY = [*SCOPE_KEY, "path_key"]
_PART_KEY = [*_PATH_KEY, "part_no", "part_hashes"]


def get_targets_before_or_after(fleet: Fleet) -> DataFrame:
    """Return the ready targets, including sources that pending requests would activate."""
    merged = requests.upsert_sources(
        requests.build_sources_table(fleet.sources), fleet.config_requests
    )
    active_after = merged.filter("is_active").select(
        "db_id", lit(True).alias("is_active_later")
    )
    sources = fleet.sources.join(active_after, "db_id", "left").withColumn(
        "is_active", coalesce("is_active_later", "is_active")
    )
    return get_active_targets(fleet.servers, sources).filter(is_ready())


def _diff_insert_lines(
    before: DataFrame, after: DataFrame, runs: DataFrame
) -> DataFrame:
    """Count added and removed INSERT lines per path, for the scripts rendered by `runs`.

    Parts whose hashes match on both sides are skipped without being split into lines.
    """
    scripts = [
        files.filter(col("object_type") == OBJECT_TYPE) for files in (before, after)
    ]
    rendered_parts = (
        parts.join(runs, "run_id", "left_semi").select(*_PART_KEY) for parts in scripts
    )
    changed_parts = materialize(
        diff.count_row_occurrences(*rendered_parts).filter("n_before <> n_after")
    )

    def hash_insert_lines(parts: DataFrame, count_col: str) -> DataFrame:
        lines = join_few(
            parts, changed_parts.filter(col(count_col) > 0), _PART_KEY
        ).select(*_PATH_KEY, explode(split("content", CRLF)).alias("line"))
        return lines.filter(is_insert("line")).withColumn(
            "line", unhex(sha2("line", 256))
        )

    return (
        diff.count_row_occurrences(
            *map(hash_insert_lines, scripts, ("n_before", "n_after"))
        )
        .groupBy(*_PATH_KEY)
        .agg(
            diff.surplus_count("n_after", "n_before").alias("n_inserts_added"),
            diff.surplus_count("n_before", "n_after").alias("n_inserts_removed"),
        )
    )


def diff_snapshots(before: DataFrame, after: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each path's `effect` and added and removed INSERT counts, excluding manifests."""
    before, after = (
        files.filter(col("object_type") != MANIFEST).select("*", path_key())
        for files in (before, after)
    )
    effect = (
        when(col("n_before") == 0, "added")
        .when(col("n_after") == 0, "removed")
        .otherwise("stays")
    )
    insert_counts = (
        or_zero(name).alias(name) for name in ("n_inserts_added", "n_inserts_removed")
    )
    return (
        diff.count_row_occurrences(before.select(*_PATH_KEY), after.select(*_PATH_KEY))
        .join(_diff_insert_lines(before, after, runs), _PATH_KEY, "left")
        .select(*_PATH_KEY, effect.alias("effect"), *insert_counts)
    )
