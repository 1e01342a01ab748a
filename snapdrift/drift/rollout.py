"""Track the rollout of each change from the stored TEST folder to the PROD database.

When the stored tree is the source of truth, a change is written to its TEST folder, deployed to the
TEST database, promoted to the stored PROD folder, and deployed to PROD. Snapshots show the deployed
state of each database.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_xor,
    coalesce,
    col,
    count_if,
    least,
    lit,
    size,
    when,
    xxhash64,
)

from snapdrift.drift.environments import environment_files
from snapdrift.functions.columns import or_zero
from snapdrift.functions.paths import has_export_extension
from snapdrift.functions.text import format_template
from snapdrift.operators.joins import join_skewed, union_all
from snapdrift.sources.scratch import materialize

ROLLOUT_STAGES = ["test_stored", "test_snapshot", "prod_stored", "prod_snapshot"]


def _aggregate_stage_state(stage: str) -> Column:
    """Aggregate a stage's distinct text hashes to a count and a 128-bit digest of the set."""
    in_stage = col("place") == stage
    digests = (
        bit_xor(when(in_stage, xxhash64(lit(seed), "text_hash"))) for seed in (0, 1)
    )
    return array(count_if(in_stage), *map(or_zero, digests))


def _count_distinct_states(stages: list[str]) -> Column:
    return size(array_distinct(array(*stages)))


def compute_rollout_progress(stored: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the pending rollout stage of each file in folders that both environments export.

    Both inputs are file digests. `waiting_for` is the first of the `ROLLOUT_STAGES` that differs
    from the initial stage; a missing file counts as its own state. `in_order` is false if the
    stages from that one onward disagree: a stage was skipped, or a second change is in progress.
    """
    stage_digests = union_all(
        environment_files(digests).withColumn(
            "place", format_template(f"{{}}_{source}", "environment")
        )
        for source, digests in (("stored", stored), ("snapshot", snapshots))
    )
    files = materialize(
        stage_digests.filter(has_export_extension("sub_path"))
        .select("folder", "sub_path", "place", "text_hash")
        .distinct()
        .groupBy("folder", "sub_path")
        .agg(*(_aggregate_stage_state(stage).alias(stage) for stage in ROLLOUT_STAGES))
    )
    n_exported = least(
        *(F.max(col(stage)[0]) for stage in ("test_snapshot", "prod_snapshot"))
    )
    common_folders = files.groupBy("folder").agg(n_exported.alias("n")).filter("n > 0")

    differs = {
        i: col(stage) != col(ROLLOUT_STAGES[0])
        for i, stage in enumerate(ROLLOUT_STAGES)
        if i
    }
    waiting_for = (
        when(condition, ROLLOUT_STAGES[i]) for i, condition in differs.items()
    )
    in_order = (
        when(condition, _count_distinct_states(ROLLOUT_STAGES[i:]) == 1)
        for i, condition in differs.items()
    )
    return join_skewed(files, common_folders, "folder", "left_semi").select(
        "folder",
        "sub_path",
        coalesce(*waiting_for).alias("waiting_for"),
        _count_distinct_states(ROLLOUT_STAGES).alias("n_states"),
        coalesce(*in_order, lit(True)).alias("in_order"),
    )
