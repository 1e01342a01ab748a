"""Test the physical plans with automatic broadcast joins disabled."""

import re
from collections import Counter
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, spark_partition_id
from snapdrift.jobs import discover_jobs
from snapdrift.operators import joins, masking
from snapdrift.operators.graphs import by_joins
from snapdrift.snapshot import arrivals
from snapdrift.snapshot.queries import fingerprint_artifacts
from snapdrift.snapshot.table import SnapshotTable
from snapdrift.sources.fleet import Fleet
from snapdrift.sources.scratch import materialize
from tests.support import assert_rows_equal


@pytest.fixture
def static_plans(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )


def nodes(df: DataFrame) -> Iterator:
    """Yield every node in the executed plan."""
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        yield node
        stack += [
            node.children().apply(index) for index in range(node.children().size())
        ]


def iter_plan_operators(df: DataFrame) -> Iterator[tuple[str, list[str]]]:
    """Yield the name and output columns of every operator in the executed plan."""
    return (
        (node.nodeName().strip(), list(node.schema().fieldNames()))
        for node in nodes(df)
    )


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Count the rows written by shuffles that include `column`. Collect `df` before calling."""
    exchanges = (node for node in nodes(df) if node.nodeName() == "Exchange")
    matching_exchanges = (
        node for node in exchanges if column in node.schema().fieldNames()
    )
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in matching_exchanges
    )


@pytest.mark.parametrize(
    "name",
    [
        "drift_check",
        "managed_folders",
        "orphaned_folders",
        "artifact_paths",
        "diff_rows",
        "frequent_drift_files",
    ],
)
def test_jobs_use_equi_joins_without_broadcasts_or_python_udfs(
    spark, sample_dir, static_plans, name
):
    operator_names = " ".join(
        name
        for name, _ in iter_plan_operators(discover_jobs()[name](spark, sample_dir))
    )
    assert not re.search("Cartesian|NestedLoop|Broadcast|Python", operator_names)


def test_bloom_left_join_skips_shuffle_for_unmatched_rows(spark, static_plans):
    df = spark.range(3_000).selectExpr(
        "nullif(id % 1000, 7) AS key", "string(id) AS content"
    )
    details_df = spark.createDataFrame(
        [(1, 10), (1, 11), (2, None), (None, 12)], "key int, n int"
    )
    joined_df = joins.bloom_left_join(df, details_df, ["key"])
    assert_rows_equal(joined_df, df.join(details_df, "key", "left"))
    # The join keys 1, 2 and null each appear in three rows.
    assert count_shuffled_rows(joined_df, "content") == 9
    assert joins.bloom_left_join(df, details_df.limit(0), ["key"]).count() == 3_000


@pytest.mark.parametrize(("max_keys", "n_shuffled"), [(100, 0), (0, 40)])
def test_snapshot_read_does_not_shuffle_current_content(
    spark, warehouse, static_plans, monkeypatch, max_keys, n_shuffled
):
    monkeypatch.setattr("snapdrift.sources.warehouse.MAX_BROADCAST_KEYS", max_keys)

    def create_deliveries_df(n_scopes: int, run_id: int) -> DataFrame:
        return spark.range(10 * n_scopes).selectExpr(
            *(
                "1L AS server_id",
                "string(id div 10) AS scope_name",
                f"{run_id}L AS run_id",
            ),
            *(
                "string(id) AS file_path",
                "'Table' AS object_type",
                f"'{run_id}' AS content",
            ),
        )

    table = SnapshotTable(warehouse)
    for run_id, n_scopes in enumerate([500, 3, 1], start=1):
        table.replace(create_deliveries_df(n_scopes, run_id))
    unchanged_df = create_deliveries_df(10, 9).dropDuplicates(["scope_name"])
    table.confirm(unchanged_df.withColumn("held_run_id", lit(1).cast("long")), "night")

    files_df = table.read()
    assert Counter(row.content for row in files_df.collect()) == {
        "1": 4_970,
        "2": 20,
        "3": 10,
    }
    # With too many keys to broadcast, only the 40 replaced rows are shuffled.
    assert count_shuffled_rows(files_df, "content") == n_shuffled
    counts_by_run = table.dated(files_df.drop("content")).groupBy("run_id").count()
    assert_rows_equal(counts_by_run, [(1, 4_900), (9, 70), (2, 20), (3, 10)])


@pytest.mark.parametrize(("max_keys", "n_shuffled"), [(1_000, 10), (0, 80)])
def test_merge_does_not_shuffle_deliveries_without_duplicates(
    spark, static_plans, monkeypatch, max_keys, n_shuffled
):
    monkeypatch.setattr(arrivals, "MAX_BROADCAST_KEYS", max_keys)
    latest_df = spark.range(3_000).selectExpr(
        *(
            "1L AS server_id",
            "string(least(id div 10, 200)) AS scope_name",
            "2L AS run_id",
        ),
        *("string(id) AS file_path", "string(-id) AS content"),
    )
    duplicates_df = latest_df.filter("scope_name = '0'")
    older_df = latest_df.filter("scope_name IN ('1', '2', '3')").withColumn(
        "run_id", lit(1)
    )
    batch_df = materialize(
        joins.union_all([latest_df, duplicates_df, older_df]).coalesce(1)
    )

    files_df = (
        arrivals.DeliveryBatch(batch_df, None).replacements().select(latest_df.columns)
    )

    assert_rows_equal(files_df, latest_df)
    # With too many keys to broadcast, the 30 older rows go through one join and the 20 duplicated
    # rows through two.
    assert count_shuffled_rows(files_df, "file_path") == n_shuffled


def test_hub_node_pairs_are_distributed_across_tasks(spark, configure, monkeypatch):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "8",
        }
    )
    monkeypatch.setattr(joins, "TILE_ROWS", 50)
    join_results = []

    def spy_join(*args) -> DataFrame:
        join_results.append(joins.join_many_to_many(*args))
        return join_results[-1]

    monkeypatch.setattr(by_joins, "join_many_to_many", spy_join)
    edge_exprs = ("if(id <= 300, id, 0) AS src", "if(id > 300, id, 0) AS dst")
    reach_df = by_joins.reach(
        materialize(spark.range(1, 601).selectExpr("1 AS graph", *edge_exprs))
    )

    counts = reach_df.groupBy("n_direct", "n_total", "max_distance").count()
    assert_rows_equal(counts, [(1, 301, 2, 300), (300, 300, 1, 1)])
    partition_sizes = [
        row[1]
        for row in join_results[0].groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 300 * 300
        and max(partition_sizes) < sum(partition_sizes) / 3
    )


def test_masked_and_excluded_columns_are_pruned_from_scan(
    spark, sample_dir, static_plans
):
    masked_df = masking.mask_columns(
        Fleet(spark, sample_dir).config_rows, ["secret"], ["payload"]
    )
    scanned_columns = dict(iter_plan_operators(masked_df))["Scan parquet"]
    assert "entry_key" in scanned_columns and not {"secret", "payload"} & set(
        scanned_columns
    )


def test_skewed_join_to_aggregate_splits_hot_key(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    df = spark.range(60_000, numPartitions=12).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key", "sha1(string(id)) AS payload"
    )
    joined_df = joins.join_skewed(df, df.groupBy("key").count(), "key")
    partition_stats = joined_df.groupBy(spark_partition_id()).agg(
        count("*"), F.max("payload")
    )
    assert max(row[1] for row in partition_stats.collect()) < 10_000
