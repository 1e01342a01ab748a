"""Joins and unions for skewed data, where one key may account for a large share of the rows."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from snapdrift.session import get_shuffle_partitions

TILE_ROWS = 500

# Maximum Bloom filter size in 64-bit words. The cap makes it safe to broadcast for any number of
# keys; the false positive rate is about 5% at 20 million keys.
FILTER_WORDS = 1 << 21


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def never_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join, which can spill, for a DataFrame that grows with the input.

    Spark estimates size from files, where ids and repeated names compress very well. It would
    otherwise collect them on the driver to broadcast, where they take a hundred times the space.
    """
    return rows.hint("merge")


def _key_hash(on: Sequence[str], reference_df: DataFrame) -> Column:
    """Hash the join keys, cast to the types in `reference_df` so both sides hash identically."""
    schema = reference_df.schema.toNullable()
    return xxhash64(*(col(key).try_cast(schema[key].dataType) for key in on))


def join_skewed(
    rows: DataFrame, other: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join in a way that lets adaptive query execution (AQE) split a hot key across tasks.

    AQE only handles skew if both sides come directly from a shuffle and no downstream operator
    relies on the join's partitioning. Next to an aggregation on the same key, neither holds. Adding
    the key's hash to the join keys gives the join its own partitioning, which restores both.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_hash = _key_hash(keys, rows)
    left, right = (side.withColumn("_key_hash", key_hash) for side in (rows, other))
    return left.join(right, [*keys, "_key_hash"], how).drop("_key_hash")


def _build_bloom_filter(
    rows: DataFrame, keys: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, Column]:
    """Return a blocked Bloom filter of the keys and the join condition for a possible match."""
    key_hash = _key_hash(on, rows)
    word_index = pmod(key_hash, lit(FILTER_WORDS))
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (32, 40, 48)
    )
    bitmask = reduce(
        lambda acc, other: acc.bitwiseOR(other),
        (
            call_function("shiftleft", expr("1L"), position)
            for position in bit_positions
        ),
    )
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    return broadcast(bloom_filter), (word_index == col("_word")) & (
        col("_bits").bitwiseAND(bitmask) == bitmask
    )


def bloom_prefilter(rows: DataFrame, wanted: DataFrame, on: Sequence[str]) -> DataFrame:
    """Keep rows with a key in `wanted`, plus a few false positives, without shuffling `rows`."""
    return rows.join(*_build_bloom_filter(rows, wanted, on), "left_semi")


def join_few(rows: DataFrame, wanted: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner join a small fraction of wide rows, using a Bloom filter to avoid shuffling the rest.

    `wanted` is read twice. The result is always exact; a larger `wanted` only reduces the benefit.
    """
    return join_skewed(bloom_prefilter(rows, wanted, on), wanted, on)


def bloom_anti_join(
    rows: DataFrame, excluded: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Anti join, using a Bloom filter so that rows that cannot match bypass the shuffle."""
    bloom_filter, may_match = _build_bloom_filter(rows, excluded, on)
    false_positives = join_skewed(
        rows.join(bloom_filter, may_match, "left_semi"), excluded, on, "left_anti"
    )
    return rows.join(bloom_filter, may_match, "left_anti").unionByName(false_positives)


def bloom_left_join(
    rows: DataFrame, details: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Left join, using a Bloom filter so that rows that cannot match bypass the shuffle."""
    bloom_filter, may_match = _build_bloom_filter(rows, details, on)
    joined_candidates = join_skewed(
        rows.join(bloom_filter, may_match, "left_semi"), details, on, "left"
    )
    return union_all(
        [joined_candidates, rows.join(bloom_filter, may_match, "left_anti")]
    )


def join_many_to_many(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Inner join with salting, for keys whose output may be far larger than their input.

    Spark detects skew by input size, so it would produce all of a key's output in one task. Here
    each side's rows for a key are hashed into buckets of about `TILE_ROWS`, and each pair of buckets
    (a tile) gets its own join key. Keys with few rows have a single tile and are not replicated.
    """
    left_bucket_counts, right_bucket_counts = (
        side.groupBy(*on).agg(ceil(count("*") / TILE_ROWS).alias(name))
        for side, name in ((left, "_n_left"), (right, "_n_right"))
    )
    bucket_counts = left_bucket_counts.join(right_bucket_counts, list(on))
    salted_keys = [*on, "_left", "_right"]

    def salt_and_replicate(rows: DataFrame, salt_col: str, other: str) -> DataFrame:
        # Set the partition count explicitly, or AQE would coalesce the small tiles again.
        return (
            join_skewed(rows, bucket_counts, on)
            .withColumn(salt_col, pmod(xxhash64(*rows.columns), f"_n{salt_col}"))
            .withColumn(other, explode(sequence(lit(0), col(f"_n{other}") - 1)))
            .drop("_n_left", "_n_right")
            .repartition(get_shuffle_partitions(rows.sparkSession), *salted_keys)
        )

    joined = salt_and_replicate(left, "_left", "_right").join(
        salt_and_replicate(right, "_right", "_left"), salted_keys
    )
    return joined.drop("_left", "_right")
