"""Jaccard set similarity joins that avoid comparing all pairs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_xor,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    min_by,
    row_number,
    sequence,
    size,
    struct,
    xxhash64,
)

from snapdrift.operators.joins import join_many_to_many, join_skewed
from snapdrift.sources.scratch import materialize

# Sets with similarity s collide in at least one LSH band with probability 1 - (1 - s^5)^64:
# 99.4% at 0.6, and 0.06% at 0.1.
N_BANDS = 64
HASHES_PER_BAND = 5

# Keeps floating-point error from ruling out a pair that is exactly at the threshold.
_EPSILON = 1e-9


def _jaccard(n_shared: Column, left_size: Column, right_size: Column) -> Column:
    return n_shared / (left_size + right_size - n_shared)


def _prefix_columns(df: DataFrame, prefix: str, *columns: str) -> DataFrame:
    return df.withColumnsRenamed({column: f"{prefix}_{column}" for column in columns})


def _prefix_filter_tokens(
    left: DataFrame, right: DataFrame, threshold: float
) -> DataFrame:
    """Return each set's prefix tokens: those that could be the rarest it shares with a match.

    Only tokens that occur on both sides of a block are considered. `n_rest` is the length of the
    set's suffix, from this token to the most frequent one, and `rest` is a hash of that suffix.
    """
    sets = left.withColumn("is_left", lit(True)).unionByName(
        right.withColumn("is_left", lit(False))
    )
    tokens = sets.withColumn("size", size("tokens")).select(
        "is_left", "id", "block", "size", explode("tokens").alias("token")
    )
    shared_tokens = (
        tokens.groupBy("block", "token")
        .agg(count("*").alias("n_sets"), count_if("is_left").alias("n_left"))
        .filter(col("n_left").between(1, col("n_sets") - 1))
    )
    frequency_window = Window.partitionBy("is_left", "id").orderBy(
        desc("n_sets"), "token"
    )
    suffix_hash = bit_xor(xxhash64("token")).over(
        frequency_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        join_skewed(tokens, shared_tokens, ["block", "token"])
        .withColumns(
            {"n_rest": row_number().over(frequency_window), "rest": suffix_hash}
        )
        .filter(col("n_rest") >= col("size") * (threshold - _EPSILON))
    )


def find_best_matches(left: DataFrame, right: DataFrame, threshold: float) -> DataFrame:
    """Match each left set to the most similar right set in its block, if it meets the threshold.

    Both inputs have a unique string `id`, a `block` and an array of distinct `tokens`; they are
    read more than once. The result (`left_id`, `right_id`, `similarity`) is exact, with ties
    broken by lowest id.

    Candidates are joined on their rarest shared token (prefix filtering; Xiao et al., 2008). Right
    sets with the same size and suffix from that token are equally good matches, so only the lowest
    id is kept. This prevents boilerplate and duplicates from producing a Cartesian product.
    """
    prefix_tokens = materialize(_prefix_filter_tokens(left, right, threshold))
    probes = prefix_tokens.filter("is_left").select(
        "block", "token", "id", "size", "n_rest"
    )
    representatives = (
        prefix_tokens.filter(~col("is_left"))
        .groupBy("block", "token", "size", "n_rest", "rest")
        .agg(F.min("id").alias("id"))
    )
    upper_bound = _jaccard(
        least("left_n_rest", "right_n_rest"), col("left_size"), col("right_size")
    )
    candidates = (
        join_many_to_many(
            _prefix_columns(probes, "left", "id", "size", "n_rest"),
            _prefix_columns(representatives, "right", "id", "size", "n_rest"),
            ["block", "token"],
        )
        .filter(upper_bound >= threshold - _EPSILON)
        .select("left_id", "right_id")
        .distinct()
    )
    n_shared = size(array_intersect("left_tokens", "right_tokens"))
    sort_key = struct(-col("similarity"), "right_id")
    return (
        candidates.join(
            _prefix_columns(left.drop("block"), "left", "id", "tokens"), "left_id"
        )
        .join(_prefix_columns(right.drop("block"), "right", "id", "tokens"), "right_id")
        .withColumn(
            "similarity", _jaccard(n_shared, size("left_tokens"), size("right_tokens"))
        )
        .groupBy("left_id")
        .agg(
            min_by("right_id", sort_key).alias("right_id"),
            F.max("similarity").alias("similarity"),
        )
        .filter(col("similarity") >= threshold)
    )


def group_identical_sets(members: DataFrame) -> DataFrame:
    """Return each set's `size` and representative, given distinct rows of `id` and `token`.

    The representative, in column `original`, is the lowest id among sets with the same tokens.
    """
    fingerprints = members.groupBy("id").agg(
        count("*").alias("size"),
        bit_xor(xxhash64(lit(-1), "token")).alias("high"),
        bit_xor(xxhash64(lit(-2), "token")).alias("low"),
    )
    representatives = fingerprints.groupBy("size", "high", "low").agg(
        F.min("id").alias("original")
    )
    return join_skewed(fingerprints, representatives, ["size", "high", "low"]).select(
        "id", "size", "original"
    )


def find_similar_representatives(
    members: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Find representative pairs (`left_id` < `right_id`) whose `similarity` meets the threshold.

    `sets` comes from `group_identical_sets`. Candidates are generated by MinHash LSH (Broder,
    1997), so a few pairs near the threshold may be missed; reported similarities are exact. No set
    is ever collected into a single value.
    """
    representative_tokens = members.join(
        sets.filter(col("id") == col("original")), "id"
    )
    minhashes = [
        F.min(xxhash64("band", lit(seed), "token")) for seed in range(HASHES_PER_BAND)
    ]
    buckets = materialize(
        representative_tokens.withColumn(
            "band", explode(sequence(lit(1), lit(N_BANDS)))
        )
        .groupBy("id", "size", "band")
        .agg(xxhash64(*minhashes).alias("bucket"))
        .drop("band")
    )
    left, right = (
        _prefix_columns(buckets, side, "id", "size") for side in ("left", "right")
    )
    upper_bound = least("left_size", "right_size") / greatest("left_size", "right_size")
    candidates = (
        join_many_to_many(left, right, ["bucket"])
        .filter(
            (col("left_id") < col("right_id")) & (upper_bound >= threshold - _EPSILON)
        )
        .drop("bucket")
        .distinct()
    )
    return (
        candidates.join(_prefix_columns(members, "left", "id"), "left_id")
        .join(_prefix_columns(members, "right", "id"), ["right_id", "token"])
        .groupBy("left_id", "right_id", "left_size", "right_size")
        .agg(
            _jaccard(count("*"), col("left_size"), col("right_size")).alias(
                "similarity"
            )
        )
        .filter(col("similarity") >= threshold)
        .drop("left_size", "right_size")
    )


def find_similar_pairs(
    members: DataFrame, threshold: float, min_size: int = 1
) -> DataFrame:
    """Find pairs of sets (`left_id` < `right_id`) whose `similarity` meets the threshold.

    Identical sets are deduplicated before comparison and expanded back into pairs at the end.
    """
    members = materialize(members.select("id", "token").distinct())
    sets = materialize(group_identical_sets(members).filter(col("size") >= min_size))
    duplicate_groups = (
        sets.filter(col("id") != col("original")).select("original").distinct()
    )
    matches = find_similar_representatives(members, sets, threshold).union(
        duplicate_groups.select("original", "original", lit(1.0))
    )
    left, right = (
        sets.select(col("original").alias(f"{side}_id"), col("id").alias(side))
        for side in ("left", "right")
    )
    return (
        join_many_to_many(matches.join(left, "left_id"), right, ["right_id"])
        .filter((col("left_id") != col("right_id")) | (col("left") < col("right")))
        .select(
            least("left", "right").alias("left_id"),
            greatest("left", "right").alias("right_id"),
            "similarity",
        )
    )
