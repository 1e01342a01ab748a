"""Similarity join within large groups of similar sets, such as pages generated from one template.

Members of a group match on nearly every sketch block, so those blocks cannot prune candidates.
Instead, each member is reduced to its symmetric difference from the group's leader, which preserves
pairwise distances, and the pigeonhole principle is applied again to the differences:

1. A difference unique to one member adds to its distance from every other member. It is subtracted
   from the member's `slack` (distance budget), and two members are linked if their remaining
   differences fit within their combined slack.
2. Members are binned into grades by slack. Two grades whose slack allows a distance of `d` are
   sketched in `d + 1` blocks, so any linked pair matches on at least one. Low slack gives fewer,
   denser blocks, and grade pairs with insufficient slack are pruned.
3. Members that share a block key are verified in chunks (piles) of bounded size. Where blocking
   would save no work, the two grades are chunked and compared directly.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    pmod,
    posexplode,
    sequence,
    signum,
    size,
    when,
    xxhash64,
)

from snapdrift.functions.columns import entries
from snapdrift.llm.batches import (
    lengths_to_offsets,
    list_array,
    segment_ids,
    segment_positions,
)
from snapdrift.llm.parity_sketches import (
    LINKS_SCHEMA,
    SimilarityRule,
    find_verified_links,
)
from snapdrift.llm.words import splitmix64
from snapdrift.operators.joins import join_skewed
from snapdrift.session import get_shuffle_partitions
from snapdrift.sources.scratch import materialize

PILE_SETS = 512
SHINGLES_PER_CHUNK = 1 << 20

_CELL_KEY = ["leader", "low_grade", "high_grade"]
_BUCKET_KEY = [*_CELL_KEY, "is_cut", "key"]


def _assign_grades(members: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Add `slack` and `grade`. The grade is odd for members already connected to their leader."""
    unique_shingles = (
        members.select("leader", "node", explode("shingles").alias("shingle"))
        .groupBy("leader", "shingle")
        .agg(F.min("node").alias("node"), count("*").alias("n_holders"))
        .filter("n_holders = 1")
        .groupBy("leader", "node")
        .agg(collect_list("shingle").alias("unshared"))
    )
    slack = rule.slack(col("size"), size(entries("unshared")).cast("long"))
    distance_budget = floor(slack / rule.cost)
    slack_bin = (
        signum(distance_budget) * F.round(2 * log2(F.abs(distance_budget) + 1))
    ).cast("int")
    return members.join(unique_shingles, ["leader", "node"], "left").select(
        *("leader", "node", "label", "size"),
        array_except("shingles", entries("unshared")).alias("shingles"),
        slack.alias("slack"),
        (2 * slack_bin + (col("label") == col("leader")).cast("int")).alias("grade"),
    )


def _build_grade_pairs(graded: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return the grade pairs to compare, as one row per `side` with its `grade` and `n_blocks`.

    `n_blocks` is 0 if either grade fits in one chunk, as the work is then linear without blocking.
    """
    grade_stats = graded.groupBy("leader", "grade").agg(F.max("slack"), count("*"))
    low, high = (
        grade_stats.toDF("leader", f"{side}_grade", f"{side}_slack", f"n_{side}")
        for side in ("low", "high")
    )
    max_distance = floor((col("low_slack") + col("high_slack")) / rule.cost)
    both_connected = col("low_grade").bitwiseAND(col("high_grade")).bitwiseAND(1) == 1
    n_blocks = when(least("n_low", "n_high") > PILE_SETS, max_distance + 1).otherwise(0)
    return (
        low.join(high, "leader")
        .filter(
            (col("low_grade") <= col("high_grade"))
            & (max_distance >= 0)
            & ~both_connected
        )
        .select(
            *_CELL_KEY,
            n_blocks.alias("n_blocks"),
            posexplode(array("low_grade", "high_grade")).alias("side", "grade"),
        )
    )


def _parity_keys(shingles: pa.Array, n_blocks: pa.Array) -> pa.Array:
    """Compute the XOR parity key of each block of each set, including empty blocks."""
    n_blocks = n_blocks.to_numpy()
    hashes = shingles.flatten().to_numpy().view(np.uint64)
    set_ids = segment_ids(np.diff(shingles.offsets))
    offsets = lengths_to_offsets(n_blocks)
    keys = splitmix64(segment_positions(n_blocks) + 1)
    block_ids = (splitmix64(hashes) >> 1).astype(np.int64) % n_blocks[set_ids]
    np.bitwise_xor.at(keys, offsets[set_ids] + block_ids, hashes)
    return list_array(offsets, keys.view(np.int64))


def _assign_buckets(graded: DataFrame, grade_pairs: DataFrame) -> DataFrame:
    """Assign members to one catch-all bucket per grade pair and one per block key (`is_cut`)."""
    joined = join_skewed(graded, grade_pairs, ["leader", "grade"])
    chunk_fraction = greatest(lit(1 / PILE_SETS), size("shingles") / SHINGLES_PER_CHUNK)
    columns = [
        *_CELL_KEY,
        "n_blocks",
        "side",
        "node",
        "label",
        chunk_fraction.alias("share_of_pile"),
    ]
    keys = arrow_udf(_parity_keys, "array<long>")("shingles", "n_blocks")
    return joined.select(
        *columns, lit(False).alias("is_cut"), lit(0).alias("key")
    ).union(joined.filter("n_blocks > 0").select(*columns, lit(True), explode(keys)))


def _get_candidate_buckets(bucket_entries: DataFrame) -> DataFrame:
    """Return the buckets that may contain a new link, with the chunk count of each side.

    Each grade pair uses either its block buckets or its catch-all bucket, whichever is cheaper.
    """

    def sum_by_side(value: Column) -> Column:
        return array(
            *(ceil(F.sum(when(col("side") == side, value))) for side in (0, 1))
        )

    sizes = col("sizes")
    n_chunks = col("n_piles")
    uses_blocking = col("is_cut")
    buckets = materialize(
        bucket_entries.groupBy(*_BUCKET_KEY, "n_blocks")
        .agg(
            sum_by_side(lit(1)).alias("sizes"),
            sum_by_side(col("share_of_pile")).alias("n_piles"),
            (F.min("label") != F.max("label")).alias("is_mixed"),
        )
        .withColumn("n_seats", sizes[0] * n_chunks[1] + sizes[1] * n_chunks[0])
        .filter("is_mixed AND n_seats IS NOT NULL")
    )
    rows_saved = F.sum(when(uses_blocking, -col("n_seats")).otherwise(col("n_seats")))
    strategies = buckets.groupBy(*_CELL_KEY).agg(
        ((F.max("n_blocks") > 0) & (rows_saved >= 0)).alias("is_cut")
    )
    return join_skewed(buckets, strategies, [*_CELL_KEY, "is_cut"]).select(
        *_BUCKET_KEY, "n_piles"
    )


def _seats(graded: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Assign each member to its tiles, with its `side`. A `tile` pairs one chunk from each side."""
    bucket_entries = _assign_buckets(
        graded, materialize(_build_grade_pairs(graded, rule))
    )
    side = col("side")
    n_chunks = col("n_piles")
    other_chunk = col("partner")
    chunk = pmod(xxhash64("node"), n_chunks[side])
    chunk_pair = when(side == 0, array(chunk, other_chunk)).otherwise(
        array(other_chunk, chunk)
    )
    # In a self-join the grade is on both sides, so keep each unordered pair of chunks only once.
    is_canonical = (col("low_grade") != col("high_grade")) | (
        chunk_pair[0] <= chunk_pair[1]
    )
    return (
        join_skewed(bucket_entries, _get_candidate_buckets(bucket_entries), _BUCKET_KEY)
        .withColumn("partner", explode(sequence(lit(0), n_chunks[1 - side] - 1)))
        .filter(is_canonical)
        .select(
            "leader", "node", "side", xxhash64(*_BUCKET_KEY, chunk_pair).alias("tile")
        )
    )


def find_links_within_groups(
    members: DataFrame, rule: SimilarityRule, every_link: bool
) -> DataFrame:
    """Find links between members with the same `leader`, as `LINKS_SCHEMA` rows.

    Returns all links if `every_link` is set, otherwise enough to preserve the connected components.
    Each member has a `node`, the `size` of its set, and its symmetric difference from the leader as
    `shingles`. Members with the same `label` are already connected, and are not compared.
    """

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("side")
        shingle_sets = [
            hashes.view(np.uint64) for hashes in tile["shingles"].to_numpy()
        ]
        n_left = int(np.searchsorted(tile["side"], 1))
        return find_verified_links(tile, shingle_sets, rule, not every_link, n_left)[0]

    graded = materialize(_assign_grades(members, rule))
    return materialize(
        _seats(graded, rule)
        .join(graded, ["leader", "node"])
        .repartition(get_shuffle_partitions(members.sparkSession), "leader", "tile")
        .groupBy("leader", "tile")
        .applyInArrow(verify_tile, LINKS_SCHEMA)
    )
