"""An exact Jaccard self-join on word shingles, using the pigeonhole principle on parity sketches.

1. Sketch every text. Texts with the same shingle set form an equivalence class, and later steps
   process one representative per class.
2. A class can have a match only if the number of its fullest blocks that it shares exceeds its
   spare blocks. Counting block keys prunes most classes, even those with a little boilerplate.
3. Sketch the remaining candidates more finely and join them on their rarest blocks, so that a
   common passage only brings together texts that consist of little else.
4. Classes that share a block are never expanded into pairs. They form a group, which is partitioned
   into tiles of bounded size. Each task filters its tile by Hamming distance and verifies the
   remaining candidates.
5. If a group has several tiles, its most typical text (the leader) is replicated to each. A million
   near-duplicates that link to the leader thus cost about a million comparisons. If any member does
   not link to it, the group is sketched again on its members' differences; see `families`. No link
   is missed.

Words are split on ASCII whitespace, and only A to Z are lowercased. Shingles are compared by their
64-bit hashes.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    struct,
    xxhash64,
)

from snapdrift.functions.columns import or_zero
from snapdrift.llm.batches import struct_array, make_text_udf
from snapdrift.llm.components import find_component_roots
from snapdrift.llm.families import find_links_within_groups
from snapdrift.llm.parity_sketches import (
    BANDS_TYPE,
    LINKS_SCHEMA,
    SimilarityRule,
    compute_block_keys,
    find_verified_links,
)
from snapdrift.llm.rows import pack_rows, unpack_rows
from snapdrift.operators.joins import bloom_anti_join, join_few, join_skewed
from snapdrift.session import get_shuffle_partitions
from snapdrift.sources.scratch import materialize, materialize_and_cleanup

TILE_TEXTS = 128
TILE_BYTES = 1 << 20

_SKETCH_TYPE = pa.struct(
    {
        "n_shingles": pa.int64(),
        "set_key": pa.binary(),
        "n_to_clear": pa.int64(),
        "keys": pa.list_(pa.int64()),
    }
)


def _row_key() -> Column:
    """Return a key that identifies a row by id and text hash, and sorts by id with nulls last."""
    return struct(
        col("doc_id").isNull().alias("lacks_id"),
        col("doc_id").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    )


def _sketch_rows(docs: DataFrame, rule: SimilarityRule) -> DataFrame:
    def compute_coarse_sketches(texts: pa.Array) -> pa.Array:
        shingle_sets = rule.sets(texts)
        bands = compute_block_keys(shingle_sets, rule, fine=False)
        keys = bands.values.field("keys")
        key_offsets = keys.offsets.take(bands.offsets)
        n_spare = np.diff(keys.offsets) - bands.values.field("n_needed").to_numpy()
        # A set's first band is its lowest, and has the fewest spare blocks.
        min_spare = np.append(n_spare, 0)[bands.offsets.to_numpy()[:-1]]
        return struct_array(
            n_shingles=pa.array(map(len, shingle_sets)),
            set_key=pa.array(map(xxhash.xxh3_128_digest, shingle_sets)),
            n_to_clear=np.diff(key_offsets) - min_spare,
            keys=pa.ListArray.from_arrays(key_offsets, keys.values),
        )

    sketched = docs.select(
        _row_key().alias("row_key"),
        make_text_udf(compute_coarse_sketches, _SKETCH_TYPE)("text").alias("sketch"),
    )
    # Materialize the node ids before anything reads them, so a task retry cannot reassign them.
    return materialize(
        sketched.select(
            monotonically_increasing_id().alias("node"), "row_key", "sketch.*"
        )
    )


def _find_candidate_classes(rows: DataFrame, classes: DataFrame) -> DataFrame:
    """Return the classes that have too few unshared blocks to rule out a match."""
    unshared_counts = (
        rows.select("node", explode("keys").alias("key"))
        .groupBy("key")
        .agg(F.min("node").alias("node"), count("*").alias("n_holders"))
        .filter(col("n_holders") == 1)
        .groupBy("node")
        .agg(count("*").alias("n_unshared"))
    )
    return classes.join(unshared_counts, "node", "left").filter(
        or_zero("n_unshared") < col("n_to_clear")
    )


def _rarest_shared_blocks(texts: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return `node` and `key` for the shared blocks among each sketch's `n_needed` rarest.

    `rank` is lowest for the node whose rarest blocks are the most frequent.
    """

    def compute_fine_sketches(batch: pa.Array) -> pa.Array:
        return compute_block_keys(rule.sets(batch), rule, fine=True)

    sketches = materialize(
        texts.select(
            "node",
            make_text_udf(compute_fine_sketches, BANDS_TYPE)("text").alias("bands"),
        )
    ).select("node", posexplode("bands").alias("band", "sketch"))
    n_spare = size("sketch.keys") - col("sketch.n_needed")
    blocks = sketches.select(
        "node", "band", n_spare.alias("n_spare"), "sketch.keys"
    ).select("node", "band", "n_spare", explode("keys").alias("key"))
    shared_keys = (
        blocks.groupBy("key").agg(count("*").alias("n_holders")).filter("n_holders > 1")
    )
    sketch_window = Window.partitionBy("node", "band")
    frequency_window = sketch_window.orderBy(desc("n_holders"), "key")
    rank = struct((-F.sum("n_holders").over(sketch_window)).alias("rarity"), "node")
    return materialize(
        blocks.join(materialize(shared_keys), "key")
        .withColumn("place", row_number().over(frequency_window))
        .filter(col("place") > col("n_spare"))
        .select("node", "key", rank.alias("rank"))
    )


def _assign_leaders(blocks: DataFrame) -> DataFrame:
    """Return `leader` and `node` rows such that any two nodes with a common block share a leader.

    A block's leader is the best-ranked node that shares a block with any of its nodes. The many
    blocks of a near-duplicate cluster thus collapse into one group, while a long chain of similar
    texts stays split across many groups.
    """
    best_by_key = (
        blocks.groupBy("key")
        .agg(F.min("rank").alias("best"), count("*").alias("n_holders"))
        .filter("n_holders > 1")
    )
    ranked_blocks = materialize(
        join_skewed(blocks, best_by_key, "key").select("node", "key", "best")
    )
    node_keys = ranked_blocks.drop("best")
    best_by_node = ranked_blocks.groupBy("node").agg(F.min("best").alias("best"))
    leaders = (
        node_keys.join(best_by_node, "node")
        .groupBy("key")
        .agg(F.min("best").alias("best"))
    )
    return (
        join_skewed(
            node_keys, leaders.select("key", col("best.node").alias("leader")), "key"
        )
        .select("leader", "node")
        .filter(col("leader") != col("node"))
        .distinct()
    )


def _seats(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Hash-partition each group's texts into `n_tiles` tiles, replicating the leader to each."""
    n_tiles = greatest(count("*") / TILE_TEXTS, F.sum("n_bytes") / TILE_BYTES)
    groups = materialize(
        members.join(texts.select("node", "n_bytes"), "node")
        .groupBy("leader")
        .agg(ceil(n_tiles).alias("n_tiles"))
    )
    tile = pmod(xxhash64("node"), "n_tiles").alias("tile")
    member_tiles = join_skewed(members, groups, "leader").select(
        "leader", "n_tiles", tile, "node"
    )
    all_tiles = explode(sequence(lit(0), col("n_tiles") - 1))
    leader_tiles = groups.select("leader", "n_tiles", all_tiles, "leader")
    return member_tiles.union(leader_tiles).join(texts.select("node", "text"), "node")


def _find_group_links(
    members: DataFrame, texts: DataFrame, rule: SimilarityRule, every_link: bool
) -> DataFrame:
    """Return links within groups: all if `every_link`, else enough to preserve connectivity."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        """Return the tile's links, plus one row per member if its group has multiple tiles."""
        # Sort the leader first, so that every node connected to it takes its label.
        tile = tile.take(
            np.argsort(np.not_equal(tile["node"], tile["leader"]), kind="stable")
        )
        shingle_sets = rule.sets(tile["text"].combine_chunks())
        sizes = np.array([len(shingles) for shingles in shingle_sets], np.int64)
        columns = {"leader": tile["leader"], "node": tile["node"], "size": sizes}
        nodes = pa.table({**columns, "label": tile["node"], "slack": rule.slack(sizes)})
        links, labels = find_verified_links(
            nodes, shingle_sets, rule, merge=not every_link
        )
        n_member_rows = len(tile) - 1 if tile["n_tiles"][0].as_py() > 1 else 0
        diffs = (
            np.setxor1d(member_set, shingle_sets[0], True)
            for member_set in shingle_sets[1 : 1 + n_member_rows]
        )
        shingles = pa.array(
            [diff.view(np.int64) for diff in diffs], pa.list_(pa.int64())
        )
        member_rows = pa.table({**columns, "label": labels}).slice(1, n_member_rows)
        tables = [links, member_rows.append_column("shingles", shingles)]
        return pa.concat_tables(tables, promote_options="default")

    tile_results = materialize(
        _seats(members, texts)
        .repartition(get_shuffle_partitions(texts.sparkSession), "leader", "tile")
        .groupBy("leader", "tile")
        .applyInArrow(verify_tile, f"{LINKS_SCHEMA}, size long, shingles array<long>")
    )
    links = tile_results.filter("other IS NOT NULL").drop("size", "shingles")
    member_rows = tile_results.filter("other IS NULL").drop(
        "other", "n_common", "n_union"
    )
    unresolved_groups = materialize(
        member_rows.filter("label <> leader").select("leader").distinct()
    )
    if unresolved_groups.isEmpty():
        return links
    unresolved_members = join_skewed(
        member_rows, unresolved_groups, "leader", "left_semi"
    )
    return links.unionByName(
        find_links_within_groups(unresolved_members, rule, every_link)
    )


def _self_join(
    docs: DataFrame, rule: SimilarityRule, every_link: bool
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the sketched rows, their equivalence classes, and the links between class nodes."""
    docs = docs.select("doc_id", "text")
    rows = _sketch_rows(docs, rule)
    classes = materialize(
        rows.filter("n_shingles > 0")
        .groupBy("set_key")
        .agg(*(F.min(name).alias(name) for name in ("node", "row_key", "n_to_clear")))
    )
    candidates = materialize(
        _find_candidate_classes(rows, classes).select("row_key", "node")
    )
    texts = materialize(
        join_few(
            docs.select(_row_key().alias("row_key"), "text"), candidates, ["row_key"]
        )
        .select(
            "node", octet_length("text").alias("n_bytes"), col("text").cast("string")
        )
        .dropDuplicates(["node"])
    )
    members = materialize(_assign_leaders(_rarest_shared_blocks(texts, rule)))
    return rows, classes, _find_group_links(members, texts, rule, every_link)


def find_similar_pairs(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and each row's equivalence class.

    The first DataFrame has `class_id` and `other_class_id` (lower id first), `n_common` and
    `n_union`. The second has every row's `doc_id` and `class_id`, the smallest id with the same
    shingle set. A near-duplicate cluster has quadratically many pairs, so prefer
    `find_near_duplicate_groups` unless the pairs are needed. Edge cases are handled as in that
    function.
    """
    rows, classes, links = _self_join(docs, rule, every_link=True)
    left_classes = classes.select("set_key", "node", col("row_key").alias("first"))
    right_classes = classes.select(
        col("node").alias("other"), col("row_key").alias("second")
    )
    lower = least("first", "second")
    higher = greatest("first", "second")
    pairs = (
        join_skewed(join_skewed(links, left_classes, "node"), right_classes, "other")
        .select(lower.alias("lower"), higher.alias("higher"), "n_common", "n_union")
        .distinct()
        .selectExpr(
            "lower.doc_id class_id",
            "higher.doc_id other_class_id",
            "n_common",
            "n_union",
        )
    )
    membership = join_skewed(
        rows.select("row_key", "set_key"), left_classes, "set_key", "left"
    ).select("row_key.doc_id", coalesce("first", "row_key")["doc_id"].alias("class_id"))
    return pairs, membership


def _with_group_min_key(docs: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return each row's `row_key` and `n_shingles`, with its group's minimum row key as `first`."""
    rows, classes, links = _self_join(docs, rule, every_link=False)
    endpoints = explode(array("node", "other")).alias("node")
    roots = find_component_roots(links.select(endpoints, col("label").alias("root")))
    class_roots = classes.join(roots, "node", "left").select(
        "set_key", "row_key", coalesce("root", "node").alias("root")
    )
    min_keys = class_roots.groupBy("root").agg(F.min("row_key").alias("first"))
    class_groups = join_skewed(class_roots, min_keys, "root").select("set_key", "first")
    return join_skewed(
        rows.select("row_key", "n_shingles", "set_key"), class_groups, "set_key", "left"
    )


def find_near_duplicate_groups(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the smallest id in its group.

    Groups are the connected components of the similarity graph, and the threshold is inclusive. A
    text shorter than one shingle uses its whole word sequence as its only shingle. A null or empty
    text has no shingles and matches nothing. Duplicate rows each get a result, rows that share only
    their id are unrelated, and `component_id` is null only if the group has no non-null id. Texts
    are never truncated, other columns are ignored, and empty input gives empty output.
    """
    component_id = coalesce("first", "row_key")["doc_id"].alias("component_id")
    columns = ["row_key.doc_id", "n_shingles", component_id]
    return materialize_and_cleanup(
        docs.sparkSession, lambda: _with_group_min_key(docs, rule).select(columns)
    )


def _find_duplicate_rows(docs: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return each `row_key` that is not first in its group, or that `is_first` but is repeated."""
    return (
        _with_group_min_key(docs, rule)
        .filter("n_shingles > 0")
        .groupBy("row_key", (col("row_key") == col("first")).alias("is_first"))
        .count()
        .filter(~col("is_first") | (col("count") > 1))
    )


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving its columns.

    Groups are those of `find_near_duplicate_groups`. Rows with the same id and text are
    deduplicated to one. Rows without words are all kept.
    """
    duplicates = materialize_and_cleanup(
        docs.sparkSession, lambda: _find_duplicate_rows(docs, rule)
    )
    rows = pack_rows(docs, row_key=_row_key())
    deduplicated = bloom_anti_join(rows, duplicates.select("row_key"), ["row_key"])
    repeated_keys = duplicates.filter("is_first").select("row_key")
    if not repeated_keys.isEmpty():
        min_row = min_by("row", col("row").cast("string")).alias("row")
        repeated_rows = join_few(rows, repeated_keys, ["row_key"])
        deduplicated = deduplicated.unionByName(
            repeated_rows.groupBy("row_key").agg(min_row)
        )
    return unpack_rows(deduplicated)
