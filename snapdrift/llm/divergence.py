"""Term distribution divergence between corpus sources, and the terms that distinguish them.

A group is the documents of one source in one language. Each group, and each language as a whole,
has a smoothed distribution over the language's vocabulary. Probability masses are scaled to
integers, so sums are exact and independent of partitioning.

Distributions are sparse: only the terms that occur in a group are stored. To compare groups, a
language's sources are hashed into blocks and its terms into shards. Each task processes a tile (one
shard of two blocks), so its size is bounded regardless of the number of sources, terms or documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    nullif,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from snapdrift.functions.columns import or_zero
from snapdrift.llm.batches import (
    BATCH_BYTES,
    segment_ids,
    slice_texts,
    configure_arrow_batch_size,
)
from snapdrift.llm.row_accumulation import SparseRows, compute_excess_distances
from snapdrift.llm.words import LETTERS, split_words
from snapdrift.operators.joins import join_skewed
from snapdrift.session import get_shuffle_partitions
from snapdrift.sources.scratch import materialize, materialize_and_cleanup

BLOCK_SOURCES = 256
SHARD_POSTINGS = 200_000

GROUP_KEY = ["lang", "source"]
_TILE_KEY = ["lang", "shard", "low_block", "high_block"]
_TERM_COUNTS_SCHEMA = (
    "lang string, source string, term string, n_uses long, n_documents long"
)
_PARTIAL_SUMS_SCHEMA = "lang string, source string, item string, value long"


@dataclass(frozen=True)
class SmoothingConfig:
    """Vocabulary threshold and additive smoothing parameters.

    A language's vocabulary is the terms that occur in at least `min_documents` of its documents.
    Each term gets a pseudocount of `extra_uses`. Its mass is `floor(probability * scale) + 1`.
    """

    min_documents: int = 30
    extra_uses: int = 5
    scale: int = 10**9

    def mass(self, n_uses: Column, total: Column) -> Column:
        """Return a term's mass among `total` occurrences of `n_terms` terms, or 1 if both are 0."""
        # Cast to decimal because the product overflows 64 bits on a large corpus.
        numerator = (n_uses + self.extra_uses).cast("decimal(38,0)") * self.scale
        denominator = nullif(total + self.extra_uses * col("n_terms"), lit(0))
        return 1 + or_zero(call_function("div", numerator, denominator))


@dataclass(frozen=True)
class TermDistributions:
    """Sparse term distributions for all groups.

    `groups` has one row per group, with its language's vocabulary size (`n_terms`), its own
    `n_postings`, and the `baseline` mass of an unseen term. `postings` has the `mass` of each
    `term` that occurs in a group, and that term's `lang_mass` in the whole language.
    """

    groups: DataFrame
    postings: DataFrame


def _count_terms(docs: pa.RecordBatch) -> pa.RecordBatch:
    words = split_words(docs["text"], LETTERS, fold_case=True)
    lang, source = (
        docs[name].dictionary_encode().indices.to_numpy() for name in GROUP_KEY
    )
    group_ids = lang.astype(np.int64) * len(docs) + source
    doc_order = np.argsort(group_ids, kind="stable")
    # Pack into 64-bit keys so that a single sort orders occurrences by term, group and document.
    keys = np.sort(
        words.ids.astype(np.int64) << 32
        | np.argsort(doc_order)[segment_ids(words.counts)]
    )
    term_ids = keys >> 32
    doc_indices = doc_order[keys & 0xFFFFFFFF]
    starts = np.flatnonzero(
        np.diff(term_ids, prepend=-1) | np.diff(group_ids[doc_indices], prepend=-1)
    )
    return pa.record_batch(
        {
            **{name: docs[name].take(doc_indices[starts]) for name in GROUP_KEY},
            "term": words.vocabulary.cast(pa.string()).take(term_ids[starts]),
            "n_uses": np.diff(starts, append=len(keys)),
            "n_documents": np.add.reduceat(
                np.diff(keys, prepend=-1) != 0, starts, dtype=np.int64
            ),
        }
    )


def compute_term_counts(docs: DataFrame) -> DataFrame:
    """Compute term frequency (`n_uses`) and document frequency (`n_documents`) per group and term.

    A term is a run of ASCII letters and non-ASCII characters, with A to Z lower-cased. Nulls are
    treated as empty strings.
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_texts(batch["text"], BATCH_BYTES):
                yield _count_terms(batch[rows])

    configure_arrow_batch_size(docs.sparkSession)
    input_cols = (
        coalesce(col(c).cast("string"), lit("")).alias(c) for c in (*GROUP_KEY, "text")
    )
    sums = (F.sum(name).alias(name) for name in ("n_uses", "n_documents"))
    return (
        docs.select(*input_cols)
        .mapInArrow(count_batches, _TERM_COUNTS_SCHEMA)
        .groupBy(*GROUP_KEY, "term")
        .agg(*sums)
    )


def compute_term_distributions(
    docs: DataFrame, smoothing: SmoothingConfig = SmoothingConfig()
) -> TermDistributions:
    """Compute the term distribution of every group in `docs`, including groups with no terms."""
    counts = materialize(compute_term_counts(docs))
    vocabulary = materialize(
        counts.groupBy("lang", "term")
        .agg(
            F.sum("n_uses").alias("lang_uses"),
            F.sum("n_documents").alias("n_documents"),
        )
        .filter(col("n_documents") >= smoothing.min_documents)
        .drop("n_documents")
    )
    vocab_counts = materialize(
        join_skewed(counts.drop("n_documents"), vocabulary, ["lang", "term"])
    )

    lang_totals = vocabulary.groupBy("lang").agg(
        count("*").alias("n_terms"), F.sum("lang_uses").alias("lang_total")
    )
    group_totals = vocab_counts.groupBy(*GROUP_KEY).agg(
        count("*").alias("n_postings"), F.sum("n_uses").alias("total")
    )
    key_cols = (
        coalesce(col(name).cast("string"), lit("")).alias(name) for name in GROUP_KEY
    )
    groups = materialize(
        join_skewed(
            docs.select(*key_cols).distinct().join(group_totals, GROUP_KEY, "left"),
            lang_totals,
            "lang",
            "left",
        )
        .fillna(0)
        .withColumn("baseline", smoothing.mass(lit(0), col("total")))
    )
    postings = join_skewed(vocab_counts, groups, GROUP_KEY).select(
        *GROUP_KEY,
        "term",
        smoothing.mass(col("n_uses"), col("total")).alias("mass"),
        smoothing.mass(col("lang_uses"), col("lang_total")).alias("lang_mass"),
    )
    return TermDistributions(
        groups.select(*GROUP_KEY, "n_terms", "n_postings", "baseline"), postings
    )


def _build_tiles(distributions: TermDistributions) -> DataFrame:
    """Return each tile's postings, plus a baseline row with a null term for each of its groups."""
    groups = distributions.groups
    block_counts = groups.groupBy("lang").agg(
        ceil(count("*") / BLOCK_SOURCES).alias("n_blocks")
    )
    groups = join_skewed(groups, block_counts, "lang").withColumn(
        "block", _hash_bucket("source", "n_blocks")
    )
    shard_counts = (
        groups.groupBy("lang", "block")
        .agg(F.sum("n_postings").alias("n_postings"))
        .groupBy("lang")
        .agg((floor(F.max("n_postings") / SHARD_POSTINGS) + 1).alias("n_shards"))
    )
    groups = materialize(join_skewed(groups, shard_counts, "lang"))
    baselines = groups.withColumn("mass", col("baseline")).withColumn(
        "shard", _explode_buckets("n_shards")
    )
    postings = join_skewed(distributions.postings.drop("lang_mass"), groups, GROUP_KEY)
    return (
        postings.withColumn("shard", _hash_bucket("term", "n_shards"))
        .unionByName(baselines, allowMissingColumns=True)
        .withColumn("partner", _explode_buckets("n_blocks"))
        .withColumn("low_block", least("block", "partner"))
        .withColumn("high_block", greatest("block", "partner"))
        .select(*_TILE_KEY, "n_terms", "block", "source", "term", "mass")
    )


def _hash_bucket(name: str, n_buckets_col: str) -> Column:
    return pmod(xxhash64(name), n_buckets_col)


def _explode_buckets(n_buckets_col: str) -> Column:
    return explode(sequence(lit(0), col(n_buckets_col) - 1))


def _block(tile: pa.Table, number: int) -> tuple[pa.ChunkedArray, SparseRows]:
    block = tile.filter(pc.field("block") == number)
    groups = block.filter(pc.field("term").is_null())
    postings = block.drop_null()
    row_indices = pc.index_in(postings["source"], groups["source"].combine_chunks())
    columns = (row_indices, postings["term"], postings["mass"], groups["mass"])
    return groups["source"], SparseRows(*(column.to_numpy() for column in columns))


def _compare_blocks(tile: pa.Table) -> pa.Table:
    """Compute one shard's partial distances between two blocks' sources, in both directions."""
    lang, shard, low_block, high_block, n_terms = (
        tile[name][0].as_py() for name in (*_TILE_KEY, "n_terms")
    )
    terms = tile["term"].combine_chunks().dictionary_encode()
    tile = tile.drop_columns("term").append_column("term", terms.indices)
    (left_sources, left_matrix), (right_sources, right_matrix) = _block(
        tile, low_block
    ), _block(tile, high_block)
    distances = compute_excess_distances(
        left_matrix, right_matrix, len(terms.dictionary)
    )
    if shard == 0:
        distances += n_terms * np.abs(
            left_matrix.baselines[:, None] - right_matrix.baselines
        )
    rows, cols = (
        np.triu_indices(len(left_sources), 1)
        if low_block == high_block
        else np.nonzero(np.ones_like(distances))
    )
    left = left_sources.take(rows).combine_chunks()
    right = right_sources.take(cols).combine_chunks()
    return pa.table(
        {
            "lang": pa.repeat(lang, 2 * len(rows)),
            "source": pa.concat_arrays([left, right]),
            "item": pa.concat_arrays([right, left]),
            "value": np.tile(distances[rows, cols], 2),
        }
    )


def _rank_items(items: DataFrame) -> DataFrame:
    rank_window = Window.partitionBy(*GROUP_KEY).orderBy(desc("value"), "item")
    return items.withColumn("rank", row_number().over(rank_window))


def compute_source_distances(distributions: TermDistributions) -> DataFrame:
    """Compute and `rank` each group's distance to every other source (`item`) in its language.

    `value` is the L1 distance over the whole vocabulary: 0 for identical distributions, and about
    twice the scale for disjoint ones.
    """
    tiles = _build_tiles(distributions)
    return _rank_items(
        tiles.repartition(get_shuffle_partitions(tiles.sparkSession), *_TILE_KEY)
        .groupBy(*_TILE_KEY)
        .applyInArrow(_compare_blocks, _PARTIAL_SUMS_SCHEMA)
        .groupBy(*GROUP_KEY, "item")
        .agg(F.sum("value").alias("value"))
    )


def top_distinctive_terms(
    distributions: TermDistributions, limit: int = 50
) -> DataFrame:
    """Return each group's `limit` most overrepresented terms, as `item`.

    `value` is the term's mass in the group minus its mass in the language. Each task keeps only its
    local top-k, so no group is shuffled in full.
    """
    excess = (col("mass") - col("lang_mass")).alias("value")
    terms = distributions.postings.select(*GROUP_KEY, col("term").alias("item"), excess)
    return _rank_items(terms.filter("value > 0")).filter(col("rank") <= limit)


def audit_sources(
    docs: DataFrame, smoothing: SmoothingConfig = SmoothingConfig(), n_terms: int = 50
) -> DataFrame:
    """Union `compute_source_distances` (`part` "pair") and `top_distinctive_terms` (`part` "term").

    A null text, language or source is treated as an empty string. Duplicate rows count as separate
    documents, texts are never truncated, and other columns are ignored. Ties are broken by the
    UTF-8 bytes of `item`. If the vocabulary is empty, all distances are 0. An empty table returns
    no rows.
    """

    def build_report() -> DataFrame:
        distributions = compute_term_distributions(docs, smoothing)
        pairs = compute_source_distances(distributions).withColumn("part", lit("pair"))
        terms = top_distinctive_terms(distributions, n_terms).withColumn(
            "part", lit("term")
        )
        return pairs.unionByName(terms).select(
            *GROUP_KEY, "part", "item", "value", "rank"
        )

    return materialize_and_cleanup(docs.sparkSession, build_report)
