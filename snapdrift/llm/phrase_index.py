"""A positional inverted index with phrase and proximity search.

The index is partitioned by document: each row is a shard covering a few megabytes of text, and
stores its documents, its terms and each term's sorted positions. This spreads the postings of
frequent words across all shards, and neither indexing nor searching shuffles them.

A word is a run of digits, ASCII letters (case-insensitive) and non-ASCII characters.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    inline,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    transform,
    translate,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from snapdrift.llm.batches import (
    lengths_to_offsets,
    list_array,
    segment_ids,
    segment_positions,
    slice_by_size,
    struct_array,
    slice_texts,
    configure_arrow_batch_size,
)
from snapdrift.llm.rows import text_key
from snapdrift.llm.words import LETTERS_AND_DIGITS, split_words
from snapdrift.operators.joins import union_all
from snapdrift.sources.scratch import materialize

SHARD_BYTES = 4 << 20
BLOCK_WORDS = 2_000_000
PASSAGE_WINDOWS = 500
CANDIDATE_BATCH_SIZE = 1_000_000

# Rows are large, so Parquet must check the row group size after every row.
_INDEX_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.enable.dictionary": False,
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}


def index_terms(text: Column | str) -> Column:
    """Tokenize text into normalized index terms. Returns null for null text."""
    lowered = translate(
        text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    return regexp_extract_all(lowered, lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), 0)


def _build_shard(docs: pa.RecordBatch) -> pa.RecordBatch:
    words = split_words(docs["text"].fill_null(""), LETTERS_AND_DIGITS, fold_case=True)
    postings = np.sort(words.ids.astype(np.int64) << 32 | np.arange(len(words.ids)))
    columns = {
        "documents": struct_array(
            doc_id=docs["doc_id"], text_key=docs["text_key"], n_words=words.counts
        ),
        "terms": words.vocabulary,
        "positions": list_array(
            lengths_to_offsets(np.bincount(words.ids)), postings.astype(np.int32)
        ),
    }
    return pa.record_batch(
        {key: list_array([0, len(values)], values) for key, values in columns.items()}
    )


def write_phrase_index(
    docs: DataFrame, path: str, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Index every word in `docs`, write the index to a new table at `path`, and return it.

    Positions are numbered consecutively across the documents in a shard. Null and empty texts are
    recorded with zero words, duplicate rows are preserved, and extra columns are ignored.
    """
    configure_arrow_batch_size(docs.sparkSession)
    id_type = docs.select("doc_id").dtypes[0][1]
    schema = StructType.fromDDL(
        f"documents array<struct<doc_id: {id_type}, text_key: binary, n_words: long>>,"
        "terms array<string>, positions array<array<int>>"
    )
    arrow_schema = to_arrow_schema(schema)

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_texts(batch["text"], shard_bytes):
                yield _build_shard(batch[rows]).cast(arrow_schema)

    keyed_df = docs.select(
        "doc_id", text_key().alias("text_key"), col("text").cast("string")
    )
    keyed_df.mapInArrow(build_shards, schema).write.options(
        **_INDEX_WRITE_OPTIONS
    ).parquet(path)
    return docs.sparkSession.read.schema(schema).parquet(path)


def get_indexed_documents(index: DataFrame) -> DataFrame:
    """Return the `doc_id`, `text_key` and `n_words` of every indexed row."""
    return index.select(inline("documents"))


@dataclass(frozen=True)
class _ShardSearch:
    """Searches one shard for a block of phrases. Postings are packed as `term_id << 32 | position`."""

    postings: np.ndarray
    term_bounds: np.ndarray
    doc_bounds: np.ndarray
    phrase_terms: np.ndarray
    phrase_starts: np.ndarray
    phrase_lengths: np.ndarray
    slop: int

    def _next(self, terms: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Return each term's first position >= `position`, or a value past the shard if none."""
        idx = np.searchsorted(self.postings, (terms << 32) + position)
        return self.postings[idx] - (terms << 32)

    def _previous(self, terms: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Return each term's last position < `position`, or a large negative value if none."""
        idx = np.searchsorted(self.postings, (terms << 32) + position)
        return np.where(idx > 0, self.postings[idx - 1], -1 << 32) - (terms << 32)

    def matches(self) -> Iterator[np.ndarray]:
        """Yield arrays of (document, phrase, start, end) rows, with document-relative positions."""
        starts = self.phrase_starts
        lengths = self.phrase_lengths
        # Terms missing from the shard have ID -1, which maps to the appended frequency of 0.
        frequency = np.append(np.diff(self.term_bounds), 0)[
            np.append(self.phrase_terms, -1)
        ]
        phrase_bounds = np.column_stack([starts, starts + lengths]).ravel()
        n_candidates = np.minimum.reduceat(frequency, phrase_bounds)[::2]
        candidate_phrases = np.flatnonzero(n_candidates)
        for rows in slice_by_size(
            n_candidates[candidate_phrases], CANDIDATE_BATCH_SIZE
        ):
            phrase, anchor, offset = self._intersect(candidate_phrases[rows], frequency)
            start = anchor - offset
            end = anchor - offset + lengths[phrase]
            if self.slop:
                start, end = self._tightest_spans(phrase, anchor, offset)
            doc = np.searchsorted(self.doc_bounds, anchor, "right") - 1
            doc_start = self.doc_bounds[doc]
            is_valid = (doc_start <= start) & (end <= self.doc_bounds[doc + 1])
            is_valid &= end - start <= lengths[phrase] + self.slop
            yield np.column_stack([doc, phrase, start - doc_start, end - doc_start])[
                is_valid
            ]

    def _intersect(
        self, phrases: np.ndarray, frequency: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Intersect postings by anchoring on each phrase's rarest term, then probing rarest first."""
        starts = self.phrase_starts[phrases]
        lengths = self.phrase_lengths[phrases]
        term_phrase_idx = segment_ids(lengths)
        offsets = segment_positions(lengths)
        offsets = offsets[
            np.lexsort((frequency[starts[term_phrase_idx] + offsets], term_phrase_idx))
        ]
        terms = self.phrase_terms[starts[term_phrase_idx] + offsets]
        rarest_idx = lengths_to_offsets(lengths)[:-1]

        n_anchors = np.diff(self.term_bounds)[terms[rarest_idx]]
        phrase_idx = segment_ids(n_anchors)
        anchor = self.postings[
            self.term_bounds[terms[rarest_idx]][phrase_idx]
            + segment_positions(n_anchors)
        ]
        anchor &= 0xFFFFFFFF
        for rank in range(1, lengths.max()):
            term_idx = rarest_idx[phrase_idx] + np.minimum(
                rank, lengths[phrase_idx] - 1
            )
            expected_pos = anchor + offsets[term_idx] - offsets[rarest_idx[phrase_idx]]
            is_match = (
                self._next(terms[term_idx], expected_pos - self.slop)
                <= expected_pos + self.slop
            )
            phrase_idx = phrase_idx[is_match]
            anchor = anchor[is_match]
        return phrases[phrase_idx], anchor, offsets[rarest_idx[phrase_idx]]

    def _tightest_spans(
        self, phrase: np.ndarray, anchor: np.ndarray, offset: np.ndarray
    ):
        """Return the shortest span around each anchor that contains its phrase's terms in order."""
        term_idx = self.phrase_starts[phrase] + offset
        lengths = self.phrase_lengths[phrase]
        start, end = anchor.copy(), anchor + 1
        for step in range(1, lengths.max(initial=0)):
            has_left = step <= offset
            has_right = offset + step < lengths
            prev_pos = self._previous(
                self.phrase_terms[term_idx[has_left] - step], start[has_left]
            )
            next_pos = self._next(
                self.phrase_terms[term_idx[has_right] + step], end[has_right]
            )
            start[has_left] = np.maximum(prev_pos, -1)
            end[has_right] = np.minimum(next_pos, self.doc_bounds[-1]) + 1
        return start, end


def _split_into_passages(phrases: DataFrame, window: int) -> DataFrame:
    """Split long phrases into overlapping passages of at most `PASSAGE_WINDOWS` windows."""
    last_start = greatest(size("terms") - window + 1, lit(1))
    passages = transform(
        sequence(lit(1), last_start, lit(PASSAGE_WINDOWS)),
        lambda start: F.slice("terms", start, PASSAGE_WINDOWS + window - 1),
    )
    return phrases.select("query_id", explode(passages).alias("terms"))


def _collect_phrase_block(phrases: DataFrame) -> dict:
    """Collect phrases as slices of one flat array, dictionary-encoding terms and query IDs."""
    table = phrases.toArrow()
    terms = table["terms"].combine_chunks()
    encoded_terms = terms.flatten().fill_null("").dictionary_encode()
    encoded_queries = (
        table["query_id"].combine_chunks().dictionary_encode(null_encoding="encode")
    )
    lengths = pc.list_value_length(terms).to_numpy()
    return {
        "vocabulary": encoded_terms.dictionary,
        "terms": encoded_terms.indices.to_numpy(),
        "starts": lengths_to_offsets(lengths)[:-1],
        "lengths": lengths,
        "query_ids": encoded_queries.dictionary,
        "queries": encoded_queries.indices.to_numpy(),
    }


def _expand_to_windows(block: dict, window: int) -> dict:
    """Expand phrases into sliding windows over the same term array, deduplicated per query."""
    n_windows = np.maximum(block["lengths"] - window + 1, 1)
    phrase_idx = segment_ids(n_windows)
    starts = block["starts"][phrase_idx] + segment_positions(n_windows)
    lengths = np.minimum(block["lengths"], window)[phrase_idx]
    queries = block["queries"][phrase_idx]
    # Windows share a group ID as long as their query and all terms compared so far are equal.
    group_ids = queries
    for shift in range(lengths.max(initial=0)):
        term = np.where(
            shift < lengths, block["terms"].take(starts + shift, mode="clip") + 1, 0
        )
        group_ids = pc.dictionary_encode(
            group_ids.astype(np.int64) << 32 | term
        ).indices.to_numpy()
    unique_idx = np.unique(group_ids, return_index=True)[1]
    return {
        **block,
        "starts": starts[unique_idx],
        "lengths": lengths[unique_idx],
        "queries": queries[unique_idx],
    }


def _search_shard(shard: pa.RecordBatch, block: dict, slop: int) -> pa.RecordBatch:
    documents, terms, positions = (shard[key].flatten() for key in shard.schema.names)
    frequencies = pc.list_value_length(positions).to_numpy()
    postings = segment_ids(frequencies) << 32 | positions.flatten().to_numpy()
    term_ids = pc.index_in(block["vocabulary"], terms).fill_null(-1).to_numpy()
    search = _ShardSearch(
        postings=np.append(postings, len(terms) << 32),
        term_bounds=lengths_to_offsets(frequencies),
        doc_bounds=lengths_to_offsets(documents.field("n_words").to_numpy()),
        phrase_terms=term_ids[block["terms"]].astype(np.int64),
        phrase_starts=block["starts"],
        phrase_lengths=block["lengths"],
        slop=slop,
    )
    matches = np.concatenate([np.empty((0, 4), np.int64), *search.matches()])
    matches[:, 1] = block["queries"][matches[:, 1]]
    doc, query, start, end = np.unique(matches, axis=0).T
    group_starts = np.flatnonzero(np.diff(doc, prepend=-1) | np.diff(query, prepend=-1))
    return pa.record_batch(
        {
            "doc_id": documents.field("doc_id").take(doc[group_starts]),
            "text_key": documents.field("text_key").take(doc[group_starts]),
            "query_id": block["query_ids"].take(query[group_starts]),
            "spans": list_array(
                np.append(group_starts, len(doc)), struct_array(start=start, end=end)
            ),
        }
    )


def _search_block(
    index: DataFrame, phrases: DataFrame, slop: int, window: int | None
) -> DataFrame:
    id_type = get_indexed_documents(index).dtypes[0][1]
    query_type = phrases.dtypes[0][1]
    schema = StructType.fromDDL(
        f"doc_id {id_type}, text_key binary, query_id {query_type},"
        "spans array<struct<start: int, end: int>>"
    )
    arrow_schema = to_arrow_schema(schema)
    block = _collect_phrase_block(phrases)
    sc = index.sparkSession.sparkContext
    broadcast_block = sc.broadcast(
        _expand_to_windows(block, window) if window else block
    )

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                yield _search_shard(
                    batch.slice(row, 1), broadcast_block.value, slop
                ).cast(arrow_schema)

    matches_df = materialize(
        index.select("documents", "terms", "positions").mapInArrow(
            search_shards, schema
        )
    )
    broadcast_block.destroy()
    return matches_df


def search_phrases(
    index: DataFrame,
    phrases: DataFrame,
    slop: int = 0,
    window: int | None = None,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Search the index for phrases, given as rows of `query_id` and `terms` (from `index_terms`).

    Returns one row per matching document and query, with `doc_id`, `text_key`, `query_id` and
    `spans`. The spans list every occurrence of the query's phrases as word positions, end
    exclusive. With `slop`, terms must still appear in order, but up to `slop` other words may occur
    between them; each occurrence of the rarest term then yields its shortest span. With `window`,
    longer phrases are searched as sliding windows of that many terms. Empty phrases match nothing.

    The number of phrases is unbounded. They are broadcast in blocks of about `block_words` words,
    and the index is scanned once per block. Windows share a term array, so they need no additional
    blocks. A query whose phrases or windows span multiple blocks may produce a row from each block.
    """
    configure_arrow_batch_size(index.sparkSession)
    phrases = phrases.select("query_id", "terms").where(size("terms") > 0)
    phrases = materialize(
        (_split_into_passages(phrases, window) if window else phrases).distinct()
    )
    n_words = phrases.agg(F.sum(size("terms"))).first()[0] or 1
    n_blocks = math.ceil(n_words / block_words)
    block_id = pmod(xxhash64("query_id", "terms"), lit(n_blocks))
    blocks = (phrases.where(block_id == i) for i in range(n_blocks))
    return union_all(_search_block(index, block, slop, window) for block in blocks)
