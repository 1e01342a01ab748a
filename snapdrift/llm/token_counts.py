"""Byte-pair encoding (BPE) token counts, computed without materializing token IDs.

The symbols of a word form a linked list, and a heap holds the adjacent pairs that can be merged.
Each merge removes one symbol, so the token count is the number of bytes minus the number of merges.
"""

import json
import re
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length
from tokenizers import pre_tokenizers

from snapdrift.functions.columns import or_zero
from snapdrift.llm.batches import cache_per_worker, segment_sums, make_text_udf
from snapdrift.llm.tokenizing import WordCache, read_tokenizer, split_chunks


def count_merges(word: str, ranks: dict[tuple[str, str], int]) -> int:
    """Count the BPE merges in a word, applying the lowest-rank pair first, leftmost on ties."""
    # The trailing empty string is a sentinel for both the right end and, at index -1, the left end.
    symbols = [*word, ""]
    prev_pos = list(range(-1, len(word)))
    next_pos = list(range(1, len(word) + 2))
    heap = [
        (ranks[pair], pos) for pos, pair in enumerate(pairwise(word)) if pair in ranks
    ]
    heapify(heap)
    n_merges = 0
    while heap:
        rank, pos = heappop(heap)
        right = next_pos[pos]
        if ranks.get((symbols[pos], symbols[right])) != rank:
            continue
        symbols[pos] = merged = symbols[pos] + symbols[right]
        symbols[right] = ""
        next_pos[pos] = successor = next_pos[right]
        prev_pos[successor] = pos
        n_merges += 1
        if (rank := ranks.get((symbols[prev_pos[pos]], merged))) is not None:
            heappush(heap, (rank, prev_pos[pos]))
        if (rank := ranks.get((merged, symbols[successor]))) is not None:
            heappush(heap, (rank, pos))
    return n_merges


def load_merge_rules(path: str) -> dict:
    """Load a tokenizer's merges and special tokens. Raise if other settings would affect counts."""
    spec = json.loads(read_tokenizer(path))
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    added_tokens = spec["added_tokens"]
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    special_tokens = [token["content"] for token in added_tokens]
    is_supported = (
        (model["type"], pre_tokenizer.get("type"), spec["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(model.get(option) for option in model_options)
        and not any(
            token[key]
            for token in added_tokens
            for key in ("single_word", "lstrip", "rstrip")
        )
        and all(
            len(split_chunks(pa.array([f"a{special}"])).ids) == 1
            for special in special_tokens
        )
    )
    if not is_supported:
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
    merges = [
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    ]
    return {"merges": merges, "specials": special_tokens}


class TokenCounter:
    """Counts tokens in texts, caching the counts of previously seen words."""

    def __init__(self, rules: dict):
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(rules["merges"])}
        special_tokens = sorted(rules["specials"], key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        # Use the library's pre-tokenizer: which characters are letters varies by Unicode version.
        self._split = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
        self._counts = WordCache(lambda chunks: list(map(self._count_chunk, chunks)))

    def _count_chunk(self, chunk: str) -> int:
        parts = self._special.split(chunk)
        words = (word for part in parts for word, _ in self._split(part))
        return (
            sum(len(word) - count_merges(word, self._ranks) for word in words)
            + len(parts)
            - 1
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text. Each special token counts as one."""
        chunks = split_chunks(texts)
        counts = np.array(self._counts.look_up(chunks.distinct), np.int64)
        return segment_sums(counts[chunks.ids], chunks.bounds)


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add each text's UTF-8 size (`n_bytes`) and byte-level BPE token count (`n_tokens`).

    No BOS or EOS token is added, and texts are never truncated. A null or empty text gets 0 in both
    columns. Duplicate rows get identical counts, and existing columns with the same names are
    overwritten. An empty input produces an empty output.
    """
    get_counter = cache_per_worker(
        docs.sparkSession, load_merge_rules(tokenizer_path), TokenCounter
    )

    def merge_and_count(texts: pa.Array) -> pa.Array:
        return pa.array(get_counter().count(texts))

    return docs.withColumns(
        {
            "n_bytes": or_zero(octet_length("text")).cast("long"),
            "n_tokens": make_text_udf(merge_and_count, pa.int64())("text"),
        }
    )
