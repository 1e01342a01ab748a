"""Shared helpers for token counting and encoding: tokenizer loading, chunking and word caching."""

import os
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from snapdrift.llm.batches import to_python_strings
from snapdrift.llm.words import NOT_SPACE, byte_class, concat_text_bytes

_LETTERS = byte_class(rb"[A-Za-z]")
# Punctuation that does not appear in contractions or special token names.
_PUNCTUATION = byte_class(rb'[.,:;!?"()#$%&*+=]')
# In UTF-8, every non-ASCII whitespace character has one of these as its second-to-last byte.
_UNICODE_SPACE_BYTES = byte_class(rb"[\x80\x81\x9a\xc2]")

MEMO_WORDS = 1_000_000
MAX_CACHED_WORD_CHARS = 32


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file. `folder` defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> str:
    """Read a tokenizer's JSON. It is shipped to the executors, so they do not need the file."""
    return Path(path).read_text(encoding="utf-8")


class Chunks(NamedTuple):
    """Dictionary-encoded text chunks. Text `i` consists of `ids[bounds[i]:bounds[i + 1]]`."""

    distinct: list[str]
    ids: np.ndarray
    bounds: np.ndarray


def split_chunks(texts: pa.Array) -> Chunks:
    """Split texts before each whitespace run, and between an ASCII letter and punctuation.

    Tokenizers that separate letters, punctuation and spaces never merge across these boundaries.
    """
    data, offsets = concat_text_bytes(texts)
    is_non_space, is_letter, is_punctuation, maybe_unicode_space = (
        np.frombuffer(data.translate(table), bool)
        for table in (NOT_SPACE, _LETTERS, _PUNCTUATION, _UNICODE_SPACE_BYTES)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        is_non_space[:-1] & ~is_non_space[1:] | is_letter[:-1] & is_punctuation[1:]
    )
    is_boundary[2:-1] &= ~maybe_unicode_space[:-2]
    is_boundary[offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    chunks = pa.LargeStringArray.from_buffers(
        len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), pa.py_buffer(data)
    )
    encoded = chunks.dictionary_encode()
    bounds = np.searchsorted(chunk_offsets, offsets)
    return Chunks(
        to_python_strings(encoded.dictionary), encoded.indices.to_numpy(), bounds
    )


class WordCache:
    """Memoizes a function's results for up to `MEMO_WORDS` short words.

    When full, it evicts the most recently added words, which tend to be the rarest.
    """

    def __init__(self, compute: Callable[[list[str]], list]):
        self._compute = compute
        self.known: dict = {}

    def look_up(self, words: list[str]) -> list:
        """Return the result for each word, computing all cache misses in a single call."""
        results = list(map(self.known.get, words))
        misses = [i for i, result in enumerate(results) if result is None]
        for i, result in zip(
            misses, self._compute([words[i] for i in misses]), strict=True
        ):
            results[i] = result
            if len(words[i]) <= MAX_CACHED_WORD_CHARS:
                self.known[words[i]] = result
        if len(self.known) > MEMO_WORDS:
            for _ in range(len(self.known) - MEMO_WORDS * 3 // 4):
                self.known.popitem()
        return results
