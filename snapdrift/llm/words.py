"""Vectorized, byte-level word splitting that avoids creating a Python object per word."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from snapdrift.llm.batches import (
    lengths_to_offsets,
    segment_ids,
    segment_positions,
    to_python_strings,
)


def byte_class(pattern: bytes) -> bytes:
    """Build a `bytes.translate` table that maps matching bytes to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


# Word character classes. All of them treat every non-ASCII character as part of a word.
NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
LETTERS = byte_class(rb"[A-Za-z\x80-\xFF]")
LETTERS_AND_DIGITS = byte_class(rb"[0-9A-Za-z\x80-\xFF]")


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch. Text `i` consists of `ids[bounds[i]:bounds[i + 1]]`."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray
    data: bytes
    text_offsets: np.ndarray
    word_offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def character_spans(self, text_idx: int, spans: np.ndarray) -> np.ndarray:
        """Convert one text's [start, end) word index spans to code point offsets."""
        start, end = self.text_offsets[text_idx : text_idx + 2]
        byte_to_char = lengths_to_offsets(
            np.frombuffer(self.data, np.uint8)[start:end] & 0xC0 != 0x80
        )
        start_word, end_word = (spans + self.bounds[text_idx]).T
        offsets = np.column_stack(
            [self.word_offsets[start_word, 0], self.word_offsets[end_word - 1, 1]]
        )
        return byte_to_char[offsets - start]


def concat_text_bytes(texts: pa.Array, ending: str = "") -> tuple[bytes, np.ndarray]:
    """Concatenate the texts, each followed by `ending`, and return the bytes and text offsets."""
    terminated = pc.binary_join_element_wise(texts.cast(pa.string()), "", ending)
    offsets = lengths_to_offsets(pc.binary_length(terminated).to_numpy())
    return terminated.buffers()[2][: offsets[-1]].to_pybytes(), offsets


def split_words(texts: pa.Array, alphabet: bytes, fold_case: bool) -> Words:
    """Split non-null texts into maximal runs of `alphabet` bytes. `fold_case` lowercases A-Z."""
    data, text_offsets = concat_text_bytes(texts, ending=" ")
    if fold_case:
        data = data.lower()
    is_word_byte = np.frombuffer(data.translate(alphabet), bool)
    word_offsets = np.flatnonzero(np.diff(is_word_byte, prepend=False)).reshape(-1, 2)
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets),
        pa.py_buffer(lengths_to_offsets(word_offsets[:, 1] - word_offsets[:, 0])),
        pa.py_buffer(np.frombuffer(data, np.uint8)[is_word_byte]),
    ).dictionary_encode()
    bounds = np.searchsorted(word_offsets[:, 0], text_offsets)
    ids = words.indices.to_numpy()
    return Words(words.dictionary, ids, bounds, data, text_offsets, word_offsets)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer for 64-bit integers."""
    values = values.astype(np.uint64)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def build_shingle_sets(words: Words, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of `width` words, as sorted 64-bit hashes.

    A shorter text yields a single shingle of all its words, and a text with no words yields none.
    """
    vocab = to_python_strings(words.vocabulary.cast(pa.large_binary()))
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
    )
    counts = words.counts
    # Zero-pad after each text so that a short text still fills a whole shingle.
    starts = lengths_to_offsets(counts + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[starts[segment_ids(counts)] + segment_positions(counts)] = word_hashes[
        words.ids
    ]
    hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(width):
        hashes = splitmix64(hashes + padded[shift : shift + len(hashes)])
    n_shingles = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    return [
        _sorted_distinct(hashes[start : start + n])
        for start, n in zip(starts, n_shingles)
    ]


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]
