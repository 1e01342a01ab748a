"""Character n-gram models of words, with counts stored in a fixed-size hash table.

Each word is lowercased and terminated by a boundary symbol, and no n-gram extends back past the
preceding boundary. A word's likelihood is therefore independent of its neighbours, and is computed
once per batch regardless of how often the word occurs.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from snapdrift.llm.batches import lengths_to_offsets, segment_ids, segment_sums
from snapdrift.llm.words import concat_text_bytes

BOUNDARY = 0
# The base distribution is uniform over an alphabet of this size.
ALPHABET_SIZE = 1 << 12
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class EncodedWords:
    """The concatenated symbols of several words. Word `i` is `symbols[bounds[i]:bounds[i + 1]]`."""

    symbols: np.ndarray
    bounds: np.ndarray
    n_letters: np.ndarray


def encode_words(words: pa.Array) -> EncodedWords:
    """Encode space-free words as symbols. Anything but a letter or combining mark is a boundary."""
    code_points = np.frombuffer(
        concat_text_bytes(words, ending=" ")[0].decode().encode("utf-32-le"), "<u4"
    )
    symbol_lookup = np.zeros(code_points.max(initial=0) + 1, np.uint32)
    is_letter = np.zeros(len(symbol_lookup), bool)
    for code_point in np.flatnonzero(np.bincount(code_points)).tolist():
        category = unicodedata.category(chr(code_point))[0]
        is_letter[code_point] = category == "L"
        symbol_lookup[code_point] = (
            ord(chr(code_point).lower()[0]) if category in "LM" else BOUNDARY
        )
    symbols = symbol_lookup[code_points]
    offsets = np.append(0, np.flatnonzero(code_points == ord(" ")) + 1)
    keep_mask = (symbols != BOUNDARY) | (np.roll(symbols, 1) != BOUNDARY)
    n_letters = segment_sums(is_letter[code_points], offsets)
    return EncodedWords(
        symbols[keep_mask], lengths_to_offsets(keep_mask)[offsets], n_letters
    )


@dataclass(frozen=True)
class NGramConfig:
    """Settings for n-grams of up to `order` symbols, hashed to `bucket_bits` bits.

    Each context's prediction is smoothed towards that of the next shorter context, which is
    weighted as `concentration` pseudo-counts (MacKay and Peto, 1995).
    """

    order: int = 5
    bucket_bits: int = 18
    concentration: float = 10.0

    @property
    def n_buckets(self) -> int:
        return 1 << self.bucket_bits

    def _buckets(self, symbols: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per length, the bucket of the n-gram ending at each symbol and a validity mask."""
        hashes = np.zeros(len(symbols), np.uint64)
        is_valid = np.ones(len(symbols), bool)
        for length in range(1, self.order + 1):
            # The last symbol is a boundary, so rolling puts a boundary before the first word.
            hashes = (np.roll(hashes ^ (hashes >> 29), 1) + symbols + 1) * _GOLDEN_RATIO
            if length > 2:
                is_valid = is_valid & (np.roll(symbols, length - 2) != BOUNDARY)
            yield (hashes >> (64 - self.bucket_bits)).view(np.int64), is_valid

    def count(self, words: EncodedWords, word_counts: np.ndarray) -> np.ndarray:
        """Return n-gram counts per bucket, then the total symbol count, weighted by `word_counts`."""
        weights = word_counts[segment_ids(np.diff(words.bounds))]
        counts = sum(
            np.bincount(buckets, weights * is_valid, self.n_buckets).astype(np.int64)
            for buckets, is_valid in self._buckets(words.symbols)
        )
        return np.append(counts, weights.sum())

    def log_likelihoods(self, words: EncodedWords, counts: np.ndarray) -> np.ndarray:
        """Return the log-likelihood per language and word, given each language's `count` output."""
        buckets_by_length = list(self._buckets(words.symbols))
        word_ids = segment_ids(np.diff(words.bounds))
        result = np.empty((len(counts), len(words.n_letters)), np.float32)
        for lang_index, lang_counts in enumerate(counts):
            probs = np.full(len(word_ids), 1 / ALPHABET_SIZE, np.float32)
            context_counts = lang_counts[self.n_buckets]
            for buckets, is_valid in buckets_by_length:
                # Only a hash collision can make an n-gram appear more frequent than its context.
                context_counts = context_counts * is_valid
                ngram_counts = np.minimum(lang_counts[buckets], context_counts)
                probs = (ngram_counts + self.concentration * probs) / (
                    context_counts + self.concentration
                )
                context_counts = np.roll(ngram_counts, 1)
            log_probs = np.log(np.maximum(probs, np.finfo(np.float32).tiny))
            result[lang_index] = np.bincount(word_ids, log_probs, len(words.n_letters))
        return result
