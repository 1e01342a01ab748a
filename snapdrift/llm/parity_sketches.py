"""Parity sketches of shingle sets, which give a lower bound on the distance between two sets.

Each shingle flips one bit of the sketch, selected by its hash. Shared shingles cancel out, so the
Hamming distance between two sketches never exceeds the size of the sets' symmetric difference.

At similarity threshold `t`, a set of `n` shingles differs from any linked set by at most
`d = n * (1 - t) / t` shingles. If its sketch is split into blocks, then by the pigeonhole principle
any `d + 1` of them include one that is identical in the other sketch. This also allows prefix
filtering: under a global ordering of all blocks, the two sketches share a block among the first
`d + 1` of each, plus one more for every extra block that both add to their prefix.

This requires both sketches to be split the same way. Set sizes are therefore grouped into bands
between consecutive powers of two, and each set is sketched for every band that could contain a
match no larger than itself.
"""

from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from snapdrift.llm.batches import (
    lengths_to_offsets,
    list_array,
    segment_ids,
    segment_positions,
    struct_array,
    slice_texts,
)
from snapdrift.llm.words import NOT_SPACE, splitmix64, build_shingle_sets, split_words

BANDS_TYPE = pa.list_(pa.struct({"n_needed": pa.int32(), "keys": pa.list_(pa.int64())}))
LINKS_SCHEMA = (
    "leader long, node long, label long, other long, n_common long, n_union long"
)

Sizes = TypeVar("Sizes", np.ndarray, Column)


@dataclass(frozen=True)
class SimilarityRule:
    """Links two texts if the Jaccard similarity of their word shingles is at least `min_percent`."""

    shingle_words: int = 5
    min_percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "A shingle needs a word, and min_percent must be from 1 to 100."
            )

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the shingle set of each text."""
        word_batches = (
            split_words(texts[rows], NOT_SPACE, fold_case=True)
            for rows in slice_texts(texts)
        )
        return [
            shingles
            for words in word_batches
            for shingles in build_shingle_sets(words, self.shingle_words)
        ]

    def max_difference(self, size: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference between a set of this size and a linked set."""
        return size * (100 - self.min_percent) // self.min_percent

    @property
    def cost(self) -> int:
        """The slack consumed by each shingle that appears in only one of the two sets."""
        return 100 + self.min_percent

    def slack(self, size: Sizes, n_unshared: Sizes | int = 0) -> Sizes:
        """Return a set's mismatch budget after deducting `n_unshared` known mismatches.

        Two sets link if their combined slack covers the cost of their remaining difference.
        """
        return size * (100 - self.min_percent) - n_unshared * self.cost


def _size_band(size: np.ndarray) -> np.ndarray:
    """Return the band of each size, where band `b` covers the range [2^(b - 1), 2^b)."""
    return np.frexp(size)[1].astype(np.int64)


def compute_block_keys(
    shingle_sets: list[np.ndarray], rule: SimilarityRule, fine: bool
) -> pa.ListArray:
    """Return `n_needed` (that is, `d + 1`) and the sketch's block keys for each set and band.

    These sketches have one bit per possible 64-bit hash, so they are never materialized. A block's
    key is the XOR of the positions of its set bits and a seed derived from the block and band. A
    coarse sketch emits its `n_needed` fullest blocks, plus a number of extra blocks that is fixed
    per band. A `fine` sketch has more blocks and emits all non-empty ones, so that the caller can
    select the rarest.
    """
    sizes = np.array([len(shingles) for shingles in shingle_sets], np.int64)
    lowest_band = _size_band(-(-sizes * rule.min_percent // 100))
    n_bands = np.where(sizes > 0, _size_band(sizes) - lowest_band + 1, 0)
    set_idx = segment_ids(n_bands)
    band = lowest_band[set_idx] + segment_positions(n_bands)
    min_blocks = rule.max_difference(1 << band) + 1
    n_blocks = np.maximum(2 * min_blocks, 64) if fine else 3 * min_blocks // 2
    n_needed = np.minimum(rule.max_difference(sizes[set_idx]) + 1, min_blocks)

    hashes = np.concatenate(
        [np.empty(0, np.uint64), *(shingle_sets[i] for i in set_idx)]
    )
    sketch_idx = segment_ids(sizes[set_idx])
    block_idx = lengths_to_offsets(n_blocks)[sketch_idx] + (
        (hashes >> 33).astype(np.int64) * n_blocks[sketch_idx] >> 31
    )
    block_sketch_idx = segment_ids(n_blocks)
    block_pos = segment_positions(n_blocks)
    keys = splitmix64(band[block_sketch_idx] << 40 | block_pos)
    np.bitwise_xor.at(keys, block_idx, hashes)
    n_bits = np.bincount(block_idx, minlength=len(keys))

    n_nonempty = np.bincount(block_sketch_idx[n_bits > 0], minlength=len(n_blocks))
    n_emitted = (
        np.maximum(n_nonempty, n_needed) if fine else n_needed + min_blocks // 10
    )
    fullest_first = np.argsort((block_sketch_idx << 32) - n_bits, kind="stable")
    emitted_keys = keys[fullest_first[block_pos < n_emitted[block_sketch_idx]]].view(
        np.int64
    )
    bands = struct_array(
        n_needed=n_needed, keys=list_array(lengths_to_offsets(n_emitted), emitted_keys)
    )
    return list_array(lengths_to_offsets(n_bands), bands)


def build_folded_sketch(shingles: np.ndarray, n_words: int) -> np.ndarray:
    """Build a parity sketch of `n_words` 64-bit words."""
    bits = shingles % np.uint64(64 * n_words)
    sketch = np.zeros(n_words, np.uint64)
    np.bitwise_xor.at(sketch, bits >> 6, np.uint64(1) << (bits & 63))
    return sketch


def find_verified_links(
    tile: pa.Table,
    shingle_sets: list[np.ndarray],
    rule: SimilarityRule,
    merge: bool,
    n_left: int = 0,
) -> tuple[pa.Table, np.ndarray]:
    """Return the links (`LINKS_SCHEMA`) between rows whose `label` differs, and the updated labels.

    The tile must also have `leader`, `node`, `size` and `slack` columns. If `n_left` is set, only
    the first `n_left` rows are compared against the rest. The exact distance is computed only for
    pairs that pass the Hamming distance filter. With `merge`, each link merges the labels of its
    endpoints, so the links form a spanning forest.
    """
    nodes, sizes, slack = (tile[name].to_numpy() for name in ("node", "size", "slack"))
    labels = tile["label"].to_numpy().copy()
    # Eight bits per shingle keep the Hamming distance close to the exact distance.
    n_words = sum(map(len, shingle_sets)) // (8 * len(shingle_sets)) + 2
    sketches = np.stack(
        [build_folded_sketch(shingles, n_words) for shingles in shingle_sets], axis=1
    )
    links = []
    for left in range(n_left or len(shingle_sets)):
        start = max(n_left, left + 1)
        candidates = start + np.flatnonzero(labels[start:] != labels[left])
        max_distance = (slack[left] + slack) // rule.cost
        bit_diffs = np.bitwise_count(sketches.take(candidates, 1) ^ sketches[:, [left]])
        for right in candidates[
            bit_diffs.sum(axis=0, dtype=np.int64) <= max_distance[candidates]
        ].tolist():
            if labels[right] == labels[left]:
                continue
            distance = len(
                np.setxor1d(shingle_sets[left], shingle_sets[right], assume_unique=True)
            )
            if distance <= max_distance[right]:
                if merge:
                    labels[labels == labels[right]] = labels[left]
                links.append((left, right, distance))
    left, right, distance = np.array(links, np.int64).reshape(-1, 3).T
    n_unshared = (rule.slack(sizes) - slack) // rule.cost
    distance = distance + n_unshared[left] + n_unshared[right]
    n_common = (sizes[left] + sizes[right] - distance) // 2
    columns = {
        "leader": tile["leader"].take(left),
        "node": nodes[left],
        "label": labels[left],
    }
    columns |= {
        "other": nodes[right],
        "n_common": n_common,
        "n_union": n_common + distance,
    }
    return pa.table(columns), labels
