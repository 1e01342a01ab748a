"""L1 distances between sparse rows, using Gustavson's (1978) row-wise accumulation.

A row stores explicit values for some terms and defaults to its baseline for all others. Its terms
are looked up in an inverted index of its peers, and each posting's contribution is added to that
peer's slot in a dense accumulator. The cost scales with the number of matching posting pairs, and
the pairs are discarded after each row.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from snapdrift.llm.batches import lengths_to_offsets, segment_positions


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix of (row, term, value) postings in COO format, with a baseline per row."""

    rows: np.ndarray
    terms: np.ndarray
    values: np.ndarray
    baselines: np.ndarray

    def by_row(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the terms and values of each row, in row order."""
        order = np.argsort(self.rows, kind="stable")
        offsets = lengths_to_offsets(
            np.bincount(self.rows, minlength=len(self.baselines))
        )
        for start, end in zip(offsets, offsets[1:]):
            yield self.terms[order[start:end]], self.values[order[start:end]]


class _InvertedIndex:
    """The postings of a sparse matrix, sorted by term."""

    def __init__(self, matrix: SparseRows, n_terms: int):
        order = np.argsort(matrix.terms, kind="stable")
        self.rows = matrix.rows[order]
        self.values = matrix.values[order]
        self.lengths = np.bincount(matrix.terms, minlength=n_terms)
        self.starts = lengths_to_offsets(self.lengths)

    def postings(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each term's posting count, and the concatenated posting rows and values."""
        lengths = self.lengths[terms]
        indices = np.repeat(self.starts[terms], lengths) + segment_positions(lengths)
        return lengths, self.rows[indices], self.values[indices]


def _excess_over_baselines(
    matrix: SparseRows, peer_baselines: np.ndarray
) -> np.ndarray:
    """Return each row's excess distance to each peer baseline, summed over the row's own terms."""
    excess = np.zeros((len(matrix.baselines), len(peer_baselines)), np.int64)
    for row, (_, values) in enumerate(matrix.by_row()):
        values = np.sort(values)
        prefix_sums = lengths_to_offsets(values)
        n_below = np.searchsorted(values, peer_baselines)
        distance = (
            prefix_sums[-1]
            - 2 * prefix_sums[n_below]
            + peer_baselines * (2 * n_below - len(values))
        )
        excess[row] = distance - len(values) * np.abs(
            matrix.baselines[row] - peer_baselines
        )
    return excess


def compute_excess_distances(
    matrix: SparseRows, peers: SparseRows, n_terms: int
) -> np.ndarray:
    """Return the L1 distance of each (row, peer) pair minus the L1 distance of their baselines.

    Terms missing from both sides contribute nothing, so results are additive across disjoint term
    sets. The first pass assumes that no terms are shared, which needs no index. The second pass
    corrects the contributions of the shared terms.
    """
    accumulators = _excess_over_baselines(matrix, peers.baselines)
    accumulators += _excess_over_baselines(peers, matrix.baselines).T
    index = _InvertedIndex(peers, n_terms)
    for accumulator, baseline, (terms, values) in zip(
        accumulators, matrix.baselines, matrix.by_row()
    ):
        lengths, peer_ids, peer_values = index.postings(terms)
        row_values = np.repeat(values, lengths)
        peer_baselines = peers.baselines[peer_ids]
        estimate = (
            np.abs(row_values - peer_baselines)
            + np.abs(baseline - peer_values)
            - np.abs(baseline - peer_baselines)
        )
        np.add.at(accumulator, peer_ids, np.abs(row_values - peer_values) - estimate)
    return accumulators
