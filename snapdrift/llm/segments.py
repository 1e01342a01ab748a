"""The Ruzzo-Tompa (1999) algorithm for finding all maximal-scoring segments in linear time."""

from typing import NamedTuple

import numpy as np


class _Segment(NamedTuple):
    start: int
    end: int
    total_before: float
    total_after: float
    lower: int


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return the start, exclusive end and score of each maximal segment, from left to right.

    The maximal segments are the highest-scoring segment and, recursively, those to its left and
    right. If two nested segments tie, the inner one is chosen. Only positive scores can start or
    end a segment, so the scan skips all others.
    """
    prefix_sums = np.concatenate([[0.0], np.cumsum(scores)])
    positive_idx = np.flatnonzero(scores > 0)
    steps = zip(
        positive_idx.tolist(),
        prefix_sums[positive_idx].tolist(),
        prefix_sums[positive_idx + 1].tolist(),
    )
    segments: list[_Segment] = []
    for pos, total_before, total_after in steps:
        start, lower_idx = pos, len(segments) - 1
        while True:
            # Each segment links to the last one with a lower starting prefix sum, which keeps the
            # search linear.
            while lower_idx >= 0 and segments[lower_idx].total_before >= total_before:
                lower_idx = segments[lower_idx].lower
            if lower_idx < 0 or segments[lower_idx].total_after >= total_after:
                break
            merged = segments[lower_idx]
            del segments[lower_idx:]
            start = merged.start
            total_before = merged.total_before
            lower_idx = merged.lower
        segments.append(_Segment(start, pos + 1, total_before, total_after, lower_idx))
    return [
        (seg.start, seg.end, seg.total_after - seg.total_before) for seg in segments
    ]
