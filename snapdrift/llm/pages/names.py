"""Score elements by their `class`, `id` and `role`, using a model trained on labelled pages.

Each name is split into hashed tokens: the full name, its words, and their character n-grams. This
needs no fixed vocabulary, and compounds or foreign spellings share tokens with names seen in
training. Decision trees handle thousands of sparse features poorly, so a logistic regression
reduces them to one feature, which the trees combine with the element's structural features.
"""

import re
import zlib
from collections.abc import Iterator, Sequence

import numpy as np

from snapdrift.llm.batches import segment_ids

N_BUCKETS = 1 << 16
N_FOLDS = 4

_WORD = re.compile(r"[A-Z]?[^\W\dA-Z_]+|[A-Z]+(?![a-z])")


def split_name_words(names: str) -> list[str]:
    """Split names into lowercase words at delimiters and camelCase boundaries."""
    return [word.lower() for word in _WORD.findall(names)]


def _tokenize_names(names: str) -> Iterator[str]:
    for name in names.split():
        words = split_name_words(name)
        yield from (name[0] + "-".join(words), "=" + "-".join(words))
        for word in words:
            padded = f"<{word}>"
            yield from (padded, name[0] + padded)
            yield from (
                padded[i : i + n] for n in (3, 4) for i in range(len(padded) - n + 1)
            )


class TokenMatrix:
    """A sparse matrix of hashed name tokens, with one length-normalized row per element."""

    def __init__(self, names: Sequence[str]):
        buckets_by_name = {
            name: [
                zlib.crc32(token.encode()) % N_BUCKETS
                for token in _tokenize_names(name)
            ]
            for name in set(names)
        }
        lengths = np.array([len(buckets_by_name[name]) for name in names], np.int64)
        self.n_rows = len(names)
        self._rows = segment_ids(lengths)
        self._buckets = np.array(
            [bucket for name in names for bucket in buckets_by_name[name]], np.int64
        )
        self._values = lengths[self._rows] ** -0.5

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by per-bucket weights. Elements without a name score 0."""
        return np.bincount(
            self._rows, weights[self._buckets] * self._values, self.n_rows
        )

    def _fit(self, labels: np.ndarray, train_mask: np.ndarray) -> np.ndarray:
        """Fit L2-regularized logistic regression weights with AdaGrad."""
        weights = np.zeros(N_BUCKETS)
        squared_gradient_sum = np.ones(N_BUCKETS)
        for _ in range(40):
            errors = ((1 + np.tanh(self.scores(weights) / 2)) / 2 - labels) * train_mask
            gradient = np.bincount(
                self._buckets, errors[self._rows] * self._values, N_BUCKETS
            )
            gradient = gradient + weights / 2
            squared_gradient_sum += gradient**2
            weights -= gradient / np.sqrt(squared_gradient_sum)
        return weights

    def fit(
        self, labels: np.ndarray, page_keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the weights averaged over folds and each row's out-of-fold score.

        Folds are grouped by page, so trees trained on these scores rely on a name only to the
        extent that it generalizes to unseen sites.
        """
        fold = page_keys % N_FOLDS
        fold_weights = [
            self._fit(labels, fold != held_out) for held_out in range(N_FOLDS)
        ]
        return np.mean(fold_weights, axis=0), np.choose(
            fold, [self.scores(w) for w in fold_weights]
        )
