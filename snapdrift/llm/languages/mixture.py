"""Per-document language mixture models, with fitting vectorized over a batch.

Each word is drawn from one of its document's languages, with mixture weights estimated by
expectation-maximisation (EM). Languages are chosen by greedy forward selection: start with the most
likely one, then add the best candidate for as long as the log-likelihood gain exceeds a penalty
(after Lui, Lau and Baldwin, 2014). A document's result is independent of the rest of its batch.
"""

from dataclasses import dataclass

import numpy as np

from snapdrift.llm.batches import lengths_to_offsets

# EM has converged once an iteration improves the log-likelihood by less than this.
TOLERANCE = 0.01
_INITIAL_SHARE = 0.05


@dataclass(frozen=True)
class Evidence:
    """Word likelihoods of concatenated documents; document `i` has `lengths[i]` words, at least 1.

    `likelihoods` has one row per language, and may be scaled by any factor per word. `weights`
    gives the number of times each word counts.
    """

    likelihoods: np.ndarray
    weights: np.ndarray
    lengths: np.ndarray

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Return the weighted sum of per-word values for each document."""
        starts = lengths_to_offsets(self.lengths)[:-1]
        return np.add.reduceat(values * self.weights, starts, axis=-1, dtype=np.float64)

    def per_word(self, values: np.ndarray) -> np.ndarray:
        """Repeat each document's value for each of its words."""
        return np.repeat(values, self.lengths, axis=-1)

    def joint(self, shares: np.ndarray) -> np.ndarray:
        """Return the joint probability of each language and word, given the mixture weights."""
        return self.likelihoods * self.per_word(shares.astype(np.float32))

    def of_documents(self, mask: np.ndarray) -> "Evidence":
        """Filter the evidence to the documents where `mask` is true."""
        if mask.all():
            return self
        word_indices = np.flatnonzero(self.per_word(mask))
        return Evidence(
            self.likelihoods.take(word_indices, 1),
            self.weights[word_indices],
            self.lengths[mask],
        )

    def of_languages(self, languages: np.ndarray) -> "Evidence":
        """Restrict each document's evidence to the languages in its column of `languages`."""
        likelihoods = np.take_along_axis(
            self.likelihoods, self.per_word(languages), axis=0
        )
        return Evidence(likelihoods, self.weights, self.lengths)


def fit_mixture_weights(
    evidence: Evidence, shares: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM from `shares` (one column per document); return the weights and log-likelihoods."""
    shares, log_likelihood = shares.copy(), np.full(shares.shape[1], -np.inf)
    active_docs = np.arange(len(log_likelihood))
    while len(active_docs):
        joint = evidence.joint(shares[:, active_docs])
        marginal = joint.sum(axis=0)
        new_log_likelihood = evidence.sums(np.log(marginal))
        improved = new_log_likelihood - log_likelihood[active_docs] > TOLERANCE
        log_likelihood[active_docs] = new_log_likelihood
        expected_counts = evidence.sums(joint / marginal)[:, improved]
        active_docs = active_docs[improved]
        evidence = evidence.of_documents(improved)
        shares[:, active_docs] = expected_counts / expected_counts.sum(axis=0)
    return shares, log_likelihood


def select_languages(
    evidence: Evidence, log_prior: np.ndarray, penalty: float
) -> np.ndarray:
    """Return mixture weights per language and document, with 0 for unselected languages.

    Each additional language costs `penalty` plus half the log of the word count, as in the Bayesian
    information criterion. Ties go to the first language.
    """
    n_languages = len(log_prior)
    active_docs = np.arange(len(evidence.lengths))
    monolingual_scores = evidence.sums(np.log(evidence.likelihoods))
    selected = (monolingual_scores + log_prior[:, None]).argmax(axis=0, keepdims=True)
    log_likelihood = monolingual_scores[selected[0], active_docs]
    min_gain = penalty + np.log(evidence.sums(np.float32(1))) / 2
    shares = np.zeros_like(monolingual_scores)
    shares[selected, active_docs] = 1

    while len(active_docs) and len(selected) < n_languages:
        # Estimate each language's gain from only the words it fits better than the current mixture.
        marginal = evidence.joint(shares[:, active_docs]).sum(axis=0)
        estimated_gain = evidence.sums(
            np.log(np.maximum(evidence.likelihoods / marginal, 1))
        )
        np.put_along_axis(estimated_gain, selected, -1, axis=0)
        initial_shares = np.vstack(
            [
                shares[selected, active_docs] * (1 - _INITIAL_SHARE),
                [_INITIAL_SHARE] * len(active_docs),
            ]
        )
        selected = np.vstack([selected, estimated_gain.argmax(axis=0)])
        new_shares, new_log_likelihood = fit_mixture_weights(
            evidence.of_languages(selected), initial_shares
        )
        accepted = new_log_likelihood - log_likelihood > min_gain[active_docs]
        active_docs = active_docs[accepted]
        selected = selected[:, accepted]
        log_likelihood = new_log_likelihood[accepted]
        shares[selected, active_docs] = new_shares[:, accepted]
        evidence = evidence.of_documents(accepted)
    return shares


def main_language_confidence(
    evidence: Evidence, shares: np.ndarray, log_prior: np.ndarray
) -> np.ndarray:
    """Return the posterior probability of each document's main language, given its assigned words."""
    main_language = shares.argmax(axis=0, keepdims=True)
    joint = evidence.joint(shares)
    responsibilities = np.take_along_axis(
        joint, evidence.per_word(main_language), axis=0
    ) / joint.sum(axis=0)
    logits = (
        evidence.sums(responsibilities * np.log(evidence.likelihoods))
        + log_prior[:, None]
    )
    odds = np.exp(logits - logits.max(axis=0))
    return np.take_along_axis(odds, main_language, axis=0)[0] / odds.sum(axis=0)
