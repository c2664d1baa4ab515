"""Smoothing for n-gram language models, with parameters estimated from the training counts alone."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np

_BUCKETS_PER_DOUBLING = 2
_PRIORS = [2.0**power for power in range(-2, 21)]
_MIXTURE_WEIGHTS = [0.01, 0.02, 0.05, 0.1, 0.2, 0.3, 0.5, 0.7, 0.9]


def counts_to_buckets(counts: np.ndarray) -> np.ndarray:
    """Map counts to log-scale buckets from 0 to 127, keeping the histogram small for any corpus size."""
    return np.rint(_BUCKETS_PER_DOUBLING * np.log2(np.maximum(counts, 0) + 1)).astype(
        np.int32
    )


def buckets_to_counts(buckets: np.ndarray) -> np.ndarray:
    return 2 ** (buckets / _BUCKETS_PER_DOUBLING) - 1


@dataclass(frozen=True)
class Smoothing:
    """Two-stage smoothing (Zhai and Lafferty, 2002) of an n-gram model towards the next lower order.

    Each context gets ``prior`` pseudo-counts from the lower-order model, and the result is interpolated
    with that model using weight ``mix``. Probabilities sum to 1, and no count cutoff is applied.
    """

    prior: float
    mix: float

    @classmethod
    def most_likely(
        cls,
        token_counts: np.ndarray,
        context_counts: np.ndarray,
        ngram_counts: np.ndarray,
        unigram_probs: np.ndarray,
    ) -> Smoothing:
        """Grid-search for the parameters that maximize the leave-one-out likelihood of the training tokens.

        The arrays form a histogram. Each bin has ``token_counts`` tokens with probability ``unigram_probs``,
        whose context and full n-gram occur another ``context_counts`` and ``ngram_counts`` times, respectively.
        """

        def log_likelihood(candidate: Smoothing) -> float:
            return (
                token_counts
                * np.log(
                    ngram_counts * candidate.per_occurrence(context_counts)
                    + unigram_probs * candidate.back_off(context_counts)
                )
            ).sum()

        return max(
            (cls(prior, mix) for prior, mix in product(_PRIORS, _MIXTURE_WEIGHTS)),
            key=log_likelihood,
        )

    def per_occurrence(self, context_counts: np.ndarray) -> np.ndarray:
        """Return the probability mass a token receives for each occurrence after a context."""
        return (1 - self.mix) / (context_counts + self.prior)

    def back_off(self, context_counts: np.ndarray) -> np.ndarray:
        """Return each context's backoff weight: the probability mass reserved for the lower-order model."""
        return 1 - context_counts * self.per_occurrence(context_counts)
