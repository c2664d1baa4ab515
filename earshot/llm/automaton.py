"""A smoothed n-gram model as a weighted automaton with failure arcs (Allauzen, Mohri and Roark, 2003).

A state is a context of fewer than n words; state 0 is the empty context. Each n-gram seen in training
is an arc from its context, weighted by its log10 probability. For any other word, a failure arc
drops the oldest word from the context and applies the backoff weight.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from earshot.llm.arrays import lengths_to_offsets
from earshot.llm.smoothing import Smoothing

END = 0
_STEPS_PER_LANE = 256


@dataclass(frozen=True)
class NGrams:
    """N-grams of one order, stored as the last ``word`` plus ``prefix`` and ``suffix`` indices into the (n-1)-grams."""

    word: np.ndarray
    prefix: np.ndarray
    suffix: np.ndarray


@dataclass(frozen=True)
class BackoffAutomaton:
    """Backoff n-gram automaton with arcs sorted by ``labels``, encoded as ``state * n_words + word``."""

    n_words: int
    start: int
    labels: np.ndarray
    targets: np.ndarray
    weights: np.ndarray
    failure_targets: np.ndarray
    failure_weights: np.ndarray

    @classmethod
    def build(
        cls,
        orders: Sequence[NGrams],
        counts: Sequence[np.ndarray],
        unigram_probs: np.ndarray,
        smoothing: Sequence[Smoothing],
    ) -> BackoffAutomaton:
        """Build the automaton from per-order n-grams, training counts and unigram probabilities indexed from ``END``.

        Each text is scored in the context of the preceding ``END``, so ``END`` transitions to the start state.
        ``smoothing`` has one entry per order, starting with bigrams.
        """
        n_words = len(unigram_probs)
        state_offsets = lengths_to_offsets([1, *map(len, counts[:-1])])
        start = 1 + END if len(orders) > 1 else 0
        arcs = []
        failure_arcs = [(np.zeros(1, np.int64), np.zeros(1))]
        probs = unigram_probs
        for context_len, (ngrams, ngram_counts) in enumerate(
            zip(orders, counts, strict=True)
        ):
            if context_len:
                context_counts = counts[context_len - 1]
                smoother = smoothing[context_len - 1]
                count_weights = smoother.per_occurrence(context_counts)
                backoff_weights = smoother.back_off(context_counts)
                probs = (
                    count_weights[ngrams.prefix] * ngram_counts
                    + backoff_weights[ngrams.prefix] * probs[ngrams.suffix]
                )
            targets = state_offsets[context_len] + ngrams.suffix
            if context_len + 1 < len(orders):
                failure_arcs.append(
                    (targets, np.log10(smoothing[context_len].back_off(ngram_counts)))
                )
                targets = state_offsets[context_len + 1] + np.arange(len(ngram_counts))
            labels = (
                state_offsets[context_len] + ngrams.prefix
            ) * n_words + ngrams.word
            # The empty context has an arc for every word, including unseen ones.
            arc_indices = (
                np.flatnonzero(ngram_counts) if context_len else np.arange(n_words)
            )
            arc_indices = arc_indices[np.argsort(labels[arc_indices])]
            targets = np.where(ngrams.word == END, start, targets)
            arcs.append(
                (
                    labels[arc_indices],
                    targets[arc_indices],
                    np.log10(probs[arc_indices]),
                )
            )
        columns = (
            np.concatenate(column)
            for table in (arcs, failure_arcs)
            for column in zip(*table, strict=True)
        )
        return cls(n_words, start, *columns)

    def step(
        self, states: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one word and return the next states and the words' log10 probabilities."""
        states, log_probs, pending = (
            states.copy(),
            np.zeros(len(states)),
            np.arange(len(states)),
        )
        while len(pending):
            labels = states[pending] * self.n_words + words[pending]
            arcs = np.minimum(
                np.searchsorted(self.labels, labels), len(self.labels) - 1
            )
            has_arc = self.labels[arcs] == labels
            current_states = states[pending]
            log_probs[pending] += np.where(
                has_arc, self.weights[arcs], self.failure_weights[current_states]
            )
            states[pending] = np.where(
                has_arc, self.targets[arcs], self.failure_targets[current_states]
            )
            pending = pending[~has_arc]
        return states, log_probs

    def read(self, words: np.ndarray, context_len: int) -> np.ndarray:
        """Return the log10 probability of each word in a stream, scored left to right from the start state.

        The stream is split into lanes that advance in lockstep. A state depends only on the last
        ``context_len`` words, so each lane recovers its initial state by replaying that many preceding words.
        """
        padded = np.pad(
            words, (context_len, -len(words) % _STEPS_PER_LANE), constant_values=END
        )
        lane_starts = np.arange(0, len(words), _STEPS_PER_LANE)
        states = np.full(len(lane_starts), self.start)
        log_probs = np.empty((context_len + _STEPS_PER_LANE, len(lane_starts)))
        for step in range(len(log_probs)):
            states, log_probs[step] = self.step(states, padded[lane_starts + step])
        return log_probs[context_len:].T.ravel()[: len(words)]
