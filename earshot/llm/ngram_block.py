"""Per-task language model state: a block of documents, its n-grams and their corpus-wide counts."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from earshot.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    dictionary_encode_words,
    get_lengths,
    splitmix64,
)
from earshot.llm.automaton import END, BackoffAutomaton, NGrams
from earshot.llm.count_exchange import decode_totals
from earshot.llm.smoothing import Smoothing, counts_to_buckets

BLOCK_SCHEMA = "content binary, vocabulary binary"
SCORES_SCHEMA = "n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
HISTOGRAM_SCHEMA = (
    "order bigint, context bigint, gram bigint, word bigint, tokens bigint"
)
# A block's first count request covers all its n-grams up to this order.
FIRST_REQUEST_ORDER = 2


def serialize_block(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Serialize a batch of ``doc``, ``text`` and ``training`` into one ``BLOCK_SCHEMA`` row.

    This is the only place where texts are tokenized.
    """
    word_hashes, codes, offsets = dictionary_encode_words(batch["text"])
    words = to_list_array(
        np.insert(codes + 1, offsets[1:], END), offsets + np.arange(len(offsets))
    )
    encoded = batch.drop_columns("text").append_column("words", words)
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, encoded.schema, options=options) as writer:
        writer.write_batch(encoded)
    return pa.record_batch(
        {
            "content": [sink.getvalue().to_pybytes()],
            "vocabulary": [word_hashes.tobytes()],
        }
    )


class Block:
    """A token stream and its distinct n-grams up to ``order``. List attributes have one entry per order.

    N-grams are identified across blocks by a 64-bit hash whose lowest bit marks unigrams. ``own`` holds
    the counts in this block's training texts, and ``totals`` the corpus-wide counts once responses arrive.
    """

    def __init__(
        self,
        serialized: pa.RecordBatch | pa.Table,
        order: int,
        responses: pa.Table | None = None,
    ):
        batch = pa.ipc.open_stream(
            serialized["content"][0].as_buffer()
        ).read_next_batch()
        self.docs = batch["doc"]
        self.lengths = get_lengths(batch["words"])
        self.words = batch["words"].flatten().to_numpy()
        word_hashes = (
            np.insert(
                np.frombuffer(serialized["vocabulary"][0].as_py(), np.uint64), END, 0
            )
            | 1
        )

        root = np.zeros(len(word_hashes), np.int32)
        self.orders = [NGrams(np.arange(len(word_hashes)), root, root)]
        self.hashes = [word_hashes]
        is_training = np.repeat(
            batch["training"].to_numpy(zero_copy_only=False), self.lengths
        )
        self.own = [np.bincount(self.words[is_training], minlength=len(word_hashes))]
        # Id of the n-gram ending at each token, or -1 if it would cross a document boundary.
        ngram_ids = self.words
        prefixes = np.roll(self.words, 1)
        for _ in range(order - 1):
            ngram_ids = self._add_order(prefixes, ngram_ids)
            self.own.append(
                np.bincount(
                    ngram_ids[is_training & (ngram_ids >= 0)],
                    minlength=len(self.hashes[-1]),
                )
            )
            prefixes = np.roll(np.where(self.words == END, -1, ngram_ids), 1)

        self._bounds = lengths_to_offsets(list(map(len, self.own)))
        totals = np.concatenate(self.own)
        is_shared = np.zeros(self._bounds[-1], bool)
        self.totals, self._shared = np.split(totals, self._bounds[1:-1]), np.split(
            is_shared, self._bounds[1:-1]
        )
        for response_order in (
            sorted(responses["order"].unique().to_pylist()) if responses else ()
        ):
            requested = self._asked(response_order)
            totals[requested], is_shared[requested] = decode_totals(
                responses.filter(pc.equal(responses["order"], response_order))
            )

    def _add_order(self, prefixes: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
        n_words = len(self.hashes[0])
        is_valid = prefixes >= 0
        pairs, inverse = np.unique(
            prefixes[is_valid].astype(np.int64) * n_words + self.words[is_valid],
            return_inverse=True,
        )
        prefix, word = (part.astype(np.int32) for part in np.divmod(pairs, n_words))
        suffix = np.empty_like(prefix)
        ngram_ids = np.full_like(self.words, -1)
        suffix[inverse], ngram_ids[is_valid] = suffixes[is_valid], inverse
        self.orders.append(NGrams(word, prefix, suffix))
        self.hashes.append(
            splitmix64(splitmix64(self.hashes[-1])[prefix] + self.hashes[0][word]) << 1
        )
        return ngram_ids

    def _asked(self, order: int) -> np.ndarray:
        """Return the n-grams to request for ``order``, sorted by hash, as indices into the concatenated orders.

        Another block can contain a higher-order n-gram only if it contains both its prefix and suffix.
        For all other n-grams, which are the majority, the local count is already the total.
        """
        if order <= FIRST_REQUEST_ORDER:
            return np.argsort(np.concatenate(self.hashes[:order]))
        ngrams = self.orders[order - 1]
        is_shared = self._shared[order - 2]
        unresolved = np.flatnonzero(is_shared[ngrams.prefix] & is_shared[ngrams.suffix])
        return (
            self._bounds[order - 1]
            + unresolved[np.argsort(self.hashes[order - 1][unresolved])]
        )

    def question(self) -> tuple[np.ndarray, np.ndarray]:
        """Build the count request: the sorted hashes whose totals are still needed, and their local counts."""
        requested = self._asked(len(self.orders))
        return (
            np.concatenate(self.hashes)[requested],
            np.concatenate(self.own)[requested],
        )

    def histogram(self) -> pa.Table:
        """Count training ``tokens`` per order, bucketed by leave-one-out counts of their context, n-gram and word."""
        count_buckets = [counts_to_buckets(totals - 1) for totals in self.totals]
        cells = []
        for order_idx, ngrams in enumerate(self.orders[1:], 1):
            keys = (
                count_buckets[order_idx - 1][ngrams.prefix],
                count_buckets[order_idx],
                count_buckets[0][ngrams.word],
            )
            shape = [count_buckets[0].max() + 1] * len(keys)
            token_counts = np.bincount(
                np.ravel_multi_index(keys, shape), self.own[order_idx]
            ).astype(np.int64)
            nonzero = np.flatnonzero(token_counts)
            cells.append(
                [
                    np.full(len(nonzero), order_idx + 1),
                    *np.unravel_index(nonzero, shape),
                    token_counts[nonzero],
                ]
            )
        return pa.table(
            list(np.hstack(cells)), ["order", "context", "gram", "word", "tokens"]
        )

    def scores(
        self, n_words: int, n_tokens: int, smoothing: Sequence[Smoothing]
    ) -> pa.Table:
        """Score the block's documents with a backoff automaton built from the corpus-wide counts."""
        unigram_probs = (self.totals[0] + 1) / (n_tokens + n_words + 1)
        automaton = BackoffAutomaton.build(
            self.orders, self.totals, unigram_probs, smoothing
        )
        doc_offsets = lengths_to_offsets(self.lengths)[:-1]
        return pa.table(
            {
                "doc": self.docs,
                "n_tokens": self.lengths,
                "n_known": np.add.reduceat(
                    (self.totals[0] > 0)[self.words], doc_offsets, dtype=np.int64
                ),
                "train_tokens": np.full(len(doc_offsets), n_tokens),
                "base_score": np.add.reduceat(
                    np.log10(unigram_probs)[self.words], doc_offsets
                ),
                "score": np.add.reduceat(
                    automaton.read(self.words, len(self.orders) - 1), doc_offsets
                ),
            }
        )
