"""Tokenization of Arrow arrays with the ``tokenizers`` library, encoding each distinct word once.

Texts are split before the last whitespace character preceding each word, and between a letter and
a comma or period. Common pre-tokenizer patterns never match across these boundaries, so
concatenating the token ids of the pieces is equivalent to encoding the whole text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from earshot.llm.arrays import (
    to_binary_array,
    to_list_array,
    flatten_to_bytes,
    hash_words,
    get_lengths,
    slice_by_size,
)

CACHE_BYTES = 48 << 20
# UTF-8 lead bytes of non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_PLAIN_WORD = r"^\s?[A-Za-z]+$"
_BYTES_PER_CALL = 1 << 12


def _build_boundary_table() -> np.ndarray:
    """Build a lookup table of the byte pairs between which a text can be split."""
    table = np.zeros((256, 256), bool)
    table[list(b"\t\n\v\f\r "), ord("!") :] = True
    table[:, list(_MULTIBYTE_SPACE_LEAD_BYTES)] = False
    table[np.ix_(list(ascii_letters.encode()), list(b",."))] = True
    return table


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _ignores_case(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer is case-insensitive for words of ASCII letters."""
    if (
        tokenizer.normalizer is None
        or tokenizer.normalizer.normalize_str(ascii_letters) != ascii_letters.lower()
    ):
        return False
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return not any(re.fullmatch(_PLAIN_WORD, token.content) for token in added_tokens)


class WordEncoder:
    """Text encoder that caches token ids per word. The cache is cleared when it exceeds ``memory_bytes``."""

    def __init__(self, tokenizer: Tokenizer, memory_bytes: int = CACHE_BYTES):
        self._tokenizer = tokenizer
        self._memory_bytes = memory_bytes
        self._may_cut = _build_boundary_table()
        self._ignores_case = _ignores_case(tokenizer)
        self._forget()

    def _forget(self) -> None:
        """Reset the cached words, token ids and sorted hash index. An empty word is the index's end sentinel."""
        self._words, self._ids = pa.array([""]), pa.array([[]], pa.list_(pa.int32()))
        self._hashes, self._places = np.array([2**64 - 1], np.uint64), np.zeros(
            1, np.int32
        )

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the start offset of every word in the texts, followed by the end offset of the last word."""
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] <= ord(" "))
        is_boundary[spaces] = self._may_cut[data[spaces], data[spaces + 1]]
        punctuation = (
            np.flatnonzero(
                ((data[1:] == ord(",")) | (data[1:] == ord(".")))
                & (data[:-1] > ord(" "))
            )
            + 1
        )
        is_boundary[punctuation] = self._may_cut[
            data[punctuation - 1], data[punctuation]
        ]
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _tokenize(self, words: pa.Array) -> pa.Array:
        texts = words.to_numpy(zero_copy_only=False).tolist()
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], self._ids.type)

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words, tokenizing and caching any cache misses."""
        if self._words.nbytes + self._ids.nbytes > self._memory_bytes:
            self._forget()
        hashes = hash_words(words)
        by_hash = np.argsort(hashes)
        slots = np.empty(len(words), np.int64)
        slots[by_hash] = np.searchsorted(self._hashes, hashes[by_hash])
        indices = self._places[slots]
        misses = by_hash[
            pc.not_equal(self._words.take(indices), words).to_numpy(
                zero_copy_only=False
            )[by_hash]
        ]
        indices[misses] = len(self._words) + np.arange(len(misses))
        self._hashes = np.insert(self._hashes, slots[misses], hashes[misses])
        self._places = np.insert(self._places, slots[misses], indices[misses])
        new_words = words.take(misses)
        new_ids = [
            self._tokenize(new_words[chunk])
            for chunk in slice_by_size(get_lengths(new_words), _BYTES_PER_CALL)
        ]
        self._words, self._ids = pa.concat_arrays(
            [self._words, new_words]
        ), pa.concat_arrays([self._ids, *new_ids])
        return self._ids.take(indices)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return a list of token ids for each text. Null texts produce an empty list."""
        data, text_offsets = flatten_to_bytes(texts)
        word_offsets = self._cuts(data, text_offsets)
        words = (
            to_binary_array(data, word_offsets).view(pa.string()).dictionary_encode()
        )
        vocab = words.dictionary
        if self._ignores_case:
            vocab = pc.if_else(
                pc.match_substring_regex(vocab, _PLAIN_WORD),
                pc.ascii_lower(vocab),
                vocab,
            )
        vocab = vocab.dictionary_encode()
        ids = self._ids_of(vocab.dictionary).take(vocab.indices).take(words.indices)
        return to_list_array(
            ids.values,
            ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
        )


def shared_encoder(
    spark: SparkSession, tokenizer: Tokenizer, memory_bytes: int = CACHE_BYTES
) -> Callable[[pa.Array], pa.Array]:
    """Wrap ``WordEncoder.encode`` for use in tasks. Each worker loads the tokenizer once and reuses its cache."""
    broadcast_state = spark.sparkContext.broadcast({"definition": tokenizer.to_str()})

    def encode(texts: pa.Array) -> pa.Array:
        state = broadcast_state.value
        if "encoder" not in state:
            # Avoid CPU oversubscription: Spark already runs one worker per core.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            worker_tokenizer = Tokenizer.from_str(state["definition"])
            worker_tokenizer.no_truncation()
            worker_tokenizer.no_padding()
            state["encoder"] = WordEncoder(worker_tokenizer, memory_bytes)
        return state["encoder"].encode(texts)

    return encode
