"""Byte-level byte-pair encoding (BPE) with the ``tokenizers`` library, built from a token rank file.

The library merges characters, so each byte is mapped to one printable character. Decoding inverts
this mapping and concatenates the bytes of all tokens before decoding them as UTF-8, since a token
may contain only part of a character.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Mapping
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from earshot.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    flatten_to_bytes,
    get_lengths,
    with_computed_columns,
)
from earshot.llm.word_encoder import CACHE_BYTES, shared_encoder

# Matches contractions, words, numbers, punctuation and whitespace. Tokens never span two matches.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_REPLACEMENT = "\N{REPLACEMENT CHARACTER}".encode()
_ENCODED_SCHEMA = "ids array<int>, starts array<int>, ends array<int>"


def bytes_to_unicode() -> list[str]:
    """Map each byte to its own character if visible, otherwise to the next unused code point from U+0100."""
    unused_code_points = count(0x100)
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != ord(" ")
            else next(unused_code_points)
        )
        for byte in range(256)
    ]


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file. Each line holds a Base64-encoded token and its rank, which is also its id."""
    fields = Path(path).read_bytes().split()
    return {
        base64.b64decode(token): int(rank)
        for token, rank in zip(fields[::2], fields[1::2], strict=True)
    }


def _find_last_merge(token: bytes, ranks: Mapping[bytes, int]) -> list[bytes] | None:
    """Return the pair that BPE merges to form ``token`` in any context, or None if no merge produces it."""
    parts = [bytes([byte]) for byte in token]
    while len(parts) > 2:
        merges = [
            (ranks[merged], pos)
            for pos, merged in enumerate(map(b"".join, pairwise(parts)))
            if merged in ranks
        ]
        if not merges:
            break
        _, pos = min(merges)
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return parts if len(parts) == 2 else None


def tokenizer_from_ranks(ranks: Mapping[bytes, int]) -> Tokenizer:
    """Build a tokenizer that always merges the adjacent pair forming the lowest-ranked token."""
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("a byte-level vocabulary must hold every single byte")
    byte_to_char = bytes_to_unicode()
    token_strings = {
        token: token.decode("latin-1").translate(byte_to_char) for token in ranks
    }
    merge_pairs = filter(
        None, (_find_last_merge(token, ranks) for token in sorted(ranks, key=ranks.get))
    )
    merges = [
        (token_strings[left], token_strings[right]) for left, right in merge_pairs
    ]
    vocabulary = {token_strings[token]: rank for token, rank in ranks.items()}
    tokenizer = Tokenizer(models.BPE(vocabulary, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [
            pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ]
    )
    return tokenizer


def _token_bytes(tokenizer: Tokenizer) -> pa.Array:
    """Build an id-to-bytes lookup table. Unused ids and one trailing sentinel map to the replacement character."""
    char_to_byte = {
        ord(character): byte for byte, character in enumerate(bytes_to_unicode())
    }
    tokens = {
        rank: token.translate(char_to_byte).encode("latin-1")
        for token, rank in tokenizer.get_vocab().items()
    }
    return pa.array(
        [tokens.get(rank, _REPLACEMENT) for rank in range(max(tokens) + 2)],
        pa.large_binary(),
    )


def _make_encoder(
    encode_texts: Callable[[pa.Array], pa.Array], tokens: pa.Array
) -> Callable[[pa.Array], list[pa.Array]]:
    """Return a function that encodes texts into the columns of ``_ENCODED_SCHEMA``."""
    token_lengths = get_lengths(tokens).astype(np.int32)

    def encode_with_offsets(texts: pa.Array) -> list[pa.Array]:
        ids = encode_texts(texts)
        list_offsets = ids.offsets.to_numpy()
        data, text_offsets = flatten_to_bytes(texts)
        chars_before = np.zeros(len(data) + 1, np.int32)
        np.cumsum(data & 0xC0 != 0x80, dtype=np.int32, out=chars_before[1:])
        byte_offsets = lengths_to_offsets(token_lengths[ids.values.to_numpy()])
        text_starts = np.repeat(chars_before[text_offsets[:-1]], np.diff(list_offsets))
        starts = chars_before[byte_offsets[:-1] + 1] - 1 - text_starts
        ends = chars_before[byte_offsets[1:]] - text_starts
        return [
            ids,
            to_list_array(starts, list_offsets),
            to_list_array(ends, list_offsets),
        ]

    return encode_with_offsets


def _decode_to_bytes(id_lists: pa.Array, tokens: pa.Array) -> pa.Array:
    """Decode each list of token ids to bytes."""
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    data, byte_offsets = flatten_to_bytes(
        tokens.take(np.where((ids < 0) | (ids >= len(tokens)), len(tokens) - 1, ids))
    )
    return to_binary_array(
        data, byte_offsets[lengths_to_offsets(get_lengths(id_lists))]
    )


def encode(
    docs: DataFrame, tokenizer: Tokenizer, cache_bytes: int = CACHE_BYTES
) -> DataFrame:
    """Tokenize each full text, adding token ``ids`` and their code point offsets ``starts`` and ``ends``.

    End offsets are exclusive, and a token containing part of a character spans that whole character.
    Null or empty text yields empty lists. Rows are encoded independently, without special tokens.
    Each worker caches ``cache_bytes`` of encoded words, which affects only speed and memory usage.
    Output columns overwrite existing columns of the same name. Empty input yields an empty DataFrame.
    """
    encode_ids = shared_encoder(docs.sparkSession, tokenizer, cache_bytes)
    return with_computed_columns(
        docs,
        "text",
        _make_encoder(encode_ids, _token_bytes(tokenizer)),
        _ENCODED_SCHEMA,
    )


def decode(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode each row's ``ids``, adding ``decoded_bytes`` and ``decoded_text``.

    A null list decodes to an empty string, and a null or unknown id to U+FFFD. An incomplete character,
    such as one at the edge of a truncated list, also becomes U+FFFD, but only in ``decoded_text``.
    Output columns overwrite existing columns of the same name. Empty input yields an empty DataFrame.
    """
    tokens = _token_bytes(tokenizer)
    decoded = with_computed_columns(
        df,
        "ids",
        lambda id_lists: [_decode_to_bytes(id_lists, tokens)],
        "decoded_bytes binary",
    )
    return decoded.withColumn(
        "decoded_text", F.make_valid_utf8(F.col("decoded_bytes").cast("string"))
    )


def round_trip(
    docs: DataFrame, tokenizer: Tokenizer, cache_bytes: int = CACHE_BYTES
) -> DataFrame:
    """Add the ``encode`` columns and decode the ids to ``decoded_bytes``, using one Python worker per task."""
    tokens = _token_bytes(tokenizer)
    encode_texts = _make_encoder(
        shared_encoder(docs.sparkSession, tokenizer, cache_bytes), tokens
    )

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        ids, *offsets = encode_texts(texts)
        return [ids, *offsets, _decode_to_bytes(ids, tokens)]

    return with_computed_columns(
        docs, "text", encode_and_decode, f"{_ENCODED_SCHEMA}, decoded_bytes binary"
    )
