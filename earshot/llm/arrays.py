"""Working on texts as Arrow and NumPy arrays inside tasks, a bounded slice at a time.

Lists of different lengths are held as one flat array and its ``bounds``: list ``i`` reaches from
``bounds[i]`` to ``bounds[i + 1]``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from earshot.llm.corpus import pack_documents, unpack_documents

SLICE_SIZE = 2 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indexes of several ranges, one range after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    begins = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=begins[1:])
    return np.flatnonzero(begins)


def runs(values: np.ndarray) -> Iterator[slice]:
    """Each run of equal values."""
    return (
        slice(start, end)
        for start, end in pairwise([*run_starts(values).tolist(), len(values)])
    )


def get_lengths(values: pa.Array) -> np.ndarray:
    """The bytes of each text or the entries of each list; 0 for null."""
    measure = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return measure(values).fill_null(0).to_numpy().astype(np.int64)


def slice_by_size(lengths: np.ndarray, size: int = SLICE_SIZE) -> Iterator[slice]:
    """Cut rows into slices whose ``lengths`` exceed ``size`` by less than their last row."""
    return runs(lengths_to_offsets(lengths)[:-1] // size)


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and their bounds."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The raw bytes of each list."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finalizer: a permutation of unsigned 64-bit numbers in which every bit affects all."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(
        map(
            xxhash.xxh3_64_intdigest,
            words.cast(pa.binary()).to_numpy(zero_copy_only=False),
        ),
        np.uint64,
    )


def dictionary_encode_words(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split texts at ASCII white space, with A to Z in lower case.

    Returns a 64-bit hash for each distinct word, all words as indexes into those, and the texts' bounds.
    """
    pieces = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words = pieces.flatten()
    is_word = get_lengths(words) > 0
    coded = words.dictionary_encode()
    bounds = lengths_to_offsets(is_word)[lengths_to_offsets(get_lengths(pieces))]
    return hash_words(coded.dictionary), coded.indices.to_numpy()[is_word], bounds


def with_computed_columns(
    rows: DataFrame,
    source: str,
    compute: Callable[[pa.Array], Sequence[pa.Array]],
    schema: str,
) -> DataFrame:
    """Add the columns of ``schema``, which ``compute`` makes from slices of the text or list column ``source``."""
    results = StructType.fromDDL(schema)
    names = results.names
    wrapped = pack_documents(rows)

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slice_by_size(get_lengths(batch["doc"].field(source))):
                docs = batch["doc"][part]
                yield pa.record_batch(
                    [docs, *compute(docs.field(source))], names=["doc", *names]
                )

    extended = wrapped.mapInArrow(extend, StructType([*wrapped.schema, *results]))
    return unpack_documents(extended, **{name: F.col(name) for name in names})
