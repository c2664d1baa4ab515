"""Joins for two cases that Spark plans poorly: skewed joins against aggregates, and highly selective semi joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.bits import bit_mask, bitset_word_index
from earshot.workspace import materialize_with_metrics

BROADCAST_BYTES = 32 << 20
# A Bloom filter of this size has at most 2 ** 21 rows of two integers, regardless of the number of keys.
_FILTER_BITS = 1 << 27


def attach(
    rows: DataFrame, per_key: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join per-key aggregates onto ``rows`` with null-safe equality, matching how ``groupBy`` treats null keys.

    Adaptive query execution splits a skewed key across tasks only if both sides come directly from a
    shuffle. A plain join would reuse the aggregate's partitioning and prevent that; a null-safe
    join reshuffles the aggregated side. That side is still broadcast if it is small at runtime.
    """
    aliases = {key: f"_attached_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return rows.join(per_key.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def approx_semi_join(rows: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Return the ``rows`` whose join key appears in ``lookup_df``, possibly with false positives.

    The keys are broadcast as a bounded, single-hash Bloom filter, which prefilters ``rows`` before an
    exact join has to shuffle them. The false positive rate grows with the number of keys.
    """
    bit_pos = F.pmod(F.xxhash64(key), _FILTER_BITS)
    bitset = lookup_df.groupBy(bitset_word_index(bit_pos).alias("_word")).agg(
        F.bit_or(bit_mask(bit_pos)).alias("_bits")
    )
    is_set = (bitset_word_index(bit_pos) == F.col("_word")) & (
        bit_mask(bit_pos).bitwiseAND(F.col("_bits")) != 0
    )
    return rows.join(F.broadcast(bitset), is_set, "left_semi")


def semi_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return the ``rows`` whose string join key appears in ``lookup_df``. Intended for joins with few matches.

    Spark would shuffle all rows before learning the size of the distinct key set. Here the keys are
    measured first and broadcast if they fit in ``broadcast_bytes``. A larger set is broadcast as a
    Bloom filter instead, and only the rows that pass it are shuffled for the exact join.
    """
    keys_df, metrics = materialize_with_metrics(
        lookup_df.select(key).distinct(), bytes=F.sum(F.octet_length(key) + 32)
    )
    if (metrics["bytes"] or 0) <= broadcast_bytes:
        return rows.join(F.broadcast(keys_df), key, "left_semi")
    return approx_semi_join(rows, keys_df, key).join(keys_df, key, "left_semi")
