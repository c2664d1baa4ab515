"""Aggregate n-gram counts across corpus blocks and send each block the global totals for its n-grams.

Blocks are divided into groups. Each group range-partitions the hash space into shards, and a block
sends each shard one message with all its n-grams in that range. With multiple groups, each shard
forwards its partial sums to the next tier, which has finer ranges, and propagates the replies back down.

This tree aggregation bounds the number of senders per shard regardless of corpus size or key skew,
and batches many n-grams per message. The number of tiers grows logarithmically with corpus size.

Counts are packed into ``tallies`` as ``2 * count + shared``, where ``shared`` marks n-grams that
multiple blocks contain in any text. The message layout is optimized for compression. The two high
bytes of sorted hashes rarely change, so they are stored separately from the rest. Each packed count
takes one byte, and the few that overflow are stored in a separate column.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from earshot.llm.arrays import to_binary_array, flatten_to_bytes, run_starts
from earshot.session import get_parallelism
from earshot.workspace import materialize, materialize_with_metrics, release

FAN_IN = 1 << 13
REQUEST_SCHEMA = "shard bigint, sender bigint, heads binary, tails binary, tallies binary, large binary"
_REPLY_SCHEMA = "shard bigint, sender bigint, tallies binary, large binary, n_words bigint, n_tokens bigint"
_HASH_DTYPE = np.dtype([("tails", "V6"), ("heads", "V2")])
_COUNT_OVERFLOW = 255
_GROUPS_PER_TASK = 8


def repartition_and_group(df: DataFrame, key: str, n_groups: int) -> GroupedData:
    """Repartition and group by a block or shard key so that each task handles a few groups."""
    return df.repartition(
        max(n_groups // _GROUPS_PER_TASK, get_parallelism(df.sparkSession)), key
    ).groupBy(key)


def _concat_binary_column(messages: pa.Table, name: str) -> np.ndarray:
    return flatten_to_bytes(messages[name].combine_chunks())[0]


def _encode_counts(
    packed_counts: np.ndarray, offsets: np.ndarray
) -> dict[str, pa.Array]:
    overflow_indices = np.flatnonzero(packed_counts >= _COUNT_OVERFLOW)
    return {
        "tallies": to_binary_array(
            np.minimum(packed_counts, _COUNT_OVERFLOW).astype(np.uint8), offsets
        ),
        "large": to_binary_array(
            packed_counts[overflow_indices], np.searchsorted(overflow_indices, offsets)
        ),
    }


def _decode_counts(messages: pa.Table) -> np.ndarray:
    packed_counts = _concat_binary_column(messages, "tallies").astype(np.int64)
    packed_counts[packed_counts == _COUNT_OVERFLOW] = _concat_binary_column(
        messages, "large"
    ).view(np.int64)
    return packed_counts


def decode_totals(replies: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Decode all replies to one sender, in hash order: each total, and whether other senders have that hash."""
    packed_counts = _decode_counts(replies.sort_by("shard"))
    return packed_counts >> 1, packed_counts & 1 == 1


class _ShardAggregator:
    """Aggregates one shard's requests into sorted distinct ``hashes``, their count ``sums`` and ``shared`` flags."""

    def __init__(self, requests: pa.Table):
        packed_counts = _decode_counts(requests)
        hashes = np.empty(len(packed_counts), _HASH_DTYPE)
        for field in _HASH_DTYPE.names:
            hashes[field] = _concat_binary_column(requests, field).view(
                _HASH_DTYPE[field]
            )
        self.hashes, self._numbers = np.unique(hashes.view("<u8"), return_inverse=True)
        self.sums = np.bincount(self._numbers, packed_counts >> 1).astype(np.int64)
        self.shared = np.bincount(self._numbers, 1 + (packed_counts & 1)) > 1
        self._requests = requests
        self._bounds = flatten_to_bytes(requests["tallies"].combine_chunks())[1]

    def replies(
        self, totals: np.ndarray, shared: np.ndarray, n_words: int, n_tokens: int
    ) -> pa.Table:
        """Build one reply per request. Only the first includes the shard's vocabulary size and token count."""
        is_first = np.arange(len(self._requests)) == 0
        return pa.table(
            {
                "shard": self._requests["shard"],
                "sender": self._requests["sender"],
                **_encode_counts((2 * totals + shared)[self._numbers], self._bounds),
                "n_words": is_first * np.int64(n_words),
                "n_tokens": is_first * np.int64(n_tokens),
            }
        )


def _build_replies(requests: pa.Table) -> pa.Table:
    agg = _ShardAggregator(requests)
    unigram_counts = agg.sums[agg.hashes & 1 == 1]
    return agg.replies(
        agg.sums, agg.shared, np.count_nonzero(unigram_counts), unigram_counts.sum()
    )


def _propagate_replies(requests: pa.Table, answers: pa.Table) -> pa.Table:
    n_words, n_tokens = (
        answers[name].to_numpy().sum() for name in ("n_words", "n_tokens")
    )
    return _ShardAggregator(requests).replies(
        *decode_totals(answers), n_words, n_tokens
    )


@dataclass(frozen=True)
class CountExchange:
    """One aggregation tier: ``n_members`` in groups of about ``fan_in``, with ``n_shards`` split across the groups.

    Members are blocks in the lowest tier, and the previous tier's groups in every other tier.
    Each n-gram is identified by a 64-bit hash whose lowest bit marks unigrams.
    """

    n_members: int
    n_shards: int
    fan_in: int = FAN_IN

    def __post_init__(self) -> None:
        if self.fan_in < 2:
            raise ValueError("fan_in must be at least 2")

    @property
    def n_teams(self) -> int:
        return max(math.ceil(self.n_members / self.fan_in), 1)

    @property
    def n_ranges(self) -> int:
        return math.ceil(self.n_shards / self.n_teams)

    def requests(
        self,
        sender: int,
        member: int,
        hashes: np.ndarray,
        counts: np.ndarray,
        shared: np.ndarray | bool = False,
    ) -> pa.RecordBatch:
        """Build ``REQUEST_SCHEMA`` rows from a sender's sorted hashes and counts. ``member`` determines its group."""
        range_ids = ((hashes >> 32) * self.n_ranges >> 32).astype(np.int64)
        starts = run_starts(range_ids)
        offsets = np.append(starts, len(range_ids))
        return pa.record_batch(
            {
                "shard": member % self.n_teams * self.n_ranges + range_ids[starts],
                "sender": np.full(len(starts), sender),
                **{
                    field: to_binary_array(
                        hashes.view(_HASH_DTYPE)[field].copy(), offsets
                    )
                    for field in ("heads", "tails")
                },
                **_encode_counts(2 * counts.astype(np.int64) + shared, offsets),
            }
        )


def answer_requests(
    exchange: CountExchange, requests: DataFrame
) -> tuple[DataFrame, dict[str, int]]:
    """Return a materialized reply for each request, plus the global ``n_words`` and ``n_tokens`` metrics."""
    metrics = {
        name: F.coalesce(F.sum(name), F.lit(0)) for name in ("n_words", "n_tokens")
    }
    n_shards = exchange.n_shards
    if exchange.n_teams == 1:
        return materialize_with_metrics(
            repartition_and_group(requests, "shard", n_shards).applyInArrow(
                _build_replies, _REPLY_SCHEMA
            ),
            **metrics,
        )
    parent_tier = replace(exchange, n_members=exchange.n_teams)

    def forward_requests(shard_requests: pa.Table) -> pa.Table:
        agg = _ShardAggregator(shard_requests)
        shard = shard_requests["shard"][0].as_py()
        return pa.table(
            parent_tier.requests(
                shard, shard // exchange.n_ranges, agg.hashes, agg.sums, agg.shared
            )
        )

    materialized_requests = materialize(requests)
    parent_replies, _ = answer_requests(
        parent_tier,
        repartition_and_group(materialized_requests, "shard", n_shards).applyInArrow(
            forward_requests, REQUEST_SCHEMA
        ),
    )
    cogrouped = repartition_and_group(materialized_requests, "shard", n_shards).cogroup(
        repartition_and_group(parent_replies, "sender", n_shards)
    )
    result = materialize_with_metrics(
        cogrouped.applyInArrow(_propagate_replies, _REPLY_SCHEMA), **metrics
    )
    release(materialized_requests, parent_replies)
    return result
