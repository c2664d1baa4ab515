from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from earshot.llm.count_exchange import CountExchange, answer_requests, decode_totals

HASHES = np.sort(np.random.default_rng(1).integers(0, 2**64, 1000, np.uint64))


@pytest.mark.parametrize("n_blocks", [10, 1000])
def test_messages_per_shard_and_block_are_independent_of_corpus_size(n_blocks):
    exchange = CountExchange(n_blocks, n_shards=2 * n_blocks, fan_in=10)
    counts = np.ones(len(HASHES), np.uint32)
    requests = pa.concat_batches(
        [exchange.requests(block, block, HASHES, counts) for block in range(n_blocks)]
    )
    assert set(Counter(requests["shard"].to_pylist()).values()) == {10}
    assert set(Counter(requests["sender"].to_pylist()).values()) == {20}


def test_totals_aggregate_across_three_tiers_without_32_bit_overflow(spark):
    exchange = CountExchange(7, n_shards=9, fan_in=2)
    uint32_max = 2**32 - 1
    block_hashes = {block: HASHES[:: block + 1].copy() for block in range(7)}
    requests = [
        exchange.requests(
            block, block, hashes, np.full(len(hashes), uint32_max, np.uint32)
        )
        for block, hashes in block_hashes.items()
    ]
    replies_df, stats = answer_requests(
        exchange, spark.createDataFrame(pa.Table.from_batches(requests))
    )

    blocks_per_hash = Counter(np.concatenate(list(block_hashes.values())).tolist())
    replies = replies_df.toArrow()
    for block, hashes in block_hashes.items():
        totals, is_shared = decode_totals(replies.filter(pc.field("sender") == block))
        assert totals.tolist() == [
            blocks_per_hash[ngram_hash] * uint32_max for ngram_hash in hashes.tolist()
        ]
        assert is_shared.tolist() == [
            blocks_per_hash[ngram_hash] > 1 for ngram_hash in hashes.tolist()
        ]
    word_counts = [
        n * uint32_max for ngram_hash, n in blocks_per_hash.items() if ngram_hash % 2
    ]
    assert stats == {"n_words": len(word_counts), "n_tokens": sum(word_counts)}


def test_rejects_fan_in_of_one():
    with pytest.raises(ValueError):
        CountExchange(5, 5, fan_in=1)
