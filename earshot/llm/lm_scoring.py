"""Score documents with an n-gram language model that is too large to fit on a single machine.

The corpus is stored in blocks of a few megabytes. Each block sends its distinct n-grams and their local
training counts to a ``CountExchange`` and receives the corpus-wide counts: first for unigrams and
bigrams, then for each higher order. These counts cover the part of the model's automaton reachable from
the block's texts, so each task builds only that part to score them. No n-gram is pruned, and the full
model is never collected.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from earshot.llm.arrays import get_lengths, slice_by_size
from earshot.llm.corpus import pack_documents, unpack_documents, text_or_empty
from earshot.llm.count_exchange import (
    FAN_IN,
    REQUEST_SCHEMA,
    CountExchange,
    answer_requests,
    repartition_and_group,
)
from earshot.llm.ngram_block import (
    BLOCK_SCHEMA,
    FIRST_REQUEST_ORDER,
    HISTOGRAM_SCHEMA,
    SCORES_SCHEMA,
    Block,
    serialize_block,
)
from earshot.llm.smoothing import Smoothing, buckets_to_counts
from earshot.operators.batches import concat_pages
from earshot.session import get_parallelism
from earshot.workspace import materialize_with_metrics, eager_shuffle_cleanup

_log = logging.getLogger(__name__)


class _CountedCorpus:
    """Materialized corpus blocks and the responses to their n-gram count requests so far."""

    def __init__(self, rows: DataFrame, block_bytes: int, fan_in: int):
        def serialize_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from (
                    serialize_block(batch[chunk])
                    for chunk in slice_by_size(
                        get_lengths(batch["text"]) + 1, block_bytes
                    )
                )

        blocks_df = rows.mapInArrow(serialize_batches, BLOCK_SCHEMA).withColumn(
            "block", F.monotonically_increasing_id()
        )
        self._blocks, metrics = materialize_with_metrics(blocks_df, blocks=F.count("*"))
        self._exchange = CountExchange(
            metrics["blocks"],
            max(metrics["blocks"], get_parallelism(rows.sparkSession)),
            fan_in,
        )
        self._replies: list[DataFrame] = []

    def per_block(
        self, func: Callable[[pa.Table, pa.Table], pa.Table], schema: StructType | str
    ) -> DataFrame:
        """Cogroup each block with its responses and apply ``func`` to each group."""
        n_blocks = self._exchange.n_members
        responses_df = concat_pages(*self._replies)
        cogrouped = repartition_and_group(self._blocks, "block", n_blocks).cogroup(
            repartition_and_group(responses_df, "sender", n_blocks)
        )
        return cogrouped.applyInArrow(func, schema)

    def count(self, order: int) -> dict[str, int]:
        """Fetch every block's corpus-wide counts for ``order``, and return the ``n_words`` and ``n_tokens`` totals."""
        exchange = self._exchange

        def build_requests(
            block_table: pa.Table, responses: pa.Table | None
        ) -> pa.Table:
            # Block IDs are not consecutive, so hash them to distribute blocks across aggregation groups.
            block_id = block_table["block"][0].as_py()
            member_id = xxhash.xxh3_64_intdigest(block_id.to_bytes(8))
            return pa.table(
                exchange.requests(
                    block_id,
                    member_id,
                    *Block(block_table, order, responses).question(),
                )
            )

        def build_initial_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block_row in (
                batch[i : i + 1] for batch in batches for i in range(len(batch))
            ):
                yield from build_requests(pa.table(block_row), None).to_batches()

        requests_df = (
            self.per_block(build_requests, REQUEST_SCHEMA)
            if self._replies
            else self._blocks.mapInArrow(build_initial_requests, REQUEST_SCHEMA)
        )
        responses_df, corpus_stats = answer_requests(exchange, requests_df)
        self._replies.append(
            responses_df.drop(*corpus_stats).withColumn("order", F.lit(order))
        )
        return corpus_stats

    def best_smoothing(
        self, order: int, n_words: int, n_tokens: int
    ) -> list[Smoothing]:
        """Estimate the smoothing for each order from 2 up, using a histogram of all training tokens.

        Counts are bucketed, which bounds the size of the histogram.
        """
        histograms_df = self.per_block(
            lambda block_table, responses: Block(
                block_table, order, responses
            ).histogram(),
            HISTOGRAM_SCHEMA,
        )
        keys = "order", "context", "gram", "word"
        histogram = (
            histograms_df.groupBy(*keys)
            .sum("tokens")
            .toArrow()
            .sort_by([(key, "ascending") for key in keys])
        )
        orders, contexts, ngrams, words, tokens = (
            column.to_numpy() for column in histogram.columns
        )
        fit_inputs = (
            tokens,
            buckets_to_counts(contexts),
            buckets_to_counts(ngrams),
            (buckets_to_counts(words) + 1) / (n_tokens + n_words + 1),
        )
        return [
            Smoothing.most_likely(*(values[orders == n] for values in fit_inputs))
            for n in range(2, order + 1)
        ]


def score_documents(
    docs: DataFrame,
    train_filter: Column,
    order: int = 3,
    smoothing: Smoothing | None = None,
    block_bytes: int = 4 << 20,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Train a model on the rows matching ``train_filter``, and replace every row's ``text`` with its scores.

    Text is split on ASCII whitespace, A to Z are lowercased, and an end-of-text token is appended, so
    a null or empty text has one token. The result has ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``score`` (the text's log10 probability) and ``base_score`` (the same
    under the add-one unigram model that the automaton backs off to). If ``smoothing`` is not given,
    it is estimated for each order from the training counts and logged.

    Duplicate rows are each counted and scored. With no training rows both scores are 0, and empty
    input produces empty output. Other columns pass through unless a result column has the same name.
    ``block_bytes`` and ``fan_in`` limit the work per task and do not affect the results.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    packed_df = pack_documents(
        docs, text=text_or_empty(), training=F.coalesce(train_filter, F.lit(False))
    )
    packed_df = packed_df.withColumn("doc", F.col("doc").dropFields("text"))
    corpus, smoothing_by_order = _CountedCorpus(packed_df, block_bytes, fan_in), [
        smoothing
    ] * (order - 1)
    with eager_shuffle_cleanup(docs.sparkSession):
        corpus_stats = corpus.count(min(order, FIRST_REQUEST_ORDER))
        for higher_order in range(FIRST_REQUEST_ORDER + 1, order + 1):
            corpus.count(higher_order)
        if None in smoothing_by_order:
            smoothing_by_order = corpus.best_smoothing(order, **corpus_stats)
            _log.info("smoothing from order 2 up: %s", smoothing_by_order)

    def score_block(block_table: pa.Table, responses: pa.Table) -> pa.Table:
        return Block(block_table, order, responses).scores(
            smoothing=smoothing_by_order, **corpus_stats
        )

    scores_schema = StructType.fromDDL(SCORES_SCHEMA)
    scored_df = corpus.per_block(
        score_block, StructType([packed_df.schema["doc"], *scores_schema])
    )
    return unpack_documents(
        scored_df, **{name: F.col(name) for name in scores_schema.names}
    )
