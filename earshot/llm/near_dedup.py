"""Group near-duplicate documents using MinHash LSH, a b-bit sketch prefilter and exact Jaccard verification.

Each distinct text is a ``node``. Candidate pairs are never materialized as rows. Work is partitioned
into tiles, each covering one or two bounded blocks of a bucket's members, and a tile emits only
edges that merge two components.

1. Compare every node with the leader of one of its buckets. This connects most of a duplicate
   cluster, regardless of its size, with one comparison per member.
2. Re-bucket the nodes of skewed buckets (caused by a shared template or passage) with prefix
   filtering: any two similar sets must share one of their rarest shingles (Xiao et al., 2008).
3. Compare all pairs in a bucket that are still in different components, so no edge is missed.

Connected components are computed with the large-star/small-star algorithm, or with union-find if
the edge count is small enough for a single task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions.columns import evaluate_once
from earshot.graphs.components import connected_components
from earshot.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    get_lengths,
    runs,
    slice_by_size,
    spans,
    with_computed_columns,
)
from earshot.llm.corpus import (
    document_key,
    fingerprint,
    pack_documents,
    unpack_documents,
    text_or_empty,
)
from earshot.llm.minhash import (
    SIGNATURE_SCHEMA,
    MinHash,
    symmetric_difference_lower_bound,
)
from earshot.llm.sized import Limits
from earshot.operators.joins import attach, approx_semi_join
from earshot.session import get_parallelism
from earshot.workspace import materialize, materialize_with_metrics, release

BLOCK_LOAD = 1 << 20
# A node's load is its shingle count plus this overhead, which bounds both the node count and text size of a block.
_NODE_LOAD = 1 << 10
# Sentinel component id for probe-only nodes, which are compared with other bucket members but not with each other.
_PROBE_BLOCK = -1
_PREFILTER_COLUMNS = ["n_shingles", "sketch", "parity"]
_PAIRS_PER_BATCH = 1 << 15
_TILE_KEYS = ["bucket", "left_block", "right_block"]


def _column_to_matrix(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch[name].flatten().to_numpy().reshape(len(batch), -1)


def _tile_indices(batch: pa.RecordBatch) -> np.ndarray:
    """Return the zero-based tile index of each row in a batch sorted by tile."""
    keys = np.column_stack([batch[name] for name in _TILE_KEYS])
    return lengths_to_offsets((keys[1:] != keys[:-1]).any(axis=1))


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Realign batch boundaries so that no tile spans multiple batches."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_tile_start = _tile_indices(combined).argmax()
        pending = [combined[last_tile_start:]]
        if last_tile_start:
            yield combined[:last_tile_start]
    yield from pending


@dataclass(frozen=True)
class _TileComparator:
    """Per-task comparison of rows sorted by tile and block. Small tiles are processed together in one batch."""

    minhash: MinHash
    threshold: Fraction
    least_estimate: float
    exhaustive: bool = False

    def _candidates(
        self, batch: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded chunks of the row pairs in each tile that pass the prefilters and are not yet connected.

        In an ``exhaustive`` search of all buckets, a pair is emitted only for the first bucket it shares.
        """
        tiles = _tile_indices(batch)
        components = batch["component"].to_numpy()
        bucket = batch["bucket"].to_numpy()
        block, left_block, right_block = (
            batch[name].to_numpy() for name in ("block", "left_block", "right_block")
        )
        sides = 2 * tiles + (block == right_block)
        first_partner = np.maximum(
            np.searchsorted(sides, 2 * tiles + 1), np.arange(len(batch)) + 1
        )
        n_partners = (np.searchsorted(tiles, tiles, "right") - first_partner) * (
            block == left_block
        )
        sketches = _column_to_matrix(batch, "sketch")
        buckets = _column_to_matrix(batch, "buckets")
        sizes = batch["n_shingles"].to_numpy()
        for chunk in slice_by_size(n_partners, _PAIRS_PER_BATCH):
            left = np.repeat(np.arange(chunk.start, chunk.stop), n_partners[chunk])
            right = spans(first_partner[chunk], n_partners[chunk])
            passes_sketch = (
                self.minhash.estimate(sketches[left], sketches[right])
                >= self.least_estimate
            )
            selected = np.flatnonzero(
                passes_sketch & (components[left] != components[right])
            )
            total_size = sizes[left[selected]] + sizes[right[selected]]
            max_overlap = (
                total_size
                - symmetric_difference_lower_bound(
                    batch["parity"], left[selected], right[selected]
                )
            ) // 2
            selected = selected[self._suffices(max_overlap, total_size)]
            if self.exhaustive:
                first_band = (
                    buckets[left[selected]] == buckets[right[selected]]
                ).argmax(axis=1)
                selected = selected[
                    buckets[left[selected], first_band] == bucket[left[selected]]
                ]
            yield left[selected], right[selected]

    def screen(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the rows that belong to a candidate pair and therefore need their text for verification."""
        for batch in _rebatch_by_tile(batches):
            is_candidate = np.zeros(len(batch), bool)
            for left, right in self._candidates(batch):
                is_candidate[left] = is_candidate[right] = True
            yield batch.filter(is_candidate)

    def _suffices(self, overlap: np.ndarray, total_size: np.ndarray) -> np.ndarray:
        """Return whether ``overlap`` meets the Jaccard threshold for two sets whose sizes sum to ``total_size``."""
        return (
            overlap * self.threshold.denominator
            >= (total_size - overlap) * self.threshold.numerator
        )

    def _are_similar(
        self, query: np.ndarray, candidates: list[np.ndarray]
    ) -> np.ndarray:
        shingles = np.concatenate(candidates)
        sizes = np.array([len(candidate) for candidate in candidates])
        is_shared = (
            query.take(np.searchsorted(query, shingles), mode="clip") == shingles
        )
        overlap = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )
        return self._suffices(overlap, len(query) + sizes)

    def confirm(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Verify each tile's candidates and yield edges (``a``, ``b``) between components, at most one per row."""
        for tile_batch in _rebatch_by_tile(
            batch[chunk]
            for batch in batches
            for chunk in slice_by_size(get_lengths(batch["text"]))
        ):
            shingle_sets = self.minhash.shingle_sets(tile_batch["text"])
            old_labels = tile_batch["component"].to_numpy()
            labels = old_labels.copy()
            for left, right in self._candidates(tile_batch):
                for run in runs(left):
                    row = left[run.start]
                    candidates = right[run][labels[right[run]] != labels[row]]
                    if len(candidates):
                        matches = candidates[
                            self._are_similar(
                                shingle_sets[row], [shingle_sets[i] for i in candidates]
                            )
                        ]
                        labels[np.isin(labels, labels[matches])] = labels[row]
            yield pa.record_batch({"a": old_labels, "b": labels}).filter(
                old_labels != labels
            )


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute the ``component`` of each ``node`` for an edge list that fits in a single task."""
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = node = parents[parent]
        return node

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist(), strict=True):
            low, high = sorted((find_root(a), find_root(b)))
            parents[high] = low
    if parents:
        yield pa.record_batch(
            {"node": list(parents), "component": list(map(find_root, parents))}
        )


@dataclass(frozen=True)
class _ComponentSearch:
    """Connected component search over materialized ``nodes`` with their signatures and texts.

    A bucket is unresolved while it contains multiple components. Its summary records the largest
    (``major``) component, a ``leader`` node from it, and the loads of that component and of the rest.
    """

    nodes: DataFrame
    comparison: _TileComparator
    block_load: int
    limits: Limits

    def components(self, summaries: DataFrame) -> DataFrame:
        """Return the nodes labelled with their ``component``."""
        labels = self.nodes.selectExpr("node", "node AS component").limit(0)
        skewed_load = math.inf
        for seed in count():
            labels = self._connect(
                labels,
                self._leader_tiles(self._members(labels, summaries), seed),
                self.comparison,
            )
            prev_skewed_load = skewed_load
            summaries, skewed_load = self._summarize(self._members(labels, summaries))
            # Repeat the leader pass as long as it reduces the skewed load by at least a quarter.
            if not 0 < skewed_load <= prev_skewed_load * 3 / 4:
                break
        members = self._members(labels, summaries)
        if skewed_load:
            rebucketed = self._by_rare_shingles(members.filter(self._is_crowded()))
            members = (
                members.filter(~self._is_crowded())
                .select(rebucketed.columns)
                .union(rebucketed)
            )
        exhaustive_comparator = replace(self.comparison, exhaustive=True)
        tiles = self._all_tiles(members)
        candidates = self._in_order(tiles).mapInArrow(
            exhaustive_comparator.screen, tiles.schema
        )
        return self._labelled(self._connect(labels, candidates, exhaustive_comparator))

    def _labelled(self, labels: DataFrame) -> DataFrame:
        return self.nodes.join(labels, "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        )

    def _members(self, labels: DataFrame, summaries: DataFrame) -> DataFrame:
        """Return one row per node and unresolved bucket, with the current component and the bucket summary."""
        banded = (
            self._labelled(labels)
            .drop("text", "content")
            .withColumn("bucket", F.explode("buckets"))
        )
        return self._in_blocks(
            banded.join(summaries, "bucket").withColumn("visits", F.lit(False))
        )

    def _n_blocks(self, load_col: str) -> Column:
        return F.ceil(F.col(load_col) / self.block_load)

    def _in_blocks(self, members: DataFrame) -> DataFrame:
        """Hash members into blocks, numbered down from -1 for the major component and up from 0 for the rest."""
        major_block, minor_block = (
            F.pmod(F.xxhash64("node"), self._n_blocks(load_col))
            for load_col in ("major_load", "minor_load")
        )
        is_major = F.expr(f"if(major = {_PROBE_BLOCK}, visits, component = major)")
        return members.withColumn(
            "block", F.when(is_major, -1 - major_block).otherwise(minor_block)
        )

    def _is_crowded(self) -> Column:
        return F.col("minor_load") > self.block_load

    def _summarize(self, members: DataFrame) -> tuple[DataFrame, int]:
        """Return the summaries of unresolved buckets and the total ``minor_load`` of the skewed ones."""
        load_aggs = F.sum("load").alias("load"), F.sum(
            F.expr("if(visits, load, 0)")
        ).alias("visiting")
        component_stats = members.groupBy("bucket", "component").agg(
            *load_aggs, F.max("node").alias("leader")
        )
        probe_component = F.expr(
            f"struct(sum(visiting) AS load, {_PROBE_BLOCK}L AS component, {_PROBE_BLOCK}L AS leader)"
        )
        largest = F.greatest(
            F.max(F.struct("load", "component", "leader")), probe_component
        ).alias("top")
        buckets = (
            component_stats.groupBy("bucket")
            .agg(largest, F.sum("load").alias("total"))
            .filter("total > top.load")
        )
        summaries = buckets.selectExpr(
            "bucket",
            "top.component AS major",
            "top.leader",
            "top.load AS major_load",
            "total - top.load AS minor_load",
        )
        skewed_load = F.sum(F.when(self._is_crowded(), F.col("minor_load")))
        materialized, metrics = materialize_with_metrics(
            summaries, rows=F.count("*"), crowd=skewed_load
        )
        return (
            self.limits.joinable(materialized, metrics["rows"]),
            metrics["crowd"] or 0,
        )

    def _leader_tiles(self, members: DataFrame, seed: int) -> DataFrame:
        """Build tiles that pair each node with the leader of one bucket where it is outside the major component."""
        membership = F.struct("bucket", "block", "component", "leader", "major")
        choice = F.min_by(membership, F.xxhash64("bucket", F.lit(seed))).alias("choice")
        assignments = (
            members.filter("component <> major")
            .groupBy("node")
            .agg(choice)
            .select("node", "choice.*")
        )
        stack_expr = "stack(2, node, component, block, leader, major, -1L) AS (node, component, block)"
        return assignments.selectExpr(
            "bucket", "-1L AS left_block", "block AS right_block", stack_expr
        ).distinct()

    def _all_tiles(self, members: DataFrame) -> DataFrame:
        """Build a tile for every pair of blocks in a bucket, except pairs within the major component."""
        min_partner = F.when(F.col("block") < 0, 0).otherwise(
            -self._n_blocks("major_load")
        )
        replicated = members.withColumn(
            "partner",
            F.explode(F.sequence(min_partner, self._n_blocks("minor_load") - 1)),
        )
        tile_exprs = (
            "bucket",
            "least(block, partner) AS left_block",
            "greatest(block, partner) AS right_block",
        )
        return replicated.selectExpr(
            *tile_exprs, "node", "component", "block", "buckets", *_PREFILTER_COLUMNS
        )

    def _shared_shingles(self, skewed_members: DataFrame) -> DataFrame:
        """List the shingles that each node shares with other components, ``rarest`` first.

        Each shingle is identified by a hash of the nodes that contain it.
        """
        minhash = self.comparison.minhash

        def compute_shingles(texts: pa.Array) -> list[pa.Array]:
            shingle_sets = minhash.shingle_sets(texts)
            return [
                to_list_array(
                    np.concatenate(shingle_sets).view(np.int64),
                    lengths_to_offsets([len(shingles) for shingles in shingle_sets]),
                )
            ]

        texts = (
            skewed_members.select("node", "component")
            .distinct()
            .join(self.nodes.select("node", "text"), "node")
        )
        repartitioned = texts.repartition(get_parallelism(texts.sparkSession), "node")
        shingle_sets = materialize(
            with_computed_columns(
                repartitioned, "text", compute_shingles, "shingles array<bigint>"
            ).drop("text")
        )
        shingles = shingle_sets.selectExpr(
            "node",
            "component",
            "size(shingles) AS size",
            "explode(shingles) AS shingle",
        )
        shingle_aggs = F.count("*").alias("frequency"), F.bit_xor(
            F.xxhash64("node")
        ).alias("holders")
        shingle_stats = shingles.groupBy("shingle").agg(
            *shingle_aggs, (F.min("component") < F.max("component")).alias("shared")
        )
        by_node = attach(shingles, shingle_stats.filter("shared"), ["shingle"]).groupBy(
            "node", "component", "size"
        )
        return by_node.agg(
            F.sort_array(F.collect_list(F.struct("frequency", "holders")))[
                "holders"
            ].alias("rarest")
        )

    def _by_rare_shingles(self, skewed_members: DataFrame) -> DataFrame:
        """Re-bucket members of skewed buckets by prefix filtering. Shingles found in the same nodes form one bucket.

        Sets with the required overlap must share a shingle in their rarest-first prefixes. The smaller
        set needs a higher overlap, so it is indexed in fewer buckets and only probes the rest (``visits``).
        """
        threshold = self.comparison.threshold

        def get_prefix(overlap_ratio: Fraction) -> Column:
            min_overlap = F.expr(
                f"(bigint(size) * {overlap_ratio.numerator} + {overlap_ratio.denominator - 1}) div {overlap_ratio.denominator}"
            )
            length = F.greatest(F.size("rarest") - min_overlap + 1, F.lit(0))
            return F.array_distinct(F.slice("rarest", 1, length.cast("int")))

        index_prefix_length = F.size(get_prefix(2 * threshold / (1 + threshold))).alias(
            "n_homes"
        )
        prefixed = self._shared_shingles(skewed_members).select(
            "*", index_prefix_length
        )
        exploded = prefixed.select(
            "*", F.posexplode(get_prefix(threshold)).alias("place", "bucket")
        )
        columns = (
            "node",
            "component",
            "bucket",
            f"size + {_NODE_LOAD}L AS load",
            "place >= n_homes AS visits",
        )
        members = materialize(exploded.selectExpr(*columns))
        blocked = self._in_blocks(members.join(self._summarize(members)[0], "bucket"))
        # Set every band to this bucket so that no pair is deferred to another bucket.
        banded = blocked.withColumn(
            "buckets", F.array_repeat("bucket", self.comparison.minhash.bands)
        )
        return banded.join(self.nodes.select("node", *_PREFILTER_COLUMNS), "node")

    def _in_order(self, tiles: DataFrame) -> DataFrame:
        return tiles.repartition(
            get_parallelism(tiles.sparkSession), *_TILE_KEYS
        ).sortWithinPartitions(*_TILE_KEYS, "block")

    def _connect(
        self, labels: DataFrame, tiles: DataFrame, comparator: _TileComparator
    ) -> DataFrame:
        """Merge the edges from ``tiles`` into ``labels``; return ``node`` and ``component`` for all linked nodes."""
        missing_cols = [
            name
            for name in ("buckets", *_PREFILTER_COLUMNS, "text")
            if name not in tiles.columns
        ]
        texts = tiles.join(self.nodes.select("node", *missing_cols), "node")
        verified_edges = self._in_order(texts).mapInArrow(
            comparator.confirm, "a bigint, b bigint"
        )
        edges, metrics = materialize_with_metrics(
            verified_edges.union(labels), rows=F.count("*")
        )
        if metrics["rows"] <= self.limits.task_rows:
            components = edges.coalesce(1).mapInArrow(
                _union_find, "node bigint, component bigint"
            )
        else:
            components = connected_components(edges).selectExpr(
                "id AS node", "component"
            )
        labels = self.limits.lookup_table(components)
        release(edges)
        return labels


def _find_candidate_buckets(signatures: DataFrame) -> DataFrame:
    """Build the initial summaries of buckets with multiple distinct texts, treating each node as its own component."""
    banded = signatures.filter("n_shingles > 0").withColumn(
        "bucket", F.explode("buckets")
    )
    has_distinct_texts = (F.min("content.low") < F.max("content.low")).alias("differ")
    load_aggs = F.max("load").alias("major_load"), (
        F.sum("load") - F.max("load")
    ).alias("minor_load")
    buckets = banded.groupBy("bucket").agg(
        F.max("node").alias("major"),
        F.max("node").alias("leader"),
        *load_aggs,
        has_distinct_texts,
    )
    return buckets.filter("differ").drop("differ")


def _get_candidate_nodes(
    docs: DataFrame, signatures: DataFrame, buckets: DataFrame
) -> DataFrame:
    """Return one row per distinct text in ``buckets``, with its signature, text and highest node id."""
    banded = signatures.select("content", F.explode("buckets").alias("bucket"))
    contents = docs.select(
        evaluate_once(fingerprint(text_or_empty())).alias("content"),
        text_or_empty().alias("text"),
    )
    combined = signatures.drop("doc_id").unionByName(contents, allowMissingColumns=True)
    candidates = approx_semi_join(
        combined, banded.join(buckets, "bucket", "left_semi"), "content"
    )
    value_aggs = [
        F.any_value(name, True).alias(name)
        for name in combined.columns
        if name not in ("content", "node")
    ]
    return candidates.groupBy("content").agg(F.max("node").alias("node"), *value_aggs)


def group_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    threshold: float = 0.8,
    block_load: int = BLOCK_LOAD,
    limits: Limits = Limits(),
) -> DataFrame:
    """Return ``doc_id``, ``key``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each input row.

    Documents are linked if the Jaccard similarity of their full shingle sets is at least ``threshold``.
    ``component_id`` is the smallest id in the connected component, and that document is the one kept.
    Null, empty or blank texts have no shingles and are never linked. Null ids rank last, and ties
    between different texts with the same id go to the lower fingerprint. Rows with identical id and
    text get the same result. ``block_load`` and ``limits`` bound the work per task without affecting
    the result. Other columns are ignored, and empty input produces empty output.
    """
    texts = docs.select(
        "doc_id",
        fingerprint(text_or_empty()).alias("content"),
        text_or_empty().alias("text"),
    )
    signatures = with_computed_columns(
        texts, "text", minhash.sign, SIGNATURE_SCHEMA
    ).drop("text")
    node_cols = {
        "node": F.monotonically_increasing_id(),
        "load": F.col("n_shingles") + _NODE_LOAD,
    }
    signatures = materialize(signatures.withColumns(node_cols))
    buckets = limits.lookup_table(_find_candidate_buckets(signatures))
    comparator = _TileComparator(
        minhash,
        Fraction(threshold).limit_denominator(10**6),
        minhash.least_estimate(threshold),
    )
    search = _ComponentSearch(
        materialize(_get_candidate_nodes(docs, signatures, buckets)),
        comparator,
        block_load,
        limits,
    )
    components = search.components(buckets).select("content", "component")

    # Texts with no candidates are grouped with their exact duplicates; texts with no shingles stay singletons.
    singleton_id = F.when(F.col("n_shingles") == 0, F.col("node"))
    group_key = F.struct(
        F.coalesce(singleton_id, "component"),
        F.when(F.isnull("component"), F.col("content")),
    ).alias("group")
    doc_key = document_key(F.col("content")).alias("key")
    labelled = signatures.join(components, "content", "left").select(
        doc_key, "n_shingles", group_key
    )
    return attach(
        labelled, labelled.groupBy("group").agg(F.min("key").alias("best")), ["group"]
    ).selectExpr(
        "key.doc_id",
        "key",
        "n_shingles",
        "best.doc_id AS component_id",
        "key = best AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), threshold: float = 0.8
) -> DataFrame:
    """Keep one row, with all its columns, per ``group_near_duplicates`` group. Repeated rows are deduplicated too."""
    representatives = group_near_duplicates(docs, minhash, threshold).filter("kept")
    # Match the join key types exactly so that the join reuses the shuffle from dropDuplicates.
    keyed = pack_documents(
        docs, key=document_key().cast(representatives.schema["key"].dataType)
    )
    return unpack_documents(
        keyed.dropDuplicates(["key"]).join(representatives, "key", "left_semi")
    )
