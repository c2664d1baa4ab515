"""Modularity-based community detection, following the Louvain method (Blondel et al., 2008)."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.graphs.messages import ShardedGraph, is_self_loop, own
from earshot.operators.joins import attach
from earshot.workspace import materialize, materialize_with_metrics, release

# If all vertices moved at once, neighbours would keep swapping communities.
_ACTIVE_VERTEX_PERCENT = 60


def _with_target_degrees(graph: ShardedGraph) -> ShardedGraph:
    """Add the destination vertex's ``degree`` to each edge, which avoids a join in every pass."""
    degrees = graph.vertices().select(
        F.col("id").alias("dst"), F.col("out_weight").alias("degree")
    )
    return ShardedGraph.store(attach(graph.edges, degrees, ["dst"]))


def _run_local_move_pass(
    graph: ShardedGraph, state: DataFrame, total_weight: float, seed: int
) -> DataFrame:
    """Move a pseudo-random subset of vertices to the neighbouring community with the highest modularity gain.

    ``share`` is each vertex's modularity contribution before the moves, scaled by ``total_weight``.
    """
    volumes = state.groupBy("community").agg(F.sum("degree").alias("volume"))
    candidates = (
        graph.send(attach(state.drop("degree"), volumes, ["community"]))
        .groupBy(F.col("dst").alias("id"), "degree", "community", "volume")
        .agg(
            F.sum(F.when(is_self_loop(), 0).otherwise(F.col("weight"))).alias("ties"),
            F.sum("weight").alias("inside"),
            own("shards"),
        )
    )
    # A vertex's self-loop message appears only in the group for its current community.
    is_current = F.col("shards").isNotNull()
    volume_excluding_self = F.col("volume") - F.when(
        is_current, F.col("degree")
    ).otherwise(0)
    gain = F.col("ties") - volume_excluding_self / total_weight * F.col("degree")
    is_active = F.pmod(F.xxhash64("id", F.lit(seed)), 100) < _ACTIVE_VERTEX_PERCENT
    best_community = F.max_by("community", F.struct(gain, is_current, "community"))
    contribution = F.sum(
        F.when(
            is_current,
            F.col("inside") - F.col("volume") / total_weight * F.col("degree"),
        )
    ).alias("share")
    by_vertex = candidates.filter(is_current | is_active).groupBy("id", "degree")
    return by_vertex.agg(
        F.max("shards").alias("shards"), best_community.alias("community"), contribution
    )


def _optimize_modularity(
    graph: ShardedGraph, total_weight: float, tolerance: float, seeds: Iterator[int]
) -> tuple[DataFrame, float]:
    """Run passes until modularity improves by less than ``tolerance``. Return the best state and its gain."""
    states = [
        graph.vertices().selectExpr(
            "id", "shards", "out_weight AS degree", "id AS community"
        )
    ]
    annotated = _with_target_degrees(graph)
    modularity: list[float] = []
    while len(modularity) < 2 or modularity[-1] - modularity[-2] >= tolerance:
        next_state = _run_local_move_pass(
            annotated, states[-1].drop("share"), total_weight, next(seeds)
        )
        state, metrics = materialize_with_metrics(next_state, total=F.sum("share"))
        states.append(state)
        modularity.append(round((metrics["total"] or 0) / total_weight, 9))
    best_state = states.pop(modularity.index(max(modularity)))
    release(annotated.edges, *states)
    return best_state, max(modularity) - modularity[0]


def _contract_graph(graph: ShardedGraph, state: DataFrame) -> ShardedGraph:
    """Contract each community into a single vertex; intra-community edges become self-loops."""
    targets = state.select(F.col("id").alias("dst"), F.col("community").alias("target"))
    labelled_edges = graph.send(state).join(targets, "dst")
    edges = labelled_edges.select(
        F.col("community").alias("src"), F.col("target").alias("dst"), "weight"
    )
    return ShardedGraph.build(state.select(F.col("community").alias("id")), edges)


def detect_communities(graph: ShardedGraph, tolerance: float = 0.01) -> DataFrame:
    """Return each vertex's ``id`` and ``community``. The graph must contain every edge in both directions.

    Each level runs local moves until convergence and then contracts every community into one vertex.
    Iteration stops when a level's modularity gain is below ``tolerance``. Labels propagate only along
    edges and never leave their connected component. The result does not depend on the partitioning.
    """
    if tolerance <= 0:
        raise ValueError("the tolerance must be positive")
    total_weight = float(graph.edges.agg(F.sum("weight")).first()[0] or 1)
    seeds = count()
    level_graph = graph
    membership = graph.vertices().select(F.col("id").alias("member"), "id")
    while True:
        state, gain = _optimize_modularity(level_graph, total_weight, tolerance, seeds)
        superseded = (
            [membership, state]
            if level_graph is graph
            else [membership, state, level_graph.edges]
        )
        membership = materialize(
            membership.join(state, "id").select(
                "member", F.col("community").alias("id")
            )
        )
        level_graph = _contract_graph(level_graph, state) if gain >= tolerance else None
        release(*superseded)
        if level_graph is None:
            return membership.select(
                F.col("member").alias("id"), F.col("id").alias("community")
            )
