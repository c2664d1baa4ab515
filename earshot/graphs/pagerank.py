"""Weighted PageRank with a guaranteed relative error bound.

A dangling vertex distributes its score uniformly, just as teleportation does. The scores are
therefore proportional to the solution of ``y = 1 + damping * P'y``, and no step needs a global
sum. Each vertex holds a ``score`` and the residual of its equation; a step propagates the residuals
along the edges. If no residual exceeds ``e``, every score has a relative error of at most ``e``.

After each cycle of steps, reduced rank extrapolation (Sidi, 2008) combines the iterates so that the
residuals nearly cancel. This saves more than half of the passes over the edges.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.graphs.messages import ShardedGraph, own
from earshot.workspace import materialize_with_metrics, release

_STEPS_PER_CYCLE = 8
# Extrapolation can stall in rare cases, so later cycles fall back to plain iteration, which always converges.
_EXTRAPOLATED_CYCLES = 8
_RESIDUALS = [f"residual_{step}" for step in range(_STEPS_PER_CYCLE + 1)]
_LAST_STEP_ONLY = np.eye(len(_RESIDUALS))[-1]


def _weighted_sum(weights: Sequence[float], columns: Sequence[str]) -> Column:
    return sum(
        F.col(name) * float(weight)
        for weight, name in zip(weights, columns, strict=True)
    )


def _solve_extrapolation_weights(inner_products: Sequence[float]) -> np.ndarray:
    """Return weights that sum to 1 and minimise the combined residual's norm, given the flattened Gram matrix."""
    gram_matrix = np.reshape(inner_products, (len(_RESIDUALS), -1))
    ridge = np.diag(gram_matrix.diagonal() * 1e-12 + gram_matrix[0, 0] * 1e-24)
    weights = np.linalg.solve(gram_matrix + ridge, np.ones(len(gram_matrix)))
    return weights / weights.sum()


def _propagate_residuals(
    graph: ShardedGraph, state: DataFrame, damping: float
) -> DataFrame:
    """Propagate the initial residual along the edges for one cycle, keeping each step's residual as a column."""
    state_aggs = [own("shards"), own("score")]
    damped_weight = (
        F.coalesce(F.try_divide("weight", "out_weight"), F.lit(0.0)) * damping
    )
    for previous_col, next_col in pairwise(_RESIDUALS):
        state_aggs.append(own(previous_col))
        next_residual = F.sum(F.col(previous_col) * damped_weight).alias(next_col)
        state = (
            graph.send(state)
            .groupBy(F.col("dst").alias("id"))
            .agg(*state_aggs, next_residual)
        )
    return state


def _extrapolate(iterates: DataFrame, weights: np.ndarray) -> DataFrame:
    """Return the score and residual of a weighted mean of the iterates.

    Each residual contributes to the score of every later iterate.
    """
    score = F.col("score") + _weighted_sum(1 - weights.cumsum(), _RESIDUALS)
    return iterates.select(
        "id",
        "shards",
        score.alias("score"),
        _weighted_sum(weights, _RESIDUALS).alias(_RESIDUALS[0]),
    )


def page_rank(
    graph: ShardedGraph, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Return each vertex's ``id`` and ``score``. Scores sum to 1, each with relative error at most ``tolerance``."""
    inner_products = F.array(
        *(
            F.expr(f"sum({first} * {second})")
            for first in _RESIDUALS
            for second in _RESIDUALS
        )
    )
    state = graph.vertices().select(
        "id", "shards", F.lit(0.0).alias("score"), F.lit(1.0).alias(_RESIDUALS[0])
    )
    previous = state
    for cycle in count():
        iterates, metrics = materialize_with_metrics(
            _propagate_residuals(graph, state, damping),
            n=F.count("*"),
            products=inner_products,
        )
        release(previous)
        previous = iterates
        if not metrics["n"]:
            return iterates.select("id", "score")
        state = _extrapolate(
            iterates,
            (
                _solve_extrapolation_weights(metrics["products"])
                if cycle < _EXTRAPOLATED_CYCLES
                else _LAST_STEP_ONLY
            ),
        )
        max_residual, total_score = state.agg(
            F.max(F.abs(_RESIDUALS[0])), F.sum("score")
        ).first()
        # The total used for normalisation can have the same relative error as each score.
        if 2 * max_residual <= tolerance * (1 - max_residual):
            return state.select("id", (F.col("score") / total_score).alias("score"))
