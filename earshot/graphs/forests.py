"""Compute the root and depth of each vertex in a forest using pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.operators.batches import concat_pages
from earshot.workspace import materialize, materialize_with_metrics

# Three jumps against the same lookup table quadruple the distance covered by each materialized step.
_JUMPS_PER_STEP = 3


def _jump_pointers(vertices: DataFrame, pointers: DataFrame) -> DataFrame:
    """Replace each vertex's ancestor with that ancestor's ancestor. An ancestor missing from ``pointers`` is a root."""
    ancestors = pointers.select(
        F.col("id").alias("ancestor"),
        F.struct("ancestor", "depth", "at_root").alias("above"),
    )
    return vertices.join(ancestors, "ancestor", "left").selectExpr(
        "id",
        "coalesce(above.ancestor, ancestor) AS ancestor",
        "depth + coalesce(above.depth, 0) AS depth",
        "coalesce(above.at_root, true) AS at_root",
    )


def find_roots(children: DataFrame) -> DataFrame:
    """Return the ``root`` and ``depth`` for each ``id``, ``parent`` row. Both are null if its path enters a cycle.

    A parent with no row of its own is a root. Only unresolved vertices are rewritten. Each step resolves
    at least one of them as long as any can reach a root, so the loop stops when a step makes no progress.
    """
    unresolved = materialize(
        children.selectExpr(
            "id", "parent AS ancestor", "1L AS depth", "false AS at_root"
        )
    )
    resolved: list[DataFrame] = []
    while True:
        pointers = concat_pages(unresolved, *resolved)
        for _ in range(_JUMPS_PER_STEP):
            unresolved = _jump_pointers(unresolved, pointers)
        updated, counts = materialize_with_metrics(
            unresolved, rows=F.count("*"), arrived=F.count_if("at_root")
        )
        resolved.append(updated.filter("at_root"))
        unresolved = updated.filter("NOT at_root")
        if counts["arrived"] in (0, counts["rows"]):
            return concat_pages(unresolved, *resolved).selectExpr(
                "id",
                "if(at_root, ancestor, NULL) AS root",
                "if(at_root, depth, NULL) AS depth",
            )
