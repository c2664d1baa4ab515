"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014).

The edge count never grows, and even a long chain converges in a logarithmic number of iterations.
Each edge is stored once, as its ``high`` and ``low`` endpoints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.operators.joins import attach
from earshot.workspace import materialize, release


def _min_neighbours(edges: DataFrame, key_col: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(key_col)).agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each vertex's higher neighbours to the minimum vertex in its neighbourhood."""
    joined = attach(edges, _min_neighbours(edges, "low"), ["low"], "left")
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each vertex and its lower neighbours to the minimum of those neighbours."""
    joined = attach(edges, _min_neighbours(edges, "high"), ["high"])
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every vertex with a lower neighbour has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "id")
    )
    not_converged = (F.max("is_high") == 1) & (F.count("*") > 1)
    return (
        endpoints.groupBy("id")
        .agg(not_converged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Find the connected components of the graph whose edges have endpoints ``a`` and ``b``.

    For each vertex linked to another, returns its ``id``, its ``component`` (the minimum id in it)
    and the component's ``size``.
    """
    ordered = links.filter("a <> b").select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    edges = materialize(ordered.distinct())
    while not _is_star_forest(edges):
        previous_edges = edges
        edges = materialize(_small_star(_large_star(edges)))
        release(previous_edges)
    sizes = edges.groupBy("low").agg((F.count("*") + 1).alias("size"))
    members = attach(edges, sizes, ["low"]).unionByName(
        sizes.withColumn("high", F.col("low"))
    )
    return members.select(
        F.col("high").alias("id"), F.col("low").alias("component"), "size"
    )
