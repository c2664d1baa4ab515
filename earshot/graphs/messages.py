"""Message passing along graph edges, with salted join keys to avoid skew from high-degree vertices."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.operators.joins import attach
from earshot.workspace import materialize_bucketed

EDGES_PER_SHARD = 100_000


def is_self_loop() -> Column:
    """Return whether an edge's source and destination are the same vertex."""
    return F.col("src") == F.col("dst")


def own(col_name: str) -> Column:
    """Return an aggregate that extracts a vertex's own value of a state column from its self-loop message."""
    return F.max(F.when(is_self_loop(), F.col(col_name))).alias(col_name)


@dataclass(frozen=True)
class ShardedGraph:
    """Materialized edges with ``src``, ``dst``, ``weight``, and the source's ``out_weight``.

    Each vertex's edges are salted across ``shards`` join keys, in proportion to its out-degree.
    Every vertex has a self-loop, added with weight 0 if missing, which carries its state into the
    next iteration without a second join.
    """

    edges: DataFrame

    @classmethod
    def build(
        cls,
        vertices: DataFrame,
        edges: DataFrame,
        edges_per_shard: int = EDGES_PER_SHARD,
    ) -> ShardedGraph:
        """Build a graph from vertices with ``id`` and directed edges between them, summing parallel edge weights."""
        self_loops = vertices.select(
            F.col("id").alias("src"), F.col("id").alias("dst"), F.lit(0).alias("weight")
        )
        merged = (
            edges.unionByName(self_loops)
            .groupBy("src", "dst")
            .agg(F.sum("weight").alias("weight"))
        )
        source_stats = merged.groupBy("src").agg(
            F.sum("weight").alias("out_weight"),
            F.ceil(F.count("*") / edges_per_shard).alias("shards"),
        )
        salted = attach(merged, source_stats, ["src"]).withColumn(
            "shard", F.pmod(F.xxhash64("dst"), "shards")
        )
        return cls.store(salted)

    @classmethod
    def store(cls, salted: DataFrame) -> ShardedGraph:
        """Build a graph from edges that already have a ``shard``.

        Edges are bucketed once by ``src`` and ``shard``, so ``send`` shuffles only the state.
        """
        return cls(materialize_bucketed(salted, "src", "shard"))

    def vertices(self) -> DataFrame:
        """Return the ``id``, ``shards`` and ``out_weight`` of every vertex."""
        return self.edges.filter(is_self_loop()).select(
            F.col("src").alias("id"), "shards", "out_weight"
        )

    def send(self, state: DataFrame) -> DataFrame:
        """Join each edge to its source vertex's row in ``state``, which must have ``id`` and ``shards``."""
        replicated = state.withColumn(
            "shard", F.expr("explode(sequence(0, shards - 1))")
        ).withColumnRenamed("id", "src")
        return replicated.join(self.edges.drop("shards"), ["src", "shard"])
