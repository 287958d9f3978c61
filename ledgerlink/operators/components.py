"""Connected components of an undirected graph given as an edge DataFrame.

Alternating star steps: a *large* step points every larger neighbour of a node at the smallest
node around it, a *small* step does the same for the node and its smaller neighbours.  Both keep
the components as they are, and after O(log^2 n) rounds every component is one star around its
smallest node, whatever the order of the keys along a chain.

Each step is a grouped ``min`` (partial aggregation before the shuffle) and a join, so a node with
very many neighbours is never gathered in one task: adaptive execution splits its side of the join.
Every round is checkpointed, so lineage stays short and a lost executor recomputes one round at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlink.session import shared_dir


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), "b")).groupBy("a").agg(F.min("b").alias("low"))
    return both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct()


def _unfinished(edges: DataFrame) -> DataFrame:
    """Nodes that still hang below two others, or both below one and above another."""
    roles = edges.select(F.col("a").alias("node"), F.lit(1).alias("below"), F.lit(0).alias("above")).unionByName(
        edges.select(F.col("b").alias("node"), F.lit(0).alias("below"), F.lit(1).alias("above")))
    return roles.groupBy("node").agg(F.sum("below").alias("below"), F.max("above").alias("above")).where("below + above > 1")


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst",
                         on_round: Callable[[int], None] | None = None) -> DataFrame:
    """``(node, label, size)``: label is the smallest node of the component, size its node count.

    Edges with a null end are ignored.  ``on_round`` is called with the number of each round.
    """
    shared_dir(edges.sparkSession)
    pairs = edges.select(F.col(src).alias("x"), F.col(dst).alias("y")).where("x is not null and y is not null")
    alone = pairs.where("x = y").select(F.col("x").alias("node"), F.col("x").alias("label"))
    stars = (pairs.where("x != y").select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b"))
             .distinct().checkpoint(eager=True))
    rounds = 0
    while not _unfinished(stars).isEmpty():
        rounds += 1
        if on_round:
            on_round(rounds)
        stars = _small_star(_large_star(stars)).checkpoint(eager=True)
    below = stars.select(F.col("a").alias("node"), F.col("b").alias("label"))
    above = stars.select(F.col("b").alias("node"), F.col("b").alias("label"))
    labels = below.unionByName(above).unionByName(alone).groupBy("node").agg(F.min("label").alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select("node", "label", "size")
