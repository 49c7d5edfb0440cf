"""Connected components of a link table, as repeated joins and minima over written tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagefeed.llm.storage import written


def connected_components(links: DataFrame) -> DataFrame:
    """One row ``(node, component)`` for each linked node; the component is its smallest node.

    ``links`` has two columns of node ids, in any order and with repeats.  Each round lets every
    node point its larger neighbours, then its smaller ones, at the smallest node it knows
    (the large-star and small-star steps), so long chains shrink by halves.  Every round is a
    written table, and the loop ends when a round changes nothing.
    """
    a, b = links.columns
    edges = written(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))
                    .where("node != component").distinct(), "links")
    before = None
    while (state := _state(edges)) != before:
        before = state
        edges = written(_small_star(_large_star(edges)), "components")
    return edges


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("node", F.col("component").alias("near")).union(
        edges.select(F.col("component").alias("node"), F.col("node").alias("near")))
    least = both.groupBy("node").agg(F.least("node", F.min("near")).alias("component"))
    return (both.join(least, "node").where("near > node")
            .select(F.col("near").alias("node"), "component").distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("node").agg(F.min("component").alias("least"))
    moved = edges.join(least, "node").where("component != least").select(
        F.col("component").alias("node"), F.col("least").alias("component"))
    return moved.union(least.select("node", F.col("least").alias("component"))).distinct()
