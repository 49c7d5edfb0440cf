"""Reproducible global shuffle into shards, by a permutation that any row can compute for itself.

Rows are numbered by rank in the order of a key.  A Feistel network permutes the numbers, and the
permuted number gives shard and slot by division.  No row needs to know where any other row went.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Rounds of the Feistel network.
ROUNDS = 6

#: Rows that one numbering task sorts, on average.
BUCKET_ROWS = 50_000


def number_rows(df: DataFrame, key: list[str], name: str) -> tuple[DataFrame, int]:
    """Add ``name``, a gapless number from 0 for every row, and return the number of rows too.

    The order is that of a hash of the key's first column, then the key itself.  It depends on the
    rows alone, not on files or partitions.  Rows with equal keys are interchangeable.  Every
    bucket of hashes is sorted on its own, and the counts of earlier buckets are added.
    """
    total = df.count()
    buckets = max(1, math.ceil(total / BUCKET_ROWS)) * 8
    bucket = F.pmod(F.xxhash64(key[0]), F.lit(buckets))
    counts = df.select(bucket.alias("_bucket")).groupBy("_bucket").agg(F.count("*").alias("_rows"))
    before = counts.select("_bucket", (F.sum("_rows").over(Window.orderBy("_bucket")) - F.col("_rows")).alias("_before"))
    ranked = df.withColumn("_bucket", bucket).withColumn(
        name, F.row_number().over(Window.partitionBy("_bucket").orderBy(*key)))
    numbered = ranked.join(before, "_bucket").withColumn(name, F.col("_before") + F.col(name) - 1)
    return numbered.select(*df.columns, name), total


def _feistel(place: Column, side: int, seed: int) -> Column:
    """Send a place of a grid with ``side`` rows and columns through the Feistel network."""
    def swap(halves: Column, at: Column) -> Column:
        moved = halves["left"] + F.pmod(F.xxhash64(halves["right"], at), F.lit(side))
        return F.struct(halves["right"].alias("left"), (moved % side).alias("right"))

    start = F.struct(F.floor(place / side).alias("left"), (place % side).alias("right"))
    rounds = F.array(*[F.lit(seed * ROUNDS + at) for at in range(ROUNDS)])
    return F.aggregate(rounds, start, swap, lambda halves: halves["left"] * side + halves["right"])


def permute(spark: SparkSession, number: Column, total: int, seed: int) -> Column:
    """A permutation of the numbers 0 to ``total - 1``.

    The network works on the smallest square grid with ``total`` places.  A number that lands on a
    place beyond ``total`` walks on until it is inside.  The longest such walk is measured on the
    few outside places first, so exactly the steps that some row may need are planned.
    """
    side = math.isqrt(max(total, 1) - 1) + 1
    return _walk(_feistel(number, side, seed), total, side, seed, _longest_walk(spark, total, side, seed))


def _walk(place: Column, total: int, side: int, seed: int, steps: int) -> Column:
    """Move a place on, at most ``steps`` times, until it is below ``total``."""
    if not steps:
        return place
    return F.aggregate(F.array(*[F.lit(step) for step in range(steps)]), place, lambda at, _: F.when(
        at >= total, _feistel(at, side, seed)).otherwise(at))


def _longest_walk(spark: SparkSession, total: int, side: int, seed: int) -> int:
    """Steps after which every outside place is inside, but for those that only lead to each other."""
    left, steps = side * side - total, 0
    while left:
        still = spark.range(total, side * side).where(
            _walk(F.col("id"), total, side, seed, steps + 1) >= total).count()
        if still == left:
            break
        left, steps = still, steps + 1
    return steps


def shard(df: DataFrame, shards: int, key: list[str], seed: int = 1) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot`` (gapless from 0 in its shard) to every row.

    Shard sizes differ by one row at most.  ``key`` names columns whose order tells rows apart: equal
    rows may swap places, null keys sort first.  The same rows and seed give the same result however they are
    stored.  An empty table gives an empty table.  Existing columns ``shard`` and ``slot`` are replaced.
    """
    df = df.drop("shard", "slot")
    numbered, total = number_rows(df, key, "_place")
    placed = numbered.withColumn("_place", permute(df.sparkSession, F.col("_place"), total, seed))
    return placed.select(*df.columns, (F.col("_place") % shards).cast("int").alias("shard"),
                         F.floor(F.col("_place") / shards).alias("slot"))
