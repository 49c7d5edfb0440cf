"""Mix sources to target weights: exact quotas of source blocks, split over output shards by a tree.

Every source's documents, in a fixed random order, form one long strip of words.  The mix takes the
strip's first words up to the source's target, starting over where a source is repeated, and cuts
that into blocks.  A tree splits the numbers of blocks: each node gives its left half of the
shards a multivariate hypergeometric draw of its blocks, so every shard is a fair sample of the
mix and the quotas add up exactly.  Blocks are dealt out in permuted order.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagefeed.llm.storage import written

#: Weights of the sources in order of their names, repeated as often as needed.
WEIGHTS = (3, 1, 2)

#: The mix's words as a share of all words, and the most often a document is taken.
TOTAL_SHARE = 1.5
MAX_REPEATS = 2

#: Blocks in an output shard on average, and rows that one task sorts.
SHARD_BLOCKS = 64
BUCKET_ROWS = 5_000


def word_count(text: Column) -> Column:
    """Number of words in a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def share_targets(sizes: list[int], weights: tuple[float, ...] = WEIGHTS,
                  total_share: float = TOTAL_SHARE, most: float = MAX_REPEATS) -> list[float]:
    """Words to take of each source: by weight, where what exceeds ``most`` times a source is shared anew."""
    left, targets = total_share * sum(sizes), [0.0] * len(sizes)
    active = {at: weights[at % len(weights)] for at in range(len(sizes))}
    while active:
        total = sum(active.values())
        full = [at for at, weight in active.items() if left * weight / total > most * sizes[at]]
        for at in full:
            targets[at] = float(most * sizes[at])
        if not full:
            return [left * active[at] / total if at in active else target for at, target in enumerate(targets)]
        left -= sum(targets[at] for at in full)
        active = {at: weight for at, weight in active.items() if at not in full}
    return targets


def split_blocks(blocks: list[int], shards: int, seed: int) -> np.ndarray:
    """Number of blocks of each source in each shard, as ``[shard, source]``."""
    quotas = np.zeros((shards, len(blocks)), np.int64)

    def split(first: int, last: int, counts: np.ndarray) -> None:
        if last - first == 1:
            quotas[first] = counts
            return
        middle = (first + last) // 2
        taken = round(int(counts.sum()) * (middle - first) / (last - first))
        left = np.random.default_rng([seed, first, last]).multivariate_hypergeometric(
            counts, taken, method="marginals")
        split(first, middle, left)
        split(middle, last, counts - left)

    split(0, shards, np.array(blocks, np.int64))
    return quotas


def _source_table(df: DataFrame, source: str, size: str, shards: int, seed: int) -> DataFrame:
    """One row for each source: its size, target, and how its blocks are dealt out."""
    found = df.groupBy(F.col(source).alias("source")).agg(F.sum(size).alias("size"), F.count("*").alias("rows"))
    found = sorted(found.collect(), key=lambda row: (row["source"] is None, row["source"] or ""))
    sizes = [row["size"] or 0 for row in found]
    targets = share_targets(sizes)
    width = max(1, math.ceil(sum(targets) / (shards * SHARD_BLOCKS)))
    blocks = [math.floor(target / width) + 1 for target in targets]
    ends = np.cumsum(split_blocks(blocks, shards, seed), axis=0)
    rows = []
    for at, row in enumerate(found):
        step = next(x for x in range(int(blocks[at] * 0.618) + 1, 2 * blocks[at] + 2) if math.gcd(x, blocks[at]) == 1)
        rows.append((row["source"], sizes[at], targets[at], math.ceil(row["rows"] / BUCKET_ROWS), width,
                     blocks[at], step, ends[:, at].tolist()))
    return df.sparkSession.createDataFrame(
        rows, "_source string, source_size long, target double, _buckets long, _width long, _blocks long, "
              "_step long, _ends array<long>")


def _shard_of(rank: Column, ends: Column, shards: int) -> Column:
    """The first shard whose blocks end after ``rank``, by bisection."""
    halves = F.array(*[F.lit(1 << bit) for bit in reversed(range(shards.bit_length()))])
    return F.aggregate(halves, F.lit(0), lambda at, half: F.when(
        (at + half <= shards) & (F.get(ends, at + half - 1) <= rank), at + half).otherwise(at))


def _last_rows(strip: DataFrame) -> DataFrame:
    """For each source, the turn and start of the row whose size fills best what whole rows leave open.

    The strip's next row would overshoot the target, so a row of fitting size is taken out of the rest.
    """
    turn = F.least(F.floor(F.col("target") / F.greatest("source_size", F.lit(1))), F.lit(MAX_REPEATS - 1))
    slim = written(strip.select("_source", "_start", "_size", turn.alias("_turn"), (
        F.col("target") - turn * F.col("source_size")).alias("_rest")), "mix-strip")
    end = F.col("_start") + F.col("_size")
    open_words = slim.groupBy(F.col("_source").alias("_l")).agg((F.max("_rest") - F.coalesce(
        F.max(F.when(end <= F.col("_rest"), end)), F.lit(0))).alias("_open"))
    outside = slim.where(end > F.col("_rest")).join(open_words, F.col("_source").eqNullSafe(F.col("_l")))
    fit = F.abs(F.col("_size") - F.col("_open"))
    return (outside.where(fit < F.col("_open")).groupBy("_l", "_turn")
            .agg(F.min(F.struct(fit.alias("fit"), F.col("_start"))).alias("_best"))
            .select("_l", "_turn", F.col("_best._start").alias("_last")))


def plan_mix(df: DataFrame, source: str, size: str, key: list[str], shards: int, seed: int = 1) -> DataFrame:
    """Add ``source_size``, ``target`` and ``draws`` (an array of ``shard, place``) to every row.

    A row is drawn once for each entry of ``draws``, at most ``MAX_REPEATS`` times, and ``place``
    orders the rows of a shard at random.  What is taken of a source differs from its target by
    half a row at most.  ``size`` is a column of whole numbers; rows of null size count as 0.  Rows
    without a source are a source of their own, last in order.  Rows with equal ``key`` values are
    interchangeable, and the same rows always give the same mix.  Only one row per source, with
    its quotas, passes through the driver.
    """
    weight = F.coalesce(F.col(size), F.lit(0)).cast("long")
    df = df.withColumns({"_size": weight, "_source": F.col(source).cast("string")})
    table = _source_table(df, "_source", "_size", shards, seed)
    placed = df.join(table.withColumnRenamed("_source", "_name"), F.col("_source").eqNullSafe(F.col("_name")))
    placed = placed.withColumn("_random", F.xxhash64(*key, F.lit(seed)))
    placed = placed.withColumn("_bucket", F.pmod("_random", "_buckets"))
    sums = placed.groupBy("_source", "_bucket").agg(F.sum("_size").alias("_sum"))
    before = sums.select(F.col("_source").alias("_s"), F.col("_bucket").alias("_b"), (
        F.sum("_sum").over(Window.partitionBy("_source").orderBy("_bucket")) - F.col("_sum")).alias("_before"))
    inside = Window.partitionBy("_source", "_bucket").orderBy("_random", *key).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    strip = (placed.withColumn("_start", F.sum("_size").over(inside) - F.col("_size"))
             .join(before, F.col("_source").eqNullSafe(F.col("_s")) & (F.col("_bucket") == F.col("_b")))
             .withColumn("_start", F.col("_start") + F.col("_before")))

    def draw(turn: Column) -> Column:
        block = F.floor((turn * F.col("source_size") + F.col("_start")) / F.col("_width"))
        rank = (block * F.col("_step")) % F.col("_blocks")
        return F.struct(_shard_of(rank, F.col("_ends"), shards).alias("shard"),
                        F.xxhash64("_random", turn).alias("place"))

    last = _last_rows(strip)
    strip = strip.join(last, F.col("_source").eqNullSafe(F.col("_l")), "left")
    turns = F.filter(F.array(*[F.lit(turn) for turn in range(MAX_REPEATS)]), lambda turn: (
        (turn * F.col("source_size") + F.col("_start") + F.col("_size") <= F.col("target"))
        | F.coalesce((turn == F.col("_turn")) & (F.col("_start") == F.col("_last")) & (F.col("_size") > 0), F.lit(False))))
    added = ["source_size", "target", "draws"]
    return strip.withColumn("draws", F.transform(turns, draw)).select(
        *[c for c in df.columns if c not in (*added, "_size", "_source")], *added)


def draw_mix(planned: DataFrame, columns: list[str]) -> DataFrame:
    """The ``columns`` of a planned mix, one row for each draw, in no order; ``draws`` tells where each belongs."""
    return planned.select(*columns, F.explode("draws").alias("_draw")).drop("_draw")
