"""General as each hourly run knew it: which write of a page was current when a run read the log.

A run reads the log up to a certain ``seq``.  A write is current for the runs between the first that reads it and the
first that reads a later write of the same page.  These spans of runs, not one rebuilt table per run, feed the
reports of a whole period at once (see :mod:`pagefeed.operators.sliding`).

Of a page's writes that the same run reads first, only the last one can matter.  They are reduced to it before
any page's writes meet in one task, so a page that is written all the time has one row per run at most.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagefeed.functions.time import HOUR, floor_hour, hour_start, ts_lit
from pagefeed.operators.keyed import admitted, last_write_wins
from pagefeed.operators.sliding import KNOWN_SPAN
from pagefeed.schemas import EVENT_COLUMNS, TABLE_KEYS

#: Equal ranges of ``seq`` in which a write looks for the run that reads it first.
SEQ_BINS = 1024


def runs_reached(writes: DataFrame, first, last) -> list[tuple[datetime, int | None]]:
    """Every whole hour from ``first`` to ``last`` with the ``seq`` of the first complete write at or after it.

    The log reaches the hour with that write; null if it never does.  At most one row per hour is collected.
    """
    first, last = floor_hour(first), floor_hour(last)
    hour = F.least(hour_start("review_date"), ts_lit(last))
    reached = (admitted(writes, "general").where(F.col("review_date") >= ts_lit(first))
               .groupBy(F.unix_seconds(hour).alias("hour")).agg(F.min("seq").alias("seq")).collect())
    firsts = {row.hour: row.seq for row in reached}
    runs, least = [], None
    for back in range(int((last - first) / HOUR) + 1):
        hour = last - back * HOUR
        seen = firsts.get(int(hour.timestamp()))
        least = seen if least is None else least if seen is None else min(seen, least)
        runs.append((hour, least))
    return runs[::-1]


def general_as_known(writes: DataFrame, runs: list[tuple[datetime, int | None]]) -> DataFrame:
    """The general rows that some run reads, with the span of runs for which each is current.

    ``runs`` are consecutive hours, each with the ``seq`` before which it reads the log (null: all of it), which
    never falls.  The columns of ``KNOWN_SPAN`` hold the first and the last run of a row.
    """
    complete = admitted(writes, "general").select(*EVENT_COLUMNS)
    key = TABLE_KEYS["general"]
    last_seen = last_write_wins(_first_read(complete, runs), [*key, "run"], [*EVENT_COLUMNS, "run"])
    replaced = F.lead("run").over(Window.partitionBy(*key).orderBy("run"))
    until = F.coalesce(replaced - F.expr("INTERVAL 1 HOUR"), ts_lit(runs[-1][0]))
    return last_seen.select(*EVENT_COLUMNS, F.col("run").alias(KNOWN_SPAN[0]), until.alias(KNOWN_SPAN[1]))


def _first_read(writes: DataFrame, runs: list[tuple[datetime, int | None]]) -> DataFrame:
    """Every write that some run reads, with the first such ``run``."""
    low, high = writes.agg(F.min("seq"), F.max("seq")).first()
    if low is None:
        low = high = 0
    width = (high - low) // SEQ_BINS + 1
    spans, begin = [], low
    for hour, cut in runs:
        end = high if cut is None else min(cut - 1, high)
        if end >= begin:
            spans.append((int(hour.timestamp()), begin, end))
            begin = end + 1
    spans = writes.sparkSession.createDataFrame(spans, "run long, begin long, end long")
    bins = spans.withColumn("bin", F.explode(F.sequence(F.expr(f"(begin - {low}) div {width}"), F.expr(f"(end - {low}) div {width}"))))
    placed = writes.withColumn("bin", F.expr(f"(seq - {low}) div {width}"))
    # One row per run and per bin at most, whatever the size of the log.
    return (placed.join(F.broadcast(bins), "bin").where("seq between begin and end")
            .select(*EVENT_COLUMNS, F.timestamp_seconds("run").alias("run")))


def count_restatements(published: DataFrame, restated: DataFrame) -> DataFrame:
    """Hours and domains whose ``page_count`` differs between two sets of hourly counts; a missing entry counts 0."""
    key = ["time_start", "domain"]
    counts = [F.coalesce(name, F.lit(0)).alias(name) for name in ("published_count", "restated_count")]
    return (published.select(*key, F.col("page_count").alias("published_count"))
            .join(restated.select(*key, F.col("page_count").alias("restated_count")), key, "full")
            .select(*key, *counts).where("published_count != restated_count"))
