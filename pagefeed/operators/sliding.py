"""Every lagged six-hour window of a period at once, stepping by one hour.

The run at whole hour ``H`` covers ``[H - 7h, H - 1h]``, closed at both ends.  An event at ``t``
inside hour ``h`` (``h < t < h + 1h``) lies in the windows of ``H = h + 2h .. h + 7h`` (six); an
event exactly at ``h`` also lies in the window of ``H = h + 1h`` (seven).

Rather than copying each event into its six or seven windows, events are first aggregated per
(hour, on-the-hour flag, key) with map-side combine, and only those partial aggregates are
fanned out to their windows.  The fan-out is therefore bounded by the number of distinct
(hour, key) pairs times seven, not by the number of events, and a key holding a third of all
events contributes one row per hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagefeed.functions.time import HOUR, floor_hour, hour_start, plus_hours, ts_lit
from pagefeed.operators.keyed import GENERAL_TABLE_SQL
from pagefeed.operators.reports import TOP_K, rows_between
from pagefeed.session import stored

WINDOW_HOURS = 6
LAG_HOURS = 1
# Largest row count of a side broadcast on a bound derived from the parameters.
MAX_BROADCAST_ROWS = 1_000_000
# Optional columns of general: the first and the last run that know a row (see operators.as_known).
# Without them, every run knows all rows.
KNOWN_SPAN = ["known_from", "known_to"]


def _span(rows: DataFrame) -> list[str]:
    return [column for column in KNOWN_SPAN if column in rows.columns]


def _covering_rows(general: DataFrame, first, last) -> DataFrame:
    """Rows that fall in at least one window of the runs ``first .. last``."""
    lo = floor_hour(first) - (WINDOW_HOURS + LAG_HOURS) * HOUR
    hi = floor_hour(last) - LAG_HOURS * HOUR
    return rows_between(general, lo, hi)


def _with_hour_bucket(rows: DataFrame) -> DataFrame:
    return (rows.withColumn("hour", hour_start("review_date"))
            .withColumn("on_hour", F.col("review_date") == F.col("hour")))


def _fan_out(partials: DataFrame, first, last) -> DataFrame:
    """Add ``run_hour`` (one row per run whose window holds the partial's hour bucket)."""
    earliest = F.when(F.col("on_hour"), plus_hours(F.col("hour"), LAG_HOURS)) \
        .otherwise(plus_hours(F.col("hour"), LAG_HOURS + 1))
    start = F.greatest(earliest, ts_lit(floor_hour(first)))
    end = F.least(plus_hours(F.col("hour"), WINDOW_HOURS + LAG_HOURS), ts_lit(floor_hour(last)))
    if _span(partials):
        start, end = F.greatest(start, KNOWN_SPAN[0]), F.least(end, KNOWN_SPAN[1])
    return (partials.withColumn("_start", start).withColumn("_end", end)
            .where(F.col("_start") <= F.col("_end"))
            .withColumn("run_hour", F.explode(F.sequence("_start", "_end",
                                                         F.expr("INTERVAL 1 HOUR"))))
            .drop("_start", "_end", *KNOWN_SPAN))


def _window_labels(run_hour: Column) -> list[Column]:
    return [plus_hours(run_hour, -(WINDOW_HOURS + LAG_HOURS)).alias("time_start"),
            plus_hours(run_hour, -LAG_HOURS).alias("time_end")]


def run_count(first, last) -> int:
    return int((floor_hour(last) - floor_hour(first)) / HOUR) + 1


def sliding_bot_counts(general: DataFrame, first, last) -> DataFrame:
    """Bot-created pages per domain for the window of every run ``first .. last``."""
    partials = (_with_hour_bucket(_covering_rows(general, first, last))
                .groupBy("domain", "hour", "on_hour", *_span(general))
                .agg(F.count_if(F.col("user_is_bot")).alias("bots")))
    return (_fan_out(partials, first, last)
            .groupBy("run_hour", "domain").agg(F.sum("bots").cast("bigint").alias("created_by_bots"))
            .select(*_window_labels(F.col("run_hour")), "domain", "created_by_bots"))


def sliding_top_creators(general: DataFrame, first, last, k: int = TOP_K) -> DataFrame:
    """The top ``k`` creators of the window of every run ``first .. last``.

    Ranking is a ``row_number`` per run hour with a ``rank <= k`` filter, which Spark turns into
    a partial per-partition limit before the shuffle.  Titles are then gathered only for the
    ranked (run, user) pairs: at most ``k`` per run, a bound known from the parameters.  The pairs
    are written once, as they are joined three times.
    """
    rows = _with_hour_bucket(_covering_rows(general, first, last))
    partials = rows.groupBy("user_id", "hour", "on_hour", *_span(general)).agg(
        F.count(F.lit(1)).alias("n"), F.min("user_text").alias("name"))
    per_run = (_fan_out(partials, first, last)
               .groupBy("run_hour", "user_id")
               .agg(F.sum("n").alias("pages_created"), F.min("name").alias("user_name")))
    order = Window.partitionBy("run_hour").orderBy(F.desc("pages_created"), F.asc("user_id"))
    ranked = stored(per_run.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k), "ranked-creators")

    # ``ranked`` holds at most k rows per run: broadcast it when that bound is small.
    small = k * run_count(first, last) <= MAX_BROADCAST_ROWS
    top_pairs = ranked.select("run_hour", "user_id")
    top_users = ranked.select("user_id").distinct()
    if small:
        top_pairs, top_users = F.broadcast(top_pairs), F.broadcast(top_users)
    title_partials = (rows.join(top_users, "user_id", "left_semi")
                      .select("user_id", "hour", "on_hour", "page_title", *_span(general)).distinct())
    titles = (_fan_out(title_partials, first, last)
              .join(top_pairs, ["run_hour", "user_id"], "left_semi")
              .groupBy("run_hour", "user_id")
              .agg(F.sort_array(F.collect_set("page_title")).alias("titles")))
    return (ranked.join(titles, ["run_hour", "user_id"])
            .select(*_window_labels(F.col("run_hour")), F.col("rank").cast("int").alias("rank"),
                    "user_id", "user_name", "pages_created",
                    F.size("titles").cast("bigint").alias("page_count"), "titles")
            .select("time_start", "rank", "time_end", "user_id", "user_name", "pages_created",
                    "page_count", "titles"))


def backfill_hourly_counts(general: DataFrame, first, last) -> DataFrame:
    """The hourly entries a run of every hour ``first .. last`` (in order) leaves stored.

    Each hour is last rewritten by the latest run whose window holds it; for every hour up to
    ``last - 2h`` that run holds the whole hour, and for ``last - 1h`` only its first instant.
    Where runs know different rows, an hour keeps the entries of the last run that found any in it.
    """
    if _span(general):
        return _known_hourly_counts(general, first, last)
    lo = floor_hour(first) - (WINDOW_HOURS + LAG_HOURS) * HOUR
    final = floor_hour(last) - LAG_HOURS * HOUR
    rows = rows_between(general, lo, final)
    start = hour_start("review_date")
    return (rows.groupBy(start.alias("time_start"), "domain")
            .agg(F.count(F.lit(1)).alias("page_count"))
            .select("time_start", plus_hours(F.col("time_start"), 1).alias("time_end"),
                    "domain", "page_count"))


def _known_hourly_counts(general: DataFrame, first, last) -> DataFrame:
    partials = (_with_hour_bucket(_covering_rows(general, first, last))
                .groupBy("hour", "on_hour", "domain", *KNOWN_SPAN).agg(F.count(F.lit(1)).alias("n")))
    per_run = _fan_out(partials, first, last).groupBy("run_hour", "hour", "domain").agg(F.sum("n").alias("page_count"))
    # An hour has at most seven rows per domain here, one for each run whose window holds it.
    final = F.max("run_hour").over(Window.partitionBy("hour"))
    return per_run.withColumn("final", final).where("run_hour = final").select(
        F.col("hour").alias("time_start"), plus_hours(F.col("hour"), 1).alias("time_end"), "domain", "page_count")


# Reference SQL at the default period, runs 2026-05-04 07:00 to 2026-05-14 07:00 UTC, over the
# general table.
_RUNS = ("SELECT range AS run_hour FROM range(TIMESTAMP '2026-05-04 07:00:00', "
         "TIMESTAMP '2026-05-14 08:00:00', INTERVAL 1 HOUR)")

SLIDING_BOT_COUNTS_SQL = f"""
WITH general AS ({GENERAL_TABLE_SQL}), runs AS ({_RUNS})
SELECT run_hour - INTERVAL 7 HOUR AS time_start, run_hour - INTERVAL 1 HOUR AS time_end, domain,
       CAST(sum(CASE WHEN user_is_bot THEN 1 ELSE 0 END) AS BIGINT) AS created_by_bots
FROM runs JOIN general
  ON general.review_date BETWEEN run_hour - INTERVAL 7 HOUR AND run_hour - INTERVAL 1 HOUR
GROUP BY run_hour, domain
"""

SLIDING_TOP_CREATORS_SQL = f"""
WITH general AS ({GENERAL_TABLE_SQL}), runs AS ({_RUNS}),
per_run AS (
    SELECT run_hour, user_id, count(*) AS pages_created, min(user_text) AS user_name,
           CAST(count(DISTINCT page_title) AS BIGINT) AS page_count,
           list_sort(list_distinct(list(page_title))) AS titles
    FROM runs JOIN general
      ON general.review_date BETWEEN run_hour - INTERVAL 7 HOUR AND run_hour - INTERVAL 1 HOUR
    GROUP BY run_hour, user_id)
SELECT run_hour - INTERVAL 7 HOUR AS time_start,
       CAST(row_number() OVER (PARTITION BY run_hour ORDER BY pages_created DESC, user_id)
            AS INTEGER) AS rank,
       run_hour - INTERVAL 1 HOUR AS time_end, user_id, user_name, pages_created, page_count,
       titles
FROM per_run QUALIFY rank <= 20
"""

BACKFILL_HOURLY_COUNTS_SQL = f"""
WITH general AS ({GENERAL_TABLE_SQL})
SELECT date_trunc('hour', review_date) AS time_start,
       date_trunc('hour', review_date) + INTERVAL 1 HOUR AS time_end,
       domain, count(*) AS page_count
FROM general
WHERE (review_date >= TIMESTAMP '2026-05-04 00:00:00'
       AND review_date < TIMESTAMP '2026-05-14 06:00:00')
   OR review_date = TIMESTAMP '2026-05-14 06:00:00'
GROUP BY 1, 2, 3
"""
