"""The hourly refresh of the three window reports, and jobs built on it.

``refresh_reports`` computes the three reports for one ``as_of`` and stores them; re-running it
for the same ``as_of`` and input rewrites the same rows.  ``backfill_reports`` produces the
store that running the refresh for every hour of a period, in order, leaves behind, in one
set-based job instead of one job per hour.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagefeed.functions.time import HOUR, ReportWindow, floor_hour, ts_lit
from pagefeed.operators import reports, sliding
from pagefeed.operators.keyed import GENERAL_TABLE_SQL, general_table_sql
from pagefeed.operators.reports import (BOT_PAGES_BY_DOMAIN_SQL, HOURLY_DOMAIN_COUNTS_SQL,
                                        TOP_CREATORS_SQL)
from pagefeed.operators.report_reads import bot_report, hourly_report, top_creators_report
from pagefeed.plans.report_store import ReportStore
from pagefeed.schemas import STATISTICS


def nest_hourly(hourly: DataFrame) -> DataFrame:
    """statistics1 rows: one per hour, its (domain, page_count) entries sorted by domain."""
    return (hourly.groupBy("time_start", "time_end")
            .agg(F.sort_array(F.collect_list(F.struct("domain", "page_count"))).alias("statistics")))


def _bots_entries(bots: DataFrame):
    return F.sort_array(F.collect_list(F.struct("domain", "created_by_bots")))


def _creator_entries(top: DataFrame):
    ranked = F.sort_array(F.collect_list(F.struct(
        "rank", "user_name", "user_id", "page_count", "titles")))
    return F.transform(ranked, lambda e: F.struct(
        e["user_name"].alias("user_name"), e["user_id"].alias("user_id"),
        e["page_count"].alias("page_count"), e["titles"].alias("titles")))


def refresh_reports(general: DataFrame, as_of, store: ReportStore) -> DataFrame:
    """Compute and store the three reports of the window of ``as_of``.

    The window's rows are persisted for the three aggregates of one refresh.  An empty window
    stores no hourly row and empty bot and creator lists.  Returns the hourly rows written.
    """
    window = ReportWindow.at(as_of)
    rows = reports.window_rows(general, window).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        hourly = nest_hourly(reports.hourly_domain_counts(rows, window))
        version = store.write("statistics1", hourly)
        bounds = [ts_lit(window.lo).alias("time_start"), ts_lit(window.hi).alias("time_end")]
        bots = reports.bot_pages_by_domain(rows, window)
        store.write("statistics2", bots.agg(_bots_entries(bots).alias("statistics"))
                    .select(*bounds, "statistics"))
        top = reports.top_creators(rows, window)
        store.write("statistics3", top.agg(_creator_entries(top).alias("statistics"))
                    .select(*bounds, "statistics"))
    finally:
        rows.unpersist()
    return store.written("statistics1", version)


def backfill_reports(general: DataFrame, first, last, store: ReportStore) -> None:
    """Store what refreshing at every whole hour ``first .. last`` in order would leave.

    statistics1 gets, per hour, the entries of the last run that wrote it
    (:func:`sliding.backfill_hourly_counts`); statistics2 and statistics3 get one row per run,
    with an empty list for a run whose window is empty.
    """
    spark = general.sparkSession
    store.write("statistics1", nest_hourly(sliding.backfill_hourly_counts(general, first, last)))
    runs = _runs(spark, first, last)
    bots = sliding.sliding_bot_counts(general, first, last)
    store.write("statistics2", _per_run(runs, bots.groupBy("time_start").agg(
        _bots_entries(bots).alias("statistics")), "statistics2"))
    top = sliding.sliding_top_creators(general, first, last)
    store.write("statistics3", _per_run(runs, top.groupBy("time_start").agg(
        _creator_entries(top).alias("statistics")), "statistics3"))


def _runs(spark: SparkSession, first, last) -> DataFrame:
    """One row per run: its window's start and end."""
    lo = floor_hour(first) - (sliding.WINDOW_HOURS + sliding.LAG_HOURS) * HOUR
    hi = floor_hour(last) - (sliding.WINDOW_HOURS + sliding.LAG_HOURS) * HOUR
    starts = F.explode(F.sequence(ts_lit(lo), ts_lit(hi), F.expr("INTERVAL 1 HOUR")))
    return spark.range(1).select(starts.alias("time_start")).select(
        "time_start", (F.col("time_start") + F.expr(
            f"INTERVAL {sliding.WINDOW_HOURS} HOURS")).alias("time_end"))


def _per_run(runs: DataFrame, nested: DataFrame, table: str) -> DataFrame:
    entry_type = STATISTICS[table]["statistics"].dataType
    empty = F.array().cast(entry_type)
    return (runs.join(nested, "time_start", "left")
            .select("time_start", "time_end",
                    F.coalesce(F.col("statistics"), empty).alias("statistics")))


def flatten_statistics1(statistics1: DataFrame) -> DataFrame:
    """Stored hourly rows as one row per hour and domain."""
    return statistics1.select("time_start", "time_end", F.inline("statistics"))


def read_reports(store: ReportStore, as_of) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three report reads at ``as_of``: hourly, bots and top creators."""
    window = ReportWindow.at(as_of)
    return (hourly_report(store.read("statistics1"), window),
            bot_report(store.read("statistics2"), window),
            top_creators_report(store.read("statistics3"), window))


# Reference SQL at the default as_of 2026-05-09 06:30:00 UTC (window 23:00 to 5:00).
_HOURS = f"SELECT * FROM ({HOURLY_DOMAIN_COUNTS_SQL})"

REFRESH_REPORTS_SQL = f"""
SELECT time_start, time_end,
       list({{'domain': domain, 'page_count': page_count}} ORDER BY domain) AS statistics
FROM ({_HOURS}) GROUP BY time_start, time_end
"""

READ_HOURLY_REPORT_SQL = f"""
SELECT strftime(h_start, '%-H:00') AS time_start, strftime(h_end, '%-H:00') AS time_end,
       statistics
FROM (
    SELECT time_start AS h_start, time_end AS h_end,
           list(MAP([domain], [page_count]) ORDER BY domain) AS statistics
    FROM ({_HOURS}) WHERE time_end <= TIMESTAMP '2026-05-09 05:00:00'
    GROUP BY time_start, time_end)
"""

READ_BOT_REPORT_SQL = f"""
SELECT '23:00' AS time_start, '5:00' AS time_end,
       [(SELECT list({{'domain': domain, 'created_by_bots': created_by_bots}} ORDER BY domain)
         FROM ({BOT_PAGES_BY_DOMAIN_SQL}))] AS statistics
"""

READ_TOP_CREATORS_REPORT_SQL = f"""
SELECT '23:00' AS time_start, '5:00' AS time_end,
       list({{'user_name': user_name, 'user_id': user_id, 'page_count': page_count,
              'titles': titles}} ORDER BY rank) AS statistics
FROM ({TOP_CREATORS_SQL})
"""

# Reference SQL: refresh at as_of over the log up to its median seq, then at as_of + 1h over
# the whole log; the stored hourly entries afterwards.
LATE_EVENT_REFRESH_SQL = f"""
WITH early_log AS (
    SELECT * FROM page_creations
    WHERE seq <= (SELECT quantile_disc(seq, 0.5) FROM page_creations)),
early AS (
    SELECT date_trunc('hour', review_date) AS time_start, domain, count(*) AS page_count
    FROM ({general_table_sql("early_log")})
    WHERE review_date BETWEEN TIMESTAMP '2026-05-08 23:00:00'
                          AND TIMESTAMP '2026-05-09 05:00:00'
    GROUP BY 1, 2),
late AS (
    SELECT date_trunc('hour', review_date) AS time_start, domain, count(*) AS page_count
    FROM ({GENERAL_TABLE_SQL})
    WHERE review_date BETWEEN TIMESTAMP '2026-05-09 00:00:00'
                          AND TIMESTAMP '2026-05-09 06:00:00'
    GROUP BY 1, 2)
SELECT * FROM late
UNION ALL
SELECT * FROM early WHERE time_start NOT IN (SELECT time_start FROM late)
"""
