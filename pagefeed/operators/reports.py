"""The three window reports over the general table, as flat DataFrames.

* pages per hour and domain,
* bot-created pages per domain (domains without bot pages kept with 0),
* the top creators of the window with their name, distinct titles and title count.

Each takes the general table and a :class:`ReportWindow`; the window filter is a closed range
on the raw event time.  Everything is built-in aggregation with partial (map-side) combine;
the only broadcast is the top-k user list, which holds at most ``k`` rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagefeed.functions.time import ReportWindow, hour_start, plus_hours, to_utc, ts_lit
from pagefeed.operators.keyed import GENERAL_TABLE_SQL

TOP_K = 20


def rows_between(general: DataFrame, lo, hi) -> DataFrame:
    """General rows with ``lo <= review_date <= hi``.

    When ``general`` is the date-partitioned materialisation (it has ``event_date``), the
    matching date range is added as a partition filter, so only those dates are read.
    """
    rows = general.where(F.col("review_date").between(ts_lit(lo), ts_lit(hi)))
    if "event_date" in general.columns:
        rows = rows.where(F.col("event_date").between(F.lit(to_utc(lo).date()),
                                                      F.lit(to_utc(hi).date())))
    return rows


def window_rows(general: DataFrame, window: ReportWindow) -> DataFrame:
    """General rows of a report window, both ends included."""
    return rows_between(general, window.lo, window.hi)


def hourly_domain_counts(general: DataFrame, window: ReportWindow) -> DataFrame:
    """Pages per hour and domain.  An event exactly at ``hi`` yields a seventh, one-second hour."""
    start = hour_start("review_date")
    return (window_rows(general, window)
            .groupBy(start.alias("time_start"), "domain")
            .agg(F.count(F.lit(1)).alias("page_count"))
            .select("time_start", plus_hours(F.col("time_start"), 1).alias("time_end"),
                    "domain", "page_count"))


def bot_pages_by_domain(general: DataFrame, window: ReportWindow) -> DataFrame:
    """Bot-created pages of every domain active in the window, zeros included."""
    return (window_rows(general, window)
            .groupBy("domain")
            .agg(F.count_if(F.col("user_is_bot")).cast("bigint").alias("created_by_bots"))
            .select(ts_lit(window.lo).alias("time_start"), ts_lit(window.hi).alias("time_end"),
                    "domain", "created_by_bots"))


def rank_creators(rows: DataFrame, k: int = TOP_K) -> DataFrame:
    """Top ``k`` users of ``rows`` by row count, ties by ascending user id, with their name
    (smallest user_text), row count, distinct titles (sorted) and title count.

    One aggregate per (user, title) feeds both branches: the per-user totals, ranked by a
    ``TakeOrderedAndProject`` that keeps ``k`` rows per partition, and the titles, gathered
    only for the ranked users through a broadcast semi-join (at most ``k`` rows), which Spark
    pushes below the aggregate so that only the ranked users' rows are shuffled again.  When
    ``rows`` is expensive to produce, pass a materialised table: both branches read it.
    """
    per_title = rows.groupBy("user_id", "page_title").agg(
        F.count(F.lit(1)).alias("n"), F.min("user_text").alias("name"))
    totals = F.sum("n").alias("pages_created"), F.min("name").alias("user_name")
    top = (per_title.groupBy("user_id").agg(*totals)
           .orderBy(F.desc("pages_created"), F.asc("user_id")).limit(k))
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("pages_created"), F.asc("user_id"))))
    details = (per_title.join(F.broadcast(top.select("user_id")), "user_id", "left_semi")
               .groupBy("user_id")
               .agg(*totals, F.sort_array(F.collect_list("page_title")).alias("titles")))
    return (details.join(F.broadcast(ranked.select("rank", "user_id")), "user_id")
            .select(F.col("rank").cast("int").alias("rank"), "user_id", "user_name",
                    "pages_created", F.size("titles").cast("bigint").alias("page_count"),
                    "titles"))


def top_creators(general: DataFrame, window: ReportWindow, k: int = TOP_K) -> DataFrame:
    """The ``k`` users who created the most pages in the window (bots included)."""
    return (rank_creators(window_rows(general, window), k)
            .withColumn("time_start", ts_lit(window.lo))
            .withColumn("time_end", ts_lit(window.hi)))


def top_creators_all_time(general: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` users who created the most pages over the whole history."""
    return rank_creators(general, k)


def creator_totals(general: DataFrame) -> DataFrame:
    """Per creator: chosen name, number of names, pages, distinct titles and bot pages.

    One aggregate pass; the two exact distinct counts are planned by Spark as one expanded
    aggregation with map-side pre-deduplication of (user, value), so a user holding a third of
    all rows is reduced per partition before the shuffle.
    """
    return general.groupBy("user_id").agg(
        F.min("user_text").alias("user_name"),
        F.count_distinct("user_text").alias("name_count"),
        F.count(F.lit(1)).alias("pages_created"),
        F.count_distinct("page_title").alias("page_count"),
        F.count_if(F.col("user_is_bot")).cast("bigint").alias("bot_pages"))


def domain_totals(general: DataFrame) -> DataFrame:
    """Page count and bot-created page count of every domain over the whole history."""
    return general.groupBy("domain").agg(
        F.count(F.lit(1)).alias("page_count"),
        F.count_if(F.col("user_is_bot")).cast("bigint").alias("created_by_bots"))


# Reference SQL for the reports, at the default as_of 2026-05-09 06:30:00 UTC
# (window 2026-05-08 23:00:00 to 2026-05-09 05:00:00, both included), over the general table.
_LO = "TIMESTAMP '2026-05-08 23:00:00'"
_HI = "TIMESTAMP '2026-05-09 05:00:00'"

HOURLY_DOMAIN_COUNTS_SQL = f"""
WITH general AS ({GENERAL_TABLE_SQL})
SELECT date_trunc('hour', review_date) AS time_start,
       date_trunc('hour', review_date) + INTERVAL 1 HOUR AS time_end,
       domain, count(*) AS page_count
FROM general WHERE review_date BETWEEN {_LO} AND {_HI}
GROUP BY 1, 2, 3
"""

BOT_PAGES_BY_DOMAIN_SQL = f"""
WITH general AS ({GENERAL_TABLE_SQL})
SELECT {_LO} AS time_start, {_HI} AS time_end, domain,
       CAST(sum(CASE WHEN user_is_bot THEN 1 ELSE 0 END) AS BIGINT) AS created_by_bots
FROM general WHERE review_date BETWEEN {_LO} AND {_HI}
GROUP BY domain
"""

_CREATORS = """
    SELECT user_id, count(*) AS pages_created, min(user_text) AS user_name,
           CAST(count(DISTINCT page_title) AS BIGINT) AS page_count,
           list_sort(list_distinct(list(page_title))) AS titles
    FROM {rows} GROUP BY user_id
"""

TOP_CREATORS_SQL = f"""
WITH general AS ({GENERAL_TABLE_SQL}),
creators AS ({_CREATORS.format(rows=f"general WHERE review_date BETWEEN {_LO} AND {_HI}")})
SELECT CAST(row_number() OVER (ORDER BY pages_created DESC, user_id) AS INTEGER) AS rank,
       user_id, user_name, pages_created, page_count, titles,
       {_LO} AS time_start, {_HI} AS time_end
FROM creators QUALIFY rank <= 20
"""

TOP_CREATORS_ALL_TIME_SQL = f"""
WITH general AS ({GENERAL_TABLE_SQL}), creators AS ({_CREATORS.format(rows="general")})
SELECT CAST(row_number() OVER (ORDER BY pages_created DESC, user_id) AS INTEGER) AS rank,
       user_id, user_name, pages_created, page_count, titles
FROM creators QUALIFY rank <= 20
"""

CREATOR_TOTALS_SQL = f"""
WITH general AS ({GENERAL_TABLE_SQL})
SELECT user_id, min(user_text) AS user_name, count(DISTINCT user_text) AS name_count,
       count(*) AS pages_created, count(DISTINCT page_title) AS page_count,
       CAST(sum(CASE WHEN user_is_bot THEN 1 ELSE 0 END) AS BIGINT) AS bot_pages
FROM general GROUP BY user_id
"""

DOMAIN_TOTALS_SQL = f"""
WITH general AS ({GENERAL_TABLE_SQL})
SELECT domain, count(*) AS page_count,
       CAST(sum(CASE WHEN user_is_bot THEN 1 ELSE 0 END) AS BIGINT) AS created_by_bots
FROM general GROUP BY domain
"""
