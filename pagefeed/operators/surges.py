"""Hours in which a site gets far more new pages than usual."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagefeed.operators.keyed import GENERAL_TABLE_SQL
from pagefeed.session import stored

#: Hours before an hour that say what is usual there.
USUAL_HOURS = 24


def creation_surges(general: DataFrame, factor: float = 3, min_pages: int = 5) -> DataFrame:
    """Hours and domains with ``min_pages`` new pages or more, and over ``factor`` times the hourly mean of the day before.

    Hours without pages count as zero in that mean, without rows of their own: the window reaches back by
    time, not by rows.  The first day of ``general`` has no full day before it and is left out.  Pages are counted by hour
    before anything is ordered, so a domain's window holds a row per hour, however many pages it has.
    """
    hour = F.floor(F.unix_seconds("review_date") / 3600)
    hours = stored(general.groupBy("domain", hour.alias("hour")).agg(
        F.count("*").alias("page_count"), F.count_if("user_is_bot").alias("created_by_bots"),
        F.count_distinct("user_id").alias("creators")), "pages-by-hour")
    first = hours.agg(F.min("hour")).first()[0]
    day_before = Window.partitionBy("domain").orderBy("hour").rangeBetween(-USUAL_HOURS, -1)
    before = F.coalesce(F.sum("page_count").over(day_before), F.lit(0))
    surge = F.col("page_count") * USUAL_HOURS > F.col("before") * F.lit(Decimal(str(factor)))
    return (hours.withColumn("before", before)
            .where((F.col("hour") >= F.lit(first) + USUAL_HOURS) & (F.col("page_count") >= min_pages) & surge)
            .select(F.timestamp_seconds(F.col("hour") * 3600).alias("time_start"), "domain", "page_count",
                    (F.col("before") / USUAL_HOURS).alias("usual_count"), "created_by_bots", "creators"))


# Reference SQL at the default parameters.
CREATION_SURGES_SQL = f"""
WITH general AS ({GENERAL_TABLE_SQL}),
hours AS (
    SELECT date_trunc('hour', review_date) AS time_start, domain, count(*) AS page_count,
           count(*) FILTER (user_is_bot) AS created_by_bots, count(DISTINCT user_id) AS creators
    FROM general GROUP BY 1, 2),
compared AS (
    SELECT h.*, (SELECT count(*) FROM general g WHERE g.domain = h.domain AND g.review_date < h.time_start
                 AND g.review_date >= h.time_start - INTERVAL 24 HOUR) AS before
    FROM hours h
    WHERE page_count >= 5 AND time_start >= (SELECT min(time_start) FROM hours) + INTERVAL 24 HOUR)
SELECT time_start, domain, page_count, before / 24 AS usual_count, created_by_bots, creators
FROM compared WHERE page_count * 24 > 3 * before
"""
