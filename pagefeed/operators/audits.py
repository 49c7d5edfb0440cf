"""Audits of the keyed tables: writes that lost, keys that collide, and late arrivals."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagefeed.operators.keyed import (GENERAL_TABLE_SQL, INFO_PER_DATE_TABLE_SQL, PAGES_TABLE_SQL,
                                      admitted)
from pagefeed.session import fresh_path

# Rows per seq range in the arrival-order scan of :func:`late_arrivals`; one range is one task.
ROWS_PER_RANGE = 2_000_000


def superseded_writes(writes: DataFrame, general: DataFrame) -> DataFrame:
    """Admitted writes that are not the winner of their (domain, page_id), with the winner's seq.

    Copies sharing a seq collapse to one row.  ``general`` should be a stored table: then both
    sides of the join are plain shuffles, and adaptive execution can split a page that is
    rewritten very often.  It can't when the join reads the winners' aggregate directly.
    """
    lost = (admitted(writes, "general")
            .select("seq", "domain", "page_id", "page_title", "review_date")
            .dropDuplicates(["seq"]))
    winners = general.select("domain", "page_id", F.col("seq").alias("winner_seq"))
    return (lost.join(winners, ["domain", "page_id"])
            .where(F.col("seq") != F.col("winner_seq"))
            .select("seq", "domain", "page_id", "page_title", "review_date", "winner_seq"))


def page_id_collisions(general: DataFrame, pages: DataFrame) -> DataFrame:
    """Page ids used by two or more domains, with the title the pages table kept."""
    per_id = (general.select("page_id", "domain").distinct()
              .groupBy("page_id")
              .agg(F.count(F.lit(1)).alias("domain_count"),
                   F.sort_array(F.collect_list("domain")).alias("domains"))
              .where(F.col("domain_count") >= 2))
    return (per_id.join(pages.select("page_id", F.col("page_title").alias("kept_title")),
                        "page_id", "left")
            .select("page_id", "domain_count", "domains", "kept_title"))


def same_second_collisions(general: DataFrame, info_per_date: DataFrame) -> DataFrame:
    """Users with several general rows in one second, with the page info_per_date kept."""
    multi = (general.groupBy("review_date", "user_id")
             .agg(F.count(F.lit(1)).alias("page_count"))
             .where(F.col("page_count") >= 2))
    kept = info_per_date.select("review_date", "user_id", F.col("page_id").alias("kept_page_id"))
    return multi.join(kept, ["review_date", "user_id"], "left") \
        .select("review_date", "user_id", "page_count", "kept_page_id")


def late_arrivals(writes: DataFrame, lateness_seconds: int = 8 * 3600,
                  rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Writes whose event time is more than ``lateness_seconds`` behind the greatest event time
    of the writes that arrived before them (smaller seq).

    The running maximum over arrival order is a distributed prefix scan: the rows are range
    partitioned by seq, about ``rows_per_range`` to a range, and written once.  A per-range
    maximum (one small row per range) gives, through a running max over the ranges, the maximum
    of everything before each range; inside a range a window ordered by seq finishes the scan.
    """
    rows = (writes.where(F.col("review_date").isNotNull())
            .select("seq", "domain", "review_date")
            .dropDuplicates(["seq"]))
    ranges = max(1, math.ceil(rows.count() / rows_per_range))
    path = fresh_path(writes.sparkSession, "arrivals")
    (rows.repartitionByRange(ranges, "seq").withColumn("seq_range", F.spark_partition_id())
     .write.parquet(path))
    rows = writes.sparkSession.read.parquet(path)
    per_range = rows.groupBy("seq_range").agg(F.max("review_date").alias("range_max"))
    before = (per_range
              .withColumn("before_max", F.max("range_max").over(
                  Window.orderBy("seq_range").rowsBetween(Window.unboundedPreceding, -1)))
              .select("seq_range", "before_max"))
    within = Window.partitionBy("seq_range").orderBy("seq") \
        .rowsBetween(Window.unboundedPreceding, -1)
    scanned = (rows.withColumn("within_max", F.max("review_date").over(within))
               .join(before, "seq_range")
               .withColumn("prior_max", F.greatest("within_max", "before_max")))
    gap = F.unix_seconds("prior_max") - F.unix_seconds("review_date")
    return (scanned.where(gap > lateness_seconds)
            .select("seq", "domain", "review_date", "prior_max",
                    gap.cast("bigint").alias("lateness_seconds")))


# Reference SQL for the audits, over the keyed tables' SQL.
SUPERSEDED_WRITES_SQL = f"""
WITH general AS ({GENERAL_TABLE_SQL}),
lost AS (
    SELECT DISTINCT seq, domain, page_id, page_title, review_date FROM page_creations
    WHERE domain IS NOT NULL AND page_id IS NOT NULL AND page_title IS NOT NULL
      AND review_date IS NOT NULL AND user_id IS NOT NULL AND user_is_bot IS NOT NULL
      AND user_text IS NOT NULL)
SELECT l.seq, l.domain, l.page_id, l.page_title, l.review_date, g.seq AS winner_seq
FROM lost l JOIN general g ON l.domain = g.domain AND l.page_id = g.page_id
WHERE l.seq <> g.seq
"""

PAGE_ID_COLLISIONS_SQL = f"""
WITH general AS ({GENERAL_TABLE_SQL}), pages_kept AS ({PAGES_TABLE_SQL}),
per_id AS (
    SELECT page_id, count(DISTINCT domain) AS domain_count,
           list_sort(list_distinct(list(domain))) AS domains
    FROM general GROUP BY page_id HAVING count(DISTINCT domain) >= 2)
SELECT p.page_id, p.domain_count, p.domains, k.page_title AS kept_title
FROM per_id p LEFT JOIN pages_kept k ON p.page_id = k.page_id
"""

SAME_SECOND_COLLISIONS_SQL = f"""
WITH general AS ({GENERAL_TABLE_SQL}), info_per_date AS ({INFO_PER_DATE_TABLE_SQL}),
multi AS (
    SELECT review_date, user_id, count(*) AS page_count FROM general
    GROUP BY review_date, user_id HAVING count(*) >= 2)
SELECT m.review_date, m.user_id, m.page_count, i.page_id AS kept_page_id
FROM multi m LEFT JOIN info_per_date i
  ON m.review_date = i.review_date AND m.user_id = i.user_id
"""

LATE_ARRIVALS_SQL = f"""
WITH rows AS (
    SELECT seq, any_value(domain) AS domain, any_value(review_date) AS review_date
    FROM page_creations WHERE review_date IS NOT NULL GROUP BY seq),
scanned AS (
    SELECT *, max(review_date) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING
                                     AND 1 PRECEDING) AS prior_max
    FROM rows)
SELECT seq, domain, review_date, prior_max,
       CAST(epoch(prior_max) - epoch(review_date) AS BIGINT) AS lateness_seconds
FROM scanned WHERE epoch(prior_max) - epoch(review_date) > 8 * 3600
"""
