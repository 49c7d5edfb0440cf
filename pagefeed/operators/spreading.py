"""Titles that are created in many sites within a short time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagefeed.operators.keyed import GENERAL_TABLE_SQL
from pagefeed.session import broadcast_if_bounded, stored

#: Stretches of time, in lengths of a span, that one task sweeps for a title.
SWEPT_SPANS = 64
MAX_BROADCAST_TITLES = 1_000_000


def spreading_titles(general: DataFrame, length_hours: int = 24, min_domains: int = 3) -> DataFrame:
    """Per title the span with the most distinct domains, if it has ``min_domains`` at least, the earliest of several.

    Every page opens a span of ``length_hours`` from its own creation, the end excluded.  A domain is in the spans that
    open up to ``length_hours`` before one of its pages, so each run of a domain's pages adds one when it
    comes into reach and takes one away when it is over, and a running sum counts distinct domains for all spans at
    once.  Each stretch of time is swept on its own and gets the sum of the earlier ones added, so a very common title is
    swept by many tasks.  ``general`` is read several times, so it should be a written table.  The titles in enough domains
    and the best spans are written once, as they are counted before they are joined.
    """
    length = length_hours * 3_600_000_000
    common = general.groupBy("page_title").agg(F.count_distinct("domain").alias("domains")).where(F.col("domains") >= min_domains)
    common = broadcast_if_bounded(stored(common.select("page_title"), "common-titles"), MAX_BROADCAST_TITLES)
    at = F.unix_micros("review_date")
    pages = general.join(common, "page_title", "left_semi").select("page_title", "domain", at.alias("at")).distinct()

    by_domain = Window.partitionBy("page_title", "domain").orderBy("at")
    runs = pages.withColumns({"before": F.lag("at").over(by_domain), "after": F.lead("at").over(by_domain)})
    opens = F.col("before").isNull() | (F.col("at") - F.col("before") >= length)
    closes = F.col("after").isNull() | (F.col("after") - F.col("at") >= length)
    steps = (runs.select("page_title", F.stack(F.lit(3), "at", F.lit(0), F.lit(True),
                                               F.col("at") - length + 1, opens.cast("int"), F.lit(False),
                                               F.col("at") + 1, -closes.cast("int"), F.lit(False)).alias("at", "step", "span"))
             .where("span or step != 0").groupBy("page_title", "at").agg(F.sum("step").alias("step"), F.bool_or("span").alias("span"))
             .withColumn("stretch", F.floor(F.col("at") / (SWEPT_SPANS * length))))
    within = Window.partitionBy("page_title", "stretch").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    stretches = (steps.withColumn("domains", F.sum("step").over(within)).groupBy("page_title", "stretch")
                 .agg(F.sum("step").alias("step"), F.max(F.when(F.col("span"), F.struct("domains", (-F.col("at")).alias("back")))).alias("best")))
    earlier = Window.partitionBy("page_title").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    best = (stretches.withColumn("carried", F.coalesce(F.sum("step").over(earlier), F.lit(0))).where("best is not null")
            .groupBy("page_title").agg(F.max(F.struct((F.col("best.domains") + F.col("carried")).alias("domain_count"), "best.back")).alias("best"))
            .select("page_title", F.col("best.domain_count").alias("domain_count"), (-F.col("best.back")).alias("start"))
            .where(F.col("domain_count") >= min_domains))
    best = stored(best, "best-spans")
    return (general.join(broadcast_if_bounded(best, MAX_BROADCAST_TITLES), "page_title")
            .where((at >= F.col("start")) & (at < F.col("start") + length))
            .groupBy("page_title", "start", "domain_count")
            .agg(F.count("*").alias("page_count"), F.count_distinct("user_id").alias("creators"),
                 F.count_if("user_is_bot").alias("created_by_bots"))
            .select("page_title", F.timestamp_micros("start").alias("time_start"), "domain_count", "page_count", "creators", "created_by_bots"))


# Reference SQL at the default parameters, over the general table.
SPREADING_TITLES_SQL = f"""
WITH general AS ({GENERAL_TABLE_SQL}),
spans AS (
    SELECT a.page_title, a.review_date AS time_start, count(DISTINCT b.domain) AS domain_count
    FROM (SELECT DISTINCT page_title, review_date FROM general) a JOIN general b
      ON a.page_title = b.page_title AND b.review_date >= a.review_date AND b.review_date < a.review_date + INTERVAL 24 HOUR
    GROUP BY 1, 2),
best AS (SELECT * FROM spans QUALIFY row_number() OVER (PARTITION BY page_title ORDER BY domain_count DESC, time_start) = 1)
SELECT page_title, time_start, domain_count, count(*) AS page_count, count(DISTINCT user_id) AS creators,
       count(*) FILTER (user_is_bot) AS created_by_bots
FROM best JOIN general USING (page_title)
WHERE domain_count >= 3 AND review_date >= time_start AND review_date < time_start + INTERVAL 24 HOUR
GROUP BY 1, 2, 3
"""
