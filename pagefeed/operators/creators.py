"""Creators over time: whether they come back, and which of them look like bots."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagefeed.operators.keyed import GENERAL_TABLE_SQL
from pagefeed.session import broadcast_if_bounded, stored

#: Values of traits, with their counts, that may be broadcast to the creators.
MAX_BROADCAST_TRAITS = 1_000_000

#: Creators added to both sides of every count, so that a trait seen once does not decide alone.
SMOOTHING = 0.5


def creator_retention(general: DataFrame) -> DataFrame:
    """Per first day and day since then: creators who began on that first day, and those of them active on the later day.

    A creator's days are gathered as a set, which holds a date once however many pages fall on it.
    """
    days = general.groupBy("user_id").agg(F.collect_set(F.to_date("review_date")).alias("days"))
    active = days.select(F.array_min("days").alias("first_date"), F.explode("days").alias("day"))
    counts = active.groupBy("first_date", F.date_diff("day", "first_date").cast("long").alias("days_later")).agg(
        F.count("*").alias("active_creators"))
    everyone = F.max(F.when(F.col("days_later") == 0, F.col("active_creators"))).over(Window.partitionBy("first_date"))
    return counts.select("first_date", "days_later", everyone.alias("new_creators"), "active_creators")


# Reference SQL of the retention of creators.
CREATOR_RETENTION_SQL = f"""
WITH general AS ({GENERAL_TABLE_SQL}),
firsts AS (SELECT user_id, min(CAST(review_date AS DATE)) AS first_date FROM general GROUP BY 1),
sizes AS (SELECT first_date, count(*) AS new_creators FROM firsts GROUP BY 1)
SELECT first_date, CAST(review_date AS DATE) - first_date AS days_later, new_creators, count(DISTINCT user_id) AS active_creators
FROM general JOIN firsts USING (user_id) JOIN sizes USING (first_date)
GROUP BY 1, 2, 3
"""


def _magnitude(value: Column) -> Column:
    return F.floor(F.log2(value)).cast("string")


def creator_traits(general: DataFrame) -> DataFrame:
    """Per creator: ``flagged``, ``pages_created`` and one column for each trait, none of which looks at the flag.

    Pages are summed by creator and domain first, so a creator with very many pages is not one task's work.
    """
    at = F.unix_seconds("review_date")
    parts = general.groupBy("user_id", "domain").agg(
        F.count("*").alias("pages"), F.bool_or("user_is_bot").alias("flagged"), F.max(F.struct("seq", "user_text")).alias("name"),
        F.count_if(at % 3600 == 0).alias("on_the_hour"), F.count_if(F.contains("page_title", F.lit(":"))).alias("in_namespaces"),
        F.min(at).alias("first"), F.max(at).alias("last"))
    pages = F.sum("pages")
    days = (F.max("last") - F.min("first")) / 86400 + 1
    return parts.groupBy("user_id").agg(
        F.bool_or("flagged").alias("flagged"), pages.alias("pages_created"),
        F.right(F.lower(F.max("name")["user_text"]), F.lit(3)).alias("name_ending"),
        _magnitude(pages / days).alias("pace"), _magnitude(F.count("*")).alias("domains"),
        F.ceil(F.sum("on_the_hour") / pages * 20).cast("string").alias("on_the_hour"),
        F.ceil(F.sum("in_namespaces") / pages * 4).cast("string").alias("in_namespaces"))


def unflagged_bots(general: DataFrame) -> DataFrame:
    """Per creator a ``score`` from 0 to 1: how much its name, titles, domains and times are like those of flagged bots.

    Naive Bayes over the traits.  Every creator is scored by what all others show: it is taken out of the counts
    of its own traits and of the totals, so its own flag never reaches its score.  That needs one count for
    each value of a trait, not a model for each creator.
    """
    creators = stored(creator_traits(general), "creator-traits")
    names = [name for name in creators.columns if name not in ("user_id", "flagged", "pages_created")]
    traits = F.explode(F.array(*[F.struct(F.lit(name).alias("trait"), F.col(name).alias("value")) for name in names]))
    counted = creators.select("flagged", traits.alias("t")).groupBy("t.trait", "t.value").agg(
        F.count_if("flagged").alias("bots"), F.count_if(~F.col("flagged")).alias("others"))
    counted = stored(counted, "trait-counts")

    own = F.col("flagged").cast("int")
    total = creators.agg(F.count_if("flagged").alias("bots"), F.count("*").alias("all")).first()
    bots, others = F.lit(total["bots"]) - own, F.lit(total["all"] - total["bots"]) - (1 - own)
    odds = [F.log((bots + SMOOTHING) / (others + SMOOTHING))]
    scored = creators
    for name in names:
        values = counted.where(F.col("trait") == name).select(
            F.col("value").alias(name), F.col("bots").alias(f"{name}_bots"), F.col("others").alias(f"{name}_others"))
        scored = scored.join(broadcast_if_bounded(values, MAX_BROADCAST_TRAITS), name)
        with_trait = (F.col(f"{name}_bots") - own + SMOOTHING) / (bots + 2 * SMOOTHING)
        odds.append(F.log(with_trait / ((F.col(f"{name}_others") - (1 - own) + SMOOTHING) / (others + 2 * SMOOTHING))))
    return scored.select("user_id", "flagged", "pages_created", (
        1 / (1 + F.exp(-reduce(lambda a, b: a + b, odds)))).alias("score"))
