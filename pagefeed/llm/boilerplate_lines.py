"""Site boilerplate: lines that a large share of a host's pages contain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A line is boilerplate in more than this share of its host's pages, and in this many at least.
MAX_SHARE = 0.2
MIN_PAGES = 3

#: Elements that start a new line of visible text, and those without any.
HIDDEN = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->"
BREAKS = r"(?i)</?(?:p|div|li|ul|ol|nav|h[1-6]|br|tr|td|th|table|title|article|section|header|footer|body|html|head)\b[^>]*>"


def visible_lines(html: Column) -> Column:
    """The lines of text that a page shows, trimmed, without empty ones; null gives none."""
    text = F.regexp_replace(F.regexp_replace(html, HIDDEN, ""), BREAKS, "\n")
    lines = F.transform(F.split(F.regexp_replace(text, "<[^>]*>", ""), "[\n\r]"), lambda line: F.trim(line))
    return F.coalesce(F.filter(lines, lambda line: line != ""), F.array().cast("array<string>"))


def host(url: Column) -> Column:
    """The lower-case host of a URL, without user and port; null where there is none."""
    found = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return F.when(found != "", found)


def drop_boilerplate(pages: DataFrame, host_column: str, lines_column: str) -> DataFrame:
    """Remove boilerplate from ``lines_column`` and add ``dropped``, the number of lines removed.

    A line goes from all pages of a host when more than ``MAX_SHARE`` of the host's pages, and at least
    ``MIN_PAGES``, contain it; repeats inside a page count once.  Pages without a host are one site.
    Null and empty line lists stay as they are, and a column ``dropped`` of the input is replaced.  Line counts are summed before they are shuffled,
    and a host's boilerplate is a short list, because only a few lines of a page can pass the share.
    """
    site = pages.select(F.col(host_column).alias("_host"), F.array_distinct(
        F.transform(lines_column, lambda line: F.xxhash64(line))).alias("_lines"))
    totals = site.groupBy("_host").agg(F.count("*").alias("_pages"))
    counts = site.select("_host", F.explode("_lines").alias("_line")).groupBy("_host", "_line").agg(
        F.count("*").alias("_with_line")).where(F.col("_with_line") >= MIN_PAGES)
    boilerplate = (counts.join(totals, counts["_host"].eqNullSafe(totals["_host"])).drop(totals["_host"])
                   .where(F.col("_with_line") > MAX_SHARE * F.col("_pages"))
                   .groupBy("_host").agg(F.collect_list("_line").alias("_boilerplate")))
    joined = pages.join(boilerplate, pages[host_column].eqNullSafe(boilerplate["_host"]), "left")
    kept = F.when(F.col("_boilerplate").isNull(), F.col(lines_column)).otherwise(
        F.filter(lines_column, lambda line: ~F.array_contains("_boilerplate", F.xxhash64(line))))
    return (joined.withColumn("_kept", kept)
            .withColumn("dropped", F.coalesce(F.size(lines_column) - F.size("_kept"), F.lit(0)))
            .withColumn(lines_column, F.col("_kept")).select(*[name for name in pages.columns if name != "dropped"], "dropped"))
