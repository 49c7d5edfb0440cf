"""Reading stored reports back for a window, in the shapes the report service returns.

A stored row belongs to a read when its interval lies inside the read's window
(``time_start >= lo`` and ``time_end <= hi``).  Times are shown as hour labels such as ``2:00``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagefeed.functions.time import ReportWindow, hour_label, ts_lit


def _inside(stored: DataFrame, window: ReportWindow) -> DataFrame:
    return stored.where((F.col("time_start") >= ts_lit(window.lo))
                        & (F.col("time_end") <= ts_lit(window.hi)))


def hourly_report(statistics1: DataFrame, window: ReportWindow) -> DataFrame:
    """One row per stored hour inside the window: labels and single-entry ``{domain: count}``
    maps sorted by domain.  ``hour`` keeps the hour's instant for ordering."""
    maps = F.transform(F.sort_array("statistics"),
                       lambda e: F.create_map(e["domain"], e["page_count"]))
    return _inside(statistics1, window).select(
        hour_label("time_start").alias("time_start"), hour_label("time_end").alias("time_end"),
        maps.alias("statistics"), F.col("time_start").alias("hour"))


def bot_report(statistics2: DataFrame, window: ReportWindow) -> DataFrame:
    """One row: the window's labels and the list of stored bot lists inside it (possibly
    empty), oldest first."""
    stored = F.sort_array(F.collect_list(F.struct("time_start", "statistics")))
    return _inside(statistics2, window).agg(
        F.transform(stored, lambda e: F.sort_array(e["statistics"])).alias("statistics")
    ).select(hour_label(ts_lit(window.lo)).alias("time_start"),
             hour_label(ts_lit(window.hi)).alias("time_end"), "statistics")


def top_creators_report(statistics3: DataFrame, window: ReportWindow) -> DataFrame:
    """At most one row: the latest stored top-creator list inside the window, with labels of
    its own start and end."""
    latest = F.max_by(F.struct("time_start", "time_end", "statistics"), F.col("time_start"))
    return (_inside(statistics3, window)
            .groupBy().agg(latest.alias("r"))
            .where(F.col("r").isNotNull())
            .select(hour_label("r.time_start").alias("time_start"),
                    hour_label("r.time_end").alias("time_end"),
                    F.col("r.statistics").alias("statistics")))


def hourly_document(hourly: DataFrame) -> DataFrame:
    """The hourly read as one JSON array, oldest hour first."""
    entries = F.sort_array(F.collect_list(F.struct(
        "hour", F.to_json(F.struct("time_start", "time_end", "statistics")).alias("doc"))))
    body = F.array_join(F.transform(entries, lambda e: e["doc"]), ",")
    return hourly.agg(F.concat(F.lit("["), body, F.lit("]")).alias("document"))


def object_document(report: DataFrame) -> DataFrame:
    """A one-row read as one JSON object, or ``{}`` when the read has no row."""
    doc = F.first(F.to_json(F.struct("time_start", "time_end", "statistics")), ignorenulls=True)
    return report.agg(F.coalesce(doc, F.lit("{}")).alias("document"))
