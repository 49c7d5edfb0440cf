"""The three window reports refreshed from a stream trigger instead of an hourly scheduler.

Each micro-batch of the typed log is first upserted into the streamed general table.  The reports
are then refreshed for every hour since the last refresh, up to the stream's event-time clock (the
latest event time seen), and again for hours that the batch wrote late events into.  So no hour is
left out, however the log is cut into batches, and a replayed batch gives the same store.  Only
the keys written in the refreshed period are resolved.  Events outside the period ``first`` to ``last`` never
move the clock, so one wrong event time cannot start years of refreshes.  While general is a single part or base, its rows
are the last writes already and are read as they are.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pagefeed.functions.time import HOUR, ReportWindow, floor_hour, ts_lit
from pagefeed.operators import sliding
from pagefeed.operators.keyed import admitted, general_between
from pagefeed.plans.refresh import backfill_reports
from pagefeed.plans.report_store import ReportStore
from pagefeed.sources.streams import stream_page_creations
from pagefeed.streaming import keyed_sink
from pagefeed.streaming.general_stream import GeneralUpsertWriter


def _hours(rows: DataFrame, column: str) -> list[datetime | None]:
    """The hours of the smallest and the greatest time in a column, if there are any."""
    hour = F.unix_seconds(F.date_trunc("hour", column))
    return [None if seconds is None else datetime.fromtimestamp(seconds, timezone.utc)
            for seconds in rows.agg(F.min(hour), F.max(hour)).first()]


class RefreshingWriter:
    """``foreachBatch`` sink: upsert the batch into general, then refresh the reports.

    The last refreshed hour is that of the newest window in the store, so a restarted stream goes on there.
    """

    def __init__(self, root: str, store: ReportStore, first, last):
        self.upsert = GeneralUpsertWriter(root)
        self.root = root
        self.store = store
        self.first, self.last = floor_hour(first), floor_hour(last)

    def _inside(self, writes: DataFrame) -> DataFrame:
        """The writes whose event times can belong to a refresh of the period."""
        return writes.where(F.col("review_date").between(ts_lit(ReportWindow.at(self.first).lo), ts_lit(self.last)))

    def __call__(self, rows: DataFrame, batch_id: int) -> None:
        self.upsert(rows, batch_id)
        earliest, latest = _hours(self._inside(admitted(rows, "general")), "review_date")
        if earliest is None:
            return
        refreshed = _hours(self.store.read("statistics3"), "time_end")[1]
        parts = keyed_sink.current_writes(rows.sparkSession, self.root, "general")
        if refreshed is None:
            first, last = _hours(self._inside(parts), "review_date")
            first += HOUR
        else:
            refreshed += sliding.LAG_HOURS * HOUR
            first, last = min(earliest, refreshed) + HOUR, max(latest, refreshed)
        first = max(first, self.first)
        if first > last:
            return
        period = ts_lit(ReportWindow.at(first).lo), ts_lit(ReportWindow.at(last).hi)
        if keyed_sink.is_resolved(rows.sparkSession, self.root, "general"):
            general = parts.where(F.col("review_date").between(*period))
        else:
            general = general_between(parts, *period)
        general = general.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            backfill_reports(general, first, last, self.store)
        finally:
            general.unpersist()


def start_stream_refresh(spark: SparkSession, source: str, root: str, store: ReportStore,
                         checkpoint: str, first, last, available_now: bool = True,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    stream = stream_page_creations(spark, source, max_files_per_trigger=max_files_per_trigger)
    sink = (stream.writeStream.foreachBatch(RefreshingWriter(root, store, first, last))
            .option("checkpointLocation", checkpoint))
    if available_now:
        sink = sink.trigger(availableNow=True)
    return sink.start()
