"""The whole page feed service as one stream: keyed tables, quarantine and hourly reports.

A line reaches an hour when it carries a complete event from that hour or later.  The reports of an hour are
refreshed over the lines before the first one that reaches it, wherever micro-batches are cut.  A batch that reaches many
hours refreshes them together, each from the writes that were current at its line (see
:mod:`pagefeed.operators.as_known`).  The newest stored report tells which hours are done, so a stopped, restarted or replayed
stream leaves the same tables and reports.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pagefeed.functions.time import HOUR, ReportWindow, floor_hour, ts_lit
from pagefeed.operators import sliding
from pagefeed.operators.as_known import general_as_known, runs_reached
from pagefeed.operators.decode import events
from pagefeed.operators.keyed import MAX_BROADCAST_KEYS, admitted
from pagefeed.plans.refresh import backfill_reports
from pagefeed.plans.report_store import ReportStore
from pagefeed.schemas import EVENT_COLUMNS, TABLE_KEYS
from pagefeed.session import broadcast_if_bounded
from pagefeed.streaming import keyed_sink
from pagefeed.streaming.feed import FeedBatchWriter, start_feed_ingest


class ServiceBatchWriter(FeedBatchWriter):
    """``foreachBatch`` sink that writes the tables and then refreshes the hours the batch reaches."""

    def __init__(self, root: str, store: ReportStore, first, last):
        super().__init__(root)
        self.store = store
        self.first, self.last = floor_hour(first), floor_hour(last)

    def write(self, decoded: DataFrame, batch_id: int) -> None:
        super().write(decoded, batch_id)
        self.refresh(admitted(events(decoded), "general").select(*EVENT_COLUMNS), batch_id)

    def refresh(self, arrived: DataFrame, batch_id: int) -> None:
        """Store the reports of every hour that ``arrived`` is the first batch to reach."""
        stored = self.store.read("statistics3").agg(F.unix_seconds(F.max("time_end"))).first()[0]
        first = self.first
        if stored is not None:
            first = max(first, datetime.fromtimestamp(stored, timezone.utc) + (sliding.LAG_HOURS + 1) * HOUR)
        if first > self.last:
            return
        runs = [(hour, cut) for hour, cut in runs_reached(arrived, first, self.last) if cut is not None]
        if not runs:
            return
        before = keyed_sink.current_writes(arrived.sparkSession, self.root, "general", before=batch_id)
        writes = before.select(*EVENT_COLUMNS).unionByName(arrived)
        period = F.col("review_date").between(ts_lit(ReportWindow.at(runs[0][0]).lo), ts_lit(ReportWindow.at(runs[-1][0]).hi))
        # The pages are counted and then select the writes twice, so their keys are picked once.
        pages = writes.where(period).select(*TABLE_KEYS["general"]).distinct().persist(StorageLevel.DISK_ONLY)
        try:
            wanted = writes.join(broadcast_if_bounded(pages, MAX_BROADCAST_KEYS), TABLE_KEYS["general"], "left_semi")
            known = general_as_known(wanted, runs).persist(StorageLevel.MEMORY_AND_DISK)
            try:
                backfill_reports(known, runs[0][0], runs[-1][0], self.store)
            finally:
                known.unpersist()
        finally:
            pages.unpersist()


def start_feed_service(spark: SparkSession, source: str, root: str, store: ReportStore, checkpoint: str, first, last,
                       **options) -> StreamingQuery:
    """Ingest the lines that land at ``source``, in the order of ``seq``, and refresh every hour from ``first`` to ``last``
    that they reach.  ``options`` are those of :func:`pagefeed.streaming.feed.start_feed_ingest`."""
    return start_feed_ingest(spark, source, root, checkpoint, writer=ServiceBatchWriter(root, store, first, last), **options)
