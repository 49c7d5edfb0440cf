"""Continuous ingest of the raw feed into the four keyed tables and the quarantine.

The stream of landed lines is processed in micro-batches by :class:`FeedBatchWriter`, a
``foreachBatch`` sink: each batch is decoded once, and its winners per key for each keyed
table, plus its rejected lines, are written as idempotent per-batch parts (see
:mod:`pagefeed.streaming.keyed_sink`).  Progress lives in the query's checkpoint, so a stopped
query resumes with the files that landed meanwhile, and a failed batch is simply run again.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pagefeed.operators.decode import decode_events, events, rejected_events
from pagefeed.operators.keyed import keyed_table
from pagefeed.schemas import TABLE_ORDER
from pagefeed.sources.streams import stream_event_lines
from pagefeed.streaming import keyed_sink

QUARANTINE = "rejected"


class FeedBatchWriter:
    """``foreachBatch`` sink writing one micro-batch of raw lines into the tables under
    ``root``.  The steps are separate methods so that each write is individually idempotent."""

    def __init__(self, root: str):
        self.root = root

    def write_table(self, decoded: DataFrame, table: str, batch_id: int) -> None:
        keyed_sink.write_part(keyed_table(events(decoded), table), self.root, table, batch_id)

    def write_quarantine(self, decoded: DataFrame, batch_id: int) -> None:
        keyed_sink.write_part(rejected_events(decoded), self.root, QUARANTINE, batch_id)

    def write(self, decoded: DataFrame, batch_id: int) -> None:
        for table in TABLE_ORDER:
            self.write_table(decoded, table, batch_id)
        self.write_quarantine(decoded, batch_id)

    def __call__(self, lines: DataFrame, batch_id: int) -> None:
        decoded = decode_events(lines, keep_value=True).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self.write(decoded, batch_id)
        finally:
            decoded.unpersist()


def start_feed_ingest(spark: SparkSession, source: str, root: str, checkpoint: str,
                      writer: FeedBatchWriter | None = None, available_now: bool = True,
                      max_files_per_trigger: int | None = None,
                      processing_time: str | None = None) -> StreamingQuery:
    """Start ingesting the lines landing at ``source`` into the tables under ``root``.

    With ``available_now`` the query processes what has landed and stops (a scheduled
    catch-up); otherwise it keeps running with the given ``processing_time`` trigger.
    """
    stream = stream_event_lines(spark, source, max_files_per_trigger=max_files_per_trigger)
    sink = (stream.writeStream.foreachBatch(writer or FeedBatchWriter(root))
            .option("checkpointLocation", checkpoint))
    if available_now:
        sink = sink.trigger(availableNow=True)
    elif processing_time:
        sink = sink.trigger(processingTime=processing_time)
    return sink.start()


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A keyed table as maintained by the stream (all parts resolved)."""
    return keyed_sink.read_table(spark, root, table)


def compact_tables(spark: SparkSession, root: str, checkpoint: str) -> dict[str, int | None]:
    """Fold the committed parts of the four keyed tables into resolved bases."""
    return {table: keyed_sink.compact(spark, root, table, checkpoint) for table in TABLE_ORDER}


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return keyed_sink.read_quarantine(spark, root, QUARANTINE)
