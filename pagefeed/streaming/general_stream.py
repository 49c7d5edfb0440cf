"""Continuous maintenance of the general table from the typed landing log.

Each micro-batch upserts its admitted rows by (domain, page_id) as an idempotent per-batch
part; the table is all parts resolved by greatest seq, so batch boundaries, replays and arrival
order never change a winner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pagefeed.operators.keyed import general_table
from pagefeed.sources.streams import stream_page_creations
from pagefeed.streaming import keyed_sink


class GeneralUpsertWriter:
    """``foreachBatch`` sink upserting one micro-batch of log rows into general."""

    def __init__(self, root: str):
        self.root = root

    def __call__(self, rows: DataFrame, batch_id: int) -> None:
        keyed_sink.write_part(general_table(rows), self.root, "general", batch_id)


def start_general_upserts(spark: SparkSession, source: str, root: str, checkpoint: str,
                          writer=None, available_now: bool = True,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    stream = stream_page_creations(spark, source, max_files_per_trigger=max_files_per_trigger)
    sink = (stream.writeStream.foreachBatch(writer or GeneralUpsertWriter(root))
            .option("checkpointLocation", checkpoint))
    if available_now:
        sink = sink.trigger(availableNow=True)
    return sink.start()


def read_general(spark: SparkSession, root: str) -> DataFrame:
    return keyed_sink.read_table(spark, root, "general")
