"""Continuous count of landed creation writes per hour and domain.

Every admitted write counts (not only the last write of a page), each seq once.  Event time
carries an eight-hour watermark: copies of a seq are dropped with state kept only within the
watermark, per-hour counts are kept as state until the watermark passes the hour, and rows
arriving more than eight hours behind the stream's event-time clock may be dropped.  The query
runs in update mode; each micro-batch's changed counts are written as a per-batch part, and the
result is the newest count of every (hour, domain).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pagefeed.operators.keyed import admitted, last_write_wins
from pagefeed.sources.streams import stream_page_creations
from pagefeed.streaming import keyed_sink

# Events up to eight hours late count; the watermark itself drops a row exactly as late as its delay.
LATENESS = "8 hours 1 second"
COUNTS = "hourly_counts"
COUNT_SCHEMA = T.StructType([
    T.StructField("time_start", T.TimestampType()),
    T.StructField("time_end", T.TimestampType()),
    T.StructField("domain", T.StringType()),
    T.StructField("page_count", T.LongType()),
])


def hourly_counts(log_stream: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Streaming per-hour, per-domain count of distinct admitted seq values."""
    return (admitted(log_stream, "general")
            .withWatermark("review_date", lateness)
            .dropDuplicatesWithinWatermark(["seq"])
            .groupBy(F.window("review_date", "1 hour").alias("w"), "domain")
            .agg(F.count(F.lit(1)).alias("page_count"))
            .select(F.col("w.start").alias("time_start"), F.col("w.end").alias("time_end"),
                    "domain", "page_count"))


class CountsWriter:
    def __init__(self, root: str):
        self.root = root

    def __call__(self, updates: DataFrame, batch_id: int) -> None:
        keyed_sink.write_part(updates, self.root, COUNTS, batch_id)


def start_hourly_counts(spark: SparkSession, source: str, root: str, checkpoint: str,
                        available_now: bool = True,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    stream = stream_page_creations(spark, source, max_files_per_trigger=max_files_per_trigger)
    sink = (hourly_counts(stream).writeStream.outputMode("update")
            .foreachBatch(CountsWriter(root)).option("checkpointLocation", checkpoint))
    if available_now:
        sink = sink.trigger(availableNow=True)
    return sink.start()


def _counts_log(spark: SparkSession, root: str) -> DataFrame:
    """Emitted counts with the batch that emitted them: the newest compacted base, if any,
    plus the parts written after it."""
    columns = COUNT_SCHEMA.fieldNames() + [keyed_sink.BATCH_COLUMN]
    schema = T.StructType(COUNT_SCHEMA.fields
                          + [T.StructField(keyed_sink.BATCH_COLUMN, T.LongType())])
    path = f"{root}/{COUNTS}"
    if not keyed_sink.path_exists(spark, path):
        return spark.createDataFrame([], schema)
    parts = spark.read.schema(schema).parquet(path)
    through = keyed_sink.latest_base(spark, root, COUNTS)
    if through is None:
        return parts.select(*columns)
    base = spark.read.schema(schema).parquet(f"{root}/{COUNTS}__base/through={through}")
    return base.unionByName(parts.where(F.col(keyed_sink.BATCH_COLUMN) > through)
                            .select(*columns))


def _newest(log: DataFrame) -> DataFrame:
    columns = COUNT_SCHEMA.fieldNames() + [keyed_sink.BATCH_COLUMN]
    return last_write_wins(log, ["time_start", "domain"], columns, order=keyed_sink.BATCH_COLUMN)


def read_counts(spark: SparkSession, root: str) -> DataFrame:
    """The newest count of every (hour, domain) emitted so far."""
    return _newest(_counts_log(spark, root)).select(*COUNT_SCHEMA.fieldNames())


def compact_counts(spark: SparkSession, root: str, checkpoint: str) -> int | None:
    """Fold the counts of committed batches into a base in a new folder (keeping each count's
    batch, so later batches still win); returns the last batch folded."""
    committed = keyed_sink.last_committed(spark, checkpoint)
    log = _counts_log(spark, root).where(F.col(keyed_sink.BATCH_COLUMN) <= F.lit(committed))
    newest = log.agg(F.max(keyed_sink.BATCH_COLUMN)).first()[0]
    previous = keyed_sink.latest_base(spark, root, COUNTS)
    if newest is None or (previous is not None and newest <= previous):
        return previous
    (_newest(log.where(F.col(keyed_sink.BATCH_COLUMN) <= newest))
     .write.mode("overwrite").parquet(f"{root}/{COUNTS}__base/through={newest}"))
    return newest
