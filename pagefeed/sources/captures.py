"""Raw text captures of the event feed: plain text files with one feed line per line.

A capture has no arrival order, so each line gets a ``seq`` from a deterministic order instead:
its event time as written (``yyyy-MM-ddTHH:mm:ssZ`` text sorts chronologically), then the line
itself.  The order is a global sort (range-partitioned, so no single task sees every line), and
ids taken after the sort increase along it.  Two identical lines may swap ids between runs,
which cannot change any winner because they carry the same values.  Where arrival order
matters (a page rewritten out of event-time order), land the feed with its own ``seq``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text_capture(spark: SparkSession, path: str) -> DataFrame:
    """``(seq, value)`` lines of the text capture at ``path``, ordered by event time then text."""
    lines = spark.read.text(path)
    event_time = F.get_json_object(F.substr("value", F.lit(6)), "$.rev_timestamp")
    ordered = (lines.withColumn("_event_time", event_time)
               .orderBy(F.col("_event_time").asc_nulls_first(), F.col("value")))
    return ordered.select(F.monotonically_increasing_id().alias("seq"), "value")
