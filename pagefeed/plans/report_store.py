"""The report store: three tables keyed by ``time_start``.

``statistics1`` holds one row per hour (that hour's domain counts), ``statistics2`` and
``statistics3`` one row per refresh window (bot counts, top creators).  Entries are typed nested
columns, not serialised text, so titles keep their quotes and readers need no parser.

Each table is an append-only log of written rows tagged with a write version; reading resolves,
per ``time_start``, the row of the newest version.  A write therefore replaces the stored row
with the same ``time_start`` and leaves every other row (stale ones included) alone, a replayed
write yields the same content, and a write is a single small append: no partition rewrite, no
read of the rows being replaced.  Report rows are few (a handful per hour), so resolving on
read costs little; :meth:`ReportStore.compact` folds the log into its current rows.
"""

from __future__ import annotations

import threading
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagefeed.operators.keyed import last_write_wins
from pagefeed.schemas import STATISTICS
from pagefeed.session import path_exists

VERSION = "write_version"

_clock_lock = threading.Lock()
_last_version = [0]


def next_version() -> int:
    """A strictly increasing write version (nanoseconds of the write, never repeating)."""
    with _clock_lock:
        _last_version[0] = max(time.time_ns(), _last_version[0] + 1)
        return _last_version[0]


class ReportStore:
    """Report tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def write(self, table: str, rows: DataFrame) -> int:
        """Store ``rows`` (time_start, time_end, statistics), replacing equal start times; returns
        the write's version."""
        version = next_version()
        (rows.select(*STATISTICS[table].fieldNames())
         .withColumn(VERSION, F.lit(version))
         .write.mode("append").parquet(self.path(table)))
        return version

    def written(self, table: str, version: int) -> DataFrame:
        """The rows that one write stored in ``table``."""
        return self._log(table).where(F.col(VERSION) == version).drop(VERSION)

    def _log(self, table: str) -> DataFrame | None:
        if not path_exists(self.spark, self.path(table)):
            return None
        schema = T.StructType(STATISTICS[table].fields
                              + [T.StructField(VERSION, T.LongType())])
        return self.spark.read.schema(schema).parquet(self.path(table))

    def read(self, table: str) -> DataFrame:
        """The current rows of ``table``; empty when nothing was ever stored."""
        schema = STATISTICS[table]
        log = self._log(table)
        if log is None:
            return self.spark.createDataFrame([], schema)
        columns = schema.fieldNames()
        return last_write_wins(log, ["time_start"], columns + [VERSION], order=VERSION) \
            .select(*columns)

    def compact(self, table: str, target_root: str) -> "ReportStore":
        """Write the current rows of ``table`` as the whole log of a store at ``target_root``."""
        target = ReportStore(self.spark, target_root)
        target.write(table, self.read(table))
        return target
