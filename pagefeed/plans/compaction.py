"""Materialising the general table for pruned reads, and merging increments into it.

``compact_by_date`` writes general partitioned by the UTC date of its event time, so a report
over a window reads only the dates it covers.  ``recompact`` applies new log rows: only the
dates that gain or lose a row are rewritten (dynamic partition overwrite).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagefeed.operators.keyed import (GENERAL_TABLE_SQL, MAX_BROADCAST_KEYS, admitted,
                                      last_write_wins)
from pagefeed.schemas import EVENT_COLUMNS, TABLE_KEYS
from pagefeed.session import broadcast_if_bounded, shared_dir

DATE_COLUMN = "event_date"
# Largest set of affected dates broadcast to the rewrite (after counting it).
MAX_BROADCAST_DATES = 100_000


def with_event_date(general: DataFrame) -> DataFrame:
    return general.select(*EVENT_COLUMNS, F.to_date("review_date").alias(DATE_COLUMN))


def _write_dates(table: DataFrame, path: str, dynamic: bool) -> None:
    # The rebalance hint hash-partitions by date; adaptive execution then splits a busy date
    # into tasks of the advisory partition size and merges small dates, so neither one task's
    # size nor the file count follows the largest date.  Sorting by event time inside a file
    # tightens the per-row-group statistics that window filters are pushed down to.
    writer = (table.hint("rebalance", DATE_COLUMN)
              .sortWithinPartitions(DATE_COLUMN, "review_date")
              .write.mode("overwrite").partitionBy(DATE_COLUMN))
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def compact_by_date(general: DataFrame, path: str) -> None:
    """Write ``general`` with ``event_date`` under ``path``, partitioned by that date."""
    _write_dates(with_event_date(general), path, dynamic=False)


def read_by_date(spark, path: str) -> DataFrame:
    """The date-partitioned general table; window filters prune dates and row groups."""
    return spark.read.parquet(path).select(*EVENT_COLUMNS, DATE_COLUMN)


def merge_into(existing: DataFrame, increment: DataFrame) -> DataFrame:
    """The general table after upserting ``increment`` (log rows) into ``existing``.

    Only keys present in the increment are re-resolved; all other existing rows pass through
    an anti-join untouched.  The increment's keys are broadcast after a count, so the existing
    table is only scanned, never shuffled, when the increment is small.
    """
    key = TABLE_KEYS["general"]
    incoming = admitted(increment, "general").select(*EVENT_COLUMNS)
    touched = broadcast_if_bounded(incoming.select(*key).distinct(), MAX_BROADCAST_KEYS)
    keep = existing.join(touched, key, "left_anti").select(*EVENT_COLUMNS)
    contested = existing.join(touched, key, "left_semi").select(*EVENT_COLUMNS)
    resolved = last_write_wins(contested.unionByName(incoming), key, EVENT_COLUMNS)
    return keep.unionByName(resolved)


def recompact(path: str, increment: DataFrame) -> None:
    """Apply ``increment`` to the date-partitioned table at ``path``, rewriting only the dates that
    gain or lose a row."""
    spark = increment.sparkSession
    shared_dir(spark)
    old = spark.read.parquet(path)
    merged = with_event_date(merge_into(old.select(*EVENT_COLUMNS), increment))
    key = TABLE_KEYS["general"]
    touched = admitted(increment, "general").select(*key).distinct()
    affected = (old.join(touched, key, "left_semi").select(DATE_COLUMN)
                .union(merged.join(touched, key, "left_semi").select(DATE_COLUMN)).distinct().checkpoint())
    # The rewrite reads the table it overwrites: cut the lineage with a reliable checkpoint
    # in the shared folder first, so a lost executor never re-reads half-written files.
    rewrite = (merged.join(broadcast_if_bounded(affected, MAX_BROADCAST_DATES), DATE_COLUMN, "left_semi")
               .select(*merged.columns).checkpoint())
    _overwrite_dates(rewrite, affected, path)


def replace_rows(path: str, rows: DataFrame, affected: DataFrame) -> None:
    """Put ``rows``, one for each key, into the date-partitioned table at ``path`` in place of those with the same keys.

    ``affected`` holds the dates that gain or lose a row; only these are read and rewritten.  Their old files are
    replaced when all tasks of the write have ended, so it can read them without a copy.
    """
    spark = rows.sparkSession
    key = TABLE_KEYS["general"]
    day = F.col(DATE_COLUMN).cast("string")
    # At most one name per day, which lets the scan skip the folders of other dates.
    dates = _names(affected.select(day))
    keys = broadcast_if_bounded(rows.select(*key), MAX_BROADCAST_KEYS)
    keep = read_by_date(spark, path).where(day.isin(dates)).join(keys, key, "left_anti")
    rows = with_event_date(rows)
    unfilled = set(dates) - set(_names(rows.select(day)))
    emptied = unfilled - set(_names(keep.where(day.isin(list(unfilled))).select(day))) if unfilled else set()
    _write_dates(keep.select(*rows.columns).unionByName(rows), path, dynamic=True)
    _empty_dates(rows, emptied, path)


def _names(dates: DataFrame) -> list[str]:
    return [date for date, in dates.distinct().collect()]


def _overwrite_dates(rewrite: DataFrame, affected: DataFrame, path: str) -> None:
    _write_dates(rewrite, path, dynamic=True)
    _empty_dates(rewrite, [date for date, in affected.join(rewrite, DATE_COLUMN, "left_anti").collect()], path)


def _empty_dates(table: DataFrame, dates, path: str) -> None:
    # A date without rows is not part of a dynamic overwrite, so it is overwritten on its own, by nothing.
    nothing = table.sparkSession.createDataFrame([], table.drop(DATE_COLUMN).schema)
    for date in dates:
        nothing.write.mode("overwrite").parquet(f"{path}/{DATE_COLUMN}={date}")


# Reference SQL: general with its UTC event date.
COMPACT_GENERAL_BY_DATE_SQL = f"""
SELECT *, CAST(review_date AS DATE) AS event_date FROM ({GENERAL_TABLE_SQL})
"""

# Reference SQL: upserting any increment gives back the general table of the whole log.
UPSERT_GENERAL_INCREMENT_SQL = GENERAL_TABLE_SQL
