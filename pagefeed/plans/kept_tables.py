"""The four keyed tables kept up to date in place, so that lookups and reports need not read the log.

``page_domain``, ``pages`` and ``info_per_date`` are written anew when a row changes, each version to a folder of its own;
readers take the newest finished one.  ``general`` is split by event date, and only dates that gain,
lose or replace a row are rewritten.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagefeed.operators.keyed import MAX_BROADCAST_KEYS, keyed_table, last_write_wins
from pagefeed.plans import compaction
from pagefeed.schemas import EVENT_COLUMNS, TABLE_COLUMNS, TABLE_KEYS, TABLE_ORDER
from pagefeed.session import broadcast_if_bounded, list_names, path_exists, stored

WHOLE_TABLES = [table for table in TABLE_ORDER if table != "general"]
CHANGE_COLUMNS = ["table_name", "part", "rows_before", "added", "removed", "replaced", "rows_after"]


def _versions(spark: SparkSession, root: str, table: str) -> list[int]:
    folder = f"{root}/{table}"
    return sorted(int(name.removeprefix("version=")) for name in list_names(spark, folder)
                  if name.startswith("version=") and path_exists(spark, f"{folder}/{name}/_SUCCESS"))


def build(log: DataFrame, root: str) -> None:
    """Write all four tables of a log under ``root``, where none are kept yet."""
    for table in WHOLE_TABLES:
        keyed_table(log, table).write.parquet(f"{root}/{table}/version=0")
    compaction.compact_by_date(keyed_table(log, "general"), f"{root}/general")


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A kept table as it is now."""
    if table == "general":
        return compaction.read_by_date(spark, f"{root}/general")
    return spark.read.parquet(f"{root}/{table}/version={_versions(spark, root, table)[-1]}").select(*TABLE_COLUMNS[table])


def _winners(kept: DataFrame, landed: DataFrame, table: str, *old: str) -> DataFrame:
    """The last landed row of each key that is new or newer than the kept one, with the kept row's ``seq`` and ``old`` columns.

    The landed rows are resolved once, as their keys are counted and sent to the kept table before both are joined.
    """
    key = TABLE_KEYS[table]
    incoming = keyed_table(landed, table).persist(StorageLevel.DISK_ONLY)
    try:
        keys = broadcast_if_bounded(incoming.select(*key), MAX_BROADCAST_KEYS)
        known = kept.join(keys, key, "left_semi").select(*key, F.col("seq").alias("old_seq"), *[F.col(x).alias(f"old_{x}") for x in old])
        return stored(incoming.join(known, key, "left").where("old_seq is null or seq > old_seq"), table)
    finally:
        incoming.unpersist()


def _counted(changes: DataFrame, before: DataFrame, table: str) -> DataFrame:
    counts = ["added", "removed", "replaced"]
    return (changes.groupBy("part").agg(*[F.sum(x).alias(x) for x in counts]).join(before, "part", "left")
            .withColumn("rows_before", F.coalesce("rows_before", F.lit(0)))
            .select(F.lit(table).alias("table_name"), "part", "rows_before", *counts,
                    (F.col("rows_before") + F.col("added") - F.col("removed")).alias("rows_after")))


def _flag(condition: Column) -> Column:
    return condition.cast("long")


def merge(root: str, landed: DataFrame) -> DataFrame:
    """Merge newly landed log rows into the kept tables; returns one row per part that changed.

    A part is a date of ``general`` or another table as a whole.  ``added`` and ``removed`` count keys that come into
    a part or leave it, ``replaced`` those that stay with a newer row.  The kept tables are read, but no log row
    from before.  Merging the same rows again changes nothing.
    """
    spark = landed.sparkSession
    reports = []
    for table in WHOLE_TABLES:
        kept = read(spark, root, table)
        winners = _winners(kept, landed, table)
        changes = winners.select(F.lit("all").alias("part"), _flag(F.col("old_seq").isNull()).alias("added"), F.lit(0).alias("removed"),
                                 _flag(F.col("old_seq").isNotNull()).alias("replaced"))
        reports.append(stored(_counted(changes, kept.agg(F.count("*").alias("rows_before"), F.lit("all").alias("part")), table), "changes"))
        if not winners.isEmpty():
            merged = last_write_wins(kept.unionByName(winners.select(*TABLE_COLUMNS[table])), TABLE_KEYS[table], TABLE_COLUMNS[table])
            merged.write.parquet(f"{root}/{table}/version={_versions(spark, root, table)[-1] + 1}")
    reports.append(_merge_general(root, landed))
    return reduce(DataFrame.unionByName, reports).select(*CHANGE_COLUMNS)


def _merge_general(root: str, landed: DataFrame) -> DataFrame:
    kept = read(landed.sparkSession, root, "general")
    winners = _winners(kept, landed, "general", "review_date")
    date, old = F.to_date("review_date").cast("string"), F.to_date("old_review_date").cast("string")
    stays = old.eqNullSafe(date)
    comes = F.struct(date.alias("part"), _flag(~stays).alias("added"), F.lit(0).alias("removed"), _flag(stays).alias("replaced"))
    leaves = F.when(old.isNotNull() & ~stays, F.struct(old.alias("part"), F.lit(0).alias("added"), F.lit(1).alias("removed"), F.lit(0).alias("replaced")))
    changes = winners.select(F.inline(F.array_compact(F.array(comes, leaves))))
    before = kept.groupBy(F.col(compaction.DATE_COLUMN).cast("string").alias("part")).agg(F.count("*").alias("rows_before"))
    report = stored(_counted(changes, before, "general"), "changes")
    if not winners.isEmpty():
        dates = report.select(F.col("part").cast("date").alias(compaction.DATE_COLUMN))
        compaction.replace_rows(f"{root}/general", winners.select(*EVENT_COLUMNS), dates)
    return report
