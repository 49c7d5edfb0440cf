"""Batch ingest of the raw feed into the four keyed tables and the quarantine.

The feed is decoded once and written as a typed table (the expensive JSON parse is never
repeated, and the lineage is cut there, so a lost executor only recomputes from that table).
The keyed tables and the quarantine are then written with ``overwrite``: running the ingest
again on the same input leaves every table unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagefeed.operators.decode import DECODE_EVENTS_SQL, decode_events, events, rejected_events
from pagefeed.operators.keyed import (GENERAL_TABLE_SQL, INFO_PER_DATE_TABLE_SQL,
                                      PAGE_DOMAIN_TABLE_SQL, PAGES_TABLE_SQL, keyed_table,
                                      reaches)
from pagefeed.operators.reports import HOURLY_DOMAIN_COUNTS_SQL
from pagefeed.schemas import TABLE_ORDER

QUARANTINE = "rejected"
DECODED = "decoded"


def ingest_lines(lines: DataFrame, out_dir: str) -> dict[str, str]:
    """Decode ``lines`` and write the keyed tables and the quarantine under ``out_dir``.

    Returns the location of each written table (``page_domain``, ``pages``, ``info_per_date``,
    ``general``, ``rejected``).
    """
    spark = lines.sparkSession
    decoded_path = f"{out_dir}/{DECODED}"
    keep = F.when(F.col("malformed") | ~reaches("general"), F.col("value"))
    (decode_events(lines, keep_value=True).withColumn("value", keep)
     .write.mode("overwrite").parquet(decoded_path))
    decoded = spark.read.parquet(decoded_path)
    paths = {}
    for table in TABLE_ORDER:
        paths[table] = f"{out_dir}/{table}"
        keyed_table(events(decoded), table).write.mode("overwrite").parquet(paths[table])
    paths[QUARANTINE] = f"{out_dir}/{QUARANTINE}"
    rejected_events(decoded).write.mode("overwrite").parquet(paths[QUARANTINE])
    return paths


def _keyed_over_decoded(table_sql: str) -> str:
    return (f"WITH page_creations AS (SELECT * EXCLUDE (malformed) FROM ({DECODE_EVENTS_SQL})) "
            f"{table_sql}")


# Reference SQL: the keyed tables built from the raw feed.
INGEST_GENERAL_SQL = _keyed_over_decoded(GENERAL_TABLE_SQL)
INGEST_PAGE_DOMAIN_SQL = _keyed_over_decoded(PAGE_DOMAIN_TABLE_SQL)
INGEST_PAGES_SQL = _keyed_over_decoded(PAGES_TABLE_SQL)
INGEST_INFO_PER_DATE_SQL = _keyed_over_decoded(INFO_PER_DATE_TABLE_SQL)

# Reference SQL: the hourly counts of a refresh at the default as_of over the ingested table.
INGEST_AND_REFRESH_SQL = (
    f"WITH page_creations AS (SELECT * EXCLUDE (malformed) FROM ({DECODE_EVENTS_SQL})) "
    f"SELECT * FROM ({HOURLY_DOMAIN_COUNTS_SQL})")
