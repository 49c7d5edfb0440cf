"""Last-write-wins keyed tables built from a log of writes.

Each landed write is an upsert: for a key, the write with the greatest ``seq`` (arrival order)
wins, whatever its event time.  A write only reaches a table when it carries every field that
table needs; a write that does not reach a table never changes it.

The winner is picked with one ``groupBy(key).agg(max_by(...))``.  The aggregate is split into a
partial (map-side) and a final step, so a key rewritten thousands of times is reduced to one
row per input partition before the shuffle, instead of sending every version of a hot page to
one task as a ``row_number`` window would.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagefeed.schemas import REQUIRED_FIELDS, TABLE_COLUMNS, TABLE_KEYS
from pagefeed.session import broadcast_if_bounded


def reaches(table: str) -> Column:
    """True when a write carries every field ``table`` needs."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in REQUIRED_FIELDS[table]])


def admitted(writes: DataFrame, table: str) -> DataFrame:
    """The writes that reach ``table``."""
    return writes.where(reaches(table))


def last_write_wins(writes: DataFrame, key: list[str], columns: list[str],
                    order: str = "seq") -> DataFrame:
    """One row per ``key``: the values of the write with the greatest ``order``.

    Writes sharing an ``order`` value are copies of each other, so which copy wins is
    irrelevant.  ``columns`` fixes the output column order and may include key columns.  Every
    value is picked on its own, so a plan that needs only some columns shuffles only those, and
    one that needs only numbers, times and flags is a hash aggregate.
    """
    values = [F.max_by(c, order).alias(c) for c in columns if c not in key]
    return writes.groupBy(*key).agg(*values).select(*columns)


def keyed_table(writes: DataFrame, table: str) -> DataFrame:
    """The keyed ``table`` (page_domain, pages, info_per_date or general) from a write log."""
    return last_write_wins(admitted(writes, table), TABLE_KEYS[table], TABLE_COLUMNS[table])


def general_table(writes: DataFrame) -> DataFrame:
    """The fact table: the last complete write of each (domain, page_id)."""
    return keyed_table(writes, "general")


def page_domain_table(writes: DataFrame) -> DataFrame:
    """The last page written for each domain."""
    return keyed_table(writes, "page_domain")


def pages_table(writes: DataFrame) -> DataFrame:
    """The last title written for each page id, across all domains."""
    return keyed_table(writes, "pages")


def info_per_date_table(writes: DataFrame) -> DataFrame:
    """The last page each user created in each second."""
    return keyed_table(writes, "info_per_date")


# Largest number of candidate keys broadcast by :func:`general_between` (after counting them).
MAX_BROADCAST_KEYS = 2_000_000


def general_where(writes: DataFrame, condition: Column) -> DataFrame:
    """The general rows satisfying ``condition`` (on the row's own values), without resolving
    every key of the log.

    A key's winning write can only satisfy the condition if the key has an admitted write that
    does, so the candidates are the keys of such writes (a scan whose filter is pushed down to
    the files).  Only the writes of those keys are resolved: through a broadcast semi-join when
    the counted candidates fit in ``MAX_BROADCAST_KEYS``, else through a shuffled one.  The
    result equals ``general_table(writes).where(condition)``.
    """
    key = TABLE_KEYS["general"]
    candidates = admitted(writes, "general").where(condition).select(*key).distinct()
    candidates = broadcast_if_bounded(candidates, MAX_BROADCAST_KEYS)
    return general_table(writes.join(candidates, key, "left_semi")).where(condition)


def keyed_table_for(writes: DataFrame, table: str, wanted: DataFrame) -> DataFrame:
    """``table`` restricted to the keys matching ``wanted``, whose columns must all be key
    columns of ``table`` (e.g. the requested domains for general).

    All writes of a key share its key columns, so filtering the writes before resolving them
    is exact; ``wanted`` is broadcast after a size check.
    """
    columns = list(wanted.columns)
    if not set(columns) <= set(TABLE_KEYS[table]):
        raise ValueError(f"{columns} are not key columns of {table}")
    selector = broadcast_if_bounded(wanted.distinct(), MAX_BROADCAST_KEYS)
    return keyed_table(writes.join(selector, columns, "left_semi"), table)


def general_matching(writes: DataFrame, wanted: DataFrame) -> DataFrame:
    """The general rows whose values match a row of ``wanted`` (any general columns), resolving
    only the keys that have a matching write (see :func:`general_where`)."""
    key = TABLE_KEYS["general"]
    columns = list(wanted.columns)
    selector = broadcast_if_bounded(wanted.distinct(), MAX_BROADCAST_KEYS)
    candidates = broadcast_if_bounded(
        admitted(writes, "general").join(selector, columns, "left_semi").select(*key).distinct(), MAX_BROADCAST_KEYS)
    return (general_table(writes.join(candidates, key, "left_semi"))
            .join(selector, columns, "left_semi"))


def general_between(writes: DataFrame, lo_column: Column, hi_column: Column) -> DataFrame:
    """The general rows whose event time lies in ``[lo, hi]`` (see :func:`general_where`)."""
    return general_where(writes, F.col("review_date").between(lo_column, hi_column))


_ADMIT_GENERAL = """domain IS NOT NULL AND page_id IS NOT NULL AND page_title IS NOT NULL
        AND review_date IS NOT NULL AND user_id IS NOT NULL AND user_is_bot IS NOT NULL
        AND user_text IS NOT NULL"""


def general_table_sql(source: str = "page_creations") -> str:
    """Reference SQL of the general table over a log relation named ``source``."""
    return f"""
SELECT seq, review_date, domain, page_id, page_title, user_id, user_text, user_is_bot
FROM (
    SELECT *, row_number() OVER (PARTITION BY domain, page_id ORDER BY seq DESC) AS rn
    FROM {source}
    WHERE {_ADMIT_GENERAL}
) WHERE rn = 1
"""


# Reference SQL: the general table, for cross-checking the aggregate-based winner pick.
GENERAL_TABLE_SQL = general_table_sql()

# Reference SQL: the page_domain table.
PAGE_DOMAIN_TABLE_SQL = """
SELECT domain, page_id, seq
FROM (
    SELECT *, row_number() OVER (PARTITION BY domain ORDER BY seq DESC) AS rn
    FROM page_creations WHERE domain IS NOT NULL AND page_id IS NOT NULL
) WHERE rn = 1
"""

# Reference SQL: the pages table.
PAGES_TABLE_SQL = """
SELECT page_id, page_title, seq
FROM (
    SELECT *, row_number() OVER (PARTITION BY page_id ORDER BY seq DESC) AS rn
    FROM page_creations
    WHERE domain IS NOT NULL AND page_id IS NOT NULL AND page_title IS NOT NULL
) WHERE rn = 1
"""

# Reference SQL: the info_per_date table.
INFO_PER_DATE_TABLE_SQL = """
SELECT review_date, user_id, page_id, page_title, seq
FROM (
    SELECT *, row_number() OVER (PARTITION BY review_date, user_id ORDER BY seq DESC) AS rn
    FROM page_creations
    WHERE domain IS NOT NULL AND page_id IS NOT NULL AND page_title IS NOT NULL
      AND review_date IS NOT NULL AND user_id IS NOT NULL
) WHERE rn = 1
"""

# The landed tables store UTC instants; reference SQL reads them as plain UTC timestamps, the
# way Spark returns them, by shadowing each table with a view that casts its instant column.
_UTC_INPUTS = {
    "page_creations": "SELECT * REPLACE (CAST(review_date AS TIMESTAMP) AS review_date) "
                      "FROM page_creations",
    "api_requests": "SELECT * REPLACE (CAST(received_at AS TIMESTAMP) AS received_at) "
                    "FROM api_requests",
}


def on_utc_inputs(sql: str) -> str:
    """``sql`` over the landed tables, with their instant columns read as UTC timestamps."""
    used = [f"{name} AS ({body})" for name, body in _UTC_INPUTS.items() if name in sql]
    if not used:
        return sql
    return f"WITH {', '.join(used)} SELECT * FROM ({sql})"
