"""The five lookup questions, as filters over the keyed tables, and their response documents.

Flat results are the primary form: a user's titles or a time range can be arbitrarily large,
so they stay distributed rows.  The ``*_document`` variants fold a flat result into the single
response row the lookup service returns; they are global aggregates (partial per partition,
one final merge) whose size is the size of the response itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagefeed.functions.time import ts_lit
from pagefeed.operators.keyed import (GENERAL_TABLE_SQL, INFO_PER_DATE_TABLE_SQL,
                                      PAGE_DOMAIN_TABLE_SQL, PAGES_TABLE_SQL)


def domains(page_domain: DataFrame) -> DataFrame:
    """Domains in which a page was created."""
    return page_domain.select("domain")


def titles_by_user(general: DataFrame, user_id: int) -> DataFrame:
    """Every page a user created, repeated titles kept."""
    return general.where(F.col("user_id") == F.lit(user_id).cast("bigint")) \
        .select("domain", "page_id", "page_title")


def page_count(table: DataFrame, domain: str) -> DataFrame:
    """Rows of ``table`` whose domain equals ``domain`` exactly; one row, 0 when none."""
    return table.where(F.col("domain") == F.lit(domain)) \
        .agg(F.count(F.lit(1)).alias("page_count"))


def title_by_page_id(pages: DataFrame, page_id: int) -> DataFrame:
    """The title stored for a page id, zero or one row."""
    return pages.where(F.col("page_id") == F.lit(page_id).cast("bigint")).select("page_title")


def pages_between(info_per_date: DataFrame, start, end) -> DataFrame:
    """Pages created strictly between two instants, one per user and second."""
    t = F.col("review_date")
    return (info_per_date.where((t > ts_lit(start)) & (t < ts_lit(end)))
            .select("review_date", "user_id", "page_id", "page_title"))


def domains_document(domain_rows: DataFrame) -> DataFrame:
    """One row holding every domain, sorted, without duplicates."""
    return domain_rows.agg(F.sort_array(F.collect_set("domain")).alias("domains"))


def titles_document(title_rows: DataFrame) -> DataFrame:
    """One row holding every title, repeats kept, sorted."""
    return title_rows.agg(F.sort_array(F.collect_list("page_title")).alias("page_titles"))


def pages_between_document(rows: DataFrame) -> DataFrame:
    """One row holding the pages of a time range, times as text, ordered by time then user."""
    ordered = F.sort_array(F.collect_list(F.struct("review_date", "user_id", "page_id",
                                                   "page_title")))
    info = F.transform(ordered, lambda e: F.struct(
        e["page_id"].alias("page_id"),
        F.date_format(e["review_date"], "yyyy-MM-dd HH:mm:ss").alias("review_date"),
        e["page_title"].alias("page_title"),
        e["user_id"].alias("user_id")))
    return rows.agg(info.alias("info"))


# Reference SQL for the lookups at their default parameters, over the keyed tables' SQL.
DOMAINS_SQL = f"WITH page_domain AS ({PAGE_DOMAIN_TABLE_SQL}) SELECT domain FROM page_domain"

TITLES_BY_USER_SQL = f"""
WITH general AS ({GENERAL_TABLE_SQL})
SELECT domain, page_id, page_title FROM general WHERE user_id = 7340021
"""

DOMAIN_PAGE_COUNT_SQL = f"""
WITH general AS ({GENERAL_TABLE_SQL})
SELECT count(*) AS page_count FROM general WHERE domain = 'en.encyclopedia.example'
"""

DOMAIN_PAGE_COUNT_KEYED_SQL = f"""
WITH page_domain AS ({PAGE_DOMAIN_TABLE_SQL})
SELECT count(*) AS page_count FROM page_domain WHERE domain = 'en.encyclopedia.example'
"""

TITLE_BY_PAGE_ID_SQL = f"""
WITH pages_kept AS ({PAGES_TABLE_SQL}) SELECT page_title FROM pages_kept WHERE page_id = 17
"""

PAGES_BETWEEN_SQL = f"""
WITH info_per_date AS ({INFO_PER_DATE_TABLE_SQL})
SELECT review_date, user_id, page_id, page_title FROM info_per_date
WHERE review_date > TIMESTAMP '2026-05-08 23:00:00'
  AND review_date < TIMESTAMP '2026-05-09 05:00:00'
"""

DOMAINS_DOCUMENT_SQL = f"""
WITH page_domain AS ({PAGE_DOMAIN_TABLE_SQL})
SELECT coalesce(list_sort(list(DISTINCT domain)), []) AS domains FROM page_domain
"""

TITLES_BY_USER_DOCUMENT_SQL = f"""
SELECT coalesce(list_sort(list(page_title)), []) AS page_titles FROM ({TITLES_BY_USER_SQL})
"""

PAGES_BETWEEN_DOCUMENT_SQL = f"""
SELECT coalesce(list({{'page_id': page_id,
                      'review_date': strftime(review_date, '%Y-%m-%d %H:%M:%S'),
                      'page_title': page_title, 'user_id': user_id}}
                     ORDER BY review_date, user_id), []) AS info
FROM ({PAGES_BETWEEN_SQL})
"""
