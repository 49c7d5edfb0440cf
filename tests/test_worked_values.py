"""Audits and whole-history reports against values worked out by hand, on a small made-up log."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pagefeed import jobs
from pagefeed.operators import audits, keyed, reports

COLUMNS = "seq bigint, review_date timestamp, domain string, page_id bigint, page_title string, " \
          "user_id bigint, user_text string, user_is_bot boolean"


def at(hour, minute=0):
    return dt.datetime(2026, 5, 8, hour, minute)


# Page (en, 1) is written twice, page id 1 lives in two domains, (de, 5) arrives late, (en, 9) has no
# title, and kim creates two pages in one second.
WRITES = [
    (1, at(10), "en", 1, "A", 1, "ann", False),
    (2, at(10), "en", 2, "B", 1, "ann", False),
    (3, at(10, 30), "de", 1, "C", 2, "bob", True),
    (4, at(10, 40), "en", 1, "A2", 1, "Ann", False),
    (5, at(1), "de", 5, "D", 2, "bob", True),
    (6, at(11), "en", 9, None, 3, "eve", False),
    (7, at(11), "de", 6, "D", 2, "bob", False),
    (8, at(12), "en", 10, "E", 4, "kim", False),
    (9, at(12), "de", 11, "F", 4, "kim", False),
]


@pytest.fixture(scope="module")
def log(spark):
    return spark.createDataFrame(WRITES, COLUMNS)


def rows(df):
    return sorted(tuple(row) for row in df.collect())


def test_audits(log):
    general = keyed.general_table(log)
    assert rows(audits.superseded_writes(log, general)) == [(1, "en", 1, "A", at(10), 4)]
    assert rows(audits.page_id_collisions(general, keyed.pages_table(log))) == [(1, 2, ["de", "en"], "A2")]
    assert rows(audits.same_second_collisions(general, keyed.info_per_date_table(log))) == [(at(12), 4, 2, 11)]
    assert rows(audits.late_arrivals(log, 8 * 3600)) == [(5, "de", at(1), at(10, 40), 9 * 3600 + 40 * 60)]


def test_whole_history_reports(log):
    general = keyed.general_table(log)
    assert rows(reports.creator_totals(general)) == [
        (1, "Ann", 2, 2, 2, 0), (2, "bob", 1, 3, 2, 2), (4, "kim", 1, 2, 2, 0)]
    assert rows(reports.domain_totals(general)) == [("de", 4, 2), ("en", 3, 0)]
    assert rows(reports.top_creators_all_time(general)) == [
        (1, 2, "bob", 3, 2, ["C", "D"]), (2, 1, "Ann", 2, 2, ["A2", "B"]), (3, 4, "kim", 2, 2, ["E", "F"])]


@pytest.mark.parametrize("size", [1, 2, 5, 101, 1000])
def test_median_is_exact_however_coarse_the_sketch(spark, size):
    squares = spark.range(size).select((F.col("id") * F.col("id")).alias("seq"))
    assert jobs.median_seq(squares, accuracy=10) == ((size + 1) // 2 - 1) ** 2
