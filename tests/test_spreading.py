"""Spreading titles: compared span by span, and with few reads of the table."""

import datetime as dt

from pagefeed.operators.spreading import spreading_titles
from tests.compare import spark_rows

SCHEMA = "page_title string, domain string, review_date timestamp, user_id bigint, user_is_bot boolean"
DAY = dt.timedelta(days=1)


def _by_span(rows, min_domains):
    """The best span of every title, found by trying the span that each page opens."""
    found = {}
    for title, _, start, _, _ in rows:
        span = [row for row in rows if row[0] == title and start <= row[2] < start + DAY]
        domains = len({row[1] for row in span})
        if domains >= min_domains:
            found.setdefault(title, []).append((-domains, start, len(span), len({row[3] for row in span}), sum(row[4] for row in span)))
    return sorted((title, start, -domains, *counts) for title, spans in found.items() for domains, start, *counts in [min(spans)])


def test_best_spans_take_three_reads(spark):
    start = dt.datetime(2025, 12, 31, 23)
    # Pages of one title lie months apart, at the same instant, exactly a day apart or repeat in a domain.
    hours = {"": [0, 0, 1, 24, 3000, 3001, 3001, 3025, 9000, 9023, 9024], "A": [5, 28, 29, 30, 30, 53, 7000], "B": [1, 1, 1, 1], "b": [1, 2]}
    rows = [(title, f"site{(at * 7 + n) % 5}", start + dt.timedelta(hours=at), n % 3, n % 2 == 0)
            for title, times in hours.items() for n, at in enumerate(times)]
    rows += [rows[0], rows[4]]
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    general = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(counted), SCHEMA)
    for min_domains in (1, 3):
        before = read.value
        expected = _by_span(rows, min_domains)
        assert sorted(spark_rows(spreading_titles(general, 24, min_domains))) == expected
        assert expected and read.value - before == 3 * len(rows)
    assert spreading_titles(general.limit(0)).count() == 0
