"""Keyed tables against a plain-Python resolution of random logs, and report invariants."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pagefeed.functions.time import ReportWindow
from pagefeed.operators import keyed, reports
from pagefeed.schemas import PAGE_CREATIONS, REQUIRED_FIELDS, TABLE_COLUMNS, TABLE_KEYS
from pagefeed.sources.tables import read_page_creations

BASE = dt.datetime(2026, 5, 9, 0, 0, 0)


def maybe(strategy):
    return st.one_of(st.none(), strategy)


# Random writes, made up for the test: few keys so that collisions are frequent.
write = st.fixed_dictionaries({
    "review_date": maybe(st.integers(0, 7200).map(lambda s: BASE + dt.timedelta(seconds=s))),
    "domain": maybe(st.sampled_from(["en", "de", "En", "en "])),
    "page_id": maybe(st.integers(1, 4)),
    "page_title": maybe(st.sampled_from(["A", "B", "", "\u00c4", "A\u0308"])),
    "user_id": maybe(st.integers(1, 3)),
    "user_text": maybe(st.sampled_from(["u1", "u2"])),
    "user_is_bot": maybe(st.booleans()),
})


def _brute(rows, table):
    best = {}
    for row in rows:
        if any(row[c] is None for c in REQUIRED_FIELDS[table]):
            continue
        key = tuple(row[c] for c in TABLE_KEYS[table])
        if key not in best or row["seq"] > best[key]["seq"]:
            best[key] = row
    return sorted((tuple(r[c] for c in TABLE_COLUMNS[table]) for r in best.values()), key=repr)


@settings(max_examples=12, deadline=None, derandomize=True,
          suppress_health_check=list(HealthCheck))
@given(st.lists(write, min_size=0, max_size=25), st.data())
def test_keyed_tables_equal_brute_force(spark, writes, data):
    rows = []
    for seq, w in enumerate(writes):
        rows.append({"seq": seq, **w})
        if data.draw(st.booleans()):
            rows.append({"seq": seq, **w})  # a retried write lands the same row again
    log = spark.createDataFrame([tuple(r[f.name] for f in PAGE_CREATIONS.fields) for r in rows],
                                PAGE_CREATIONS)
    for table in TABLE_KEYS:
        got = sorted((tuple(r) for r in keyed.keyed_table(log, table).collect()), key=repr)
        assert got == _brute(rows, table), table


def test_report_invariants(spark, sf_dir):
    general = keyed.general_table(read_page_creations(spark, sf_dir)).persist()
    window = ReportWindow.at("2026-05-09 06:30:00")
    hourly = reports.hourly_domain_counts(general, window)
    bots = reports.bot_pages_by_domain(general, window)
    top = reports.top_creators(general, window)
    in_window = reports.window_rows(general, window).count()
    assert hourly.agg(F.sum("page_count")).first()[0] == in_window
    assert {r.domain for r in hourly.select("domain").distinct().collect()} == \
        {r.domain for r in bots.select("domain").collect()}
    per_domain = hourly.groupBy("domain").agg(F.sum("page_count").alias("n"))
    assert bots.join(per_domain, "domain").where(F.col("created_by_bots") > F.col("n")).count() == 0
    assert top.where(F.col("page_count") > F.col("pages_created")).count() == 0
    assert top.where(F.size("titles") != F.col("page_count")).count() == 0
    ranked = [r.pages_created for r in top.orderBy("rank").collect()]
    assert ranked == sorted(ranked, reverse=True)
