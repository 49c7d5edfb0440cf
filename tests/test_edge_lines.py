"""Sixteen feed lines, made up for the test, exercising window bounds, key collisions, partial
writes, quotes and malformed input, with results worked out by hand."""

import json

import pytest
from pyspark.sql import functions as F

from pagefeed.functions.time import ReportWindow
from pagefeed.operators import decode, lookups, reports
from pagefeed.plans import ingest, refresh
from pagefeed.plans.report_store import ReportStore
from pagefeed.session import fresh_path

AS_OF = "2022-06-13 06:30:00"
WINDOW = ReportWindow.at(AS_OF)


def _event(ts, domain, page_id, title, user_id, bot):
    performer = {"user_text": f"u{user_id}" if user_id is not None else "198.51.100.7",
                 "user_is_bot": bot}
    if user_id is not None:
        performer["user_id"] = user_id
    return "data: " + json.dumps({"meta": {"domain": domain}, "page_id": page_id,
                                  "page_title": title, "rev_timestamp": ts,
                                  "performer": performer, "rev_len": 12})


LINES = [
    _event("2022-06-12T22:59:59Z", "en", 1, "Early", 10, False),
    _event("2022-06-12T23:00:00Z", "en", 2, "Start", 10, False),
    _event("2022-06-12T23:30:00Z", "de", 2, "Anfang", 20, True),
    _event("2022-06-12T23:30:00Z", "de", 3, "Same", 20, True),
    _event("2022-06-13T00:10:00Z", "en", 4, "Same", 20, True),
    _event("2022-06-13T01:00:00Z", "fr", 5, "Old", 30, False),
    _event("2022-06-13T02:15:00Z", "fr", 5, "New", 30, False),
    _event("2022-06-13T03:00:00Z", "es", 6, "Anon", None, False),
    _event("2022-06-13T04:59:59Z", "fr", 7, "L'eau_\"x\"", 30, False),
    _event("2022-06-13T05:00:00Z", "en", 8, "End", 20, True),
    _event("2022-06-13T05:00:01Z", "en", 9, "After", 10, False),
    _event("2022-06-badZ", "en", 10, "BadTime", 10, False),
    "data: {broken",
    "event: message",
    ":ok",
    "",
]


@pytest.fixture(scope="module")
def tables(spark):
    lines = spark.createDataFrame(list(enumerate(LINES, start=1)), "seq bigint, value string")
    paths = ingest.ingest_lines(lines, fresh_path(spark, "edge"))
    return {name: spark.read.parquet(path) for name, path in paths.items()}


def _seqs(df):
    return sorted(r.seq for r in df.select("seq").collect())


def test_tables_keep_the_last_reaching_write(tables):
    assert _seqs(tables["general"]) == [1, 2, 3, 4, 5, 7, 9, 10, 11]
    assert _seqs(tables["page_domain"]) == [4, 8, 9, 12]
    assert _seqs(tables["pages"]) == [1, 3, 4, 5, 7, 8, 9, 10, 11, 12]
    assert _seqs(tables["info_per_date"]) == [1, 2, 4, 5, 6, 7, 9, 10, 11]


def test_quarantine_names_reason_and_last_table(tables):
    rows = {r.seq: (r.reason, r.last_table) for r in tables["rejected"].collect()}
    assert rows == {8: ("user_id", "pages"), 12: ("review_date", "pages"),
                    13: ("malformed", None)}


def test_quotes_survive(tables):
    titles = {r.page_title for r in tables["general"].collect()}
    assert "L'eau_\"x\"" in titles


def test_hourly_counts_include_the_one_second_hour(tables):
    got = {(r.time_start.hour, r.domain, r.page_count) for r in
           reports.hourly_domain_counts(tables["general"], WINDOW).collect()}
    assert got == {(23, "de", 2), (23, "en", 1), (0, "en", 1), (2, "fr", 1), (4, "fr", 1),
                   (5, "en", 1)}


def test_bot_counts_keep_zero_domains(tables):
    got = {(r.domain, r.created_by_bots) for r in
           reports.bot_pages_by_domain(tables["general"], WINDOW).collect()}
    assert got == {("de", 2), ("en", 2), ("fr", 0)}


def test_top_creators_rank_by_rows_and_report_distinct_titles(tables):
    got = [(r.rank, r.user_id, r.pages_created, r.page_count, r.titles) for r in
           reports.top_creators(tables["general"], WINDOW).orderBy("rank").collect()]
    assert got == [(1, 20, 4, 3, ["Anfang", "End", "Same"]),
                   (2, 30, 2, 2, ["L'eau_\"x\"", "New"]),
                   (3, 10, 1, 1, ["Start"])]


def test_lookups(tables):
    general, page_domain = tables["general"], tables["page_domain"]
    assert sorted(r.domain for r in lookups.domains(page_domain).collect()) == \
        ["de", "en", "es", "fr"]
    assert sorted(r.page_title for r in lookups.titles_by_user(general, 20).collect()) == \
        ["Anfang", "End", "Same", "Same"]
    assert lookups.page_count(general, "en").first().page_count == 5
    assert lookups.page_count(page_domain, "en").first().page_count == 1
    assert lookups.page_count(general, "EN").first().page_count == 0
    assert [r.page_title for r in lookups.title_by_page_id(tables["pages"], 2).collect()] == \
        ["Anfang"]
    between = lookups.pages_between(tables["info_per_date"], WINDOW.lo, WINDOW.hi)
    seqs = between.join(tables["info_per_date"], ["review_date", "user_id"]).select("seq")
    assert _seqs(seqs) == [4, 5, 6, 7, 9]


def test_reads_an_hour_after_the_last_refresh(spark, tables):
    store = ReportStore(spark, fresh_path(spark, "edge-store"))
    refresh.refresh_reports(tables["general"], AS_OF, store)
    hourly, bots, top = refresh.read_reports(store, "2022-06-13 07:10:00")
    assert [(r.time_start, r.time_end, r.statistics) for r in bots.collect()] == \
        [("0:00", "6:00", [])]
    assert top.count() == 0
    now_hourly, _, _ = refresh.read_reports(store, AS_OF)
    assert sorted(r.time_start for r in now_hourly.collect()) == ["0:00", "23:00", "2:00", "4:00"]


def test_decode_rejects_wrong_json_types(spark):
    # Made-up payloads: ids as strings, a flag as text, a non-object, white space and a CR.
    rows = [(1, 'data: {"meta":{"domain":"en"},"page_id":"7","performer":{"user_is_bot":"true",'
                '"user_id":5}}'),
            (2, 'data:[1,2]'),
            (3, 'data:  {"meta":{"domain":"x\\u00e9"},"page_id":7,"page_title":null}\r'),
            (4, 'Data: {"page_id": 1}'),
            (5, 'data: {"page_id": 1.0, "rev_timestamp": "2022-02-30T00:00:00Z"}')]
    lines = spark.createDataFrame(rows, "seq bigint, value string")
    got = {r.seq: r for r in decode.decode_events(lines).collect()}
    assert set(got) == {1, 2, 3, 5}
    assert got[1].page_id is None and got[1].user_is_bot is None and got[1].user_id == 5
    assert got[2].malformed and got[2].domain is None
    assert not got[3].malformed and got[3].domain == "xé" and got[3].page_id == 7
    assert got[3].page_title is None
    assert got[5].page_id is None and got[5].review_date is None
    assert decode.decode_events(lines).where(F.col("malformed")).count() == 1
