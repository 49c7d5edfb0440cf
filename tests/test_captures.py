"""Text captures of the feed ingest like landed lines, ordered by event time."""

import json

from pagefeed.plans import ingest
from pagefeed.session import fresh_path
from pagefeed.sources.captures import read_text_capture


def _line(ts, page_id, title):
    # A made-up feed event for the test.
    return "data: " + json.dumps({"meta": {"domain": "en"}, "page_id": page_id,
                                  "page_title": title, "rev_timestamp": ts,
                                  "performer": {"user_id": 1, "user_text": "u1",
                                                "user_is_bot": False}})


def test_capture_orders_by_event_time_and_ingests(spark):
    folder = fresh_path(spark, "capture")
    later = [_line("2026-05-09T10:00:00Z", 1, "Second"), "event: message", ":ok"]
    earlier = [_line("2026-05-09T09:00:00Z", 1, "First"), _line("2026-05-09T09:30:00Z", 2, "B")]
    spark.createDataFrame([(v,) for v in later], "value string").coalesce(1) \
        .write.mode("append").text(folder)
    spark.createDataFrame([(v,) for v in earlier], "value string").coalesce(1) \
        .write.mode("append").text(folder)
    lines = read_text_capture(spark, folder)
    rows = lines.orderBy("seq").collect()
    assert len(rows) == 5 and len({r.seq for r in rows}) == 5
    data = [r.value for r in rows if r.value.startswith("data")]
    assert [json.loads(v[6:])["page_title"] for v in data] == ["First", "B", "Second"]
    paths = ingest.ingest_lines(lines, fresh_path(spark, "capture-tables"))
    general = {(r.page_id, r.page_title) for r in spark.read.parquet(paths["general"]).collect()}
    assert general == {(1, "Second"), (2, "B")}
