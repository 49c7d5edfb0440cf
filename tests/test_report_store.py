"""The report store: refresh semantics, read-back shapes, backfill and export."""

import json

from pyspark.sql import functions as F

from pagefeed import jobs
from pagefeed.functions.time import ReportWindow
from pagefeed.operators import keyed
from pagefeed.plans import export, refresh
from pagefeed.plans.report_store import ReportStore
from pagefeed.session import fresh_path
from pagefeed.sources.tables import read_page_creations
from tests.compare import spark_rows


def _store_rows(store, table):
    return sorted(spark_rows(store.read(table)), key=repr)


def _general(spark, data_dir):
    return keyed.general_table(read_page_creations(spark, data_dir)).persist()


def test_backfill_equals_hourly_refreshes_in_order(spark, sf_dir):
    general = _general(spark, sf_dir)
    first, last = "2026-05-08 22:00:00", "2026-05-09 03:00:00"
    stepped = ReportStore(spark, fresh_path(spark, "stepped"))
    for hour in range(6):
        as_of = f"2026-05-{8 + (22 + hour) // 24:02d} {(22 + hour) % 24:02d}:00:00"
        refresh.refresh_reports(general, as_of, stepped)
    backfilled = ReportStore(spark, fresh_path(spark, "backfilled"))
    refresh.backfill_reports(general, first, last, backfilled)
    for table in ("statistics1", "statistics2", "statistics3"):
        assert _store_rows(backfilled, table) == _store_rows(stepped, table), table


def test_refresh_twice_changes_nothing(spark, sf_dir):
    general = _general(spark, sf_dir)
    store = ReportStore(spark, fresh_path(spark, "twice"))
    refresh.refresh_reports(general, jobs.DEFAULT_AS_OF, store)
    before = {t: _store_rows(store, t) for t in ("statistics1", "statistics2", "statistics3")}
    refresh.refresh_reports(general, jobs.DEFAULT_AS_OF, store)
    for table, rows in before.items():
        assert _store_rows(store, table) == rows


def test_empty_window_writes_empty_lists_and_no_hours(spark, sf_dir):
    general = _general(spark, sf_dir)
    store = ReportStore(spark, fresh_path(spark, "empty"))
    refresh.refresh_reports(general, "2030-01-01 00:30:00", store)
    assert store.read("statistics1").count() == 0
    for table in ("statistics2", "statistics3"):
        rows = store.read(table).collect()
        assert len(rows) == 1 and rows[0]["statistics"] == []


def test_stale_store_reads(spark, sf_dir):
    """Read an hour or more after the last refresh: bots has an empty list, top has no row."""
    general = _general(spark, sf_dir)
    store = ReportStore(spark, fresh_path(spark, "stale"))
    refresh.refresh_reports(general, jobs.DEFAULT_AS_OF, store)
    hourly, bots, top = refresh.read_reports(store, "2026-05-09 07:10:00")
    row = bots.collect()
    assert [(r.time_start, r.time_end, r.statistics) for r in row] == [("0:00", "6:00", [])]
    assert top.count() == 0
    assert {r.time_start for r in hourly.collect()} <= {"0:00", "1:00", "2:00", "3:00", "4:00"}


def test_hourly_read_leaves_out_the_hour_starting_at_hi(spark, sf_dir):
    general = _general(spark, sf_dir)
    window = ReportWindow.at(jobs.DEFAULT_AS_OF)
    at_hi = general.where(F.col("review_date") == F.lit(window.hi.replace(tzinfo=None)))
    store = ReportStore(spark, fresh_path(spark, "hi"))
    stored = {r.time_start for r in refresh.refresh_reports(general, jobs.DEFAULT_AS_OF, store).collect()}
    labels = {r.time_start for r in refresh.read_reports(store, jobs.DEFAULT_AS_OF)[0].collect()}
    assert "5:00" not in labels
    if at_hi.count():
        assert window.hi.replace(tzinfo=None) in stored


def test_export_documents_are_json_in_service_shapes(spark, sf_dir):
    general = _general(spark, sf_dir)
    store = ReportStore(spark, fresh_path(spark, "export"))
    refresh.refresh_reports(general, jobs.DEFAULT_AS_OF, store)
    docs = {r.name: json.loads(r.document) for r in
            export.export_report_json(store, jobs.DEFAULT_AS_OF,
                                      fresh_path(spark, "json")).collect()}
    assert set(docs) == {"hourly", "bots", "top"}
    assert [h["time_start"] for h in docs["hourly"]] == ["23:00", "0:00", "1:00", "2:00", "3:00",
                                                         "4:00"]
    assert all(len(m) == 1 for h in docs["hourly"] for m in h["statistics"])
    assert docs["bots"]["time_start"] == "23:00" and docs["bots"]["time_end"] == "5:00"
    assert isinstance(docs["bots"]["statistics"][0], list)
    top = docs["top"]["statistics"]
    assert len(top) == 20 and all(e["page_count"] == len(e["titles"]) for e in top)
    stale = {r.name: json.loads(r.document) for r in
             export.report_documents(store, "2026-05-09 07:10:00").collect()}
    assert stale["top"] == {} and stale["bots"]["statistics"] == []


def test_jobs_refresh_into_and_read_from_a_kept_store(spark, sf_dir):
    root = fresh_path(spark, "kept")
    written = jobs.refresh_reports(spark, sf_dir, store_root=root)
    assert written.count() > 0
    kept = {r.time_start for r in jobs.read_hourly_report(spark, sf_dir, store_root=root).collect()}
    fresh = {r.time_start for r in jobs.read_hourly_report(spark, sf_dir).collect()}
    assert kept == fresh
    later = jobs.read_bot_report(spark, sf_dir, as_of="2026-05-09 07:10:00", store_root=root)
    assert [r.statistics for r in later.collect()] == [[]]
