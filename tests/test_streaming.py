"""Streaming jobs equal their batch counterparts across micro-batches, restarts and replays."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from pagefeed.functions.time import HOUR
from pagefeed.operators import audits, keyed
from pagefeed.plans import ingest
from pagefeed.session import fresh_path
from pagefeed.sources.tables import read_event_lines, read_page_creations
from pagefeed.streaming import feed, general_stream, hourly_stream
from tests.compare import spark_rows
from tests.landing import land, seq_chunks

TABLES = ["page_domain", "pages", "info_per_date", "general"]


def _rows(df):
    return sorted(spark_rows(df), key=repr)


@pytest.fixture(scope="module")
def lines(spark, data_root):
    return read_event_lines(spark, f"{data_root}/odd").persist()


@pytest.fixture(scope="module")
def batch_tables(spark, lines):
    paths = ingest.ingest_lines(lines, fresh_path(spark, "batch"))
    return {name: _rows(spark.read.parquet(path)) for name, path in paths.items()
            if name != "decoded"}


def _streamed(spark, root):
    tables = {t: _rows(feed.read_table(spark, root, t)) for t in TABLES}
    tables["rejected"] = _rows(feed.read_quarantine(spark, root))
    return tables


def _run(query):
    try:
        query.awaitTermination()
    except StreamingQueryException as failure:
        return failure
    return query.exception()


def test_stream_in_many_batches_equals_batch_ingest(spark, lines, batch_tables):
    base = fresh_path(spark, "many")
    for chunk in seq_chunks(lines, 4):
        land(chunk, f"{base}/landing")
    assert _run(feed.start_feed_ingest(spark, f"{base}/landing", f"{base}/tables",
                                       f"{base}/cp", max_files_per_trigger=1)) is None
    assert _streamed(spark, f"{base}/tables") == batch_tables


def test_restarts_with_late_landed_files_equal_batch_ingest(spark, lines, batch_tables):
    base = fresh_path(spark, "restart")
    chunks = seq_chunks(lines, 5)
    # Files land between runs; the last ones hold smaller seq values than lines already applied.
    for landed in ([chunks[0], chunks[3]], [chunks[4]], [chunks[2], chunks[1]]):
        for chunk in landed:
            land(chunk, f"{base}/landing")
        assert _run(feed.start_feed_ingest(spark, f"{base}/landing", f"{base}/tables",
                                           f"{base}/cp", max_files_per_trigger=1)) is None
    assert _streamed(spark, f"{base}/tables") == batch_tables


class FailingOnce(feed.FeedBatchWriter):
    """Fails batch 1 after writing two of its tables and half of a third, the first time only."""

    failed = False

    def __call__(self, lines, batch_id):
        if batch_id == 1 and not FailingOnce.failed:
            decoded = feed.decode_events(lines, keep_value=True)
            self.write_table(decoded, "page_domain", batch_id)
            self.write_table(decoded.where("seq % 2 = 0"), "general", batch_id)
            self.write_quarantine(decoded, batch_id)
            FailingOnce.failed = True
            raise RuntimeError("made-up failure in the middle of a micro-batch")
        super().__call__(lines, batch_id)


def test_replayed_batch_changes_nothing(spark, lines, batch_tables):
    base = fresh_path(spark, "replay")
    for chunk in seq_chunks(lines, 3):
        land(chunk, f"{base}/landing")
    args = (spark, f"{base}/landing", f"{base}/tables", f"{base}/cp")
    first = _run(feed.start_feed_ingest(*args, writer=FailingOnce(f"{base}/tables"),
                                        max_files_per_trigger=1))
    assert first is not None
    # A compaction before the replay leaves out what the failed batch wrote.
    assert set(feed.compact_tables(spark, f"{base}/tables", f"{base}/cp").values()) == {0}
    assert _run(feed.start_feed_ingest(*args, max_files_per_trigger=1)) is None
    assert _streamed(spark, f"{base}/tables") == batch_tables


def test_general_upserts_across_restarts_equal_table_general(spark, data_root):
    log = read_page_creations(spark, f"{data_root}/odd")
    base = fresh_path(spark, "upserts")
    chunks = seq_chunks(log, 4)
    for landed in ([chunks[1]], [chunks[0], chunks[3]], [chunks[2]]):
        for chunk in landed:
            land(chunk, f"{base}/landing")
        assert _run(general_stream.start_general_upserts(
            spark, f"{base}/landing", f"{base}/tables", f"{base}/cp",
            max_files_per_trigger=1)) is None
    assert _rows(general_stream.read_general(spark, f"{base}/tables")) == \
        _rows(keyed.general_table(log))


def test_hourly_counts_stay_within_the_lateness_allowance(spark, data_root):
    log = read_page_creations(spark, f"{data_root}/odd")
    base = fresh_path(spark, "hourly")
    for chunk in seq_chunks(log, 6):
        land(chunk, f"{base}/landing")
    assert _run(hourly_stream.start_hourly_counts(spark, f"{base}/landing", f"{base}/counts",
                                                  f"{base}/cp", max_files_per_trigger=1)) is None
    got = {(r.time_start, r.domain): r.page_count
           for r in hourly_stream.read_counts(spark, f"{base}/counts").collect()}

    admitted = keyed.admitted(log, "general").dropDuplicates(["seq"])
    late = audits.late_arrivals(log.where(F.col("seq").isin(
        [r.seq for r in admitted.select("seq").collect()])), 8 * 3600).select("seq")
    hour = F.date_trunc("hour", "review_date")

    def counts(rows):
        return {(r.h, r.domain): r.n for r in
                rows.groupBy(hour.alias("h"), "domain").agg(F.count("*").alias("n")).collect()}

    upper = counts(admitted)
    lower = counts(admitted.join(late, "seq", "left_anti"))
    assert set(got) <= set(upper)
    for key, n in upper.items():
        assert lower.get(key, 0) <= got.get(key, 0) <= n, key


def test_stream_refresh_matches_a_batch_refresh_at_the_event_clock(spark, data_root):
    from pagefeed.plans import refresh
    from pagefeed.plans.report_store import ReportStore
    from pagefeed.streaming import refresh_stream

    log = read_page_creations(spark, f"{data_root}/odd")
    base = fresh_path(spark, "stream-refresh")
    for chunk in seq_chunks(log, 3):
        land(chunk, f"{base}/landing")
    store = ReportStore(spark, f"{base}/store")
    period = "2026-05-01 07:00:00", "2026-05-20 00:00:00"
    assert _run(refresh_stream.start_stream_refresh(
        spark, f"{base}/landing", f"{base}/tables", store, f"{base}/cp", *period,
        max_files_per_trigger=1)) is None
    general = keyed.general_table(log)
    clock = general.agg(F.max("review_date")).first()[0]
    batch_store = ReportStore(spark, fresh_path(spark, "batch-refresh"))
    refresh.refresh_reports(general, clock, batch_store)
    for table in ("statistics2", "statistics3"):
        streamed = store.read(table).where(F.col("time_start") == F.lit(
            refresh.ReportWindow.at(clock).lo.replace(tzinfo=None)))
        assert _rows(streamed) == _rows(batch_store.read(table))

    at_once = ReportStore(spark, f"{base}/store-at-once")
    assert _run(refresh_stream.start_stream_refresh(
        spark, f"{base}/landing", f"{base}/tables-at-once", at_once, f"{base}/cp-at-once", *period)) is None
    wrong = log.where("review_date is not null and user_id is not null").limit(1)
    for year in (1970, 2099):  # wrong event times, made up for the test
        land(wrong.withColumns({"review_date": F.lit(f"{year}-01-01").cast("timestamp"), "page_id": F.lit(-year).cast("long"),
                                "page_title": F.lit("x"), "user_text": F.lit("x"), "user_is_bot": F.lit(False)}), f"{base}/landing")
    dated = ReportStore(spark, f"{base}/store-wrong-dates")
    assert _run(refresh_stream.start_stream_refresh(
        spark, f"{base}/landing", f"{base}/tables-wrong-dates", dated, f"{base}/cp-wrong-dates", *period, max_files_per_trigger=2)) is None
    hours = [sorted(row.time_start for row in one.read("statistics3").collect()) for one in (store, at_once, dated)]
    assert hours[0] == hours[1] == hours[2]
    assert {b - a for a, b in zip(hours[0], hours[0][1:])} == {HOUR}


def test_reports_of_a_first_batch_read_its_part_without_resolving_it_again(spark, data_root, monkeypatch):
    from pagefeed.plans import refresh
    from pagefeed.plans.report_store import ReportStore
    from pagefeed.streaming import keyed_sink, refresh_stream

    log = read_page_creations(spark, f"{data_root}/odd")
    base = fresh_path(spark, "first-batch")
    land(log, f"{base}/landing")
    monkeypatch.setattr(refresh_stream, "general_between", None)
    period = "2026-05-04 07:00:00", "2026-05-08 07:00:00"
    streamed, batch = (ReportStore(spark, f"{base}/{name}") for name in ("streamed", "batch"))
    assert _run(refresh_stream.start_stream_refresh(
        spark, f"{base}/landing", f"{base}/tables", streamed, f"{base}/cp", *period)) is None
    general = keyed.general_table(log)
    refresh.backfill_reports(general, streamed.read("statistics3").agg(F.min("time_end") + F.expr("INTERVAL 1 HOUR")).first()[0],
                             streamed.read("statistics3").agg(F.max("time_end") + F.expr("INTERVAL 1 HOUR")).first()[0], batch)
    for table in ("statistics1", "statistics2", "statistics3"):
        assert streamed.read(table).count() and _rows(streamed.read(table)) == _rows(batch.read(table))
    assert keyed_sink.is_resolved(spark, f"{base}/tables", "general")
    keyed_sink.write_part(general.limit(1), f"{base}/tables", "general", 1)
    assert not keyed_sink.is_resolved(spark, f"{base}/tables", "general")


def test_compaction_between_runs_keeps_the_tables(spark, lines, batch_tables):
    base = fresh_path(spark, "compact")
    chunks = seq_chunks(lines, 4)
    for n, landed in enumerate(([chunks[2], chunks[0]], [chunks[3]], [chunks[1]])):
        for chunk in landed:
            land(chunk, f"{base}/landing")
        assert _run(feed.start_feed_ingest(spark, f"{base}/landing", f"{base}/tables",
                                           f"{base}/cp", max_files_per_trigger=1)) is None
        folded = feed.compact_tables(spark, f"{base}/tables", f"{base}/cp")
        assert set(folded.values()) == {{0: 1, 1: 2, 2: 3}[n]}
    assert feed.compact_tables(spark, f"{base}/tables", f"{base}/cp")["general"] == 3
    assert _streamed(spark, f"{base}/tables") == batch_tables


def test_hourly_counts_compaction_keeps_the_newest_counts(spark, data_root):
    log = read_page_creations(spark, f"{data_root}/odd")
    base = fresh_path(spark, "hourly-compact")
    chunks = seq_chunks(log, 4)
    for landed in ([chunks[0], chunks[1]], [chunks[2], chunks[3]]):
        for chunk in landed:
            land(chunk, f"{base}/landing")
        assert _run(hourly_stream.start_hourly_counts(
            spark, f"{base}/landing", f"{base}/counts", f"{base}/cp",
            max_files_per_trigger=1)) is None
        before = _rows(hourly_stream.read_counts(spark, f"{base}/counts"))
        assert hourly_stream.compact_counts(spark, f"{base}/counts", f"{base}/cp") is not None
        assert _rows(hourly_stream.read_counts(spark, f"{base}/counts")) == before
