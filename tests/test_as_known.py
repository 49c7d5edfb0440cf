"""Reports from what had arrived at each hour, against one refresh per hour over the log up to its line."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pagefeed import jobs
from pagefeed.functions.time import HOUR, to_utc
from pagefeed.operators import as_known, decode, keyed, sliding
from pagefeed.operators.sliding import KNOWN_SPAN
from pagefeed.plans import refresh
from pagefeed.plans.report_store import ReportStore
from pagefeed.session import fresh_path
from pagefeed.sources.tables import read_event_lines, read_page_creations
from pagefeed.streaming import service
from tests.landing import land, seq_chunks

FIRST, LAST = "2026-05-08 20:00:00", "2026-05-09 07:00:00"


def _hour_by_hour(spark, log, only_reached):
    """The store after one refresh per hour, each over general rebuilt from the rows before the hour's line."""
    store, hour = ReportStore(spark, fresh_path(spark, "hour-by-hour")), to_utc(FIRST)
    while hour <= to_utc(LAST):
        late = keyed.admitted(log, "general").where(F.col("review_date") >= F.lit(hour.replace(tzinfo=None)))
        cut = late.agg(F.min("seq")).first()[0]
        if cut is not None or not only_reached:
            known = log if cut is None else log.where(F.col("seq") < cut)
            refresh.refresh_reports(keyed.general_table(known), hour, store)
        hour += HOUR
    return store


def _reports(store):
    return {table: sorted(map(str, store.read(table).collect())) for table in ("statistics1", "statistics2", "statistics3")}


def test_service_refreshes_each_hour_at_its_line(spark, data_root):
    lines = read_event_lines(spark, f"{data_root}/sf0.01")
    expected = _reports(_hour_by_hour(spark, decode.events(decode.decode_events(lines)), True))
    assert len(expected["statistics3"]) > 5
    base = fresh_path(spark, "service")
    for pieces in (1, 3):
        store = ReportStore(spark, f"{base}/store-{pieces}")
        for chunk in seq_chunks(lines, pieces) if pieces > 1 else [lines]:  # one run of the stream for each file, so it restarts in between
            land(chunk, f"{base}/landing-{pieces}")
            query = service.start_feed_service(spark, f"{base}/landing-{pieces}", f"{base}/tables-{pieces}", store,
                                               f"{base}/checkpoint-{pieces}", FIRST, LAST)
            query.awaitTermination()
            assert query.exception() is None
        assert _reports(store) == expected


def test_restatements_are_the_difference_of_both_stores(spark, data_root):
    log = read_page_creations(spark, f"{data_root}/sf0.01")
    published = refresh.flatten_statistics1(_hour_by_hour(spark, log, False).read("statistics1"))
    restated = jobs.backfill_reports(spark, f"{data_root}/sf0.01", FIRST, LAST)
    expected = as_known.count_restatements(published, restated)
    found = jobs.report_restatements(spark, f"{data_root}/sf0.01", FIRST, LAST)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, expected.collect()))
    assert found.count() > 0


@pytest.mark.parametrize("cuts, spans", [([5, 9], [(0, 0, "a"), (1, 1, "c")]), ([1, 1], []), ([2, None], [(0, 0, "a"), (1, 1, "d")])])
def test_a_page_is_known_as_its_last_write_before_each_run(spark, cuts, spans):
    """One page, made up for the test, written with seq 1, 3, 7 and 9; a first run reads writes below the first cut."""
    start = to_utc("2026-05-09 00:00:00")
    rows = [(seq, start, "x.example", 1, title, 1, "u", False) for seq, title in ((1, "a"), (5, "b"), (7, "c"), (9, "d"))]
    log = spark.createDataFrame(rows, "seq long, review_date timestamp, domain string, page_id long, page_title string, "
                                      "user_id long, user_text string, user_is_bot boolean")
    known = as_known.general_as_known(log, [(start + at * HOUR, cut) for at, cut in enumerate(cuts)])
    hour = F.unix_seconds("known_from"), F.unix_seconds("known_to")
    found = [((a - int(start.timestamp())) // 3600, (b - int(start.timestamp())) // 3600, title)
             for a, b, title in known.select(*hour, "page_title").orderBy("known_from").collect()]
    assert found == spans


def test_reports_of_many_runs_read_few_times(spark):
    start = dt.datetime(2026, 5, 4, 7)

    def page(minutes, domain, title, user_id, known_from, known_to):
        return (start + dt.timedelta(minutes=minutes), domain, title, user_id, f"u{user_id}", False,
                start + known_from * HOUR, start + known_to * HOUR)

    # The second page is replaced before the last run of its hour, the third lies on the hour, the fourth came too late for most runs.
    rows = [page(5, "en", "A", 1, 0, 12), page(10, "de", "B", 1, 0, 4), page(60, "en", "", 2, 0, 12), page(6, "fr", "C", 2, 7, 12)]
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    general = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(counted),
                                    "review_date timestamp, domain string, page_title string, user_id bigint, user_text string, "
                                    f"user_is_bot boolean, {KNOWN_SPAN[0]} timestamp, {KNOWN_SPAN[1]} timestamp")
    first, last = start, start + 12 * HOUR
    counts = sliding.backfill_hourly_counts(general, first, last).collect()
    assert sorted((row.time_start, row.domain, row.page_count) for row in counts) == [
        (start, "en", 1), (start, "fr", 1), (start + HOUR, "en", 1)]
    assert read.value == len(rows)
    top = sliding.sliding_top_creators(general, first, last).where(F.col("time_end") == F.lit(start + HOUR)).collect()
    assert sorted((row["rank"], row.user_id, row.pages_created, row.titles) for row in top) == [(1, 1, 2, ["A", "B"]), (2, 2, 1, [""])]
    assert read.value == 3 * len(rows)
