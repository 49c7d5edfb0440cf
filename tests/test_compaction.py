"""Date-partitioned general and incremental upserts."""

import datetime as dt

from pyspark.sql import functions as F

from pagefeed.operators import keyed
from pagefeed.plans import compaction
from pagefeed.session import fresh_path
from pagefeed.sources.tables import read_page_creations
from tests.compare import spark_rows

COLUMNS = "seq bigint, review_date timestamp, domain string, page_id bigint, page_title string, " \
          "user_id bigint, user_text string, user_is_bot boolean"


def _rows(df):
    return sorted(spark_rows(df.select(*keyed.TABLE_COLUMNS["general"])), key=repr)


def _log(spark, rows):
    # Made-up writes: a page that moves to another day, a day that loses its only row, a write
    # missing its user (never admitted) and a plain new page.
    return spark.createDataFrame(rows, COLUMNS)


def _w(seq, day, domain, page_id, title, user_id=1):
    return (seq, dt.datetime(2026, 5, day, 12, 0, 0), domain, page_id, title, user_id,
            "u1" if user_id is not None else None, False)


def test_recompact_moves_rows_and_empties_dates(spark):
    first = _log(spark, [_w(1, 4, "en", 1, "A"), _w(2, 5, "en", 2, "B"), _w(3, 6, "de", 1, "C")])
    path = fresh_path(spark, "dates")
    compaction.compact_by_date(keyed.general_table(first), path)

    # Page (en, 2) moves from May 5 to May 4 and May 5 becomes empty.
    increment = _log(spark, [_w(4, 4, "en", 2, "B2"), _w(5, 6, "de", 9, "D", user_id=None)])
    compaction.recompact(path, increment)
    table = spark.read.parquet(path)
    assert _rows(table) == _rows(keyed.general_table(first.unionByName(increment)))
    by_date = {(r.domain, r.page_id): r.event_date for r in table.collect()}
    assert by_date[("en", 2)] == dt.date(2026, 5, 4)
    assert table.where(F.col("event_date") == dt.date(2026, 5, 5)).count() == 0

    # A further increment that empties no date.
    more = _log(spark, [_w(6, 6, "de", 1, "C2"), _w(7, 7, "fr", 3, "E")])
    compaction.recompact(path, more)
    expected = keyed.general_table(first.unionByName(increment).unionByName(more))
    assert _rows(spark.read.parquet(path)) == _rows(expected)


def test_increment_merge_is_exact_and_replayable(spark, data_root):
    log = read_page_creations(spark, f"{data_root}/odd")
    cut = log.approxQuantile("seq", [0.3], 0.0)[0]
    existing = keyed.general_table(log.where(F.col("seq") <= cut))
    increment = log.where(F.col("seq") > cut)
    merged = compaction.merge_into(existing, increment)
    assert _rows(merged) == _rows(keyed.general_table(log))
    assert _rows(compaction.merge_into(merged, increment)) == _rows(merged)


def test_replaced_rows_leave_their_old_date_and_other_dates_alone(spark):
    first = _log(spark, [_w(1, 4, "en", 1, "A"), _w(2, 5, "en", 2, "B"), _w(3, 6, "de", 1, "C"), _w(4, 4, "fr", 1, "D")])
    path = fresh_path(spark, "dates")
    compaction.compact_by_date(keyed.general_table(first), path)
    untouched = sorted(file for file in spark.read.parquet(path).inputFiles() if "event_date=2026-05-06" in file)

    # Page (en, 2) moves from May 5, which becomes empty, to May 4.
    moved = _log(spark, [_w(5, 4, "en", 2, "B2")])
    dates = spark.createDataFrame([(dt.date(2026, 5, 4),), (dt.date(2026, 5, 5),)], "event_date date")
    compaction.replace_rows(path, moved, dates)
    table = spark.read.parquet(path)
    assert _rows(table) == _rows(keyed.general_table(first.unionByName(moved)))
    assert sorted(file for file in table.inputFiles() if "event_date=2026-05-06" in file) == untouched
