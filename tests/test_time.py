"""Window bounds, hour labels and strict timestamp parsing."""

import datetime as dt

from pyspark.sql import functions as F

from pagefeed.functions.time import (ReportWindow, floor_hour, hour_label, parse_iso_seconds,
                                     to_utc, ts_lit)

UTC = dt.timezone.utc


def test_window_is_lagged_and_six_hours_long():
    window = ReportWindow.at("2026-05-09 06:30:00")
    assert window.lo == dt.datetime(2026, 5, 8, 23, tzinfo=UTC)
    assert window.hi == dt.datetime(2026, 5, 9, 5, tzinfo=UTC)
    on_the_hour = ReportWindow.at("2026-05-09T06:00:00Z")
    assert (on_the_hour.lo, on_the_hour.hi) == (window.lo, window.hi)
    longer = ReportWindow.at("2026-05-09 06:30:00", hours=3, lag=2)
    assert longer.lo == dt.datetime(2026, 5, 9, 1, tzinfo=UTC)
    assert longer.hi == dt.datetime(2026, 5, 9, 4, tzinfo=UTC)


def test_instants_from_other_zones_are_converted():
    east = dt.datetime(2026, 5, 9, 8, 30, tzinfo=dt.timezone(dt.timedelta(hours=2)))
    assert to_utc(east) == dt.datetime(2026, 5, 9, 6, 30, tzinfo=UTC)
    assert floor_hour(east) == dt.datetime(2026, 5, 9, 6, tzinfo=UTC)


def test_labels_and_literals(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    row = spark.range(1).select(
        hour_label(ts_lit("2026-05-09 00:00:00")).alias("midnight"),
        hour_label(ts_lit("2026-05-09 02:59:59")).alias("two"),
        hour_label(ts_lit("2026-05-09 23:00:00")).alias("late"),
        F.unix_seconds(ts_lit("2026-05-09 06:30:00")).alias("epoch")).first()
    assert (row.midnight, row.two, row.late) == ("0:00", "2:00", "23:00")
    assert row.epoch == int(dt.datetime(2026, 5, 9, 6, 30, tzinfo=UTC).timestamp())


def test_literals_do_not_depend_on_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        epoch = spark.range(1).select(F.unix_seconds(ts_lit("2026-05-09 06:30:00"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert epoch == int(dt.datetime(2026, 5, 9, 6, 30, tzinfo=UTC).timestamp())


def test_strict_parsing(spark):
    texts = ["2026-05-09T06:30:00Z", "2026-05-09 06:30:00", "2026-5-09T06:30:00Z",
             "2026-02-30T00:00:00Z", "2026-05-09T24:00:00Z", "2026-05-09T06:30:00+00:00",
             " 2026-05-09T06:30:00Z", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(parse_iso_seconds(F.col("t")).alias("v")).collect()]
    assert got[0] == dt.datetime(2026, 5, 9, 6, 30)
    assert got[1:] == [None] * 7
