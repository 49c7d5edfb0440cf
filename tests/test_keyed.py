"""Keyed-table properties, and both branches of the size-checked broadcasts."""

import pytest

from pagefeed.functions.time import ReportWindow, ts_lit
from pagefeed.operators import keyed
from pagefeed.sources.tables import read_page_creations
from tests.compare import spark_rows


def _rows(df):
    return sorted(spark_rows(df), key=repr)


@pytest.fixture(scope="module")
def log(spark, data_root):
    return read_page_creations(spark, f"{data_root}/odd").persist()


def test_general_keys_are_unique_and_rows_come_from_the_log(log):
    general = keyed.general_table(log)
    assert general.count() == general.select("domain", "page_id").distinct().count()
    assert general.count() == keyed.admitted(log, "general") \
        .select("domain", "page_id").distinct().count()
    assert general.join(log, general.columns, "left_anti").count() == 0


def test_winner_does_not_depend_on_how_the_log_is_split(log):
    whole = _rows(keyed.general_table(log))
    halves = log.randomSplit([0.5, 0.5], seed=7)
    parts = keyed.general_table(halves[0]).unionByName(keyed.general_table(halves[1]))
    assert _rows(keyed.general_table(parts)) == whole


@pytest.mark.parametrize("limit", [1, keyed.MAX_BROADCAST_KEYS])
def test_window_candidates_broadcast_or_shuffled(log, monkeypatch, limit):
    monkeypatch.setattr(keyed, "MAX_BROADCAST_KEYS", limit)
    window = ReportWindow.at("2026-05-09 06:30:00")
    got = keyed.general_between(log, ts_lit(window.lo), ts_lit(window.hi))
    want = keyed.general_table(log).where(window.contains("review_date"))
    assert _rows(got) == _rows(want)


def test_sliding_top_creators_without_broadcast(spark, sf_dir, monkeypatch):
    from pagefeed import jobs
    from pagefeed.operators import sliding
    from tests.compare import assert_same_rows

    monkeypatch.setattr(sliding, "MAX_BROADCAST_ROWS", 0)
    assert_same_rows(jobs.sliding_top_creators(spark, sf_dir), sf_dir,
                     sliding.SLIDING_TOP_CREATORS_SQL)
