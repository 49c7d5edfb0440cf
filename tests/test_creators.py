"""Surges, returning creators and likely bots, on small logs with values worked out by hand."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from pagefeed import jobs
from pagefeed.operators import creators, keyed, surges
from pagefeed.sources.tables import read_page_creations

START = datetime(2026, 5, 4)
SCHEMA = ("seq long, review_date timestamp, domain string, page_id long, page_title string, user_id long, "
          "user_text string, user_is_bot boolean")


def _general(spark, pages):
    """Rows of general from ``(hours after the start, domain, user)``; users from 100 on are flagged."""
    return spark.createDataFrame(
        [(n, START + timedelta(hours=hours), domain, n, f"Page {n}", user, f"user {user}", user >= 100)
         for n, (hours, domain, user) in enumerate(pages)], SCHEMA)


def test_a_surge_exceeds_the_factor_and_equality_is_none(spark):
    usual = [(hour, "a", 1) for hour in range(0, 24, 3)] * 5  # 40 pages in the day before
    general = _general(spark, usual + [(24.5, "a", user) for user in (1, 1, 2, 3, 100)]  # 5 = 3 * 40 / 24 exactly
                       + [(24.5, "b", 1)] * 4 + [(30, "b", 100)] * 5 + [(2, "c", 1)] * 9)
    assert [tuple(row) for row in surges.creation_surges(general).collect()] == [
        (START + timedelta(hours=30), "b", 5, 4 / 24, 5, 1)]
    found = surges.creation_surges(general, factor=2.99).where("domain = 'a'").collect()
    assert [tuple(row) for row in found] == [(START + timedelta(hours=24), "a", 5, 40 / 24, 1, 4)]


def test_returning_creators_count_once_a_day(spark):
    general = _general(spark, [(1, "a", 1), (2, "b", 1), (49, "a", 1), (50, "a", 1), (3, "a", 2), (30, "a", 3), (49, "a", 3)])
    found = sorted(tuple(row) for row in creators.creator_retention(general).collect())
    assert found == [(date(2026, 5, 4), 0, 2, 2), (date(2026, 5, 4), 2, 2, 1), (date(2026, 5, 5), 0, 1, 1), (date(2026, 5, 5), 1, 1, 1)]


@pytest.mark.parametrize("job", [surges.creation_surges, creators.creator_retention, creators.unflagged_bots])
def test_an_empty_table_gives_no_rows(spark, job):
    assert job(_general(spark, [(0, "a", 1)]).where("false")).count() == 0


def test_flagged_creators_score_higher(spark, sf_dir):
    rows = jobs.unflagged_bots(spark, sf_dir).collect()
    bots, others = ([row.score for row in rows if row.flagged == flag] for flag in (True, False))
    assert len(bots) >= 10 and all(0 <= score <= 1 for score in bots + others)
    wins = sum((bot > other) + (bot == other) / 2 for bot in bots for other in others)
    assert wins >= 0.9 * len(bots) * len(others)


def test_a_score_ignores_the_creators_own_flag(spark, sf_dir):
    general = keyed.general_table(read_page_creations(spark, sf_dir))
    before = {row.user_id: row for row in creators.unflagged_bots(general).collect()}
    for flag in (True, False):
        user = min(user for user, row in before.items() if row.flagged == flag)
        turned = general.withColumn("user_is_bot", F.when(F.col("user_id") == user, F.lit(not flag)).otherwise(F.col("user_is_bot")))
        after = creators.unflagged_bots(turned).where(F.col("user_id") == user).first()
        assert after.flagged != flag and after.score == pytest.approx(before[user].score, rel=1e-9)
