"""Kept tables: merged rows give the tables of the whole log, changes are reported, lookups read them."""

import datetime as dt

from pyspark.sql import functions as F

from pagefeed import jobs
from pagefeed.operators import keyed
from pagefeed.plans import kept_tables
from pagefeed.schemas import PAGE_CREATIONS, TABLE_KEYS, TABLE_ORDER
from pagefeed.session import fresh_path
from pagefeed.sources.tables import read_page_creations


def _rows(df):
    return sorted(map(str, df.collect()))


def _expected_changes(old, new, table):
    """Changes of every part, counted key by key from both whole tables."""
    part = (lambda row: str(row.review_date.date())) if table == "general" else lambda row: "all"
    before, after = ({tuple(row[key] for key in TABLE_KEYS[table]): row for row in rows} for rows in (old, new))
    counts = {}
    for key, row in after.items():
        was = before.get(key)
        if was is None or part(was) != part(row):
            counts.setdefault(part(row), [0, 0, 0])[0] += 1
            if was is not None:
                counts.setdefault(part(was), [0, 0, 0])[1] += 1
        elif was.seq < row.seq:
            counts.setdefault(part(row), [0, 0, 0])[2] += 1
    return {(table, name, sum(part(x) == name for x in old), *found, sum(part(x) == name for x in new)) for name, found in counts.items()}


def test_merging_equals_the_whole_log(spark, data_root):
    log = read_page_creations(spark, f"{data_root}/odd").cache()
    cut = jobs.median_seq(log.select("seq").distinct())
    root = fresh_path(spark, "kept")
    early, late = log.where(F.col("seq") <= cut), log.where(F.col("seq") > cut)
    kept_tables.build(early, root)
    changes = kept_tables.merge(root, late)
    expected = set()
    for table in TABLE_ORDER:
        whole = keyed.keyed_table(log, table)
        assert _rows(kept_tables.read(spark, root, table).select(whole.columns)) == _rows(whole)
        expected |= _expected_changes(keyed.keyed_table(early, table).collect(), whole.collect(), table)
    assert set(map(tuple, changes.collect())) == expected
    assert changes.where("removed > 0").count() > 0
    assert kept_tables.merge(root, late).count() == 0

    for job in (jobs.domains, jobs.titles_by_user, jobs.domain_page_count, jobs.title_by_page_id, jobs.pages_between):
        found = job(spark, "no such folder", tables_root=root)
        assert _rows(found) == _rows(job(spark, f"{data_root}/odd"))


def test_no_landed_rows_change_nothing(spark, data_root):
    log = read_page_creations(spark, f"{data_root}/odd")
    root = fresh_path(spark, "kept")
    kept_tables.build(log, root)
    assert kept_tables.merge(root, log.limit(0)).count() == 0


def test_landed_rows_are_read_once_for_each_table(spark):
    # Made-up writes: a page that moves to another day and leaves its old one empty, a repeated row, a row without a
    # title, one without a key and a new page.
    def write(seq, day, domain, page_id, title):
        return seq, dt.datetime(2026, 5, day, 12), domain, page_id, title, 1, "u1", False

    early = spark.createDataFrame([write(1, 4, "en", 1, "A"), write(2, 5, "en", 2, "B"), write(3, 6, "de", 1, "C")], PAGE_CREATIONS)
    rows = [write(4, 4, "en", 2, "B2"), write(4, 4, "en", 2, "B2"), write(5, 6, "de", 1, None), write(6, 6, None, None, "D"), write(7, 7, "fr", 3, "")]
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    late = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(counted), PAGE_CREATIONS)
    root = fresh_path(spark, "kept")
    kept_tables.build(early, root)
    changes = kept_tables.merge(root, late)
    assert read.value == len(rows) * len(TABLE_ORDER)
    assert set(map(tuple, changes.where("table_name = 'general'").collect())) == {
        ("general", "2026-05-04", 1, 1, 0, 0, 2), ("general", "2026-05-05", 1, 0, 1, 0, 0), ("general", "2026-05-07", 0, 1, 0, 0, 1)}
    for table in TABLE_ORDER:
        whole = keyed.keyed_table(early.union(late), table)
        assert _rows(kept_tables.read(spark, root, table).select(whole.columns)) == _rows(whole)
