"""Batch ingest of the raw feed: re-running it leaves every table as it was."""

from pagefeed.plans import ingest
from pagefeed.session import fresh_path
from pagefeed.sources.tables import read_event_lines
from tests.compare import spark_rows


def _tables(spark, paths):
    return {name: sorted(spark_rows(spark.read.parquet(path)), key=repr)
            for name, path in paths.items()}


def test_rerun_into_the_same_folder_changes_nothing(spark, data_root):
    lines = read_event_lines(spark, f"{data_root}/odd")
    out = fresh_path(spark, "rerun")
    first = _tables(spark, ingest.ingest_lines(lines, out))
    second = _tables(spark, ingest.ingest_lines(lines, out))
    assert first == second
    assert set(first) == {"page_domain", "pages", "info_per_date", "general", "rejected"}


def test_every_data_line_is_in_general_or_quarantined_once(spark, data_root):
    lines = read_event_lines(spark, f"{data_root}/odd")
    out = fresh_path(spark, "cover")
    paths = ingest.ingest_lines(lines, out)
    decoded = spark.read.parquet(f"{out}/{ingest.DECODED}")
    rejected = spark.read.parquet(paths["rejected"])
    data_seqs = {r.seq for r in lines.where(lines.value.startswith("data")).collect()}
    rejected_seqs = [r.seq for r in rejected.collect()]
    assert len(rejected_seqs) == len(set(rejected_seqs))
    reaching = {r.seq for r in decoded.collect()} - set(rejected_seqs)
    assert reaching | set(rejected_seqs) == data_seqs
    assert not reaching & set(rejected_seqs)
