"""The command-line runner runs a job with parameters and writes its result."""

from pagefeed.__main__ import available_jobs, main
from pagefeed.session import fresh_path


def test_every_job_is_runnable_by_name():
    names = set(available_jobs())
    assert {"hourly_domain_counts", "ingest_event_lines", "stream_hourly_counts"} <= names


def test_runs_a_job_with_parameters_and_writes_it(spark, sf_dir):
    out = fresh_path(spark, "cli")
    main(["domain_page_count", sf_dir, "--param", "domain=en.encyclopedia.example",
          "--out", out, "--format", "json"])
    rows = spark.read.json(out).collect()
    assert len(rows) == 1 and rows[0].page_count > 0
    main(["title_by_page_id", sf_dir, "--param", "page_id=17", "--show", "1"])
