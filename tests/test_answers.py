"""Request-log answers equal the single-question jobs run for each request on its own."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pagefeed import jobs
from pagefeed.plans import refresh
from pagefeed.session import fresh_path
from pagefeed.sources.tables import read_api_requests, read_page_creations

# Request bodies made up for the test, covering each question and the invalid forms.
BODIES = [
    (1, "lookup", '{"request_num": 1, "file_name": "all_domains"}'),
    (2, "lookup", '{"request_num": 2, "user_id": 7340021}'),
    (3, "lookup", '{"request_num": 2, "user_id": 1}'),
    (4, "lookup", '{"request_num": 3, "domain": "en.encyclopedia.example"}'),
    (5, "lookup", '{"request_num": 3, "domain": " EN.encyclopedia.example"}'),
    (6, "lookup", '{"request_num": 4, "page_id": 17}'),
    (7, "lookup", '{"request_num": 4, "page_id": -5}'),
    (8, "lookup", '{"request_num": 5, "start_date": "2026-05-08T23:00:00Z", '
                  '"end_date": "2026-05-09T05:00:00Z"}'),
    (9, "lookup", '{"request_num": 5, "start_date": "2026-05-09T05:00:00Z", '
                  '"end_date": "2026-05-08T23:00:00Z"}'),
    (10, "lookup", '{"request_num": "2", "user_id": 7340021}'),
    (11, "lookup", '{"request_num": 6}'),
    (12, "lookup", '{"request_num": 5, "start_date": "2026-05-08 23:00:00"'),
    (13, "lookup", '[1, 2]'),
    (14, "reports", '{"request_num": 2}'),
    (15, "lookup", '{"request_num": 4, "page_id": "17"}'),
    (16, "lookup", '{"request_num": 1, "file_name": "all_domains"}'),
]


def test_answer_lookup_requests_covers_the_log(spark, sf_dir):
    docs = jobs.answer_lookup_requests(spark, sf_dir)
    lookups_in_log = read_api_requests(spark, sf_dir).where(F.col("service") == "lookup")
    assert docs.count() == lookups_in_log.count()
    assert docs.select("request_id").distinct().count() == docs.count()
