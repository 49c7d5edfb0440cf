"""Each job that has reference SQL returns the same rows as that SQL run by DuckDB."""

import pytest

from pagefeed import jobs
from pagefeed.operators import audits, creators, decode, keyed, lookups, reports, sliding, spreading, surges
from pagefeed.plans import compaction, ingest, refresh
from tests.compare import assert_same_rows

CASES = {
    "table_general": keyed.GENERAL_TABLE_SQL,
    "spreading_titles": spreading.SPREADING_TITLES_SQL,
    "creation_surges": surges.CREATION_SURGES_SQL,
    "creator_retention": creators.CREATOR_RETENTION_SQL,
    "table_page_domain": keyed.PAGE_DOMAIN_TABLE_SQL,
    "table_pages": keyed.PAGES_TABLE_SQL,
    "table_info_per_date": keyed.INFO_PER_DATE_TABLE_SQL,
    "hourly_domain_counts": reports.HOURLY_DOMAIN_COUNTS_SQL,
    "bot_pages_by_domain": reports.BOT_PAGES_BY_DOMAIN_SQL,
    "top_creators": reports.TOP_CREATORS_SQL,
    "top_creators_all_time": reports.TOP_CREATORS_ALL_TIME_SQL,
    "creator_totals": reports.CREATOR_TOTALS_SQL,
    "domain_totals": reports.DOMAIN_TOTALS_SQL,
    "domains": lookups.DOMAINS_SQL,
    "titles_by_user": lookups.TITLES_BY_USER_SQL,
    "domain_page_count": lookups.DOMAIN_PAGE_COUNT_SQL,
    "domain_page_count_keyed": lookups.DOMAIN_PAGE_COUNT_KEYED_SQL,
    "title_by_page_id": lookups.TITLE_BY_PAGE_ID_SQL,
    "pages_between": lookups.PAGES_BETWEEN_SQL,
    "domains_document": lookups.DOMAINS_DOCUMENT_SQL,
    "titles_by_user_document": lookups.TITLES_BY_USER_DOCUMENT_SQL,
    "pages_between_document": lookups.PAGES_BETWEEN_DOCUMENT_SQL,
    "superseded_writes": audits.SUPERSEDED_WRITES_SQL,
    "page_id_collisions": audits.PAGE_ID_COLLISIONS_SQL,
    "same_second_collisions": audits.SAME_SECOND_COLLISIONS_SQL,
    "late_arrivals": audits.LATE_ARRIVALS_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(getattr(jobs, name)(spark, data_dir), data_dir, CASES[name])


def test_late_arrivals_split_into_many_seq_ranges(spark, sf_dir):
    """The prefix scan gives the same rows however finely arrival order is cut."""
    log = jobs.read_page_creations(spark, sf_dir)
    assert_same_rows(audits.late_arrivals(log, rows_per_range=700), sf_dir,
                     audits.LATE_ARRIVALS_SQL)


RAW_FEED_CASES = {
    "decode_events": decode.DECODE_EVENTS_SQL,
    "rejected_events": decode.REJECTED_EVENTS_SQL,
    "quarantine_summary": decode.QUARANTINE_SUMMARY_SQL,
    "ingest_event_lines": ingest.INGEST_GENERAL_SQL,
    "ingest_page_domain": ingest.INGEST_PAGE_DOMAIN_SQL,
    "ingest_pages": ingest.INGEST_PAGES_SQL,
    "ingest_info_per_date": ingest.INGEST_INFO_PER_DATE_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(RAW_FEED_CASES))
def test_raw_feed_job_matches_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(getattr(jobs, name)(spark, data_dir), data_dir, RAW_FEED_CASES[name])


STORE_CASES = {
    "refresh_reports": refresh.REFRESH_REPORTS_SQL,
    "refresh_reports_by_date": refresh.REFRESH_REPORTS_SQL,
    "read_hourly_report": refresh.READ_HOURLY_REPORT_SQL,
    "read_bot_report": refresh.READ_BOT_REPORT_SQL,
    "read_top_creators_report": refresh.READ_TOP_CREATORS_REPORT_SQL,
    "late_event_refresh": refresh.LATE_EVENT_REFRESH_SQL,
    "backfill_reports": sliding.BACKFILL_HOURLY_COUNTS_SQL,
    "sliding_bot_counts": sliding.SLIDING_BOT_COUNTS_SQL,
    "sliding_top_creators": sliding.SLIDING_TOP_CREATORS_SQL,
    "compact_general_by_date": compaction.COMPACT_GENERAL_BY_DATE_SQL,
    "upsert_general_increment": compaction.UPSERT_GENERAL_INCREMENT_SQL,
    "ingest_and_refresh": ingest.INGEST_AND_REFRESH_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(STORE_CASES))
def test_store_job_matches_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(getattr(jobs, name)(spark, data_dir), data_dir, STORE_CASES[name])
