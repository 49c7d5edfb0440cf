"""Runnable jobs: each takes a session and the folder holding the landed tables, plus optional
parameters, and returns a DataFrame.  A job runs Spark actions of its own only to write what it
must write (tables, stores, streaming sinks) or to measure a size that chooses a plan (a
candidate count before a broadcast, quantile cuts); everything else is left lazy.

Parameter defaults (report instant, backfill period, sample user, domain and page) are those of
the sample period of May 2026; pass your own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagefeed.functions.time import HOUR, ReportWindow, to_utc, ts_lit
from pagefeed.operators import (as_known, audits, creators, decode, keyed, lookups, reports, requests, sliding, spreading,
                                surges)
from pagefeed.plans import answers, compaction, export, ingest, kept_tables, refresh
from pagefeed.plans.report_store import ReportStore
from pagefeed.schemas import EVENT_COLUMNS
from pagefeed.session import fresh_path, use_utc
from pagefeed.sources.tables import (read_api_requests, read_event_lines, read_page_creations,
                                     table_path)
from pagefeed.streaming import feed, general_stream, hourly_stream, refresh_stream, service

DEFAULT_AS_OF = "2026-05-09 06:30:00"
DEFAULT_FIRST = "2026-05-04 07:00:00"
DEFAULT_LAST = "2026-05-14 07:00:00"
DEFAULT_DOMAIN = "en.encyclopedia.example"
DEFAULT_USER_ID = 7340021
DEFAULT_PAGE_ID = 17
DEFAULT_START = "2026-05-08 23:00:00"
DEFAULT_END = "2026-05-09 05:00:00"
DEFAULT_LATENESS_HOURS = 8


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_page_creations(use_utc(spark), data_dir)


def _general(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyed.general_table(_log(spark, data_dir))


def _window_general(spark: SparkSession, data_dir: str, window: ReportWindow) -> DataFrame:
    """The general rows of one report window, resolving only the keys written in it."""
    return keyed.general_between(_log(spark, data_dir), ts_lit(window.lo), ts_lit(window.hi))


def _written_general(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """General, or some columns of it, resolved once and written as is to the shared folder, for
    whole-history plans that read it in several branches (a written table cuts the lineage, so no
    branch resolves the log again) or join it on skewed keys."""
    path = fresh_path(spark, "general")
    _general(spark, data_dir).select(*(columns or "*")).write.parquet(path)
    return spark.read.parquet(path)


def _period_general(spark: SparkSession, data_dir: str, first, last) -> DataFrame:
    """The general rows of every report window from ``first`` to ``last``, resolving only the keys
    written in that period."""
    return keyed.general_between(_log(spark, data_dir), ts_lit(ReportWindow.at(first).lo),
                                 ts_lit(ReportWindow.at(last).hi))


def _materialized(spark: SparkSession, general: DataFrame) -> DataFrame:
    """``general`` written once, partitioned by event date, for plans that read it several times.

    Resolving the last write per key is the most expensive step of every report; a plan that
    reads general in several branches reads this table instead of resolving the log again in
    each branch, and its window filters are pushed down to the date partitions.
    """
    path = fresh_path(spark, "general-by-date")
    compaction.compact_by_date(general, path)
    return compaction.read_by_date(spark, path)


# Keyed tables from the typed log.

def table_general(spark: SparkSession, data_dir: str) -> DataFrame:
    """The general fact table: last complete write per (domain, page_id)."""
    return _general(spark, data_dir)


def table_page_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last page written for each domain."""
    return keyed.page_domain_table(_log(spark, data_dir))


def table_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last title written for each page id, across domains."""
    return keyed.pages_table(_log(spark, data_dir))


def table_info_per_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last page each user created in each second."""
    return keyed.info_per_date_table(_log(spark, data_dir))


# Window reports.

def hourly_domain_counts(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Pages per hour and domain in the lagged six-hour window of ``as_of``."""
    window = ReportWindow.at(as_of)
    return reports.hourly_domain_counts(_window_general(spark, data_dir, window), window)


def bot_pages_by_domain(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Bot-created pages per active domain in the lagged six-hour window of ``as_of``."""
    window = ReportWindow.at(as_of)
    return reports.bot_pages_by_domain(_window_general(spark, data_dir, window), window)


def top_creators(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The top twenty creators of the lagged six-hour window of ``as_of``."""
    window = ReportWindow.at(as_of)
    return reports.top_creators(_window_general(spark, data_dir, window), window)


def top_creators_all_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top twenty creators over the whole history."""
    return reports.top_creators_all_time(_written_general(spark, data_dir))


def creator_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per creator: name, name count, pages, distinct titles and bot pages."""
    return reports.creator_totals(_general(spark, data_dir))


def domain_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per domain: pages and bot-created pages over the whole history."""
    return reports.domain_totals(_general(spark, data_dir))


# Lookups.

# Lookups.  Each reads the kept tables at ``tables_root`` (see update_kept_tables), or resolves the log without one.

def _keyed(spark: SparkSession, data_dir: str, table: str, tables_root: str | None) -> DataFrame:
    if tables_root:
        return kept_tables.read(use_utc(spark), tables_root, table)
    return keyed.keyed_table(_log(spark, data_dir), table)


def domains(spark: SparkSession, data_dir: str, tables_root: str | None = None) -> DataFrame:
    """Domains in which a page was created."""
    return lookups.domains(_keyed(spark, data_dir, "page_domain", tables_root))


def titles_by_user(spark: SparkSession, data_dir: str, user_id: int = DEFAULT_USER_ID,
                   tables_root: str | None = None) -> DataFrame:
    """Every page a user created, repeated titles kept."""
    if tables_root:
        return lookups.titles_by_user(_keyed(spark, data_dir, "general", tables_root), user_id)
    mine = F.col("user_id") == F.lit(user_id).cast("bigint")
    return lookups.titles_by_user(keyed.general_where(_log(spark, data_dir), mine), user_id)


def domain_page_count(spark: SparkSession, data_dir: str, domain: str = DEFAULT_DOMAIN,
                      tables_root: str | None = None) -> DataFrame:
    """Pages created in a domain, counted over the general table."""
    return lookups.page_count(_keyed(spark, data_dir, "general", tables_root), domain)


def domain_page_count_keyed(spark: SparkSession, data_dir: str, domain: str = DEFAULT_DOMAIN,
                            tables_root: str | None = None) -> DataFrame:
    """The page count question asked of the page_domain table (one row per domain)."""
    return lookups.page_count(_keyed(spark, data_dir, "page_domain", tables_root), domain)


def title_by_page_id(spark: SparkSession, data_dir: str, page_id: int = DEFAULT_PAGE_ID,
                     tables_root: str | None = None) -> DataFrame:
    """The title the pages table holds for a page id."""
    return lookups.title_by_page_id(_keyed(spark, data_dir, "pages", tables_root), page_id)


def pages_between(spark: SparkSession, data_dir: str, start_date=DEFAULT_START,
                  end_date=DEFAULT_END, tables_root: str | None = None) -> DataFrame:
    """Pages created strictly between two instants, from info_per_date."""
    return lookups.pages_between(_keyed(spark, data_dir, "info_per_date", tables_root), start_date, end_date)


def domains_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """The domain list as one response row."""
    return lookups.domains_document(domains(spark, data_dir))


def titles_by_user_document(spark: SparkSession, data_dir: str,
                            user_id: int = DEFAULT_USER_ID) -> DataFrame:
    """A user's titles as one response row."""
    return lookups.titles_document(titles_by_user(spark, data_dir, user_id))


def pages_between_document(spark: SparkSession, data_dir: str, start_date=DEFAULT_START,
                           end_date=DEFAULT_END) -> DataFrame:
    """The pages of a time range as one response row, times as text."""
    return lookups.pages_between_document(pages_between(spark, data_dir, start_date, end_date))


# Audits.

def superseded_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admitted writes that lost to a later write of the same page."""
    return audits.superseded_writes(
        _log(spark, data_dir), _written_general(spark, data_dir, "domain", "page_id", "seq"))


def page_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page ids shared by several domains, with the title the pages table kept."""
    log = _log(spark, data_dir)
    return audits.page_id_collisions(keyed.general_table(log), keyed.pages_table(log))


def same_second_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with several pages in one second, with the page info_per_date kept."""
    log = _log(spark, data_dir)
    return audits.same_second_collisions(keyed.general_table(log), keyed.info_per_date_table(log))


def late_arrivals(spark: SparkSession, data_dir: str,
                  lateness_hours: float = DEFAULT_LATENESS_HOURS) -> DataFrame:
    """Writes that arrived more than the lateness allowance behind earlier arrivals."""
    return audits.late_arrivals(_log(spark, data_dir), int(lateness_hours * 3600))


# Raw feed.

def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data line of the raw feed decoded into the seven typed event fields."""
    return decode.decode_events(read_event_lines(use_utc(spark), data_dir))


def rejected_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines that cannot reach the general table, with reason and last table reached."""
    lines = read_event_lines(use_utc(spark), data_dir)
    return decode.rejected_events(decode.decode_events(lines, keep_value=True))


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined data lines of the raw feed, counted by reason and last table reached."""
    return decode.quarantine_summary(rejected_events(spark, data_dir))


def _ingest(spark: SparkSession, data_dir: str, tables_root: str | None = None) -> dict[str, str]:
    lines = read_event_lines(use_utc(spark), data_dir)
    return ingest.ingest_lines(lines, tables_root or fresh_path(spark, "ingest"))


def ingest_event_lines(spark: SparkSession, data_dir: str,
                       tables_root: str | None = None) -> DataFrame:
    """Batch ingest of the raw feed into the keyed tables and quarantine under ``tables_root``
    (a new folder when not given); returns general."""
    paths = _ingest(spark, data_dir, tables_root)
    return spark.read.parquet(paths["general"])


def ingest_page_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """The page_domain table written by the batch ingest of the raw feed."""
    paths = _ingest(spark, data_dir)
    return spark.read.parquet(paths["page_domain"])


def ingest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pages table written by the batch ingest of the raw feed."""
    paths = _ingest(spark, data_dir)
    return spark.read.parquet(paths["pages"])


def ingest_info_per_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The info_per_date table written by the batch ingest of the raw feed."""
    paths = _ingest(spark, data_dir)
    return spark.read.parquet(paths["info_per_date"])


# Report store: refresh, read-back, export, backfill and late data.

def _store(spark: SparkSession, store_root: str | None = None) -> ReportStore:
    """The report store at ``store_root``, or a new one under the shared folder."""
    return ReportStore(spark, store_root or fresh_path(spark, "reports"))


def refresh_reports(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                    store_root: str | None = None) -> DataFrame:
    """Refresh the three reports at ``as_of`` into the store at ``store_root`` (a new store when
    not given); returns the hourly rows written."""
    general = _window_general(spark, data_dir, ReportWindow.at(as_of))
    return refresh.refresh_reports(general, as_of, _store(spark, store_root))


def refresh_reports_by_date(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                            store_root: str | None = None, general_path: str | None = None) -> DataFrame:
    """The hourly refresh over general kept partitioned by event date at ``general_path``, the way a
    deployment runs it: the window filter prunes to the window's dates and row groups.  Without a
    kept table, one is built from the log first.  Returns the hourly rows written, as
    :func:`refresh_reports` does."""
    general = (compaction.read_by_date(use_utc(spark), general_path) if general_path
               else _materialized(spark, _general(spark, data_dir)))
    return refresh.refresh_reports(general, as_of, _store(spark, store_root))


def _reads(spark: SparkSession, data_dir: str, as_of, store_root: str | None):
    """The three report reads at ``as_of``: from the store at ``store_root`` as it is, or, when
    no store is given, from a new store refreshed at ``as_of``."""
    store = _store(spark, store_root)
    if store_root is None:
        general = _window_general(spark, data_dir, ReportWindow.at(as_of))
        refresh.refresh_reports(general, as_of, store)
    return store, refresh.read_reports(store, as_of)


def read_hourly_report(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                       store_root: str | None = None) -> DataFrame:
    """The stored hourly report read back at ``as_of`` as the report service shows it."""
    return _reads(spark, data_dir, as_of, store_root)[1][0].drop("hour")


def read_bot_report(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                    store_root: str | None = None) -> DataFrame:
    """The stored bot report read back at ``as_of``."""
    return _reads(spark, data_dir, as_of, store_root)[1][1]


def read_top_creators_report(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                             store_root: str | None = None) -> DataFrame:
    """The stored top-creator report read back at ``as_of``."""
    return _reads(spark, data_dir, as_of, store_root)[1][2]


def export_report_json(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                       store_root: str | None = None, out_dir: str | None = None) -> DataFrame:
    """The three report reads at ``as_of`` exported as JSON files (under ``out_dir``, or a new
    folder), from the store at ``store_root`` or a new store refreshed at ``as_of``."""
    store, _ = _reads(spark, data_dir, as_of, store_root)
    return export.export_report_json(store, as_of, out_dir or fresh_path(spark, "export"))


def backfill_reports(spark: SparkSession, data_dir: str, first=DEFAULT_FIRST,
                     last=DEFAULT_LAST, store_root: str | None = None) -> DataFrame:
    """Fill the store at ``store_root`` (a new store when not given) as hourly refreshes from
    ``first`` to ``last`` would have; returns the stored hourly entries, one row per hour and
    domain."""
    store = _store(spark, store_root)
    general = _materialized(spark, _period_general(spark, data_dir, first, last))
    refresh.backfill_reports(general, first, last, store)
    return refresh.flatten_statistics1(store.read("statistics1"))


def sliding_bot_counts(spark: SparkSession, data_dir: str, first=DEFAULT_FIRST,
                       last=DEFAULT_LAST) -> DataFrame:
    """Bot-created pages per domain for every hourly window of a period."""
    return sliding.sliding_bot_counts(_period_general(spark, data_dir, first, last), first, last)


def sliding_top_creators(spark: SparkSession, data_dir: str, first=DEFAULT_FIRST,
                         last=DEFAULT_LAST) -> DataFrame:
    """The top twenty creators for every hourly window of a period."""
    general = _materialized(spark, _period_general(spark, data_dir, first, last))
    return sliding.sliding_top_creators(general, first, last)


def median_seq(log: DataFrame, accuracy: int = 1_000_000) -> int:
    """The lower median of the log's seq values.

    A quantile sketch comes within one in ``accuracy`` rows of it; the values between the sketch's
    answer and the exact rank are then counted off.
    """
    seq, values = F.col("seq"), log.select("seq").where("seq is not null")
    near = values.agg(F.percentile_approx(seq, 0.5, accuracy)).first()[0]
    total, below, upto = values.agg(F.count("*"), F.count_if(seq < near), F.count_if(seq <= near)).first()
    rank = (total + 1) // 2
    if rank > upto:
        return values.where(seq > near).orderBy(seq).limit(rank - upto).agg(F.max(seq)).first()[0]
    if rank <= below:
        return values.where(seq < near).orderBy(seq.desc()).limit(below - rank + 1).agg(F.min(seq)).first()[0]
    return near


def late_event_refresh(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                       cut: int | None = None) -> DataFrame:
    """Refresh at ``as_of`` over the log up to ``cut``, then at ``as_of + 1h`` over the whole
    log, into one store; returns the stored hourly entries."""
    log = _log(spark, data_dir)
    cut = median_seq(log) if cut is None else cut
    store = _store(spark)
    for writes, at in ((log.where(F.col("seq") <= cut), to_utc(as_of)),
                       (log, to_utc(as_of) + HOUR)):
        window = ReportWindow.at(at)
        general = keyed.general_between(writes, ts_lit(window.lo), ts_lit(window.hi))
        refresh.refresh_reports(general, at, store)
    return refresh.flatten_statistics1(store.read("statistics1")).drop("time_end")


def ingest_and_refresh(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Ingest the raw feed, refresh the reports over the general table it built, and return
    the hourly counts of that refresh."""
    paths = _ingest(spark, data_dir)
    general = spark.read.parquet(paths["general"])
    return refresh.flatten_statistics1(refresh.refresh_reports(general, as_of, _store(spark)))


# Maintenance of the general table.

def compact_general_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write general partitioned by UTC event date; returns the written table."""
    path = fresh_path(spark, "general-by-date")
    compaction.compact_by_date(_general(spark, data_dir), path)
    return spark.read.parquet(path).select(*EVENT_COLUMNS, compaction.DATE_COLUMN)


def upsert_general_increment(spark: SparkSession, data_dir: str, cut: int | None = None) -> DataFrame:
    """Build general from the log up to ``cut``, then upsert the rest of the log into it as a
    new table version; returns the merged table."""
    log = _log(spark, data_dir)
    cut = median_seq(log) if cut is None else cut
    root = fresh_path(spark, "general-versions")
    keyed.general_table(log.where(F.col("seq") <= cut)).write.parquet(f"{root}/v0")
    existing = spark.read.parquet(f"{root}/v0")
    merged = compaction.merge_into(existing, log.where(F.col("seq") > cut))
    merged.write.parquet(f"{root}/v1")
    return spark.read.parquet(f"{root}/v1")


def update_kept_tables(spark: SparkSession, data_dir: str, cut: int | None = None,
                       tables_root: str | None = None) -> DataFrame:
    """Merge the log rows after ``cut`` into the kept tables at ``tables_root``; returns the parts that changed.

    Without a folder, the tables are first built in a new one from the log up to ``cut``, by default half of it.
    """
    log = _log(spark, data_dir)
    cut = median_seq(log.select("seq").distinct()) if cut is None else cut
    if tables_root is None:
        tables_root = fresh_path(spark, "kept-tables")
        kept_tables.build(log.where(F.col("seq") <= cut), tables_root)
    return kept_tables.merge(tables_root, log.where(F.col("seq") > cut))


def report_restatements(spark: SparkSession, data_dir: str, first=DEFAULT_FIRST, last=DEFAULT_LAST) -> DataFrame:
    """How far published hourly counts were off: entries that the hourly refreshes stored from what had arrived by then,
    and that a refresh over the complete log gives otherwise."""
    log = _log(spark, data_dir)
    runs = as_known.runs_reached(log, first, last)
    published = sliding.backfill_hourly_counts(as_known.general_as_known(log, runs), first, last)
    restated = sliding.backfill_hourly_counts(_period_general(spark, data_dir, first, last), first, last)
    return as_known.count_restatements(published, restated)


def spreading_titles(spark: SparkSession, data_dir: str, length: int = 24, min_domains: int = 3) -> DataFrame:
    """Titles created in at least ``min_domains`` sites within ``length`` hours, by how many people and bots."""
    general = _written_general(spark, data_dir, "page_title", "domain", "review_date", "user_id", "user_is_bot")
    return spreading.spreading_titles(general, length, min_domains)


def creation_surges(spark: SparkSession, data_dir: str, factor: float = 3, min_pages: int = 5) -> DataFrame:
    """Hours in which a site gets over ``factor`` times its usual number of new pages, by how many people and bots."""
    return surges.creation_surges(_general(spark, data_dir), factor, min_pages)


def creator_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the creators whose first page falls on a day, how many create pages on each later day."""
    return creators.creator_retention(_general(spark, data_dir))


def unflagged_bots(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much every creator resembles the flagged bots, to find those that the bot report misses."""
    return creators.unflagged_bots(_general(spark, data_dir))


# Request logs.

def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.parse_requests(read_api_requests(use_utc(spark), data_dir))


def parse_api_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request body of both services validated, with its typed parameters."""
    return _parsed(spark, data_dir)


def batch_titles_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid titles-by-user request answered in one job; general is resolved only for
    pages written by the requested users."""
    parsed = _parsed(spark, data_dir)
    users = requests.valid_lookups(parsed, 2).select("user_id")
    return requests.titles_by_user(parsed, keyed.general_matching(_log(spark, data_dir), users))


def batch_domain_page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid domain page-count request answered in one job; general is resolved only for
    the requested domains."""
    parsed = _parsed(spark, data_dir)
    wanted = requests.valid_lookups(parsed, 3).select("domain")
    general = keyed.keyed_table_for(_log(spark, data_dir), "general", wanted)
    return requests.domain_page_counts(parsed, general)


def batch_titles_by_page_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid title-by-page-id request answered in one job; the pages table is resolved
    only for the requested ids."""
    parsed = _parsed(spark, data_dir)
    wanted = requests.valid_lookups(parsed, 4).select("page_id")
    return requests.titles_by_page_id(parsed,
                                      keyed.keyed_table_for(_log(spark, data_dir), "pages", wanted))


def batch_pages_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid time-range request answered in one job, as a range join over the writes
    inside the requested ranges."""
    return requests.pages_between_from_log(_parsed(spark, data_dir), _log(spark, data_dir))


def answer_lookup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole lookup log answered as response documents; documents of requests that name a
    file are also written as files."""
    docs = answers.lookup_documents(_parsed(spark, data_dir), _log(spark, data_dir))
    out = fresh_path(spark, "lookup-answers")
    answers.write_documents(docs, f"{out}/documents")
    written = spark.read.parquet(f"{out}/documents")
    answers.write_named_documents(written, f"{out}/files")
    return written


def answer_report_requests(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """The report log answered as documents, each request reading the store at its receipt;
    documents of requests that name a file are also written as files.

    Without ``store_root``, a new store is first filled with the hourly refreshes of the hours in
    which report requests arrived."""
    parsed, store = _parsed(spark, data_dir), _store(spark, store_root)
    period = answers.request_period(parsed) if store_root is None else None
    if period:
        general = _materialized(spark, _period_general(spark, data_dir, *period))
        refresh.backfill_reports(general, *period, store)
    docs = answers.report_documents(parsed, store)
    out = fresh_path(spark, "report-answers")
    answers.write_documents(docs, f"{out}/documents")
    written = spark.read.parquet(f"{out}/documents")
    answers.write_named_documents(written, f"{out}/files")
    return written


# Streaming.

def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_ingest_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed raw feed as a stream (all that has landed, then stop); returns general."""
    use_utc(spark)
    root = fresh_path(spark, "stream-ingest")
    _run(feed.start_feed_ingest(spark, table_path(data_dir, "event_lines"), f"{root}/tables",
                                f"{root}/checkpoint"))
    return feed.read_table(spark, f"{root}/tables", "general")


def stream_upsert_general(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain general from the typed log read as a stream; returns the table."""
    use_utc(spark)
    root = fresh_path(spark, "stream-general")
    _run(general_stream.start_general_upserts(spark, table_path(data_dir, "page_creations"),
                                              f"{root}/tables", f"{root}/checkpoint"))
    return general_stream.read_general(spark, f"{root}/tables")


def stream_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count landed writes per hour and domain as a stream with an eight-hour watermark."""
    use_utc(spark)
    root = fresh_path(spark, "stream-hourly")
    _run(hourly_stream.start_hourly_counts(spark, table_path(data_dir, "page_creations"),
                                           f"{root}/counts", f"{root}/checkpoint"))
    return hourly_stream.read_counts(spark, f"{root}/counts")


def stream_refresh_reports(spark: SparkSession, data_dir: str, first=DEFAULT_FIRST, last=DEFAULT_LAST) -> DataFrame:
    """Refresh the reports of the hours from ``first`` to ``last`` from a stream of the typed log; returns the stored
    hourly entries."""
    use_utc(spark)
    root = fresh_path(spark, "stream-refresh")
    store = ReportStore(spark, f"{root}/store")
    _run(refresh_stream.start_stream_refresh(spark, table_path(data_dir, "page_creations"),
                                             f"{root}/tables", store, f"{root}/checkpoint", first, last))
    return refresh.flatten_statistics1(store.read("statistics1"))


def run_feed_service(spark: SparkSession, data_dir: str, first=DEFAULT_FIRST, last=DEFAULT_LAST) -> DataFrame:
    """Ingest the landed raw feed as a stream and refresh the reports of every hour from ``first`` to ``last`` at the line
    that reaches it; returns the stored hourly entries."""
    use_utc(spark)
    root = fresh_path(spark, "feed-service")
    store = ReportStore(spark, f"{root}/store")
    _run(service.start_feed_service(spark, table_path(data_dir, "event_lines"), f"{root}/tables", store,
                                    f"{root}/checkpoint", first, last))
    return refresh.flatten_statistics1(store.read("statistics1"))
