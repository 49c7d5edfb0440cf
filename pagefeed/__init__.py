"""pagefeed: Spark jobs for page-creation event feeds.

Ingest the raw feed or the typed landing log into last-write-wins keyed tables, keep the hourly
window reports, answer lookups and whole request logs, and run the same logic continuously with
Structured Streaming.  Start with :mod:`pagefeed.jobs`.
"""
