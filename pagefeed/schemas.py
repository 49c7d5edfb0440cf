"""Declared schemas of the inputs, the keyed tables and the stored reports.

Inputs are never schema-inferred: a declared schema keeps a scan cheap (no sampling pass) and
keeps the column types stable when a landed file happens to hold only nulls in a column.
"""

from pyspark.sql import types as T

# Typed landing log: one row per landed write of a page-creation event.
PAGE_CREATIONS = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("review_date", T.TimestampType()),
    T.StructField("domain", T.StringType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("page_title", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("user_text", T.StringType()),
    T.StructField("user_is_bot", T.BooleanType()),
])

# Raw server-sent-event feed: one row per landed line.
EVENT_LINES = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("value", T.StringType(), False),
])

# Request bodies received by the lookup and report services.
API_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType(), False),
    T.StructField("received_at", T.TimestampType(), False),
    T.StructField("service", T.StringType(), False),
    T.StructField("body", T.StringType(), False),
])

# Column order of an event once decoded, shared by the typed log and the general table.
EVENT_COLUMNS = ["seq", "review_date", "domain", "page_id", "page_title",
                 "user_id", "user_text", "user_is_bot"]

# Keyed tables: key columns and value columns (the winning write's seq is kept as well).
TABLE_KEYS = {
    "page_domain": ["domain"],
    "pages": ["page_id"],
    "info_per_date": ["review_date", "user_id"],
    "general": ["domain", "page_id"],
}
TABLE_COLUMNS = {
    "page_domain": ["domain", "page_id", "seq"],
    "pages": ["page_id", "page_title", "seq"],
    "info_per_date": ["review_date", "user_id", "page_id", "page_title", "seq"],
    "general": EVENT_COLUMNS,
}

# Fields a write must carry to reach each table.  The rules are cumulative, in the order the
# tables are written: a write that lacks a field reaches the tables before the first one that
# needs it, and no later table.
TABLE_ORDER = ["page_domain", "pages", "info_per_date", "general"]
REQUIRED_FIELDS = {
    "page_domain": ["domain", "page_id"],
    "pages": ["domain", "page_id", "page_title"],
    "info_per_date": ["domain", "page_id", "page_title", "review_date", "user_id"],
    "general": ["domain", "page_id", "page_title", "review_date", "user_id",
                "user_is_bot", "user_text"],
}
# Order in which a rejected line's first missing field is reported.
FIELD_ORDER = ["domain", "page_id", "page_title", "review_date", "user_id",
               "user_is_bot", "user_text"]

DOMAIN_COUNT = T.StructType([
    T.StructField("domain", T.StringType()),
    T.StructField("page_count", T.LongType()),
])
DOMAIN_BOTS = T.StructType([
    T.StructField("domain", T.StringType()),
    T.StructField("created_by_bots", T.LongType()),
])
CREATOR = T.StructType([
    T.StructField("user_name", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("page_count", T.LongType()),
    T.StructField("titles", T.ArrayType(T.StringType())),
])


def _report(entry: T.StructType) -> T.StructType:
    return T.StructType([
        T.StructField("time_start", T.TimestampType()),
        T.StructField("time_end", T.TimestampType()),
        T.StructField("statistics", T.ArrayType(entry)),
    ])


# Stored reports: one row per start time, the entries as a typed nested column.
STATISTICS = {
    "statistics1": _report(DOMAIN_COUNT),
    "statistics2": _report(DOMAIN_BOTS),
    "statistics3": _report(CREATOR),
}
