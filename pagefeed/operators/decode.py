"""Decoding and validation of the raw server-sent-event feed.

Only lines starting with ``data`` carry an event; the payload after the five-character
``data:`` prefix is JSON.  Seven fields are read, strictly typed; everything else in the event
is ignored.  A line that cannot reach the general table is quarantined with the first field
that failed and the last keyed table it still reaches, instead of stopping the feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagefeed.functions import json_fields as J
from pagefeed.functions.time import parse_iso_seconds
from pagefeed.operators.keyed import reaches
from pagefeed.schemas import EVENT_COLUMNS, FIELD_ORDER

# JSON path and kind of each event field.
EVENT_FIELDS = [
    ("domain", "$.meta.domain", "string"),
    ("page_id", "$.page_id", "bigint"),
    ("page_title", "$.page_title", "string"),
    ("rev_timestamp", "$.rev_timestamp", "string"),
    ("user_id", "$.performer.user_id", "bigint"),
    ("user_text", "$.performer.user_text", "string"),
    ("user_is_bot", "$.performer.user_is_bot", "boolean"),
]

# Top-level names that hold those fields.
PAYLOAD_NAMES = list(dict.fromkeys(path.split(".")[1] for _, path, _ in EVENT_FIELDS))

DECODED_COLUMNS = ["seq", "malformed", "review_date", "domain", "page_id", "page_title",
                   "user_id", "user_text", "user_is_bot"]


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines whose value starts with the four characters ``data`` (case-sensitive)."""
    return lines.where(F.col("value").startswith("data"))


def payload_fields(payload: Column) -> list[Column]:
    """Columns ``malformed`` and the seven typed fields of a parsed payload."""
    malformed = ~J.is_object(payload)
    fields = {name: J.typed_field(payload, path, kind) for name, path, kind in EVENT_FIELDS}
    fields["review_date"] = parse_iso_seconds(fields.pop("rev_timestamp"))
    return [F.coalesce(malformed, F.lit(True)).alias("malformed")] + \
        [fields[c].alias(c) for c in DECODED_COLUMNS[2:]]


def decode_events(lines: DataFrame, keep_value: bool = False) -> DataFrame:
    """One row per data line: seq, malformed and the seven typed fields (all null when the
    payload is not a JSON object).  With ``keep_value`` the raw line is kept as ``value``.

    Each payload is parsed once, by a one-element ``inline`` generator that emits the parsed
    variant.  Filters on the decoded fields (the quarantine, the admission rules) are then
    evaluated on that variant and are never pushed below the parse, where every reference to a
    field would parse the text again.
    """
    extra = ["value"] if keep_value else []
    parsed = F.struct(J.parse(F.substr("value", F.lit(6)), PAYLOAD_NAMES).alias("payload"))
    return (data_lines(lines).select("seq", *extra, F.inline(F.array(parsed)))
            .select("seq", *payload_fields(F.col("payload")), *extra))


def first_missing_field() -> Column:
    """Name of the first null field, in admission order."""
    return F.coalesce(*[F.when(F.col(c).isNull(), F.lit(c)) for c in FIELD_ORDER])


def last_table_reached() -> Column:
    """The last of page_domain, pages and info_per_date a write reaches (rules are cumulative)."""
    return (F.when(reaches("info_per_date"), F.lit("info_per_date"))
            .when(reaches("pages"), F.lit("pages"))
            .when(reaches("page_domain"), F.lit("page_domain")))


def rejected_events(decoded: DataFrame) -> DataFrame:
    """Data lines that do not reach the general table, with reason and last table reached.

    ``decoded`` must come from :func:`decode_events` with ``keep_value=True``.
    """
    reason = F.when(F.col("malformed"), F.lit("malformed")).otherwise(first_missing_field())
    return (decoded.where(F.col("malformed") | ~reaches("general"))
            .select("seq", "value", reason.alias("reason"),
                    F.when(~F.col("malformed"), last_table_reached()).alias("last_table")))


def events(decoded: DataFrame) -> DataFrame:
    """Decoded lines in the column layout of the typed log, ready for the keyed tables."""
    return decoded.where(~F.col("malformed")).select(*EVENT_COLUMNS)


def _typed(path: str, json_type: str, value: str) -> str:
    return f"CASE WHEN json_type(j, '{path}') IN ({json_type}) THEN {value} END"


# Reference SQL: every data line of ``event_lines`` decoded into the seven typed fields.
DECODE_EVENTS_SQL = f"""
WITH d AS (
    SELECT seq, value, substr(value, 6) AS p FROM event_lines WHERE starts_with(value, 'data')),
j0 AS (
    SELECT seq, value, coalesce(json_valid(p), false) AS ok,
           CAST(CASE WHEN json_valid(p) THEN p ELSE 'null' END AS JSON) AS j
    FROM d),
j AS (
    SELECT seq, value, NOT (ok AND json_type(j) = 'OBJECT') AS malformed,
           CASE WHEN ok AND json_type(j) = 'OBJECT' THEN j ELSE CAST('{{}}' AS JSON) END AS j
    FROM j0)
SELECT seq, malformed,
       {_typed('$.rev_timestamp', "'VARCHAR'",
               "CASE WHEN regexp_full_match(j->>'$.rev_timestamp', "
               "'[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') "
               "THEN try_strptime(j->>'$.rev_timestamp', '%Y-%m-%dT%H:%M:%SZ') END")}
           AS review_date,
       {_typed('$.meta.domain', "'VARCHAR'", "j->>'$.meta.domain'")} AS domain,
       {_typed('$.page_id', "'BIGINT', 'UBIGINT'", "TRY_CAST(j->>'$.page_id' AS BIGINT)")}
           AS page_id,
       {_typed('$.page_title', "'VARCHAR'", "j->>'$.page_title'")} AS page_title,
       {_typed('$.performer.user_id', "'BIGINT', 'UBIGINT'",
               "TRY_CAST(j->>'$.performer.user_id' AS BIGINT)")} AS user_id,
       {_typed('$.performer.user_text', "'VARCHAR'", "j->>'$.performer.user_text'")}
           AS user_text,
       {_typed('$.performer.user_is_bot', "'BOOLEAN'",
               "CAST(j->>'$.performer.user_is_bot' AS BOOLEAN)")} AS user_is_bot
FROM j
"""

# Reference SQL: the quarantine of data lines that cannot reach the general table.
REJECTED_EVENTS_SQL = f"""
WITH decoded AS ({DECODE_EVENTS_SQL}),
lines AS (SELECT d.*, e.value FROM decoded d JOIN event_lines e USING (seq))
SELECT seq, value,
       CASE WHEN malformed THEN 'malformed'
            WHEN domain IS NULL THEN 'domain' WHEN page_id IS NULL THEN 'page_id'
            WHEN page_title IS NULL THEN 'page_title' WHEN review_date IS NULL THEN 'review_date'
            WHEN user_id IS NULL THEN 'user_id' WHEN user_is_bot IS NULL THEN 'user_is_bot'
            ELSE 'user_text' END AS reason,
       CASE WHEN malformed THEN NULL
            WHEN domain IS NOT NULL AND page_id IS NOT NULL AND page_title IS NOT NULL
                 AND review_date IS NOT NULL AND user_id IS NOT NULL THEN 'info_per_date'
            WHEN domain IS NOT NULL AND page_id IS NOT NULL AND page_title IS NOT NULL
                 THEN 'pages'
            WHEN domain IS NOT NULL AND page_id IS NOT NULL THEN 'page_domain' END AS last_table
FROM lines
WHERE malformed OR domain IS NULL OR page_id IS NULL OR page_title IS NULL
   OR review_date IS NULL OR user_id IS NULL OR user_is_bot IS NULL OR user_text IS NULL
"""


def quarantine_summary(rejected: DataFrame) -> DataFrame:
    """Quarantined lines counted by reason and by the last table they still reach: the feed's
    data-quality report (which field fails most, and how far such lines get)."""
    return rejected.groupBy("reason", "last_table").agg(F.count(F.lit(1)).alias("lines"))


# Reference SQL: the quarantine counted by reason and last table reached.
QUARANTINE_SUMMARY_SQL = f"""
SELECT reason, last_table, count(*) AS lines FROM ({REJECTED_EVENTS_SQL}) GROUP BY 1, 2
"""
