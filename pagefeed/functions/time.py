"""Time helpers: report windows, hour buckets, labels and strict timestamp parsing.

Window bounds are computed once from the caller's ``as_of`` and enter the plan as literals, so
Catalyst folds them and no job ever reads a wall clock.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)

# Wire format of event and request timestamps, e.g. 2026-05-09T06:30:00Z.
ISO_SECONDS_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"
ISO_SECONDS_PATTERN = "yyyy-MM-dd'T'HH:mm:ssX"


def to_utc(value) -> datetime:
    """Normalise a datetime or an ISO-like string to an aware UTC datetime."""
    if isinstance(value, str):
        text = value.strip().replace("T", " ").rstrip("Z")
        value = datetime.fromisoformat(text)
    if value.tzinfo is None:
        return value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def floor_hour(value) -> datetime:
    return to_utc(value).replace(minute=0, second=0, microsecond=0)


def ts_lit(value) -> Column:
    """An exact timestamp literal, independent of the session and Python time zones."""
    instant = to_utc(value)
    micros = int(instant.timestamp()) * 1_000_000 + instant.microsecond
    return F.timestamp_micros(F.lit(micros))


@dataclass(frozen=True)
class ReportWindow:
    """The lagged window of one hourly refresh: ``[H - hours - lag, H - lag]``, both ends closed,
    where ``H`` is ``as_of`` truncated to the hour."""

    lo: datetime
    hi: datetime

    @classmethod
    def at(cls, as_of, hours: int = 6, lag: int = 1) -> "ReportWindow":
        top = floor_hour(as_of)
        return cls(lo=top - (hours + lag) * HOUR, hi=top - lag * HOUR)

    def contains(self, column: str = "review_date") -> Column:
        return F.col(column).between(ts_lit(self.lo), ts_lit(self.hi))


def hour_start(column: str | Column) -> Column:
    """Start of the UTC hour holding a timestamp."""
    return F.date_trunc("hour", F.col(column) if isinstance(column, str) else column)


def plus_hours(column: Column, hours: int) -> Column:
    return column + F.make_dt_interval(F.lit(0), F.lit(hours))


def hour_label(column: str | Column) -> Column:
    """Hour of day without a leading zero followed by ':00', e.g. '2:00' or '23:00'."""
    col = F.col(column) if isinstance(column, str) else column
    return F.date_format(col, "H:00")


def parse_iso_seconds(text: Column) -> Column:
    """Read ``yyyy-MM-ddTHH:mm:ssZ`` as a UTC instant; anything else, or an impossible date,
    gives null instead of an error."""
    return F.when(text.rlike(ISO_SECONDS_RE), F.try_to_timestamp(text, F.lit(ISO_SECONDS_PATTERN)))
