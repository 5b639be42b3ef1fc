"""Date and time expressions that never depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def date_from_parts(year, month, day) -> Column:
    """Calendar date from year, month and day; null when the date does not exist."""
    zero = F.lit(0)
    return F.try_make_timestamp_ntz(
        F.col(year) if isinstance(year, str) else year,
        F.col(month) if isinstance(month, str) else month,
        F.col(day) if isinstance(day, str) else day,
        zero, zero, zero,
    ).cast("date")


def utc_date(ts) -> Column:
    """The UTC calendar day of an instant, by arithmetic on epoch microseconds."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / _MICROS_PER_DAY).cast("int"))


def epoch_days_to_date(seconds) -> Column:
    """The UTC calendar day of an epoch-seconds value."""
    seconds = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.date_from_unix_date(F.floor(seconds / 86_400).cast("int"))


def utc_midnight(day) -> Column:
    """00:00 UTC of a calendar day, as an instant."""
    day = F.col(day) if isinstance(day, str) else day
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * 86_400)


def parse_utc(text, fmt: str = "yyyy-MM-dd HH:mm:ss.SSS") -> Column:
    """Parse zone-less time text as a UTC instant (null when unparsable)."""
    text = F.col(text) if isinstance(text, str) else text
    return F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(fmt + "X"))
