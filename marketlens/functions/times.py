"""Time functions shared by every model.

All staged times are ``timestamp_ntz`` in whole seconds, so none of these
functions depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO date and time: T or space between, optional fraction, optional Z or
# +hh:mm / -hh:mm offset. Fields sit at fixed positions once the text matches.
ISO_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:[0-5]\d(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"


def parse_event_time(text: Column | str) -> Column:
    """Parse streamed time text into a UTC ``timestamp_ntz`` cut to seconds.

    Text outside the ISO form (including empty text) and impossible dates
    give NULL; an offset is converted to UTC. One pattern test validates the
    text; the fields are then read at their fixed positions, which is far
    cheaper than extracting each with its own pattern.
    """
    s = F.col(text) if isinstance(text, str) else text

    def number(start: int, length: int) -> Column:
        return F.substring(s, start, length).try_cast("int")

    local = F.try_make_timestamp_ntz(number(1, 4), number(6, 2), number(9, 2),
                                     number(12, 2), number(15, 2), number(18, 2))
    # An offset, when present, is the last six characters: sign, hh, ':', mm.
    sign = F.substring(s, -6, 1)
    minutes = number(-5, 2) * 60 + number(-2, 2)
    offset = F.when(sign == "+", minutes).when(sign == "-", -minutes).otherwise(F.lit(0))
    return F.when(s.rlike(ISO_TIME_PATTERN), F.timestamp_add("MINUTE", -offset, local))


def is_unparsable_time(text: Column | str) -> Column:
    """True for present, non-empty time text that ``parse_event_time`` rejects."""
    s = F.col(text) if isinstance(text, str) else text
    return s.isNotNull() & (s != "") & parse_event_time(s).isNull()


def whole_seconds(ts: Column | str) -> Column:
    """Cut a ``timestamp_ntz`` to whole seconds, staying ``timestamp_ntz``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    fraction = F.date_part(F.lit("SECONDS"), c) - F.second(c)
    return c - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), fraction)


def month_start(ts: Column | str) -> Column:
    """First day of the month, as a date."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(F.to_date(c), "month")


def week_start(ts: Column | str) -> Column:
    """The Monday on or before the date, as a date."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(F.to_date(c), "week")


def year_month_key(ts: Column | str) -> Column:
    """Partition key yyyyMM as an int."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.year(c) * 100 + F.month(c)


def months_between_starts(later: Column | str, earlier: Column | str) -> Column:
    """Whole months from one month start to another: year gap * 12 + month gap."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    return ((F.year(a) - F.year(b)) * 12 + (F.month(a) - F.month(b))).cast("long")


def utc_date(instant: Column | str) -> Column:
    """UTC calendar date of a ``timestamp`` (instant), whatever the session zone."""
    c = F.col(instant) if isinstance(instant, str) else instant
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))
