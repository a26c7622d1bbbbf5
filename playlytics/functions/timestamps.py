"""Timestamp and date expressions.

Event times arrive as text in several shapes. Only ISO-8601 style text is trusted: a date
``YYYY-MM-DD``, ``T`` or a space, ``HH:MM:SS``, an optional fraction and an optional ``Z``
or ``±hh:mm`` offset; text without a zone is taken as UTC. Anything else (epoch seconds,
``dd/mm/yyyy``, ``N/A``, impossible dates such as month 13) parses to NULL.

Days and hours are computed from the epoch, so they are UTC whatever the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-time text: date, 'T' or space, time, optional fraction, optional zone.
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"
# Accepted version-time text for media records: the zone is required.
OFFSET_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})\z"

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text) -> Column:
    """Instant named by event-time text, or NULL when the text is not a valid time.

    Text without a zone is read as UTC, independent of the session time zone.
    """
    s = _col(text)
    # Once the pattern holds, a zone is present exactly when the text ends in "Z" or has
    # its sign six characters from the end; a fixed-position test is cheaper than a
    # second regular expression on the hottest expression of every event job.
    has_zone = s.endswith("Z") | F.substring(s, -6, 1).isin("+", "-")
    with_zone = F.when(has_zone, s).otherwise(F.concat(s, F.lit("Z")))
    return F.when(s.rlike(EVENT_TIME_PATTERN), with_zone.try_cast("timestamp"))


def parse_offset_time(text) -> Column:
    """Instant named by ISO-8601 text that carries a ``Z`` or ``±hh:mm`` offset; else NULL."""
    s = _col(text)
    return F.when(s.rlike(OFFSET_TIME_PATTERN), F.try_to_timestamp(s))


def written_date(text) -> Column:
    """The calendar date written in the first ten characters of valid event-time text.

    This is the date in the timestamp's own offset, not the UTC date.
    """
    s = _col(text)
    return F.when(parse_event_time(s).isNotNull(), F.to_date(F.substring(s, 1, 10)))


def utc_date(ts) -> Column:
    """UTC calendar date of an instant, computed from epoch microseconds."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour_start(ts) -> Column:
    """The instant truncated to the start of its UTC hour."""
    micros = F.unix_micros(_col(ts))
    hours = F.floor(micros / F.lit(MICROS_PER_HOUR))
    return F.timestamp_micros(hours * F.lit(MICROS_PER_HOUR))


def year_month(d) -> Column:
    """A date as ``YYYY-MM`` text."""
    return F.date_format(_col(d), "yyyy-MM")


def week_start(d) -> Column:
    """Monday of the week holding date ``d``."""
    return F.date_trunc("week", _col(d)).cast("date")
