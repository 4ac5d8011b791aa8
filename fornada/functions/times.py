"""Time parsing and zone conversion as native column expressions.

All results are ``TIMESTAMP_NTZ`` (local wall-clock time) or ``DATE``; none
depends on the session time zone. Parsing uses the ANSI functions, so text
that does not parse fails the job; the ``try_`` variants return null for
validation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_ZONE = "America/Sao_Paulo"

# Day-first order time; single-digit day, month, hour, minute or second allowed.
DAY_FIRST = "d/M/yyyy H:m:s"
# Text date of an order day.
DAY_TEXT = "dd/MM/yyyy"
# Year-first update time of platform-one exports.
YEAR_FIRST = "yyyy-MM-dd HH:mm:ss"
# ISO-8601 UTC time of platform-two exports, after the fraction is removed.
ISO_SECONDS = "yyyy-MM-dd'T'HH:mm:ss"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day_first(c) -> Column:
    """``dd/MM/yyyy HH:mm:ss`` (zeros optional) as local wall time."""
    return F.to_timestamp_ntz(_col(c), F.lit(DAY_FIRST))


def try_parse_day_first(c) -> Column:
    """Like ``parse_day_first`` but null when the text is not a real date-time."""
    return F.try_to_timestamp(_col(c), F.lit(DAY_FIRST))


def parse_year_first(c) -> Column:
    return F.to_timestamp_ntz(_col(c), F.lit(YEAR_FIRST))


def parse_day(c) -> Column:
    """``dd/MM/yyyy`` text as a date."""
    return F.to_date(_col(c), DAY_TEXT)


def strip_fraction(c) -> Column:
    """Drop the fractional seconds and the trailing ``Z`` of an ISO time."""
    return F.regexp_replace(_col(c), r"(\.[0-9]*)?Z$", "")


def utc_iso_to_local(c, zone: str = LOCAL_ZONE) -> Column:
    """ISO UTC text to wall time in ``zone``, whole seconds (fraction truncated)."""
    utc = F.to_timestamp_ntz(strip_fraction(c), F.lit(ISO_SECONDS))
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def rezone(c, fmt: str, source_zone: str = "GMT", target_zone: str = LOCAL_ZONE) -> Column:
    """Text in ``fmt`` read as a time in ``source_zone``, shown as wall time in ``target_zone``.

    ``fmt`` is a Spark datetime pattern. The real offset of each instant is
    used, so daylight-saving periods are honoured.
    """
    return F.convert_timezone(F.lit(source_zone), F.lit(target_zone), F.to_timestamp_ntz(_col(c), F.lit(fmt)))


def local_literal(value) -> Column:
    """A Python datetime as a local (``TIMESTAMP_NTZ``) literal, with no zone conversion.

    ``F.lit`` of a datetime makes a zoned timestamp, which would shift by the
    session time zone when compared with local times.
    """
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def local_micros(ts) -> Column:
    """Microseconds of a local timestamp since 1970, as if it were UTC."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), _col(ts))


def hour_start(ts) -> Column:
    """Local timestamp truncated to its clock hour (no session-zone dependence)."""
    t = _col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def month_start(day) -> Column:
    """First day of the month of a date or local timestamp."""
    return F.trunc(F.to_date(_col(day)), "month")


def hours_between(start, end) -> Column:
    """``end - start`` in fractional hours, for local timestamps."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(3_600_000_000.0)
