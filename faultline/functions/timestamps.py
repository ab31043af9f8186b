"""ISO-8601 occurrence times, validated and converted without the session time zone.

Accepted text: ``yyyy-MM-ddTHH:mm:ss``, optionally ``.`` and one or more digits,
then ``Z`` or ``+HH:MM`` / ``-HH:MM``, naming a real calendar date and time.
The incident *date* is the text's own day (its first ten characters), never
shifted to UTC; the *instant* is computed arithmetically in UTC, with the
fraction cut to microseconds.  Nothing here depends on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_INSTANT = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})\z"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
SECONDS_PER_DAY = 86_400


def _num(text: Column) -> Column:
    return text.try_cast("long")


def _group(text: Column, idx: int) -> Column:
    return F.regexp_extract(text, ISO_INSTANT, idx)


def is_valid_instant(text: Column) -> Column:
    """True when ``text`` is a valid ISO-8601 instant as described in the module doc."""
    day = F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd")
    hour = _num(F.substring(text, 12, 2))
    minute = _num(F.substring(text, 15, 2))
    second = _num(F.substring(text, 18, 2))
    zone = _group(text, 8)
    zone_h = _num(F.substring(zone, 2, 2))
    zone_m = _num(F.substring(zone, 5, 2))
    zone_ok = (zone == "Z") | ((zone_h <= 23) & (zone_m <= 59))
    return F.coalesce(
        text.rlike(ISO_INSTANT)
        & day.isNotNull()
        & (F.substring(text, 1, 4) != "0000")
        & (hour <= 23)
        & (minute <= 59)
        & (second <= 59)
        & zone_ok,
        F.lit(False),
    )


def local_date(text: Column) -> Column:
    """The text's own calendar day for a valid instant, else null."""
    return F.when(is_valid_instant(text), F.to_date(F.substring(text, 1, 10), "yyyy-MM-dd"))


def instant_micros(text: Column) -> Column:
    """Microseconds since the epoch (UTC) for a valid instant, else null."""
    day = F.unix_date(F.to_date(F.substring(text, 1, 10), "yyyy-MM-dd")).cast("long")
    hms = (
        _num(F.substring(text, 12, 2)) * 3600
        + _num(F.substring(text, 15, 2)) * 60
        + _num(F.substring(text, 18, 2))
    )
    fraction = _group(text, 7)
    micros = F.when(fraction == "", F.lit(0)).otherwise(
        _num(F.rpad(F.substring(fraction, 2, 6), 6, "0"))
    )
    zone = _group(text, 8)
    offset = F.when(zone == "Z", F.lit(0)).otherwise(
        F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
        * (_num(F.substring(zone, 2, 2)) * 3600 + _num(F.substring(zone, 5, 2)) * 60)
    )
    total = (day * SECONDS_PER_DAY + hms - offset) * MICROS_PER_SECOND + micros
    return F.when(is_valid_instant(text), total)


def utc_instant(text: Column) -> Column:
    """TIMESTAMP of a valid instant (fraction cut to microseconds), else null."""
    return F.timestamp_micros(instant_micros(text))


def utc_hour_start(micros: Column) -> Column:
    """Start of the UTC hour holding an epoch-microsecond value, as TIMESTAMP."""
    return F.timestamp_micros(F.floor(micros / MICROS_PER_HOUR) * MICROS_PER_HOUR)


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a TIMESTAMP, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / (SECONDS_PER_DAY * MICROS_PER_SECOND)).cast("int"))
