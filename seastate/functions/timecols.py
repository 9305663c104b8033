"""Time parsing, offsets and rounding as built-in column expressions (UTC session)."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Recent-data jobs measure one calendar month back from this instant unless told otherwise.
DEFAULT_AS_OF = _dt.datetime(2024, 2, 1, 0, 0, 0)
# Fill value of the fractional-day time in float files.
JULD_FILL = 999999.0
# Seconds from 1970 that a timestamp can hold, either way.
MAX_SECONDS = (2**63 - 1) // 10**6
# Fill value of positions and level measures in float files.
MEASURE_FILL = 99999.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_timestamp(value) -> Column:
    """A literal UTC timestamp from a datetime, date or ISO text."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    if isinstance(value, _dt.date) and not isinstance(value, _dt.datetime):
        value = _dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is not None:
        value = value.astimezone(_dt.timezone.utc)
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")


def month_before(as_of=DEFAULT_AS_OF) -> Column:
    """``as_of`` minus one calendar month, the day clamped to the shorter month's end."""
    return as_timestamp(as_of) - F.make_ym_interval(F.lit(0), F.lit(1))


def parse_compact(text) -> Column:
    """``yyyyMMddHHmmss`` text to a UTC timestamp; anything but 14 digits of a real instant is NULL."""
    t = _col(text)
    return F.when(t.rlike(r"^[0-9]{14}$"), F.try_to_timestamp(t, F.lit("yyyyMMddHHmmss")))


def epoch_seconds(ts) -> Column:
    return F.unix_seconds(_col(ts))


def plus_days(ref, days, whole_days: bool = False) -> Column:
    """``ref`` plus fractional ``days``, rounded to the nearest second (halves away from zero).

    NULL when the day count is NULL, NaN or the fill value.  ``whole_days=True``
    drops the fraction first, matching tables decoded at whole-day resolution.
    """
    d = _col(days)
    given = d.isNotNull() & ~F.isnan(d) & (d != F.lit(JULD_FILL))
    if whole_days:
        d = F.when(d < 0, F.ceil(d)).otherwise(F.floor(d)).cast("double")
    secs = F.round(F.when(given, d) * F.lit(86400.0), 0)
    start = F.unix_seconds(_col(ref))
    # A time that no timestamp can hold gives NULL instead of an overflow.
    fits = F.abs(start + secs) < F.lit(float(MAX_SECONDS))
    return F.when(fits, F.timestamp_seconds(start + F.when(fits, secs).cast("bigint")))


def whole_hours_half_up(seconds) -> Column:
    """Signed seconds to whole hours, halves toward +infinity (-5400 s gives -1, 5400 s gives 2)."""
    return F.floor((_col(seconds) + F.lit(1800)) / F.lit(3600)).cast("int")
