"""Time handling that does not depend on the session time zone.

Source times come as ISO-8601 text ending in ``Z`` or as epoch seconds; both denote UTC
instants. Calendar values (days, months, ISO weeks) are computed from epoch arithmetic so
the results are the same whatever ``spark.sql.session.timeZone`` holds.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted ISO-8601 form: date, 'T', time, optional fraction, 'Z'.
ISO_UTC_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z$"

_MICROS_PER_HOUR = 3_600_000_000.0
_SECONDS_PER_DAY = 86_400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_utc(c) -> Column:
    """ISO-8601 ``YYYY-MM-DDTHH:MM:SS[.f]Z`` text to a timestamp; anything else gives null.

    The shape check keeps Spark's lenient string cast from accepting other layouts; the
    ``try_cast`` rejects impossible values such as February 30th. The trailing ``Z``
    makes the cast independent of the session time zone.
    """
    c = _col(c)
    return F.when(c.rlike(ISO_UTC_PATTERN), c.try_cast("timestamp"))


def epoch_to_ts(c) -> Column:
    """Epoch seconds to a timestamp."""
    return F.timestamp_seconds(_col(c))


def utc_date(c) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(c)) / _SECONDS_PER_DAY).cast("int"))


def month_start(date_col) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(date_col), "month")


def iso_week_start(date_col) -> Column:
    """The Monday that starts the ISO week of a date."""
    return F.trunc(_col(date_col), "week")


def hours_between(start, end) -> Column:
    """Fractional hours from ``start`` to ``end`` (timestamps)."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(_MICROS_PER_HOUR)


def days_between(start, end) -> Column:
    """Fractional days from ``start`` to ``end`` (timestamps)."""
    return hours_between(start, end) / F.lit(24.0)


def ts_literal(value) -> Column:
    """A timestamp literal from a ``datetime`` or ISO-8601 text ending in ``Z``."""
    if isinstance(value, _dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=_dt.timezone.utc)
        micros = int(value.timestamp() * 1_000_000)
        return F.timestamp_micros(F.lit(micros))
    return parse_iso_utc(F.lit(str(value)))


def date_literal(value) -> Column:
    """A date literal from a ``date`` or ``YYYY-MM-DD`` text."""
    if isinstance(value, _dt.date):
        value = value.isoformat()
    return F.to_date(F.lit(str(value)), "yyyy-MM-dd")
