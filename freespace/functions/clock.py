"""Time arithmetic on instants, independent of the session time zone.

Slots (hour of day, day of month) and calendar dates are defined in UTC.
They are computed from epoch microseconds rather than with ``hour()`` or
``date_trunc()``, which follow the session time zone: a job run from a
Europe/Paris session must not move readings between slots, and an
elapsed-time comparison must not shift across a daylight-saving change.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Source times must look exactly like 2026-03-04T10:02:00+01:00 or
# 2026-03-04T10:02:00Z: whole seconds and an explicit offset.
OBSERVED_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})$"
OBSERVED_FORMAT = "yyyy-MM-dd'T'HH:mm:ssXXX"

FRESH_LIMIT_SECONDS = 15 * 60


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _floor_to(ts, unit_micros: int) -> Column:
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(unit_micros)))


def floor_minute(ts) -> Column:
    """The instant floored to the whole minute (seconds and fractions dropped)."""
    return _floor_to(ts, MICROS_PER_MINUTE)


def floor_second(ts) -> Column:
    """The instant truncated to the whole second."""
    return _floor_to(ts, MICROS_PER_SECOND)


def utc_hour(ts) -> Column:
    """Hour of day, 0-23, of the instant in UTC."""
    us = F.unix_micros(_col(ts))
    return F.floor(F.pmod(us, F.lit(MICROS_PER_DAY)) / MICROS_PER_HOUR).cast("int")


def utc_date(ts) -> Column:
    """Calendar date of the instant in UTC."""
    days = F.floor(F.unix_micros(_col(ts)) / MICROS_PER_DAY).cast("int")
    return F.date_from_unix_date(days)


def utc_day_of_month(ts) -> Column:
    """Day of month, 1-31, of the instant in UTC."""
    return F.dayofmonth(utc_date(ts))


def parse_observed(text) -> Column:
    """Parse a source time such as ``2026-03-04T10:02:00+01:00`` into an instant.

    Only whole seconds followed by ``Z`` or a ``+hh:mm``/``-hh:mm`` offset are
    accepted; anything else, and days or times that do not exist, give null.
    The shape check comes first because Spark's parser ignores letter case.
    """
    t = _col(text)
    return F.when(
        t.rlike(OBSERVED_PATTERN), F.try_to_timestamp(t, F.lit(OBSERVED_FORMAT))
    )


def micros_between(later, earlier) -> Column:
    """Elapsed microseconds from ``earlier`` to ``later``."""
    return F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))


def is_fresh(observed_at, as_of=None, max_age_s: int = FRESH_LIMIT_SECONDS) -> Column:
    """True when ``as_of`` minus ``observed_at`` is at most ``max_age_s`` seconds.

    The limit is inclusive and future source times count as fresh; a null
    source time gives null. ``as_of`` defaults to the processing time, as in a
    live run; replays pass the message time.
    """
    check = F.current_timestamp() if as_of is None else _col(as_of)
    return micros_between(check, observed_at) <= F.lit(max_age_s * MICROS_PER_SECOND)
