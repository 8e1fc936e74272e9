"""Time expressions.

All timestamps are ``timestamp_ntz`` holding wall time.  Every expression here is
a built-in Spark expression, so none depends on the session time zone and all
stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
NANOS_PER_DAY = 86_400 * 1_000_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_timestamp(date, time_of_day_ns) -> Column:
    """Date plus nanoseconds since midnight, truncated to microseconds, as wall time.

    Null if either part is null.
    """
    day = _col(date).cast("timestamp_ntz")
    # Integer division truncates toward zero and stays exact for every bigint.
    micros = F.call_function("div", _col(time_of_day_ns).cast("long"), F.lit(1000))
    return F.timestamp_add("MICROSECOND", micros, day)


_UTC_NAMES = {"UTC", "Etc/UTC", "GMT", "Etc/GMT", "Z", "+00:00", "UTC+00:00"}


def _session_is_utc() -> bool:
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    return spark is not None and spark.conf.get("spark.sql.session.timeZone", "") in _UTC_NAMES


def convert_zone(ts, source: str = "Europe/Oslo", target: str = "UTC") -> Column:
    """Read wall time ``ts`` in ``source`` and express it as wall time in ``target``.

    A local time inside a spring-forward gap moves forward by the gap; an
    ambiguous autumn time takes the earlier instant.  Toward UTC in a UTC
    session this uses ``to_utc_timestamp`` (the same rules, about twice as fast);
    otherwise ``convert_timezone``, which does not depend on the session zone.
    """
    if target in _UTC_NAMES and _session_is_utc():
        return F.to_utc_timestamp(_col(ts).cast("timestamp"), source).cast("timestamp_ntz")
    return F.convert_timezone(F.lit(source), F.lit(target), _col(ts))


def utc_from_local(date, time_of_day_ns, source: str = "Europe/Oslo", target: str = "UTC") -> Column:
    return convert_zone(local_timestamp(date, time_of_day_ns), source, target)


def _interval_micros(interval: Column) -> Column:
    return (interval.cast("interval second").cast("decimal(38,6)") * F.lit(MICROS_PER_SECOND)).cast("long")


def epoch_micros(ts) -> Column:
    """Microseconds since 1970-01-01 of a ``timestamp_ntz`` (a bigint).

    Taken from the difference interval: ``timestampdiff`` on ``timestamp_ntz``
    consults the session time zone, the subtraction does not.
    """
    return _interval_micros(_col(ts) - _epoch())


def from_epoch_micros(micros) -> Column:
    return F.timestamp_add("MICROSECOND", _col(micros).cast("long"), _epoch())


def micros_between(start, end) -> Column:
    """``end - start`` in microseconds, independent of the session time zone."""
    return _interval_micros(_col(end) - _col(start))


def seconds_between(start, end) -> Column:
    return micros_between(start, end) / F.lit(MICROS_PER_SECOND)


def add_minutes(ts, minutes) -> Column:
    m = minutes if isinstance(minutes, Column) else F.lit(minutes)
    return F.timestamp_add("MINUTE", m.cast("long"), _col(ts))


def add_seconds(ts, seconds) -> Column:
    s = seconds if isinstance(seconds, Column) else F.lit(seconds)
    return F.timestamp_add("SECOND", s.cast("long"), _col(ts))


def truncate_to_hour(ts) -> Column:
    m = epoch_micros(ts)
    return from_epoch_micros(m - F.pmod(m, F.lit(MICROS_PER_HOUR)))


def hour_bucket(ts, hours: int = 1) -> Column:
    """Index of the ``hours``-wide bucket since the epoch that holds ``ts``."""
    return F.floor(epoch_micros(ts) / F.lit(MICROS_PER_HOUR * hours)).cast("long")


def utc_date(ts) -> Column:
    return F.to_date(_col(ts))


def month_start(ts_or_date) -> Column:
    return F.trunc(F.to_date(_col(ts_or_date)), "month")


def digits_to_long(text) -> Column:
    """A string of ASCII digits gives its value; null, other text or overflow gives null."""
    t = _col(text)
    return F.when(t.rlike(r"^[0-9]+\z"), t.try_cast("long"))
