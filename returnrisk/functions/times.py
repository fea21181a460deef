"""Arithmetic on ``timestamp_ntz`` values, in integer microseconds.

Everything is built on timestamp subtraction. ``unix_micros`` and ``timestampdiff`` convert
through the session time zone first, which would shift return timestamps at a DST transition.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from returnrisk.functions.numbers import ColumnOrName, as_column

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = datetime(1970, 1, 1)


def timestamp_literal(time: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal; plain ``lit`` would apply the system time zone."""
    return F.lit(time.isoformat(sep=" ")).cast("timestamp_ntz")


def date_literal(day: date) -> Column:
    return F.lit(day.isoformat()).cast("date")


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    seconds = (as_column(end) - as_column(start)).cast("decimal(18,6)")
    return (seconds * SECOND).cast("bigint")


def epoch_micros(time: ColumnOrName) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch, for use as a window sort key."""
    return micros_between(timestamp_literal(_EPOCH), time)


def elapsed(start: ColumnOrName, end: ColumnOrName, unit: int = DAY) -> Column:
    """Return the fractional seconds, minutes, hours or days from ``start`` to ``end``."""
    return micros_between(start, end) / unit


def as_date(time: ColumnOrName) -> Column:
    return as_column(time).cast("date")


def month_start(time: ColumnOrName) -> Column:
    return F.trunc(as_date(time), "month")
