"""Arithmetic on ``timestamp_ntz`` values that is independent of the session time zone.

Spark's ``date_trunc`` and ``unix_micros`` convert through the session time zone, which shifts timestamps
that fall in a daylight-saving gap. These helpers use microseconds since the Unix epoch instead.
"""

import operator
from collections.abc import Collection
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

# Sentinel bounds in epoch microseconds: beyond any real timestamp, with headroom to avoid overflow.
MIN_TIME_MICROS = -(2**62)
MAX_TIME_MICROS = 2**62

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def timedelta_to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def timestamp_literal(value: object) -> Column:
    """Create a ``timestamp_ntz`` literal from a date, a naive datetime or an ISO string."""
    return F.lit(str(value)).cast("timestamp_ntz")


def to_epoch_micros(timestamp: Column | str) -> Column:
    """Convert a ``timestamp_ntz`` to microseconds since the Unix epoch."""
    return F.call_function(
        "div", as_column(timestamp) - F.expr(_EPOCH), F.expr(_MICROSECOND)
    )


def from_epoch_micros(epoch_micros: Column | str) -> Column:
    """Convert microseconds since the Unix epoch to a ``timestamp_ntz``."""
    return F.expr(_EPOCH) + F.expr(_MICROSECOND) * as_column(epoch_micros)


def time_bucket_index(epoch_micros: Column | str, width: timedelta) -> Column:
    """Return the index of the time bucket containing ``epoch_micros``; bucket 0 starts at the epoch."""
    epoch_micros = as_column(epoch_micros)
    width_micros = F.lit(timedelta_to_micros(width))
    return F.call_function(
        "div", epoch_micros - F.pmod(epoch_micros, width_micros), width_micros
    )


def time_bucket_start(bucket_index: Column | str, width: timedelta) -> Column:
    """Return the start timestamp of the time bucket with the given index."""
    return from_epoch_micros(
        as_column(bucket_index).cast("long") * timedelta_to_micros(width)
    )


def truncate_to_date(timestamp: Column | str) -> Column:
    """Return the calendar date of a ``timestamp_ntz``."""
    return as_column(timestamp).cast("date")


def is_on_dates(timestamp_col: str, dates: Collection[date | None]) -> Column:
    """Build a filter for timestamps on any of ``dates`` that supports predicate pushdown; None matches null."""
    days = sorted(day for day in dates if day)
    timestamp = F.col(timestamp_col)
    predicates = [timestamp.isNull()] if None in dates else []
    if days:
        in_range = (timestamp >= timestamp_literal(days[0])) & (
            timestamp < timestamp_literal(days[-1] + DAY)
        )
        date_literals = ", ".join(f"DATE '{day}'" for day in days)
        predicates.append(
            in_range & F.expr(f"CAST(`{timestamp_col}` AS date) IN ({date_literals})")
        )
    return reduce(operator.or_, predicates, F.lit(False))


def truncate_to_week(timestamp: Column | str) -> Column:
    """Truncate a date or timestamp to the Monday of its week."""
    return F.trunc(truncate_to_date(timestamp), "week")


def truncate_to_month(timestamp: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(truncate_to_date(timestamp), "month")


def to_timestamp_ltz(timestamp: Column | str) -> Column:
    """Convert a UTC ``timestamp_ntz`` to ``timestamp_ltz``, which watermarks require."""
    return F.timestamp_micros(to_epoch_micros(timestamp))


def from_timestamp_ltz(timestamp: Column | str) -> Column:
    """Convert a ``timestamp_ltz`` to a ``timestamp_ntz`` in UTC."""
    return from_epoch_micros(F.unix_micros(timestamp))
