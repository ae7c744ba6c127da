"""Calendar arithmetic in UTC that does not depend on the session's time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    timestamp_micros,
    trunc,
    unix_micros,
    unix_seconds,
)

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000


def to_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def to_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(to_day(timestamp), "month")


def start_of_day(day: date) -> Column:
    """Return the timestamp of midnight UTC on ``day``."""
    return expr(f"TIMESTAMP '{day}T00:00:00Z'")


def start_of_next_month(month: date) -> date:
    """Return the first day of the following month."""
    return date(month.year + month.month // 12, month.month % 12 + 1, 1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact duration from ``start`` to ``end`` in microseconds."""
    return unix_micros(end) - unix_micros(start)


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the duration from ``start`` to ``end``, rounded down to whole seconds."""
    return unix_seconds(timestamp_micros(micros_between(start, end)))
