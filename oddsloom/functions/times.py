"""Date and timestamp functions. All use UTC, regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    replace,
    rlike,
    try_to_timestamp,
    unix_micros,
    when,
)

from oddsloom.functions.columns import ColumnOrName, as_column

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

_TIMESTAMP_PATTERN = r"\A *+\d\d:\d\d:\d\d ++\d\d? ++[A-Za-z]{3} ++\d{4} *+\z"
_DASHED_DATE_PATTERN = r"\A\d{4}-\d\d?-\d\d?\z"
_ISO_DATE_PATTERN = r"\A\d{4}-\d\d-\d\d\z"
_COMPACT_DATE_PATTERN = r"\A(\d{4})(\d\d)(\d\d)\z"


def parse_stamp(text: ColumnOrName) -> Column:
    """A time-first UTC stamp such as ``09:05:01 3 Sep 2025``. Extra spaces and the month's case do not matter."""
    compact = concat(replace(text, lit(" ")), lit("Z"))
    return when(
        rlike(text, lit(_TIMESTAMP_PATTERN)),
        try_to_timestamp(compact, lit("HH:mm:ssdMMMyyyyX")),
    )


def parse_date(text: ColumnOrName) -> Column:
    """Parse a date formatted as ``2025-09-03``, ``2025-9-3`` or ``20250903``."""
    dashed = regexp_replace(text, _COMPACT_DATE_PATTERN, "$1-$2-$3")
    return regexp_extract(dashed, _DASHED_DATE_PATTERN, 0).try_cast("date")


def is_iso_date(text: ColumnOrName) -> Column:
    """Check whether the text is a valid date in strict ``yyyy-MM-dd`` format."""
    return (
        rlike(text, lit(_ISO_DATE_PATTERN))
        & as_column(text).try_cast("date").isNotNull()
    )


def _floor_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend - pmod(dividend, divisor), lit(divisor))


def period_number(instant: ColumnOrName, period_micros: int) -> Column:
    """Return the index of the fixed-length period containing the timestamp, counted from the Unix epoch."""
    return _floor_divide(unix_micros(instant), period_micros)


def utc_day(instant: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(instant, MICROS_PER_DAY).cast("int"))


def periods_between(
    start: ColumnOrName, end: ColumnOrName, period_micros: int
) -> Column:
    """Return the number of fixed-length periods between two timestamps, rounded down."""
    return _floor_divide(unix_micros(end) - unix_micros(start), period_micros)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of seconds from ``start`` to ``end``, rounded down."""
    return periods_between(start, end, MICROS_PER_SECOND)
