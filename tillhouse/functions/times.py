"""Parsing and arithmetic for timezone-naive timestamps, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_part,
    hour,
    lit,
    make_dt_interval,
    raise_error,
    to_timestamp_ntz,
    trunc,
    try_to_timestamp,
    when,
)

from tillhouse.functions.columns import ColumnOrName, as_column
from tillhouse.schemas import TIMESTAMP_TYPE

# A cast alone would also accept a bare year, surrounding whitespace or a time zone suffix.
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d(?: \d\d:\d\d:\d\d)?\z"

_SECONDS_PER_DAY = 24 * 60 * 60


def parse_timestamp(
    column: ColumnOrName, strict: bool = False, pattern: str | None = None
) -> Column:
    """Parse with ``pattern``, or by default as ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-dd``.

    Dates parse as midnight. Invalid timestamps become null, or fail the job when ``strict``.
    """
    text = as_column(column)
    if pattern is None:
        parsed = when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast(TIMESTAMP_TYPE))
    else:
        is_valid = try_to_timestamp(text, lit(pattern)).isNotNull()
        parsed = when(is_valid, to_timestamp_ntz(text, lit(pattern)))
    if not strict:
        return parsed
    parse_error = raise_error(concat(lit("Not a time: "), text))
    return when(text.isNotNull(), coalesce(parsed, parse_error))


def day_of(column: ColumnOrName) -> Column:
    """Return the date part of a timestamp."""
    return as_column(column).cast("date")


def truncate_to_month(column: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(day_of(column), "month")


def truncate_to_hour(column: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour. ``date_trunc`` would shift hours that fall in a DST gap."""
    return day_of(column).cast(TIMESTAMP_TYPE) + make_dt_interval(hours=hour(column))


def elapsed_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the 24-hour days from ``start`` to ``end``, floored so that minus one hour is -1."""
    interval = as_column(end) - as_column(start)
    truncated_days = date_part(lit("DAY"), interval)
    return truncated_days - (interval < make_dt_interval(truncated_days)).cast("bigint")


def fractional_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the duration from ``start`` to ``end`` in 24-hour days, without rounding."""
    seconds = (as_column(end) - as_column(start)).cast("decimal(18,6)")
    return seconds.cast("double") / _SECONDS_PER_DAY
