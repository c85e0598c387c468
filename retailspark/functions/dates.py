"""Date and time expressions for wall-clock timestamps, independent of the session time zone."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import cos, floor, sin, substring, trunc, weekday

from retailspark.functions.numeric import ColumnOrName, as_column
from retailspark.functions.rules import case_when, flag

# Inclusive hour range for each part of the day; all other hours map to "Night".
PARTS_OF_DAY = {
    "Morning": (5, 10),
    "Noon": (11, 13),
    "Afternoon": (14, 17),
    "Evening": (18, 21),
}

SECONDS_PER_DAY = 86_400


def to_calendar_date(timestamp: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(timestamp).cast("date")


def month_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return trunc(to_calendar_date(timestamp), "month")


def format_year_month(timestamp: ColumnOrName) -> Column:
    """Format a timestamp or date as 'yyyy-MM'."""
    return substring(to_calendar_date(timestamp).cast("string"), 1, len("yyyy-MM"))


def weekend_flag(timestamp: ColumnOrName) -> Column:
    """Return 1 for Saturday and Sunday, and 0 for weekdays and null timestamps."""
    return flag(weekday(to_calendar_date(timestamp)) >= 5)


def part_of_day(timestamp: ColumnOrName) -> Column:
    """Return the part-of-day label for a timestamp, or 'Unknown' if it is null."""
    hour = F.hour(timestamp)
    rules = [
        (hour.between(first_hour, last_hour), name)
        for name, (first_hour, last_hour) in PARTS_OF_DAY.items()
    ]
    return case_when((hour.isNull(), "Unknown"), *rules, otherwise="Night")


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed difference ``end - start`` in fractional minutes."""
    return _seconds_between(start, end).cast("double") / 60


def whole_days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of full 24-hour periods from ``start`` to a later ``end``."""
    return floor(floor(_seconds_between(start, end)) / SECONDS_PER_DAY).cast("int")


def cyclical_encoding(
    name: str, position: ColumnOrName, period: int
) -> dict[str, Column]:
    """Encode a cyclical feature as ``<name>_sin`` and ``<name>_cos``, so the cycle's end is adjacent to its start."""
    angle = as_column(position) * (2 * math.pi) / period
    return {f"{name}_sin": sin(angle), f"{name}_cos": cos(angle)}


def _seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")
