"""Calendar helpers that never depend on the session time zone.

All event times are TIMESTAMP_NTZ or DATE, so month and hour arithmetic is
done on wall-clock values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hours are counted from the first instant Spark can represent, so every
# difference is non-negative and truncation equals flooring.
_FIRST_HOUR = "TIMESTAMP_NTZ'0001-01-01 00:00:00'"


def month_start(c: Column) -> Column:
    """Day 1 of the calendar month of a DATE or TIMESTAMP_NTZ, as DATE."""
    return F.trunc(c, "MM")


def month_number(c: Column) -> Column:
    """Months since year 0, so that differences count calendar months."""
    return F.year(c) * 12 + F.month(c)


def months_between_calendar(earlier: Column, later: Column) -> Column:
    """Whole calendar months from the month of ``earlier`` to that of ``later``."""
    return month_number(later) - month_number(earlier)


def hour_index(ts: Column) -> Column:
    """Number of the wall-clock hour a timestamp falls in."""
    return F.timestamp_diff("HOUR", F.expr(_FIRST_HOUR), ts)


def hour_boundaries_crossed(start: Column, end: Column) -> Column:
    """Hour boundaries crossed from ``start`` to ``end`` (10:59 to 11:01 is 1).

    Both values are truncated to the hour before subtracting, which is how the
    warehouse ``DATEDIFF(hour, a, b)`` counts.  Negative when start
    is later than end.
    """
    return hour_index(end) - hour_index(start)
