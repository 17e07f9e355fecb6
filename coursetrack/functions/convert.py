"""Strict text-to-type conversion used by the loaders.

Every converter returns NULL when the text does not have the required form,
so a loader can tell a failed field (text present, value NULL) from an
absent one (text NULL).  ANSI mode stays on: only ``try_`` casts are used.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer is an optional minus sign and ASCII digits, nothing else.
INTEGER_TEXT = r"\A-?[0-9]+\z"
# A date is four-digit year, two-digit month and two-digit day.
DATE_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Epoch milliseconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59.999.
MIN_EPOCH_MS = -62135596800000
MAX_EPOCH_MS = 253402300799999

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def to_long(text: Column) -> Column:
    """64-bit integer, or NULL when the text is not an in-range integer."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def to_int(text: Column) -> Column:
    """32-bit integer, or NULL when the text is not an in-range integer."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def millis_to_timestamp(ms: Column) -> Column:
    """Epoch milliseconds to TIMESTAMP_NTZ, independent of the session time zone.

    Values outside years 1 to 9999 give NULL.
    """
    return F.when(
        ms.between(MIN_EPOCH_MS, MAX_EPOCH_MS),
        F.timestamp_add("MILLISECOND", ms, F.expr(EPOCH_NTZ)),
    )


def timestamp_to_millis(ts: Column) -> Column:
    """TIMESTAMP_NTZ to epoch milliseconds (inverse of ``millis_to_timestamp``)."""
    return F.timestamp_diff("MILLISECOND", F.expr(EPOCH_NTZ), ts)


def to_epoch_timestamp(text: Column) -> Column:
    """Epoch-millisecond text to TIMESTAMP_NTZ, NULL when malformed or out of range."""
    return millis_to_timestamp(to_long(text))


def to_date(text: Column) -> Column:
    """Strict ``YYYY-MM-DD`` text naming a real date, else NULL."""
    return F.when(text.rlike(DATE_TEXT), F.try_to_date(text, "yyyy-MM-dd"))
