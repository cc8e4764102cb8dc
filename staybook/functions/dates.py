"""Timestamp text to dates, and calendar-month helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_event_date(text: Column, pattern: str, strict: bool = True) -> Column:
    """Calendar date of a timestamp text in ``pattern``; null stays null.

    With ``strict`` any other text fails the job, independent of the session's
    ANSI setting; otherwise it gives null.  Text of another length than the
    pattern, such as one with fewer fraction digits, does not match.
    """
    size = len(pattern.replace("'", ""))
    parsed = F.when(F.length(text) == size, F.try_to_timestamp(text, F.lit(pattern)))
    day = parsed.cast("date")
    if not strict:
        return day
    return F.when(
        text.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"timestamp text does not match {pattern}: "), text)),
    ).otherwise(day)


def month_start(day: Column) -> Column:
    """First day of the calendar month, as a date."""
    return F.trunc(day, "month")


def month_index(day: Column) -> Column:
    """12 * year + month: consecutive calendar months differ by exactly one."""
    return F.year(day) * 12 + F.month(day)
