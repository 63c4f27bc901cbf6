"""Helpers for parsing the bank's date codes and classifying dates into periods."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two-digit years at or above the pivot map to the 1900s, and those below it to the 2000s.
CENTURY_PIVOT = 69

# Patterns for valid yymmdd dates. From 1969 to 2068 every fourth year is a leap year.
_VALID_DATE_PATTERNS = (
    "[0-9]{2}(?:0[1-9]|1[0-2])(?:0[1-9]|1[0-9]|2[0-8])",  # days 1 to 28 of any month
    "[0-9]{2}(?:0[13-9]|1[0-2])(?:29|30)",  # days 29 and 30 outside February
    "[0-9]{2}(?:0[13578]|1[02])31",  # day 31 of 31-day months
    "(?:[02468][048]|[13579][26])0229",  # leap days
)

# Computed dates outside this range become null.
EARLIEST_DATE = date(1900, 1, 1)
LATEST_DATE = date(9999, 12, 31)


def date_literal(day: date | None) -> Column:
    """Build a date literal without any time zone conversion."""
    return F.lit(day and day.isoformat()).cast("date")


def parse_date_code(code: Column) -> Column:
    """Parse a ``yymmdd`` date of exactly six ASCII digits; return null for anything else."""
    # Only the regex check can make the result null, so a null filter need not build the date.
    yymmdd = F.coalesce(code.try_cast("int"), F.lit(0))
    year = (yymmdd / 10000).cast("int")
    month = (yymmdd / 100).cast("int") % 100
    day = yymmdd % 100
    full_year = 1900 + CENTURY_PIVOT + F.pmod(year - CENTURY_PIVOT, F.lit(100))
    is_valid = code.rlike(rf"\A(?:{'|'.join(_VALID_DATE_PATTERNS)})\z")
    return F.when(is_valid, F.make_date(full_year, month, day))


def try_add_days(day: Column, days: Column) -> Column:
    """Add ``days`` to ``day``; return null if the result is outside the years 1900 to 9999."""
    epoch_day = F.unix_date(day).cast("long") + days
    in_range = epoch_day.between(
        F.unix_date(date_literal(EARLIEST_DATE)), F.unix_date(date_literal(LATEST_DATE))
    )
    return F.date_from_unix_date(F.when(in_range, epoch_day).cast("int"))


def is_past(day: Column | str, snapshot_date: date) -> Column:
    """Return whether ``day`` is strictly before the snapshot date, or null if ``day`` is null."""
    return (F.col(day) if isinstance(day, str) else day) < date_literal(snapshot_date)


def classify_period(day: Column | str, snapshot_date: date) -> Column:
    """Label a date 'past' if before the snapshot date, 'future' if on or after, 'undated' if null."""
    is_before_snapshot = is_past(day, snapshot_date)
    return (
        F.when(is_before_snapshot, "past")
        .when(~is_before_snapshot, "future")
        .otherwise("undated")
    )
