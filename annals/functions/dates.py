"""Run dates and validity intervals.

A version is valid from ``eff_dt`` to ``exp_dt``, inclusive. The current version ends on the
sentinel date ``OPEN_END``.
"""

import re
from collections.abc import Iterable
from contextlib import suppress
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, regexp_replace

OPEN_END = date(2099, 12, 31)

# A run date as yyyyMMdd, from 1900 until the day before OPEN_END. Groups: year, month and day.
RUN_DATE_PATTERN = "(?!20991231)((?:19|20)[0-9]{2})([0-9]{2})([0-9]{2})"


def day_before(day: date) -> date:
    """Return the previous day, which is the expiry date of versions closed by a run on ``day``."""
    return day - timedelta(days=1)


def quarter_ends(start_date: date, end_date: date) -> list[date]:
    """Return the calendar quarter-end dates from ``start_date`` to ``end_date``, inclusive."""
    years = range(start_date.year, end_date.year + 2)
    candidates = (
        day_before(date(year, month, 1)) for year in years for month in (1, 4, 7, 10)
    )
    return [day for day in candidates if start_date <= day <= end_date]


def try_parse_run_date(
    text: str | None, pattern: str = RUN_DATE_PATTERN
) -> date | None:
    """Parse a run date, or return None. ``pattern`` may embed ``RUN_DATE_PATTERN`` in more text."""
    if match := re.fullmatch(pattern, text or ""):
        with suppress(ValueError):
            return date(*map(int, match.groups()))
    return None


def parse_run_date(text: str) -> date:
    """Parse a yyyyMMdd run date strictly, without trimming or rolling over invalid dates."""
    day = try_parse_run_date(text)
    if day is None:
        raise ValueError(
            f"{text!r} is no run date: expected yyyyMMdd from 19000101 to 20991230"
        )
    return day


def to_run_date(text: Column, pattern: str = RUN_DATE_PATTERN) -> Column:
    """Parse a string column like ``try_parse_run_date``, returning null for invalid values."""
    # Non-matching text leaves the groups empty, and the resulting "--" casts to null.
    return regexp_replace(text, rf"(?s)^(?:{pattern}\z|.*)", "$1-$2-$3").try_cast(
        "date"
    )


def date_array(dates: Iterable[date]) -> Column:
    """Build an array literal that is typed as ``ARRAY<DATE>`` even when empty."""
    literals = ", ".join(f"DATE'{day.isoformat()}'" for day in dates)
    return expr(f"CAST(array({literals}) AS ARRAY<DATE>)")


def start_of_day(day: date) -> Column:
    """Return midnight at the start of ``day`` as a timestamp without a time zone."""
    return expr(f"TIMESTAMP_NTZ'{day.isoformat()}'")


def is_open() -> Column:
    """Check whether a version is current, i.e. its ``exp_dt`` is ``OPEN_END``."""
    return col("exp_dt") == OPEN_END


def is_inverted() -> Column:
    """Check whether a version ends before it starts, making its validity interval empty."""
    return expr("eff_dt > exp_dt")


def overlaps_period(start_date: date, end_date: date) -> Column:
    """Check whether a version starts by ``end_date`` and ends on or after ``start_date``."""
    return (col("eff_dt") <= end_date) & (col("exp_dt") >= start_date)


def covers(day: date) -> Column:
    """Check whether a version is valid on ``day``."""
    return overlaps_period(day, day)
