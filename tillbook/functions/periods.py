"""Date, month and quarter helpers. Months are represented as `yyyyMM` strings.

Timestamps are cast to dates before formatting so that the session time zone cannot shift them.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import ceil, concat, date_format, lit, substring, try_to_date


def month_of(time: Column) -> Column:
    """Return the `yyyyMM` month of a local timestamp or date."""
    return date_format(time.cast("date"), "yyyyMM")


def format_report_date(time: Column) -> Column:
    """Format a local timestamp as a `dd/MM/yyyy` report date."""
    return date_format(time.cast("date"), "dd/MM/yyyy")


def parse_report_date(text: Column) -> Column:
    """Parse a `dd/MM/yyyy` report date."""
    return try_to_date(text, "dd/MM/yyyy")


def to_month_index(month: Column) -> Column:
    """Return the number of months since year 0, so that subtracting indexes gives calendar months."""
    return (
        substring(month, 1, 4).cast("int") * 12 + substring(month, 5, 2).cast("int") - 1
    )


def month_to_quarter(month: Column) -> Column:
    """Convert a month to its calendar quarter, e.g. `2025Q3`."""
    quarter = ceil(substring(month, 5, 2).cast("int") / 3)
    return concat(substring(month, 1, 4), lit("Q"), quarter.cast("string"))


def checked_month(month: str) -> str:
    """Return `month` unchanged, or raise `ValueError` if it is not in `yyyyMM` format."""
    if not re.fullmatch(r"[0-9]{4}(0[1-9]|1[0-2])", month):
        raise ValueError(f"a month is written yyyyMM, not {month!r}")
    return month


def month_range(start_month: str, end_month: str) -> list[str]:
    """Return all months from `start_month` to `end_month`, inclusive."""
    start, end = (
        int(month[:4]) * 12 + int(month[4:]) - 1
        for month in map(checked_month, (start_month, end_month))
    )
    if start > end:
        raise ValueError(f"{start_month} is after {end_month}")
    return [f"{index // 12:04d}{index % 12 + 1:02d}" for index in range(start, end + 1)]
