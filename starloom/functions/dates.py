"""Date helpers: splitting dates into parts and strict parsing of date text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two accepted spellings of a calendar date: four-digit year, two-digit month
# and day, separated by dashes or by slashes (the separator may not be mixed).
DATE_TEXT_FORMATS = {
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$": "yyyy-MM-dd",
    r"^[0-9]{4}/[0-9]{2}/[0-9]{2}$": "yyyy/MM/dd",
}


def date_parts(date_col: str | Column, prefix: str = "") -> list[Column]:
    """Year, month and day of month of a date or timestamp column, as ints."""
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return [
        F.year(c).alias(f"{prefix}year"),
        F.month(c).alias(f"{prefix}month"),
        F.dayofmonth(c).alias(f"{prefix}day"),
    ]


def parse_date_text(text: str | Column) -> Column:
    """Parse date text written exactly in one of ``DATE_TEXT_FORMATS``.

    Anything else, including surrounding spaces, another pattern or a date that does
    not exist (2026/02/30), gives null instead of failing the query.
    """
    c = F.col(text) if isinstance(text, str) else text
    out = F.lit(None).cast("date")
    for pattern, fmt in DATE_TEXT_FORMATS.items():
        out = F.when(c.rlike(pattern), F.try_to_date(c, fmt)).otherwise(out)
    return out


def week_start(date_col: str | Column) -> Column:
    """The Monday on or before a date (weeks run Monday to Sunday)."""
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.date_trunc("week", c).cast("date")
