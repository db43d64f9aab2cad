"""Column-level helpers shared by the operators and plans."""

from starloom.functions.dates import date_parts, parse_date_text, week_start
from starloom.functions.numbers import parse_decimal_text

__all__ = [
    "date_parts",
    "parse_date_text",
    "week_start",
    "parse_decimal_text",
]
