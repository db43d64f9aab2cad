"""Strict parsing of decimal numbers delivered as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed integer, or a decimal with a point and one or two
# fractional digits. \z, unlike $, allows no line break after it.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]{1,2})?\z"


def parse_decimal_text(text: str | Column, precision: int = 18, scale: int = 2) -> Column:
    """Decimal value of text after trimming spaces; null when the text is not a number
    of that shape or does not fit ``decimal(precision, scale)``."""
    c = F.col(text) if isinstance(text, str) else text
    trimmed = F.trim(c)
    return F.when(
        trimmed.rlike(DECIMAL_TEXT), trimmed.try_cast(f"decimal({precision},{scale})")
    )
