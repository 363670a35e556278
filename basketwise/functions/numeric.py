"""Patterns of numbers and dates in delivered text, and rounding expressions.

Text is converted only where its pattern matches, so other text gives null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percent(num: Column | str, den: Column | str) -> Column:
    """100 × num / den in doubles, null when den is 0 or null."""
    return F.try_divide(F.lit(100.0) * _col(num).cast("double"), _col(den).cast("double"))


def round_half_even(c: Column | str, digits: int = 0) -> Column:
    """Round to ``digits`` places with halves to even (12.5 → 12, 250 → 200
    at −2 digits), the rounding that statistical reports expect."""
    return F.bround(_col(c), digits)
