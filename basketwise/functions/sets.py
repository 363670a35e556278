"""Membership and key expressions with explicit missing-value rules:
membership tests never return null, exclusion keeps missing values."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def in_values(c: Column | str, values: Iterable) -> Column:
    """True when the value is in the list, False otherwise (also for null)."""
    return F.coalesce(_col(c).isin(list(values)), F.lit(False))


def not_in_values(c: Column | str, values: Iterable) -> Column:
    """Keep-predicate of an exclusion list: a null value is kept."""
    return ~in_values(c, values)


def recode_values(c: Column | str, old: Iterable[str], new: str) -> Column:
    """Replace any of ``old`` by ``new``; other values (and null) unchanged."""
    col = _col(c)
    return F.when(in_values(col, old), F.lit(new)).otherwise(col)


def concat_key(*cols: Column | str, sep: str = " ", missing: str = "NA") -> Column:
    """Join values with ``sep``, writing a missing value as ``missing``."""
    return F.concat_ws(sep, *[F.coalesce(_col(c).cast("string"), F.lit(missing)) for c in cols])
