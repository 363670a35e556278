"""Joins with the panel data's key rules.

* Missing keys match each other (``eqNullSafe``), which still plans as a
  hash or sort-merge equi-join.
* A side is broadcast only after its size has been measured
  (``broadcast_if``); otherwise Spark's own strategy applies (sort-merge with
  adaptive skew splitting), so a large dimension never overwhelms executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest row count of a dimension that the jobs broadcast explicitly.  The
# broadcast dimensions are narrow (a key and one or two values), so this is
# tens of megabytes at most.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if(df: DataFrame, small: bool) -> DataFrame:
    """Mark ``df`` for broadcast when its size check passed."""
    return F.broadcast(df) if small else df


def null_safe_condition(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]]) -> Column:
    cond = None
    for lk, rk in pairs:
        c = left[lk].eqNullSafe(right[rk])
        cond = c if cond is None else cond & c
    return cond


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    pairs: Sequence[tuple[str, str]],
    how: str = "inner",
) -> DataFrame:
    """Join on ``(left_key, right_key)`` pairs where null equals null.

    The output keeps the left key names and drops the right keys."""
    cond = null_safe_condition(left, right, pairs)
    joined = left.join(right, cond, how)
    for _, rk in pairs:
        joined = joined.drop(right[rk])
    return joined


def membership_flag(df: DataFrame, key: str, keys: DataFrame, key_in_keys: str, flag: str, small: bool) -> DataFrame:
    """Add a boolean column: does ``df[key]`` occur in ``keys[key_in_keys]``?

    Joins to the distinct keys, so rows are never multiplied; null never
    occurs (a null key gives False)."""
    marks = keys.select(F.col(key_in_keys).alias("__member_key")).where(F.col("__member_key").isNotNull()).distinct()
    marks = marks.withColumn("__member", F.lit(True))
    out = df.join(broadcast_if(marks, small), df[key] == marks["__member_key"], "left")
    return out.withColumn(flag, F.coalesce(F.col("__member"), F.lit(False))).drop("__member_key", "__member")


# Levels of the product hierarchy: (column on a purchase line, code_level in
# the code lookups, output name stem).
HIERARCHY_LEVELS: tuple[tuple[str, str, str], ...] = (
    ("area", "area", "area"),
    ("market", "market", "market"),
    ("mktsector", "sector", "sector"),
    ("submkt", "submarket", "submarket"),
    ("extended", "extended", "extended"),
)


def level_lookup(codes: DataFrame, code_level: str, name_col: str) -> DataFrame:
    """Distinct ``(code, trimmed name)`` pairs of one hierarchy level."""
    return codes.where(F.col("code_level") == code_level).select(
        F.col("code").alias(f"__{name_col}_code"), F.trim(F.col("name")).alias(name_col)
    ).distinct()


def decode_codes(
    df: DataFrame,
    codes: DataFrame,
    levels: Sequence[tuple[str, str, str]] = HIERARCHY_LEVELS,
    small: bool = True,
) -> DataFrame:
    """Attach ``<stem>_name`` for each hierarchy code column.

    Left joins to each level's lookup: an unknown or null code gives a null
    name, a code listed under two names gives a row for each.  The lookups
    are small fixed tables; with ``small`` they are broadcast, so decoding
    adds no shuffle."""
    out = df
    for column, code_level, stem in levels:
        name_col = f"{stem}_name"
        lookup = broadcast_if(level_lookup(codes, code_level, name_col), small)
        out = out.join(lookup, out[column] == lookup[f"__{name_col}_code"], "left").drop(f"__{name_col}_code")
    return out
