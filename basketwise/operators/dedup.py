"""Top-1 per key, first-row deduplication, duplicate groups and neighbour
conflicts.

Several results keep "the first row" of a group.
Spark keeps no row order, so every operator here takes an explicit order and
completes it with the remaining columns, which makes results deterministic
and independent of partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ordered(columns: Sequence[str | Column], descending: Sequence[str] = ()) -> list[Column]:
    """Ascending, nulls-last sort expressions (descending for the named)."""
    out = []
    for c in columns:
        if isinstance(c, Column):
            out.append(c)
        elif c in descending:
            out.append(F.col(c).desc_nulls_last())
        else:
            out.append(F.col(c).asc_nulls_last())
    return out


def complete_order(df: DataFrame, keys: Sequence[str], first: Sequence[str]) -> list[str]:
    """``first`` followed by every other non-key column, in table order."""
    used = set(keys) | set(first)
    return list(first) + [c for c in df.columns if c not in used]


def latest_per_key(
    df: DataFrame,
    key: str | Sequence[str],
    time_col: str,
    ties: Sequence[str] = (),
) -> DataFrame:
    """One row per key: the greatest ``time_col``, ties broken by ``ties``
    ascending.  Rows with a null time are ignored, so a key whose times are
    all null disappears.

    ``row_number() == 1`` lets Spark insert a partial group limit before the
    shuffle, so each task sends at most one row per key."""
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(F.col(time_col).desc(), *ordered(ties))
    return (
        df.where(F.col(time_col).isNotNull())
        .withColumn("__rn", F.row_number().over(w))
        .where(F.col("__rn") == 1)
        .drop("__rn")
    )


def distinct_keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys`` (null is a value), keeping the first row by
    ``order`` and then all other columns, ascending with nulls last."""
    w = Window.partitionBy(*keys).orderBy(*ordered(complete_order(df, keys, order)))
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def duplicate_groups(df: DataFrame, key: str, skip_blank: bool = True) -> DataFrame:
    """Rows whose ``key`` occurs more than once; null keys, and blank ones
    with ``skip_blank``, are left out."""
    kept = df.where(F.col(key).isNotNull())
    if skip_blank:
        kept = kept.where(F.col(key) != "")
    counts = kept.groupBy(key).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > 1).drop("__n")
    return kept.join(counts, key, "left_semi")


def adjacent_conflicts(df: DataFrame, group: str, flag: str, order: Sequence[str]) -> DataFrame:
    """Rows whose neighbour in sort order has the same ``group`` value and a
    different, non-null ``flag``.

    Rows are sorted by ``group`` then ``order`` then every other column
    (ascending, nulls last).  Only neighbours count: flags 0, 0, 1 keep the
    last two rows, 0, null, 1 keep none.  Neighbours of the global sort with
    the same group value are exactly the neighbours within that group.

    One group value may hold a large share of all rows (a blank description
    does), so no window is partitioned by ``group`` alone.  The rows of a
    group are cut into blocks by the first ``order`` column: neighbours
    inside a block come from a window over ``(group, block)``, and the two
    edges of each block are matched with the adjacent blocks' edges in a
    window over one row per block.  Row-level work is spread over all
    ``(group, block)`` keys; only the per-block edge table is windowed by
    ``group``."""
    block = order[0]
    inner = complete_order(df, [group, block], order[1:])
    rows = df.where(F.col(group).isNotNull())
    w = Window.partitionBy(group, block).orderBy(*ordered(inner))
    rows = rows.withColumns(
        {
            "__prev": F.lag(flag).over(w),
            "__next": F.lead(flag).over(w),
            "__first": F.lag(F.lit(1)).over(w).isNull(),
            "__last": F.lead(F.lit(1)).over(w).isNull(),
        }
    )
    edges = rows.groupBy(F.col(group).alias("__g"), F.col(block).alias("__b")).agg(
        F.max(F.when(F.col("__first"), F.col(flag))).alias("__head"),
        F.max(F.when(F.col("__last"), F.col(flag))).alias("__tail"),
    )
    wb = Window.partitionBy("__g").orderBy(F.col("__b").asc_nulls_last())
    edges = edges.select(
        "__g",
        "__b",
        F.lag("__tail").over(wb).alias("__before"),
        F.lead("__head").over(wb).alias("__after"),
    )
    joined = rows.join(edges, F.col(group).eqNullSafe(F.col("__g")) & F.col(block).eqNullSafe(F.col("__b")), "inner")
    prev_f = F.when(F.col("__first"), F.col("__before")).otherwise(F.col("__prev"))
    next_f = F.when(F.col("__last"), F.col("__after")).otherwise(F.col("__next"))
    f = F.col(flag)
    keep = (prev_f.isNotNull() & f.isNotNull() & (prev_f != f)) | (next_f.isNotNull() & f.isNotNull() & (next_f != f))
    return joined.where(keep).select(*df.columns)


def group_conflicts(df: DataFrame, group: str, flag: str, low=0, high=1) -> DataFrame:
    """Every row whose ``group`` value carries both ``low`` and ``high`` flags
    somewhere; null flags are ignored for the test but such rows are kept."""
    kept = df.where(F.col(group).isNotNull())
    mixed = (
        kept.groupBy(group)
        .agg(
            F.max(F.when(F.col(flag) == low, 1)).alias("__lo"),
            F.max(F.when(F.col(flag) == high, 1)).alias("__hi"),
        )
        .where(F.col("__lo").isNotNull() & F.col("__hi").isNotNull())
        .select(group)
    )
    return kept.join(mixed, group, "left_semi")
