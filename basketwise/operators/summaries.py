"""Count tables: frequencies, dense cross tables and flag shares."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketwise.functions.numeric import percent, round_half_even


def frequency_table(df: DataFrame, column: str, name: str = "n") -> DataFrame:
    """Rows per non-null value of ``column``."""
    return df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias(name))


def dense_crosstab(df: DataFrame, row: str, col: str, freq: str = "freq", pct: str = "pct") -> DataFrame:
    """Long form of the dense ``row`` × ``col`` count table.

    Rows and columns are the non-null values present; an empty cell is 0.
    ``pct`` is the cell as a whole-number percentage of its row, halves to
    even.  Everything comes from one count per cell that occurs; the column
    values present are few and reach each row as one list."""
    counts = df.where(F.col(row).isNotNull() & F.col(col).isNotNull()).groupBy(row, col).agg(F.count(F.lit(1)).alias("__n"))
    levels = counts.agg(F.collect_set(col)).scalar()
    rows = counts.groupBy(row).agg(
        F.map_from_entries(F.collect_list(F.struct(col, "__n"))).alias("__cells"), F.sum("__n").alias("__total")
    )
    cells = rows.select("*", F.explode(levels).alias(col))
    cells = cells.withColumn(freq, F.coalesce(F.try_element_at("__cells", F.col(col)), F.lit(0)).cast("bigint"))
    return cells.select(row, col, freq, round_half_even(percent(freq, "__total"), 0).alias(pct))


def flag_share_by(df: DataFrame, key: str, flag: str, name: str = "pct") -> DataFrame:
    """Per non-null ``key``: whole-number percentage of non-null flags that
    are 1, halves to even; null when the key has no non-null flag."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count_if(F.col(flag) == 1).alias("__hit"),
            F.count(flag).alias("__known"),
        )
        .select(F.col(key), round_half_even(percent("__hit", "__known"), 0).alias(name))
    )
