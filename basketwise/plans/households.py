"""Which households report, for how long, and whom they can stand for.

Purchase lines are reduced to household and date first; what follows grows with
the panel and not with the deliveries.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketwise.functions.text import blank_to_null
from basketwise.operators.joins import broadcast_if
from basketwise.plans.common import linked_lines, panel_small
from basketwise.sources.tables import PanelTables

MAX_GAP = 28  # days
ACCURACY = 1e-8  # of reweighted totals, relative
MOST_ROUNDS = 20_000


def household_dates(t: PanelTables) -> DataFrame:
    """``(year, hhdnum, purchdate, lines)`` of panel households' dated lines."""
    dated = linked_lines(t, ("purchdate",)).where("purchdate is not null")
    return dated.groupBy("year", "hhdnum", "purchdate").agg(F.count(F.lit(1)).alias("lines"))


def spells(dates: DataFrame, max_gap: int = MAX_GAP) -> DataFrame:
    """Runs of a household's dates in which each comes at most ``max_gap`` days after
    the one before, from ``(hhdnum, purchdate, lines)``."""
    in_order = Window.partitionBy("hhdnum").orderBy("purchdate")
    gap = F.date_diff("purchdate", F.lag("purchdate").over(in_order))
    dates = dates.groupBy("hhdnum", "purchdate").agg(F.sum("lines").alias("lines")).withColumn("gap", gap)
    starts = F.coalesce(F.col("gap") > max_gap, F.lit(True))
    found = dates.withColumn("spell", F.sum(starts.cast("int")).over(in_order)).groupBy("hhdnum", "spell").agg(
        F.min("purchdate").alias("first_date"), F.max("purchdate").alias("last_date"), F.count(F.lit(1)).alias("purchase_days"),
        F.sum("lines").alias("lines"), F.min_by("gap", "purchdate").alias("gap_days"),
    )
    return found.drop("spell")


def household_reporting_spells(spark: SparkSession, data_dir: str, max_gap: int = MAX_GAP) -> DataFrame:
    """Spells in which a household reported purchases without a long break, and how
    many days it was silent before each."""
    return spells(household_dates(PanelTables(spark, data_dir)), max_gap)


def raked_factors(cells: pd.DataFrame) -> pd.DataFrame:
    """Adds ``factor`` to ``(region, life_stage, reported, total)`` cells, such that
    ``reported`` times the factor adds up to ``total`` in every region and every life
    stage; the factor is one of the region times one of the life stage.

    Rows and columns are scaled in turn (iterative proportional fitting).  Without a
    solution, as where nobody reports in a region, all factors are missing."""
    rows, columns = (pd.factorize(cells[c], use_na_sentinel=False)[0] for c in ("region", "life_stage"))
    reported = np.zeros((rows.max() + 1, columns.max() + 1))
    total = reported.copy()
    np.add.at(reported, (rows, columns), cells["reported"])
    np.add.at(total, (rows, columns), cells["total"])
    of_row, of_column = total.sum(1), total.sum(0)
    a, b = np.ones(len(of_row)), np.ones(len(of_column))
    solved = False
    if (reported.sum(1) > 0).all() and (reported.sum(0) > 0).all():
        for _ in range(MOST_ROUNDS):
            a = of_row / (reported @ b)
            b = of_column / (a @ reported)
            solved = bool((np.abs(a * (reported @ b) - of_row) <= ACCURACY * of_row).all())
            if solved:
                break
    return cells.assign(factor=a[rows] * b[columns] if solved else np.nan)


def reweighted(households: DataFrame) -> DataFrame:
    """``new_weight`` of the reporting ones among ``(panel_year, panel_id, region,
    life_stage, weight, reports)`` households, for the totals of all of them."""
    reported = F.sum(F.when(F.col("reports"), F.col("weight")).otherwise(0.0))
    cells = households.groupBy("panel_year", "region", "life_stage").agg(reported.alias("reported"), F.sum("weight").alias("total"))
    schema = "panel_year int, region string, life_stage string, reported double, total double, factor double"
    factors = cells.groupBy("panel_year").applyInPandas(raked_factors, schema)  # a row for each region and life stage
    factors = factors.select("panel_year", F.col("region").alias("__r"), F.col("life_stage").alias("__l"), F.nanvl("factor", F.lit(None)).alias("factor"))
    same = (F.col("region").eqNullSafe(F.col("__r"))) & (F.col("life_stage").eqNullSafe(F.col("__l")))
    found = households.where("reports").alias("h").join(factors.alias("f"), (F.col("h.panel_year") == F.col("f.panel_year")) & same)
    return found.select("h.panel_year", "panel_id", "weight", (F.col("weight") * F.col("factor")).alias("new_weight"))


def continuous_panel_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights that let the households with purchases in every quarter of a year stand
    for that year's whole panel by region and by life stage."""
    t = PanelTables(spark, data_dir)
    panel = t.panel_households.where("panel_id is not null").groupBy("panel_year", "panel_id").agg(
        F.min(blank_to_null("region")).alias("region"), F.min(blank_to_null("life_stage")).alias("life_stage"), F.min("weight").alias("weight")
    ).where("weight > 0")
    dates = household_dates(t).where(F.year("purchdate") == F.col("year"))
    steady = dates.groupBy("year", "hhdnum").agg(F.count_distinct(F.quarter("purchdate")).alias("quarters")).where("quarters = 4")
    marks = broadcast_if(steady.select("year", "hhdnum", F.lit(True).alias("reports")), panel_small(t))
    joined = panel.join(marks, (F.col("panel_year") == F.col("year")) & (F.col("panel_id") == F.col("hhdnum")), "left")
    return reweighted(joined.withColumn("reports", F.coalesce("reports", F.lit(False))).drop("year", "hhdnum"))
