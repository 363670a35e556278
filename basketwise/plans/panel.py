"""Household panel: cleaning, composition and churn between years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwise.sources.delimited import clean_panel
from basketwise.sources.tables import PanelTables


def panel_profile_of(panel: DataFrame) -> DataFrame:
    """Households and summed weight per (year, region, life stage) of the
    cleaned panel, exact repeats counted once."""
    rows = clean_panel(panel).distinct()
    has_id = F.col("panel_id").isNotNull()
    out = rows.groupBy("panel_year", "region", "life_stage").agg(
        F.count_distinct("panel_id").cast("bigint").alias("households"),
        F.coalesce(F.sum(F.when(has_id, F.col("weight"))), F.lit(0.0)).alias("weight"),
    )
    return out


def panel_churn_of(panel: DataFrame, first: int = 2022, second: int = 2023) -> DataFrame:
    """Households in both years, only the first (left) or only the second
    (joined); always three rows."""
    ids = panel.where(F.col("panel_id").isNotNull() & F.col("panel_year").isin(first, second))
    per_household = ids.groupBy("panel_id").agg(
        F.bool_or(F.col("panel_year") == first).alias("__a"), F.bool_or(F.col("panel_year") == second).alias("__b")
    )
    counts = per_household.agg(
        F.count_if(F.col("__a") & F.col("__b")).alias("both"),
        F.count_if(F.col("__a") & ~F.col("__b")).alias("left"),
        F.count_if(~F.col("__a") & F.col("__b")).alias("joined"),
    )
    out = counts.unpivot([], ["both", "left", "joined"], "status", "households")
    return out.select("status", F.col("households").cast("bigint"))


# Jobs ---------------------------------------------------------------------


def clean_panel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel with trimmed text and blank / NA values as missing."""
    return clean_panel(PanelTables(spark, data_dir).panel_households)


def panel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel composition per year by region and life stage."""
    return panel_profile_of(PanelTables(spark, data_dir).panel_households)


def panel_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Households that stayed, left or joined between 2022 and 2023."""
    return panel_churn_of(PanelTables(spark, data_dir).panel_households)
