"""What changed in the HFSS spend share between the years, and how certain that is."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketwise.plans.classification import Inputs
from basketwise.plans.common import total, weighted_spend
from basketwise.plans.spend import flagged_spend, product_categories, spend_lines

YEARS = (2022, 2023)
RESAMPLES = 1000
SEED = 1
HOUSEHOLDS_AT_A_TIME = 2000


def with_total(rows: DataFrame, categories: DataFrame) -> DataFrame:
    """``rows`` with a ``category``: once for each of the product's, and once with null,
    which stands for all products."""
    joined = rows.join(categories, F.col("prodcode") == F.col("__cp")).drop("__cp")
    return joined.unionByName(rows.withColumn("category", F.lit(None).cast("string")))


# Reformulation -------------------------------------------------------------


def flag_periods(scores: DataFrame) -> DataFrame:
    """``(product, since, until, valid)``: the flag of a product from one period to the
    next.  The first also holds for the time before it; of equal periods, the first
    row of the file counts."""
    first = scores.where("period is not null").groupBy("product", "period").agg(F.min_by(F.struct("hfss"), "file_row").alias("row"))
    in_order = Window.partitionBy("product").orderBy("period")
    since = F.when(F.lag("period").over(in_order).isNotNull(), F.col("period")).otherwise(0)
    until = F.coalesce(F.lead("period").over(in_order), F.lit(999999))
    return first.select(F.col("product").alias("__vp"), since.alias("since"), until.alias("until"), F.col("row.hfss").alias("valid"))


def share_change_parts(products: DataFrame) -> DataFrame:
    """Split the change of the flagged share, from ``(category, prodcode, s1, f1, s2,
    f2)`` rows: spend and flagged spend of a product in both years."""
    s1, f1, s2, f2 = (F.col(c) for c in ("s1", "f1", "s2", "f2"))
    both = (s1 > 0) & (s2 > 0)
    h1, h2 = f1 / F.nullif(s1, F.lit(0.0)), f2 / F.nullif(s2, F.lit(0.0))

    def summed(value: Column, where: Column | None = None) -> Column:
        return total(value if where is None else F.when(where, value))

    sums = products.groupBy("category").agg(
        summed(s1).alias("t1"), summed(s2).alias("t2"), summed(f1).alias("g1"), summed(f2).alias("g2"),
        summed(s1 * (h2 - h1), both).alias("r1"), summed(s2 * (h2 - h1), both).alias("r2"),
        summed(s1 * (h1 + h2) / 2, both).alias("b1"), summed(s2 * (h1 + h2) / 2, both).alias("b2"),
        summed(s1, both).alias("c1"), summed(s2, both).alias("c2"),
        summed(f1, ~both).alias("o1"), summed(f2, ~both).alias("o2"), summed(s1, ~both).alias("q1"), summed(s2, ~both).alias("q2"),
    )
    sums = sums.withColumns({c: F.when((F.col("t1") > 0) & (F.col("t2") > 0), F.col(c)) for c in ("t1", "t2")})
    a, b = F.col("t1"), F.col("t2")
    share_1, share_2 = F.col("g1") / a, F.col("g2") / b
    middle = (share_1 + share_2) / 2
    parts = {
        f"share_{YEARS[0]}": share_1, f"share_{YEARS[1]}": share_2,
        "reformulated": (F.col("r1") / a + F.col("r2") / b) / 2,
        "switched": F.col("b2") / b - F.col("b1") / a - middle * (F.col("c2") / b - F.col("c1") / a),
        "range_change": (F.col("o2") - middle * F.col("q2")) / b - (F.col("o1") - middle * F.col("q1")) / a,
    }
    return sums.select("category", *[F.round(c, 8).alias(name) for name, c in parts.items()])


def reformulation_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Did the HFSS spend share change because products were reformulated, because
    baskets changed, or because the range of products did?

    Every purchase has the flag that was valid in its month, so a product's flag may
    change.  The three parts add up to the change of the share."""
    inputs = Inputs(spark, data_dir)
    month = (F.year("purchdate") * 100 + F.month("purchdate")).alias("month")
    lines = spend_lines(inputs.t, "purchdate").where(weighted_spend() > 0).where("purchdate is not null")
    monthly = lines.groupBy("year", "prodcode", month).agg(F.sum(weighted_spend()).alias("ws"))
    valid = flag_periods(inputs.t.npm_scores)
    in_force = (F.col("prodcode") == F.col("__vp")) & (F.col("month") >= F.col("since")) & (F.col("month") < F.col("until"))
    flagged = monthly.join(valid, in_force).where("valid is not null")
    sums = [
        total(F.when(F.col("year") == year, F.col("ws") * factor)).alias(f"{name}{i}")
        for i, year in enumerate(YEARS, 1) for name, factor in (("s", F.lit(1)), ("f", (F.col("valid") == 1).cast("int")))
    ]
    return share_change_parts(with_total(flagged.groupBy("prodcode").agg(*sums), product_categories(inputs)))


# Certainty -----------------------------------------------------------------


def draws(households: np.ndarray, resamples: int, seed: int) -> np.ndarray:
    """How often each household is drawn in each resample.

    A household's number of draws is nearly Poisson distributed with mean 1.  It comes
    from a hash of the household, the resample and the seed, so it is the same
    wherever the household's rows are."""
    x = households.astype(np.int64).view(np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15)
    x = x ^ (np.arange(resamples, dtype=np.uint64) + np.uint64(seed % 2**32) * np.uint64(1 << 32))
    for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(factor)
        x ^= x >> np.uint64(29)
    chance = np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 12)]))
    return np.searchsorted(chance, (x >> np.uint64(11)) / 2.0**53)


def change_intervals(households: DataFrame, resamples: int = RESAMPLES, seed: int = SEED) -> DataFrame:
    """Change of the flagged share with its uncertainty, from ``(category, hhdnum, s1,
    f1, s2, f2)`` rows: scored and flagged spend of a household in both years.

    Households are drawn again and again (bootstrap).  All resamples are summed in one
    pass: each task sends one row per category and resample."""
    values = ["s1", "f1", "s2", "f2"]

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for category, rows in batch.groupby("category", dropna=False):
                sums = np.zeros((resamples, 4))
                for at in range(0, len(rows), HOUSEHOLDS_AT_A_TIME):
                    part = rows.iloc[at : at + HOUSEHOLDS_AT_A_TIME]
                    sums += draws(part["hhdnum"].to_numpy(), resamples, seed).T @ part[values].to_numpy()
                own = pd.DataFrame(sums, columns=values).assign(category=None if pd.isna(category) else category, resample=range(resamples))
                yield own[["category", "resample", *values]]

    def change() -> Column:
        share_1, share_2 = (F.col(f"f{i}") / F.nullif(f"s{i}", F.lit(0.0)) for i in (1, 2))
        return share_2 - share_1

    schema = "category string, resample int, " + ", ".join(f"{v} double" for v in values)
    drawn = households.select("category", "hhdnum", *values).mapInPandas(work, schema)
    drawn = drawn.groupBy("category", "resample").agg(*[F.sum(v).alias(v) for v in values]).withColumn("change", change())
    spread = drawn.groupBy(F.col("category").alias("__c")).agg(
        F.stddev_samp("change").alias("std_error"), F.percentile("change", F.array(F.lit(0.025), F.lit(0.975))).alias("ends")
    )
    real = households.groupBy("category").agg(F.count(F.lit(1)).alias("households"), *[F.sum(v).alias(v) for v in values])
    shares = [F.round(F.col(f"f{i}") / F.nullif(f"s{i}", F.lit(0.0)), 8).alias(f"share_{year}") for i, year in enumerate(YEARS, 1)]
    known = change().isNotNull()
    limits = {"std_error": F.col("std_error"), "low": F.col("ends")[0], "high": F.col("ends")[1]}
    return real.join(spread, F.col("category").eqNullSafe(F.col("__c"))).select(
        "category", "households", *shares, F.round(change(), 8).alias("change"), *[F.when(known, F.round(c, 8)).alias(n) for n, c in limits.items()]
    )


def hfss_share_change_interval(spark: SparkSession, data_dir: str, resamples: int = RESAMPLES, seed: int = SEED) -> DataFrame:
    """How certain is the change in HFSS spend share between the years, overall (null
    category) and per regulated category, given that the panel is a sample?"""
    inputs = Inputs(spark, data_dir)
    spend = flagged_spend(inputs.t, spend_lines(inputs.t), "year", "hhdnum").where("flag is not null")
    rows = with_total(spend, product_categories(inputs))
    sums = [
        total(F.when((F.col("year") == year) & (F.col("flag") >= least), F.col("ws"))).alias(f"{name}{i}")
        for i, year in enumerate(YEARS, 1) for name, least in (("s", 0), ("f", 1))
    ]
    return change_intervals(rows.groupBy("category", "hhdnum").agg(*sums), resamples, seed)
