"""How households respond to promotions, policies and changed ranges.

Purchase lines are brought to household grain first.  A household has a bounded
number of dates, months and segments, so its rows fit into one task whatever the
number of deliveries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketwise.operators.joins import broadcast_if
from basketwise.plans.classification import Inputs
from basketwise.plans.common import linked_lines, master_small, panel_small, total
from basketwise.plans.spend import flagged_spend, household_regions, on_promotion, product_categories, spend_lines
from basketwise.session import new_output_path
from basketwise.sources.tables import PanelTables

POLICY_START = 202301
YEARS = (2022, 2023)
LEAST_MOVE = 0.01  # spend below it is rounding noise


# Stockpiling ---------------------------------------------------------------


def stockpiling(purchases: DataFrame) -> DataFrame:
    """How promoted purchases differ from a household's others, per category, from
    ``(hhdnum, category, purchdate, packs, promoted)`` with one row per date.

    A household's last purchase in a category tells nothing about the time until the
    next one, so it is left out.  Each household with both kinds counts once."""
    in_order = Window.partitionBy("hhdnum", "category").orderBy("purchdate")
    followed = purchases.withColumn("days", F.date_diff(F.lead("purchdate").over(in_order), "purchdate")).where("days is not null")
    extra = [
        (F.avg(F.when(F.col("promoted"), F.col(c))) - F.avg(F.when(~F.col("promoted"), F.col(c)))).alias(f"extra_{c}") for c in ("packs", "days")
    ]
    households = followed.groupBy("category", "hhdnum").agg(*extra).where("extra_days is not null")
    return households.groupBy("category").agg(
        F.count(F.lit(1)).alias("households"), *[F.round(F.avg(f"extra_{c}"), 8).alias(f"extra_{c}") for c in ("packs", "days")]
    )


def promotion_stockpiling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Do households buy more packs of a regulated category on promotion, and then wait
    longer?  If so, promotions shift purchases rather than add them."""
    inputs = Inputs(spark, data_dir)
    lines = linked_lines(inputs.t, ("prodcode", "purchdate", "pcksbought", "promcode")).where("purchdate is not null")
    categories = broadcast_if(product_categories(inputs), master_small(inputs.t))
    purchases = lines.join(categories, F.col("prodcode") == F.col("__cp")).groupBy("hhdnum", "category", "purchdate").agg(
        total(F.col("pcksbought")).alias("packs"), F.max(F.coalesce(on_promotion(), F.lit(False))).alias("promoted")
    )
    return stockpiling(purchases)


# Switching -----------------------------------------------------------------


def switched_spend(changes: DataFrame, least: float = LEAST_MOVE) -> DataFrame:
    """Spend moved between segments, from ``(hhdnum, category, hfss, change)`` rows.

    What a household spends less in some segments pays for what it spends more in
    others, each in proportion.  The rest of its losses or gains goes to or comes from
    outside, a segment whose category and flag are null."""
    loss, gain = F.greatest(-F.col("change"), F.lit(0.0)), F.greatest("change", F.lit(0.0))

    def segments(amount: F.Column) -> F.Column:
        return F.collect_list(F.when(amount > 0, F.struct("category", "hfss", amount.alias("amount"))))

    def with_rest(name: str, rest: F.Column) -> F.Column:
        outside = F.struct(F.lit(None).cast("string").alias("category"), F.lit(None).cast("int").alias("hfss"), rest.alias("amount"))
        return F.when(rest > 0, F.array_append(name, outside)).otherwise(F.col(name))

    # A household has at most a row for each category and flag.
    households = changes.groupBy("hhdnum").agg(segments(loss).alias("losses"), segments(gain).alias("gains"), F.sum(loss).alias("l"), F.sum(gain).alias("g"))
    losses = households.select(
        with_rest("gains", F.col("l") - F.col("g")).alias("gains"), F.greatest("l", "g").alias("all"),
        F.explode(with_rest("losses", F.col("g") - F.col("l"))).alias("from"),
    )
    moves = losses.select("from", "all", F.explode("gains").alias("to"))
    moves = moves.withColumn("spend", F.col("from.amount") * F.col("to.amount") / F.col("all")).where(F.col("spend") >= least)
    keys = [F.col(f"{side}.{c}").alias(f"{side}_{c}") for side in ("from", "to") for c in ("category", "hfss")]
    return moves.groupBy(*keys).agg(F.count(F.lit(1)).alias("households"), F.sum("spend").alias("spend"))


def category_switching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where did spend go that households took away from a regulated category: to
    products without the flag, to other categories, or out of the basket?

    Only households in both years' panels are compared."""
    inputs = Inputs(spark, data_dir)
    panel = inputs.t.panel_households.where(F.col("panel_id").isNotNull() & F.col("panel_year").isin(*YEARS))
    both = panel.groupBy("panel_id").agg(F.count_distinct("panel_year").alias("years")).where("years = 2").select("panel_id")
    lines = spend_lines(inputs.t).join(broadcast_if(both, panel_small(inputs.t)), F.col("hhdnum") == F.col("panel_id"), "left_semi")
    categories = broadcast_if(product_categories(inputs), master_small(inputs.t))
    spend = flagged_spend(inputs.t, lines, "year", "hhdnum").join(categories, F.col("prodcode") == F.col("__cp"))
    of_year = [total(F.when(F.col("year") == year, F.col("ws"))) for year in YEARS]
    return switched_spend(spend.groupBy("hhdnum", "category", F.col("flag").cast("int").alias("hfss")).agg((of_year[1] - of_year[0]).alias("change")))


# Policy in one region ------------------------------------------------------


def month_matrices(batch: pd.DataFrame, months: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which months each household has, and its shares in them (0 in others)."""
    seen, share = np.zeros((2, len(batch), len(months)))
    row = np.repeat(np.arange(len(batch)), batch["months"].map(len))
    column = np.searchsorted(months, np.concatenate(batch["months"].to_numpy()))
    seen[row, column] = 1
    share[row, column] = np.concatenate(batch["shares"].to_numpy())
    return seen, share


def centred(values: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """``values`` in the months seen, less the household's mean."""
    values = values * seen
    return values - seen * (values.sum(1) / seen.sum(1))[:, None]


def region_effects(households: DataFrame, start: int = POLICY_START) -> DataFrame:
    """Shift of the share in each region from month ``start`` on, against all other
    regions, from ``(hhdnum, region, months, shares)`` with one row per household.

    A least-squares fit with a constant for each household and each month.  Household
    constants are removed by centring a household's own values, so what remains to
    solve has one equation per month.  Two passes over the households add up those
    equations and then the errors, which may be correlated within a household."""
    spark = households.sparkSession
    months = np.array(sorted(r[0] for r in households.select(F.explode("months")).distinct().collect()), dtype=np.int64)
    size, since = len(months), (months >= start).astype(float)

    def equations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for region, rows in batch.groupby("region"):
                seen, share = month_matrices(rows, months)
                y, d = centred(share, seen), centred(np.broadcast_to(since, seen.shape), seen)
                between = np.diag(seen.sum(0)) - seen.T @ (seen / seen.sum(1)[:, None])
                parts = [between.ravel(), y.sum(0), d.sum(0), [(d * d).sum(), (d * y).sum(), len(rows), seen.sum()]]
                sums[region] = sums.get(region, 0) + np.concatenate(parts)
        yield pd.DataFrame({"region": list(sums), "sums": [s.tolist() for s in sums.values()]})

    added = households.mapInPandas(equations, "region string, sums array<double>").select("region", F.posexplode("sums").alias("i", "x"))
    found: dict[str, np.ndarray] = {}
    for region, i, x in added.groupBy("region", "i").agg(F.sum("x")).collect():  # regions times months squared
        found.setdefault(region, np.zeros(size * size + 2 * size + 4))[i] = x
    everywhere = sum(found.values())
    if not found:
        return spark.createDataFrame([], "region string, households bigint, household_months bigint, effect double, std_error double")
    inverse = np.linalg.pinv(everywhere[: size * size].reshape(size, size), rcond=1e-12, hermitian=True)
    of_share = everywhere[size * size :][:size]
    fits, rows = {}, []
    for region, sums in found.items():
        of_policy = sums[size * size + size :][:size]
        squares, product, count, observed = sums[-4:]
        policy_months = inverse @ of_policy
        left = squares - of_policy @ policy_months
        effect = None
        if left > 1e-9 + 1e-12 * squares:  # else the constants explain the policy
            effect = float((product - of_share @ policy_months) / left)
            fits[region] = policy_months, inverse @ (of_share - effect * of_policy), effect
        rows.append((region, int(count), int(observed), effect))

    def errors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                seen, share = month_matrices(batch, months)
                out = []
                for region, (policy_months, share_months, effect) in fits.items():
                    policy = (batch["region"] == region).to_numpy()[:, None] * since
                    d = centred(policy - policy_months, seen)
                    e = centred(share - share_months - effect * policy, seen)
                    out.append((region, float(((d * e).sum(1) ** 2).sum()), float((d * d).sum())))
                yield pd.DataFrame(out, columns=["__region", "errors", "squares"])

    spread = households.mapInPandas(errors, "__region string, errors double, squares double").groupBy("__region").agg(
        (F.sqrt(F.sum("errors")) / F.sum("squares")).alias("std_error")
    )
    effects = spark.createDataFrame(rows, "region string, households bigint, household_months bigint, effect double")
    return effects.join(spread, F.col("region") == F.col("__region"), "left").select(
        "region", "households", "household_months", F.round("effect", 8).alias("effect"), F.round("std_error", 8).alias("std_error")
    )


def household_month_shares(t: PanelTables) -> DataFrame:
    """``(hhdnum, region, months, shares)``: a household's HFSS spend share in each month
    with scored spend.  Its region is the first by name of all its panel rows."""
    lines = linked_lines(t, ("prodcode", "amtspent", "purchdate")).where("purchdate is not null")
    lines = lines.withColumn("month", F.year("purchdate") * 100 + F.month("purchdate"))
    spend = flagged_spend(t, lines, "hhdnum", "month", spend=F.col("amtspent")).where("flag is not null")
    monthly = spend.groupBy("hhdnum", "month").agg(total(F.col("ws")).alias("scored"), total(F.when(F.col("flag") == 1, F.col("ws"))).alias("hfss"))
    regions = household_regions(t.panel_households).groupBy("__rid").agg(F.min("region").alias("region")).where("region is not null")
    shares = monthly.where("scored > 0").groupBy("hhdnum").agg(F.sort_array(F.collect_list(F.struct("month", (F.col("hfss") / F.col("scored")).alias("share")))).alias("m"))
    placed = shares.join(broadcast_if(regions, panel_small(t)), F.col("hhdnum") == F.col("__rid"))
    return placed.select("hhdnum", "region", F.col("m.month").alias("months"), F.col("m.share").alias("shares"))


def regional_policy_effect(spark: SparkSession, data_dir: str, start: int = POLICY_START) -> DataFrame:
    """Did households' HFSS spend share shift in one region when a promotion policy
    began, compared with all other regions?  The effect is null where nothing can be
    compared, as with a single region."""
    path = new_output_path(spark, "regional_policy_effect")
    household_month_shares(PanelTables(spark, data_dir)).write.parquet(path)
    return region_effects(spark.read.parquet(path), start)
