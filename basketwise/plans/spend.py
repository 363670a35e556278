"""Spend, reach and HFSS-share analytics over linked purchase lines.

Every report starts from ``linked_lines`` (distinct delivered lines of panel
households).  Lines are summed per report key and product before they meet the
current scores, so no line is shuffled for a join however long the score
history; partial aggregation collapses hot products and weeks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketwise.operators.joins import broadcast_if
from basketwise.plans.classification import Inputs
from basketwise.plans.common import (
    linked_lines,
    lookups_small,
    master_small,
    panel_small,
    spend_share_measures,
    total,
    weighted_spend,
    with_flag,
)
from basketwise.sources.tables import PanelTables

# Size of a distinct-household sketch: 2^13 cells give a standard error of about 1%.
REACH_SKETCH_BITS = 13
# Accuracy of the quantile sketch: rank error at most lines / accuracy.
QUANTILE_ACCURACY = 1000
TOP_PRODUCTS = 10


def flagged_spend(t: PanelTables, lines: DataFrame, *keys: str, spend: F.Column | None = None) -> DataFrame:
    """``lines`` summed per ``keys`` and product: their number as ``lines``, their
    spend (weighted unless given) as ``ws`` and the product's ``flag``."""
    per_product = lines.groupBy(*dict.fromkeys((*keys, "prodcode"))).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(weighted_spend() if spend is None else spend).alias("ws")
    )
    return with_flag(per_product, t)


def spend_lines(t: PanelTables, *fields: str) -> DataFrame:
    """Linked lines with what weighted spend needs, and ``fields``."""
    return linked_lines(t, ("prodcode", "amtspent", "grossupfact", *fields))


def share_report(df: DataFrame, keys: list) -> DataFrame:
    """lines, weighted_spend, scored_spend, hfss_spend, hfss_share per key."""
    return df.groupBy(*keys).agg(
        F.sum("lines").cast("bigint").alias("lines"), *spend_share_measures(F.col("ws"), F.col("flag"))
    )


def on_promotion(promcode: str = "promcode") -> F.Column:
    """True for a promotion code other than all zeros; null when missing."""
    c = F.col(promcode)
    return F.when(c.isNull(), F.lit(None).cast("boolean")).otherwise(~c.rlike("^0+$"))


def household_regions(panel: DataFrame) -> DataFrame:
    """Per (panel_year, panel_id): the smallest trimmed non-empty region."""
    region = F.trim(F.col("region"))
    return (
        panel.where(F.col("panel_id").isNotNull())
        .groupBy(F.col("panel_year").alias("__ry"), F.col("panel_id").alias("__rid"))
        .agg(F.min(F.when(region != "", region)).alias("region"))
    )


def household_weights(panel: DataFrame) -> DataFrame:
    """Per (panel_year, panel_id) of non-null ids: the largest weight."""
    return (
        panel.where(F.col("panel_id").isNotNull())
        .groupBy(F.col("panel_year").alias("__wy"), F.col("panel_id").alias("__wid"))
        .agg(F.max("weight").alias("__w"))
    )


# Jobs ---------------------------------------------------------------------


def hfss_spend_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey-weighted share of panel spend on HFSS-flagged products, per year."""
    t = PanelTables(spark, data_dir)
    out = share_report(flagged_spend(t, spend_lines(t), "year"), ["year"])
    return out.select("year", "weighted_spend", "scored_spend", "hfss_spend", "hfss_share")


def household_hfss_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per household and year, the HFSS share of its scored (unweighted) spend."""
    t = PanelTables(spark, data_dir)
    lines = flagged_spend(t, linked_lines(t, ("prodcode", "amtspent")), "year", "hhdnum", spend=F.col("amtspent"))
    spend = F.col("ws")
    scored = total(F.when(F.col("flag").isNotNull(), spend))
    hfss = total(F.when(F.col("flag") == 1, spend))
    out = lines.groupBy("year", "hhdnum").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        total(spend).alias("spend"),
        scored.alias("scored_spend"),
        hfss.alias("hfss_spend"),
    )
    return out.withColumn(
        "hfss_share", F.try_divide(F.col("hfss_spend"), F.when(F.col("scored_spend") != 0, F.col("scored_spend")))
    )


def weekly_hfss_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly weighted HFSS spend share over both years."""
    t = PanelTables(spark, data_dir)
    lines = spend_lines(t, "weeknum").where(F.col("weeknum").isNotNull())
    return share_report(flagged_spend(t, lines, "weeknum"), ["weeknum"])


def market_weekly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted packs, spend and volume per market code and week."""
    t = PanelTables(spark, data_dir)
    lines = linked_lines(t, ("market", "weeknum", "pcksbought", "amtspent", "volume", "grossupfact"))
    gf = F.col("grossupfact")
    agg = lines.groupBy("market", "weeknum").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        total(F.col("pcksbought") * gf).alias("packs"),
        total(F.col("amtspent") * gf).alias("spend"),
        total(F.col("volume") * gf).alias("volume"),
    )
    names = (
        t.hierarchy_codes.where(F.col("code_level") == "market")
        .groupBy(F.col("code").alias("__mc"))
        .agg(F.min(F.trim(F.col("name"))).alias("market_name"))
    )
    out = agg.join(broadcast_if(names, lookups_small(t)), F.col("market") == F.col("__mc"), "left")
    return out.select("market", "market_name", "weeknum", "lines", "packs", "spend", "volume")


def hfss_promo_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted HFSS spend share on and off promotion, per year."""
    t = PanelTables(spark, data_dir)
    lines = spend_lines(t, "promcode").withColumn("on_promotion", on_promotion())
    return share_report(flagged_spend(t, lines, "year", "on_promotion"), ["year", "on_promotion"])


def region_hfss_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted HFSS spend share by panel region and year."""
    t = PanelTables(spark, data_dir)
    out = regional_spend(t).groupBy("year", "region").agg(
        F.count_distinct("hhdnum").cast("bigint").alias("households"),
        F.sum("lines").cast("bigint").alias("lines"),
        *spend_share_measures(F.col("ws"), F.col("flag")),
    )
    return out


def regional_spend(t: PanelTables) -> DataFrame:
    """Spend per year, household and product with the household's ``region``."""
    regions = broadcast_if(household_regions(t.panel_households), panel_small(t))
    return flagged_spend(t, spend_lines(t), "year", "hhdnum").join(
        regions, (F.col("year") == F.col("__ry")) & (F.col("hhdnum") == F.col("__rid")), "left"
    )


def top_hfss_products_by_spend(spark: SparkSession, data_dir: str, top: int = TOP_PRODUCTS) -> DataFrame:
    """The HFSS-flagged products with the largest weighted spend per year.

    ``row_number() <= top`` gets a partial group limit before the shuffle,
    so each task sends at most ``top`` products per year."""
    t = PanelTables(spark, data_dir)
    flagged = flagged_spend(t, spend_lines(t), "year").where(F.col("flag") == 1)
    per_product = flagged.groupBy("year", "prodcode").agg(total(F.col("ws")).alias("weighted_spend"))
    w = Window.partitionBy("year").orderBy(F.col("weighted_spend").desc(), F.col("prodcode").asc())
    ranked = per_product.withColumn("position", F.row_number().over(w)).where(F.col("position") <= top)
    return ranked.select("year", F.col("position").cast("int"), "prodcode", "weighted_spend")


def market_penetration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted share of panel households buying in each market per year."""
    t = PanelTables(spark, data_dir)
    weights = household_weights(t.panel_households)
    year_totals = weights.groupBy(F.col("__wy").alias("__ty")).agg(F.sum("__w").alias("__total"))
    buyers = (
        linked_lines(t, ("market",), distinct_positions=False)
        .where(F.col("market").isNotNull())
        .select("year", "market", "hhdnum")
        .distinct()
    )
    small = panel_small(t)
    with_w = buyers.join(
        broadcast_if(weights, small), (F.col("year") == F.col("__wy")) & (F.col("hhdnum") == F.col("__wid")), "left"
    )
    agg = with_w.groupBy("year", "market").agg(
        F.count(F.lit(1)).cast("bigint").alias("buyers"), F.sum("__w").alias("buyer_weight")
    )
    out = agg.join(broadcast_if(year_totals, small), F.col("year") == F.col("__ty"), "left")
    return out.select(
        "year",
        "market",
        "buyers",
        "buyer_weight",
        F.try_divide(F.col("buyer_weight"), F.when(F.col("__total") != 0, F.col("__total"))).alias("penetration"),
    )


def shop_group_hfss_share(spark: SparkSession, data_dir: str, year: int = 2023) -> DataFrame:
    """Share of a year's enriched purchase rows for HFSS products per shop group."""
    t = PanelTables(spark, data_dir)
    rows = with_flag(
        t.shop_purchases.where(F.col("purchase_year") == year).select("prodcode", "shop_level_2", "spend"), t
    )
    out = rows.groupBy("shop_level_2").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count("flag").cast("bigint").alias("scored_rows"),
        F.count_if(F.col("flag") == 1).cast("bigint").alias("hfss_rows"),
        total(F.col("spend")).alias("spend"),
        total(F.when(F.col("flag") == 1, F.col("spend"))).alias("hfss_spend"),
    )
    return out.withColumn(
        "hfss_row_share",
        F.try_divide(F.col("hfss_rows").cast("double"), F.when(F.col("scored_rows") != 0, F.col("scored_rows"))),
    )


def brand_spend_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each brand's share of weighted panel spend per year, and its HFSS part."""
    t = PanelTables(spark, data_dir)
    per_product = flagged_spend(t, spend_lines(t), "year").groupBy("year", "prodcode").agg(
        total(F.col("ws")).alias("__ws"), total(F.when(F.col("flag") == 1, F.col("ws"))).alias("__hs")
    )
    year_totals = per_product.groupBy(F.col("year").alias("__ty")).agg(F.sum("__ws").alias("__total"))
    brands = (
        t.product_master.where(F.col("brand").isNotNull())
        .groupBy(F.col("product").alias("__bp"))
        .agg(F.min("brand").alias("brand"))
    )
    branded = per_product.join(broadcast_if(brands, master_small(t)), F.col("prodcode") == F.col("__bp"), "inner")
    agg = branded.groupBy("year", "brand").agg(F.sum("__ws").alias("weighted_spend"), F.sum("__hs").alias("hfss_spend"))
    # One row per year: adaptive execution broadcasts it from its measured size.
    out = agg.join(year_totals, F.col("year") == F.col("__ty"), "left")
    return out.select(
        "year",
        "brand",
        "weighted_spend",
        "hfss_spend",
        F.try_divide(F.col("weighted_spend"), F.when(F.col("__total") != 0, F.col("__total"))).alias("share"),
    )


def category_weighted_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted spend per regulated category, year and flag value."""
    inputs = Inputs(spark, data_dir)
    t = inputs.t
    per_product = flagged_spend(t, spend_lines(t), "year")
    joined = per_product.join(product_categories(inputs), F.col("prodcode") == F.col("__cp"), "inner")
    out = joined.groupBy("year", "category", F.col("flag").alias("hfss")).agg(
        F.sum("lines").cast("bigint").alias("lines"), total(F.col("ws")).alias("weighted_spend")
    )
    return out.select("year", "category", F.col("hfss").cast("int"), "lines", "weighted_spend")


def product_categories(inputs: Inputs) -> DataFrame:
    """Each regulated category of each product, once."""
    listed = inputs.catalogue.where(F.col("product").isNotNull())
    return listed.select(F.col("product").alias("__cp"), "category").distinct()


def category_promo_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of weighted spend bought on promotion, per regulated category and flag."""
    inputs = Inputs(spark, data_dir)
    lines = spend_lines(inputs.t, "promcode").withColumn("on_promotion", on_promotion()).where("on_promotion IS NOT NULL")
    per_product = flagged_spend(inputs.t, lines, "on_promotion")
    joined = per_product.join(product_categories(inputs), F.col("prodcode") == F.col("__cp"))
    out = joined.groupBy("category", F.col("flag").cast("int").alias("hfss")).agg(
        total(F.col("ws")).alias("weighted_spend"), total(F.when(F.col("on_promotion"), F.col("ws"))).alias("promo_spend")
    )
    return out.withColumn("promo_share", F.col("promo_spend") / F.nullif("weighted_spend", F.lit(0.0)))


def household_hfss_trend(spark: SparkSession, data_dir: str, first: int = 2022, second: int = 2023) -> DataFrame:
    """Change of each household's weighted HFSS spend share between two years,
    for the households in both years' panels; null without scored spend in both."""
    t = PanelTables(spark, data_dir)
    listed = t.panel_households.where(F.col("panel_id").isNotNull() & F.col("panel_year").isin(first, second))
    both = listed.groupBy("panel_id").agg(F.count_distinct("panel_year").alias("years")).where("years = 2")
    spend = flagged_spend(t, spend_lines(t), "year", "hhdnum").where(F.col("flag").isNotNull())
    shares = spend.groupBy("hhdnum").agg(*[
        (total(F.when((F.col("year") == y) & (F.col("flag") == 1), F.col("ws"))) / F.nullif(total(F.when(F.col("year") == y, F.col("ws"))), F.lit(0.0)))
        .alias(f"share_{y}")
        for y in (first, second)
    ])
    change = F.round(F.col(f"share_{second}") - F.col(f"share_{first}"), 6)
    return both.join(shares, F.col("panel_id") == F.col("hhdnum"), "left").select(
        "panel_id", f"share_{first}", f"share_{second}", change.alias("change")
    )


def publishable_cells(spend: DataFrame, categories: DataFrame, min_households: int) -> DataFrame:
    """Cells and totals of ``publishable_hfss_spend`` from spend per year, household
    and product and the categories of products."""
    # A null category stands for the total, which counts a product once.
    listed = categories.groupBy("__cp").agg(F.collect_set("category").alias("of_product"))
    with_total = F.explode(F.array_append("of_product", F.lit(None).cast("string")))
    rows = spend.join(listed, F.col("prodcode") == F.col("__cp")).withColumn("category", with_total)
    flag, ws = F.col("flag"), F.col("ws")
    households = rows.groupBy("year", "region", "hhdnum", "category").agg(
        total(ws).alias("ws"), total(F.when(flag.isNotNull(), ws)).alias("scored"), total(F.when(flag == 1, ws)).alias("hfss")
    )
    # A household has one region a year, so each is one row of any cell.
    year, region, category = F.col("year"), F.col("region"), F.col("category")
    cells = households.groupingSets([[year, region, category], [year, category]], year, region, category).agg(
        (F.grouping("region") == 1).alias("all_regions"), F.count(F.lit(1)).alias("n"),
        F.sum("ws").alias("ws"), F.sum("scored").alias("scored"), F.sum("hfss").alias("hfss"),
    )
    shown = F.col("n") >= min_households
    return cells.select(
        "year", "all_regions", "region", category.isNull().alias("all_categories"), "category", (~shown).alias("hidden"),
        F.when(shown, F.col("n")).alias("households"), F.when(shown, F.col("ws")).alias("weighted_spend"),
        F.when(shown, F.col("hfss") / F.nullif("scored", F.lit(0.0))).alias("hfss_share"),
    )


def publishable_hfss_spend(spark: SparkSession, data_dir: str, min_households: int = 10) -> DataFrame:
    """HFSS spend share by year, region and regulated category with all totals;
    cells that rest on fewer than ``min_households`` households are hidden."""
    inputs = Inputs(spark, data_dir)
    return publishable_cells(regional_spend(inputs.t), product_categories(inputs), min_households)


def household_purchase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per household and year: lines, active weeks, products, packs and spend."""
    t = PanelTables(spark, data_dir)
    lines = linked_lines(t, ("weeknum", "prodcode", "pcksbought", "amtspent"))
    return lines.groupBy("year", "hhdnum").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.size(F.collect_set("weeknum")).cast("bigint").alias("weeks"),  # few weeks a year
        F.count_distinct("prodcode").cast("bigint").alias("products"),
        total(F.col("pcksbought")).alias("packs"),
        total(F.col("amtspent")).alias("spend"),
    )


def weekly_panel_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly active panel households and their purchase lines."""
    t = PanelTables(spark, data_dir)
    lines = linked_lines(t, ("weeknum",)).where(F.col("weeknum").isNotNull())
    out = lines.groupBy("weeknum").agg(
        F.count_distinct("hhdnum").cast("bigint").alias("households"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
    )
    return out.withColumn("lines_per_household", F.try_divide(F.col("lines").cast("double"), F.col("households")))


def new_products_2023(spark: SparkSession, data_dir: str, year: int = 2023, previous: int = 2022) -> DataFrame:
    """Products bought by panel households in ``year`` but not in ``previous``."""
    t = PanelTables(spark, data_dir)
    lines = linked_lines(t, ("prodcode", "weeknum")).where(F.col("prodcode").isNotNull() & F.col("year").isin(year, previous))
    # Per household first: then each buyer is one row and nobody is counted twice.
    buyers = lines.groupBy("year", "prodcode", "hhdnum").agg(F.count(F.lit(1)).alias("lines"), F.min("weeknum").alias("first_week"))
    fresh = buyers.groupBy("prodcode").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.count(F.lit(1)).cast("bigint").alias("households"),
        F.min("first_week").alias("first_week"),
        F.min("year").alias("first_year"),
    ).where(F.col("first_year") == year)
    return with_flag(fresh, t).select("prodcode", "lines", "households", "first_week", F.col("flag").alias("hfss"))


def approx_households_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct buying households per product (HyperLogLog).

    Sketches are merged map-side, with no shuffle of distinct pairs, and stay
    small for products with few buyers."""
    t = PanelTables(spark, data_dir)
    # A repeated line adds no new household, so lines are not deduplicated.
    lines = linked_lines(t, ("prodcode",), distinct_positions=False).where(F.col("prodcode").isNotNull())
    return lines.groupBy("prodcode").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("hhdnum", REACH_SKETCH_BITS)).cast("bigint").alias("households")
    )


def approx_spend_quantiles_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of line spend per market."""
    t = PanelTables(spark, data_dir)
    lines = linked_lines(t, ("market", "amtspent")).where(F.col("amtspent").isNotNull())
    out = lines.groupBy("market").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.percentile_approx("amtspent", [0.5, 0.9], QUANTILE_ACCURACY).alias("__q"),
    )
    return out.select("market", "lines", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"))


def uplift_by_flag(lines: DataFrame) -> DataFrame:
    """Uplift from ``(year, prodcode, flag, weeknum, on_promotion, packs)``
    lines, ``packs`` being weighted; see ``promotion_uplift``."""
    return uplift_of_weeks(weekly_packs(lines, "year", "prodcode", "flag", "weeknum"))


def weekly_packs(lines: DataFrame, *keys: str) -> DataFrame:
    """``packs`` by ``keys``, and the ``share`` of purchases on promotion."""
    return lines.groupBy(*keys).agg((F.count_if("on_promotion") / F.count(F.lit(1))).alias("share"), total(F.col("packs")).alias("packs"))


def uplift_of_weeks(weeks: DataFrame) -> DataFrame:
    """Uplift from ``(year, prodcode, flag, weeknum, share, packs)`` rows."""
    share = F.col("share")
    products = weeks.groupBy("year", "prodcode", "flag").agg(
        F.count_if(share > 0).alias("promo_weeks"),
        F.count_if(share == 0).alias("base_weeks"),
        F.sum("share").alias("shares"),
        (F.max("share") > F.min("share")).alias("varied"),
        F.regr_slope("packs", "share").alias("gain"),
        F.regr_intercept("packs", "share").alias("base"),
    )
    expected = F.col("base") * F.col("promo_weeks")
    out = products.where("varied").groupBy("year", F.col("flag").cast("int").alias("hfss")).agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("promo_weeks").alias("promo_weeks"),
        F.sum("base_weeks").alias("base_weeks"),
        F.round(total(expected + F.col("gain") * F.col("shares")), 9).alias("promo_packs"),
        F.round(total(expected), 9).alias("expected_packs"),
        total(F.col("gain") * F.col("promo_weeks")).alias("full_gain"),
    )
    return out.withColumns({
        "uplift": F.try_divide("promo_packs", "expected_packs") - 1, "full_uplift": F.try_divide("full_gain", "expected_packs")
    }).drop("full_gain")


def promotion_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more is bought in promotion weeks, by year and HFSS flag.

    A line is fitted to each product's weighted packs a week by the share of its
    purchases that were on promotion.  ``promo_packs`` is what the lines give for
    the weeks with promotions, ``expected_packs`` what they give for the same weeks
    without any, and ``full_uplift`` is the uplift if all purchases were on
    promotion.  So both more packs per purchase and more purchases count, a product
    is compared only with itself, and it needs no week free of promotions.  Only
    products whose share is the same in all weeks of a year tell nothing."""
    t = PanelTables(spark, data_dir)
    lines = linked_lines(t, ("prodcode", "grossupfact", "promcode", "pcksbought", "weeknum")).withColumn("on_promotion", on_promotion())
    lines = lines.where("on_promotion is not null and prodcode is not null and weeknum is not null and pcksbought is not null")
    weeks = weekly_packs(lines.withColumn("packs", F.col("pcksbought") * F.col("grossupfact")), "year", "prodcode", "weeknum")
    return uplift_of_weeks(with_flag(weeks, t))
