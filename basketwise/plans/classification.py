"""Regulated-category classification, curation and audit reports.

The chain is: current scores → master listings → most specific category
rule → 2023 names and size-free descriptions (the classified catalogue) →
products bought in 2023 per area and shop → first review's product and shop
exclusions → one product per (category, flag, description) (the curated
table) → audit list and brand / category reports.

Only the 2023 purchases grow with deliveries; they are reduced to distinct
(product, area, shop) rows by map-side aggregation before anything else
touches them.  Everything after that is product grain.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwise.functions.numeric import percent, round_half_even
from basketwise.functions.sets import recode_values
from basketwise.functions.text import strip_pack_size
from basketwise.operators.dedup import adjacent_conflicts, distinct_keep_first, duplicate_groups, group_conflicts
from basketwise.operators.joins import broadcast_if
from basketwise.operators.rules import match_most_specific_rule, unmatched_rules
from basketwise.operators.summaries import dense_crosstab, flag_share_by
from basketwise.plans.common import (
    exclusions_small,
    latest_scores,
    master_small,
    names_small,
    new_output_path,
    rules_small,
)
from basketwise.sources.delimited import read_names_keep_blank
from basketwise.sources.sinks import csv_lines, write_csv_file, write_text_file
from basketwise.sources.tables import PanelTables

MASTER_COLUMNS = (
    "product_desc",
    "manufacturer",
    "brand",
    "trading_area",
    "market",
    "sub_market",
    "extended",
    "low_sugar",
)
CATALOGUE_COLUMNS = (
    ("product", "period", "npm", "hfss")
    + MASTER_COLUMNS
    + ("category", "vf_title", "long_desc", "prod_desc_no_size")
)
SHOP_COLUMNS = ("prodcode", "area", "shop_level_2", "shop_level_3")
BOUGHT_COLUMNS = SHOP_COLUMNS + tuple(c for c in CATALOGUE_COLUMNS if c != "product")
CURATED_COLUMNS = tuple(c for c in BOUGHT_COLUMNS if c not in ("shop_level_2", "shop_level_3", "long_desc"))
CURATED_KEY = ("category", "hfss", "prod_desc_no_size")
AUDIT_COLUMNS = (
    "prodcode",
    "area",
    "market",
    "sub_market",
    "extended",
    "manufacturer",
    "brand",
    "vf_title",
    "reg_cat",
    "hfss",
    "short_prod_desc",
    "long_prod_desc",
)

# The two confectionery categories that the audit list reports as one.
CONFECTIONERY_CATEGORIES = ("Chocolate Confectionery", "Sugar Confectionery")
CONFECTIONERY = "Confectionery"

NAMES_YEAR = 2023
PURCHASE_YEAR = 2023


# Building blocks ------------------------------------------------------------


def scored_listings(latest: DataFrame, master: DataFrame, small_master: bool = True) -> DataFrame:
    """Each current score with each master listing of its product (master
    columns null when the product has none)."""
    m = master.select(F.col("product").alias("__mp"), "source_file", *MASTER_COLUMNS)
    joined = latest.join(broadcast_if(m, small_master), latest["product"] == m["__mp"], "left")
    return joined.drop("__mp")


def category_matches(listings: DataFrame, rules: DataFrame, small_rules: bool = True) -> DataFrame:
    """Listings with their matching rules (``category``, ``rule_extended``)."""
    return match_most_specific_rule(listings, rules, small=small_rules, keep_rule_extended=True)


def names_of_year(names: DataFrame, year: int = NAMES_YEAR) -> DataFrame:
    """One snapshot of the product names, read with blanks kept."""
    return read_names_keep_blank(names).where(F.col("snapshot_year") == year).drop("snapshot_year")


def classified_catalogue_of(
    npm_scores: DataFrame,
    master: DataFrame,
    rules: DataFrame,
    names: DataFrame,
    small_master: bool = True,
    small_rules: bool = True,
    small_names: bool = True,
) -> DataFrame:
    """Scored listings in regulated categories with names and size-free
    descriptions, plus one product-less row per rule that nothing matched."""
    listings = scored_listings(latest_scores(npm_scores), master, small_master)
    matches = category_matches(listings, rules, small_rules)
    n = names_of_year(names).withColumnRenamed("product", "__np")
    named = matches.join(broadcast_if(n, small_names), F.col("product") == F.col("__np"), "left").drop("__np")
    named = named.withColumn("prod_desc_no_size", strip_pack_size("long_desc"))
    named = named.select(*CATALOGUE_COLUMNS)
    types = {f.name: f.dataType for f in named.schema.fields}
    unused = unmatched_rules(rules, matches, small_rules).select(
        *[F.col("category") if c == "category" else F.lit(None).cast(types[c]).alias(c) for c in CATALOGUE_COLUMNS]
    )
    return named.unionByName(unused)


def bought_products_of(shop_purchases: DataFrame, catalogue: DataFrame, year: int = PURCHASE_YEAR) -> DataFrame:
    """Distinct catalogue products bought in ``year`` (the file year) per
    area and shop.

    Purchases are reduced to distinct (prodcode, area, shop) rows and the
    catalogue to distinct rows before the join; the join of two distinct
    inputs on the product is then already distinct."""
    purchases = shop_purchases.where(F.col("purchase_year") == year).select(*SHOP_COLUMNS).distinct()
    cat = catalogue.where(F.col("product").isNotNull()).distinct()
    joined = purchases.join(cat, purchases["prodcode"] == cat["product"], "inner")
    return joined.select(*BOUGHT_COLUMNS)


def excluded_codes(excluded_products: DataFrame, review_round: int) -> DataFrame:
    return (
        excluded_products.where(F.col("review_round") == review_round)
        .select(F.col("prodcode").alias("__xp"))
        .distinct()
    )


def without_products(df: DataFrame, excluded_products: DataFrame, review_round: int, small: bool = True) -> DataFrame:
    """Rows whose prodcode is not excluded in ``review_round`` (a null
    prodcode is kept)."""
    codes = broadcast_if(excluded_codes(excluded_products, review_round), small)
    return df.join(codes, df["prodcode"] == codes["__xp"], "left_anti")


def without_shops(df: DataFrame, excluded_shops: DataFrame, small: bool = True) -> DataFrame:
    """Rows whose shop_level_3 is not an excluded name (null is kept)."""
    names = broadcast_if(excluded_shops.select(F.col("shop_level_3").alias("__xs")).distinct(), small)
    return df.join(names, df["shop_level_3"] == names["__xs"], "left_anti")


def curated_products_of(
    bought: DataFrame,
    excluded_products: DataFrame,
    excluded_shops: DataFrame,
    small_exclusions: bool = True,
    keep_undescribed: bool = False,
) -> DataFrame:
    """One bought product per (category, flag, size-free description) in
    the relevant shops, after the first review's exclusions.

    The first row by prodcode (then the other columns) is kept.  Blank and
    missing descriptions collapse to one row per category and flag;
    ``keep_undescribed`` keys those rows by product instead."""
    kept = without_products(bought, excluded_products, 1, small_exclusions)
    kept = without_shops(kept, excluded_shops, small_exclusions)
    kept = kept.select(*CURATED_COLUMNS)
    if keep_undescribed:
        undescribed = F.col("prod_desc_no_size").isNull() | (F.col("prod_desc_no_size") == "")
        kept = kept.withColumn("__k", F.when(undescribed, F.col("prodcode")))
        out = distinct_keep_first(kept, CURATED_KEY + ("__k",), ("prodcode",)).drop("__k")
    else:
        out = distinct_keep_first(kept, CURATED_KEY, ("prodcode",))
    return out.select(*CURATED_COLUMNS)


def audit_list_of(curated: DataFrame, excluded_products: DataFrame, small_exclusions: bool = True) -> DataFrame:
    """The audit list: curated products minus the second review's
    exclusions, confectionery categories merged, columns renamed."""
    kept = without_products(curated, excluded_products, 2, small_exclusions)
    return kept.select(
        "prodcode",
        "area",
        "market",
        "sub_market",
        "extended",
        "manufacturer",
        "brand",
        "vf_title",
        recode_values("category", CONFECTIONERY_CATEGORIES, CONFECTIONERY).alias("reg_cat"),
        "hfss",
        F.col("product_desc").alias("short_prod_desc"),
        F.col("prod_desc_no_size").alias("long_prod_desc"),
    )


def flag_conflicts_of(bought: DataFrame) -> DataFrame:
    """Bought rows whose neighbour (sorted by description, then prodcode,
    shops and the other columns) has the same description and another flag."""
    return adjacent_conflicts(
        bought, "prod_desc_no_size", "hfss", ("prodcode", "shop_level_2", "shop_level_3")
    ).select(*BOUGHT_COLUMNS)


CONFLICT_ORDER = ("prod_desc_no_size", "prodcode", "shop_level_2", "shop_level_3")
AUDIT_ORDER = ("long_prod_desc", "prodcode")


def brand_products_of(curated: DataFrame, name: str | None = None, pattern: str | None = "Crisps") -> DataFrame:
    """Curated products whose brand equals ``name`` or contains ``pattern``
    (a regular expression); both tests are case-sensitive."""
    cond = F.lit(False)
    if name is not None:
        cond = cond | F.coalesce(F.col("brand") == F.lit(name), F.lit(False))
    if pattern is not None:
        cond = cond | F.coalesce(F.col("brand").rlike(pattern), F.lit(False))
    return curated.where(cond)


def category_summary_of(curated: DataFrame) -> DataFrame:
    """Per category: total to the nearest hundred and counts and
    whole-number percentages of each flag (halves to even)."""
    agg = curated.where(F.col("category").isNotNull()).groupBy("category").agg(
        F.count(F.lit(1)).alias("__n"),
        F.count_if(F.col("hfss") == 0).alias("n_flag0"),
        F.count_if(F.col("hfss") == 1).alias("n_flag1"),
    )
    known = F.col("n_flag0") + F.col("n_flag1")
    return agg.select(
        "category",
        round_half_even(F.col("__n"), -2).cast("bigint").alias("n_rounded"),
        F.col("n_flag0").cast("bigint"),
        F.col("n_flag1").cast("bigint"),
        round_half_even(percent("n_flag0", known), 0).alias("pct_flag0"),
        round_half_even(percent("n_flag1", known), 0).alias("pct_flag1"),
    )


def catalogue_profile_of(catalogue: DataFrame) -> DataFrame:
    """Catalogue size, share flagged and count and share of blank descriptions."""
    agg = catalogue.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("hfss") == 1).alias("n_flagged"),
        F.count("hfss").alias("__known"),
        F.count_if(F.col("long_desc") == "").alias("n_blank"),
    )
    return agg.select(
        F.col("n_rows").cast("bigint"),
        F.col("n_flagged").cast("bigint"),
        percent("n_flagged", "__known").alias("pct_flagged"),
        F.col("n_blank").cast("bigint"),
        percent("n_blank", "n_rows").alias("pct_blank"),
    )


class Inputs:
    """The classification chain over one set of stored tables, built once."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.t = PanelTables(spark, data_dir)
        self._catalogue = None
        self._bought = None
        self._curated = None

    @property
    def catalogue(self) -> DataFrame:
        if self._catalogue is None:
            t = self.t
            self._catalogue = classified_catalogue_of(
                t.npm_scores,
                t.product_master,
                t.category_rules,
                t.product_names,
                master_small(t),
                rules_small(t),
                names_small(t),
            )
        return self._catalogue

    @property
    def bought(self) -> DataFrame:
        if self._bought is None:
            self._bought = bought_products_of(self.t.shop_purchases, self.catalogue)
        return self._bought

    @property
    def curated(self) -> DataFrame:
        if self._curated is None:
            t = self.t
            self._curated = curated_products_of(self.bought, t.excluded_products, t.excluded_shops, exclusions_small(t))
        return self._curated

    def use_bought(self, bought: DataFrame) -> None:
        """Continue the chain from a stored copy of the bought products."""
        self._bought = bought
        self._curated = None

    def listings_with_rules(self) -> tuple[DataFrame, DataFrame]:
        t = self.t
        listings = scored_listings(latest_scores(t.npm_scores), t.product_master, master_small(t)).where(
            F.col("source_file").isNotNull()
        )
        return listings, category_matches(listings, t.category_rules, rules_small(t))


def _full_order(df: DataFrame, order: tuple[str, ...]) -> tuple[str, ...]:
    return order + tuple(c for c in df.columns if c not in order)


class AuditRun(NamedTuple):
    audit: DataFrame
    curated: DataFrame
    brand_share: DataFrame
    conflicts_csv: str
    audit_csv: str


def run_hfss_audit(spark: SparkSession, inputs: Inputs, out_path: str) -> AuditRun:
    """The whole classification job.

    Writes the conflict review CSV, stores the curated table, writes the
    audit CSV and the brand flag share, and returns the stored results."""
    t = inputs.t
    # The bought products feed both the conflict review and the curation:
    # store them once so the purchases and the catalogue are read once.
    inputs.bought.write.mode("errorifexists").parquet(f"{out_path}/bought")
    inputs.use_bought(spark.read.parquet(f"{out_path}/bought"))
    conflicts_csv = f"{out_path}/flag_conflicts_csv"
    conflicts = flag_conflicts_of(inputs.bought)
    write_csv_file(conflicts, _full_order(conflicts, CONFLICT_ORDER), conflicts_csv)
    inputs.curated.write.mode("errorifexists").parquet(f"{out_path}/curated")
    curated = spark.read.parquet(f"{out_path}/curated")
    audit = audit_list_of(curated, t.excluded_products, exclusions_small(t))
    audit.write.mode("errorifexists").parquet(f"{out_path}/audit")
    audit = spark.read.parquet(f"{out_path}/audit")
    audit_csv = f"{out_path}/audit_csv"
    write_csv_file(audit, _full_order(audit, AUDIT_ORDER), audit_csv)
    flag_share_by(curated, "brand", "hfss").write.mode("errorifexists").parquet(f"{out_path}/brand_flag_share")
    return AuditRun(audit, curated, spark.read.parquet(f"{out_path}/brand_flag_share"), conflicts_csv, audit_csv)


# Jobs ---------------------------------------------------------------------


def match_category_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every master listing with its most specific category rule(s)."""
    t = PanelTables(spark, data_dir)
    listings = t.product_master.select("product", "source_file", "market", "sub_market", "extended")
    return match_most_specific_rule(listings, t.category_rules, small=rules_small(t)).select(
        "product", "source_file", "market", "sub_market", "extended", "category"
    )


def classified_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored products in regulated categories, plus unused rules."""
    return Inputs(spark, data_dir).catalogue


def bought_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct catalogue products bought in 2023 per area and shop."""
    return Inputs(spark, data_dir).bought


def flag_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbouring bought products with equal descriptions and different
    flags; the review list is also written as a sorted CSV file."""
    inputs = Inputs(spark, data_dir)
    path = new_output_path(spark, "flag_conflicts")
    conflicts = flag_conflicts_of(inputs.bought)
    conflicts.write.mode("errorifexists").parquet(f"{path}/table")
    stored = spark.read.parquet(f"{path}/table")
    write_csv_file(stored, _full_order(stored, CONFLICT_ORDER), f"{path}/csv")
    return stored


def flag_conflict_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bought row whose description carries both flags somewhere."""
    bought = Inputs(spark, data_dir).bought
    return group_conflicts(bought, "prod_desc_no_size", "hfss").select(*BOUGHT_COLUMNS)


def curated_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curated table, stored for the reports and read back."""
    inputs = Inputs(spark, data_dir)
    path = new_output_path(spark, "curated_products")
    inputs.curated.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def shop_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bought rows per shop group and per shop, before shop exclusions."""
    inputs = Inputs(spark, data_dir)
    t = inputs.t
    kept = without_products(inputs.bought, t.excluded_products, 1, exclusions_small(t))
    stacked = kept.select(
        F.explode(
            F.array(
                F.struct(F.lit("shop_level_2").alias("shop_level"), F.col("shop_level_2").alias("shop")),
                F.struct(F.lit("shop_level_3").alias("shop_level"), F.col("shop_level_3").alias("shop")),
            )
        ).alias("__s")
    ).select("__s.shop_level", "__s.shop")
    return (
        stacked.where(F.col("shop").isNotNull())
        .groupBy("shop_level", "shop")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    )


def residual_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated rows whose description still occurs more than once."""
    curated = Inputs(spark, data_dir).curated
    return duplicate_groups(curated, "prod_desc_no_size", skip_blank=True).select(*CURATED_COLUMNS)


def hfss_audit_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sorted audit list of regulated products bought in 2023, with the
    review CSV, curated table, audit CSV and brand report written beside it."""
    inputs = Inputs(spark, data_dir)
    return run_hfss_audit(spark, inputs, new_output_path(spark, "hfss_audit")).audit


def export_audit_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit list as CSV lines (header first), also written as one file."""
    inputs = Inputs(spark, data_dir)
    t = inputs.t
    audit = audit_list_of(inputs.curated, t.excluded_products, exclusions_small(t))
    lines = csv_lines(audit, _full_order(audit, AUDIT_ORDER))
    path = new_output_path(spark, "audit_csv")
    lines.write.mode("errorifexists").parquet(f"{path}/lines")
    stored = spark.read.parquet(f"{path}/lines")
    write_text_file(stored, f"{path}/csv")
    return stored


def brand_products(spark: SparkSession, data_dir: str, name: str | None = None, pattern: str | None = "Crisps") -> DataFrame:
    """Curated products of one brand, by exact name or by pattern."""
    return brand_products_of(Inputs(spark, data_dir).curated, name, pattern)


def brand_flag_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-number percentage of each brand's curated products flagged."""
    return flag_share_by(Inputs(spark, data_dir).curated, "brand", "hfss")


def brand_flag_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense brand × flag count table with row percentages."""
    curated = Inputs(spark, data_dir).curated
    return dense_crosstab(curated, "brand", "hfss", "freq", "pct").select(
        "brand", F.col("hfss").cast("int"), "freq", "pct"
    )


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category of curated products: rounded total and flag shares."""
    return category_summary_of(Inputs(spark, data_dir).curated)


def catalogue_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, share flagged and blank descriptions of the catalogue."""
    return catalogue_profile_of(Inputs(spark, data_dir).catalogue)


def unclassified_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored master listings that no category rule covers."""
    inputs = Inputs(spark, data_dir)
    listings, matches = inputs.listings_with_rules()
    matched = matches.select(F.col("product").alias("__mp"), F.col("source_file").alias("__mf")).distinct()
    out = listings.join(
        matched, (F.col("product") == F.col("__mp")) & (F.col("source_file") == F.col("__mf")), "left_anti"
    )
    return out.select("product", "source_file", "market", "sub_market", "extended", "hfss")


def unused_category_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rules that no scored listing matches, with their copies."""
    inputs = Inputs(spark, data_dir)
    t = inputs.t
    _, matches = inputs.listings_with_rules()
    unused = unmatched_rules(t.category_rules, matches, rules_small(t))
    return unused.groupBy("category", "market", "sub_market", "extended").agg(
        F.count(F.lit(1)).cast("bigint").alias("copies")
    )


def rule_table_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (market, sub_market): rule counts, repeats, specific rules,
    whether a fallback exists and the number of categories."""
    rules = PanelTables(spark, data_dir).category_rules
    copies = rules.groupBy("category", "market", "sub_market", "extended").agg(F.count(F.lit(1)).alias("__c"))
    out = copies.groupBy("market", "sub_market").agg(
        F.sum("__c").alias("rules"),
        F.sum(F.col("__c") - 1).alias("repeated"),
        F.sum(F.when(F.col("extended").isNotNull(), F.col("__c")).otherwise(0)).alias("specific"),
        F.bool_or(F.col("extended").isNull()).alias("has_fallback"),
        F.count_distinct("category").alias("categories"),
    )
    return out.select(
        "market",
        "sub_market",
        F.col("rules").cast("bigint"),
        F.col("repeated").cast("bigint"),
        F.col("specific").cast("bigint"),
        "has_fallback",
        F.col("categories").cast("bigint"),
    )


def exclusion_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per excluded (prodcode, review round): times listed, bought rows and
    (for the second round) curated rows it removes."""
    inputs = Inputs(spark, data_dir)
    t = inputs.t
    listed = t.excluded_products.groupBy("prodcode", "review_round").agg(F.count(F.lit(1)).alias("listed"))
    bought = inputs.bought.groupBy(F.col("prodcode").alias("__bp")).agg(F.count(F.lit(1)).alias("__bought"))
    curated = inputs.curated.groupBy(F.col("prodcode").alias("__cp")).agg(F.count(F.lit(1)).alias("__curated"))
    out = listed.join(bought, F.col("prodcode") == F.col("__bp"), "left").join(
        curated, F.col("prodcode") == F.col("__cp"), "left"
    )
    return out.select(
        "prodcode",
        "review_round",
        F.col("listed").cast("bigint"),
        F.coalesce(F.col("__bought"), F.lit(0)).cast("bigint").alias("bought_rows"),
        F.when(F.col("review_round") == 2, F.coalesce(F.col("__curated"), F.lit(0)))
        .cast("bigint")
        .alias("curated_rows"),
    )


def shop_exclusion_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per excluded shop name: bought rows its exclusion removes."""
    inputs = Inputs(spark, data_dir)
    t = inputs.t
    kept = without_products(inputs.bought, t.excluded_products, 1, exclusions_small(t))
    per_shop = kept.groupBy(F.col("shop_level_3").alias("__s")).agg(F.count(F.lit(1)).alias("__n"))
    shops = t.excluded_shops.select("shop_level_3").distinct()
    out = shops.join(per_shop, F.col("shop_level_3") == F.col("__s"), "left")
    return out.select("shop_level_3", F.coalesce(F.col("__n"), F.lit(0)).cast("bigint").alias("n_rows"))


def npm_distribution_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of current scores per regulated category."""
    cat = Inputs(spark, data_dir).catalogue.where(F.col("product").isNotNull())
    per_product = cat.select("category", "product", "npm", "hfss").distinct()
    out = per_product.groupBy("category").agg(
        F.count_distinct("product").alias("products"),
        F.min("npm").alias("min_npm"),
        F.max("npm").alias("max_npm"),
        F.avg("npm").alias("mean_npm"),
        F.count_distinct(F.when(F.col("hfss") == 1, F.col("product"))).alias("flagged"),
    )
    return out.select(
        "category",
        F.col("products").cast("bigint"),
        F.col("min_npm").cast("int"),
        F.col("max_npm").cast("int"),
        F.col("mean_npm").cast("double"),
        F.col("flagged").cast("bigint"),
    )


def names_snapshot_diff(spark: SparkSession, data_dir: str, first: int = 2022, second: int = 2023) -> DataFrame:
    """Rows of one name snapshot beyond their count in the other."""
    names = PanelTables(spark, data_dir).product_names
    cols = ("product", "vf_title", "long_desc")
    a = names.where(F.col("snapshot_year") == first).select(*cols)
    b = names.where(F.col("snapshot_year") == second).select(*cols)
    left = a.exceptAll(b).select(F.lit(f"{first}_only").alias("side"), *cols)
    right = b.exceptAll(a).select(F.lit(f"{second}_only").alias("side"), *cols)
    return left.unionByName(right)


def strip_pack_size_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """2023 descriptions with the trailing pack-size groups removed."""
    names = names_of_year(PanelTables(spark, data_dir).product_names)
    return names.select("product", "long_desc", strip_pack_size("long_desc").alias("prod_desc_no_size"))


def read_names_keep_blank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All name snapshots with blank descriptions kept as ''."""
    return read_names_keep_blank(PanelTables(spark, data_dir).product_names)
