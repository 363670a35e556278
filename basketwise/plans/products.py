"""Products: current scores, decoded hierarchies and score coverage.

Score history, master and lookups are fixed-size tables; purchase lines are
the only table that grows.  Line-level work is reduced to product grain
(distinct tuples, counts) before it meets the product tables, so a product
that sits on a tenth of all lines is collapsed by map-side aggregation
instead of forming one oversized join or window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketwise.operators.dedup import ordered
from basketwise.operators.joins import HIERARCHY_LEVELS, broadcast_if, decode_codes
from basketwise.plans.common import (
    distinct_lines,
    latest_scores,
    linked_lines,
    lookups_small,
    new_output_path,
    panel_small,
    scores_small,
)
from basketwise.plans.linkage import linked_purchases
from basketwise.sources.fixed_width import parse_purchase_lines
from basketwise.sources.tables import PanelTables

CODE_COLUMNS = ("area", "market", "mktsector", "submkt", "extended")
LOOKUP_CODE_NAMES = ("area_code", "market_code", "sector_code", "submarket_code", "extended_code")
LOOKUP_NAME_NAMES = ("area_name", "market_name", "sector_name", "submarket_name", "extended_name")


def purchased_hierarchies(linked: DataFrame) -> DataFrame:
    """Distinct (prodcode, five codes) of linked purchase rows, non-null
    prodcode.  Partial aggregation collapses repeats before the shuffle."""
    return linked.where(F.col("prodcode").isNotNull()).select("prodcode", *CODE_COLUMNS).distinct()


def best_decoded_hierarchy(hierarchies: DataFrame, codes: DataFrame, small_lookups: bool) -> DataFrame:
    """One decoded hierarchy per product: smallest extended code (nulls
    last), then area, market, sector and submarket codes, then names."""
    decoded = decode_codes(hierarchies, codes, small=small_lookups)
    order = ordered(("extended", "area", "market", "mktsector", "submkt") + LOOKUP_NAME_NAMES)
    w = Window.partitionBy("prodcode").orderBy(*order)
    return decoded.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def score_lookup_of(linked: DataFrame, npm_scores: DataFrame, codes: DataFrame, small_lookups: bool = True) -> DataFrame:
    """One row per purchased and scored product: the latest score with the
    product's first decoded hierarchy.

    Every purchased hierarchy of a product pairs with every scored period,
    and the order is period, extended code, file_row, the other codes, the
    names.  The score part and the hierarchy part of that order are
    independent, so the winner is the latest score joined to the best
    hierarchy; the cross product is never formed."""
    latest = latest_scores(npm_scores)
    hier = purchased_hierarchies(linked)
    hier = hier.join(latest.select(F.col("product").alias("prodcode")), "prodcode", "left_semi")
    best = best_decoded_hierarchy(hier, codes, small_lookups)
    joined = latest.join(best, latest["product"] == best["prodcode"], "inner")
    return joined.select(
        "product",
        "period",
        "npm",
        "hfss",
        *[F.col(c).alias(n) for c, n in zip(CODE_COLUMNS, LOOKUP_CODE_NAMES)],
        *LOOKUP_NAME_NAMES,
    )


def flag_changes_of(npm_scores: DataFrame) -> DataFrame:
    """Products whose flag changed between consecutive scored periods."""
    rows = npm_scores.where(F.col("period").isNotNull() & F.col("hfss").isNotNull())
    w = Window.partitionBy("product").orderBy("period", "file_row")
    marked = rows.withColumn("__changed", (F.lag("hfss").over(w) != F.col("hfss")).cast("int"))
    order_key = F.struct("period", "file_row")
    out = marked.groupBy("product").agg(
        F.count(F.lit(1)).alias("scored_rows"),
        F.coalesce(F.sum("__changed"), F.lit(0)).alias("changes"),
        F.min_by("hfss", order_key).alias("first_flag"),
        F.max_by("hfss", order_key).alias("last_flag"),
    )
    return out.where(F.col("changes") >= 1).select(
        "product",
        F.col("scored_rows").cast("bigint"),
        F.col("changes").cast("bigint"),
        F.col("first_flag").cast("int"),
        F.col("last_flag").cast("int"),
    )


def master_conflicts_of(master: DataFrame) -> DataFrame:
    """Products listed more than once in the master, with the number of
    distinct hierarchies and files among their listings."""
    out = master.groupBy("product").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_distinct(F.struct("trading_area", "market", "sub_market", "extended")).alias("hierarchies"),
        F.count_distinct("source_file").alias("files"),
    )
    return out.where(F.col("listings") >= 2).select(
        "product", F.col("listings").cast("bigint"), F.col("hierarchies").cast("bigint"), F.col("files").cast("bigint")
    )


def unknown_codes_of(lines: DataFrame, codes: DataFrame, small_lookups: bool = True) -> DataFrame:
    """Per hierarchy level, the codes on distinct lines unknown to the
    lookups, with the number of lines carrying each.

    With small lookups, each code is checked against its level's broadcast
    lookup on the unshuffled lines, and only lines carrying an unknown code
    (a small share) are deduplicated and counted."""
    parsed = parse_purchase_lines(lines, CODE_COLUMNS)
    if small_lookups:
        flags = {}
        for column, level, _ in HIERARCHY_LEVELS:
            known = codes.where(F.col("code_level") == level).select(F.col("code").alias(f"__k_{column}")).distinct()
            known = known.withColumn(f"__in_{column}", F.lit(True))
            parsed = parsed.join(F.broadcast(known), F.col(column) == F.col(f"__k_{column}"), "left")
            flags[column] = F.col(column).isNotNull() & F.col(f"__in_{column}").isNull()
        unknown = parsed.withColumns({f"__u_{c}": f for c, f in flags.items()})
        any_unknown = None
        for c in flags:
            any_unknown = F.col(f"__u_{c}") if any_unknown is None else any_unknown | F.col(f"__u_{c}")
        candidates = unknown.where(any_unknown).dropDuplicates(["source_file", "line_no"])
        stacked = candidates.select(
            F.explode(
                F.array(
                    *[
                        F.struct(
                            F.lit(level).alias("code_level"),
                            F.when(F.col(f"__u_{column}"), F.col(column)).alias("code"),
                        )
                        for column, level, _ in HIERARCHY_LEVELS
                    ]
                )
            ).alias("__c")
        ).select("__c.code_level", "__c.code")
        per_code = stacked.where(F.col("code").isNotNull()).groupBy("code_level", "code").agg(
            F.count(F.lit(1)).alias("lines")
        )
        return per_code.select("code_level", F.col("code").cast("bigint"), F.col("lines").cast("bigint"))
    distinct = parsed.dropDuplicates(["source_file", "line_no"])
    stacked = distinct.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(level).alias("code_level"), F.col(column).alias("code"))
                    for column, level, _ in HIERARCHY_LEVELS
                ]
            )
        ).alias("__c")
    ).select("__c.code_level", "__c.code")
    per_code = stacked.where(F.col("code").isNotNull()).groupBy("code_level", "code").agg(
        F.count(F.lit(1)).alias("lines")
    )
    known = codes.select("code_level", "code").distinct()
    return per_code.join(known, ["code_level", "code"], "left_anti").select(
        "code_level", F.col("code").cast("bigint"), F.col("lines").cast("bigint")
    )


# Jobs ---------------------------------------------------------------------


def latest_score_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current score and flag of every product with a scored period."""
    return latest_scores(PanelTables(spark, data_dir).npm_scores)


def product_score_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchased and scored products with latest score and decoded
    hierarchy, stored as a table and read back."""
    t = PanelTables(spark, data_dir)
    # Only distinct hierarchies are needed: lines of linked households,
    # null household matching a null panel id, without per-line dedup.
    linked = linked_lines(t, ("prodcode",) + CODE_COLUMNS, distinct_positions=False, null_matches_null=True)
    lookup = score_lookup_of(linked, t.npm_scores, t.hierarchy_codes, lookups_small(t))
    path = new_output_path(spark, "product_score_lookup")
    lookup.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def duplicate_hierarchy_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product and hierarchy-code combinations on two or more linked rows."""
    t = PanelTables(spark, data_dir)
    linked = linked_purchases(t.purchase_lines, t.panel_households, panel_small(t))
    cols = ("prodcode",) + CODE_COLUMNS
    counts = linked.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    return counts.where(F.col("copies") >= 2).select(*cols, F.col("copies").cast("bigint"))


def decode_purchase_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct purchase line with its five decoded hierarchy names."""
    t = PanelTables(spark, data_dir)
    parsed = distinct_lines(t.purchase_lines, ("prodcode",) + CODE_COLUMNS)
    decoded = decode_codes(parsed, t.hierarchy_codes, small=lookups_small(t))
    return decoded.select("source_file", "line_no", "prodcode", *LOOKUP_NAME_NAMES)


def unknown_hierarchy_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hierarchy codes on purchase lines that the lookups do not know."""
    t = PanelTables(spark, data_dir)
    return unknown_codes_of(t.purchase_lines, t.hierarchy_codes, lookups_small(t))


def score_flag_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose flag changed over their score history."""
    return flag_changes_of(PanelTables(spark, data_dir).npm_scores)


def master_hierarchy_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products listed in the master more than once."""
    return master_conflicts_of(PanelTables(spark, data_dir).product_master)


def unscored_purchased_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchased products with no score row at all, with their reach."""
    t = PanelTables(spark, data_dir)
    lines = linked_lines(t, ("prodcode",)).where(F.col("prodcode").isNotNull())
    # Product grain before the anti join: a product on a tenth of all lines
    # is one row there.
    per_product = lines.groupBy("prodcode").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_distinct("hhdnum").cast("bigint").alias("households"),
    )
    scored = t.npm_scores.select(F.col("product").alias("prodcode")).distinct()
    return per_product.join(broadcast_if(scored, scores_small(t)), "prodcode", "left_anti")


def score_coverage_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of purchased product codes per market that have a current score."""
    t = PanelTables(spark, data_dir)
    lines = linked_lines(t, ("prodcode", "market"), distinct_positions=False)
    pairs = lines.select("market", "prodcode").distinct()
    scored = latest_scores(t.npm_scores).select(F.col("product").alias("__sp"), F.lit(True).alias("__scored"))
    marked = pairs.join(broadcast_if(scored, scores_small(t)), F.col("prodcode") == F.col("__sp"), "left")
    out = marked.groupBy("market").agg(
        F.count("prodcode").alias("products"),
        F.count_if(F.col("prodcode").isNotNull() & F.col("__scored").isNotNull()).alias("scored"),
    )
    return out.select(
        "market",
        F.col("products").cast("bigint"),
        F.col("scored").cast("bigint"),
        F.try_divide(F.col("scored").cast("double"), F.when(F.col("products") != 0, F.col("products"))).alias(
            "coverage"
        ),
    )
