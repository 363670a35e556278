"""Building blocks shared by the jobs: output folders, parsed and linked
purchase lines, current scores and product flags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketwise.operators.dedup import latest_per_key
from basketwise.session import new_output_path
from basketwise.operators.joins import BROADCAST_MAX_ROWS, broadcast_if
from basketwise.sources import tables as T
from basketwise.sources.fixed_width import parse_purchase_lines
from basketwise.sources.tables import PanelTables

# Wide dimensions (several text columns) are broadcast only below this size.
WIDE_BROADCAST_MAX_ROWS = 500_000


def panel_small(t: PanelTables) -> bool:
    return t.at_most(T.PANEL_HOUSEHOLDS, BROADCAST_MAX_ROWS)


def scores_small(t: PanelTables) -> bool:
    # A per-product table derived from the score history is never larger
    # than the history itself.
    return t.at_most(T.NPM_SCORES, BROADCAST_MAX_ROWS)


def lookups_small(t: PanelTables) -> bool:
    return t.at_most(T.HIERARCHY_CODES, BROADCAST_MAX_ROWS)


def rules_small(t: PanelTables) -> bool:
    return t.at_most(T.CATEGORY_RULES, BROADCAST_MAX_ROWS)


def master_small(t: PanelTables) -> bool:
    return t.at_most(T.PRODUCT_MASTER, WIDE_BROADCAST_MAX_ROWS)


def names_small(t: PanelTables) -> bool:
    return t.at_most(T.PRODUCT_NAMES, WIDE_BROADCAST_MAX_ROWS)


def exclusions_small(t: PanelTables) -> bool:
    return t.at_most(T.EXCLUDED_PRODUCTS, BROADCAST_MAX_ROWS) and t.at_most(T.EXCLUDED_SHOPS, BROADCAST_MAX_ROWS)


def distinct_lines(lines: DataFrame, fields: tuple[str, ...] | None = None) -> DataFrame:
    """Parsed purchase lines, one per delivered position (source_file,
    line_no).  All copies of a position carry the same record, so equal rows
    are its copies: with every column a grouping key, Spark hashes the lines
    and never sorts them.  Only the requested fields are parsed and shuffled."""
    return parse_purchase_lines(lines, fields).distinct()


def panel_keys(panel: DataFrame, keep_null_ids: bool = False) -> DataFrame:
    """Distinct (panel_year, panel_id) of the panel; non-null ids only
    unless ``keep_null_ids``."""
    if not keep_null_ids:
        panel = panel.where(F.col("panel_id").isNotNull())
    return panel.select(F.col("panel_year").alias("__pyear"), F.col("panel_id").alias("__pid")).distinct()


def linked_lines(
    t: PanelTables, fields: tuple[str, ...], distinct_positions: bool = True, null_matches_null: bool = False
) -> DataFrame:
    """Purchase lines of panel households: lines whose hhdnum is a panel_id
    of that year's panel (a null hhdnum matches a null panel_id only with
    ``null_matches_null``).

    With ``distinct_positions`` (the default) there is one row per
    delivered position.  Reports that only need distinct values (distinct
    products, pairs or buyers) pass False: repeated lines cannot change
    their result, and skipping the deduplication saves a shuffle of every
    line.  The panel is a small fixed table: a broadcast semi-join keeps the
    lines where they are."""
    needed = tuple(dict.fromkeys(("hhdnum",) + tuple(fields)))
    keys = broadcast_if(panel_keys(t.panel_households, null_matches_null), panel_small(t))
    hh = F.col("hhdnum").eqNullSafe(F.col("__pid")) if null_matches_null else F.col("hhdnum") == F.col("__pid")
    condition = (F.col("year") == F.col("__pyear")) & hh
    if t.parsed_lines_path:
        # Stored parsed lines are unique per position: no parse, no dedup shuffle.
        stored = t.spark.read.parquet(t.parsed_lines_path).select("source_file", "line_no", "year", *needed)
        return stored.join(keys, condition, "left_semi")
    linked = parse_purchase_lines(t.purchase_lines, needed).join(keys, condition, "left_semi")
    return linked.distinct() if distinct_positions else linked


def latest_scores(npm_scores: DataFrame) -> DataFrame:
    """The current score per product: the greatest non-null period, ties to
    the smallest file_row (the first in the delivered file)."""
    return latest_per_key(npm_scores, "product", "period", ties=("file_row",)).select(
        "product", "period", "npm", "hfss", "file_row"
    )


def product_flags(t: PanelTables) -> DataFrame:
    """(``__flag_product``, ``flag``): the current HFSS flag of each scored
    product, marked for broadcast when the score history is small."""
    flags = latest_scores(t.npm_scores).select(F.col("product").alias("__flag_product"), F.col("hfss").alias("flag"))
    return broadcast_if(flags, scores_small(t))


def with_flag(df: DataFrame, t: PanelTables, key: str = "prodcode") -> DataFrame:
    """Add ``flag``: the current HFSS flag of ``df[key]`` (null if unscored)."""
    flags = product_flags(t)
    return df.join(flags, df[key] == flags["__flag_product"], "left").drop("__flag_product")


def weighted_spend() -> F.Column:
    """amtspent × grossupfact; null when either is null (adds nothing)."""
    return F.col("amtspent") * F.col("grossupfact")


def total(c: F.Column) -> F.Column:
    """A sum that is 0 when no value contributes."""
    return F.coalesce(F.sum(c), F.lit(0.0))


def spend_share_measures(ws: F.Column, flag: F.Column) -> list[F.Column]:
    """weighted_spend, scored_spend, hfss_spend and hfss_share aggregates."""
    scored = total(F.when(flag.isNotNull(), ws))
    hfss = total(F.when(flag == 1, ws))
    return [
        total(ws).alias("weighted_spend"),
        scored.alias("scored_spend"),
        hfss.alias("hfss_spend"),
        F.try_divide(hfss, F.when(scored != 0, scored)).alias("hfss_share"),
    ]
