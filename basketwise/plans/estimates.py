"""Estimates over the panel: breaks in a trend and flags that are missing.

Purchase lines are summed first; what is fitted afterwards has one row per
category and week, or per product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwise.operators.similarity import similar_sets, word_set
from basketwise.plans.classification import Inputs
from basketwise.plans.common import latest_scores, total
from basketwise.plans.spend import flagged_spend, product_categories, spend_lines
from basketwise.sources.tables import PanelTables

BREAK_WEEK = 202301
FIRST_YEAR = 2022
YEAR_WEEKS = 53  # numbers of weeks run on by so many a year

MIN_SIMILARITY = 0.75

# Scores of other products with the same value count like this many of its own group.
PRIOR_PRODUCTS = 0.5


def week_number(weeknum: str = "weeknum") -> F.Column:
    """Weeks since the first of ``FIRST_YEAR``; null unless ``weeknum`` is a year
    and week of the two panel years."""
    week = F.col(weeknum)
    year, of_year = F.floor(week / 100), week % 100
    return F.when(year.between(FIRST_YEAR, FIRST_YEAR + 1) & of_year.between(1, YEAR_WEEKS), YEAR_WEEKS * (year - FIRST_YEAR) + of_year - 1)


def trend_breaks(weeks: DataFrame, break_at: int, *keys: str) -> DataFrame:
    """Change of level and of slope of ``share`` from ``week`` = ``break_at`` on.

    A trend with both changes free is one line before and another from the break
    on, so each is fitted by itself (least squares, every week counting once).
    Either side needs two weeks, else both changes are null."""
    since = F.col("week") - break_at
    sides = {"before": since < 0, "after": since >= 0}
    fits = []
    for name, side in sides.items():
        y, x = F.when(side, F.col("share")), F.when(side, since)
        fits += [F.count(x).alias(f"weeks_{name}"), F.regr_slope(y, x).alias(f"slope_{name}"), F.regr_intercept(y, x).alias(f"level_{name}")]
    fitted = weeks.groupBy(*keys).agg(*fits)
    enough = (F.col("weeks_before") >= 2) & (F.col("weeks_after") >= 2)
    changes = [F.when(enough, F.round(F.col(f"{x}_after") - F.col(f"{x}_before"), 8)).alias(f"{x}_change") for x in ("level", "slope")]
    return fitted.select(*keys, "weeks_before", "weeks_after", *changes)


def category_trend_break(spark: SparkSession, data_dir: str, break_week: int = BREAK_WEEK) -> DataFrame:
    """Did a regulated category's weekly HFSS spend share shift in level or slope in
    ``break_week``?  Weeks without scored spend are left out."""
    inputs = Inputs(spark, data_dir)
    lines = spend_lines(inputs.t, "weeknum").withColumn("week", week_number()).where("week is not null")
    spend = flagged_spend(inputs.t, lines, "week").where("flag is not null")
    weekly = spend.join(product_categories(inputs), F.col("prodcode") == F.col("__cp")).groupBy("category", "week").agg(
        (total(F.when(F.col("flag") == 1, F.col("ws"))) / F.nullif(total(F.col("ws")), F.lit(0.0))).alias("share")
    )
    break_at = YEAR_WEEKS * (break_week // 100 - FIRST_YEAR) + break_week % 100 - 1
    return trend_breaks(weekly.where("share is not null"), break_at, "category")


def conflicting_descriptions(bought: DataFrame, min_similarity: float) -> DataFrame:
    """Pairs of nearly equal descriptions in ``bought`` of which one occurs with flag
    0 and the other with flag 1; see ``similar_description_conflicts``."""
    named = bought.where("prod_desc_no_size is not null and hfss is not null")
    texts = named.groupBy(F.col("prod_desc_no_size").alias("desc")).agg(
        F.min("prodcode").alias("prodcode"), (F.min("hfss") == 0).alias("no"), (F.max("hfss") == 1).alias("yes")
    )
    texts = texts.withColumn("words", word_set("desc")).where(F.size("words") > 0)
    # Texts with the same words are compared with others once.
    sets = texts.select("words").distinct()
    pairs = similar_sets(sets, min_similarity).unionByName(sets.select(F.col("words").alias("a"), F.col("words").alias("b"), F.lit(1.0).alias("similarity")))
    a, b = (texts.select(*[F.col(c).alias(f"{c}_{x}") for c in texts.columns]) for x in "ab")
    found = pairs.join(a, F.col("a") == F.col("words_a")).join(b, F.col("b") == F.col("words_b"))
    found = found.where("(no_a and yes_b) or (yes_a and no_b)").where("a < b or desc_a < desc_b")
    in_order = F.col("desc_a") < F.col("desc_b")
    return found.select(
        F.least("desc_a", "desc_b").alias("desc_a"), F.greatest("desc_a", "desc_b").alias("desc_b"), "similarity",
        F.when(in_order, F.col("prodcode_a")).otherwise(F.col("prodcode_b")).alias("prodcode_a"),
        F.when(in_order, F.col("prodcode_b")).otherwise(F.col("prodcode_a")).alias("prodcode_b"),
    )


def similar_description_conflicts(spark: SparkSession, data_dir: str, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Review list of bought products whose size-free descriptions are nearly equal
    while their HFSS flags differ.

    Similarity is the part of two descriptions' words that both have."""
    return conflicting_descriptions(Inputs(spark, data_dir).bought, min_similarity)


def estimated_rates(rows: DataFrame, groups: tuple[str, ...], outcome: str, prior: float = PRIOR_PRODUCTS) -> DataFrame:
    """``rows`` with ``rate``: how often ``outcome`` is 1 among similar other rows.

    ``groups`` go from the widest to the narrowest.  The rate of a group is that of
    its other members, drawn towards the rate of the wider group as if that were
    ``prior`` members, so a small group says little and a missing one nothing.  A
    row's own outcome never counts."""
    known, own = F.col(outcome).isNotNull().cast("int"), F.coalesce(outcome, F.lit(0))
    rate = F.lit(0.5)
    rows = rows.withColumn("__all", F.lit(0))
    for group in ("__all", *groups):
        sums = rows.where(F.col(group).isNotNull()).groupBy(F.col(group).alias("__group")).agg(F.sum(known).alias("__n"), F.sum(own).alias("__ones"))
        rows = rows.join(sums, F.col(group) == F.col("__group"), "left").withColumn("rate", rate)
        others = (F.col("__ones") - own + prior * F.col("rate")) / (F.col("__n") - known + prior)
        rows = rows.withColumn("rate", F.coalesce(others, F.col("rate"))).drop("__group", "__n", "__ones")
        rate = F.col("rate")
    return rows.drop("__all")


def family(text: str) -> F.Column:
    """A title's words without those that hold digits or a lone x (pack sizes)."""
    words = F.filter(F.split(F.upper(text), r"[^\p{L}\p{M}\p{Nd}&]+"), lambda w: (w != "") & (w != "X") & ~w.rlike("[0-9]"))
    return F.when(F.size(words) > 0, F.array_join(words, " "))


def predict_missing_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The HFSS flag that a product probably has, next to its current one if any.

    Estimated from the flags of other products in its sub-market, its extended
    category, its brand there, and its family of pack sizes.  Products with a flag
    are predicted as if they had none, so comparing both columns tells how good the
    estimates are."""
    t = PanelTables(spark, data_dir)
    listings = t.product_master.groupBy("product").agg(F.min(F.struct("market", "sub_market", "extended", "brand", "product_desc")).alias("m")).select("product", "m.*")
    titles = t.product_names.groupBy(F.col("product").alias("__np")).agg(F.max(F.struct("snapshot_year", "vf_title")).alias("n")).select("__np", "n.vf_title")
    flags = latest_scores(t.npm_scores).select(F.col("product").alias("__sp"), "hfss")
    rows = listings.join(titles, F.col("product") == F.col("__np"), "left").join(flags, F.col("product") == F.col("__sp"), "left")

    def joined(*columns: str) -> F.Column:
        given = F.lit(True)
        for c in columns:
            given = given & F.col(c).isNotNull()
        return F.when(given, F.concat_ws("\t", *columns))

    rows = rows.select(
        "product", "hfss", joined("market", "sub_market").alias("in_market"), joined("market", "sub_market", "extended").alias("in_extended"),
        joined("market", "sub_market", "extended", "brand").alias("of_brand"), F.coalesce(family("vf_title"), family("product_desc")).alias("family"),
    )
    rated = estimated_rates(rows, ("in_market", "in_extended", "of_brand", "family"), "hfss")
    return rated.select("product", "hfss", (F.col("rate") > 0.5).cast("int").alias("predicted_hfss"))
