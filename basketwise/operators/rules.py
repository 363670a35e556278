"""Most-specific rule matching.

A rule names a market, a sub-market and optionally an extended name.  A rule
with an extended name applies only to listings with that name; a rule
without one is the fallback for its (market, sub-market).  A listing uses
the specific rules that name it when any exist, else the fallback rules.
Comparison is exact text; a missing market or sub-market matches nothing.

Rules are a small fixed table, so both steps are broadcast equi-joins and
the listings are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketwise.operators.joins import broadcast_if

RULE_KEY = ("market", "sub_market", "extended")


def match_most_specific_rule(
    listings: DataFrame,
    rules: DataFrame,
    small: bool = True,
    rule_columns: tuple[str, ...] = ("category",),
    keep_rule_extended: bool = False,
) -> DataFrame:
    """Each listing paired with each matching rule (a rule stored twice
    pairs twice); listings with no matching rule are dropped.

    ``listings`` needs ``market``, ``sub_market`` and ``extended``; the
    output adds ``rule_columns`` (and ``rule_extended`` on request)."""
    specific_keys = (
        rules.where(F.col("extended").isNotNull())
        .select(
            F.col("market").alias("__sm"),
            F.col("sub_market").alias("__ss"),
            F.col("extended").alias("__se"),
        )
        .distinct()
        .withColumn("__has_specific", F.lit(True))
    )
    # Step 1: does a specific rule name this listing?  The rule extended to
    # join on is then the listing's own, otherwise null (the fallback).
    marked = listings.join(
        broadcast_if(specific_keys, small),
        (F.col("market") == F.col("__sm")) & (F.col("sub_market") == F.col("__ss")) & (F.col("extended") == F.col("__se")),
        "left",
    )
    marked = marked.withColumn(
        "__ext_key", F.when(F.col("__has_specific"), F.col("extended")).otherwise(F.lit(None).cast("string"))
    ).drop("__sm", "__ss", "__se", "__has_specific")
    # Step 2: join to the rules on (market, sub_market, extended <=> key).
    r = rules.select(
        F.col("market").alias("__rm"),
        F.col("sub_market").alias("__rs"),
        F.col("extended").alias("rule_extended"),
        *[F.col(c) for c in rule_columns],
    )
    matched = marked.join(
        broadcast_if(r, small),
        (F.col("market") == F.col("__rm"))
        & (F.col("sub_market") == F.col("__rs"))
        & F.col("__ext_key").eqNullSafe(F.col("rule_extended")),
        "inner",
    ).drop("__rm", "__rs", "__ext_key")
    if not keep_rule_extended:
        matched = matched.drop("rule_extended")
    return matched


def unmatched_rules(rules: DataFrame, matches: DataFrame, small: bool = True) -> DataFrame:
    """Stored rule rows (repeats kept) that no match used.

    ``matches`` must carry ``category``, ``market``, ``sub_market`` and
    ``rule_extended`` from ``match_most_specific_rule``; a rule is identified
    by its four values, compared null-safely."""
    used = matches.select(
        F.col("category").alias("__uc"),
        F.col("market").alias("__um"),
        F.col("sub_market").alias("__us"),
        F.col("rule_extended").alias("__ue"),
    ).distinct()
    cond = (
        F.col("category").eqNullSafe(F.col("__uc"))
        & F.col("market").eqNullSafe(F.col("__um"))
        & F.col("sub_market").eqNullSafe(F.col("__us"))
        & F.col("extended").eqNullSafe(F.col("__ue"))
    )
    return rules.join(used, cond, "left_anti")
