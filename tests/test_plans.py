"""Plan checks: no Python UDF, no cross product or nested-loop join, scans
read only the columns a job uses, and first-row dedup limits rows per group
before its shuffle."""

from __future__ import annotations

import re

import pytest

from basketwise.plans import classification, products, spend

JOBS = [
    products.latest_score_per_product,
    products.product_score_lookup,
    products.unknown_hierarchy_codes,
    products.score_coverage_by_market,
    classification.classified_catalogue,
    classification.bought_products,
    classification.flag_conflict_groups,
    classification.residual_duplicates,
    classification.brand_flag_share,
    classification.category_summary,
    classification.unused_category_rules,
    spend.hfss_spend_share_by_year,
    spend.region_hfss_share,
    spend.market_penetration,
    spend.brand_spend_share,
    spend.category_weighted_spend,
    spend.top_hfss_products_by_spend,
    spend.promotion_uplift,
    spend.weekly_hfss_share,
    spend.hfss_promo_share,
    spend.market_weekly_spend,
    spend.household_hfss_share,
    spend.household_purchase_summary,
    spend.weekly_panel_activity,
    spend.new_products_2023,
    spend.category_promo_mix,
    spend.household_hfss_trend,
    spend.publishable_hfss_spend,
    spend.approx_households_per_product,
    spend.approx_spend_quantiles_by_market,
    spend.shop_group_hfss_share,
    products.decode_purchase_hierarchy,
    products.score_flag_changes,
    products.unscored_purchased_products,
    classification.match_category_rules,
    classification.shop_coverage,
    classification.exclusion_impact,
    classification.npm_distribution_by_category,
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_udf_or_cross_product(spark, data_root, job):
    plan = _plan(job(spark, f"{data_root}/sf0.001"))
    for word in FORBIDDEN:
        assert word not in plan, word
    # A window without partition keys would gather all rows in one task.
    assert "Exchange SinglePartition" not in plan


def test_scans_are_pruned(spark, data_root):
    plan = _plan(spend.hfss_spend_share_by_year(spark, f"{data_root}/sf0.001"))
    # The panel is read for the two key columns only, the lines for two of three.
    assert "ReadSchema: struct<panel_id:bigint,panel_year:int>" in plan
    assert "ReadSchema: struct<source_file:string,line_no:bigint,record:string>" in plan
    assert "region" not in plan


def test_first_row_dedup_limits_before_shuffle(spark, data_root):
    plan = _plan(classification.curated_products_of(
        classification.Inputs(spark, f"{data_root}/sf0.001").bought,
        spark.read.parquet(f"{data_root}/sf0.001/excluded_products.parquet"),
        spark.read.parquet(f"{data_root}/sf0.001/excluded_shops.parquet"),
    ))
    assert "WindowGroupLimit" in plan


def test_neighbour_conflicts_not_windowed_by_description_alone(spark, data_root):
    bought = classification.Inputs(spark, f"{data_root}/sf0.001").bought
    plan = _plan(classification.flag_conflicts_of(bought))
    # Window nodes print "Window [functions], [partition keys], [order]".
    assert re.search(r"\], \[prod_desc_no_size#\d+, prodcode#\d+L?\], \[", plan)
    assert not re.search(r"\], \[prod_desc_no_size#\d+\], \[", plan)


def test_unknown_codes_same_with_and_without_broadcast(spark, data_root):
    from basketwise.sources.tables import PanelTables

    t = PanelTables(spark, f"{data_root}/odd")
    a = products.unknown_codes_of(t.purchase_lines, t.hierarchy_codes, small_lookups=True)
    b = products.unknown_codes_of(t.purchase_lines, t.hierarchy_codes, small_lookups=False)
    assert sorted(a.collect()) == sorted(b.collect())
    assert a.count() > 0


def test_lines_are_summed_before_they_meet_the_flags(spark, data_root, monkeypatch):
    """Without any broadcast, only sums per product are shuffled by product."""
    monkeypatch.setattr("basketwise.plans.common.scores_small", lambda t: False)
    for job in (spend.hfss_spend_share_by_year, spend.hfss_promo_share, spend.brand_spend_share, spend.promotion_uplift):
        plan = job(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
        above_the_join = plan[plan.index("Join LeftOuter"):].splitlines()[1]
        assert "Aggregate" in above_the_join, job.__name__


def test_lines_are_deduplicated_without_sorting(spark, data_root):
    from basketwise.plans.common import distinct_lines

    lines = spark.read.parquet(f"{data_root}/sf0.001/purchase_lines.parquet")
    assert "SortAggregate" not in _plan(distinct_lines(lines))
