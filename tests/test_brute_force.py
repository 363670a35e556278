"""Reports without reference SQL, checked against brute-force answers
computed here: approximate reach and quantiles stay within their stated
error, and the promotion uplift equals a plain-Python computation."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from basketwise.plans import spend
from basketwise.plans.common import linked_lines
from basketwise.sources.tables import PanelTables


def test_households_per_product_within_tolerance(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    approx = {r.prodcode: r.households for r in spend.approx_households_per_product(spark, data_dir).collect()}
    lines = linked_lines(PanelTables(spark, data_dir), ("prodcode",)).where(F.col("prodcode").isNotNull())
    exact = {r.prodcode: r.n for r in lines.groupBy("prodcode").agg(F.count_distinct("hhdnum").alias("n")).collect()}
    assert set(approx) == set(exact)
    errors = [abs(approx[p] - n) / n for p, n in exact.items()]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_spend_quantiles_within_rank_tolerance(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    got = {r.market: r for r in spend.approx_spend_quantiles_by_market(spark, data_dir).collect()}
    lines = linked_lines(PanelTables(spark, data_dir), ("market", "amtspent")).where(F.col("amtspent").isNotNull())
    values: dict = {}
    for r in lines.select("market", "amtspent").collect():
        values.setdefault(r.market, []).append(r.amtspent)
    assert set(got) == set(values)
    for market, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[market].lines == n
        for q, v in ((0.5, got[market].p50), (0.9, got[market].p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, (market, q, v)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_promotion_uplift_by_hand(spark):
    # Product 1 sells 2 packs a week, and 3 in its promotion week, through a
    # third purchase of one pack.  Product 2 doubles from 4; 3 has no other week.
    rows = [(2023, 1, 1, week, False, 1.0) for week in (1, 1, 2, 2)]
    rows += [(2023, 1, 1, 3, True, 1.0), (2023, 1, 1, 3, False, 1.0), (2023, 1, 1, 3, True, 1.0)]
    rows += [(2023, 2, 0, 1, False, 4.0), (2023, 2, 0, 2, True, 8.0), (2023, 3, 1, 1, True, 5.0)]
    lines = spark.createDataFrame(rows, "year int, prodcode bigint, flag int, weeknum int, on_promotion boolean, packs double")
    got = {r.hfss: r for r in spend.uplift_by_flag(lines).collect()}
    assert (got[1].products, got[1].promo_weeks, got[1].base_weeks, got[1].promo_packs, got[1].expected_packs) == (1, 1, 2, 3.0, 2.0)
    assert math.isclose(got[1].uplift, 0.5) and math.isclose(got[0].uplift, 1.0)


def test_promotion_uplift_of_a_product_promoted_every_week(spark):
    # 10 packs a week without promotion and 20 if all are promoted; a quarter, half and
    # three quarters of the purchases are.
    rows = [(2023, 1, 1, week, i < week, (10 + 2.5 * week) / 4) for week in (1, 2, 3) for i in range(4)]
    lines = spark.createDataFrame(rows, "year int, prodcode bigint, flag int, weeknum int, on_promotion boolean, packs double")
    (got,) = spend.uplift_by_flag(lines).collect()
    assert (got.products, got.promo_weeks, got.base_weeks) == (1, 3, 0)
    assert math.isclose(got.promo_packs, 45) and math.isclose(got.expected_packs, 30)
    assert math.isclose(got.uplift, 0.5) and math.isclose(got.full_uplift, 1.0)


def test_promotion_uplift_runs_on_the_tables(spark, data_root):
    found = spend.promotion_uplift(spark, f"{data_root}/sf0.01").collect()
    assert {r.year for r in found} == {2022, 2023} and all(r.uplift > -1 for r in found)
