"""Reporting spells, panel weights and changes of the HFSS share."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketwise.plans import changes, changes_sql, households
from tests.helpers import assert_same, duck


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (households.household_reporting_spells, changes_sql.HOUSEHOLD_REPORTING_SPELLS_SQL),
        (changes.reformulation_effect, changes_sql.REFORMULATION_EFFECT_SQL),
    ],
)
def test_jobs_match_reference_sql(spark, data_root, scale, job, sql):
    data_dir = f"{data_root}/{scale}"
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_parts_add_up_to_the_change(spark):
    rng = random.Random(4)
    rows = []
    for p in range(60):
        spend = [rng.choice([0.0, rng.uniform(1, 50)]) for _ in range(2)]
        rows.append(("a", p, *[x for s in spend for x in (s, s * rng.random())]))
    r = changes.share_change_parts(spark.createDataFrame(rows, "category string, prodcode int, s1 double, f1 double, s2 double, f2 double")).first()
    assert r["reformulated"] + r["switched"] + r["range_change"] == pytest.approx(r["share_2023"] - r["share_2022"], abs=3e-8)


def made_up_households(n: int, seed: int) -> list[tuple]:
    rng = np.random.default_rng(seed)
    s1, s2 = rng.gamma(2, 10, (2, n))
    return [("a", i, float(a), float(a * x), float(b), float(b * y)) for i, (a, b, x, y) in enumerate(zip(s1, s2, rng.beta(2, 3, n), rng.beta(2, 2.5, n), strict=True))]


SUMS = "category string, hhdnum bigint, s1 double, f1 double, s2 double, f2 double"


def test_interval_covers_the_true_change(spark):
    """Of many samples from one population, about 95% have the true change within
    their interval, and the standard error is that of the samples' changes."""
    many = [(str(k), *row[1:]) for k in range(150) for row in made_up_households(150, k)]
    found = changes.change_intervals(spark.createDataFrame(many, SUMS), 400).collect()
    truth = 2 / 4.5 - 2 / 5
    covered = np.mean([r["low"] <= truth <= r["high"] for r in found])
    assert 0.88 <= covered <= 0.99
    assert np.mean([r["std_error"] for r in found]) == pytest.approx(np.std([r["change"] for r in found]), rel=0.15)


def test_interval_does_not_depend_on_the_order(spark):
    rows = spark.createDataFrame([*made_up_households(500, 1), (None, 1, 1.0, 0.5, 0.0, 0.0)], SUMS)
    found = [sorted(map(tuple, changes.change_intervals(df, 200).collect()), key=repr) for df in (rows, rows.orderBy(F.desc("hhdnum")).repartition(7))]
    assert found[0] == found[1]
    assert found[0][1][:2] == (None, 1) or found[0][0][:2] == (None, 1)
    assert changes.change_intervals(rows, 200, seed=2).where("category = 'a'").first()["std_error"] != next(r for r in found[0] if r[0])[5]


def test_weights_meet_all_margins(spark, data_root):
    panel = spark.read.parquet(f"{data_root}/sf0.1/panel_households.parquet").where("panel_id is not null")
    panel = panel.groupBy("panel_year", "panel_id").agg(*[F.min(F.expr(f"nullif(nullif(trim({c}), ''), 'NA')")).alias(c) for c in ("region", "life_stage")], F.min("weight").alias("weight"))
    found = households.continuous_panel_weights(spark, f"{data_root}/sf0.1").where("new_weight is not null").select("panel_year", "panel_id", "new_weight")
    assert found.where("panel_year = 2023").count() > 0
    joined = panel.where("weight > 0").join(found, ["panel_year", "panel_id"], "left")
    for margin in ("region", "life_stage"):
        for r in joined.groupBy("panel_year", margin).agg(F.sum("weight").alias("all"), F.sum("new_weight").alias("new")).collect():
            assert r["new"] == pytest.approx(r["all"], rel=1e-6)


def test_weights_without_a_solution_are_null(spark):
    rows = [(2022, 1, "n", "x", 1.0, True), (2022, 2, "s", "x", 1.0, False), (2023, 1, "n", "x", 2.0, True), (2023, 2, "n", None, 1.0, True), (2023, 3, "n", None, 3.0, False)]
    found = households.reweighted(spark.createDataFrame(rows, "panel_year int, panel_id bigint, region string, life_stage string, weight double, reports boolean"))
    assert sorted(map(tuple, found.collect())) == [(2022, 1, 1.0, None), (2023, 1, 2.0, 2.0), (2023, 2, 1.0, 4.0)]
