"""Trend breaks, similar descriptions and estimated flags."""

from __future__ import annotations

import random

import numpy as np
import pytest

from basketwise.operators.similarity import similar_sets
from basketwise.plans import estimates, estimates_sql
from tests.helpers import assert_same, duck


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (estimates.category_trend_break, estimates_sql.CATEGORY_TREND_BREAK_SQL),
        (estimates.similar_description_conflicts, estimates_sql.SIMILAR_DESCRIPTION_CONFLICTS_SQL),
    ],
)
def test_jobs_match_reference_sql(spark, data_root, scale, job, sql):
    data_dir = f"{data_root}/{scale}"
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_trend_break_is_a_least_squares_fit(spark):
    rng = random.Random(1)
    rows = [(c, w, 0.3 + 0.001 * w + (0.05 - 0.002 * (w - 53) if w >= 53 else 0) + rng.gauss(0, 0.02)) for c in "abc" for w in rng.sample(range(106), 70)]
    rows += [("few", 1, 0.5), ("few", 60, 0.5), ("few", 61, 0.4)]
    found = {r["category"]: r for r in estimates.trend_breaks(spark.createDataFrame(rows, "category string, week int, share double"), 53, "category").collect()}
    for c in "abc":
        t = np.array([w for k, w, _ in rows if k == c], float)
        after = t >= 53
        design = np.column_stack([np.ones(len(t)), t, after, after * (t - 53)])
        fit = np.linalg.lstsq(design, np.array([s for k, _, s in rows if k == c]), rcond=None)[0]
        assert (found[c]["level_change"], found[c]["slope_change"]) == pytest.approx(tuple(fit[2:]), abs=2e-8)
    assert tuple(found["few"])[1:] == (1, 2, None, None)


@pytest.mark.parametrize("least", [0.3, 0.5, 0.75, 1.0])
def test_similar_sets_match_all_pairs(spark, least):
    rng = random.Random(6)
    sets = sorted({tuple(sorted(rng.sample("abcdefghij", rng.randint(1, 8)))) for _ in range(150)})
    found = {(tuple(r["a"]), tuple(r["b"])) for r in similar_sets(spark.createDataFrame([(list(s),) for s in sets], "words array<string>"), least).collect()}
    assert found == {(a, b) for a in sets for b in sets if a < b and len({*a} & {*b}) / len({*a} | {*b}) >= least}


def test_own_flag_never_counts(spark):
    rows = [(1, 1, "a"), (2, 0, "a"), (3, 0, "a"), (4, 1, "b"), (5, None, "b"), (6, 1, None)]
    schema = "product int, hfss int, kind string"
    before = {r["product"]: r["rate"] for r in estimates.estimated_rates(spark.createDataFrame(rows, schema), ("kind",), "hfss").collect()}
    for i, (product, hfss, kind) in enumerate(rows):
        other = [*rows[:i], (product, 1 - (hfss or 0), kind), *rows[i + 1 :]]
        after = {r["product"]: r["rate"] for r in estimates.estimated_rates(spark.createDataFrame(other, schema), ("kind",), "hfss").collect()}
        assert after[product] == pytest.approx(before[product])
    assert before[5] > before[2] > before[1]


def test_predicted_flags_beat_the_majority(spark, data_root):
    found = estimates.predict_missing_flags(spark, f"{data_root}/sf0.01").collect()
    known = [r for r in found if r["hfss"] is not None]
    right = sum(r["hfss"] == r["predicted_hfss"] for r in known) / len(known)
    share = sum(r["hfss"] for r in known) / len(known)
    assert right >= max(share, 1 - share) + 0.1
    assert len({r["product"] for r in found}) == len(found) and all(r["predicted_hfss"] in (0, 1) for r in found)
