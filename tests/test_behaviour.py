"""Stockpiling, switching and the effect of a policy in one region."""

from __future__ import annotations

import random

import numpy as np
import pytest

from basketwise.plans import behaviour, behaviour_sql
from tests.helpers import assert_same, duck


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (behaviour.promotion_stockpiling, behaviour_sql.PROMOTION_STOCKPILING_SQL),
        (behaviour.category_switching, behaviour_sql.CATEGORY_SWITCHING_SQL),
    ],
)
def test_jobs_match_reference_sql(spark, data_root, scale, job, sql):
    data_dir = f"{data_root}/{scale}"
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_moves_add_up_to_losses_and_gains(spark):
    rng = random.Random(3)
    changes = [(h, c, f, rng.choice([0.0, rng.uniform(-50, 50)])) for h in range(30) for c in "abc" for f in (0, 1, None)]
    found = behaviour.switched_spend(spark.createDataFrame(changes, "hhdnum int, category string, hfss int, change double"), least=0.0).collect()
    for c, f in {(c, f) for _, c, f, _ in changes}:
        amounts = [x for _, *segment, x in changes if segment == [c, f]]
        assert sum(r.spend for r in found if (r.from_category, r.from_hfss) == (c, f)) == pytest.approx(-sum(x for x in amounts if x < 0))
        assert sum(r.spend for r in found if (r.to_category, r.to_hfss) == (c, f)) == pytest.approx(sum(x for x in amounts if x > 0))
    assert not [r for r in found if r.from_category is None and r.to_category is None]


def fitted_effects(observations: list[tuple], start: int) -> dict:
    """The same effects from one regression with all constants as columns."""
    homes, regions, months, share = (np.array(c) for c in zip(*observations, strict=True))
    constants = np.hstack([homes[:, None] == np.unique(homes), months[:, None] == np.unique(months)]).astype(float)
    out = {}
    for region in np.unique(regions):
        own = regions == region
        policy = (own & (months >= start)).astype(float)
        d = policy - constants @ np.linalg.lstsq(constants, policy, rcond=None)[0]
        counts = len(set(homes[own])), int(own.sum())
        if d @ d < 1e-9:
            out[region] = (*counts, None, None)
            continue
        design = np.column_stack([constants, policy])
        fit = np.linalg.lstsq(design, share, rcond=None)[0]
        errors = d * (share - design @ fit)
        spread = sum(errors[homes == h].sum() ** 2 for h in np.unique(homes)) ** 0.5
        out[region] = (*counts, fit[-1], spread / (d @ d))
    return out


def assert_effects(found: list, expected: dict) -> None:
    assert {r.region for r in found} == set(expected)
    for region, *values in found:
        assert values == [None if x is None else pytest.approx(x, abs=2e-8) for x in expected[region]]


def households_of(spark, observations: list[tuple]):
    homes: dict = {}
    for h, region, month, share in sorted(observations):
        months, shares = homes.setdefault((h, region), ([], []))
        months.append(month)
        shares.append(share)
    return spark.createDataFrame([(*k, *v) for k, v in homes.items()], "hhdnum bigint, region string, months array<int>, shares array<double>")


@pytest.mark.parametrize("regions", [["n"], ["n", "s", "w", "w"]])
def test_effect_equals_a_fit_with_all_constants(spark, regions):
    rng = random.Random(8)
    observations = [
        (h, regions[h % len(regions)], month, rng.random())
        for h in range(40) for month in (202210, 202211, 202212, 202301, 202302) if rng.random() < 0.6
    ]
    observations += [(99, "seen only after", 202302, 0.5), (98, "w", 202303, 0.1)]
    assert_effects(behaviour.region_effects(households_of(spark, observations), 202301).collect(), fitted_effects(observations, 202301))


def test_no_households(spark):
    assert behaviour.region_effects(households_of(spark, [(1, "n", 202301, 0.5)]).limit(0)).collect() == []


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_policy_effect_on_stored_tables(spark, data_root, scale):
    observations = duck(f"{data_root}/{scale}").sql(behaviour_sql.HOUSEHOLD_MONTH_SHARES_SQL).fetchall()
    assert_effects(behaviour.regional_policy_effect(spark, f"{data_root}/{scale}").collect(), fitted_effects(observations, 202301))
