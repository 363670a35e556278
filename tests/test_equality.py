"""Table comparison with a tolerance against a search of all pairings."""

from __future__ import annotations

import math
import random
from collections import Counter
from functools import cache

import pytest

from basketwise.operators import equality
from basketwise.operators.equality import rows_without_partner, unpaired

SCHEMA = "id int, name string, x double, y double"


def most_pairs(a: list[tuple], b: list[tuple], tolerance: float) -> int:
    """The largest number of pairs, by trying every partner of every row."""

    def agree(p, q):
        same = all((u is None) == (v is None) and (u is None or u == v or (math.isnan(u) and math.isnan(v)) or abs(u - v) <= tolerance * max(abs(u), abs(v)))
                   for u, v in zip(p[2:], q[2:], strict=True))
        return p[:2] == q[:2] and same

    @cache
    def best(i: int, used: frozenset) -> int:
        if i == len(a):
            return 0
        return max([best(i + 1, used), *(1 + best(i + 1, used | {j}) for j in range(len(b)) if j not in used and agree(a[i], b[j]))])

    return best(0, frozenset())


@pytest.mark.parametrize("seed", range(3))
def test_as_many_rows_as_possible_are_paired(spark, seed):
    rng = random.Random(seed)
    near = [None, float("nan"), 0.0, -0.0, 100.0, 100.9, 101.8, 102.7, 103.6, -100.0, -101.0]
    a, b = ([(k, rng.choice(["é", None, ""]), rng.choice(near), rng.choice(near[4:8])) for k in range(12) for _ in range(rng.randrange(6))] for _ in range(2))
    rest = rows_without_partner(spark.createDataFrame(a, SCHEMA), spark.createDataFrame(b, SCHEMA), ("x", "y"), tolerance=0.01).collect()
    sides = Counter((r["side"], r["id"]) for r in rest)
    for k in range(12):
        mine, theirs = [r for r in a if r[0] == k], [r for r in b if r[0] == k]
        pairs = most_pairs(mine, theirs, 0.01)
        assert (sides["first", k], sides["second", k]) == (len(mine) - pairs, len(theirs) - pairs)
    shown = Counter(repr(tuple(r)[1:]) for r in rest if r["side"] == "first")
    assert not shown - Counter(repr(r).replace("-0.0", "0.0") for r in a)


def test_repeated_rows_count_each(spark):
    a = spark.createDataFrame([(1, "x", 1.0, 2.0)] * 5000, SCHEMA)
    b = spark.createDataFrame([(1, "x", 1.0 + 1e-9, 2.0)] * 4990, SCHEMA)
    assert rows_without_partner(a, b, ("x", "y")).count() == 10
    assert rows_without_partner(b, b, ("x", "y")).count() == 0
    assert rows_without_partner(a.limit(0), b.limit(0), ("x", "y")).count() == 0


def test_tasks_grow_with_the_rows(spark, monkeypatch):
    monkeypatch.setattr(equality, "ROWS_PER_TASK", 100, raising=False)
    a = spark.range(2000).selectExpr("int(id) id", "'x' name", "double(id) x", "1.5D y")
    rest = rows_without_partner(a, a.where("id >= 10"), ("x", "y"))
    assert rest.rdd.getNumPartitions() >= 40
    assert sorted(r.id for r in rest.collect()) == list(range(10))


def test_pairs_move_to_make_room():
    # The first may take either partner, the second only one.
    assert unpaired([5, 5], [5, 5], [[0, 1], [0]]) == ([0, 0], [0, 0])
    assert unpaired([3, 2], [4], [[0], [0]]) == ([0, 1], [0])
    assert unpaired([1], [], [[]]) == ([1], [])
