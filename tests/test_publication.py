"""Hidden cells of publication tables against linear algebra."""

from __future__ import annotations

import random

import numpy as np
import pytest

from basketwise.plans import publication


def follows(cells: list[tuple], hidden: set[tuple]) -> set[tuple]:
    """Hidden cells that are the same in all solutions of the table's sums."""
    unknown = sorted(hidden)
    if not unknown:
        return set()
    # The last row and column hold totals, so each line adds up to zero with its total negative.
    rows, columns = {r for r, _ in cells}, {c for _, c in cells}
    sums = [[(1 if c != max(columns) else -1) if r == line else 0 for r, c in unknown] for line in rows]
    sums += [[(1 if r != max(rows) else -1) if c == line else 0 for r, c in unknown] for line in columns]
    matrix = np.array(sums, float)
    rank = np.linalg.matrix_rank(matrix)
    return {c for i, c in enumerate(unknown) if np.linalg.matrix_rank(np.vstack([matrix, np.eye(len(unknown))[i]])) == rank}


@pytest.mark.parametrize("seed", range(60))
def test_no_hidden_cell_follows_and_none_is_hidden_needlessly(seed):
    rng = random.Random(seed)
    rows, columns = rng.randint(1, 5), rng.randint(1, 5)
    inner = {(r, c): rng.uniform(1, 100) for r in range(rows) for c in range(columns) if rng.random() < 0.8} or {(0, 0): 1.0}
    values = dict(inner)
    for (r, c), v in inner.items():
        for total in ((r, 9), (9, c), (9, 9)):
            values[total] = values.get(total, 0) + v
    few = {c for c in inner if rng.random() < 0.2} | ({(rng.choice(list(inner))[0], 9)} if rng.random() < 0.2 else set())
    hidden = publication.protected_cells(values, few)
    assert few <= hidden and not follows(list(values), hidden)
    assert set(publication.revealed(few)) == follows(list(values), few)
    for cell in hidden - few:
        assert follows(list(values), hidden - {cell})
    assert few or not hidden


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_published_table_adds_up(spark, data_root, scale):
    found = publication.protected_hfss_spend(spark, f"{data_root}/{scale}").collect()
    open_table = publication.protected_hfss_spend(spark, f"{data_root}/{scale}", min_households=0).collect()
    full = {tuple(r)[:4]: r["hfss_spend"] for r in open_table}
    assert not any(r["hidden"] for r in open_table) and len(full) == len(found)
    assert all(r["hfss_spend"] == (None if r["hidden"] else pytest.approx(full[tuple(r)[:4]])) for r in found)
    inner = sum(v for k, v in full.items() if not k[0] and not k[2])
    assert inner == pytest.approx(full[True, None, True, None])
    hidden = {((r["all_regions"], r["region"] or ""), (r["all_shops"], r["shop_level_2"] or "")) for r in found if r["hidden"]}
    cells = [((a, b or ""), (c, d or "")) for a, b, c, d in full]
    assert hidden and not follows(cells, hidden)
