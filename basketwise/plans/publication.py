"""A publication table in which no hidden cell can be worked out from the totals.

Every cell, totals included, joins a row to a column; a row's cells and its total
cancel out, and so do a column's.  Of the hidden cells, a value follows from the
shown ones exactly if the cell lies on no circle of hidden cells (row, column, row,
…, and back), since along a circle any amount can be added and taken off in turn.
"""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwise.operators.joins import broadcast_if
from basketwise.plans.common import panel_small, with_flag
from basketwise.plans.spend import household_regions
from basketwise.sources.tables import PanelTables

MIN_HOUSEHOLDS = 10
YEAR = 2023

CELLS = "all_regions boolean, region string, all_shops boolean, shop_level_2 string, spend double, enough boolean"


def way_between(cells: dict[tuple, float], cell: tuple) -> list[tuple] | None:
    """The cheapest way from ``cell``'s row to its column over other ``cells``."""
    ends: dict[tuple, list] = {}
    for c, cost in cells.items():
        if c != cell:
            row, column = (0, c[0]), (1, c[1])
            ends.setdefault(row, []).append((column, c, cost))
            ends.setdefault(column, []).append((row, c, cost))
    start, goal = (0, cell[0]), (1, cell[1])
    best, came, waiting = {start: 0.0}, {}, [(0.0, 0, start)]
    order = 0
    while waiting:
        cost, _, at = heapq.heappop(waiting)
        if at == goal:
            way = []
            while at != start:
                at, c = came[at]
                way.append(c)
            return way
        if cost > best[at]:
            continue
        for to, c, more in ends.get(at, ()):
            if cost + more < best.get(to, float("inf")):
                best[to], came[to] = cost + more, (at, c)
                order += 1
                heapq.heappush(waiting, (cost + more, order, to))
    return None


def revealed(hidden: set[tuple]) -> list[tuple]:
    """Hidden cells whose value follows from the shown ones."""
    return [c for c in sorted(hidden) if way_between(dict.fromkeys(hidden, 1.0), c) is None]


def protected_cells(values: dict[tuple, float], few: set[tuple]) -> set[tuple]:
    """Cells to hide so that those in ``few`` stay secret: ``few`` and as little of
    the rest as a search for cheap circles finds, none of them needlessly.

    ``values`` has the published amount of each ``(row, column)``, totals included."""
    hidden = set(few)
    for cell in sorted(few, key=lambda c: (-values[c], c)):
        # Hidden cells cost nothing; the small addition keeps circles short.
        cost = {c: 1e-9 if c in hidden else 1.0 + abs(v) for c, v in values.items()}
        hidden |= set(way_between(cost, cell) or ())
    for cell in sorted(hidden - few, key=lambda c: (-values[c], c)):
        if not revealed(hidden - {cell}):
            hidden.remove(cell)
    return hidden


def with_hidden_cells(cells: pd.DataFrame) -> pd.DataFrame:
    """``CELLS`` rows with ``hidden``."""
    rows = pd.factorize(pd.Series(list(zip(cells["all_regions"], cells["region"].fillna("\0"), strict=True))))[0]
    columns = pd.factorize(pd.Series(list(zip(cells["all_shops"], cells["shop_level_2"].fillna("\0"), strict=True))))[0]
    places = list(zip(rows.tolist(), columns.tolist(), strict=True))
    few = {p for p, enough in zip(places, cells["enough"], strict=True) if not enough}
    hidden = protected_cells(dict(zip(places, cells["spend"], strict=True)), few)
    return cells.assign(hidden=[p in hidden for p in places])


def published_table(purchases: DataFrame, min_households: int) -> DataFrame:
    """The table over ``(region, shop_level_2, panel_id, spend)`` purchases."""
    region, shop = F.col("region"), F.col("shop_level_2")
    buyers = purchases.groupBy("region", "shop_level_2", "panel_id").agg(F.coalesce(F.sum("spend"), F.lit(0.0)).alias("spend"))
    cells = buyers.groupingSets([[region, shop], [region], [shop], []], region, shop).agg(
        (F.grouping("region") == 1).alias("all_regions"), (F.grouping("shop_level_2") == 1).alias("all_shops"),
        F.sum("spend").alias("spend"), (F.count_distinct("panel_id") >= min_households).alias("enough"), F.count(F.lit(1)).alias("n"),
    ).where("n > 0")
    cells = cells.select("all_regions", "region", "all_shops", "shop_level_2", "spend", "enough")
    # One row per region and shop group, which are short lists of names.
    marked = cells.groupBy().applyInPandas(with_hidden_cells, f"{CELLS}, hidden boolean")
    return marked.select("all_regions", "region", "all_shops", "shop_level_2", "hidden", F.when(~F.col("hidden"), F.col("spend")).alias("hfss_spend"))


def protected_hfss_spend(spark: SparkSession, data_dir: str, min_households: int = MIN_HOUSEHOLDS, year: int = YEAR) -> DataFrame:
    """HFSS spend of panel households by region and shop group with all totals.

    Cells with fewer than ``min_households`` households are hidden, and so are further
    ones, so that no hidden amount follows from the others."""
    t = PanelTables(spark, data_dir)
    regions = broadcast_if(household_regions(t.panel_households.where(F.col("panel_year") == year)), panel_small(t))
    bought = t.shop_purchases.where(F.col("purchase_year") == year).groupBy("panel_id", "prodcode", "shop_level_2").agg(F.sum("spend").alias("spend"))
    flagged = with_flag(bought, t).where("flag = 1").join(regions, F.col("panel_id") == F.col("__rid"))
    return published_table(flagged, min_households)
