"""Comparing two tables row by row, ignoring rounding noise in numbers."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TOLERANCE = 1.5e-8
ROWS_PER_TASK = 100_000


def agree(a: Column, b: Column, tolerance: float) -> Column:
    """Whether two numbers differ by at most ``tolerance`` of the larger one."""
    return (a == b) | (F.abs(a - b) <= tolerance * F.greatest(F.abs(a), F.abs(b)))


def _numbers_agree(a: list[float], b: list[float], tolerance: float) -> bool:
    return all(x == y or abs(x - y) <= tolerance * max(abs(x), abs(y)) for x, y in zip(a, b, strict=True))


def unpaired(first: list[int], second: list[int], partners: list[list[int]]) -> tuple[list[int], list[int]]:
    """What stays without partner when as many as possible are paired one to one.

    ``first`` and ``second`` count equal rows, and ``partners`` lists which of the
    second each of the first agrees with.  A pair may move to another partner if
    that makes room for one more (augmenting paths)."""
    left, free = list(first), list(second)
    paired: list[dict[int, int]] = [{} for _ in second]  # of each second, pairs with each first
    for i in range(len(first)):
        while left[i]:
            came: dict[int, tuple[int, int]] = {}  # second -> the first that reaches it, and that one's own second
            waiting = deque([(i, -1)])
            seen, end = {i}, None
            while waiting and end is None:
                at, through = waiting.popleft()
                for j in partners[at]:
                    if j in came:
                        continue
                    came[j] = (at, through)
                    if free[j]:
                        end = j
                        break
                    for k in paired[j]:
                        if k not in seen:
                            seen.add(k)
                            waiting.append((k, j))
            if end is None:
                break
            way, at = [], end
            while at >= 0:
                way.append((at, came[at][0]))
                at = came[at][1]
            moved = min([left[i], free[end], *(paired[way[n + 1][0]][way[n][1]] for n in range(len(way) - 1))])
            for n, (j, k) in enumerate(way):
                paired[j][k] = paired[j].get(k, 0) + moved
                if n + 1 < len(way):
                    before = paired[way[n + 1][0]]
                    before[k] -= moved
                    if not before[k]:
                        del before[k]
            left[i] -= moved
            free[end] -= moved
    return left, free


def rows_without_partner(first: DataFrame, second: DataFrame, numbers: tuple[str, ...], tolerance: float = TOLERANCE, sides: tuple[str, str] = ("first", "second")) -> DataFrame:
    """Rows of two tables of equal columns that are left when rows that agree are
    paired one to one, as many as possible; ``side`` names the table of each.

    Rows agree if each of ``numbers`` differs by at most ``tolerance`` of the larger
    absolute value and all other columns are equal.  Null equals only null, NaN only
    NaN, and a repeated row counts each time; negative zero comes back as zero.  No rows means that the tables agree.

    Equal rows are counted before they meet, so one row repeated without end is no
    large group.  Values are then cut into runs in which neighbours are close; only
    runs with several values on a side are left to the search for the best pairing.
    The rows are counted first and dealt to as many tasks as keep each one's sorts small.
    """
    columns = first.columns
    exact = [c for c in columns if c not in numbers]
    both = first.select(F.lit(True).alias("__side"), *columns).unionByName(second.select(F.lit(False).alias("__side"), *columns))
    missing = [F.when(F.col(c).isNull(), 1).when(F.isnan(c), 2).otherwise(0) for c in numbers]
    values = [F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0)) + F.lit(0.0) for c in numbers]
    counted = both.select(
        F.struct(*exact, *[m.alias(f"__missing_{i}") for i, m in enumerate(missing)]).alias("key"), F.array(*values).alias("values"), "__side",
    ).groupBy("key", "values", "__side").agg(F.count(F.lit(1)).alias("n"))
    counted = counted.repartition(-(-both.count() // ROWS_PER_TASK) or 1, "key")

    run: list[str] = []
    for i in range(len(numbers)):
        ordered = Window.partitionBy("key", *run).orderBy(F.col("values")[i])
        before = F.lag(F.col("values")[i]).over(ordered)
        # Twice the tolerance, so that rounding here never parts what agrees.
        counted = counted.withColumn("__cut", F.coalesce(~agree(before, F.col("values")[i], 2 * tolerance), F.lit(False)).cast("int"))
        counted = counted.withColumn(f"__run_{i}", F.sum("__cut").over(ordered))
        run.append(f"__run_{i}")
    entries = F.struct("values", "n")
    runs = counted.groupBy("key", *run).agg(
        F.collect_list(F.when(F.col("__side"), entries)).alias("a"), F.collect_list(F.when(~F.col("__side"), entries)).alias("b")
    ).select("key", "a", "b")

    plain = runs.where("size(a) <= 1 and size(b) <= 1").select("key", F.get("a", F.lit(0)).alias("a"), F.get("b", F.lit(0)).alias("b"))
    close = F.lit(True)
    for i in range(len(numbers)):
        close = close & agree(F.col("a.values")[i], F.col("b.values")[i], tolerance)
    pairs = F.when(close, F.least("a.n", "b.n")).otherwise(0)
    pairs = F.coalesce(pairs, F.lit(0))
    plain = plain.select("key", F.explode(F.array(*[
        F.struct(F.col(f"{x}.values").alias("values"), (F.col(f"{x}.n") - pairs).alias("left"), F.lit(x == "a").alias("side")) for x in "ab"
    ])).alias("rest"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rests = []
            for a, b in zip(batch["a"], batch["b"], strict=True):
                partners = [[j for j, y in enumerate(b) if _numbers_agree(x["values"], y["values"], tolerance)] for x in a]
                left, free = unpaired([int(x["n"]) for x in a], [int(y["n"]) for y in b], partners)
                rests.append([{"values": x["values"], "left": n, "side": side} for rows, rest, side in ((a, left, True), (b, free, False)) for x, n in zip(rows, rest, strict=True)])
            yield pd.DataFrame({"key": batch["key"], "rests": rests})

    key_type = runs.schema["key"].dataType.simpleString()
    crowded = runs.where("size(a) > 1 or size(b) > 1").mapInPandas(search, f"key {key_type}, rests array<struct<values: array<double>, left: bigint, side: boolean>>")
    rest = plain.unionByName(crowded.select("key", F.explode("rests").alias("rest"))).where("rest.left > 0")
    types = {f.name: f.dataType for f in first.schema}
    out = []
    for c in columns:
        if c in numbers:
            i = numbers.index(c)
            state = F.col(f"key.__missing_{i}")
            out.append(F.when(state == 0, F.col("rest.values")[i]).when(state == 2, F.lit(float("nan"))).cast(types[c]).alias(c))
        else:
            out.append(F.col("key")[c].alias(c))
    copies = F.explode(F.array_repeat(F.lit(0), F.col("rest.left").cast("int")))
    return rest.select(F.when(F.col("rest.side"), sides[0]).otherwise(sides[1]).alias("side"), *out, copies.alias("__copy")).drop("__copy")
