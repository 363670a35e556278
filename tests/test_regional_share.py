"""Shares per week and region after every arrival, against a plain computation."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from basketwise.streaming.corrections import DELIVERY_SCHEMA
from basketwise.streaming.regional_share import read_regional_share, start_regional_share_stream

REGIONS = {(2022, 1): "north", (2022, 2): None, (2022, None): "west", (2023, 1): "south"}
FLAGS = {10: 1, 11: 0, 12: None}


def made_up_line(home: int | None, product: int, week: int | None, spent: float) -> str:
    """An invented purchase record with only the fields that the report uses."""
    line = [" "] * 140
    for at, width, value in ((0, 6, home), (10, 6, product), (27, 6, week), (93, 8, spent), (125, 11, 2.0)):
        line[at : at + width] = f"{'' if value is None else value:>{width}}"
    return "".join(line)


def made_up_deliveries() -> list[tuple]:
    """``(file_id, file_name, panel_year, delivered_at, lines)`` of invented files, some
    delivered twice: broken off at first, unchanged, or without any line in the end."""
    rng, out = random.Random(2), []
    for k in range(6):
        lines = [(rng.choice([1, 2, 3, None]), rng.choice([10, 11, 12, 13]), rng.choice([202201, 202202, None]), rng.randrange(1, 90) / 4) for _ in range(30)]
        versions = {0: [lines[:7], lines], 1: [lines, lines], 2: [lines, []]}.get(k, [lines])
        out += [(10 * k + n, f"{k}.txt", 2022 + k % 2, dt.datetime(2023, 1, 1 + n), v) for n, v in enumerate(versions)]
    return out


def expected(deliveries: list[tuple]) -> dict:
    latest = {name: (year, lines) for _, name, year, _, lines in sorted(deliveries, key=lambda d: (d[3], d[0]))}
    sums: dict = {}
    for year, lines in latest.values():
        for home, product, week, spent in lines:
            if week is not None and (year, home) in REGIONS:
                row = sums.setdefault((week, REGIONS[year, home]), [0, 0.0, 0.0, 0.0])
                flag = FLAGS.get(product)
                for i, x in enumerate((1, 2 * spent, 2 * spent * (flag is not None), 2 * spent * (flag == 1))):
                    row[i] += x
    return {k: (*v, v[3] / v[2] if v[2] else None) for k, v in sums.items()}


@pytest.mark.parametrize("seed", [1, 2])
def test_current_after_every_arrival(spark, scratch_dir, seed):
    panel = [(*home, region) for home, region in REGIONS.items()] + [(2022, 1, "south"), (2022, 1, None)]
    panel = spark.createDataFrame(panel, "panel_year int, panel_id bigint, region string")
    scores = [(p, 202201, 5, flag, p) for p, flag in FLAGS.items()] + [(10, 202112, 1, 0, 1)]
    scores = spark.createDataFrame(scores, "product bigint, period int, npm int, hfss int, file_row bigint")
    landing, table, checkpoint = (f"{scratch_dir}/{x}" for x in ("landing", "table", "checkpoint"))
    deliveries = made_up_deliveries()
    random.Random(seed).shuffle(deliveries)
    seen = []
    for part in (deliveries[:4], deliveries[4:], deliveries[:1] * 2):  # the last lands again, twice at once
        rows = [(*d[:4], "".join(made_up_line(*line) + "\n" for line in d[4])) for d in part]
        spark.createDataFrame(rows, DELIVERY_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        start_regional_share_stream(spark, landing, panel, scores, table, checkpoint).awaitTermination()
        seen += part
        found = {(r.weeknum, r.region): tuple(r)[2:] for r in read_regional_share(spark, table).collect()}
        assert found == {k: pytest.approx(v) for k, v in expected(seen).items()}


def test_a_repeated_batch_changes_nothing(spark, scratch_dir):
    """With a new checkpoint, all deliveries are taken up again."""
    panel = spark.createDataFrame([(2022, 1, "north")], "panel_year int, panel_id bigint, region string")
    scores = spark.createDataFrame([(10, 202201, 5, 1, 1)], "product bigint, period int, npm int, hfss int, file_row bigint")
    rows = [(1, "a.txt", 2022, dt.datetime(2022, 2, 1), made_up_line(1, 10, 202201, 3.5))]
    spark.createDataFrame(rows, DELIVERY_SCHEMA).write.parquet(f"{scratch_dir}/landing")
    for run in range(2):
        start_regional_share_stream(spark, f"{scratch_dir}/landing", panel, scores, f"{scratch_dir}/table", f"{scratch_dir}/checkpoint{run}").awaitTermination()
        assert [tuple(r) for r in read_regional_share(spark, f"{scratch_dir}/table").collect()] == [(202201, "north", 1, 7.0, 7.0, 7.0, 1.0)]
