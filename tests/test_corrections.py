"""Corrections of delivered files against a line-by-line comparison."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from basketwise.streaming.corrections import DELIVERY_SCHEMA, read_corrections, start_corrections_stream


def made_up_line(rng: random.Random) -> str:
    """An invented purchase record, only its spend filled in."""
    return " " * 93 + rng.choice(["    2.50", "   10.25", "      NA", "    x.10", "00003.10", "é   1.00"]) + rng.choice(["", " " * 20, "é"])


def made_up_deliveries() -> list[tuple]:
    rng = random.Random(5)
    rows, file_id = [], 0
    for k in range(12):
        lines = [made_up_line(rng) for _ in range(rng.randrange(1, 40))]
        day = dt.datetime(2023, 1 + k % 12, 3)
        texts = ["\n".join(lines) + "\n"]
        if k % 4 == 0:
            texts.append(texts[0])
        elif k % 4 == 1:  # the first one breaks off within a line
            texts.insert(0, texts[0][: len(texts[0]) // 2])
        elif k % 4 == 2:
            texts.append("\r\n".join([*lines[::-1], "", made_up_line(rng)]))
        for n, text in enumerate(texts):
            rows.append((file_id, f"purchases {k}.txt", 2023, day + dt.timedelta(days=n * rng.randrange(14)), text))
            file_id += 1
    return [*rows, (90, "empty.txt", 2022, dt.datetime(2022, 5, 1), ""), (91, "empty.txt", 2022, dt.datetime(2022, 5, 2), "\n" + made_up_line(rng))]


def spend(line: str) -> float:
    text = line[93:101].strip(" ")
    return float(text) if text.replace(".", "", 1).isascii() and text.replace(".", "", 1).isdigit() else 0.0


def expected(rows: list[tuple]) -> Counter:
    files: dict = {}
    for file_id, name, year, when, text in rows:
        text = text.replace("\r\n", "\n")
        lines = text.removesuffix("\n").split("\n") if text else []
        files.setdefault((name, year), []).append((when, file_id, lines))
    out = Counter()
    for (name, year), found in files.items():
        if len(found) == 2:
            a, b = (lines for _, _, lines in sorted(found))
            changed = sum(x != y for x, y in zip(a, b, strict=False))
            out[name, year, len(a), len(b), changed, max(0, len(b) - len(a)), max(0, len(a) - len(b)), round(sum(map(spend, b)) - sum(map(spend, a)), 2) + 0.0] += 1
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_any_order_with_restarts(spark, scratch_dir, seed):
    rows = made_up_deliveries()
    random.Random(seed).shuffle(rows)
    landing, out, checkpoint = (f"{scratch_dir}/{x}" for x in ("landing", "out", "checkpoint"))
    for part in (rows[:9], rows[9:], rows[:1]):  # each time the stream goes on where it stopped; one delivery lands twice
        spark.createDataFrame(part, DELIVERY_SCHEMA).repartition(3).write.mode("append").parquet(landing)
        start_corrections_stream(spark, landing, out, checkpoint, files_per_batch=2).awaitTermination()
    assert Counter(tuple(r) for r in read_corrections(spark, out).collect()) == expected(rows)


def test_a_first_delivery_is_forgotten_in_time(spark, scratch_dir):
    rows = [r for r in made_up_deliveries() if r[1] == "purchases 0.txt"]
    landing, out, checkpoint = (f"{scratch_dir}/{x}" for x in ("landing", "out", "checkpoint"))
    held = []
    other = (50, "other.txt", 2023, dt.datetime(2023, 3, 1), "x")
    for part in (rows[:1], [other], rows[1:]):
        spark.createDataFrame(part, DELIVERY_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        query = start_corrections_stream(spark, landing, out, checkpoint, wait_ms=1)
        query.awaitTermination()
        held.append(query.lastProgress["stateOperators"][0]["numRowsTotal"])
    assert read_corrections(spark, out).count() == 0 and max(held) <= 1
