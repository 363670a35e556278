"""Hard negatives against scores of all pairs."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from basketwise.llm import hard_negatives as mining

SCHEMA = "vec_id bigint, label int, embedding array<float>, `leaf` string"


def plain_negatives(rows: list[tuple]) -> Counter:
    usable = {}
    for vec_id, label, vector, *_ in rows:
        if vec_id is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            usable[vec_id] = ((label + 1) % 10 if vec_id % 7 == 0 else label, [math.floor(256 * x) for x in vector])
    found = Counter()
    for anchor, (label, vector) in usable.items():
        if anchor % 100:
            continue
        scores = sorted((-sum(a * b for a, b in zip(vector, v, strict=True)), i, own) for i, (own, v) in usable.items() if i != anchor)
        for positive_score, positive, _ in [s for s in scores if s[2] == label][:5]:
            near = [s for s in scores if s[2] != label and 80 * -positive_score <= 100 * -s[0] <= 100 * -positive_score][:5]
            found.update((anchor, positive, rank, i, -positive_score, -score) for rank, (score, i, _) in enumerate(near, 1))
    return found


def made_up(n: int) -> list[tuple]:
    rng = random.Random(9)
    centres = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(12)]
    rows = [(i, rng.randrange(10), [x + rng.gauss(0, 0.2) for x in rng.choice(centres)], "x") for i in range(n)]
    rows += [(i, 3, centres[0], "x") for i in range(n, n + n // 2)]  # a third of all rows are alike
    return rows + [(9001, None, centres[0], "x"), (9002, 1, None, "x"), (9003, 1, [float("nan")] * 8, "x"), (9004, 2, [None] * 8, "x"), (9100, 4, [0.0] * 8, None)]


@pytest.mark.parametrize("leaf_rows", [4096, 40])
def test_negatives_match_all_pairs(spark, leaf_rows, monkeypatch, scratch_dir):
    monkeypatch.setattr(mining, "LEAF_ROWS", leaf_rows)
    monkeypatch.setattr(mining, "BLOCK_ROWS", leaf_rows)
    rows = made_up(900)
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch_dir}/embeddings.parquet")
    kept = [tuple(r) for r in spark.read.parquet(f"{scratch_dir}/embeddings.parquet").collect()]
    assert Counter(tuple(r) for r in mining.embedding_negatives(spark, scratch_dir).collect()) == plain_negatives(kept)


def test_stored_embeddings(spark, data_root):
    for scale in ("odd", "sf0.001"):
        rows = [tuple(r) for r in spark.read.parquet(f"{data_root}/{scale}/embeddings.parquet").select("vec_id", "label", "embedding").collect()]
        assert Counter(tuple(r) for r in mining.embedding_negatives(spark, f"{data_root}/{scale}").collect()) == plain_negatives(rows)


def test_queries_are_kept_once(spark, monkeypatch):
    """However many leaves a query reaches, one copy of it is stored, in a small group."""
    monkeypatch.setattr(mining, "LEAF_ROWS", 40)
    monkeypatch.setattr(mining, "QUERY_ROWS", 16, raising=False)
    kept = {}
    store = mining.stored
    monkeypatch.setattr(mining, "stored", lambda df, job: kept.setdefault(job, store(df, job)))
    rng = random.Random(4)
    rows = [(i, 0, [float(rng.randrange(-99, 99)) for _ in range(8)]) for i in range(800)]
    index = mining.HardNegativeIndex(spark.createDataFrame(rows, "vec_id bigint, label bigint, vector array<double>"))
    window = F.array(F.struct(F.lit(0).cast("bigint").alias("partner"), F.lit(-mining.ANY_SCORE).alias("low"), F.lit(mining.ANY_SCORE).alias("high")))
    found = index.search(index.rows.where("vec_id < 100").withColumn("windows", window), True, 2)
    assert found.count() == 200
    groups = kept["vector_queries"].select("q_ids", F.size("leaves").alias("leaves")).collect()
    assert sorted(i for g in groups for i in g.q_ids) == list(range(100))
    assert all(len(g.q_ids) <= 16 and g.leaves > 10 for g in groups)


def test_ranges_rule_out_leaves(spark):
    """With rows in clear groups, a narrow window leaves few leaves."""
    rng = random.Random(2)
    rows = [(i, 0, [1000.0 * (i % 20) + rng.random(), 1000.0 * (i % 7)]) for i in range(2000)]
    index = mining.HardNegativeIndex(spark.createDataFrame(rows, "vec_id bigint, label bigint, vector array<double>"))
    tree = mining.HyperplaneTree(index.sample[2], 40)
    tree.learn(spark.createDataFrame(list(tree.spans(index.sample[2])), "node int, way int, point int, least double, most double").toArrow())
    query = index.sample[2][:1]
    best = (query @ index.sample[2].T).max()
    reached = [leaf for leaf, _ in tree.reached(query, best[None] * 0.99, best[None])]
    assert 0 < len(reached) < tree.leaves / 3


def test_no_embeddings(spark):
    none = spark.createDataFrame([], "vec_id bigint, label bigint, vector array<double>")
    assert mining.hard_negatives(mining.usable_rows(none), none.where(F.lit(True))).count() == 0
