"""Removal of earlier byte passages against a plain restatement."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from basketwise.llm import byte_passages, suffixes

SCHEMA = "doc_id bigint, text string, shard string"


def plain_removal(rows: list[tuple]) -> Counter:
    first: dict[bytes, int] = {}
    data = [(i, (t or "").encode()) for i, t, *_ in rows]
    last = 2**63 - 1
    for i, b in data:
        for s in range(len(b) - 49):
            first[b[s : s + 50]] = min(first.get(b[s : s + 50], last), last if i is None else i)
    out = Counter()
    for i, b in data:
        gone = np.zeros(len(b) + 1, bool)
        for s in range(len(b) - 49):
            if first[b[s : s + 50]] < (last if i is None else i):
                gone[s : s + 50] = True
        spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
        kept = bytes(np.frombuffer(b, np.uint8)[~gone[:-1]])
        out[i, len(b), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()] += 1
    return out


def made_up() -> list[tuple]:
    """Invented texts with shared passages, copies, repeats and odd rows."""
    rng = random.Random(11)

    def words(n: int) -> str:
        return " ".join("".join(rng.choices(["ta", "ri", "é", "mon", "ö", "x"], k=rng.randint(1, 3))) for _ in range(n))

    passages = [words(n) for n in (10, 14, 30, 200)]
    rows = [(i, words(rng.randrange(60)) + rng.choice(passages)[rng.randrange(9) :] + words(rng.randrange(60)), "x") for i in range(150)]
    line = "This very common line is in a third of all the documents, whatever stands around it."
    rows += [(i, f"{words(4)} {line} {words(4)}", "x") for i in range(150, 230)]
    rows += [(500, rows[3][1], "x"), (501, rows[3][1], "x"), (501, rows[3][1] + "?", None), (None, rows[4][1], None), (None, rows[4][1], None)]
    return rows + [(600, None, "x"), (601, "", "x"), (602, "a" * 49, "x"), (603, "a" * 300, "x"), (604, "a" * 50, "x"), (605, words(9000) + line, "x"), (2, "ab" * 100, "x"), (1, "\0" * 60, "x"), (0, "\0" * 70, "")]


def removed(spark, rows: list[tuple]) -> Counter:
    found = byte_passages.without_earlier_passages(spark.createDataFrame(rows, SCHEMA))
    return Counter((*tuple(r)[:4], hashlib.sha256(r["kept"]).hexdigest()) for r in found.collect())


@pytest.mark.parametrize("sizes", [(4_000_000, 4_000_000, 20_000), (3_000, 4_000_000, 20_000), (6_000, 900, 20)])
def test_earlier_passages(spark, sizes, monkeypatch):
    """Also with many shards, several suffix arrays a group, and windows dealt one by one."""
    for name, size in zip(("SHARD_BYTES", "ARRAY_BYTES", "HOT_DOCUMENTS"), sizes, strict=True):
        monkeypatch.setattr(byte_passages, name, size)
    rows = made_up()
    assert removed(spark, rows) == plain_removal(rows)


def test_stored_documents(spark, data_root):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_root}/odd/documents.parquet").select("doc_id", "text").collect()]
    assert Counter(tuple(r) for r in byte_passages.earlier_passages_removed(spark, f"{data_root}/odd").collect()) == plain_removal(rows)


def test_no_documents(spark):
    assert removed(spark, []) == Counter()


def test_suffix_array():
    rng = np.random.default_rng(1)
    for size in (0, 1, 5, 40):
        strings = [bytes(rng.choice([0, 97, 98, 255], rng.integers(0, size + 1))) for _ in range(12)]
        found = suffixes.SuffixArray(np.frombuffer(b"".join(strings), np.uint8), np.array([len(s) for s in strings]))
        ends = [s[i:] for s in strings for i in range(len(s) + 1)]
        order = sorted(range(len(ends)), key=lambda p: (ends[p], p))
        assert found.order.tolist() == order
        shared = found.common_prefixes()
        for before, at in zip(order, order[1:], strict=False):
            a, b = ends[before], ends[at]
            n = shared[at]
            assert a[:n] == b[:n] and (len(a) == n or len(b) == n or a[n] != b[n])
