"""The conversation trie against a plain restatement."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import Counter, defaultdict

import pytest

from basketwise.llm import turn_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, `row` string"


def plain_trie(rows: list[tuple]) -> Counter:
    """Every node of the trie, found by listing all beginnings."""
    turns = defaultdict(list)
    for conv_id, turn, role, text, *_ in rows:
        if conv_id is not None:
            turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: [x[2:] for x in sorted(t)] for c, t in turns.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for c, own in turns.items():
        h = zlib.crc32(str(c).encode()) % 9
        whole = tuple(turns.get(c - c % 5, [])[:h] + own[h:])
        ends[whole].append(c)
        for d in range(len(whole) + 1):
            members[whole[:d]].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = Counter(), Counter()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[x] for x in children[node]) or 1
        saved[node] = sum(saved[x] for x in children[node]) + (len(members[node]) - 1) * (len(node[-1][1].encode()) if node else 0)
    return Counter(
        (min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(children[n]), leaves[n], saved[n], hashlib.sha256(",".join(map(str, sorted(ends[n]))).encode()).hexdigest())
        for n, m in members.items()
    )


def made_up(n: int) -> list[tuple]:
    """Invented chat turns: few texts, so that many conversations begin alike."""
    rng = random.Random(3)
    rows = [(c, t, ("user", "assistant")[t % 2], rng.choice(["hi", "yes", "no é", "", None]), "x") for c in range(n) for t in range(rng.randrange(1, 7))]
    rows += [(c, t, "user", "same", "x") for c in range(1000, 1000 + n) for t in range(9)]  # a third has one beginning
    rows += [(7, None, None, None, None), (7, None, None, "second", None), (8, 1, "user", "again", "y"), (8, 1, "user", "again", "y"), (None, 1, "user", "lost", "z")]
    return rows + [(5000, t, "user", f"turn {t}", "x") for t in range(300)]  # a long one


@pytest.mark.parametrize("run_bytes", [8_000_000, 1_000])
def test_trie_matches_all_beginnings(spark, run_bytes, monkeypatch):
    monkeypatch.setattr(turn_trie, "RUN_BYTES", run_bytes)  # with 1,000, nodes reach over many runs
    rows = made_up(120)
    found = turn_trie.prefix_trie(turn_trie.with_shared_openings(turn_trie.conversation_keys(spark.createDataFrame(rows, SCHEMA))))
    assert Counter(tuple(r) for r in found.collect()) == plain_trie(rows)


def test_stored_conversations(spark, data_root):
    for scale in ("odd", "sf0.001"):
        rows = [tuple(r) for r in spark.read.parquet(f"{data_root}/{scale}/conversations.parquet").select("conv_id", "turn", "role", "text").collect()]
        assert Counter(tuple(r) for r in turn_trie.conversation_trie(spark, f"{data_root}/{scale}").collect()) == plain_trie(rows)


def test_no_conversations(spark):
    assert turn_trie.prefix_trie(turn_trie.conversation_keys(spark.createDataFrame([], SCHEMA))).count() == 0


def test_branch_tables_grow():
    root = turn_trie.Branches(b"")
    for i in range(256):
        turn_trie.insert(root, bytes([i, 1, 2]), i)
        turn_trie.insert(root, bytes([i, 1, 3]), -i)
        assert root.find(i).path == bytes([i, 1])
        assert i == 255 or root.find(i + 1) is None
    assert root.room == 256 and [b.path[0] for b in root.branches()] == list(range(256))
