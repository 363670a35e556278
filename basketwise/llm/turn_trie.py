"""A trie of conversations that share their first turns.

Every turn has an id of ``TURN_BYTES`` bytes, so a conversation is a byte string
and conversations with equal beginnings have equal prefixes.  The strings are
sorted over the cluster and cut into runs.  Each run builds an adaptive radix
tree: a node's table of branches grows through four layouts, and bytes without a
branch are kept as one path.  Only depths at which a turn ends are nodes of the
result.

A node that lies on the way to the first or last conversation of a run may go on
in the neighbouring runs.  Such edge nodes come as parts, which are added up
afterwards; all others are complete where they were found.  There are at most as
many edge nodes as turns in the first and last conversations of the runs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketwise.llm.common import stored

TURN_BYTES = 16  # twelve of a digest, four of the text's length
RUN_BYTES = 8_000_000  # of conversations that one tree holds

PARTS = (
    "run bigint, edge boolean, node binary, parent binary, depth bigint, last_bytes bigint, conv_id bigint, parent_conv_id bigint, n_convs bigint, "
    "n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string, first_end bigint, ends string"
)


class Branches:
    """A node of the radix tree: the bytes that lead to it, the conversations that
    end there, and its branches by their first byte.

    Up to 4 and then 16 branches are found by a search of their bytes, up to 48
    through an index of all byte values, and more in a table of 256.
    """

    __slots__ = ("path", "ends", "index", "slots", "room")

    def __init__(self, path: bytes, ends: list[int] | None = None):
        self.path, self.ends = path, ends or []
        self.index, self.slots, self.room = bytearray(), [], 4

    def find(self, byte: int) -> Branches | None:
        if self.room <= 16:
            at = self.index.find(byte)
            return self.slots[at] if at >= 0 else None
        if self.room == 48:
            at = self.index[byte]
            return self.slots[at - 1] if at else None
        return self.slots[byte]

    def put(self, branch: Branches) -> None:
        """Add ``branch``, or let it take the place of the one with its first byte."""
        byte = branch.path[0]
        if self.room == 256:
            self.slots[byte] = branch
            return
        at = self.index.find(byte) if self.room <= 16 else self.index[byte] - 1
        if at >= 0:
            self.slots[at] = branch
        elif len(self.slots) == self.room:
            self._grow()
            self.put(branch)
        else:
            self.slots.append(branch)
            if self.room <= 16:
                self.index.append(byte)
            else:
                self.index[byte] = len(self.slots)

    def _grow(self) -> None:
        branches = self.slots
        self.room = {4: 16, 16: 48, 48: 256}[self.room]
        if self.room == 48:
            self.index = bytearray(256)
            for i, b in enumerate(branches):
                self.index[b.path[0]] = i + 1
        elif self.room == 256:
            self.index, self.slots = bytearray(), [None] * 256
            for b in branches:
                self.slots[b.path[0]] = b

    def branches(self) -> list[Branches]:
        return [b for b in self.slots if b is not None]


def shared(a: bytes, b: bytes) -> int:
    """Number of leading bytes that are equal."""
    n = min(len(a), len(b))
    differ = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (differ.bit_length() + 7) // 8


def insert(root: Branches, key: bytes, conv_id: int) -> None:
    node, at = root, 0
    while at < len(key):
        below = node.find(key[at])
        if below is None:
            node.put(Branches(key[at:], [conv_id]))
            return
        if not key.startswith(below.path, at):
            same = shared(below.path, key[at:])
            fork = Branches(below.path[:same])
            below.path = below.path[same:]
            fork.put(below)
            node.put(fork)
            below = fork
        node, at = below, at + len(below.path)
    node.ends.append(conv_id)


def listed(ids: list[int]) -> str:
    return ",".join(map(str, ids))


def prefix_digests(key: bytes) -> list[bytes]:
    """Digest of the first 0, 1, 2, … turns."""
    running = hashlib.md5(usedforsecurity=False)
    out = [running.digest()]
    for at in range(0, len(key), TURN_BYTES):
        running.update(key[at : at + TURN_BYTES])
        out.append(running.digest())
    return out


def run_nodes(run: int, keys: list[bytes], conv_ids: list[int]) -> list[dict]:
    """All turn nodes of sorted conversations, as rows of ``PARTS``.

    Counts of an edge node cover only what hangs below it without being an edge
    node itself.
    """
    root = Branches(b"")
    for key, conv_id in zip(keys, conv_ids, strict=True):
        insert(root, key, conv_id)
    borders = [(keys[0], prefix_digests(keys[0])), (keys[-1], prefix_digests(keys[-1]))]

    # Parents come before what is below them; the way back is from the end.
    order = [(root, b"", -1)]
    for at, (node, before, _) in enumerate(order):
        order.extend((b, before + node.path, at) for b in node.branches())
    rows: list[dict] = []
    tops: list[list[int]] = [[] for _ in order]  # highest turn nodes at or below each place
    members = [len(node.ends) for node, _, _ in order]
    least = [min(node.ends, default=None) for node, _, _ in order]
    for at in range(len(order) - 1, -1, -1):
        node, before, above = order[at]
        key = before + node.path
        on_border, digests = max(((shared(key, k), d) for k, d in borders), key=lambda x: x[0])
        lowest = 0 if at == 0 else len(before) // TURN_BYTES + 1
        for depth in range(len(key) // TURN_BYTES, lowest - 1, -1):
            stop = depth * TURN_BYTES
            edge = stop <= on_border
            size = int.from_bytes(key[stop - 4 : stop], "big") if depth else 0
            below = [rows[i] for i in tops[at]]
            inner = [r for r in below if not r["edge"]]
            ends = sorted(node.ends) if stop == len(key) else []
            own = 0 if edge else (members[at] - 1) * size
            row = {
                "run": run, "edge": edge, "node": digests[depth] if edge else None, "parent": digests[depth - 1] if edge and depth else None,
                "depth": depth, "last_bytes": size, "conv_id": least[at], "parent_conv_id": None, "n_convs": members[at], "n_children": len(inner),
                "n_leaves": sum(r["n_leaves"] for r in inner) if below or edge else 1, "saved_tokens": own + sum(r["saved_tokens"] for r in inner),
                "ends_sha256": None if edge else hashlib.sha256(listed(ends).encode()).hexdigest(),
                "first_end": ends[0] if edge and ends else None, "ends": listed(ends) if edge and ends else None,
            }
            for r in inner:
                if edge:
                    r["parent"] = row["node"]  # its smallest member may lie in another run
                else:
                    r["parent_conv_id"] = least[at]
            tops[at] = [len(rows)]
            rows.append(row)
        if above >= 0:
            tops[above] += tops[at]
            members[above] += members[at]
            least[above] = least[at] if least[above] is None else min(least[above], least[at])
    return rows


def _turn_id(role: Column, text: Column) -> Column:
    """Hex digits of a turn's id."""
    return F.concat(F.substring(F.md5(F.concat(F.md5(role), text)), 1, 24), F.lower(F.lpad(F.hex(F.octet_length(text)), 8, "0")))


def conversation_keys(turns: DataFrame) -> DataFrame:
    """``(conv_id, ids)``: the ids of each conversation's turns in order.

    Turns without a number come first, and equal numbers go by role and text.
    """
    turns = turns.where("conv_id is not null").select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    tie = F.row_number().over(Window.partitionBy("conv_id", "turn").orderBy("role", "text"))
    slim = turns.select("conv_id", F.struct(F.col("turn").isNotNull(), "turn", tie.alias("tie"), _turn_id(F.col("role"), F.col("text")).alias("id")).alias("turn"))
    return slim.groupBy("conv_id").agg(F.transform(F.array_sort(F.collect_list("turn")), lambda x: x["id"]).alias("ids"))


def _nodes_of_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([
        ("run", pa.int64()), ("edge", pa.bool_()), ("node", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), ("last_bytes", pa.int64()),
        ("conv_id", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()),
        ("saved_tokens", pa.int64()), ("ends_sha256", pa.string()), ("first_end", pa.int64()), ("ends", pa.string()),
    ])
    run = TaskContext.get().partitionId() << 32
    keys: list[bytes] = []
    ids: list[int] = []
    size = 0
    for batch in batches:
        for key, conv_id in zip(batch["key"].to_pylist(), batch["conv_id"].to_pylist(), strict=True):
            keys.append(key)
            ids.append(conv_id)
            size += len(key) + 100
            if size >= RUN_BYTES:
                yield pa.RecordBatch.from_pylist(run_nodes(run, keys, ids), schema)
                run, keys, ids, size = run + 1, [], [], 0
    if keys:
        yield pa.RecordBatch.from_pylist(run_nodes(run, keys, ids), schema)


def _summed_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edge nodes with the counts of the edge nodes below them added."""
    rows = [r for batch in batches for r in batch.to_pylist()]
    by_node = {r["node"]: r for r in rows}
    for r in sorted(rows, key=lambda r: -r["depth"]):
        r["n_leaves"] = r["n_leaves"] if r["n_children"] else 1
        r["saved_tokens"] += (r["n_convs"] - 1) * r["last_bytes"]
        above = by_node.get(r["parent"])
        r["parent_conv_id"] = above and above["conv_id"]
        if above:
            above["n_children"] += 1
            above["n_leaves"] += r["n_leaves"]
            above["saved_tokens"] += r["saved_tokens"]
    names = ["node", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    if rows:
        yield pa.RecordBatch.from_pydict({n: pa.array([r[n] for r in rows], pa.binary() if n == "node" else pa.int64()) for n in names})


def _digested_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per node of lists that come in order; the lists are not kept."""
    node, running = None, None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"node": pa.array([node], pa.binary()), "ends_sha256": [running.hexdigest()]})

    for batch in batches:
        for key, ends in zip(batch["node"].to_pylist(), batch["ends"].to_pylist(), strict=True):
            if key == node:
                running.update(b"," + ends.encode())
                continue
            if node is not None:
                yield row()
            node, running = key, hashlib.sha256(ends.encode())
    if node is not None:
        yield row()


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """All distinct beginnings of ``(conv_id, ids)`` conversations.

    A node is a distinct sequence of first turns, from the root without any.
    Returns for each its ``depth``, smallest member ``conv_id`` and that of its
    parent (null for the root), ``n_convs`` members, ``n_children``, ``n_leaves``
    below or at it, ``saved_tokens`` (text bytes that sharing saves in its
    subtree) and ``ends_sha256`` of the sorted ids that end there.  Conversations
    without turns belong to the root; an empty table has no nodes.
    """
    keys = conversations.select("conv_id", F.unhex(F.array_join("ids", "")).alias("key"))
    runs = keys.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
    parts = stored(runs.mapInArrow(_nodes_of_runs, PARTS), "conversation_nodes")
    edges = parts.where("edge")

    whole = edges.groupBy("node").agg(
        *[F.first(c, ignorenulls=True).alias(c) for c in ("parent", "depth", "last_bytes")], F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
    )
    counts = "depth bigint, conv_id bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint"
    whole = stored(whole.repartition(1).mapInArrow(_summed_edges, f"node binary, {counts}"), "conversation_edges")
    ends = edges.where("ends is not null").select("node", "first_end", "ends").repartition("node").sortWithinPartitions("node", "first_end")
    ends = ends.select("node", "ends").mapInArrow(_digested_ends, "node binary, ends_sha256 string")

    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    of_edges = whole.join(ends, "node", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))).select(columns)
    # The run is part of the key, so a node with very many children is no hot key.
    above = edges.select("run", "node").join(whole.select("node", F.col("conv_id").alias("above_id")), "node").withColumnRenamed("node", "parent")
    inner = parts.where("not edge").join(above, ["run", "parent"], "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above_id"))
    return inner.select(columns).unionByName(of_edges)


def with_shared_openings(keys: DataFrame, block: int = 5, most: int = 8) -> DataFrame:
    """``(conv_id, ids)`` conversations, some of whose first turns are those of the
    first conversation in their block of ``block`` ids; how many (0 to ``most``)
    goes by the id.  If that conversation is missing, they are left out."""
    turns = (F.crc32(F.col("conv_id").cast("string").cast("binary")) % (most + 1)).cast("int")
    heads = keys.select(F.col("conv_id").alias("opening_id"), F.slice("ids", 1, most).alias("opening"))
    own = keys.withColumn("opening_id", F.col("conv_id") - F.col("conv_id") % block).join(heads, "opening_id", "left")
    opening = F.slice(F.coalesce("opening", F.array().cast("array<string>")), F.lit(1), turns)
    return own.select("conv_id", F.concat(opening, F.slice("ids", turns + 1, F.size("ids"))).alias("ids"))


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trie of all conversations, made to share their openings by blocks."""
    turns = spark.read.parquet(f"{data_dir.rstrip('/')}/conversations.parquet")
    return prefix_trie(with_shared_openings(conversation_keys(turns)))
