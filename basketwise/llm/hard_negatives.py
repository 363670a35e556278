"""Hard negatives for embedding training, found through a multiway hyperplane tree.

A query asks for the best rows whose score (inner product) lies in a window.
All rows are dealt to the leaves of a tree:

- A node has several split points, and a row goes to the nearest.  The split
  points come from a sample of ``SAMPLE`` rows.
- Over all rows, each split point remembers between which distances the rows
  below itself and below its siblings lie.  A window is a ring around the query;
  where the ring seen from any split point misses the remembered range of a
  sibling, everything below that sibling is out.
- Leaves that remain are scored row by row, so results are exact.

The tree has at most ``MOST_LEAVES`` leaves, so it travels with the tasks.  Leaves
are stored in blocks of at most ``BLOCK_ROWS`` rows, however many rows are alike,
and queries in groups of at most ``QUERY_ROWS``.  A group is stored once, with the
leaves that it reaches, and meets their blocks one at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketwise.llm.common import stored

SAMPLE = 4096
WAYS = 8
LEAF_ROWS = 4096
MOST_LEAVES = 512
BLOCK_ROWS = 4096
QUERY_ROWS = 2048
SCORED_QUERIES = 64  # scored at a time, so that many rows of equal score need little memory
SLACK = 1e-6  # relative, for the rounding of distances

POSITIVES = 5
NEGATIVES = 5
ANY_SCORE = 2**62

ROWS = "leaf int, ids array<bigint>, labels array<bigint>, vectors array<double>"
QUERIES = "query_group string, leaves array<int>, q_ids array<bigint>, q_labels array<bigint>, q_vectors array<double>, asking binary, owner array<bigint>, partner array<bigint>, low array<bigint>, high array<bigint>"


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T
    return np.sqrt(np.maximum(squares, 0))


def matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    sizes = np.diff(lists.offsets.to_numpy())
    flat = lists.flatten().to_numpy(zero_copy_only=False)
    if (sizes == width).all():
        return flat.reshape(-1, width)
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = flat
    return out


class HyperplaneTree:
    """Split points and distance ranges; ``below[node][way]`` is the next node, or
    a leaf as ``-1 - leaf``."""

    def __init__(self, sample: np.ndarray, leaves: int):
        self.points: list[np.ndarray] = []
        self.below: list[list[int]] = []
        self.leaves = 0
        self.root = self._split(np.unique(sample, axis=0), leaves)

    def _split(self, sample: np.ndarray, leaves: int) -> int:
        if leaves <= 1 or len(sample) < 2 * WAYS:
            self.leaves += 1
            return -self.leaves
        # Each further split point is the row that is farthest from those chosen.
        chosen = [0]
        gap = distances(sample, sample[:1])[:, 0]
        while len(chosen) < min(WAYS, leaves):
            chosen.append(int(gap.argmax()))
            gap = np.minimum(gap, distances(sample, sample[chosen[-1:]])[:, 0])
        node = len(self.points)
        self.points.append(sample[chosen])
        self.below.append([])
        way = distances(sample, self.points[node]).argmin(1)
        for w in range(len(chosen)):
            part = sample[way == w]
            self.below[node].append(self._split(part, round(leaves * len(part) / len(sample))))
        return node

    def steps(self, vectors: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Every node with the rows that pass it, their distances to its split
        points, and the way that each takes."""
        waiting = [(self.root, np.arange(len(vectors)))]
        while waiting:
            node, rows = waiting.pop()
            if node >= 0 and len(rows):
                away = distances(vectors[rows], self.points[node])
                way = away.argmin(1)
                yield node, rows, away, way
                waiting += [(b, rows[way == w]) for w, b in enumerate(self.below[node])]

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        leaf = np.zeros(len(vectors), np.int32)
        for node, rows, _, way in self.steps(vectors):
            leaf[rows] = -1 - np.array(self.below[node])[way]
        return leaf

    def spans(self, vectors: np.ndarray) -> Iterator[tuple[int, int, int, float, float]]:
        """``(node, way, point, least, most)``: distances of the rows on each way to
        each split point; point -1 stands for the rows' lengths."""
        size = np.sqrt((vectors**2).sum(1))
        for node, rows, away, way in self.steps(vectors):
            seen = np.column_stack([size[rows], away])
            for w in np.unique(way):
                part = seen[way == w]
                for point, (least, most) in enumerate(zip(part.min(0), part.max(0), strict=True)):
                    yield node, int(w), point - 1, float(least), float(most)

    def learn(self, spans: pa.Table) -> None:
        """Keep the ranges over all rows; ways that no row took are out for good."""
        self.range = [np.tile([np.inf, -np.inf], (len(b), len(b) + 1, 1)) for b in self.below]
        for node, way, point, least, most in zip(*(c.to_pylist() for c in spans.columns), strict=True):
            self.range[node][way, point + 1] = least, most

    def reached(self, queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Leaves that may hold rows with scores from ``low`` to ``high``, with the
        queries they may hold them for."""
        own = (queries**2).sum(1)
        waiting = [(self.root, np.arange(len(queries)))]
        while waiting:
            node, q = waiting.pop()
            if not len(q):
                continue
            if node < 0:
                yield -1 - node, q
                continue
            away = distances(queries[q], self.points[node])
            slack = SLACK * (1 + away.max() + np.sqrt(own[q].max()))
            for w, below in enumerate(self.below[node]):
                (shortest, longest), ranges = self.range[node][w, 0], self.range[node][w, 1:]
                if shortest > longest:
                    continue
                inner = np.sqrt(np.maximum(own[q] + shortest**2 - 2 * high[q], 0))[:, None] - slack
                outer = np.sqrt(np.maximum(own[q] + longest**2 - 2 * low[q], 0))[:, None] + slack
                # A score above what the lengths allow makes the ring empty.
                possible = own[q] + longest**2 - 2 * low[q] >= -slack
                meets = (np.maximum(inner - away, away - outer) <= ranges[:, 1] + slack) & (away + outer >= ranges[:, 0] - slack)
                waiting.append((below, q[possible & meets.all(1)]))


def best_in_windows(row: dict[str, np.ndarray], asked: np.ndarray, floor: np.ndarray, width: int, same_label: bool, most: int) -> list[np.ndarray]:
    """The best ``most`` rows of a block in each of the windows ``asked`` of a group of
    queries, as query id, partner, row id and score.

    Rows below a window's ``floor`` are left out.  It rises to the last score of a
    window that got ``most`` rows, since no lower score can be among the best.
    """
    rows, queries = row["vectors"].reshape(-1, width), row["q_vectors"].reshape(-1, width)
    owners, first = np.unique(row["owner"][asked], return_index=True)
    found = []
    for start in range(0, len(owners), SCORED_QUERIES):
        own = owners[start : start + SCORED_QUERIES]
        ends = np.append(first, len(asked))[start : start + len(own) + 1]
        score = queries[own] @ rows.T
        least = np.minimum.reduceat(floor[asked[: ends[-1]]], ends[:-1])
        q, at = np.nonzero(score >= least[:, None])
        fits = ((row["q_labels"][own[q]] == row["labels"][at]) == same_label) & (row["q_ids"][own[q]] != row["ids"][at])
        q, at = q[fits], at[fits]
        value = score[q, at].astype(np.int64)
        # Each row once for every window of its query.
        windows = np.diff(ends)[q]
        k = np.repeat(np.arange(len(q)), windows)
        window = asked[ends[q[k]] + np.arange(len(k)) - np.repeat(np.cumsum(windows) - windows, windows)]
        inside = (value[k] >= floor[window]) & (value[k] <= row["high"][window])
        k, window = k[inside], window[inside]
        order = np.lexsort((row["ids"][at[k]], -value[k], window))
        k, window = k[order], window[order]
        place = np.arange(len(k)) - np.searchsorted(window, window)
        floor[window[place == most - 1]] = value[k[place == most - 1]]
        k, window = k[place < most], window[place < most]
        found.append((row["q_ids"][row["owner"][window]], row["partner"][window], row["ids"][at[k]], value[k]))
    return [np.concatenate(c) for c in zip(*found, strict=True)]


class HardNegativeIndex:
    """All rows of ``(vec_id, label, vector)``, ready for window queries."""

    def __init__(self, rows: DataFrame):
        self.rows = rows
        total, width = rows.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
        self.width = width = width or 1
        sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vec_id", "label", "vector").toArrow().combine_chunks()
        self.sample = [sample[c].to_numpy() for c in ("vec_id", "label")]
        self.sample.append(matrix(sample["vector"].combine_chunks(), width) if len(sample) else np.zeros((0, width)))
        self.tree = tree = HyperplaneTree(self.sample[2], min(MOST_LEAVES, -(-total // LEAF_ROWS)))

        def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = list(tree.spans(matrix(batch["vector"], width)))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found, strict=True)], ["node", "way", "point", "least", "most"])

        of_batches = rows.select("vector").mapInArrow(spans, "node bigint, way bigint, point bigint, least double, most double")
        tree.learn(of_batches.groupBy("node", "way", "point").agg(F.min("least"), F.max("most")).toArrow())

        def leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.append_column("leaf", pa.array(tree.leaf_of(matrix(batch["vector"], width))))

        def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaf, vectors = batch["leaf"].to_numpy(), matrix(batch["vector"], width)
                cuts = np.union1d(np.flatnonzero(np.diff(leaf, prepend=-1)), np.arange(0, len(leaf), BLOCK_ROWS))
                parts = [slice(a, b) for a, b in zip(cuts, [*cuts[1:], len(leaf)], strict=True)]
                yield pa.RecordBatch.from_arrays([
                    pa.array([leaf[p.start] for p in parts], pa.int32()), *[pa.array([batch[c].to_numpy()[p] for p in parts], pa.list_(pa.int64())) for c in ("vec_id", "label")],
                    pa.array([vectors[p].ravel() for p in parts], pa.list_(pa.float64())),
                ], ["leaf", "ids", "labels", "vectors"])

        dealt = rows.mapInArrow(leaves, "vec_id bigint, label bigint, vector array<double>, leaf int")
        dealt = dealt.repartitionByRange("leaf", "vec_id").sortWithinPartitions("leaf")
        self.blocks = stored(dealt.mapInArrow(blocks, ROWS), "vector_blocks")

    def search(self, queries: DataFrame, same_label: bool, most: int) -> DataFrame:
        """The best ``most`` rows in each window of each query.

        ``queries`` has ``vec_id``, ``label``, ``vector`` and ``windows``, an array
        of ``(partner, low, high)``.  Returns ``vec_id``, ``partner``, ``place`` (from
        1), ``found_id`` and ``score``, by falling score and then by id.  Rows with
        the query's own id are never found.
        """
        tree, width = self.tree, self.width

        def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                # Neighbours share a group, which then reaches fewer leaves.
                batch = batch.take(pa.array(np.argsort(tree.leaf_of(matrix(batch["vector"], width)), kind="stable")))
                for start in range(0, batch.num_rows, QUERY_ROWS):
                    part = batch.slice(start, QUERY_ROWS)
                    vectors, lists = matrix(part["vector"], width), part["windows"]
                    windows = lists.flatten()
                    owner = np.repeat(np.arange(len(vectors)), np.diff(lists.offsets.to_numpy()))
                    partner, low, high = (windows.field(i).to_numpy(zero_copy_only=False) for i in range(3))
                    reached = dict(tree.reached(vectors[owner], low.astype(float), high.astype(float)))
                    if not reached:
                        continue
                    asking = np.zeros((len(reached), len(owner)), bool)
                    for i, asked in enumerate(reached.values()):
                        asking[i, asked] = True
                    row = [uuid4().hex, list(reached), part["vec_id"].to_numpy(), part["label"].to_numpy(), vectors.ravel(), np.packbits(asking, axis=1).tobytes(), owner, partner, low, high]
                    types = [pa.string(), pa.list_(pa.int32()), *[pa.list_(t) for t in (pa.int64(), pa.int64(), pa.float64())], pa.binary(), *[pa.list_(pa.int64())] * 4]
                    names = ["query_group", "leaves", "q_ids", "q_labels", "q_vectors", "asking", "owner", "partner", "low", "high"]
                    yield pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in zip(row, types, strict=True)], names)

        def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # Of each group, the scores that its windows' best rows so far reach.
            floors: dict[str, np.ndarray] = {}
            for batch in batches:
                for i in range(batch.num_rows):
                    row = {c: batch[c][i].values.to_numpy() for c in batch.schema.names if c not in ("leaf", "query_group", "asking")}
                    bits = np.frombuffer(batch["asking"][i].as_buffer(), np.uint8).reshape(len(row["leaves"]), -1)
                    bits = bits[row["leaves"] == batch["leaf"][i].as_py()][0]
                    asked = np.flatnonzero(np.unpackbits(bits, count=len(row["owner"])))
                    floor = floors.setdefault(batch["query_group"][i].as_py(), row["low"].copy())
                    found = best_in_windows(row, asked, floor, width, same_label, most)
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in found], ["vec_id", "partner", "found_id", "score"])

        asked = stored(queries.select("vec_id", "label", "vector", "windows").mapInArrow(groups, QUERIES), "vector_queries")
        found = self.blocks.join(asked, F.array_contains("leaves", F.col("leaf"))).mapInArrow(scores, "vec_id bigint, partner bigint, found_id bigint, score bigint")
        place = F.row_number().over(Window.partitionBy("vec_id", "partner").orderBy(F.desc("score"), "found_id"))
        return found.withColumn("place", place).where(F.col("place") <= most)

    def with_score_bound(self, queries: DataFrame, most: int) -> DataFrame:
        """``queries`` with one window that starts at the score of the ``most``-th best
        row of the same label in the sample; the ``most`` best of all score no less."""
        ids, labels, sample = self.sample
        width = self.width

        def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                vectors = matrix(batch["vector"], width)
                partners = (batch["label"].to_numpy()[:, None] == labels) & (batch["vec_id"].to_numpy()[:, None] != ids)
                score = np.where(partners, vectors @ sample.T, -float(ANY_SCORE))
                if score.shape[1] < most:
                    low = np.full(len(vectors), -ANY_SCORE)
                else:
                    low = np.partition(score, -most, axis=1)[:, -most].astype(np.int64)
                yield batch.append_column("low", pa.array(low))

        bounded = queries.select("vec_id", "label", "vector").mapInArrow(work, "vec_id bigint, label bigint, vector array<double>, low bigint")
        window = F.struct(F.lit(0).cast("bigint").alias("partner"), "low", F.lit(ANY_SCORE).alias("high"))
        return bounded.select("vec_id", "label", "vector", F.array(window).alias("windows"))


def usable_rows(rows: DataFrame) -> DataFrame:
    """Rows of ``(vec_id, label, vector)`` that can take part: none of the three is
    null and every component is a finite number.  Of several rows with one id, the
    one with the smallest label and vector counts."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.select(F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), F.col("vector").cast("array<double>"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & finite)
    return rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")


def hard_negatives(rows: DataFrame, anchors: DataFrame, margin: tuple[int, int] = (80, 100), positives: int = POSITIVES, negatives: int = NEGATIVES) -> DataFrame:
    """Rows of other labels that score nearly as high as an anchor's positives.

    ``rows`` has ``vec_id``, ``label`` and ``vector`` (whole numbers, so scores are
    exact below 2**53); pass a stored table.  ``anchors`` has the ids to search
    for.  An anchor's positives are its ``positives`` best rows of the same label.
    Negatives of a positive are the ``negatives`` best other rows with at least
    ``margin`` (a fraction) of its score and not more than all of it.  Of equal
    scores, smaller ids come first.  An empty table gives no rows.
    """
    index = HardNegativeIndex(rows)
    asked = stored(rows.join(anchors.select("vec_id").distinct(), "vec_id", "left_semi"), "anchors")
    near = index.search(index.with_score_bound(asked, positives), True, positives)
    low = F.ceil(F.col("score") * margin[0] / F.lit(margin[1]).cast("decimal(20,0)")).cast("bigint")
    windows = near.groupBy("vec_id").agg(F.collect_list(F.struct(F.col("found_id").alias("partner"), low.alias("low"), F.col("score").alias("high"))).alias("windows"))
    windows = stored(windows, "positives")
    found = index.search(asked.join(windows, "vec_id"), False, negatives)
    scores = windows.select("vec_id", F.explode("windows").alias("w")).select("vec_id", "w.partner", F.col("w.high").alias("positive_score"))
    return found.join(scores, ["vec_id", "partner"]).select(
        F.col("vec_id").alias("anchor_id"), F.col("partner").alias("positive_id"), F.col("place").alias("rank"),
        F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"),
    )


def embedding_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding, against all embeddings.

    Components are taken as whole 256ths, and every seventh row's label is moved on
    by one, which makes up labels that disagree with the vectors.
    """
    table = spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = stored(usable_rows(table.select("vec_id", label.alias("label"), F.col("embedding").alias("vector"))), "usable_vectors")
    rows = rows.withColumn("vector", F.transform("vector", lambda x: F.floor(x * 256).cast("double")))
    return hard_negatives(rows, rows.where("vec_id % 100 = 0"))
