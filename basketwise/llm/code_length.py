"""Language-model scoring by context-tree weighting over bytes.

Each byte is predicted as eight binary decisions.  For every context of 0 to
``ORDER`` preceding bytes and every decision there are counts of zeros and ones;
a Krichevsky-Trofimov estimate turns them into a probability, and the weights of
the context tree, by the block probabilities of the same estimate, mix all depths.

Counting and weighting the tree is distributed work that grows with the corpus.
Byte sequences whose contexts end in the same ``SHARED`` bytes form a branch that
one task weighs at a time; the nodes above the branches, whose number has a fixed
bound, are weighed together.  The result is one log probability for each
distinct byte sequence of the texts to score, in which every node counts.

What is broadcast for scoring has a fixed bound as well: a table of ``GRAM_SLOTS``
places, each held by the most frequent sequence that falls there.  Sequences
without a place are joined to the full table of log probabilities.  Word counts of
a unigram baseline are looked up the same way.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwise.llm.common import documents, fold, stored, text_slices, whole_text

ORDER = 5  # at most 6: a context and its next byte fit 64 bits
SHARED = 3  # bytes before a decision that all contexts of a branch have in common
BRANCH_ROWS = 1 << 17  # byte sequences that a task weighs at a time, if branches are small
# Prime numbers of places, so that a key's remainder spreads well.
GRAM_SLOTS = 4_194_301
WORD_SLOTS = 1_048_573
SCORED_CHARS = 1_000_000  # scored at a time, beside the tables

WORDS, GRAMS, ENDS = 0, 1, 2  # kinds of counts


def gram_codes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Code of each byte with its ``ORDER`` predecessors, and where each text
    begins.  Zero bytes stand before a text, and one ends it."""
    pad = b"\0" * ORDER
    data = np.frombuffer(b"".join(pad + t + b"\0" for t in texts), np.uint8).astype(np.int64)
    codes = data[ORDER:].copy()
    for back in range(1, ORDER + 1):
        codes |= data[ORDER - back : len(data) - back] << (8 * back)
    sizes = np.array([len(t) + 1 for t in texts])
    starts = np.cumsum(sizes + ORDER) - (sizes + ORDER)
    # Places that would predict the padding belong to no text.
    own = np.ones(len(codes), bool)
    for back in range(ORDER):
        own[starts[1:] - 1 - back] = False
    return codes[own], np.cumsum(sizes) - sizes


def corpus_counts(docs: DataFrame, learned: Column | None = None) -> DataFrame:
    """``(kind, key, n)``: occurrences of words (by hash), byte sequences and
    text ends in all of ``docs``.  Of rows that are not ``learned`` from, only
    the byte sequences are listed, with no occurrence."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py().encode("utf-8", "replace").lower() for t in batch["text"]]
            known = batch["learned"].to_pylist()
            unknown = [t for t, k in zip(texts, known, strict=True) if not k]
            for part in text_slices(unknown):
                grams = np.unique(gram_codes(unknown[part])[0])
                yield pa.RecordBatch.from_pydict({"kind": pa.array(np.full(len(grams), GRAMS, "i4")), "key": pa.array(grams), "n": pa.array(np.zeros(len(grams), np.int64))})
            texts = [t for t, k in zip(texts, known, strict=True) if k]
            for part in text_slices(texts):
                words = Counter(chain.from_iterable(t.split() for t in texts[part]))
                hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)).view(np.int64)
                grams, n = np.unique(gram_codes(texts[part])[0], return_counts=True)
                kinds = np.repeat([WORDS, GRAMS, ENDS], [len(words), len(grams), 1]).astype("i4")
                counts = np.concatenate([np.fromiter(words.values(), np.int64, len(words)), n, [part.stop - part.start]])
                yield pa.RecordBatch.from_pydict({"kind": pa.array(kinds), "key": pa.array(np.concatenate([hashes, grams, [0]])), "n": pa.array(counts)})

    learned = F.lit(True) if learned is None else learned
    counted = docs.select(whole_text().alias("text"), learned.alias("learned")).mapInArrow(work, "kind int, key bigint, n bigint")
    return counted.groupBy("kind", "key").agg(F.sum("n").alias("n"))


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function by Stirling's series, from ``x`` + 8 down."""
    y = x + 8
    return (y - 0.5) * np.log(y) - y + np.log(2 * np.pi) / 2 + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - sum(np.log(x + i) for i in range(8))


def evidence(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Krichevsky-Trofimov log probability of all of a node's decisions."""
    return np.where(zeros + ones > 0, log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1) - np.log(np.pi), 0.0)


class Level(NamedTuple):
    """Nodes of one depth; a node is its context followed by the bits already
    decided.  ``stop`` is the weight of a node's own estimate against those of
    longer contexts, ``mixed`` the log probability of its decisions by both, and
    ``at`` the node of each row that the level was made from."""

    nodes: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    stop: np.ndarray
    mixed: np.ndarray
    at: np.ndarray


State = tuple[np.ndarray, np.ndarray, np.ndarray]


def climb(nodes: np.ndarray, zeros: np.ndarray, ones: np.ndarray, longer: np.ndarray, depths: range) -> list[Level]:
    """Levels of the tree at ``depths``, deepest first, from rows of the deepest;
    ``longer`` is the log probability by longer contexts."""
    levels = []
    for depth in depths:
        found, at = np.unique(nodes, return_inverse=True)
        zeros, ones, longer = (np.bincount(at, x, len(found)) for x in (zeros, ones, longer))
        own = evidence(zeros, ones)
        if depth == ORDER:
            stop, mixed = np.ones(len(found)), own
        else:
            stop, mixed = 1 / (1 + np.exp(np.minimum(longer - own, 700))), np.logaddexp(own, longer) - np.log(2)
        levels.append(Level(found, zeros, ones, stop, mixed, at))
        nodes, longer = shorter(found, depth), mixed
    return levels


def shorter(nodes: np.ndarray, depth: int) -> np.ndarray:
    """The same decisions after contexts that are one byte shorter than ``depth``."""
    return nodes & (1 << (8 * depth)) - 1


def descend(levels: list[Level], state: State) -> State:
    """Estimates that the next bit is 1, from short to long contexts.

    ``state`` has, for each node of the shortest contexts, what the context before
    it gives: the mixed estimate, the weight left for longer contexts, and
    its own estimate.  Returned is the same for each row that the tree was made
    from.  The longest context seen takes all the weight that is left."""
    for level in reversed(levels):
        p, left, before = state
        n = level.zeros + level.ones
        one = (level.ones + 0.5) / (n + 1)
        p = np.where(n > 0, p + left * (one - before), p)
        state = tuple(x[level.at] for x in (p, left * (1 - level.stop), one))
    return state


def branches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, list[Level]]]:
    """Whole branches from ``(branch, key, n)`` rows in order of branch: the byte
    sequences, their counts, the bits of their last bytes, and the levels."""

    def weighed(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[Level]]:
        _, keys, n = rows
        byte, i = keys & 255, np.arange(8)[:, None]
        bits = byte >> (7 - i) & 1
        nodes = keys >> 8 << 8 | (byte | 256) >> (8 - i)
        levels = climb(nodes.ravel(), (n * (1 - bits)).ravel(), (n * bits).ravel(), np.zeros(nodes.size), range(ORDER, SHARED - 1, -1))
        return keys, n, bits, levels

    held, size = [], 0
    for batch in batches:
        held.append(np.stack([batch[c].to_numpy() for c in ("branch", "key", "n")]))
        size += batch.num_rows
        if size >= BRANCH_ROWS and held[-1].size and held[0][0, 0] != held[-1][0, -1]:
            rows = np.concatenate(held, axis=1)
            cut = np.searchsorted(rows[0], rows[0, -1])  # the last branch may go on
            yield weighed(rows[:, :cut])
            held, size = [rows[:, cut:]], rows.shape[1] - cut
    if size:
        yield weighed(np.concatenate(held, axis=1))


def sequence_logs(grams: DataFrame) -> DataFrame:
    """``(key, n, log)``: log10 probability of the last byte of each byte
    sequence, given the others, by the tree of all ``(key, n)`` sequences.

    ``grams`` is read twice, so pass a stored table.  Sequences with ``n`` = 0 get
    a probability and leave the tree as it is."""
    branch = F.shiftright("key", 8).bitwiseAND((1 << (8 * SHARED)) - 1)
    dealt = grams.select(branch.alias("branch"), "key", "n").repartition("branch").sortWithinPartitions("branch")

    def fold_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for *_, levels in branches(batches):
            top = levels[-1]
            nodes, at = np.unique(shorter(top.nodes, SHARED), return_inverse=True)
            sums = {k: pa.array(np.bincount(at, x, len(nodes))) for k, x in (("zeros", top.zeros), ("ones", top.ones), ("longer", top.mixed))}
            yield pa.RecordBatch.from_pydict({"node": pa.array(nodes)} | sums)

    joints = dealt.mapInArrow(fold_up, "node bigint, zeros double, ones double, longer double")
    # At most one row for each decision after SHARED - 1 bytes.
    joints = joints.groupBy("node").agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "longer")]).toArrow().sort_by("node")
    nodes, *sums = (joints[c].to_numpy() for c in ("node", "zeros", "ones", "longer"))
    start = len(np.unique(nodes & 255))
    trunk = descend(climb(nodes, *sums, range(SHARED - 1, -1, -1)), (np.full(start, 0.5), np.ones(start), np.full(start, 0.5)))
    shared = grams.sparkSession.sparkContext.broadcast((nodes, trunk))

    def spread_down(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes, trunk = shared.value
        for keys, n, bits, levels in branches(batches):
            at = np.searchsorted(nodes, shorter(levels[-1].nodes, SHARED))
            p = descend(levels, tuple(x[at] for x in trunk))[0].reshape(bits.shape)
            logs = np.log10(np.where(bits, p, 1 - p)).sum(axis=0)
            yield pa.RecordBatch.from_pydict({"key": pa.array(keys), "n": pa.array(n), "log": pa.array(logs)})

    return dealt.mapInArrow(spread_down, "key bigint, n bigint, log double")


@dataclass
class Table:
    """Values by key in a fixed number of places."""

    keys: np.ndarray
    values: np.ndarray

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each key has a place, and the values there."""
        at = keys % len(self.keys)
        return self.keys[at] == keys, self.values[at]


def placed(rows: DataFrame, key: str, values: list[str], slots: int) -> Table:
    """A table in which each place holds its most frequent key; ``rows`` have ``n``."""
    best = rows.groupBy(F.pmod(key, F.lit(slots)).cast("int").alias("at")).agg(F.max(F.struct(F.col("n").alias("weight"), key, *values)).alias("x"))
    found = best.select("at", F.col(f"x.{key}").alias("key"), *[F.col(f"x.{v}").cast("double").alias(v) for v in values]).toArrow()
    table = Table(np.full(slots, -1, np.int64), np.zeros((slots, len(values))))
    at = found["at"].to_numpy()
    table.keys[at] = found["key"].to_numpy()
    for i, value in enumerate(values):
        table.values[at, i] = found[value].to_numpy()
    return table


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """``values`` dealt in order to lists of ``sizes``."""
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(values))


def score_documents(docs: DataFrame, training: DataFrame) -> DataFrame:
    """``scores`` of every row of ``docs``, learned from ``training``."""
    known = training.select(F.lit(None).cast("bigint").alias("doc_id"), "text", F.lit(True).alias("learned"), F.lit(False).alias("scored"))
    return scores(docs.select(F.col("doc_id").cast("bigint"), "text", F.lit(False).alias("learned"), F.lit(True).alias("scored")).unionByName(known))


def scores(rows: DataFrame) -> DataFrame:
    """``doc_id`` of every ``scored`` row with its log10 probabilities, by what
    the ``learned`` rows hold; a row can be both.

    ``score`` is the context-tree model's probability of the text with A-Z in
    lower case, its end included; ``bits_per_byte`` the same as a code length.
    ``base_score`` is that of a unigram word model with add-one smoothing,
    with ``n_tokens``, ``n_known`` (seen in training) and ``train_tokens``.
    Null texts count as empty: one token, the end.  Without training documents
    every bit has probability one half.
    """
    counts = stored(corpus_counts(rows, F.col("learned")), "corpus_counts")
    words = counts.where(F.col("kind") == WORDS)
    totals = counts.where(F.col("kind") != GRAMS).agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count(F.when(F.col("n") > 0, 1)), F.coalesce(F.sum(F.when(F.col("kind") == ENDS, F.col("n"))), F.lit(0))
    ).first()
    train_tokens, distinct, ends = map(int, totals)
    sequences = stored(sequence_logs(counts.where(F.col("kind") == GRAMS).select("key", "n")), "sequence_logs")
    shared = rows.sparkSession.sparkContext.broadcast((placed(sequences, "key", ["log"], GRAM_SLOTS), placed(words, "key", ["n"], WORD_SLOTS)))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        likely, lexicon = shared.value
        for batch in batches:
            texts = [t.as_py().encode("utf-8", "replace").lower() for t in batch["text"]]
            columns: dict[str, list] = {k: [] for k in ("n_words", "known", "logs", "score", "n_bytes", "rare", "rare_sequences")}
            for part in text_slices(texts, SCORED_CHARS):
                codes, starts = gram_codes(texts[part])
                found, values = likely.find(codes)
                columns["score"].append(np.add.reduceat(np.where(found, values[:, 0], 0), starts))
                columns["n_bytes"].append(np.diff(np.append(starts, len(codes))))
                columns["rare_sequences"].append(_lists(codes[~found], np.add.reduceat(~found, starts, dtype=np.int64)))
                lists = [t.split() for t in texts[part]]
                size = np.array([len(x) for x in lists])
                place = {w: i for i, w in enumerate(dict.fromkeys(chain.from_iterable(lists)))}
                hashes = np.fromiter(map(xxhash.xxh64_intdigest, place), np.uint64, len(place)).view(np.int64)
                found, values = lexicon.find(hashes)
                at = np.fromiter(map(place.__getitem__, chain.from_iterable(lists)), np.int64, int(size.sum()))
                document = np.repeat(np.arange(len(lists)), size)
                logs = np.where(found, np.log10(values[:, 0] + 1), 0)
                columns["n_words"].append(size)
                columns["known"].append(np.bincount(document, found[at], len(lists)))
                columns["logs"].append(np.bincount(document, logs[at], len(lists)))
                rare = ~found[at]
                columns["rare"].append(_lists(hashes[at[rare]], np.bincount(document[rare], minlength=len(lists))))
            out = {"row_no": batch["row_no"], "doc_id": batch["doc_id"]}
            for name, kind in (("n_words", "i8"), ("known", "i8"), ("logs", "f8"), ("score", "f8"), ("n_bytes", "i8")):
                out[name] = pa.array(np.concatenate(columns[name] or [[]]).astype(kind))
            for name in ("rare", "rare_sequences"):
                out[name] = pa.concat_arrays(columns[name]) if columns[name] else pa.array([], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_pydict(out)

    # Numbers are given once and stored, so they name a row from here on.
    numbered = rows.where("scored").select(F.monotonically_increasing_id().alias("row_no"), "doc_id", whole_text().alias("text"))
    schema = "row_no bigint, doc_id bigint, n_words bigint, known bigint, logs double, score double, n_bytes bigint, rare array<bigint>, rare_sequences array<bigint>"
    scored = stored(numbered.mapInArrow(work, schema), "scores")
    rare = scored.select("row_no", F.explode("rare").alias("key")).join(words.select("key", "n"), "key")
    rare = rare.groupBy("row_no").agg(F.sum(F.log10(F.col("n") + 1.0)).alias("rare_logs"), F.count(F.lit(1)).alias("rare_known"))
    unplaced = scored.select("row_no", F.explode("rare_sequences").alias("key")).join(sequences.select("key", "log"), "key")
    unplaced = unplaced.groupBy("row_no").agg(F.sum("log").alias("rare_score"))
    tokens = F.col("n_words") + 1
    smoothing = float(np.log10(train_tokens + distinct + 1))
    end_log = float(np.log10(ends + 1))
    whole = scored.drop("rare", "rare_sequences").join(rare, "row_no", "left").join(unplaced, "row_no", "left")
    return whole.withColumn("score", F.col("score") + F.coalesce("rare_score", F.lit(0.0))).select(
        "doc_id",
        tokens.alias("n_tokens"),
        (F.col("known") + F.coalesce("rare_known", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        (F.col("logs") + F.coalesce("rare_logs", F.lit(0.0)) + end_log - tokens * smoothing).alias("base_score"),
        "score",
        (-F.col("score") / F.col("n_bytes") * float(np.log2(10))).alias("bits_per_byte"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document; six sevenths are learned from."""
    docs = documents(spark, data_dir).select(F.col("doc_id").cast("bigint"), "text", (fold(7) != 2).alias("learned"), F.lit(True).alias("scored"))
    return scores(docs).select("doc_id", (fold(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")
