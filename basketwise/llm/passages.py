"""Removal of passages that repeat anywhere in the corpus, by suffix trees.

A repeat of ``WINDOW`` words or more shows as a deep node of the corpus's suffix
tree.  The tree is built in parts that each fit in memory:

1. Suffixes start at seeds.  The seed of a run of ``WINDOW`` words is the
   ``SEED_WORDS``-word sequence with the smallest hash in it, so equal runs have
   equal seeds at equal places.  Neighbouring runs mostly share theirs, and a
   suffix carries the words of all runs that have its seed.
2. Suffixes are dealt into groups by their prefix, and one group becomes one
   subtree.  The prefix is the seed.  Where a seed starts so many suffixes that
   they would crowd a group, its runs become suffixes of their own, dealt by the
   whole run.  A seed that occurs once in the corpus needs no subtree.
3. In a subtree, the words from the seed on and the words before it, read
   backwards, each form a tree.  Suffixes that share a node ``a`` words before the
   seed and one ``WINDOW - a`` words from it on have a run in common.  Neighbouring
   common runs join into maximal repeats.
4. The words under repeats are removed from their documents.

Each task folds its equal suffixes into one, so a passage on a third of all
documents does not send a row for each.  Copies of a whole text are known from the
start, and one of them stands for all.  In the trees a word is the upper half of
its 64-bit hash, so runs that differ practically never meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwise.llm.common import documents, keyed_texts, same_row, stored, text_slices

WINDOW = 35
SEED_WORDS = 8
ROLL = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)  # odd factors of the two rolling digests

CROWDED = 50_000  # occurrences of a seed, beyond which its runs are dealt one by one
GROUP = 50_000  # suffixes in a subtree's group, on average
LOW = np.uint64(0xFFFFFFFF)

ROW = "doc_id bigint, text_key bigint"
SUFFIX = f"{ROW}, bucket bigint, first int, before int, words binary, n int"


def _powers(factor: int, n: int) -> np.ndarray:
    """1, factor, factor², … modulo 2⁶⁴."""
    out = np.full(n, factor, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def rolling(hashes: np.ndarray, width: int, factor: int) -> np.ndarray:
    """Digest of every ``width`` consecutive word hashes."""
    n = len(hashes)
    if n < width:
        return np.empty(0, np.uint64)
    inverse = pow(factor, -1, 1 << 64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * _powers(inverse, n), dtype=np.uint64)])
    return (sums[width:] - sums[:-width]) * _powers(factor, n)[: n - width + 1]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the digests' order, which the choice of seeds goes by."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def sliding_least(x: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` consecutive values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        x = np.minimum(x[: len(x) - step], x[step:])
        have += step
    return x


class Words:
    """Word sequences of some documents, their runs of ``window`` words and the runs' seeds."""

    def __init__(self, texts: list[str], window: int, seed_words: int):
        words = [t.encode("utf-8", "replace").split() for t in texts]
        counts = np.array([len(w) for w in words], dtype=np.int64)
        self.first = np.cumsum(counts) - counts
        self.document = np.repeat(np.arange(len(texts)), counts)
        self.hashes = np.fromiter((xxhash.xxh64_intdigest(x) for w in words for x in w), np.uint64, len(self.document))
        self.window = window
        self.grams = mixed(rolling(self.hashes, seed_words, ROLL[0]))
        starts = np.arange(max(0, len(self.hashes) - window + 1))
        whole = self.document[starts] == self.document[starts + window - 1]
        self.starts = starts[whole]  # of the runs that lie in one document
        # The place in the lower half lets the first of equal hashes win.
        ranked = self.grams & ~LOW | np.arange(len(self.grams), dtype=np.uint64)
        least = sliding_least(ranked, window - seed_words + 1) if len(starts) else ranked[:0]
        self.seed = (least[whole] & LOW).astype(np.int64)  # place of each run's seed

    def suffixes(self, seeds: np.ndarray, crowded: np.ndarray) -> Suffixes:
        """Suffixes that start at one of ``seeds``; runs with a ``crowded`` one by themselves."""
        asked = np.isin(self.grams[self.seed], seeds)
        starts, seed = self.starts[asked], self.seed[asked]
        single = np.isin(self.grams[seed], crowded)
        cut = np.flatnonzero(single | (np.diff(seed, prepend=-1) != 0))
        first, stop = starts[cut], starts[np.append(cut[1:], len(starts))[: len(cut)] - 1] + self.window
        one, two = (self._digests(first, stop, r) for r in ROLL)
        prefix = np.where(single[cut], mixed(one), self.grams[seed[cut]])
        return Suffixes(self.document[first], first, stop, seed[cut], prefix, one, two)

    def _digests(self, first: np.ndarray, stop: np.ndarray, factor: int) -> np.ndarray:
        """Digest of the words from each ``first`` to its ``stop``."""
        n = len(self.hashes)
        sums = np.append(np.uint64(0), np.cumsum(self.hashes * _powers(pow(factor, -1, 1 << 64), n), dtype=np.uint64))
        return (sums[stop] - sums[first]) * _powers(factor, n + 1)[first]

    def codes(self, first: np.ndarray, stop: np.ndarray) -> pa.Array:
        """The words from each ``first`` to its ``stop``, 32 bits each."""
        size = stop - first
        ends = np.append(0, np.cumsum(size))
        at = np.repeat(first - ends[:-1], size) + np.arange(ends[-1])
        data = (self.hashes[at] >> np.uint64(32)).astype("<u4")
        return pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer((4 * ends).astype(np.int32)), pa.py_buffer(data)])


class Suffixes(NamedTuple):
    """Suffixes of some documents: where their words begin and stop, the place of their
    seed, what they are dealt by, and two digests of all their words."""

    document: np.ndarray
    first: np.ndarray
    stop: np.ndarray
    seed: np.ndarray
    prefix: np.ndarray
    one: np.ndarray
    two: np.ndarray


class Tree:
    """Tree of word sequences, the rows of ``words``: ``order`` sorts them, and
    neighbours in it share their first ``shared`` words."""

    def __init__(self, words: np.ndarray):
        width = words.shape[1]
        self.order = np.argsort(np.ascontiguousarray(words).view(f"S{4 * width}")[:, 0], kind="stable")
        same = words[self.order[1:]] == words[self.order[:-1]]
        self.shared = np.where(same.all(axis=1), width, same.argmin(axis=1))

    def nodes(self, depth: int) -> np.ndarray:
        """Number of the node that each sequence passes ``depth`` words from the root."""
        out = np.zeros(len(self.order), np.int64)
        out[self.order[1:]] = np.cumsum(self.shared < depth)
        return out


def repeated_runs(codes: np.ndarray, size: np.ndarray, before: np.ndarray, n: np.ndarray, window: int) -> np.ndarray:
    """Which runs of each suffix repeat, by the run's place in the suffix.

    ``codes`` holds the words of all suffixes, ``size`` how many each has, ``before``
    how many of them precede its seed, and ``n`` how often it occurs.
    """
    start = np.cumsum(size) - size
    codes = np.append(codes, np.uint32(0))

    def spread(first: np.ndarray, step: int, have: np.ndarray) -> np.ndarray:
        away = np.arange(max(1, have.max()))
        return codes[np.where(away < have[:, None], first[:, None] + step * away, len(codes) - 1)]

    after = size - before
    onward, backward = Tree(spread(start + before, 1, after)), Tree(spread(start + before - 1, -1, before))
    repeats = np.zeros((len(size), int((size - window).max()) + 1), bool)
    for a in range(int(before.max()) + 1):
        has = np.flatnonzero((before >= a) & (after >= window - a))
        node = onward.nodes(window - a)[has] * len(size) + backward.nodes(a)[has]
        _, leaf = np.unique(node, return_inverse=True)
        repeats[has, before[has] - a] = np.bincount(leaf, n[has])[leaf] > 1
    return repeats


def _rows(batch: pa.RecordBatch, documents: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Rows with the identity of the batch's documents and more columns."""
    at = pa.array(documents)
    own = {"doc_id": batch["doc_id"].take(at), "text_key": batch["text_key"].take(at)}
    return pa.RecordBatch.from_pydict(own | {k: pa.array(v) for k, v in columns.items()})


def seed_rows(docs: DataFrame, window: int, seed_words: int) -> DataFrame:
    """The seeds of each row's runs; ``n`` is how often a row has one."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            for part in text_slices(texts):
                w = Words(texts[part], window, seed_words)
                places = np.unique(w.seed)
                pairs = np.stack([w.document[places] + part.start, w.grams[places].view(np.int64)])
                pairs, n = np.unique(pairs, axis=1, return_counts=True)
                yield _rows(batch, pairs[0], seed=pairs[1], n=n)

    return docs.mapInArrow(work, f"{ROW}, seed bigint, n bigint")


def suffix_rows(docs: DataFrame, buckets: int, window: int, seed_words: int) -> DataFrame:
    """Suffixes that may hold a repeat, from rows with their repeated ``seeds``.

    ``first`` is a suffix's first word in its document, ``before`` the words before
    its seed, and ``bucket`` the group of its prefix.  Of suffixes that are equal
    within a slice of texts, one stands for all with ``n`` = 2.  The others are known
    to repeat throughout; they come without ``words``, and ``n`` is their length.
    ``lead_id`` tells copies of a whole text: the lead stands for all of them, and
    the others are known to repeat throughout, too.
    """

    def known(batch: pa.RecordBatch, document: np.ndarray, first: np.ndarray, size: np.ndarray) -> pa.RecordBatch:
        return _rows(batch, document, bucket=document % buckets, first=first.astype(np.int32), before=np.zeros(len(first), np.int32),
                     words=pa.nulls(len(first), pa.binary()), n=size.astype(np.int32))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            copied = np.array(batch["lead_id"].is_valid())
            lead = np.array([a == b for a, b in zip(batch["lead_id"].to_pylist(), batch["doc_id"].to_pylist(), strict=True)], bool)
            others = np.flatnonzero(copied & ~lead)
            yield known(batch, others, 0 * others, np.array([len(texts[i].encode("utf-8", "replace").split()) for i in others], np.int64))
            for i in others:
                texts[i] = ""
            for part in text_slices(texts):
                w = Words(texts[part], window, seed_words)
                seeds, crowded = (np.unique(batch[c].slice(part.start, part.stop - part.start).flatten().to_numpy(zero_copy_only=False).astype(np.int64)).view(np.uint64)
                                  for c in ("seeds", "crowded"))
                found = w.suffixes(seeds, crowded)
                order = np.lexsort((found.two, found.one))
                same = (found.one[order][1:] == found.one[order][:-1]) & (found.two[order][1:] == found.two[order][:-1])
                again, twice = np.append(False, same)[: len(order)], np.append(same, False)[: len(order)]
                s = Suffixes(*(x[order[~again]] for x in found))
                n = 1 + (twice[~again] | copied[s.document + part.start])
                yield _rows(batch, s.document + part.start, bucket=(s.prefix % np.uint64(buckets)).astype(np.int64), first=(s.first - w.first[s.document]).astype(np.int32),
                            before=(s.seed - s.first).astype(np.int32), words=w.codes(s.first, s.stop), n=n.astype(np.int32))
                s = Suffixes(*(x[order[again]] for x in found))
                yield known(batch, s.document + part.start, s.first - w.first[s.document], s.stop - s.first)

    return docs.mapInArrow(work, SUFFIX)


def maximal_repeats(suffixes: DataFrame, window: int) -> DataFrame:
    """``(doc_id, text_key, span)``: each suffix's repeats (first word and end, 32 bits
    each), from one subtree per group of prefixes."""

    def work(group: pa.Table) -> pa.Table:
        known = group.filter(group["words"].is_null())
        group = group.filter(group["words"].is_valid())
        first = known["first"].to_numpy().astype(np.int64)
        at, span = [known.select(["doc_id", "text_key"])], [first << 32 | first + known["n"].to_numpy()]
        if len(group):
            words = group["words"].to_pylist()
            size = np.array([len(x) // 4 for x in words])
            repeats = repeated_runs(np.frombuffer(b"".join(words), "<u4"), size, group["before"].to_numpy(), group["n"].to_numpy(), window)
            edges = np.diff(np.pad(repeats, ((0, 0), (1, 1))).astype(np.int8), axis=1)
            (suffix, start), (_, stop) = np.nonzero(edges == 1), np.nonzero(edges == -1)
            first = group["first"].to_numpy().astype(np.int64)[suffix]
            at.append(group.select(["doc_id", "text_key"]).take(pa.array(suffix)))
            span.append(first + start << 32 | first + stop - 1 + window)
        return pa.concat_tables(at).append_column("span", pa.array(np.concatenate(span), pa.int64()))

    return suffixes.groupBy("bucket").applyInArrow(work, f"{ROW}, span bigint")


def repeated_spans(docs: DataFrame, window: int = WINDOW, seed_words: int = SEED_WORDS) -> DataFrame:
    """``(doc_id, text_key, spans)``: word spans of each row that repeat, packed as in
    ``maximal_repeats``; ``docs`` comes from ``keyed_texts``."""
    seeds = stored(seed_rows(docs, window, seed_words), "passage_seeds")
    # Stored, so that both sides of each join are shuffled for it and hot keys are split.
    repeated = stored(seeds.groupBy("seed").agg(F.sum("n").alias("total")).where("total > 1"), "repeated_seeds")
    copies = seeds.groupBy("text_key").agg(F.min("doc_id").alias("lead_id"), F.max("doc_id").alias("last_id"))
    copies = stored(copies.where("lead_id != last_id").select("text_key", "lead_id"), "copied_texts")
    crowded = F.col("total") > CROWDED
    total = repeated.agg(F.sum(F.col("total") * F.when(crowded, window - seed_words + 1).otherwise(1))).first()[0] or 0
    lists = F.collect_set("seed").alias("seeds"), F.collect_set(F.when(crowded, F.col("seed"))).alias("crowded")
    of_row = seeds.join(repeated, "seed").groupBy("doc_id", "text_key").agg(*lists).join(copies, "text_key", "left")
    asked = docs.join(of_row, same_row(docs, of_row)).select(docs["*"], "seeds", "crowded", "lead_id")
    repeats = maximal_repeats(suffix_rows(asked, total // GROUP + 1, window, seed_words), window)
    return repeats.groupBy("doc_id", "text_key").agg(F.collect_list("span").alias("spans"))


def without_repeats(docs: DataFrame, window: int = WINDOW, seed_words: int = SEED_WORDS) -> DataFrame:
    """Every row's text without the passages that repeat anywhere.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text`` (the kept
    words joined by one space).  A word goes if a run of ``window`` words that
    covers it also starts anywhere else, in the same document or another, as
    the input has it.  Null and empty texts have no words; a repeated row
    repeats all its passages; columns other than ``doc_id`` and ``text`` are
    not looked at.
    """
    docs = keyed_texts(docs)
    spans = repeated_spans(docs, window, seed_words)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, kept = [], [], []
            for text, spans in zip(batch["text"], batch["spans"], strict=True):
                words = text.as_py().encode("utf-8", "replace").split()
                total.append(len(words))
                if spans.is_valid:
                    edges = np.zeros(len(words) + 1, np.int64)
                    packed = spans.values.to_numpy()
                    np.add.at(edges, packed >> 32, 1)
                    np.add.at(edges, packed & 0xFFFFFFFF, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edges)[:-1] == 0)]
                removed.append(total[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                                             ["doc_id", "n_words", "n_removed", "kept_text"])

    joined = docs.join(spans, same_row(docs, spans), "left").select(docs["doc_id"], "text", "spans")
    return joined.mapInArrow(work, "doc_id bigint, n_words bigint, n_removed bigint, kept_text string")


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats, and a digest of what is left."""
    clean = without_repeats(documents(spark, data_dir))
    return clean.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
