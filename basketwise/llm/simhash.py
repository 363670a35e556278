"""SimHash near-dedup with a Gray-order hierarchical index.

Fingerprints that differ in at most ``MAX_BITS`` bits are linked, and linked
documents form groups.  The index works on distinct fingerprints:

- Upper nodes: a node is a mask and the bit pattern its members share under
  it.  The bits are cut into ``MAX_BITS + 1`` bands, and each band's
  complement again, so fingerprints within reach of each other share at least
  one node at every level.
- A node with more than ``CROWDED`` members is cut once or twice more.  After
  four cuts at most 13 bits are free, which bounds a node to 8,192 members.
- Within a node, members are sorted by Gray rank, neighbours are factored
  into groups that share masked bits, and pairs of groups whose shared bits
  already differ too much are pruned whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwise.llm.common import documents, keyed_texts, stored, whole_text
from basketwise.llm.components import components

SHINGLE_WORDS = 3
HASH_SEED = 42
MAX_BITS = 2
CROWDED = 2000
GROUP = 16  # fingerprints that one inner node of the index factors

# Of every byte value, its eight bits, lowest first.
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Each bit is 1 if it is set in over half of the shingles' hashes."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_words]), HASH_SEED) for i in range(n)]
    places = np.array(hashes, dtype="<u8").view(np.uint8).reshape(n, 8) + np.arange(0, 2048, 256)
    ones = (np.bincount(places.ravel(), minlength=2048).reshape(8, 256) @ BYTE_BITS).ravel()
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, text_key, bits)`` of every row; the 64 bits as a signed bigint."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py() or "", shingle_words) for t in batch["text"]], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_key"], pa.array(bits.view(np.int64))], ["doc_id", "text_key", "bits"])

    return keyed_texts(docs).withColumn("doc_id", F.col("doc_id").cast("bigint")).mapInArrow(work, "doc_id bigint, text_key bigint, bits bigint")


def _cuts(bits: list[int], ways: int) -> list[list[int]]:
    """``bits`` cut into ``ways`` consecutive bands."""
    return [list(map(int, band)) for band in np.array_split(bits, ways)]


def node_masks(levels: int, max_bits: int = MAX_BITS) -> list[int]:
    """Masks of all nodes after so many cuts, as signed 64-bit numbers."""
    masks = [(0, list(range(64)))]
    for _ in range(levels):
        masks = [
            (mask | sum(1 << b for b in band), [b for b in free if b not in band])
            for mask, free in masks
            for band in _cuts(free, max_bits + 1)
        ]
    return [mask - (1 << 64) if mask >> 63 else mask for mask, _ in masks]


def _nodes(prints: DataFrame, levels: int, max_bits: int) -> DataFrame:
    masks = F.array(*[F.struct(F.lit(i).alias("node"), F.lit(m).cast("bigint").alias("mask")) for i, m in enumerate(node_masks(levels, max_bits))])
    return prints.withColumn("m", F.explode(masks)).select(
        "bits", "first_id", F.lit(levels).alias("level"), F.col("m.node").alias("node"), F.col("bits").bitwiseAND(F.col("m.mask")).alias("pattern")
    )


def gray_rank(bits: np.ndarray) -> np.ndarray:
    """Place of each fingerprint in Gray order."""
    rank = bits.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def close_pairs(bits: np.ndarray, max_bits: int = MAX_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Indices of all pairs within ``max_bits``, through the groups' shared bits."""
    order = np.argsort(gray_rank(bits), kind="stable")
    ranked = bits[order]
    starts = np.arange(0, len(ranked), GROUP)
    every, some = np.bitwise_and.reduceat(ranked, starts), np.bitwise_or.reduceat(ranked, starts)
    shared = ~(every ^ some)  # bits in which a group's members agree
    left, right = [], []
    for g, start in enumerate(starts):
        apart = np.bitwise_count((every[g:] ^ every[g]) & shared[g:] & shared[g])
        near = g + np.flatnonzero(apart <= max_bits)
        rows = (starts[near][:, None] + np.arange(GROUP)).ravel()
        rows = rows[rows < len(ranked)]
        own = np.arange(start, min(start + GROUP, len(ranked)))
        i, j = np.nonzero(np.bitwise_count(ranked[own][:, None] ^ ranked[rows]) <= max_bits)
        ahead = own[i] < rows[j]
        left.append(own[i][ahead])
        right.append(rows[j][ahead])
    return order[np.concatenate(left)], order[np.concatenate(right)]


def local_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Of each member, the smallest member that links within the node reach."""
    root = np.arange(size)
    while True:
        before = root.copy()
        np.minimum.at(root, left, root[right])
        np.minimum.at(root, right, root[left])
        root = root[root]
        if np.array_equal(root, before):
            return root


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``(a, b)`` links between the first ids of distinct fingerprints, from
    ``(bits, first_id)`` rows.  Within a node each fingerprint is linked to one
    it reaches by steps of ``max_bits``, rather than to every one near it."""
    nodes = _nodes(prints, 2, max_bits)
    key = ["level", "node", "pattern"]
    sizes = nodes.groupBy(*key).count()
    crowded = sizes.where(F.col("count") > CROWDED).drop("count")
    calm = nodes.join(sizes.where(F.col("count").between(2, CROWDED)).drop("count"), key, "left_semi")
    split = _nodes(nodes.join(crowded, key, "left_semi").select("bits", "first_id").distinct(), 4, max_bits)
    members = (
        calm.unionByName(split).groupBy(*key).agg(F.collect_list("bits").alias("bits"), F.collect_list("first_id").alias("ids")).where(F.size("bits") > 1)
    )

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for bits, ids in zip(batch["bits"], batch["ids"], strict=True):
                i, j = close_pairs(np.array(bits, dtype=np.int64).view(np.uint64), max_bits)
                if len(i):
                    root = local_roots(len(ids), i, j)
                    linked = np.flatnonzero(root != np.arange(len(ids)))
                    a.append(ids[linked])
                    b.append(ids[root[linked]])
            yield pd.DataFrame({"a": np.concatenate(a), "b": np.concatenate(b)})

    return members.select("bits", "ids").mapInPandas(work, "a bigint, b bigint").distinct()


def near_copy_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, text_key, bits, component_id)`` of every row.

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked; ``component_id`` is the smallest id reachable.  Null and empty
    texts have fingerprint zero.  A row without an id links nothing and has a
    null ``component_id``.
    """
    marked = stored(fingerprints(docs, shingle_words), "fingerprints")
    prints = stored(marked.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "distinct_fingerprints")
    groups = components(fingerprint_links(prints.where("first_id is not null"), max_bits))
    labels = prints.join(groups, prints["first_id"] == groups["node"], "left").select("bits", F.coalesce("component", "first_id").alias("component_id"))
    return marked.join(labels, "bits").select(
        "doc_id", "text_key", "bits", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")
    )


def drop_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each group; rows without an id stay.  Where an id
    is repeated, only its rows with the copied text go."""
    groups = near_copy_groups(docs, shingle_words, max_bits)
    copies = groups.where("doc_id != component_id").select(F.col("doc_id").alias("copy_id"), F.col("text_key").alias("copy_key"))
    same = (docs["doc_id"] == copies["copy_id"]) & (F.xxhash64(whole_text(docs["text"])) == copies["copy_key"])
    return docs.join(copies, same, "left_anti")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-copy group of every document."""
    return near_copy_groups(documents(spark, data_dir)).select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
