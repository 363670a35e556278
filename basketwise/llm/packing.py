"""Best-fit packing of tokenised documents into training sequences.

Documents are tokenised where they lie; what moves between tasks is one slim
row per piece.  A document longer than a sequence is cut so that only its first
piece may be short, which leaves one piece per document to place.  Pieces are
dealt evenly into shards of ``SHARD_PIECES``, and each shard is packed by vector
best-fit: a sequence has three residual capacities (tokens, documents and
attention cost), a piece goes only where all three suffice, and among those
sequences to the one that fits best.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwise.llm.common import documents, stored, whole_text

SEQUENCE_TOKENS = 2048
END_ID = 0
VOCABULARY = "byte_bpe_50k"  # a tokenizer (.json) with its merge ranks alone (.tiktoken)
SHARD_PIECES = 20_000
CACHED_WORDS = 400_000

# How the vocabulary's tokenizer splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@dataclass(frozen=True)
class Capacity:
    """What a sequence holds at most; ``attention`` is the sum of squared
    piece lengths.  Without the last two, tokens alone limit a sequence."""

    tokens: int = SEQUENCE_TOKENS
    documents: int | None = None
    attention: int | None = None

    def vector(self) -> np.ndarray:
        return np.array([self.tokens, self.documents or self.tokens, self.attention or self.tokens**2], dtype=float)


class TokenBytes(dict):
    """Ids of a word after a space, as little-endian 32-bit numbers.

    Text splits at single spaces between other characters whatever stands
    around them, so words can be tokenised one by one and remembered.  Texts that
    hold one of the tokenizer's added tokens go through the tokenizer as a whole."""

    def __init__(self, vocabulary: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(f"{vocabulary}.json")
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        with open(f"{vocabulary}.tiktoken", "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.encode = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = ids = np.array(self.encode(" " + word), dtype="<u4").tobytes()
        return ids

    def of_text(self, text: str) -> bytes:
        if any(token in text for token in self.added):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        first, *words = text.split(" ")
        if "" in words[:-1] or any(w[:1].isspace() or w[-1:].isspace() for w in words) or first[-1:].isspace():
            return np.array(self.encode(text), dtype="<u4").tobytes()
        return np.array(self.encode(first), dtype="<u4").tobytes() + b"".join([self[w] for w in words])


def token_pieces(docs: DataFrame, vocabulary: str, max_tokens: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Each row's tokens, ended by ``END_ID``, in pieces of at most ``max_tokens``.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and, if
    asked for, ``ids``.  Null and empty texts are one piece that holds the end
    only.  Repeated rows have pieces of their own.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = TokenBytes(vocabulary)
        end = np.array([END_ID], dtype="<u4").tobytes()
        for batch in batches:
            rows: list[tuple] = []
            for i, text in enumerate(batch["text"]):
                ids = tokens.of_text(text.as_py()) + end
                size = len(ids) // 4
                edges = [0, *range(size % max_tokens or max_tokens, size + 1, max_tokens)]
                for piece, (start, stop) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
                    part = ids[4 * start : 4 * stop]
                    rows.append((i, piece, start, stop - start, zlib.crc32(part), np.frombuffer(part, "<u4").astype("i4") if with_ids else None))
            at, piece, start, length, crc, parts = zip(*rows, strict=True) if rows else [()] * 6
            columns = {
                "doc_id": batch["doc_id"].take(pa.array(at, pa.int64())), "piece": pa.array(piece, pa.int32()), "start": pa.array(start, pa.int64()),
                "length": pa.array(length, pa.int64()), "ids_crc32": pa.array(crc, pa.int64()),
            }
            yield pa.RecordBatch.from_pydict(columns | ({"ids": pa.array(parts, pa.list_(pa.int32()))} if with_ids else {}))

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids array<int>" * with_ids
    return docs.select(F.col("doc_id").cast("bigint"), whole_text().alias("text")).mapInArrow(work, schema)


def best_fit(lengths: np.ndarray, capacity: Capacity, rule: str = "norm") -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece, longest first.

    ``rule`` chooses among the sequences with room under every capacity:
    "norm" takes the one with the smallest residual after the piece, "dot" the
    one whose residual points most along the piece's needs.  Sequences
    without room for any further piece leave the choice.
    """
    full = capacity.vector()
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    residual, used = np.empty((0, 3)), np.empty(0, np.int64)  # of the open sequences
    number = np.empty(0, np.int64)
    opened = 0
    for i in np.argsort(-lengths, kind="stable"):
        need = np.array([lengths[i], 1, float(lengths[i]) ** 2])
        fits = np.flatnonzero((residual >= need).all(axis=1))
        if len(fits):
            share = (residual[fits] - need) / full
            score = (share**2).sum(axis=1) if rule == "norm" else -(residual[fits] / full) @ (need / full)
            at = fits[score.argmin()]
        else:
            at, opened = len(residual), opened + 1
            residual, used, number = np.vstack([residual, full]), np.append(used, 0), np.append(number, opened - 1)
        sequence[i], offset[i] = number[at], used[at]
        residual[at] -= need
        used[at] += lengths[i]
        if residual[at][0] < 1 or residual[at][1] < 1:
            residual, used, number = (np.delete(x, at, axis=0) for x in (residual, used, number))
    return sequence, offset


def packed(pieces: DataFrame, capacity: Capacity | None = None, rule: str = "norm") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; ``pieces`` is read twice,
    so pass a stored table.  A piece longer than a sequence is an error."""
    capacity = capacity or Capacity()
    shards = max(1, -(-pieces.count() // SHARD_PIECES))
    dealt = pieces.withColumn("shard", F.pmod(F.hash(F.monotonically_increasing_id()), F.lit(shards)).cast("bigint"))

    def work(shard: pd.DataFrame) -> pd.DataFrame:
        if (shard["length"] > capacity.tokens).any():
            raise ValueError("a piece is longer than a sequence")
        sequence, offset = best_fit(shard["length"].to_numpy(), capacity, rule)
        return shard.assign(sequence_id=shard["shard"] * 2**32 + sequence, offset=offset).drop(columns="shard")

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.groupBy("shard").applyInPandas(work, f"{schema}, sequence_id bigint, offset bigint")


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, capacity: Capacity | None = None, with_ids: bool = False) -> DataFrame:
    """Tokenise and pack ``docs``; the vocabulary is looked up in
    ``tokenizer_dir``, by default the folder named by TOKENIZER_DIR."""
    capacity = capacity or Capacity()
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    pieces = stored(token_pieces(docs, vocabulary, capacity.tokens, with_ids), "token_pieces")
    return packed(pieces, capacity)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences."""
    return pack_documents(documents(spark, data_dir))
