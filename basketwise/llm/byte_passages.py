"""Removal of byte passages that an earlier document already has.

1. Documents are packed into shards, compressed rows of a few megabytes.
2. In every window of ``LENGTH`` bytes, the ``ANCHOR_BYTES`` with the smallest hash
   are its anchor.  Equal windows have equal anchors, and neighbouring windows
   mostly share theirs; the text under such neighbours is a unit.  Each shard sends
   the hashes of its anchors, and gets back those that several documents have.
3. Units with such anchors, each once a shard, are dealt by anchor.  Where they meet,
   they get a suffix array with common prefixes, and large sets several arrays that
   are merged by binary search.  This gives the smallest id of every repeated window.
4. Shards get back which of their units' windows an earlier document has, and drop
   the bytes under them.

Where very many documents have an anchor, but each with other text around it, its
windows are dealt one by one, so that no group gets them all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwise.llm.common import documents, stored, whole_text
from basketwise.llm.passages import ROLL, _powers, mixed, sliding_least
from basketwise.llm.suffixes import Passages, merge_least

LENGTH = 50
ANCHOR_BYTES = 24
SHARD_BYTES = 4_000_000
ARRAY_BYTES = 4_000_000  # of unit text in one suffix array
HOT_DOCUMENTS = 20_000  # with an anchor in more, windows are dealt one by one

BYTE_HASHES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(ROLL[1]))
LOW = np.uint64(0xFFFFFFFF)
LAST_ID = 2**63 - 1  # a document without an id comes after all others

ANCHORS = "bucket int, shard bigint, hashes binary, documents binary"
KNOWN = "shard bigint, kind int, keys binary, first binary, last binary"
UNITS = "bucket int, shard bigint, keys binary, owners binary, lengths binary, text binary"


def shards(docs: DataFrame) -> DataFrame:
    """``(shard, ids, lengths, text)``: documents in compressed rows."""

    def row(shard: int, ids: list, texts: list[bytes]) -> pa.RecordBatch:
        data = pa.compress(b"".join(texts), codec="zstd", asbytes=True)
        return pa.RecordBatch.from_arrays([
            pa.array([shard], pa.int64()), pa.array([ids], pa.list_(pa.int64())), pa.array([[len(t) for t in texts]], pa.list_(pa.int64())), pa.array([data], pa.binary()),
        ], ["shard", "ids", "lengths", "text"])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        ids, texts, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary()), strict=True):
                ids.append(doc_id)
                texts.append(text.as_py())
                size += len(texts[-1])
                if size >= SHARD_BYTES:
                    yield row(shard, ids, texts)
                    shard, ids, texts, size = shard + 1, [], [], 0
        if ids:
            yield row(shard, ids, texts)

    docs = docs.select(F.col("doc_id").cast("bigint"), whole_text().alias("text"))
    return docs.mapInArrow(work, "shard bigint, ids array<bigint>, lengths array<bigint>, text binary")


class Shard:
    """Texts of a shard and their units.

    ``first`` and ``last`` are a unit's first and last window, ``anchor`` the hash of
    what they share, ``key`` a digest of the unit's text and ``document`` its place
    in the shard.  The upper half of a key comes from the anchor, but for windows that
    are units of their own (``single``) because their anchor is ``hot``."""

    def __init__(self, ids: list, lengths: list[int], text: bytes, hot: np.ndarray | None = None):
        self.owners = np.array([LAST_ID if i is None else i for i in ids], np.int64)
        self.lengths = np.array(lengths, np.int64)
        self.stops = np.cumsum(self.lengths)
        self.data = np.frombuffer(pa.decompress(text, int(self.lengths.sum()), codec="zstd", asbytes=True), np.uint8)
        n = len(self.data)
        windows = max(0, n - LENGTH + 1)
        inverse = pow(ROLL[0], -1, 1 << 64)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_HASHES[self.data] * _powers(inverse, n), dtype=np.uint64)])
        scale = _powers(ROLL[0], n + 1)

        grams = mixed((sums[ANCHOR_BYTES:] - sums[:-ANCHOR_BYTES]) * scale[: max(0, n - ANCHOR_BYTES + 1)]) if n >= ANCHOR_BYTES else sums[:0]
        # The place in the lower half lets the first of equal hashes win.
        ranked = grams & ~LOW | np.arange(len(grams), dtype=np.uint64)
        least = sliding_least(ranked, LENGTH - ANCHOR_BYTES + 1) if windows else ranked[:0]
        starts = self.stops - self.lengths
        cuts = np.concatenate([np.flatnonzero(least[1:] != least[:-1]) + 1, starts, np.maximum(starts, self.stops - LENGTH + 1)])
        cuts = np.sort(cuts[cuts < windows], kind="stable")
        cuts = cuts[np.diff(cuts, prepend=-1) > 0]
        document = np.searchsorted(self.stops, cuts, "right")
        whole = cuts + LENGTH <= self.stops[document]
        self.first, self.last = cuts[whole], (np.append(cuts[1:], windows) - 1)[: len(cuts)][whole]
        self.anchor = grams[least[self.first] & LOW]
        self.document = document[whole]
        self.single = np.zeros(len(self.first), bool)
        if hot is not None and len(hot):
            single = np.isin(self.anchor, hot)
            size = np.where(single, self.last - self.first + 1, 1)
            offset = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            self.first, self.last, self.anchor, self.document, self.single = (np.repeat(x, size) for x in (self.first, self.last, self.anchor, self.document, single))
            self.first = self.first + offset
            self.last = np.where(self.single, self.first, self.last)
        digest = mixed((sums[self.last + LENGTH] - sums[self.first]) * scale[self.first])
        self.key = np.where(self.single, digest, self.anchor << np.uint64(32) | digest >> np.uint64(32))
        self.owner = self.owners[self.document]

    def least_owner(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of each distinct unit, its key, a place of the smallest owner, and that owner."""
        order = np.lexsort((self.owner, self.key))
        key = self.key[order]
        place = order[np.flatnonzero(np.append(True, key[1:] != key[:-1])[: len(key)])]
        return self.key[place], place, self.owner[place]


def _by_bucket(bucket: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(bucket, kind="stable")
    ranked = bucket[order].astype(np.int64)
    for part in np.split(order, np.flatnonzero(np.diff(ranked)) + 1) if len(order) else ():
        yield int(bucket[part[0]]), part


def _table(schema: str, rows: list[tuple]) -> pa.Table:
    types = {"int": pa.int32(), "bigint": pa.int64(), "binary": pa.binary()}
    fields = [f.split() for f in schema.split(", ")]
    columns = zip(*rows, strict=True) if rows else [()] * len(fields)
    return pa.table({name: pa.array([x.tobytes() if isinstance(x, np.ndarray) else x for x in c], types[t]) for (name, t), c in zip(fields, columns, strict=True)})


def _joined(column: pa.ChunkedArray, dtype: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def _sizes(column: pa.ChunkedArray, width: int) -> np.ndarray:
    return np.array([len(x) // width for x in column.to_pylist()], np.int64)


def anchor_rows(packed: DataFrame, buckets: int) -> DataFrame:
    """Hashes of each shard's anchors and in how many of its documents each is."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard = Shard(row["ids"], row["lengths"], row["text"])
                order = np.lexsort((shard.document, shard.anchor))
                anchor, document = shard.anchor[order], shard.document[order]
                once = np.append(True, (anchor[1:] != anchor[:-1]) | (document[1:] != document[:-1]))[: len(anchor)]
                anchor, count = np.unique(anchor[once], return_counts=True)
                low, count = (anchor & LOW).astype("<u4"), np.minimum(count, 255).astype(np.uint8)
                rows = [(b, row["shard"], low[at], count[at]) for b, at in _by_bucket((anchor >> np.uint64(32)) % np.uint64(buckets))]
                yield from _table(ANCHORS, rows).to_batches()

    return packed.mapInArrow(work, ANCHORS)


def shared_anchors(rows: DataFrame) -> DataFrame:
    """Send each shard those of its anchors that several documents have; kind 1 are
    all of them, kind 2 those in very many."""

    def work(table: pa.Table) -> pa.Table:
        hashes, count = _joined(table["hashes"], "<u4"), _joined(table["documents"], "u1")
        _, number = np.unique(hashes, return_inverse=True)
        total = np.bincount(number, count)[number]
        shard = np.repeat(table["shard"].to_numpy(), _sizes(table["hashes"], 4))
        bucket = np.uint64(table["bucket"][0].as_py()) << np.uint64(32)
        out = []
        for kind, least in ((1, 1), (2, HOT_DOCUMENTS)):
            at = np.flatnonzero(total > least)
            out += [(s, kind, hashes[at[i]].astype("<u8") | bucket, None, None) for s, i in _by_bucket(shard[at])]
        return _table(KNOWN, out)

    return rows.groupBy("bucket").applyInArrow(work, KNOWN)


def _known(table: pa.Table, kind: int, column: str = "keys", dtype: str = "<u8") -> np.ndarray:
    return _joined(table.filter(pa.compute.equal(table["kind"], kind))[column], dtype)


def _place(anchor: np.ndarray, buckets: int) -> np.ndarray:
    """What ``shared_anchors`` calls an anchor."""
    return (anchor >> np.uint64(32)) % np.uint64(buckets) << np.uint64(32) | anchor & LOW


def _open(row: dict, known: pa.Table, buckets: int) -> Shard:
    hot = _known(known, 2)
    shard = Shard(row["ids"], row["lengths"], row["text"])
    if len(hot):
        anchors = shard.anchor[np.isin(_place(shard.anchor, buckets), hot)]
        shard = Shard(row["ids"], row["lengths"], row["text"], np.unique(anchors))
    return shard


def unit_rows(packed: DataFrame, anchors: DataFrame, buckets: int) -> DataFrame:
    """Text of each shard's distinct units whose anchor several documents have, with
    the smallest id that has it."""

    def work(packed: pa.Table, known: pa.Table) -> pa.Table:
        rows = []
        for row in packed.to_pylist():
            shard = _open(row, known, buckets)
            key, place, owner = shard.least_owner()
            asked = np.isin(_place(shard.anchor[place], buckets), _known(known, 1))
            key, place, owner = key[asked], place[asked], owner[asked]
            # Units with one anchor meet; single windows go by their own text.
            single = shard.single[place]
            first, stop = shard.first[place], shard.last[place] + LENGTH
            for b, at in _by_bucket((np.where(single, key, shard.anchor[place]) >> np.uint64(32)) % np.uint64(buckets)):
                text = b"".join([shard.data[x:y].tobytes() for x, y in zip(first[at], stop[at], strict=True)])
                text = pa.compress(text, codec="zstd", asbytes=True)
                rows.append((b, row["shard"], key[at], owner[at], (stop - first)[at].astype(np.uint8), text))
        return _table(UNITS, rows)

    return packed.groupBy("shard").cogroup(anchors.groupBy("shard")).applyInArrow(work, UNITS)


def repeated_windows(units: DataFrame) -> DataFrame:
    """Send each shard the windows of its units that an even smaller id has."""

    def work(table: pa.Table) -> pa.Table:
        key, owner, length = _joined(table["keys"], "<u8"), _joined(table["owners"], "<i8"), _joined(table["lengths"], "u1").astype(np.int64)
        shard = np.repeat(table["shard"].to_numpy(), _sizes(table["keys"], 8))
        sizes = [int(np.frombuffer(x, "u1").sum()) for x in table["lengths"].to_pylist()]
        text = np.frombuffer(b"".join(pa.decompress(x, n, codec="zstd", asbytes=True) for x, n in zip(table["text"].to_pylist(), sizes, strict=True)), "u1")
        # Units that several shards have are compared once.
        order = np.lexsort((owner, key))
        new = np.append(True, key[order][1:] != key[order][:-1])[: len(order)]
        lead = order[new]
        unit = np.empty(len(key), np.int64)
        unit[order] = np.cumsum(new) - 1
        start = np.cumsum(length) - length
        # A unit without another of its anchor shares no window; its first owner is the answer.
        anchor = key[lead] >> np.uint64(32)
        other = np.append(True, anchor[1:] != anchor[:-1])
        alone = np.flatnonzero(other & np.append(other[1:], True))
        size = length[lead]
        string, window = [np.repeat(alone, 2)], [np.column_stack([0 * alone, size[alone] - LENGTH]).ravel()]
        least = [owner[lead][string[0]]]
        compared = np.setdiff1d(np.arange(len(lead)), alone, assume_unique=True)
        parts, numbers = [], np.split(compared, np.flatnonzero(np.diff(np.cumsum(size[compared]) // ARRAY_BYTES)) + 1)
        for part in (lead[n] for n in numbers):
            inside = np.repeat(start[part] - np.cumsum(length[part]) + length[part], length[part]) + np.arange(length[part].sum())
            parts.append(Passages(text[inside], length[part], owner[part], LENGTH))
        merge_least(parts)
        string = np.concatenate([*string, *(n[p.string] for p, n in zip(parts, numbers, strict=True))])
        window, least = np.concatenate([*window, *(p.window for p in parts)]), np.concatenate([*least, *(p.least[p.number] for p in parts)])
        order = np.argsort(string, kind="stable")
        string, window, least = string[order], window[order], least[order]
        # Neighbouring windows with one answer as one range.
        cut = np.flatnonzero(np.append(True, (string[1:] != string[:-1]) | (least[1:] != least[:-1])))
        first, last = window[cut], window[np.append(cut[1:], len(window)) - 1]
        ranges = np.bincount(string[cut], minlength=len(lead))
        # Every shard's copy of a unit gets the ranges with a smaller id than its own.
        count = ranges[unit]
        copy = np.repeat(np.arange(len(unit)), count)
        range_ = np.repeat((np.cumsum(ranges) - ranges)[unit] - np.cumsum(count) + count, count) + np.arange(len(copy))
        earlier = least[cut][range_] < owner[copy]
        copy, range_ = copy[earlier], range_[earlier]
        rows = [(s, 3, key[copy[i]], first[range_[i]].astype(np.uint8), last[range_[i]].astype(np.uint8)) for s, i in _by_bucket(shard[copy])]
        return _table(KNOWN, rows)

    return units.groupBy("bucket").applyInArrow(work, KNOWN)


def without_earlier_passages(docs: DataFrame) -> DataFrame:
    """Every row's text, as UTF-8 bytes, without what a smaller ``doc_id`` has too.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and
    ``kept``.  A byte goes if a run of ``LENGTH`` bytes that covers it also starts in
    a document with a smaller id, as the input has it.  Null texts are empty, and
    texts shorter than a run stay whole.  Rows with equal ids take nothing from each
    other; rows without an id come after all others.
    """
    packed = stored(shards(docs), "byte_shards")
    total = packed.agg(F.sum(F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, b: a + b))).first()[0] or 0
    buckets = total // SHARD_BYTES + 1
    anchors = stored(shared_anchors(anchor_rows(packed, buckets)), "shared_anchors")
    known = repeated_windows(unit_rows(packed, anchors, buckets)).unionByName(anchors.where("kind = 2"))

    def work(packed: pa.Table, known: pa.Table) -> pa.Table:
        out = []
        for row in packed.to_pylist():
            shard = _open(row, known, buckets)
            key, _, owner = shard.least_owner()
            again = shard.owner > owner[np.searchsorted(key, shard.key)]
            begin, end = [shard.first[again]], [shard.last[again] + LENGTH]
            keys = _known(known, 3)
            order = np.argsort(keys, kind="stable")
            low, high = (np.searchsorted(keys[order], shard.key, side) for side in ("left", "right"))
            copy = np.repeat(np.arange(len(low)), high - low)
            at = order[np.repeat(low - np.cumsum(high - low) + high - low, high - low) + np.arange(len(copy))]
            begin.append(shard.first[copy] + _known(known, 3, "first", "u1")[at])
            end.append(shard.first[copy] + _known(known, 3, "last", "u1")[at] + LENGTH)
            n = len(shard.data)
            depth = np.bincount(np.concatenate(begin), minlength=n + 1) - np.bincount(np.concatenate(end), minlength=n + 1)
            gone = np.cumsum(depth)[:n] > 0
            starts = shard.stops - shard.lengths
            run = gone.copy()
            run[1:] &= ~gone[:-1]
            edge = starts[shard.lengths > 0]
            run[edge] = gone[edge]  # a run ends with its document

            def per_document(marks: np.ndarray) -> np.ndarray:
                sums = np.append(0, np.cumsum(marks))
                return sums[shard.stops] - sums[starts]

            removed = per_document(gone)
            offsets = np.append(0, np.cumsum(shard.lengths - removed)).astype(np.int32)
            kept = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(shard.data[~gone])])
            out.append(pa.table({"doc_id": pa.array(row["ids"], pa.int64()), "n_bytes": shard.lengths, "n_removed": removed, "n_spans": per_document(run), "kept": kept}))
        schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])
        return pa.concat_tables(out) if out else schema.empty_table()

    schema = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    return packed.groupBy("shard").cogroup(known.groupBy("shard")).applyInArrow(work, schema)


def earlier_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document an earlier one has, and a digest of what is left."""
    clean = without_earlier_passages(documents(spark, data_dir))
    return clean.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
