"""Suffix arrays of many short byte strings, in numpy."""

from __future__ import annotations

import numpy as np

FIRST = 7  # bytes that the first sort compares
CHAINS = 16384  # common prefixes are followed from so many places at a time


class SuffixArray:
    """All suffixes of all strings in byte order.

    ``text`` holds each string followed by an end mark (-1); every mark differs
    from every other and comes before all bytes.  ``order`` has the places of the
    suffixes and ``left`` the bytes from each place to its string's end.
    """

    def __init__(self, data: np.ndarray, lengths: np.ndarray):
        stops = np.cumsum(lengths + 1)
        self.starts = stops - lengths - 1
        self.text = np.full(int(stops[-1]) if len(stops) else 0, -1, np.int16)
        self.string = np.repeat(np.arange(len(lengths)), lengths + 1)
        self.left = stops[self.string] - 1 - np.arange(len(self.text))
        self.text[self.left > 0] = data
        self.order = self._sorted()

    def _sorted(self) -> np.ndarray:
        """Refinement by Larsson and Sadakane: suffixes that agree so far are sorted by
        the rank of what follows, and what is told apart is not sorted again."""
        one = np.concatenate([self.text, np.zeros(FIRST, np.int16)]).astype(np.uint8).astype(np.uint64)
        two = one[:-1] << np.uint64(8) | one[1:]
        four = two[:-2] << np.uint64(16) | two[2:]
        seven = four[:-4] << np.uint64(32) | four[3:-1] << np.uint64(8)  # the fourth byte is in both
        inside = np.minimum(self.left, FIRST)
        masks = np.array([(1 << 64) - (1 << 64 - 8 * i) for i in range(FIRST + 1)], np.uint64)
        key = seven[: len(inside)] & masks[inside] | inside.astype(np.uint64)
        order = np.argsort(key, kind="stable")
        new = np.ones(len(order), bool)
        new[1:] = (key[order][1:] != key[order][:-1]) | (self.left[order][1:] < FIRST)
        rank = np.empty(len(order), np.int64)
        rank[order] = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
        open_ = np.flatnonzero(~(new & np.append(new[1:], True)))  # places of groups with several suffixes
        seen = FIRST
        while len(open_):
            suffixes = order[open_]
            key = rank[suffixes] << 32 | rank[suffixes + seen]
            by_key = np.argsort(key, kind="stable")
            order[open_], key = suffixes[by_key], key[by_key]
            new = np.ones(len(open_), bool)
            new[1:] = key[1:] != key[:-1]
            rank[order[open_]] = np.maximum.accumulate(np.where(new, open_, 0))
            open_ = open_[~(new & np.append(new[1:], True))]
            seen *= 2
        return order

    def common_prefixes(self) -> np.ndarray:
        """Of each place, how many bytes its suffix shares with the one before it in
        order.  By Kasai's rule the number falls by at most one from place to place,
        so it is followed through the text, here from many places at a time."""
        before = np.full(len(self.text), -1, np.int32)
        before[self.order[1:]] = self.order[:-1]
        found = np.zeros(len(self.text), np.int32)
        step = max(1, -(-len(self.text) // CHAINS))
        at = np.arange(0, len(self.text), step)
        stop = np.minimum(at + step, len(self.text))
        same = np.zeros(len(at), np.int64)
        while len(at):
            byte = self.text[at + same]
            other = before[at]
            more = (byte >= 0) & (other >= 0) & (byte == self.text[other + same])
            ended = ~more
            found[at[ended]] = same[ended]
            at = at + ended
            same = np.where(more, same + 1, np.maximum(same - 1, 0))
            going = at < stop
            if not going.all():
                at, stop, same = at[going], stop[going], same[going]
        return found


class Passages:
    """The distinct ``length``-byte strings in a suffix array, in order, each with the
    smallest ``owner`` of a string that has it."""

    def __init__(self, data: np.ndarray, lengths: np.ndarray, owners: np.ndarray, length: int):
        suffixes = SuffixArray(data, lengths)
        shared = suffixes.common_prefixes()
        whole = suffixes.order[suffixes.left[suffixes.order] >= length]
        new = shared[whole] < length
        new[:1] = True
        first = np.flatnonzero(new)
        self.least = np.minimum.reduceat(owners[suffixes.string[whole]], first) if len(first) else owners[:0]
        heads = np.lib.stride_tricks.sliding_window_view(suffixes.text.astype(np.uint8), length)[whole[first]] if len(first) else np.empty((0, length), np.uint8)
        self.heads = np.ascontiguousarray(heads).view(f"S{length}")[:, 0]
        # Every window of every string, in order of place, with the number of its passage.
        number = np.empty(len(suffixes.text), np.int64)
        number[whole] = np.cumsum(new) - 1
        place = np.flatnonzero(suffixes.left >= length)
        self.number, self.string = number[place], suffixes.string[place]
        self.window = place - suffixes.starts[self.string]


def merge_least(parts: list[Passages]) -> None:
    """Let passages that several suffix arrays have share their smallest owner; each
    is looked up in the other arrays by binary search."""
    own = [p.least for p in parts]
    for p in parts:
        for q, least in zip(parts, own, strict=True):
            if q is not p and len(q.heads):
                at = np.minimum(np.searchsorted(q.heads, p.heads), len(q.heads) - 1)
                p.least = np.where(q.heads[at] == p.heads, np.minimum(p.least, least[at]), p.least)
