"""Sort suffixes of a byte buffer by comparing hashes.

Prefix polynomial hashes give the hash of any substring, so a binary search over lengths finds
how far two suffixes agree; the next byte then orders them.  A merge sort needs a logarithmic
number of such comparisons for each suffix.  All suffixes are merged at once in numpy.
"""

from __future__ import annotations

import numpy as np

from feedway.llm.text import mixed

BASE = np.uint64(0x2545F4914F6CDD1D)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
_powers: dict[np.uint64, np.ndarray] = {}


def powers(base: np.uint64, n: int) -> np.ndarray:
    if len(_powers.get(base, ())) < n:
        grown = np.full(max(n, 1 << 20), base, np.uint64)
        grown[0] = 1
        _powers[base] = np.multiply.accumulate(grown)
    return _powers[base][:n]


class Hashes:
    """Hashes of all substrings of a buffer; equal strings have equal hashes."""

    def __init__(self, data: np.ndarray):
        self.data = data
        self.total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data)), out=self.total[1:])
        self.inverse = powers(INVERSE, len(data) + 1)

    def of(self, start: np.ndarray, size) -> np.ndarray:
        return (self.total[start + size] - self.total[start]) * self.inverse[start]

    def windows(self, size: int) -> np.ndarray:
        """The hash from each position on."""
        n = max(0, len(self.data) - size + 1)
        return (self.total[size:size + n] - self.total[:n]) * self.inverse[:n]

    def common(self, a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
        """How many bytes, up to ``most``, the suffixes at ``a`` and ``b`` have in common."""
        found = np.zeros(len(a), np.int64)
        step = 1 << (most.bit_length() - 1)
        while step:
            room = np.minimum(step, most - found)
            same = self.of(a + found, room) == self.of(b + found, room)
            found += np.where(same, room, 0)
            step //= 2
        return found


def _merge(hashes: Hashes, order: np.ndarray, first: np.ndarray, size: np.ndarray, depth: int) -> np.ndarray:
    """Sort each group of suffixes, given by where it begins and its size, by their first ``depth`` bytes."""
    width, place = 1, np.arange(len(order)) - first
    while len(live := np.flatnonzero(size > width)):
        start, n, at, suffix = first[live], size[live], place[live], order[live]
        block = at // width
        low = np.minimum((block ^ 1) * width, n)
        high, begin = np.minimum(low + width, n), low.copy()
        right = (block & 1).astype(bool)
        while len(open_ := np.flatnonzero(low < high)):
            middle = (low[open_] + high[open_]) // 2
            a, b = order[start[open_] + middle], suffix[open_]
            common = hashes.common(a, b, depth)
            equal = common == depth
            step = np.where(equal, 0, common)
            less = np.where(equal, right[open_], hashes.data[a + step] < hashes.data[b + step])
            low[open_] = np.where(less, middle + 1, low[open_])
            high[open_] = np.where(less, high[open_], middle)
        merged = order.copy()
        merged[start + (block & ~1) * width + at - block * width + low - begin] = suffix
        order, width = merged, 2 * width
    return order


def equal_suffixes(hashes: Hashes, starts: np.ndarray, depth: int, dealt: int = 16) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes in an order that puts those with the same first ``depth`` bytes together, and the class of each.

    Suffixes are dealt out by their first bytes and each hand is merge-sorted.  Suffixes that
    their hashes call equal are compared byte by byte; on a collision bytes decide the order.
    """
    if not len(starts):
        return starts, starts
    hand = mixed(hashes.of(starts, dealt))
    order = np.argsort(hand, kind="stable")
    hand, order = hand[order], starts[order]
    edge = np.flatnonzero(np.concatenate([[True], hand[1:] != hand[:-1]]))
    size = np.diff(np.append(edge, len(order)))
    order = _merge(hashes, order, np.repeat(edge, size), np.repeat(size, size), depth)
    same = hashes.common(order[:-1], order[1:], depth) == depth
    pairs = np.flatnonzero(same)
    for part in np.array_split(pairs, len(pairs) // 10_000 + 1):
        span = np.arange(depth)
        if (hashes.data[order[part][:, None] + span] != hashes.data[order[part + 1][:, None] + span]).any():
            raw = hashes.data.tobytes()
            order = np.array(sorted(starts.tolist(), key=lambda k: raw[k:k + depth]), np.int64)
            same = np.array([raw[a:a + depth] == raw[b:b + depth] for a, b in zip(order[:-1].tolist(), order[1:].tolist())], bool)
            break
    return order, np.concatenate([[0], np.cumsum(~same)])
