"""Exact similarity join of sets in memory with a tree of signatures.

Every set has a bitmap of its members. A tree node holds the OR of the bitmaps below it and
the range of their set sizes, which bounds the overlap any two sets of a pair of nodes can
have. A dual traversal from the root drops the pairs of nodes that cannot hold a link, and
those whose sets are connected already; what is left is verified on the sets themselves.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

BITMAP_WORDS = 16
FANOUT = 8
LEAF = 32


class SignatureTree:
    """Sets (sorted arrays of distinct 64-bit hashes) in a fixed order, with node summaries by level."""

    def __init__(self, sets: Sequence[np.ndarray]):
        self.sets = sets
        self.sizes = np.array([len(s) for s in sets], np.int64)
        self.maps = np.zeros((len(sets), BITMAP_WORDS), np.uint64)
        for row, members in zip(self.maps, sets):
            bits = members % np.uint64(64 * BITMAP_WORDS)
            np.bitwise_or.at(row, (bits >> np.uint64(6)).astype(np.intp), np.uint64(1) << (bits & np.uint64(63)))
        # Members beyond one for each bit; two sets share at most their common bits and the smaller excess.
        self.excess = self.sizes - np.bitwise_count(self.maps).sum(1)
        self.levels = []  # (width, OR of bitmaps, smallest size, largest size, largest excess), leaves first
        width = LEAF
        while True:
            at = np.arange(0, len(sets), width)
            self.levels.append(
                (width, np.bitwise_or.reduceat(self.maps, at), np.minimum.reduceat(self.sizes, at), np.maximum.reduceat(self.sizes, at), np.maximum.reduceat(self.excess, at))
            )
            if len(at) == 1:
                break
            width *= FANOUT

    def link(self, percent: int, labels: np.ndarray) -> None:
        """Merge in ``labels`` the sets connected by links: 100 * overlap >= percent * union.

        ``labels`` numbers known components of the sets in tree order and is changed in place.
        """
        stack = [(len(self.levels) - 1, 0, 0)]
        while stack:
            level, i, j = stack.pop()
            width, maps, low, high, excess = self.levels[level]
            left, right = labels[i * width : (i + 1) * width], labels[j * width : (j + 1) * width]
            if left.min() == left.max() == right.min() == right.max():
                continue
            if 100 * high[i] < percent * low[j] or 100 * high[j] < percent * low[i]:
                continue
            most = int(np.bitwise_count(maps[i] & maps[j]).sum()) + min(excess[i], excess[j])
            if (100 + percent) * most < percent * (low[i] + low[j]):
                continue
            if level == 0:
                self._link_leaves(i * width, j * width, percent, labels)
                continue
            below = len(self.levels[level - 1][2])
            parts = [range(k * FANOUT, min(below, (k + 1) * FANOUT)) for k in (i, j)]
            pairs = [(level - 1, a, b) for a in parts[0] for b in parts[1] if i != j or a <= b]
            stack += sorted(pairs, key=lambda p: p[1] != p[2])[::-1]  # nodes with themselves first

    def _link_leaves(self, i: int, j: int, percent: int, labels: np.ndarray) -> None:
        a, b = slice(i, i + LEAF), slice(j, j + LEAF)
        most = np.bitwise_count(self.maps[a][:, None] & self.maps[b][None]).sum(2) + np.minimum(self.excess[a][:, None], self.excess[b][None])
        total = self.sizes[a][:, None] + self.sizes[b][None]
        for x, y in np.argwhere(((100 + percent) * most >= percent * total) & (labels[a][:, None] != labels[b][None])).tolist():
            x, y = i + x, j + y
            if labels[x] == labels[y]:
                continue
            shared = len(np.intersect1d(self.sets[x], self.sets[y], assume_unique=True))
            if 100 * shared >= percent * (self.sizes[x] + self.sizes[y] - shared):
                labels[labels == max(labels[x], labels[y])] = min(labels[x], labels[y])
