"""A signature tree over sets: finds all pairs whose Jaccard similarity reaches a threshold."""

from __future__ import annotations

import numpy as np

FANOUT = 4
BITS_PER_ITEM = 16
COMPARED_BYTES = 1 << 21


class Threshold:
    """Similarity of at least ``percent`` / 100, in whole numbers so that borders are exact."""

    def __init__(self, percent: int):
        self.percent = percent

    def reached(self, common, total):
        """Whether sets with ``common`` shared items and ``total`` items of both (sum of sizes) are similar."""
        return 100 * common >= self.percent * (total - common)

    def largest_partner(self, size: int) -> int:
        return 100 * size // self.percent

    def most_differences(self, total: int) -> int:
        """The most items that are in one of two similar sets only, when their sizes add up to ``total``."""
        return total * (100 - self.percent) // (100 + self.percent)


class SignatureTree:
    """Sets in a tree whose nodes know the size range and the OR of the bitmaps below them.

    A set's bitmap has a bit for the hash of each of its items.  Two sets below nodes X and Y
    share at most the bits common to both nodes' bitmaps, plus the items that fell on a bit
    already set; where this can't reach the threshold, the whole pair of nodes is skipped.
    """

    def __init__(self, sets: list[np.ndarray], threshold: Threshold):
        self.threshold = threshold
        self.sets = sets
        sizes = np.array([len(items) for items in sets], dtype=np.int64)
        self.order = np.lexsort(([items[0] for items in sets], sizes))
        width = 1 << max(6, int(BITS_PER_ITEM * sizes.max() - 1).bit_length())
        bitmaps = np.zeros((len(sets), width // 8), dtype=np.uint8)
        for row, place in enumerate(self.order):
            bits = np.zeros(width, dtype=bool)
            bits[(sets[place] & np.uint64(width - 1)).astype(np.int64)] = True
            bitmaps[row] = np.packbits(bits)
        sizes = sizes[self.order]
        bitmaps = bitmaps.view(np.uint64)
        extra = sizes - np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
        self.levels = [(sizes, sizes, extra, bitmaps)]
        while len(self.levels[-1][0]) > 1:
            low, high, extra, bitmaps = self.levels[-1]
            first = np.arange(0, len(low), FANOUT)
            self.levels.append(
                (
                    np.minimum.reduceat(low, first),
                    np.maximum.reduceat(high, first),
                    np.maximum.reduceat(extra, first),
                    np.bitwise_or.reduceat(bitmaps, first),
                )
            )

    def _common_bits(self, bitmaps: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Bits that the bitmaps of each pair share; so many pairs at a time as ``COMPARED_BYTES`` allow."""
        common = np.empty(len(x), dtype=np.int64)
        pairs = max(1, COMPARED_BYTES // bitmaps[0].nbytes)
        for begin in range(0, len(x), pairs):
            part = slice(begin, begin + pairs)
            common[part] = np.bitwise_count(bitmaps[x[part]] & bitmaps[y[part]]).sum(axis=1, dtype=np.int64)
        return common

    def _possible(self, level: int, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        low, high, extra, bitmaps = self.levels[level]
        common = self._common_bits(bitmaps, x, y) + np.minimum(extra[x], extra[y])
        common = np.minimum(common, np.minimum(high[x], high[y]))
        return self.threshold.reached(common, low[x] + low[y])

    def candidates(self) -> np.ndarray:
        """Pairs of places in ``sets`` that the bitmaps can't rule out."""
        x = y = np.zeros(1, dtype=np.int64)
        for level in range(len(self.levels) - 2, -1, -1):
            count = len(self.levels[level][0])
            below = np.arange(FANOUT)
            x, y = (
                (x[:, None, None] * FANOUT + below[None, :, None] + 0 * below[None, None, :]).ravel(),
                (y[:, None, None] * FANOUT + below[None, None, :] + 0 * below[None, :, None]).ravel(),
            )
            inside = (x <= y if level else x < y) & (y < count)
            x, y = x[inside], y[inside]
            possible = self._possible(level, x, y)
            x, y = x[possible], y[possible]
        return np.stack([self.order[x], self.order[y]], axis=1) if len(self.sets) > 1 else np.empty((0, 2), np.int64)

    def spanning_links(
        self, first: int = 0, side: np.ndarray | None = None
    ) -> tuple[list[tuple[int, int]], list[int]]:
        """Similar pairs that connect what all similar pairs connect, and each set's group.

        Pairs with the set at place ``first`` are tried before others; pairs inside a group
        that is already connected are skipped, so many near copies cost one test each.
        With ``side``, only pairs of sets with different values there count.
        """
        group = list(range(len(self.sets)))

        def root(place: int) -> int:
            while group[place] != place:
                group[place] = place = group[group[place]]
            return place

        pairs = self.candidates()
        if side is not None:
            pairs = pairs[side[pairs[:, 0]] != side[pairs[:, 1]]]
        links = []
        for a, b in pairs[np.argsort((pairs != first).all(axis=1), kind="stable")].tolist():
            if (x := root(a)) != (y := root(b)):
                total = len(self.sets[a]) + len(self.sets[b])
                both = np.sort(np.concatenate([self.sets[a], self.sets[b]]))
                if self.threshold.reached(int((both[1:] == both[:-1]).sum()), total):
                    group[x] = y
                    links.append((a, b))
        return links, [root(place) for place in range(len(group))]
