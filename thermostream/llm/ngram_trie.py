"""A compact n-gram model: sorted levels in Elias-Fano form with quantised log-probabilities."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

DISCOUNT = 0.75
CODES = 256
# Where the ones of each byte are, from the lowest bit on; they come before its zeros.
ONES = np.argsort(~np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(bool), axis=1, kind="stable")


def _bit_words(bits: np.ndarray) -> np.ndarray:
    padded = np.zeros(-(-(len(bits) + 1) // 64) * 64, dtype=bool)
    padded[: len(bits)] = bits
    return np.packbits(padded, bitorder="little").view(np.uint64)


class EliasFano:
    """Strictly increasing whole numbers in about 2 + log2(range / count) bits each.

    The low ``width`` bits are packed side by side.  The high bits are one bit string: a one for
    each value and a zero after each high part, so zeros point to where a high part begins.
    """

    ARRAYS = ("low", "high", "zeros")

    def __init__(self, width: int, low: np.ndarray, high: np.ndarray, zeros: np.ndarray):
        self.width, self.low, self.high, self.zeros = width, low, high, zeros

    @classmethod
    def encode(cls, values: np.ndarray, universe: int) -> EliasFano:
        width = max(0, (universe // max(1, len(values))).bit_length() - 1)
        low = np.zeros((len(values), width), dtype=bool)
        for bit in range(width):
            low[:, bit] = values >> bit & 1
        parts = values >> width
        high = np.zeros(len(values) + (universe >> width) + 1, dtype=bool)
        high[parts + np.arange(len(values))] = True
        words = _bit_words(high)
        zeros = np.concatenate([[0], np.cumsum(64 - np.bitwise_count(words).astype(np.int64))])
        return cls(width, np.append(_bit_words(low.ravel()), np.uint64(0)), words, zeros)

    def _ends(self, parts: np.ndarray) -> np.ndarray:
        """How many values have a high part up to the given one: the place of its zero, less the zeros before."""
        word = np.searchsorted(self.zeros, parts, side="right") - 1
        left = (parts - self.zeros[word]).astype(np.uint8)
        free = ~self.high[word]
        # The product adds up the ones of each byte and those before it.
        sums = (np.bitwise_count(free.view(np.uint8)).view(np.uint64) * np.uint64(0x0101010101010101)).view(np.uint8)
        byte = np.count_nonzero(sums.reshape(-1, 8) <= left[:, None], axis=1)
        here = np.arange(len(parts)) * 8 + byte
        left -= np.where(byte > 0, sums[here - 1], np.uint8(0))
        place = byte * 8 + ONES[free.view(np.uint8)[here], left]
        return word * 64 + place - parts

    def _lows(self, places: np.ndarray) -> np.ndarray:
        begin = places * self.width
        word, offset = begin >> 6, (begin & 63).astype(np.uint64)
        above = np.where(offset > 0, self.low[word + 1] << (np.uint64(64) - np.maximum(offset, np.uint64(1))), np.uint64(0))
        return ((self.low[word] >> offset | above) & np.uint64((1 << self.width) - 1)).astype(np.int64)

    def find(self, values: np.ndarray) -> np.ndarray:
        """The place of each value, or -1: a successor search among those with its high part."""
        parts, wanted = values >> self.width, values & ((1 << self.width) - 1)
        end = self._ends(parts)
        low, high = np.where(parts > 0, self._ends(np.maximum(parts - 1, 0)), 0), end.copy()
        open_ = np.flatnonzero(low < high)
        while len(open_):
            middle = (low[open_] + high[open_]) >> 1
            less = self._lows(middle) < wanted[open_]
            low[open_[less]] = middle[less] + 1
            high[open_[~less]] = middle[~less]
            open_ = open_[low[open_] < high[open_]]
        found = low < end
        return np.where(found & (self._lows(np.where(found, low, 0)) == wanted), low, -1)


class Parts:
    """Whole numbers in several Elias-Fano codes, each for those from its bound on; its places begin at its start."""

    def __init__(self, bounds: np.ndarray, starts: np.ndarray, codes: list[EliasFano]):
        self.bounds, self.starts, self.codes = bounds, starts, codes

    def find(self, values: np.ndarray) -> np.ndarray:
        """The place of each value among those of all parts, or -1."""
        distinct, same = np.unique(values, return_inverse=True)
        found = np.full(len(distinct), -1)
        ends = np.append(np.searchsorted(distinct, self.bounds[1:]), len(distinct))
        begin = 0
        for each, end in enumerate(ends):
            if begin < end:
                place = self.codes[each].find(distinct[begin:end] - self.bounds[each])
                found[begin:end] = np.where(place >= 0, place + self.starts[each], -1)
            begin = end
        return found[same]


def quantise(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One byte per value and the 256 values they stand for: the means of equal shares."""
    order = np.argsort(values, kind="stable")
    codes = np.empty(len(values), dtype=np.uint8)
    codes[order] = np.arange(len(values)) * CODES // max(1, len(values))
    sums = np.bincount(codes, weights=values, minlength=CODES)
    return codes, sums / np.maximum(1, np.bincount(codes, minlength=CODES))


@dataclass
class NgramTrie:
    """Words at the first level; below, each n-gram is its context's place and its last word.

    ``words`` are sorted word hashes with their exact ``counts``.  ``levels`` hold the longer
    n-grams; ``scores`` their log10 probability and ``weights``, per level of contexts, the log10
    of what a context leaves for n-grams it hasn't got.  Texts may follow each other in one array:
    the word ``end`` closes one and is no context.
    """

    words: np.ndarray
    counts: np.ndarray
    total: float
    end: np.uint64 = np.uint64(0)
    levels: list[EliasFano | Parts] = field(default_factory=list)
    scores: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)
    weights: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)
    _context_counts: np.ndarray | None = None
    _probabilities: np.ndarray | None = None
    _suffixes: np.ndarray | None = None

    def word_score(self, counts: np.ndarray) -> np.ndarray:
        """log10 probability of words seen so often, without context."""
        return np.log10((counts + 0.5) / self.total)

    def _before(self, words: np.ndarray, places: np.ndarray) -> np.ndarray:
        """The place of the n-gram before each word, or -1."""
        return np.concatenate([[-1], np.where(words[:-1] == self.end, -1, places[:-1])])

    def places(self, words: np.ndarray) -> list[np.ndarray]:
        """Per level, the place of the n-gram that ends at each word, or -1."""
        distinct, same = np.unique(words, return_inverse=True)
        found = np.minimum(np.searchsorted(self.words, distinct), len(self.words) - 1)
        places = [np.where(self.words[found] == distinct, found, -1)[same]]
        for level in self.levels:
            context = self._before(words, places[-1])
            known = (context >= 0) & (places[0] >= 0)
            place = np.full(len(words), -1)
            place[known] = level.find(context[known] * len(self.words) + places[0][known])
            places.append(place)
        return places

    def next_keys(self, words: np.ndarray) -> np.ndarray:
        """Keys for counting n-grams one word longer than the longest known ones."""
        places = self.places(words)
        context = self._before(words, places[-1])
        known = (context >= 0) & (places[0] >= 0)
        return context[known] * len(self.words) + places[0][known]

    def weigh(
        self, keys: np.ndarray, counts: np.ndarray, first: int, contexts: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Discounted shares of all n-grams after some contexts, the rest left to shorter ones.

        ``keys`` are theirs, ``first`` is the place of the first context.  Returns the n-grams'
        probabilities, the places of those without their first word, and each context's rest.
        """
        size = len(self.words)
        context, last = keys // size, keys % size
        if self.levels:
            shorter = self.levels[-1].find(self._suffixes[context].astype(np.int64) * size + last)
            lower = self._probabilities[shorter]
        else:
            shorter = last
            lower = (self.counts[last] + 0.5) / self.total
        share = (counts - DISCOUNT) / (self._context_counts if self.levels else self.counts)[context]
        rest = np.clip(1 - np.bincount(context - first, weights=share, minlength=contexts), 1e-6, 1)
        return share + rest[context - first] * lower, shorter, rest

    def add_level(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Adds the n-grams with the given sorted keys."""
        contexts = len(self._context_counts if self.levels else self.counts)
        self._probabilities, self._suffixes, rest = self.weigh(keys, counts, 0, contexts)
        self._context_counts = counts
        self.weights.append(quantise(np.log10(rest)))
        self.scores.append(quantise(np.log10(self._probabilities)))
        self.levels.append(EliasFano.encode(keys, contexts * len(self.words)))

    def score(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """log10 probability of each word after those before it, and its place at the first level.

        For words that the trie hasn't got, the part that depends on their own count is left out.
        """
        places = self.places(words)
        first = places[0]
        out = np.where(first >= 0, self.word_score(self.counts[np.maximum(first, 0)]), 0.0)
        for place, context, (codes, values), (left, weights) in zip(places[1:], places, self.scores, self.weights):
            before = self._before(words, context)
            if len(codes):
                out = np.where(place >= 0, values[codes[np.maximum(place, 0)]], out + np.where(before >= 0, weights[left[np.maximum(before, 0)]], 0.0))
        return out, first
