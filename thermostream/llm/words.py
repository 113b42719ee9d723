"""Words and word shingles of whole texts as 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
BYTE_CODES = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64)
BYTE_CODES[SPACE] = 0
CHUNK_BYTES = 1 << 17


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over the whole range."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Powers:
    """Powers of a base modulo 2**64, extended on demand."""

    def __init__(self, base: int):
        self.base = base
        self.values = np.ones(1, dtype=np.uint64)

    def upto(self, count: int) -> np.ndarray:
        if len(self.values) < count:
            factors = np.full(count, self.base, dtype=np.uint64)
            factors[0] = 1
            self.values = np.multiply.accumulate(factors)
        return self.values[:count]


POWERS, INVERSES = Powers(BASE), Powers(BASE_INVERSE)


def word_hashes(texts: list[str | None]) -> Iterator[np.ndarray]:
    """For each text, the hashes of its words in order.

    Words are runs of characters other than space and U+0009 to U+000D, with A-Z lower-cased.
    A null text has none.
    """
    start = 0
    while start < len(texts):
        chunk, size = [], 0
        while start < len(texts) and (not chunk or size < CHUNK_BYTES):
            chunk.append((texts[start] or "").encode("utf-8", "surrogatepass").lower())
            size += len(chunk[-1]) + 1
            start += 1
        yield from _chunk_hashes(chunk, size)


def _chunk_hashes(chunk: list[bytes], size: int) -> list[np.ndarray]:
    data = np.frombuffer(b"\n".join([*chunk, b""]), dtype=np.uint8)
    space = SPACE[data]
    begins = ~space
    begins[1:] &= space[:-1]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return [np.empty(0, dtype=np.uint64)] * len(chunk)
    sums = np.add.reduceat(BYTE_CODES[data] * POWERS.upto(size), starts)
    hashes = mix(sums * INVERSES.upto(size)[starts])
    ends = np.cumsum([len(text) + 1 for text in chunk])
    return np.split(hashes, np.searchsorted(starts, ends[:-1]))


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words; a shorter text is one shingle."""
    if not len(words):
        return words
    count = max(1, len(words) - width + 1)
    total = np.zeros(count, dtype=np.uint64)
    for place in range(min(width, len(words))):
        total = total * np.uint64(BASE) + words[place : place + count]
    return np.unique(mix(total + np.uint64(min(width, len(words)))))
