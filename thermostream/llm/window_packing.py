"""Packs documents into training windows so that hardly any place is left for padding.

Each document goes where it keeps the fill levels of the open windows spread out (the sum of their
squared counts least), since windows of many different levels fit whatever comes next.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from thermostream.llm.packing import encode

OPEN_WINDOWS = 1024

Place = tuple[int, int, int]  # window, offset in it, length


class SumOfSquares:
    """Online packing of pieces into windows of ``capacity`` places.

    ``levels[f]`` counts the windows filled up to f that still have room; ``windows[f]`` names them.
    """

    def __init__(self, capacity: int, open_windows: int = OPEN_WINDOWS):
        self.capacity, self.open_windows = capacity, open_windows
        self.levels = np.zeros(capacity + 1, dtype=np.int64)
        self.windows: list[list[int]] = [[] for _ in range(capacity)]
        self.made, self.open, self.free = 0, 0, 0

    def _fill(self, level: int, length: int) -> Place:
        """Puts a piece into a window of that level; level 0 opens a new one."""
        if level:
            window = self.windows[level].pop()
            self.levels[level] -= 1
            self.open -= 1
            self.free -= length
        else:
            window = self.made
            self.made += 1
            self.free += self.capacity - length
        if level + length < self.capacity:
            self.windows[level + length].append(window)
            self.levels[level + length] += 1
            self.open += 1
        return window, level, length

    def _best_level(self, length: int) -> int:
        """The level at which the sum of squared counts ends up least; of equal ones, the highest."""
        before, after = self.levels[: self.capacity - length + 1], self.levels[length:]
        change = np.where(before > 0, 2 * (after - before) + 2, np.iinfo(np.int64).max)
        change[0] = 2 * after[0] + 1
        change[-1] -= before[-1] > 0  # a full window no longer counts
        return len(change) - 1 - int(np.argmin(change[::-1]))

    def place(self, length: int) -> list[Place]:
        """Places a document: full windows first, then the rest, whole if the open windows allow it.

        With all ``open_windows`` in use, the rest is cut to complete the fullest ones.
        """
        places = [self._fill(0, self.capacity) for _ in range(length // self.capacity)]
        rest = length % self.capacity
        while rest:
            level, size = self._best_level(rest), rest
            if level == 0 and self.open >= self.open_windows:
                level = int(np.flatnonzero(self.levels)[-1])
                size = min(rest, self.capacity - level)
            places.append(self._fill(level, size))
            rest -= size
        return places

    def close(self, lengths: list[int]) -> Iterator[list[Place]]:
        """Places the last documents, cut so that they complete every open window.

        They must hold at least ``free`` tokens.  What is then left makes new windows: full ones, and
        at the end some whose lengths are powers of two, which need no padding.
        """
        left = sum(lengths)
        level, room = 0, 0
        for length in lengths:
            places = []
            while length:
                if not room:
                    level = int(np.flatnonzero(self.levels)[-1]) if self.open else 0
                    room = self.capacity - level
                    if left < room:
                        room = 1 << (left.bit_length() - 1)
                        window, level = self.made, 0
                        self.made += 1
                    else:
                        window, level, _ = self._fill(level, room)
                size = min(length, room)
                places.append((window, level, size))
                level, room, length, left = level + size, room - size, length - size, left - size
            yield places


def _pieces(placed: list[tuple[int | None, np.ndarray, list[Place]]], base: int) -> pa.RecordBatch:
    """One row per piece of documents given as id, token ids and places."""
    rows = []
    for doc_id, ids, places in placed:
        start = 0
        for window, offset, length in places:
            part = ids[start : start + length].tobytes()
            rows.append((doc_id, start, length, part, len(ids), base + window, offset))
            start += length
    types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    columns = zip(*rows) if rows else [[]] * len(types)
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kind) for column, kind in zip(columns, types)],
        ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
    )


def _pack(encoder_path: str, end_id: int, capacity: int, open_windows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = SumOfSquares(capacity, open_windows)
        base = TaskContext.get().partitionId() << 40
        waiting: deque[tuple[int | None, np.ndarray]] = deque()
        tokens = 0
        for batch in batches:
            placed = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encode(encoder_path, text.as_py() or ""), end_id).astype("<u4")
                waiting.append((doc_id, ids))
                tokens += len(ids)
                # Enough tokens wait to complete all open windows at the end.
                while tokens - len(waiting[0][1]) >= packer.free + capacity:
                    doc_id, ids = waiting.popleft()
                    tokens -= len(ids)
                    placed.append((doc_id, ids, packer.place(len(ids))))
            yield _pieces(placed, base)
        last = packer.close([len(ids) for _, ids in waiting])
        yield _pieces([(*document, places) for document, places in zip(waiting, last)], base)

    return run


def fill_windows(
    docs: DataFrame,
    encoder_path: str | None = None,
    end_id: int = 1,
    capacity: int = 2048,
    open_windows: int = OPEN_WINDOWS,
) -> DataFrame:
    """Pieces of all documents with their places in windows of at most ``capacity`` tokens.

    Every partition packs its own documents without a shuffle.  All windows end up full, except at
    most one of each smaller power of two per partition.  Memory holds one batch, the levels, and as
    many tokens as the open windows lack.

    Args:
        docs: has ``doc_id`` and ``text``; other columns are ignored.
        encoder_path: file of BPE ranks, by default ``byte_bpe_50k.tiktoken`` in $TOKENIZER_DIR,
            with the same vocabulary in a .json file beside it.
        end_id: token appended to each document, so a null or empty text is one token.

    Returns one row per piece: ``doc_id``, ``start`` (tokens of the document before it), ``length``,
    ``ids`` (little-endian 32-bit token ids), ``doc_tokens`` (of the whole document),
    ``sequence_id`` and ``offset`` in that window.  Repeated rows are packed once each; no rows give
    none.
    """
    path = encoder_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return docs.select("doc_id", "text").mapInArrow(
        _pack(path, end_id, capacity, open_windows),
        "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
    )


def filled_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its token ids."""
    packed = fill_windows(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
