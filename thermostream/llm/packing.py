"""Packs tokenised documents into training sequences of a fixed length."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer

from thermostream.llm.scratch import frugal

# Splits a text into the units that are encoded one by one; belongs to the vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
OPEN_BINS = 8192


@lru_cache
def load_encoder(path: str) -> tiktoken.Encoding:
    """Byte-level BPE from a file of ranks; the text ``<|endoftext|>`` is the id after the last rank."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in file)}
    return tiktoken.Encoding(
        os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)}
    )


@lru_cache
def load_tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def encode(path: str, text: str, special: bool = True) -> np.ndarray:
    """Token ids of a text of any kind; without ``special``, ``<|endoftext|>`` is ordinary text.

    The fast encoder refuses texts with about a million white-space characters in a row.  Those go
    to the tokenizers library, which reads the same vocabulary from the .json file beside ``path``.
    """
    try:
        return load_encoder(path).encode_to_numpy(
            text, allowed_special="all" if special else set(), disallowed_special=()
        )
    except ValueError:
        tokenizer = load_tokenizer(os.path.splitext(path)[0] + ".json")
        tokenizer.encode_special_tokens = not special
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, dtype=np.uint32)


class BestFit:
    """Online best-fit packing with a bounded number of open bins.

    Bit f of ``free`` is set while a bin with f free places is open, so the tightest bin for a
    piece is the lowest set bit at or above its length.  With all bins open, the fullest closes.
    """

    def __init__(self, capacity: int, open_bins: int):
        self.capacity, self.open_bins = capacity, open_bins
        self.free, self.open, self.made = 0, 0, 0
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _take(self, space: int) -> int:
        number = self.bins[space].pop()
        if not self.bins[space]:
            self.free ^= 1 << space
        self.open -= 1
        return number

    def place(self, length: int) -> tuple[int, int]:
        """Bin number and offset of a piece of 1 to ``capacity`` tokens."""
        if fitting := self.free >> length:
            space = length + (fitting & -fitting).bit_length() - 1
            number = self._take(space)
        else:
            if self.open == self.open_bins:
                self._take((self.free & -self.free).bit_length() - 1)
            space, number = self.capacity, self.made
            self.made += 1
        if left := space - length:
            self.bins[left].append(number)
            self.free |= 1 << left
            self.open += 1
        return number, self.capacity - space


def _pack(encoder_path: str, end_id: int, capacity: int, open_bins: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = BestFit(capacity, open_bins)
        base = TaskContext.get().partitionId() << 40
        for batch in batches:
            pieces = []
            for row, text in enumerate(batch.column(1).to_pylist()):
                ids = np.append(encode(encoder_path, text or ""), end_id).astype("<u4")
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                pieces += [(row, piece, ids, *cut) for piece, cut in enumerate(zip(cuts, cuts[1:]))]
            pieces.sort(key=lambda piece: piece[3] - piece[4])
            placed = [packer.place(end - begin) for _, _, _, begin, end in pieces]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array([piece[0] for piece in pieces], pa.int64())),
                    pa.array([piece[1] for piece in pieces], pa.int32()),
                    pa.array([piece[3] for piece in pieces], pa.int64()),
                    pa.array([piece[4] - piece[3] for piece in pieces], pa.int64()),
                    pa.array([ids[begin:end].tobytes() for _, _, ids, begin, end in pieces], pa.binary()),
                    pa.array([base + number for number, _ in placed], pa.int64()),
                    pa.array([offset for _, offset in placed], pa.int64()),
                ],
                ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"],
            )

    return run


def pack_documents(
    docs: DataFrame,
    encoder_path: str | None = None,
    end_id: int = 2,
    capacity: int = 1024,
    open_bins: int = OPEN_BINS,
) -> DataFrame:
    """Pieces of all documents with their places in sequences of at most ``capacity`` tokens.

    Every partition packs its own documents, the long pieces of a batch first, without a
    shuffle; memory holds one batch and the sizes of the open bins.  Only documents longer than
    a sequence are cut: the first piece takes the odd rest, all others fill a sequence.

    Args:
        docs: has ``doc_id`` and ``text``; other columns are ignored.
        encoder_path: file of BPE ranks, by default ``byte_bpe_50k.tiktoken`` in $TOKENIZER_DIR,
            with the same vocabulary in a .json file beside it.
        end_id: token appended to each document, so a null or empty text is one token.

    Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (tokens of the document
    before it), ``length``, ``ids`` (little-endian 32-bit token ids), ``sequence_id`` and
    ``offset`` in the sequence.  Repeated rows are packed once each; no rows give none.
    """
    path = encoder_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return docs.select("doc_id", "text").mapInArrow(
        frugal(_pack(path, end_id, capacity, open_bins)),
        "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long",
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its token ids."""
    packed = pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return packed.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )
