"""Aligns the tokens that two tokenizers make of the same texts, and counts which go together.

The links show which token of one vocabulary stands for which of the other, as needed to carry
embeddings or token probabilities from one model to another.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, functions as F

from thermostream.llm.packing import encode, load_encoder
from thermostream.llm.scratch import Scratch

# Counts of at most so many pairs are sent to every task; rarer pairs are joined by a shuffle.
BROADCAST_PAIRS = 1 << 18
LINKS_TOGETHER = 1 << 20


class Vocabulary:
    """The bytes each token stands for, and its id as text with the mark that follows it.

    Row 0 of ``texts`` is for tokens inside a group, row 1 for the last one.
    """

    def __init__(self, tokens: list[bytes], group_end: str):
        self.tokens = np.array([*tokens, None], dtype=object)[:-1]
        self.lengths = np.array([len(token) for token in tokens])
        self.texts = np.array([[f"{token}{mark}" for token in range(len(tokens))] for mark in (",", group_end)], dtype=object)

    def join(self, ids: np.ndarray) -> bytes:
        return b"".join(self.tokens[ids].tolist())

    def ends(self, ids: np.ndarray) -> np.ndarray:
        return np.cumsum(self.lengths[ids])


@lru_cache(1)
def rank_vocabulary(path: str) -> Vocabulary:
    encoder = load_encoder(path)
    return Vocabulary([encoder.decode_single_token_bytes(token) for token in range(encoder.n_vocab)], "|")


@lru_cache(1)
def load_pieces(path: str) -> tuple[sentencepiece.SentencePieceProcessor, Vocabulary]:
    """A SentencePiece file; a piece like <0x0A> stands for one byte, the mark U+2581 for a space."""
    pieces = sentencepiece.SentencePieceProcessor(model_file=path)
    names = [pieces.id_to_piece(token) for token in range(len(pieces))]
    tokens = [
        bytes([int(name[3:5], 16)]) if pieces.is_byte(n) else name.replace("▁", " ").encode()
        for n, name in enumerate(names)
    ]
    return pieces, Vocabulary(tokens, ";")


def common_cuts(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where both token lists end together: tokens of each up to there, in order.

    A hash index from end to place of one list is searched for all ends of the other.
    """
    places = pd.Index(ends_b).get_indexer(ends_a)
    shared = places >= 0
    return np.flatnonzero(shared) + 1, places[shared] + 1


def groups_text(a: Vocabulary, b: Vocabulary, ids_a: np.ndarray, ids_b: np.ndarray, cuts: tuple) -> str:
    """The ids of all groups as text: ``a1,a2|b1;a3|b2,b3``."""
    cuts_a, cuts_b = cuts
    sizes_a, sizes_b = np.diff(cuts_a, prepend=0), np.diff(cuts_b, prepend=0)
    last_a, last_b = np.zeros(len(ids_a), dtype=int), np.zeros(len(ids_b), dtype=int)
    last_a[cuts_a - 1] = last_b[cuts_b - 1] = 1
    parts = np.empty(len(ids_a) + len(ids_b), dtype=object)
    parts[np.arange(len(ids_a)) + np.repeat(cuts_b - sizes_b, sizes_a)] = a.texts[last_a, ids_a]
    parts[np.arange(len(ids_b)) + np.repeat(cuts_a, sizes_b)] = b.texts[last_b, ids_b]
    return "".join(parts.tolist())[:-1]


def _repeats_counted(ids: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each group's distinct ids: id, group, and how often it is there."""
    keys, times = np.unique(groups << 32 | ids, return_counts=True)
    return keys & 0xFFFFFFFF, keys >> 32, times


def linked_pairs(ids_a: np.ndarray, ids_b: np.ndarray, cuts: tuple, factor: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct linked pairs, as ``a * factor + b``, and how often each is linked.

    Each group links all its tokens of one list with all of the other.  If that makes very many
    links, tokens repeated within a group are counted first, and links are made in blocks.
    """
    a, b = ids_a, ids_b
    group_a, group_b = (np.repeat(np.arange(len(each)), np.diff(each, prepend=0)) for each in cuts)
    times_a, times_b = np.ones(len(a), dtype=np.int64), np.ones(len(b), dtype=np.int64)
    if np.prod([np.diff(each, prepend=0) for each in cuts], axis=0).sum() > LINKS_TOGETHER:
        a, group_a, times_a = _repeats_counted(a, group_a)
        b, group_b, times_b = _repeats_counted(b, group_b)
    partners = np.bincount(group_b)
    first = np.cumsum(partners) - partners
    blocks = np.cumsum(partners[group_a]) // LINKS_TOGETHER
    pairs, times = [], []
    for block in np.split(np.arange(len(a)), np.flatnonzero(np.diff(blocks)) + 1):
        groups = group_a[block]
        many = partners[groups]
        left = np.repeat(block, many)
        right = np.arange(len(left)) + np.repeat(first[groups] - np.cumsum(many) + many, many)
        keys, places = np.unique(a[left] * factor + b[right], return_inverse=True)
        pairs.append(keys)
        times.append(np.bincount(places, times_a[left] * times_b[right]))
    if len(pairs) == 1:
        return pairs[0], times[0].astype(np.int64)
    keys, places = np.unique(np.concatenate(pairs), return_inverse=True)
    return keys, np.bincount(places, np.concatenate(times)).astype(np.int64)


def _align(ranks_path: str, pieces_path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, (pieces, b) = rank_vocabulary(ranks_path), load_pieces(pieces_path)
        for batch in batches:
            rows = []
            for text in batch.column(1):
                text = text.as_py() or ""
                spaced = " " + text
                ids_a = encode(ranks_path, spaced, special=False).astype(np.int64) if text else []
                ids_b = np.array(pieces.encode(text), dtype=np.int64)
                if not text or not a.join(ids_a) == b.join(ids_b) == spaced.encode():
                    rows.append((0, 0, 0, 0, "", [], []))
                    continue
                cuts = common_cuts(a.ends(ids_a), b.ends(ids_b))
                pairs, times = linked_pairs(ids_a, ids_b, cuts, len(pieces))
                digest = sha256(groups_text(a, b, ids_a, ids_b, cuts).encode()).hexdigest()
                rows.append((len(ids_a), len(ids_b), len(cuts[0]), int(times.sum()), digest, pairs, times))
            columns = zip(*rows) if rows else [[]] * 7
            types = [pa.int64()] * 4 + [pa.string()] + [pa.list_(pa.int64())] * 2
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(column, kind) for column, kind in zip(columns, types))],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"],
            )

    return run


def align_tokens(docs: DataFrame, ranks_path: str | None = None, pieces_path: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies go together in every text, weighed by the whole corpus.

    A space is put before each text.  Both token lists are cut wherever tokens of both end at the same
    byte, and each such group links all its tokens of one list with all of the other.

    Args:
        docs: has ``doc_id`` and ``text``; other columns are ignored.
        ranks_path: BPE ranks of vocabulary A, by default ``byte_bpe_50k.tiktoken`` in $TOKENIZER_DIR,
            with the same vocabulary in a .json file beside it.
        pieces_path: SentencePiece file of B, by default ``piece_bpe_32k.model`` in $TOKENIZER_DIR.

    Returns one row per document: ``doc_id``, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``,
    ``n_best`` (links to the B token that most documents link with the A token; ties count),
    ``count_sum`` (over links: documents that hold the pair linked) and ``groups_sha256`` (of the
    groups' ids, like ``a1,a2|b1;a3|b2,b3``).  A text that is null or empty, or that a vocabulary
    can't give back exactly, has zeros and an empty digest.  Repeated rows count as documents each.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    ranks_path = ranks_path or os.path.join(folder, "byte_bpe_50k.tiktoken")
    pieces_path = pieces_path or os.path.join(folder, "piece_bpe_32k.model")
    scratch = Scratch(docs.sparkSession, "alignment")
    aligned = docs.select("doc_id", "text").mapInArrow(
        _align(ranks_path, pieces_path),
        "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
        "pairs array<long>, times array<long>",
    )
    aligned = scratch.keep(aligned.withColumn("row", F.monotonically_increasing_id()))

    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("documents"))
    counts = scratch.keep(counts)
    token_a = F.floor(F.col("pair") / len(load_pieces(pieces_path)[0])).alias("token_a")
    highest = counts.groupBy(token_a).agg(F.max("documents").alias("highest"))  # at most one row per token of A
    counts = counts.withColumn("token_a", token_a).join(F.broadcast(highest), "token_a")
    counts = counts.select("pair", "documents", (F.col("documents") == F.col("highest")).alias("best"))

    # All documents together hold ``total`` pairs, so at most BROADCAST_PAIRS pairs reach this share of it.
    total = counts.agg(F.sum("documents")).first()[0] or 0
    frequent = F.col("documents") >= total / BROADCAST_PAIRS
    links = aligned.select("row", F.inline(F.arrays_zip("pairs", "times")).alias("pair", "times"))
    known = links.join(F.broadcast(counts.where(frequent)), "pair")
    rare = links.join(F.broadcast(counts.where(frequent).select("pair")), "pair", "left_anti")
    sums = known.unionByName(rare.join(counts.where(~frequent), "pair")).groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"),
        F.sum(F.col("times") * F.col("documents")).alias("count_sum"),
    )
    return aligned.join(sums, "row", "left").select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"),
        "groups_sha256",
    )


def aligned_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Agreement of two tokenizers on every document, for moving a model to another vocabulary."""
    return align_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"))
