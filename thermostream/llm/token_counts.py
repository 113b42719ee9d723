"""Counts the tokens a unigram tokenizer would make of whole texts, without making them."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
CACHED_WORDS = 1 << 18


def zipf_vocabulary(path: str) -> list[tuple[str, float]]:
    """Pieces of a SentencePiece file, each with the log-probability Zipf's law gives its rank."""
    pieces = sentencepiece.SentencePieceProcessor(model_file=path)
    total = math.log(sum(1 / rank for rank in range(1, len(pieces) + 1)))
    return [(pieces.id_to_piece(n), -math.log(n + 1) - total) for n in range(len(pieces))]


def piece_counter(vocabulary: list[tuple[str, float]]) -> Callable[[str], tuple[int, float]]:
    """A function that gives a word's number of pieces and the score of its best split.

    An Aho-Corasick automaton lists the pieces that end at each character, the longest first;
    the best split up to there is kept with its count only.  A later split wins only if it is
    strictly better, as in the ``Unigram`` model of the tokenizers library.  A character that is
    no piece costs the lowest score less 10 and counts as its UTF-8 bytes.
    """
    automaton = ahocorasick.Automaton()
    for piece, score in vocabulary:
        automaton.add_word(piece, (len(piece), score))
    automaton.make_automaton()
    unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY

    @lru_cache(CACHED_WORDS)
    def count(word: str) -> tuple[int, float]:
        scores, counts = [0.0], [0]
        ends = automaton.iter(word)
        end, match = next(ends, (-1, None))
        for place, character in enumerate(word):
            best, pieces, single = -math.inf, 0, False
            while end == place:
                length, score = match
                score += scores[place + 1 - length]
                if score > best:
                    best, pieces = score, counts[place + 1 - length] + 1
                single = single or length == 1
                end, match = next(ends, (-1, None))
            if not single and unknown + scores[place] > best:
                best, pieces = unknown + scores[place], counts[place] + len(character.encode())
            scores.append(best)
            counts.append(pieces)
        return counts[-1], scores[-1]

    return count


@lru_cache(1)
def _load_counter(path: str) -> Callable[[str], tuple[int, float]]:
    return piece_counter(zipf_vocabulary(path))


def count_tokens(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``score`` (log-probability of the best split) of every row.

    Spaces become the mark U+2581, one is put before the text, and words are split before each
    mark.  A null or empty text has no tokens and score 0.  Repeated rows are counted each.

    Args:
        docs: has ``doc_id`` and ``text``; other columns are ignored.
        vocabulary_path: SentencePiece file, by default ``piece_bpe_32k.model`` in $TOKENIZER_DIR.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _load_counter(path)
        for batch in batches:
            tokens, scores = [], []
            for text in batch.column(1).to_pylist():
                text = (text or "").replace(" ", SPACE)
                words = text.removeprefix(SPACE).split(SPACE) if text else []
                found = [count(SPACE + word) for word in words]
                tokens.append(sum(pieces for pieces, _ in found))
                scores.append(math.fsum(score for _, score in found))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(tokens, pa.int64()), pa.array(scores, pa.float64())],
                ["doc_id", "n_tokens", "score"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, score double")


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens per document, for budgets and batch sizes before anything is tokenised."""
    return count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"))
