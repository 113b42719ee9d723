"""Language identification by compression.

A text compresses best with a dictionary of its own language.  For every language a raw-content
Zstandard dictionary is cut from a bounded random sample of labelled texts; a text gets the
language whose dictionary makes it smallest.  Long texts are compressed in pieces that each start
from the dictionary, since a text soon teaches the compressor more than any dictionary does.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import regex
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from thermostream.llm.scratch import frugal

UNDETERMINED = "und"
LETTERS = regex.compile(r"\p{L}+")
SAMPLE_TEXTS = 200
DICTIONARY_BYTES = 1 << 16
LEVEL = 6
PIECE_BYTES = 1 << 12
NARROW_MARGIN = 0.002


def plain_letters(text: str | None) -> bytes:
    """The words of a text in lower case, without digits, marks and line ends."""
    return " ".join(LETTERS.findall((text or "").lower())).encode()


def fit_dictionaries(
    docs: DataFrame, sample_texts: int = SAMPLE_TEXTS, dictionary_bytes: int = DICTIONARY_BYTES
) -> dict[str, bytes]:
    """Dictionary content per language, from about ``sample_texts`` random labelled texts of each.

    Each sampled text gives an equal share of at most ``dictionary_bytes``.  Rows with a null
    ``lang`` or no letters teach nothing.  Languages come by their number of texts, then by name.
    """
    labelled = docs.where("lang is not null and text is not null")
    counts = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()
    if not counts:
        return {}
    shares = F.create_map(*[F.lit(x) for lang, count in counts for x in (lang, min(1.0, sample_texts / count))])
    place = F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    share = dictionary_bytes // sample_texts
    letters = F.trim(F.regexp_replace(F.lower(F.substring("text", 1, 4 * share)), r"[^\p{L}]+", " "))
    sample = labelled.where(place < shares[F.col("lang")]).select("lang", letters.alias("text"), place.alias("place"))
    texts: dict[str, list[bytes]] = {lang: [] for lang, _ in counts}
    for row in sample.orderBy("place", "text").collect():
        if row.text:
            texts[row.lang].append(row.text.encode())
    out = {}
    for lang, found in texts.items():
        if found:
            each = max(share, dictionary_bytes // len(found))
            out[lang] = b" ".join(text[:each] for text in found)[:dictionary_bytes]
    return out


def identify_language(docs: DataFrame, dictionaries: dict[str, bytes], narrow: float = NARROW_MARGIN) -> DataFrame:
    """Adds ``lang_pred``, ``score`` and ``rejected`` to ``docs``; only ``text`` is looked at.

    ``score`` is the share of bytes that the best dictionary saves against the second best, from
    0 to 1, and 1 where there is one language only.  Beyond ``PIECE_BYTES`` it
    doesn't shrink with the length of a text.  A text is rejected if the score is below
    ``narrow``.  Null texts and texts without letters get ``und``, score 0, and are rejected, as is
    every text when there are no dictionaries.  Equal sizes go to the language with more texts.
    Columns of ``docs`` with one of the three names are replaced.
    """

    @F.arrow_udf("lang string, score double")
    @frugal
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = []
        for content in dictionaries.values():
            data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            data.precompute_compress(level=LEVEL)
            compressors.append(
                zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_checksum=False, write_content_size=False, write_dict_id=False)
            )
        names = list(dictionaries)
        for texts in batches:
            found = []
            for text in texts.to_pylist():
                letters = plain_letters(text)
                if not letters or not names:
                    found.append((UNDETERMINED, 0.0))
                    continue
                pieces = [letters[begin : begin + PIECE_BYTES] for begin in range(0, len(letters), PIECE_BYTES)]
                sizes = [sum(len(compressor.compress(piece)) for piece in pieces) for compressor in compressors]
                best = min(sizes)
                place = sizes.index(best)
                second = min(sizes[:place] + sizes[place + 1 :], default=None)
                found.append((names[place], 1 - best / second if second else 1.0))
            yield pa.StructArray.from_arrays(
                [pa.array([name for name, _ in found], pa.string()), pa.array([score for _, score in found], pa.float64())],
                ["lang", "score"],
            )

    kept = [name for name in docs.columns if name not in ("lang_pred", "score", "rejected")]
    found = docs.select(*kept, judge("text").alias("__found"))
    return found.select(
        *kept,
        F.col("__found.lang").alias("lang_pred"),
        F.col("__found.score").alias("score"),
        ((F.col("__found.lang") == UNDETERMINED) | (F.col("__found.score") < narrow)).alias("rejected"),
    )


def fold(folds: int) -> Column:
    """A document's fold by the checksum of its id as text."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from three of four folds of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(fold(4) == 2, F.lit(False))
    found = identify_language(docs.drop("lang"), fit_dictionaries(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
