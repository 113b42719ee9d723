"""Prepares a corpus for training: from raw documents to packed sequences.

Each stage takes (spark, docs, sf_dir) and works on all that the one before it kept.  Its result
is written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from thermostream.llm.language import fit_dictionaries, identify_language
from thermostream.llm.mixing import mix_documents
from thermostream.llm.packing import pack_documents
from thermostream.llm.repeats import readable, remove_repeats
from thermostream.llm.scratch import Scratch
from thermostream.llm.shingle_join import similar_groups


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose language can't be told; labels of the same documents teach it.

    Null texts and texts without letters go.  If no document has a label and letters, nothing can be
    learned, and all stay.
    """
    dictionaries = fit_dictionaries(docs)
    if not dictionaries:
        return docs
    return identify_language(docs, dictionaries).where("not rejected").select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates, and one row of it.

    Null and empty texts, and rows without an id, are nobody's duplicates and stay.
    """
    first = similar_groups(docs).where("doc_id = component_id").select("doc_id").distinct()
    others = docs.where("doc_id is null")
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).unionByName(others)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages of 50 bytes or more that an earlier document has; what is left empty by it goes.

    Null and empty texts stay as they are.
    """
    cut = remove_repeats(docs)
    text = F.when(F.col("n_removed") > 0, readable("kept")).otherwise(F.col("text"))
    kept = cut.withColumn("text", text).where("n_removed = 0 or text <> ''")
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats and leaves out documents so that the sources have their shares of all words.

    Null and empty texts have no words, so they change no share; they go with the whole copies of their source.
    """
    return mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, with their places in training sequences; none for no documents."""
    return pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_similar),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table of a folder and returns the packed sequences."""
    scratch = Scratch(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for place, (_, stage) in enumerate(STAGES):
        before, docs = docs, scratch.keep(stage(spark, docs, sf_dir))
        if place:
            scratch.drop(before)
    return docs
