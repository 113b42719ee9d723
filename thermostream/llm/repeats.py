"""Removes long strings that an earlier document already has.

Sorting every suffix of a large corpus moves each byte many times.  Hashes of sampled strings
replace that sorting altogether.  Content chooses the samples, one position in eighteen: in each
string of the length looked for, the one whose 16 bytes have the smallest hash.  So two equal
strings have a sample at the same distance from their start.

1. Samples are grouped by the hash of their 16 bytes.  Those in one text only end here.
2. For those left, the hashes of the strings around them are compared; equal ones repeat.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from thermostream.llm.scratch import Scratch, frugal
from thermostream.llm.words import INVERSES, POWERS, mix

LENGTH = 50
NAME_BYTES = 16
# Names that more texts have than this are compared by shuffling strings, not inside one task.
COMMON_NAME = 20_000
TOGETHER = 20_000
TEXTS_AT_ONCE = 250
PORTIONS = 2
CODES = np.random.default_rng(2).integers(1, 1 << 63, 256, dtype=np.uint64)


def sample_positions(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sampled positions of a text and their names; every string of ``length`` bytes holds one."""
    if len(data) < length:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    eight = data.astype(np.uint64)
    for step in (1, 2, 4):
        eight = eight[:-step] | eight[step:] << np.uint64(8 * step)
    names = mix(mix(eight[: -NAME_BYTES + 8]) + eight[NAME_BYTES - 8 :])
    lowest = (names & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(names), dtype=np.uint64)
    window, width = length - NAME_BYTES + 1, 1
    while 2 * width <= window:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    if window > width:
        lowest = np.minimum(lowest[: width - window], lowest[window - width :])
    chosen = (lowest & np.uint64(0xFFFFFFFF)).astype(np.int64)
    chosen = chosen[np.concatenate([[True], chosen[1:] != chosen[:-1]])]
    return chosen, names[chosen]


def string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all strings of ``length`` bytes in each row of a matrix of bytes."""
    width = data.shape[1]
    sums = np.zeros((len(data), width + 1), dtype=np.uint64)
    np.cumsum(CODES[data] * POWERS.upto(width), axis=1, out=sums[:, 1:])
    return mix((sums[:, length:] - sums[:, : width - length + 1]) * INVERSES.upto(width - length + 1))


def _sample(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The different names in each text; of equal texts, a task names one only."""
        seen: set[int] = set()
        for batch in batches:
            found, ids = [np.empty(0, np.uint64)], []
            for text_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if text_id not in seen:
                    seen.add(text_id)
                    found.append(np.unique(sample_positions(np.frombuffer(text.as_buffer(), np.uint8), length)[1]))
                    ids.append(text_id)
            owners = np.repeat(np.array(ids, dtype=np.int64), [len(names) for names in found[1:]])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64)), pa.array(owners)], ["name", "text_id"])

    return run


def _surroundings(length: int):
    reach = length - NAME_BYTES
    width = 2 * reach + NAME_BYTES
    schema = pa.schema(
        [("doc_id", pa.int64()), ("places", pa.list_(pa.int64())), ("before", pa.int64()), ("after", pa.int64()),
         ("around", pa.binary()), ("name", pa.int64()), ("common", pa.bool_())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The bytes around the sampled positions with given names, and all places where a text has them.

        They come in the order of the text, so that neighbours, which overlap, compress well.
        """
        parts = (batch.slice(start, TEXTS_AT_ONCE) for batch in batches for start in range(0, batch.num_rows, TEXTS_AT_ONCE))
        for batch in parts:
            rows = []
            for doc_id, text, wanted, common in zip(batch.column(0).to_pylist(), *batch.columns[1:]):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                places, names = sample_positions(data, length)
                wanted = np.isin(names, wanted.values.to_numpy().view(np.uint64))
                places, names = places[wanted], names[wanted]
                before, after = np.minimum(places, reach), np.minimum(len(data) - places, length)
                padded = np.concatenate([np.zeros(reach, np.uint8), data, np.zeros(reach, np.uint8)])
                around = np.lib.stride_tricks.sliding_window_view(padded, width)[places]
                hashes = string_hashes(around, width)[:, 0] + (before * width + after).astype(np.uint64)
                _, first, same = np.unique(hashes, return_index=True, return_inverse=True)
                order = np.argsort(first)
                first, same = first[order], np.argsort(order)[same]
                ends = np.cumsum(np.bincount(same, minlength=len(first)))[:-1]
                rows.append(
                    (np.full(len(first), doc_id), np.split(places[np.argsort(same, kind="stable")], ends) if len(first) else [],
                     before[first], after[first], [row.tobytes() for row in around[first]], names[first].view(np.int64),
                     np.isin(names[first], common.values.to_numpy().view(np.uint64)))
                )
            columns = list(zip(*rows)) or [()] * len(schema)
            arrays = [
                pa.array(list(chain(*column)) if kind.type in (pa.binary(), pa.list_(pa.int64())) else np.concatenate([np.empty(0, kind.type.to_pandas_dtype()), *column]), kind.type)
                for column, kind in zip(columns, schema)
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=schema)

    return run


def _strings(rows: pd.DataFrame, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all strings of ``length`` bytes over the sampled positions, and which lie in the text."""
    data = np.frombuffer(b"".join(rows["around"]), np.uint8).reshape(len(rows), -1)
    begins = np.arange(length - NAME_BYTES + 1) - (length - NAME_BYTES)
    inside = (-begins <= rows["before"].to_numpy()[:, None]) & (begins + length <= rows["after"].to_numpy()[:, None])
    return string_hashes(data, length), inside


def _repeated(length: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        """The stretches around sampled positions that documents with a smaller id have too."""
        hashes, inside = _strings(rows, length)
        docs = rows["doc_id"].to_numpy()
        covered = np.zeros(inside.shape, dtype=bool)
        for place in range(inside.shape[1]):
            own = np.flatnonzero(inside[:, place])
            own = own[np.lexsort((docs[own], hashes[own, place]))]
            if len(own):
                new = np.concatenate([[True], hashes[own[1:], place] != hashes[own[:-1], place]])
                first = np.maximum.accumulate(np.where(new, np.arange(len(own)), 0))
                covered[own, place] = docs[own] > docs[own[first]]
        found = np.flatnonzero(covered.any(axis=1))
        places = rows["places"].iloc[found]
        times = places.map(len).to_numpy(dtype=np.int64)
        first = covered[found].argmax(axis=1) - inside.shape[1] + 1
        last = -covered[found, ::-1].argmax(axis=1) + length
        places = np.concatenate([np.empty(0, np.int64), *places])
        return pd.DataFrame(
            {"doc_id": np.repeat(docs[found], times), "begin": places + np.repeat(first, times), "end": places + np.repeat(last, times)}
        )

    return run


def _explode_strings(length: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            hashes, inside = _strings(rows, length)
            row, offset = np.nonzero(inside)
            places = [rows["places"].iat[n] + place - inside.shape[1] + 1 for n, place in zip(row, offset)]
            yield pd.DataFrame({"string": hashes[inside].view(np.int64), "doc_id": rows["doc_id"].to_numpy()[row], "begins": places})

    return run


@F.arrow_udf(StructType([StructField("kept", BinaryType()), StructField("n_spans", LongType())]))
def _cut(texts: pa.Array, begins: pa.Array, ends: pa.Array) -> pa.Array:
    kept, spans = [], []
    for text, begin, end in zip(texts, begins, ends):
        if not begin.is_valid:
            kept.append(text.as_buffer().to_pybytes() if text.is_valid else b"")
            spans.append(0)
            continue
        data = np.frombuffer(text.as_buffer(), np.uint8)
        steps = np.zeros(len(data) + 1, dtype=np.int64)
        np.add.at(steps, begin.values.to_numpy(), 1)
        np.add.at(steps, np.minimum(end.values.to_numpy(), len(data)), -1)
        removed = np.cumsum(steps[:-1]) > 0
        kept.append(data[~removed].tobytes())
        spans.append(int(removed[0]) + int((removed[1:] & ~removed[:-1]).sum()))
    return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(spans, pa.int64())], ["kept", "n_spans"])


@F.arrow_udf(StringType())
def readable(kept: pa.Array) -> pa.Array:
    """Bytes as text, without characters that were cut in two."""
    return pa.array([data.decode("utf-8", "ignore") for data in kept.to_pylist()], pa.string())


# Spark copies a deterministic function into filters on its result, and runs each copy, and the cuts it needs, in its own Python worker.
readable = readable.asNondeterministic()


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Cuts out every byte covered by a string of ``length`` bytes that a smaller ``doc_id`` has too.

    Strings are taken from the texts as given, so what is left may repeat again; matches do not
    reach across documents.  Rows with the same ``doc_id`` never cut each other, rows with a null
    ``doc_id`` neither cut nor are cut.

    Args:
        docs: has ``doc_id`` and ``text``; all columns are returned.
        length: at least 24 bytes of UTF-8.

    Adds ``n_bytes`` (of the text), ``n_removed``, ``n_spans`` (unbroken removed stretches) and
    ``kept`` (the bytes left, joined); a null text counts as empty.  These replace columns of ``docs`` with such names.
    """
    scratch = Scratch(docs.sparkSession, "repeats")
    ids = scratch.keep(
        docs.where("doc_id is not null").select("doc_id", F.xxhash64("text").alias("text_id"), F.octet_length("text").alias("n_bytes"))
        .where(F.col("n_bytes") >= length)
    )
    heads = scratch.keep(ids.groupBy("text_id").agg(F.min("doc_id").alias("doc_id")))

    texts = docs.where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= length))
    texts = texts.select("doc_id", F.xxhash64("text").alias("text_id"), "text")
    sampled = texts.select("text_id", "text").mapInArrow(frugal(_sample(length)), "name long, text_id long")
    name = Window.partitionBy("name")
    shared = scratch.keep(
        sampled.select(
            "text_id",
            "name",
            (F.min("text_id").over(name) < F.max("text_id").over(name)).alias("shared"),
            (F.count("*").over(name) > COMMON_NAME).alias("common"),
        )
        .where("shared")
        .groupBy("text_id")
        .agg(F.collect_list("name").alias("names"), F.collect_list(F.when(F.col("common"), F.col("name"))).alias("common"))
        .join(heads, "text_id")
    )
    # Stored, so that the texts are shuffled once, and that shuffle is gone before the next one.
    # Texts, and then strings, are shuffled a portion at a time, since each shuffle takes as much room as all of its rows.
    stored = [
        scratch.keep(
            texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(PORTIONS)) == portion)
            .join(shared, ["doc_id", "text_id"])
            .select("doc_id", "text", "names", "common")
            .mapInArrow(
                frugal(_surroundings(length)),
                "doc_id long, places array<long>, before long, after long, around binary, name long, common boolean",
            )
        )
        for portion in range(PORTIONS)
    ]
    around = reduce(DataFrame.unionByName, stored)
    scratch.drop(shared)

    sizes = {row["common"]: row["count"] for row in around.groupBy("common").count().collect()}
    part = F.pmod("name", F.lit(sizes.get(False, 0) // TOGETHER + 1))
    found = [
        scratch.keep(
            around.where(~F.col("common") & (part % PORTIONS == portion))
            .groupBy(part.alias("part"))
            .applyInPandas(_repeated(length), "doc_id long, begin long, end long")
        )
        for portion in range(PORTIONS)
    ]
    spans = reduce(DataFrame.unionByName, found)
    if True in sizes:
        strings = around.where("common").mapInPandas(frugal(_explode_strings(length)), "string long, doc_id long, begins array<long>")
        first = scratch.keep(strings.groupBy("string").agg(F.min("doc_id").alias("first")))
        again = strings.join(first, "string").where("doc_id > first").select("doc_id", F.explode("begins").alias("begin"))
        spans = spans.unionByName(again.withColumn("end", F.col("begin") + length))
    spans = scratch.keep(
        spans.groupBy("doc_id").agg(F.collect_list("begin").alias("begins"), F.collect_list("end").alias("ends"))
    )
    scratch.drop(*stored, *found)
    copies = ids.join(heads.withColumnRenamed("doc_id", "head"), "text_id").where("doc_id > head").select(
        "doc_id", "text_id", F.array(F.lit(0).cast("long")).alias("begins"), F.array(F.col("n_bytes").cast("long")).alias("ends")
    )
    cuts = scratch.keep(
        copies.distinct().unionByName(spans.join(heads, "doc_id").select("doc_id", "text_id", "begins", "ends"))
    ).select(F.col("doc_id").alias("__doc"), F.col("text_id").alias("__text"), "begins", "ends")

    added = ("n_bytes", "n_removed", "n_spans", "kept")
    own = [column for column in docs.columns if column not in added]
    text_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    found = docs.select(*own).join(
        cuts, (F.col("doc_id") == F.col("__doc")) & (F.xxhash64("text") == F.col("__text")), "left"
    )
    found = found.select(*own, _cut("text", "begins", "ends").alias("__cut"))
    return found.select(
        *own,
        text_bytes.alias("n_bytes"),
        (text_bytes - F.octet_length("__cut.kept")).alias("n_removed"),
        F.col("__cut.n_spans").alias("n_spans"),
        F.col("__cut.kept").alias("kept"),
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without passages that an earlier one has."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
