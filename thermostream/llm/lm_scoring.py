"""Scores texts with an n-gram language model trained on the corpus.

All words and n-grams of the training texts are counted and go into a trie (see ``ngram_trie``),
which grows with the corpus.  Tasks make it in parts and read it from files in the shared folder.
A caller can leave out n-grams below a given share of all tokens; the words among them keep their
exact counts in a table, which the texts that have them are joined with.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, Row, SparkSession, functions as F

from thermostream.llm.language import fold
from thermostream.llm.ngram_trie import EliasFano, NgramTrie, Parts
from thermostream.llm.scratch import Scratch, frugal
from thermostream.llm.words import word_hashes

ORDER = 3
END = np.uint64(0x5EED0E4D)
TOKENS_TOGETHER = 1 << 19
NGRAMS_TOGETHER = 1 << 21
# What each 16-bit code of a half-precision number stands for.
HALVES = np.arange(1 << 16, dtype=np.uint16).view(np.float16).astype(float)


def _tokens(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The tokens of several texts at a time, and where each text begins."""
    found, size = [], 0
    for place, words in enumerate(word_hashes(texts), 1):
        found += [words, END.reshape(1)]
        size += len(words) + 1
        if size >= TOKENS_TOGETHER or place == len(texts):
            lengths = np.array([len(words) + 1 for words in found[::2]])
            yield np.concatenate(found), np.cumsum(lengths) - lengths
            found, size = [], 0


def is_mounted(spark: SparkSession, folder: str) -> bool:
    """Whether Python can open the files of a folder by their path."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).getUri().getScheme() == "file"


class SharedTrie:
    """A trie in files of the shared folder, which tasks map into memory.

    Tasks make its levels in parts and write each part to its place in the files.  Where the folder
    is not in a mounted file system, the driver appends one part at a time to the files, and every
    executor gets a copy of them.
    """

    def __init__(self, spark: SparkSession, folder: str, total: float):
        self.spark, self.folder, self.total = spark, folder, total
        self.mounted = is_mounted(spark, folder)
        self.files: dict[str, str] = {}
        self.levels: list[tuple[int, list[tuple[int, ...]]]] = []
        self.size = self.longest = 0

    def __getstate__(self) -> dict:
        return self.__dict__ | {"spark": None}

    def _append(self, parts: Iterator[Row], names: list[str], level: int) -> None:
        streams = {}
        for name in names:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{uuid.uuid4().hex}.bin")
            streams[name] = path, path.getFileSystem(self.spark._jsc.hadoopConfiguration()).create(path)
        for part in parts:
            for name in names:
                streams[name][1].write(part[name])
        for name, (path, stream) in streams.items():
            stream.close()
            if not self.mounted:
                self.spark.sparkContext.addFile(path.toString())
            self.files[f"{name}{level}"] = path.toUri().getPath() if self.mounted else path.getName()

    def _write(self, made: DataFrame, names: list[str], level: int) -> None:
        """Lets tasks write the parts of a level, in order, to new files; a repeated task writes the same again."""
        self._append(iter(()), names, level)
        files = {name: self.files[f"{name}{level}"] for name in names}
        sizes = made.select("part", *[F.length(name).alias(name) for name in names]).orderBy("part").collect()
        ends = np.cumsum([row[1:] for row in sizes], axis=0)
        begins = {row["part"]: (end - row[1:]).tolist() for row, end in zip(sizes, ends)}

        def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row, part in enumerate(batch["part"].to_pylist()):
                    for (name, path), begin in zip(files.items(), begins[part]):
                        with open(path, "r+b") as file:
                            file.seek(begin)
                            file.write(batch[name][row].as_buffer())
                yield batch.select(["part"])

        made.select("part", *names).mapInArrow(frugal(write), "part long").write.format("noop").mode("overwrite").save()

    def add_words(self, words: DataFrame) -> None:
        """Adds the first level from the words' hashes and counts."""

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = list(batches)
            if found:
                table = pa.Table.from_batches(found)
                data = [pa.array([column.to_numpy().tobytes()], pa.binary()) for column in table.columns]
                yield pa.RecordBatch.from_arrays([pa.array([table.num_rows]), *data], ["size", "words", "counts"])

        def parts() -> Iterator[Row]:
            unsigned = F.col("key").bitwiseXOR(F.lit(-(1 << 63)))
            for part in words.orderBy(unsigned).mapInArrow(pack, "size long, words binary, counts binary").toLocalIterator():
                self.size += part["size"]
                yield part
            if not self.size:
                self.size = 1
                yield Row(words=END.tobytes(), counts=bytes(8))

        self._append(parts(), ["words", "counts"], 0)
        self.longest = self.size

    def add_level(self, texts: DataFrame, least: float, scratch: Scratch, longest: bool) -> None:
        """Adds the n-grams of ``texts`` that are one word longer, in parts by context.

        Leaves out those that occur less than ``least`` times.  The ``longest`` n-grams go without
        what only a further level needs.
        """
        contexts, size = self.longest, self.size
        step = max(1, -(-contexts // int(self.spark.conf.get("spark.sql.shuffle.partitions"))))
        narrow = self.narrow

        def make(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            trie, first = self.open(), key[0].as_py() * step
            keys, seen = _add_up(batches)
            kept = seen >= least
            keys, seen = keys[kept], seen[kept]
            here = min(step, contexts - first)
            found, shorter, rest = trie.weigh(keys + first * size, seen, first, here)
            code = EliasFano.encode(keys, here * size)
            arrays = {name: getattr(code, name) for name in EliasFano.ARRAYS} | {
                "score": np.log10(found).astype(np.float16),
                "weight": np.log10(rest).astype(np.float16),
                "seen": seen.astype(narrow),
                "shorter": shorter.astype(narrow),
                "found": found.astype(np.float32),
            }
            about = {"part": key[0].as_py(), "size": len(keys), "width": code.width} | {f"n_{name}": len(arrays[name]) for name in EliasFano.ARRAYS}
            yield pa.RecordBatch.from_pylist([about | {name: arrays[name].tobytes() for name in names}])

        numbers = ["part", "size", "width", *[f"n_{name}" for name in EliasFano.ARRAYS]]
        names = [*EliasFano.ARRAYS, "score", "weight", *([] if longest else ["seen", "shorter", "found"])]
        # A part without n-grams still has contexts, so each part gets a row that counts nothing.
        nothing = F.lit(b"")
        empty = self.spark.range(-(-contexts // step)).select(F.col("id").alias("part"), nothing.alias("gaps"), nothing.alias("counts"), F.lit(0).cast("long").alias("n"))
        made = scratch.keep(
            _count_ngrams(texts, self, step * size)
            .unionByName(empty)
            .groupBy("part")
            .applyInArrow(make, ", ".join([f"{name} long" for name in numbers] + [f"{name} binary" for name in names]))
        )
        if self.mounted:
            self._write(made, names, len(self.levels) + 1)
        else:
            # The sort also deals the parts out, so that few come to the driver at once.
            self._append(made.orderBy("part").toLocalIterator(), names, len(self.levels) + 1)
        about = [tuple(part) for part in made.select(*numbers).orderBy("part").collect()]
        self.levels.append((step * size, about))
        self.longest = sum(part[1] for part in about)
        scratch.drop(made)

    @property
    def narrow(self) -> type:
        """The type of counts and places, which are all below the number of tokens."""
        return np.uint32 if self.total < 1 << 32 else np.int64

    def open(self) -> NgramTrie:
        def get(name: str, kind: type) -> np.ndarray:
            path = self.files[name] if self.mounted else SparkFiles.get(self.files[name])
            return np.asarray(np.memmap(path, kind, "r")) if os.path.getsize(path) else np.empty(0, kind)

        trie = NgramTrie(get("words0", np.uint64), get("counts0", np.int64), self.total, END)
        for level, (span, about) in enumerate(self.levels, 1):
            data = [get(f"{name}{level}", kind) for name, kind in zip(EliasFano.ARRAYS, (np.uint64, np.uint64, np.int64))]
            about = np.array(about, dtype=np.int64).reshape(-1, 3 + len(data))
            ends, places = np.cumsum(about[:, 3:], axis=0), np.cumsum(about[:, 1]) - about[:, 1]
            codes = [
                EliasFano(int(part[2]), *[array[end - count : end] for array, end, count in zip(data, row, part[3:])])
                for part, row in zip(about, ends)
            ]
            trie.levels.append(Parts(about[:, 0] * span, places, codes))
            trie.scores.append((get(f"score{level}", np.uint16), HALVES))
            trie.weights.append((get(f"weight{level}", np.uint16), HALVES))
            if f"seen{level}" in self.files:
                trie._context_counts, trie._suffixes = get(f"seen{level}", self.narrow), get(f"shorter{level}", self.narrow)
                trie._probabilities = get(f"found{level}", np.float32)
        return trie


def _count_words(docs: DataFrame) -> DataFrame:
    """How often each word occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [words.view(np.int64) for words, _ in _tokens(batch.column(0).to_pylist())]
            keys, counts = np.unique(np.concatenate([*found, np.empty(0, np.int64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], ["key", "n"])

    return docs.select("text").mapInArrow(frugal(run), "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _pack(values: np.ndarray) -> bytes:
    """Whole numbers from 0, each in as few bytes as the largest needs."""
    return values.astype(np.min_scalar_type(values.max())).tobytes()


def _unpack(data: bytes, count: int) -> np.ndarray:
    return np.frombuffer(data, f"u{len(data) // count}").astype(np.int64)


def _count_ngrams(docs: DataFrame, shared: SharedTrie, span: int) -> DataFrame:
    """How often n-grams one word longer than the trie's longest occur, for many texts at a time.

    A row has the counts of all ``n`` n-grams found in one ``part`` of ``span`` keys, and the gaps between their
    sorted keys.  That takes a few bytes an n-gram, so all can be shuffled as they are, once.
    """

    def pack(found: list[np.ndarray]) -> pa.RecordBatch:
        keys, counts = np.unique(np.concatenate(found), return_counts=True)
        parts, begins = np.unique(keys // span, return_index=True)
        rows = []
        for part, begin, end in zip(parts.tolist(), begins, [*begins[1:], len(keys)]):
            gaps = np.diff(keys[begin:end], prepend=part * span)
            rows.append((part, _pack(gaps), _pack(counts[begin:end]), end - begin))
        kinds = (pa.int64(), pa.binary(), pa.binary(), pa.int64())
        columns = zip(*rows) if rows else [[]] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(list(x), kind) for x, kind in zip(columns, kinds)], ["part", "gaps", "counts", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, found, size = shared.open(), [np.empty(0, np.int64)], 0
        for batch in batches:
            for words, _ in _tokens(batch.column(0).to_pylist()):
                found.append(trie.next_keys(words))
                size += len(found[-1])
                if size >= NGRAMS_TOGETHER:
                    yield pack(found)
                    found, size = [np.empty(0, np.int64)], 0
        yield pack(found)

    return docs.select("text").mapInArrow(frugal(run), "part long, gaps binary, counts binary, n long")


def _add_up(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct keys of one part, from its start, and their counts over all its rows."""
    keys = counts = np.empty(0, np.int64)
    waiting, size = [], 0

    def merge() -> tuple[np.ndarray, np.ndarray]:
        every, seen = (np.concatenate(x) for x in zip((keys, counts), *waiting))
        order = np.argsort(every, kind="stable")
        every = every[order]
        begins = np.flatnonzero(np.diff(every, prepend=-1))
        return every[begins], np.add.reduceat(seen[order], begins) if len(begins) else seen

    for batch in batches:
        for row in batch.select(["gaps", "counts", "n"]).to_pylist():
            if row["n"]:
                waiting.append((np.cumsum(_unpack(row["gaps"], row["n"])), _unpack(row["counts"], row["n"])))
                size += row["n"]
            # Merged whenever as many wait as there are, so that repeats never pile up.
            if size > max(len(keys), NGRAMS_TOGETHER):
                keys, counts = merge()
                waiting, size = [], 0
    return merge()


def score_texts(
    docs: DataFrame, training: Column, order: int = ORDER, smallest_share: float = 0.0
) -> DataFrame:
    """Log-probability of every whole text, under a model of the texts where ``training`` holds.

    Args:
        docs: has ``doc_id`` and ``text``; other columns only serve ``training``.
        training: condition on the rows of ``docs``; null counts as false.
        order: the most words in an n-gram.
        smallest_share: of all training tokens, below which an n-gram isn't kept in the trie; 0 keeps all.

    A text is its lower-cased words and one end mark, which a null or empty text has as well.
    Returns one row per row of ``docs``: ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (log10, words on their own) and ``score`` (log10,
    each word after those before it).  Without training texts every word is unknown.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "lm")
    texts = docs.where(F.coalesce(training, F.lit(False)))
    words = scratch.keep(_count_words(texts))
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total = tokens + 0.5 * (distinct + 1)
    least = smallest_share * tokens
    shared = SharedTrie(spark, scratch.root, total)
    shared.add_words(words.where(F.col("n") >= least))
    for length in range(2, order + 1):
        shared.add_level(texts, least, scratch, length == order)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = shared.open()
        for batch in batches:
            sums, rare, rare_counts = [np.empty((4, 0))], [np.empty(0, np.uint64)], [np.zeros(1, np.int64)]
            for words, begins in _tokens(batch.column(1).to_pylist()):
                scores, places = trie.score(words)
                known = places >= 0
                seen = np.where(known, trie.counts[np.maximum(places, 0)], 0)
                base = np.where(known, trie.word_score(seen), 0.0)
                sums.append(np.stack([np.add.reduceat(x, begins, dtype=float) for x in (np.ones(len(words)), seen > 0, base, scores)]))
                rare.append(words[~known])
                rare_counts.append(np.add.reduceat(~known, begins, dtype=np.int64))
            tokens, seen, base, scores = np.concatenate(sums, axis=1)
            lists = pa.ListArray.from_arrays(
                pa.array(np.cumsum(np.concatenate(rare_counts)), pa.int32()), pa.array(np.concatenate(rare).view(np.int64))
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(tokens.astype(np.int64)), pa.array(seen.astype(np.int64)), pa.array(base), pa.array(scores), lists],
                ["doc_id", "n_tokens", "n_known", "base", "score", "rare"],
            )

    scored = scratch.keep(
        docs.select("doc_id", "text")
        .mapInArrow(frugal(run), "doc_id long, n_tokens long, n_known long, base double, score double, rare array<long>")
        .withColumn("row", F.monotonically_increasing_id())
    )
    rare = (
        scored.select("row", F.explode("rare").alias("key"))
        .join(words.where(F.col("n") < least), "key", "left")
        .groupBy("row")
        .agg(F.count("n").alias("known"), F.sum(F.log10((F.coalesce("n", F.lit(0)) + 0.5) / F.lit(total))).alias("left"))
    )
    known, left = F.coalesce("known", F.lit(0)), F.coalesce("left", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + known).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + left).alias("base_score"),
        (F.col("score") + left).alias("score"),
    )


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each document is under a model learned from four of five folds of the corpus."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(fold(5) == 1, F.lit(False))
    return score_texts(docs, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
