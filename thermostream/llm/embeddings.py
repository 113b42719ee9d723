"""Near duplicates among embedding vectors, found with a forest of random-projection trees.

Every tree splits the space again and again by a random direction; vectors close to a split go to
both sides.  Vectors are compared within the leaves only.  Close ones rarely part in one tree and
hardly ever in all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from thermostream.llm.components import connected_components
from thermostream.llm.scratch import Scratch

TREES = 4
SPILL = 0.04
LEAF_VECTORS = 256
TILE_VECTORS = 512
SAMPLE_VECTORS = 50_000
SAMPLE_PER_LEAF = 32


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length 1; large and tiny components do not overflow."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@dataclass
class ProjectionTree:
    """A complete binary tree: node n splits to 2n + 1 and 2n + 2."""

    directions: np.ndarray
    borders: np.ndarray
    depth: int

    @classmethod
    def grow(cls, sample: np.ndarray, depth: int, seed: int) -> ProjectionTree:
        """Splits at the median of the sample, along the line through two of its vectors."""
        chance = np.random.default_rng(seed)
        nodes = [np.arange(len(sample))]
        directions, borders = [], []
        for _ in range((1 << depth) - 1):
            members = sample[nodes[len(borders)]]
            a, b = chance.integers(0, max(1, len(members)), 2)
            direction = members[a] - members[b] if len(members) else np.zeros(sample.shape[1])
            if not direction.any():
                direction = chance.normal(size=sample.shape[1])
            direction = direction / np.linalg.norm(direction)
            along = members @ direction
            directions.append(direction)
            borders.append(float(np.median(along)) if len(members) else 0.0)
            nodes += [nodes[len(borders) - 1][along < borders[-1]], nodes[len(borders) - 1][along >= borders[-1]]]
        return cls(np.array(directions).reshape(-1, sample.shape[1]), np.array(borders), depth)

    def leaves(self, vectors: np.ndarray, spill: float) -> tuple[np.ndarray, np.ndarray]:
        """(row, leaf) pairs: all leaves each vector belongs to."""
        rows, nodes = np.arange(len(vectors)), np.zeros(len(vectors), dtype=np.int64)
        for _ in range(self.depth):
            past = np.einsum("ij,ij->i", vectors[rows], self.directions[nodes]) - self.borders[nodes]
            left, right = past < spill, past >= -spill
            rows, nodes = (
                np.concatenate([rows[left], rows[right]]),
                np.concatenate([2 * nodes[left] + 1, 2 * nodes[right] + 2]),
            )
        return rows, nodes


def _route(forests: dict[int, list[ProjectionTree]], spill: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array(batch.column(1).value_lengths())
            leaves: list[list[int]] = [[] for _ in sizes]
            for size in np.unique(sizes):
                own = np.flatnonzero(sizes == size)
                vectors = unit(np.array([batch.column(1)[int(row)].as_py() for row in own], dtype=np.float64))
                for number, tree in enumerate(forests[int(size)]):
                    for row, leaf in zip(*tree.leaves(vectors, spill)):
                        leaves[own[row]].append((number << 32) + int(leaf))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([sorted(found) for found in leaves], pa.list_(pa.int64()))], ["key", "leaves"]
            )

    return run


def _compare(least: float):
    def run(group: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        """Per vector the copies of vectors linked with it; and links that connect the same groups.

        A pair that shares several leaves counts in the first of them only.
        """
        _, _, leaf, x, y = group
        mine, theirs = np.flatnonzero(rows["tile"] == x), np.flatnonzero(rows["tile"] == y)
        vectors = unit(np.stack(rows["embedding"]).astype(np.float64))
        linked = vectors[mine] @ vectors[theirs].T >= least
        if x == y:
            np.fill_diagonal(linked, False)
        earlier = [[code for code in found if code < leaf] for found in rows["leaves"]]
        codes = {code: place for place, code in enumerate({code for found in earlier for code in found})}
        inside = np.zeros((len(rows), len(codes)), dtype=np.float32)
        for row, found in enumerate(earlier):
            inside[row, [codes[code] for code in found]] = 1
        linked &= inside[mine] @ inside[theirs].T == 0
        keys, copies = rows["key"].to_numpy(), rows["copies"].to_numpy()
        counts = np.zeros(len(rows), dtype=np.int64)
        counts[mine] += linked @ copies[theirs]
        if x != y:
            counts[theirs] += copies[mine] @ linked
        parent = list(range(len(rows)))

        def root(place: int) -> int:
            while parent[place] != place:
                parent[place] = place = parent[parent[place]]
            return place

        links = []
        for a, b in np.argwhere(linked):
            a, b = int(mine[a]), int(theirs[b])
            if (p := root(a)) != (q := root(b)):
                parent[p] = q
                links.append((keys[a], 0, keys[b]))
        found = np.flatnonzero(counts)
        out = pd.DataFrame([*((keys[row], counts[row], None) for row in found), *links], columns=["key", "n", "other"], dtype=object)
        return out.astype({"key": "int64", "n": "int64", "other": "Int64"})

    return run


def near_duplicates(
    vectors: DataFrame, least: float = 0.98, trees: int = TREES, spill: float = SPILL, seed: int = 5
) -> DataFrame:
    """Links between vectors of equal label whose cosine is at least ``least``.

    Args:
        vectors: has ``vec_id``, ``embedding`` (array) and ``label``; other columns are ignored.
        trees, spill: more of either find more of the links, at more cost.
        seed: of the splits, which are fitted to a sample of about ``SAMPLE_VECTORS`` vectors.

    Returns per row ``vec_id``, ``n_links`` (other rows linked with it), ``component_id`` (smallest
    ``vec_id`` that links lead to) and ``kept`` (it is that row).  Vectors that are null, zero or
    have null or non-finite components, and those without a label, have no links; neither have
    vectors of different length.  Equal vectors are found always, and compared once.
    """
    scratch = Scratch(vectors.sparkSession, "embeddings")
    usable = F.expr(
        "label is not null and embedding is not null and exists(embedding, x -> x <> 0) and "
        "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))"
    )
    rows = vectors.select(
        "vec_id", "label", "embedding", F.when(usable, F.xxhash64("label", "embedding")).alias("key")
    )
    distinct = scratch.keep(
        rows.where("key is not null")
        .groupBy("key")
        .agg(
            F.first("label").alias("label"),
            F.first("embedding").alias("embedding"),
            F.count("*").alias("copies"),
            F.min("vec_id").alias("first_id"),
        )
        .withColumn("size", F.size("embedding"))
    )
    sizes = distinct.groupBy("size", "label").count().groupBy("size").agg(F.max("count"), F.sum("count")).collect()
    forests = {}
    for size, most, count in sizes:
        chosen = F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(count)) < SAMPLE_VECTORS
        table = distinct.where((F.col("size") == size) & chosen).orderBy("key").select("embedding").toArrow()
        sample = unit(np.array(table["embedding"].to_pylist(), dtype=np.float64))
        leaves = min(-(-most // LEAF_VECTORS), max(1, len(sample) // SAMPLE_PER_LEAF))
        depth = (leaves - 1).bit_length()
        forests[size] = [ProjectionTree.grow(sample, depth, seed + number) for number in range(trees)]

    placed = scratch.keep(
        distinct.select("key", "embedding").mapInArrow(_route(forests, spill), "key long, leaves array<long>")
    )
    members = distinct.join(placed, "key").withColumn("leaf", F.explode("leaves"))
    leaf = ["size", "label", "leaf"]
    tiles = scratch.keep(
        members.groupBy(*leaf).agg(F.sequence(F.lit(0), F.floor(F.count("*") / F.lit(TILE_VECTORS + 1)).cast("int")).alias("tiles"))
    )
    dealt = (
        members.join(tiles, leaf)
        .withColumn("tile", F.expr("tiles[cast(pmod(key, size(tiles)) as int)]"))
        .withColumn("with", F.explode("tiles"))
        .withColumn("x", F.least("tile", "with"))
        .withColumn("y", F.greatest("tile", "with"))
        .select(*leaf, "x", "y", "tile", "key", "copies", "leaves", "embedding")
    )
    found = scratch.keep(dealt.groupBy(*leaf, "x", "y").applyInPandas(_compare(least), "key long, n long, other long"))
    roots = connected_components(found.where("other is not null").select(F.col("key").alias("a"), F.col("other").alias("b")), scratch)
    counts = found.groupBy("key").agg(F.sum("n").alias("n"))
    described = scratch.keep(
        distinct.select("key", "copies", "first_id")
        .join(roots.withColumnRenamed("node", "key"), "key", "left")
        .join(counts, "key", "left")
        .select("key", "first_id", F.coalesce("root", "key").alias("root"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    named = described.groupBy("root").agg(F.min("first_id").alias("component_id"))
    described = scratch.keep(described.join(named, "root").select("key", "n_links", "component_id"))
    component = F.coalesce("component_id", "vec_id")
    return rows.select("vec_id", "key").join(described, "key", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )


def linked_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of vectors with the same label and a cosine of 0.98 or more."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
