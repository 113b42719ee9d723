"""Whitens embedding vectors: uncorrelated components of equal spread, the strongest first."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from thermostream.llm.eigen import leading_eigenvectors
from thermostream.llm.scratch import Scratch

# Vectors are fitted on a grid of whole numbers, so that sums over them are exact.
STEPS_PER_UNIT = 64
GRID_ORIGIN = 1_000_000
LARGEST_ENTRY = float(1 << 45)
OUTPUT = "vec_id long, component int, n long, deviation long, whitened double, explained double"


def on_grid(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``point``, the vector in grid steps, of every vector that has only finite entries."""
    usable = F.forall("embedding", lambda entry: entry.isNotNull() & (F.abs(entry) < LARGEST_ENTRY))
    return vectors.where(usable & (F.size("embedding") > 0)).select(
        "vec_id",
        F.transform("embedding", lambda entry: F.floor(entry.cast("double") * STEPS_PER_UNIT) + GRID_ORIGIN).alias("point"),
    )


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def covariance(rows: DataFrame, count: int, mean: np.ndarray) -> np.ndarray:
    """Covariance (divisor ``count``) of a frame's only column, an array.

    Tasks centre and multiply their own rows.  Their matrices are added row by row in as many groups
    as there are dimensions; only the sum comes to the driver.
    """

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(mean), len(mean)))
        for batch in batches:
            centred = _matrix(batch.column(0)) - mean
            total += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(range(len(mean)), pa.int32()), pa.array(list(total))], ["row", "sums"])

    def add(parts: pa.Table) -> pa.Table:
        total = _matrix(parts["sums"].combine_chunks()).sum(axis=0)
        return pa.table({"row": parts["row"][:1], "sums": [total]})

    schema = "row int, sums array<double>"
    parts = rows.mapInArrow(multiply, schema).groupBy("row").applyInArrow(add, schema)
    return np.array([row.sums for row in sorted(parts.collect())]) / count


def _project(projection: np.ndarray, mean: np.ndarray, finish: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield finish(batch, (_matrix(batch.column(batch.num_columns - 1)) - mean) @ projection)

    return run


def _one_column(_: pa.RecordBatch, whitened: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(whitened))], ["whitened"])


def _component_rows(count: int, sums: list[int], explained: np.ndarray):
    """Turns a batch of points and their whitened values into one row per component."""
    whole = np.array([total // count for total in sums])
    rest = np.array([total % count for total in sums])

    def finish(batch: pa.RecordBatch, whitened: np.ndarray) -> pa.RecordBatch:
        rows, components = whitened.shape
        apart = _matrix(batch.column(1)) - whole
        with np.errstate(over="ignore"):
            deviation = ((count * apart - rest) ** 2).sum(axis=1)
        too_large = ((float(count) * apart - rest) ** 2).sum(axis=1) > 9.2e18
        return pa.RecordBatch.from_arrays(
            [
                batch.column(0).take(pa.array(np.repeat(np.arange(rows), components))),
                pa.array(np.tile(np.arange(1, components + 1, dtype=np.int32), rows)),
                pa.array(np.full(rows * components, count)),
                pa.array(np.repeat(deviation, components), mask=np.repeat(too_large, components)),
                pa.array(whitened.ravel()),
                pa.array(np.tile(explained, rows)),
            ],
            ["vec_id", "component", "n", "deviation", "whitened", "explained"],
        )

    return finish


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """Whitened components of every vector, fitted on each distinct vector once.

    Args:
        vectors: has ``vec_id`` and ``embedding`` (array of numbers); other columns are ignored.
        components: at most so many, and none without spread.

    Vectors that are null, empty, or hold null, non-finite or enormous entries (2**45 and more) are left
    out, as are those of another length than most (of equally common lengths, the greatest stays).
    Repeated rows are returned each.  Without a usable vector, or if all are equal, there are no rows.

    Returns one row per vector and component: ``vec_id``, ``component`` (from 1, by falling spread),
    ``n`` (distinct vectors), ``deviation`` (sum of squares of n times the vector's distance from the
    mean, in grid steps; null if it exceeds a long), ``whitened``, ``explained`` (the component's share
    of all variance) and ``identity_error`` (largest difference between the covariance of the
    whitened distinct vectors and the identity matrix).
    """
    spark = vectors.sparkSession
    points = on_grid(vectors)
    lengths = points.groupBy(F.size("point").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    nothing = spark.createDataFrame([], OUTPUT + ", identity_error double")
    if lengths is None:
        return nothing
    points = points.where(F.size("point") == lengths.length)
    distinct = Scratch(spark, "whitening").keep(points.select("point").distinct())
    totals = distinct.select(F.posexplode("point")).groupBy("pos").agg(F.sum("col").alias("sum"), F.count("*").alias("n"))
    totals = sorted(totals.collect())
    count, sums = totals[0].n, [row.sum for row in totals]
    mean = np.array([total / count for total in sums])

    spread = covariance(distinct, count, mean)
    values, directions = leading_eigenvectors(spread, min(components, len(mean)))
    kept = values > max(np.trace(spread), 0) * len(mean) * np.finfo(float).eps
    if not kept.any():
        return nothing
    projection = directions[:, kept] / np.sqrt(values[kept])
    whitened = distinct.mapInArrow(_project(projection, mean, _one_column), "whitened array<double>")
    error = np.abs(covariance(whitened, count, np.zeros(kept.sum())) - np.eye(kept.sum())).max()
    finish = _component_rows(count, sums, values[kept] / np.trace(spread))
    return points.mapInArrow(_project(projection, mean, finish), OUTPUT).withColumn("identity_error", F.lit(float(error)))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 16 strongest whitened components of all embeddings, for search and clustering."""
    return whiten(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
