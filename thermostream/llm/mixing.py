"""Mixes the sources of a corpus in given proportions, counted in words.

Every source gets a budget.  Whole copies of the source fill it as far as they can; for the rest
a subset of its documents is chosen whose words add up to what is missing: an even share of each
length first, then a bounded-knapsack search over the lengths that are left.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from thermostream.llm.scratch import Scratch

WEIGHTS = (5.0, 2.0, 1.0)
MOST_COPIES = 3
KNAPSACK_WORDS = 1 << 16
# So many of the shortest lengths keep so many documents free for the search.
FINE_LENGTHS = 16
RANKED_TOGETHER = 4096
SEED = 11


def word_count(text: Column) -> Column:
    """Runs of characters other than space and U+0009 to U+000D; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: Sequence[int], weights: Sequence[float], most: int = MOST_COPIES) -> list[float]:
    """Shares of the sum of all sizes by weight, none above ``most`` times its size."""
    size, weight = np.array(sizes, dtype=float), np.array(weights, dtype=float)
    target, full, left = np.zeros(len(size)), size == 0, size.sum()
    while not full.all():
        target[~full] = left * weight[~full] / weight[~full].sum()
        above = ~full & (target > most * size)
        if not above.any():
            break
        target[above] = most * size[above]
        full |= above
        left = size.sum() - target[full].sum()
    return target.tolist()


def fit_lengths(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their lengths add up to about ``budget``."""
    total = int((lengths * counts).sum())
    if budget >= total:
        return counts.copy()
    taken = (counts * (budget / total)).astype(np.int64)
    longest_first = np.argsort(-lengths, kind="stable")
    fine = longest_first[-FINE_LENGTHS:]
    taken[fine] = np.maximum(taken[fine] - FINE_LENGTHS, 0)
    left = budget - int((lengths * taken).sum())
    for place in longest_first:
        if lengths[place] and left > KNAPSACK_WORDS // 2:
            more = min(int(counts[place] - taken[place]), (left - KNAPSACK_WORDS // 2) // int(lengths[place]))
            taken[place] += more
            left -= more * int(lengths[place])
    reached_by = np.full(min(left, 8 * KNAPSACK_WORDS) + 1, -1)
    bundles: list[tuple[int, int]] = []
    reached = np.zeros(len(reached_by), dtype=bool)
    reached[0] = True
    for place in longest_first:
        free, size = int(counts[place] - taken[place]), 1
        while free and lengths[place] and not reached[-1]:
            size = min(size, free)
            step = size * int(lengths[place])
            if step >= len(reached):
                break
            new = np.flatnonzero(reached[:-step] & ~reached[step:]) + step
            reached_by[new] = len(bundles)
            reached[new] = True
            bundles.append((place, size))
            free, size = free - size, size * 2
    at = int(np.flatnonzero(reached)[-1])
    while at:
        place, size = bundles[reached_by[at]]
        taken[place] += size
        at -= size * int(lengths[place])
    return taken


def _fit_source(rows: pd.DataFrame) -> pd.DataFrame:
    taken = fit_lengths(rows["length"].to_numpy(), rows["documents"].to_numpy(), int(rows["rest"].iat[0]))
    return rows[["source_no", "length", "documents"]].assign(taken=taken)


def choose_copies(
    sized: DataFrame, scratch: Scratch, weights: Sequence[float] = WEIGHTS, seed: int = SEED
) -> DataFrame:
    """How often the mix takes each document.

    Args:
        sized: has ``doc_id``, ``source`` and ``size``.
        weights: given to the sources in code point order, null last, over and over.
        seed: picks the documents among those of equal length.

    Returns one row per distinct (``doc_id``, ``source``, ``size``) with ``source_size``, ``target``
    and ``copies`` (0 to 3).  Repeated rows stand and fall together.  The same rows give the same
    choice.  Sources without words have target 0 and no copies.  Only one row per source passes
    through the driver.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("size")).collect()
    totals = sorted(totals, key=lambda row: (row.source is None, (row.source or "").encode()))
    targets = source_targets([row["size"] for row in totals], [weights[n % len(weights)] for n in range(len(totals))])
    sources = []
    for number, (row, target) in enumerate(zip(totals, targets)):
        whole = int(target // row["size"]) if row["size"] else 0
        rest = round(target - whole * row["size"])
        sources.append((number, row.source, row["size"], target, whole, rest))
    sources = sized.sparkSession.createDataFrame(
        sources, "source_no int, named string, source_size long, target double, whole int, rest long"
    )
    units = scratch.keep(
        sized.groupBy("doc_id", "source", "size")
        .agg((F.count("*") * F.col("size")).alias("length"))
        .join(sources, F.col("source").eqNullSafe(F.col("named")))
        .drop("named")
    )
    lengths = units.groupBy("source_no", "length").agg(F.count("*").alias("documents"), F.max("rest").alias("rest"))
    quotas = scratch.keep(
        lengths.groupBy("source_no").applyInPandas(_fit_source, "source_no int, length long, documents long, taken long")
    )
    place = F.xxhash64("doc_id", F.lit(seed))
    ranked = (
        units.join(quotas, ["source_no", "length"])
        .withColumn("place", place)
        .withColumn("part", F.expr(f"cast(pmod(place, documents div {RANKED_TOGETHER} + 1) as int)"))
    )
    group = ["source_no", "length"]
    earlier = scratch.keep(
        ranked.where(F.col("documents") >= RANKED_TOGETHER)
        .groupBy(*group, "part")
        .count()
        .withColumn(
            "earlier",
            F.sum("count").over(Window.partitionBy(*group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)),
        )
        .drop("count")
    )
    order = Window.partitionBy(*group, "part").orderBy("place", "doc_id", "size")
    extra = F.row_number().over(order) + F.coalesce("earlier", F.lit(0)) <= F.col("taken")
    return ranked.join(earlier, [*group, "part"], "left").select(
        "doc_id", "source", "size", "source_size", "target", (F.col("whole") + extra.cast("int")).alias("copies")
    )


def _same_document(left: DataFrame, right: DataFrame) -> Column:
    return (
        left["doc_id"].eqNullSafe(right["doc_id"])
        & left["source"].eqNullSafe(right["source"])
        & left["size"].eqNullSafe(right["size"])
    )


def mix_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, seed: int = SEED) -> DataFrame:
    """``docs`` with every row repeated as often as the mix takes it; see ``choose_copies``.

    Null and empty texts have size 0, change no share, and go with the whole copies of their source.
    """
    scratch = Scratch(docs.sparkSession, "mix")
    counted = docs.withColumn("__words", word_count(F.col("text")))
    sized = scratch.keep(counted.select("doc_id", "source", F.col("__words").alias("size")))
    choice = scratch.keep(choose_copies(sized, scratch, weights, seed).where("copies > 0"))
    choice = choice.select(*[F.col(name).alias(f"__{name}") for name in ("doc_id", "source", "size", "copies")])
    same = [F.col(name).eqNullSafe(F.col(f"__{name}")) for name in ("doc_id", "source")]
    taken = counted.join(choice, [*same, F.col("__words") == F.col("__size")])
    return taken.withColumn("__copy", F.explode(F.sequence(F.lit(1), "__copies"))).select(*docs.columns)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words the training mix takes from each document, for a mix of the size of the corpus."""
    scratch = Scratch(spark, "mix")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    sized = scratch.keep(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    choice = scratch.keep(choose_copies(sized, scratch))
    return sized.join(choice, _same_document(sized, choice)).select(
        sized["doc_id"], sized["size"], "source_size", "target", (sized["size"] * F.col("copies")).alias("taken")
    )
