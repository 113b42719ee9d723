"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from thermostream.llm.scratch import Scratch


def _attach_lowest(links: DataFrame, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """Each link (node, other) with ``low``: the smallest id among node and its others.

    The minima are stored first, so that a node with very many links is split by the join.
    """
    lowest = scratch.keep(links.groupBy("node").agg(F.least(F.min("other"), "node").alias("low")))
    return links.join(lowest, "node"), lowest


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Component of every node that has a link: columns ``node`` and ``root``.

    ``links`` has two long columns ``a`` and ``b``; order, repeats and loops do not matter.
    ``root`` is the smallest id of the component.  Alternates large-star and small-star
    steps until each node is linked to its root alone; every step moves rows in proportion
    to the links, however long or wide a component is.
    """
    links = scratch.keep(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct()
    )
    before = None
    while True:
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        joined, lowest = _attach_lowest(both, scratch)
        large = scratch.keep(
            joined.where("other > node").select(F.col("other").alias("node"), F.col("low").alias("other")).distinct()
        )
        scratch.drop(lowest)
        joined, lowest = _attach_lowest(large, scratch)
        small = joined.where("other <> low").select(F.col("other").alias("node"), F.col("low").alias("other"))
        after = scratch.keep(
            small.unionByName(lowest.select("node", F.col("low").alias("other"))).distinct()
        )
        scratch.drop(links, large, lowest)
        links = after
        state = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, other))")).first()
        if state == before:
            return links.select("node", F.col("other").alias("root"))
        before = state
