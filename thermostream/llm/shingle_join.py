"""Similarity join of texts on their sets of word shingles.

Finds the groups of texts that are connected by pairs with a Jaccard similarity at or above a
threshold, over whole texts and without losing a pair.  The upper levels of a signature tree
are laid out by Spark, the lower ones inside tasks:

* A set's first level is its size class; similar sets lie in the same class or in neighbouring
  ones.  Two similar sets differ in at most d items, so when the items are dealt to more than d
  parts, at least one part is equal in both.  The second level is such a part.  Each set is
  below one node for every part, and each node names its smallest set as its leader.
* Sketches, a bit for each item or so, tell which members can't be similar to any other of
  their leader's; their texts aren't fetched.
* The members that share a leader are compared by a signature tree (see ``signature_tree``).
  A leader with many members has them dealt to several trees, each with the leader in it.
  Members that the leader's group did not reach are then compared with all others, block by block.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from thermostream.llm.components import connected_components
from thermostream.llm.scratch import Scratch, frugal
from thermostream.llm.signature_tree import SignatureTree, Threshold
from thermostream.llm.words import mix, shingles, word_hashes

TREE_MEMBERS = 64
BLOCK_MEMBERS = 512
LEVEL_SEEDS = 8
KEY_PORTIONS = 3
SKETCH_BLOCK = 4096
SKETCHES_TOGETHER = 20_000


@lru_cache
def size_classes(threshold: Threshold, bits: int) -> list[int]:
    """The smallest size of each class below 2**bits; a similar set is at most one class away."""
    begins = [1]
    while begins[-1] < 1 << bits:
        begins.append(threshold.largest_partner(begins[-1]) + 1)
    return begins


def part_keys(items: np.ndarray, threshold: Threshold) -> np.ndarray:
    """Keys of the tree nodes that hold a set: two different similar sets share at least one.

    A level joins a size class with the next larger one.  It has more parts than two similar
    sets of these classes can differ in, plus some spare ones, since a part that is empty in
    both sets proves nothing.  Where a set has more empty parts than are spare, its items are
    dealt anew, for both sets alike; should this never end well, its empty parts count too.
    """
    begins = size_classes(threshold, len(items).bit_length() + 1)
    own = bisect_right(begins, len(items)) - 1
    keys = []
    for level in (own - 1, own):
        if level < 0:
            continue
        largest = begins[level + 1] - 1
        differences = threshold.most_differences(largest + threshold.largest_partner(largest))
        if not differences:
            continue
        spare = 2 + differences // 16
        parts = np.uint64(differences + 1 + spare)
        for seed in range(LEVEL_SEEDS):
            dealt = np.sort(mix(items + np.uint64(seed))) if seed else items
            part = ((dealt >> np.uint64(32)) * parts) >> np.uint64(32)
            first = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
            salt = np.uint64(level * LEVEL_SEEDS + seed) << np.uint64(32)
            keys.append(mix(np.add.reduceat(mix(dealt), first) ^ mix(part[first] + salt)))
            if int(parts) - len(first) <= spare:
                break
        else:
            empty = np.setdiff1d(np.arange(parts, dtype=np.uint64), part)
            keys.append(mix(empty + salt))
    return np.unique(np.concatenate(keys)) if keys else np.empty(0, dtype=np.uint64)


def set_id(items: np.ndarray) -> int:
    """A signed 64-bit digest of a set; equal sets have equal ones."""
    return int(mix(np.add.reduce(mix(items), keepdims=True) + np.uint64(len(items))).view(np.int64)[0])


def sketch(items: np.ndarray) -> np.ndarray:
    """Whether an odd number of items falls on each bit; there are as many bits as items, or up to twice as many.

    Sets differ in at least as many items as their sketches differ in bits.
    """
    bits = 1 << max(6, (len(items) - 1).bit_length())
    places = (items & np.uint64(bits - 1)).astype(np.int64)
    return np.packbits((np.bincount(places, minlength=bits) & 1).astype(bool)).view(np.uint64)


def maybe_similar(sizes: np.ndarray, sketches: list[np.ndarray], threshold: Threshold) -> np.ndarray:
    """For each set, whether its sketch allows that another of the sets is similar to it."""
    lengths = np.array([len(each) for each in sketches])
    found = np.zeros(len(sizes), dtype=bool)
    for length in np.unique(lengths):
        own, others = np.flatnonzero(lengths == length), np.flatnonzero(lengths >= length)
        # Longer sketches are folded: what fell on bits that become one is added up.
        folded = np.stack([np.bitwise_xor.reduce(sketches[place].reshape(-1, length), axis=0) for place in others])
        for place in own:
            differences = np.bitwise_count(folded ^ sketches[place]).sum(axis=1, dtype=np.int64)
            similar = others[(differences <= threshold.most_differences(sizes[place] + sizes[others])) & (others != place)]
            found[similar] = True
            found[place] |= len(similar) > 0
    return found


def _describe(width: int, percent: int, portion: int):
    threshold = Threshold(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Size, digest and sketch of each text's set, and a portion of its keys; of equal sets, a task gives one keys."""
        seen: set[int] = set()
        for batch in batches:
            ids, sizes, sketches, keys = [], [], [], []
            for doc_id, words in zip(batch.column(0), word_hashes(batch.column(1).to_pylist())):
                items = shingles(words, width)
                ids.append(set_id(items) if len(items) and doc_id.is_valid else None)
                sizes.append(len(items))
                new = ids[-1] is not None and ids[-1] not in seen
                sketches.append(sketch(items).tobytes() if new else None)
                own = part_keys(items, threshold) if new else None
                keys.append(own[own % np.uint64(KEY_PORTIONS) == portion].view(np.int64) if new else None)
                seen.add(ids[-1])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), pa.array(sketches, pa.binary()),
                 pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_id", "sketch", "keys"],
            )

    return run


def _leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by key and set: (leader, member) for every set but the first of its key."""
    last_key = leader = last = None
    for batch in batches:
        keys, sets = (batch.column(place).to_numpy(zero_copy_only=False) for place in (0, 1))
        if not len(keys):
            continue
        begins = np.concatenate([[keys[0] != last_key], keys[1:] != keys[:-1]])
        first = np.maximum.accumulate(np.where(begins, np.arange(len(keys)), -1))
        leaders = np.where(first >= 0, sets[first], leader if leader is not None else 0)
        found = (leaders != sets) & ~begins
        last_key, leader = keys[-1], leaders[-1]
        pairs = np.unique(np.stack([leaders[found], sets[found]], axis=1), axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["leader", "member"])


def _worth_comparing(percent: int):
    threshold = Threshold(percent)

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        """For each group or pair of blocks, the members that another one there may be similar to."""
        rows = rows.sort_values(["leader", "x", "y"], ignore_index=True)
        sizes = rows["n_shingles"].to_numpy()
        sketches = [np.frombuffer(each, np.uint64) for each in rows["sketch"]]
        begins = np.flatnonzero(~rows.duplicated(["leader", "x", "y"]).to_numpy())
        left = np.zeros(len(rows), dtype=bool)
        for begin, end in zip(begins, [*begins[1:], len(rows)]):
            left[begin:end] = maybe_similar(sizes[begin:end], sketches[begin:end], threshold)
        return rows.loc[left, ["leader", "member"]]

    return run


def _set_texts(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A text for each set.  Texts compress, the hashes of their shingles don't."""
        for batch in batches:
            texts = batch.column(0).to_pylist()
            sets = [shingles(words, width) for words in word_hashes(texts)]
            found = {set_id(items): text for items, text in zip(sets, texts) if len(items)}
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(found), pa.int64()), pa.array(list(found.values()), pa.string())], ["member", "items"]
            )

    return run


def _compare(width: int, percent: int):
    threshold = Threshold(percent)

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        """Links of one tree; members outside the leader's group come as rows without ``b``."""
        rows = rows.drop_duplicates("member")
        members = rows["member"].tolist()
        sets = [shingles(words, width) for words in word_hashes(rows["items"].tolist())]
        first = members.index(key[0]) if key[0] in members else 0
        links, group = SignatureTree(sets, threshold).spanning_links(first)
        trees = rows["trees"].iat[0]
        found = [(key[0], trees, members[a], members[b]) for a, b in links]
        if trees > 1:
            found += [(key[0], trees, members[place], None) for place, each in enumerate(group) if each != group[first]]
        out = pd.DataFrame(found, columns=["leader", "trees", "a", "b"], dtype=object)
        return out.astype({"leader": "int64", "trees": "int32", "a": "int64", "b": "Int64"})

    return run


def _compare_blocks(width: int, percent: int):
    threshold = Threshold(percent)

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        """Links between the members of two blocks."""
        rows = rows.drop_duplicates(["member", "apart"])
        sets = [shingles(words, width) for words in word_hashes(rows["items"].tolist())]
        links, _ = SignatureTree(sets, threshold).spanning_links(side=rows["apart"].to_numpy())
        members = rows["member"].to_numpy()
        return pd.DataFrame({"a": members[[a for a, _ in links]], "b": members[[b for _, b in links]]}, dtype="int64")

    return run


def _comparable(members: DataFrame, described: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """``members`` without the sets that no other set of their group can be similar to.

    The smallest set left in a group becomes its leader.  Large groups are dealt to blocks, and each
    pair of blocks is looked at.
    """
    sketches = described.where("sketch is not null").select(F.col("set_id").alias("member"), "n_shingles", "sketch")
    blocks = members.groupBy("leader").agg(F.expr(f"count(*) div {SKETCH_BLOCK}").alias("last"))
    own, other = F.expr("pmod(xxhash64(member), last + 1)"), F.explode(F.expr("sequence(0, last)"))
    rows = (
        members.unionByName(blocks.select("leader", F.col("leader").alias("member")))
        .join(blocks, "leader")
        .join(sketches.dropDuplicates(["member"]), "member")
        .select("leader", "member", "n_shingles", "sketch", own.alias("own"), other.alias("other"))
        .select("leader", "member", "n_shingles", "sketch", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"))
    )
    parts = F.lit(members.count() // SKETCHES_TOGETHER + 1)
    part = F.pmod(F.xxhash64("leader", "x", "y"), parts)
    left = scratch.keep(rows.groupBy(part).applyInPandas(_worth_comparing(percent), "leader long, member long").distinct())
    first = left.groupBy("leader").agg(F.min("member").alias("first"))
    found = scratch.keep(
        left.join(first, "leader").where("member <> first").select(F.col("first").alias("leader"), "member").distinct()
    )
    scratch.drop(left)
    return found


def _widest_groups(members: DataFrame) -> DataFrame:
    """``members`` without the groups that lie in a smaller leader's group, leader included.

    A group of one tree has all its pairs compared, so what lies in it needn't be compared again.
    Only groups of one tree fit into one.
    """
    above = members.groupBy(F.col("member").alias("leader")).agg(F.min("leader").alias("above"))
    whole = members.groupBy("leader").count().where(f"count < {TREE_MEMBERS}")
    small = members.join(whole, "leader", "left_semi")
    there = small.select(F.col("leader").alias("above"), "member", F.lit(True).alias("there"))
    inside = (
        small.join(above, "leader")
        .join(there, ["above", "member"], "left")
        .groupBy("leader")
        .agg(F.count("*").alias("all"), F.count("there").alias("covered"))
        .where("all = covered")
    )
    return members.join(inside, "leader", "left_anti")


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``docs``: its shingle count and its group of similar texts.

    Args:
        docs: has ``doc_id`` (long) and ``text``; other columns are ignored.
        width: words in a shingle.  A shorter text is one shingle of all its words.
        percent: similarity, in percent, from which two texts are linked.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` among all
    texts that links lead to, itself included.  Null texts and texts without words have no
    shingles and are linked with nothing.  Repeated rows are linked with each other; an empty
    table gives an empty one.  Rows with a null ``doc_id`` are linked with nothing and get a null group.
    """
    scratch = Scratch(docs.sparkSession, "shingle-join")
    # Keys take more room than the texts, so only a portion of them is made, stored and shuffled at a time.
    led = []
    for portion in range(KEY_PORTIONS):
        keyed = scratch.keep(
            docs.select("doc_id", "text").mapInArrow(
                frugal(_describe(width, percent, portion)),
                "doc_id long, n_shingles long, set_id long, sketch binary, keys array<long>",
            )
        )
        led.append(
            scratch.keep(
                keyed.select(F.explode("keys").alias("key"), "set_id")
                .repartition("key")
                .sortWithinPartitions("key", "set_id")
                .mapInArrow(frugal(_leaders), "leader long, member long")
                .distinct()
            )
        )
        if not portion:
            described = scratch.keep(keyed.drop("keys"))
        scratch.drop(keyed)
    led_by = scratch.keep(reduce(DataFrame.unionByName, led).distinct())
    comparable = _comparable(led_by, described, percent, scratch)
    members = scratch.keep(_widest_groups(comparable))
    scratch.drop(led_by, comparable, *led)
    counts = scratch.keep(
        members.groupBy("leader").agg(F.ceil((F.count("*") + 1) / F.lit(TREE_MEMBERS)).cast("int").alias("trees"))
    )
    dealt = members.join(counts, "leader").select(
        "leader", "member", "trees", F.expr("cast(pmod(xxhash64(member), trees) as int)").alias("tree")
    )
    leaders = counts.select("leader", F.col("leader").alias("member"), "trees", F.expr("explode(sequence(0, trees - 1))").alias("tree"))
    # Stored, so that Spark knows how small it is, and leaves the texts in place while it can.
    dealt = scratch.keep(dealt.unionByName(leaders))

    wanted = members.select("member").unionByName(counts.select(F.col("leader").alias("member"))).distinct()
    texts = scratch.keep(
        described.select("doc_id", F.col("set_id").alias("member"))
        .join(wanted, "member")
        .groupBy("member")
        .agg(F.min("doc_id").alias("doc_id"))
        .select("doc_id")
        .distinct()
    )
    sets = scratch.keep(
        docs.select("doc_id", "text")
        .join(texts, "doc_id")
        .select("text")
        .mapInArrow(frugal(_set_texts(width)), "member long, items string")
    )

    found = scratch.keep(
        dealt.join(sets, "member")
        .groupBy("leader", "tree")
        .applyInPandas(_compare(width, percent), "leader long, trees int, a long, b long")
    )
    links = found.where("b is not null").select("a", "b")
    apart = found.where("b is null").select("leader", "trees", F.col("a").alias("member")).distinct()
    if not apart.isEmpty():
        blocks = F.expr(f"sequence(0, trees * {TREE_MEMBERS} div {BLOCK_MEMBERS})")
        own = F.expr(f"cast(pmod(xxhash64(member), trees * {TREE_MEMBERS} div {BLOCK_MEMBERS} + 1) as int)")
        left = apart.select("leader", "member", F.lit(True).alias("apart"), own.alias("x"), F.explode(blocks).alias("y"))
        right = dealt.where("leader <> member").join(apart.select("leader").distinct(), "leader", "left_semi").select(
            "leader", "member", F.lit(False).alias("apart"), F.explode(blocks).alias("x"), own.alias("y")
        )
        across = left.unionByName(right).join(sets, "member").groupBy("leader", "x", "y")
        links = links.unionByName(across.applyInPandas(_compare_blocks(width, percent), "a long, b long"))
    roots = connected_components(links, scratch)
    placed = scratch.keep(
        described.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("root", "set_id").alias("root"))
    )
    named = scratch.keep(placed.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id")))
    scratch.drop(described, members, counts, dealt, texts, sets, found, roots)
    return placed.join(named, "root", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def linked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their distinct 4-word shingles."""
    return similar_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"), width=4, percent=85)
