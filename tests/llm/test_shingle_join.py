import random
import re
import tracemalloc

import numpy as np
import pytest

from thermostream.llm.components import connected_components
from thermostream.llm.scratch import Scratch
from thermostream.llm.shingle_join import maybe_similar, part_keys, similar_groups, sketch
from thermostream.llm.signature_tree import SignatureTree, Threshold
from thermostream.llm.words import shingles, word_hashes


def shingle_set(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def brute_groups(rows, width, percent):
    sets = {doc_id: shingle_set(text, width) for doc_id, text in rows}
    group = {doc_id: doc_id for doc_id in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    if group[b] < group[a]:
                        group[a], changed = group[b], True
    return {(doc_id, len(sets[doc_id]), group[doc_id]) for doc_id in sets}


def edited(text, share, seed):
    chance = random.Random(seed)
    return " ".join("new%d" % chance.randrange(10**6) if chance.random() < share else word for word in text.split(" "))


@pytest.mark.parametrize("width, percent", [(4, 85), (5, 80)])
def test_groups_match_all_pairs(spark, prose, width, percent):
    texts = [prose(n, n) for n in (1, 2, 3, 5, 8, 13, 30, 90, 400)]
    texts += [edited(texts[6 + n % 3], n / 1500, n) for n in range(60)]
    texts += [prose(60, 500) + " " + prose(20, 600 + n) for n in range(30)]
    texts += ["", None, " \t\n", "ONE two THREE", "one TWO three", "a b c\u0085d e f g", "x" * 9000, "x " * 5000]
    rows = list(enumerate(texts))
    random.Random(3).shuffle(rows)
    out = similar_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), width, percent)
    assert {tuple(row) for row in out.collect()} == brute_groups(rows, width, percent)


def test_large_group_is_dealt_to_several_trees(spark, prose):
    base = prose(120, 1)
    chain = [edited(base, 0.01, n) for n in range(150)]
    chain += [" ".join(base.split()[n:] + prose(n, 2).split()) for n in range(0, 60, 4)]
    rows = list(enumerate(chain))
    out = similar_groups(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85)
    assert {tuple(row) for row in out.collect()} == brute_groups(rows, 4, 85)


def test_sets_are_compared_in_one_group_where_it_holds_them_all(spark, prose, monkeypatch):
    rows = [(n, edited(prose(300, 1), 0.01, n)) for n in range(20)]
    kept, keep = [], Scratch.keep
    monkeypatch.setattr(Scratch, "keep", lambda self, frame: kept.append(keep(self, frame)) or kept[-1])
    dropped, drop = [], Scratch.drop
    monkeypatch.setattr(Scratch, "drop", lambda self, *tables: dropped.append((len(kept), tables)) or drop(self, *tables))
    sizes = []
    monkeypatch.setattr("thermostream.llm.shingle_join.connected_components", lambda links, scratch: sizes.append(
        [table.count() for table in kept if table.columns == ["leader", "trees"]]) or connected_components(links, scratch))
    out = similar_groups(spark.createDataFrame(rows, "doc_id long, text string"), 4, 80)
    assert {row.component_id for row in out.collect()} == {0}
    assert sizes == [[1]]
    keyed = next(table for table in kept if "keys" in table.columns)
    items = next(place for place, table in enumerate(kept) if "items" in table.columns)
    assert any(when <= items for when, tables in dropped if any(table is keyed for table in tables))


def test_compared_sets_take_no_more_room_than_their_texts(spark, prose, monkeypatch):
    rows = [(n, edited(prose(300, n % 4), 0.01, n)) for n in range(20)]
    sizes, keep = [], Scratch.keep

    def measured(self, frame):
        table = keep(self, frame)
        if "items" in table.columns:
            sizes.append(table.selectExpr("sum(octet_length(items))").first()[0])
        return table

    monkeypatch.setattr(Scratch, "keep", measured)
    out = similar_groups(spark.createDataFrame(rows, "doc_id long, text string"), 4, 80)
    assert {row.component_id for row in out.collect()} == {0, 1, 2, 3}
    assert 0 < sum(sizes) <= sum(len(text) for _, text in rows)


def test_texts_that_only_share_a_passage_are_not_fetched(spark, prose, monkeypatch):
    passage = prose(60, 1)
    texts = [passage + " " + prose(90, 100 + n) for n in range(150)]
    texts += [texts[n] + " end" for n in range(3)]
    kept, keep = {}, Scratch.keep

    def measured(self, frame):
        table = keep(self, frame)
        for column in {"items", "keys"} & set(table.columns):
            size = "size(keys)" if column == "keys" else "1"
            kept.setdefault(column, []).append(table.where(f"{column} is not null").selectExpr(f"sum({size})").first()[0])
        return table

    monkeypatch.setattr(Scratch, "keep", measured)
    monkeypatch.setattr("thermostream.llm.shingle_join.SKETCH_BLOCK", 40)
    rows = list(enumerate(texts))
    out = similar_groups(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85)
    assert {tuple(row) for row in out.collect()} == brute_groups(rows, 4, 85)
    assert kept["items"] == [6]
    assert max(kept["keys"]) < 0.4 * sum(kept["keys"])


def test_sketches_rule_out_no_similar_set():
    chance, threshold = np.random.default_rng(7), Threshold(80)
    for size in [1, 5, 63, 64, 65, 70, 300, 513, 2000]:
        items = np.unique(chance.integers(0, 1 << 63, size, dtype=np.uint64))
        smaller = items[: -(-size * 80 // 100)]
        other = np.unique(chance.integers(0, 1 << 63, size, dtype=np.uint64))
        sets = [items, smaller, other]
        found = maybe_similar(np.array([len(each) for each in sets]), [sketch(each) for each in sets], threshold)
        assert found[:2].all()
        assert size < 63 or not found[2]


def test_similar_sets_share_a_part():
    chance, threshold = np.random.default_rng(5), Threshold(85)
    for size in [7, 8, 9, 13, 40, 41, 250, 3000]:
        for _ in range(40):
            items = chance.integers(0, 1 << 63, size, dtype=np.uint64)
            lost = int(chance.integers(0, threshold.most_differences(2 * size) + 1))
            other = np.concatenate([items[lost:], chance.integers(0, 1 << 63, lost // 2, dtype=np.uint64)])
            if threshold.reached(size - lost, size + len(other)) and lost:
                shared = np.intersect1d(part_keys(np.sort(items), threshold), part_keys(np.sort(other), threshold))
                assert len(shared)


def test_tree_keeps_every_similar_pair(prose):
    texts = [prose(60, n % 7) + " " + prose(n % 5, n) for n in range(70)]
    sets = [shingles(words, 4) for words in word_hashes(texts)]
    threshold = Threshold(85)
    similar = {
        (a, b)
        for a in range(70)
        for b in range(a)
        if threshold.reached(len(np.intersect1d(sets[a], sets[b])), len(sets[a]) + len(sets[b]))
    }
    found = {(max(pair), min(pair)) for pair in SignatureTree(sets, threshold).candidates().tolist()}
    assert similar <= found
    assert len(found) < 70 * 69 / 2


def test_odd_tables(spark):
    schema = "doc_id long, text string, keys string, set_id string"
    assert similar_groups(spark.createDataFrame([], schema)).count() == 0
    rows = [(7, "a b", "k", "s"), (7, "a b", "k", "s"), (None, "a b", None, None), (3, "A B", None, "s"), (4, None, "", "")]
    out = sorted(map(str, similar_groups(spark.createDataFrame(rows, schema)).collect()))
    assert out == sorted(
        f"Row(doc_id={doc}, n_shingles={size}, component_id={group})"
        for doc, size, group in [(7, 1, 3), (7, 1, 3), (None, 1, None), (3, 1, 3), (4, 0, 4)]
    )


def test_memory_of_comparisons_is_bounded():
    chance = np.random.default_rng(6)
    sets = [np.unique(chance.integers(0, 1 << 63, 300, dtype=np.uint64)) for _ in range(1024)]
    sets[5] = sets[700].copy()
    tracemalloc.start()
    links, _ = SignatureTree(sets, Threshold(80)).spanning_links()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [sorted(link) for link in links] == [[5, 700]]
    assert peak < 200 << 20
