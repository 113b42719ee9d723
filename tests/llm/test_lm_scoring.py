import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from thermostream.llm import lm_scoring
from thermostream.llm.lm_scoring import score_texts
from thermostream.llm.ngram_trie import EliasFano, NgramTrie, quantise
from thermostream.llm.scratch import Scratch


@pytest.mark.parametrize("count, universe", [(1, 5), (300, 310), (5000, 10**12), (3000, 2**62), (64, 64), (0, 9)])
def test_elias_fano_finds_every_value(count, universe):
    chance = np.random.default_rng(count)
    values = np.unique(chance.choice(universe, count, replace=False) if universe < 1000 else chance.integers(0, universe, count))
    coded = EliasFano.encode(values.astype(np.int64), universe)
    assert coded.find(values).tolist() == list(range(len(values)))
    others = np.setdiff1d(np.concatenate([values + 1, values - 1, [0, universe - 1]]), values)
    others = others[(others >= 0) & (others < universe)]
    assert (coded.find(others.astype(np.int64)) == -1).all()


def test_quantised_values_are_close():
    values = np.random.default_rng(1).normal(size=20_000)
    codes, means = quantise(values)
    assert np.abs(means[codes] - values).mean() < 0.02


def test_probabilities_after_each_context_add_up_to_one():
    text = np.array([1, 2, 3, 1, 2, 1, 2, 3, 3, 1, 2, 3, 1, 1, 2, 3, 2], dtype=np.uint64)
    words, counts = np.unique(text, return_counts=True)
    trie = NgramTrie(words, counts, len(text) + 0.5 * (len(words) + 1))
    for _ in range(2):
        keys, counts = np.unique(trie.next_keys(text), return_counts=True)
        trie.add_level(keys[counts > 1], counts[counts > 1])
    for context in ([], [1], [2], [1, 2], [2, 3], [3, 3]):
        sums = sum(10 ** trie.score(np.array([*context, word], dtype=np.uint64))[0][-1] for word in words)
        assert sums == pytest.approx(1 - 0.5 / trie.total, abs=0.03)


def test_ngrams_seen_once_count(spark, prose):
    rows = [(n, prose(50, n), True) for n in range(20)] + [(50, "one rare phrase", True)]
    rows += [(60, "one rare phrase", False), (61, "rare one phrase", False)]
    out = score_texts(spark.createDataFrame(rows, "doc_id long, text string, learn boolean"), F.col("learn"))
    same, other = out.where("doc_id >= 60").orderBy("doc_id").collect()
    assert same.base_score == pytest.approx(other.base_score)
    assert same.score > other.score + 1


def test_scores(spark, prose):
    phrases = [prose(6, n) for n in range(40)]
    texts = [" ".join(phrases[(n * k * k + k) % 40] for k in range(1 + n % 9)) for n in range(240)]
    texts += [None, "", "never seen words", "KA \t ka lo", "ka " * 30_000]
    rows = [(n, text, n % 5 != 1, "x") for n, text in enumerate(texts)] + [(3, texts[3], None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean, score string")
    words = lambda text: ["".join(c.lower() if c.isascii() else c for c in w) for w in (text or "").replace(" ", "_").split()] + [None]
    seen = Counter(word for _, text, learn, _ in rows if learn for word in words(text))
    total = sum(seen.values())
    base = lambda text: sum(math.log10((seen[word] + 0.5) / (total + 0.5 * (len(seen) + 1))) for word in words(text))
    for share in (2e-7, 2e-3):
        out = score_texts(docs, F.col("learn"), smallest_share=share).collect()
        assert len(out) == len(rows)
        for row in out:
            text = texts[row.doc_id]
            assert (row.n_tokens, row.train_tokens) == (len(words(text)), total)
            assert row.n_known == sum(seen[word] > 0 for word in words(text))
            assert row.base_score == pytest.approx(base(text))
            assert row.score <= 0
        held_out = [row for row in out if row.doc_id % 5 == 1 and row.doc_id < 240]
        gain = 0.8 if share < 1e-3 else 1.0
        assert sum(row.score for row in held_out) > gain * sum(row.base_score for row in held_out)
    assert score_texts(docs.limit(0), F.col("learn")).count() == 0
    untrained = score_texts(docs, F.lit(False)).where("doc_id = 242").first()
    assert (untrained.n_known, untrained.train_tokens, untrained.base_score) == (0, 0, 0)


def test_ngrams_are_shuffled_and_stored_once(spark, prose, monkeypatch):
    docs = spark.createDataFrame([(n, prose(50, n)) for n in range(20)], "doc_id long, text string")
    kept, keep = [], Scratch.keep
    monkeypatch.setattr(Scratch, "keep", lambda self, frame: kept.append(frame) or keep(self, frame))
    score_texts(docs, F.lit(True), order=3)
    plans = [frame._jdf.queryExecution().executedPlan().toString() for frame in kept]
    # The words, two longer levels and the scores.
    assert [plan.count("Exchange") for plan in plans] == [1, 1, 1, 0]


def test_tasks_write_ngrams_without_the_driver(spark, prose, monkeypatch):
    docs = spark.createDataFrame([(n, prose(50, n)) for n in range(20)], "doc_id long, text string")
    passed, iterate = [], type(docs).toLocalIterator
    monkeypatch.setattr(type(docs), "toLocalIterator", lambda self: passed.append(self.columns) or iterate(self))
    written = sorted(score_texts(docs, F.lit(True)).collect())
    assert passed == [["size", "words", "counts"]]
    monkeypatch.setattr(lm_scoring, "is_mounted", lambda spark, folder: False)
    assert sorted(score_texts(docs, F.lit(True)).collect()) == written
    assert len(passed) == 4
