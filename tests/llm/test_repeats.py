import random

import pytest

from thermostream.llm import repeats
from thermostream.llm.repeats import readable, remove_repeats
from thermostream.llm.scratch import Scratch


def plain_cut(rows, length=50):
    seen, out = {}, {}
    for doc_id, text in rows:
        data = (text or "").encode()
        for n in range(len(data) - length + 1):
            seen[data[n : n + length]] = min(doc_id, seen.get(data[n : n + length], doc_id))
    for doc_id, text in rows:
        data = (text or "").encode()
        removed = bytearray(len(data))
        for n in range(len(data) - length + 1):
            if seen[data[n : n + length]] < doc_id:
                removed[n : n + length] = b"\1" * length
        spans = bytes(removed).decode().replace("\0", " ").split()
        kept = bytes(byte for byte, gone in zip(data, removed) if not gone)
        out[doc_id] = (len(data), sum(removed), len(spans), kept)
    return out


def corpus(prose):
    chance = random.Random(1)
    texts = [prose(chance.choice([3, 40, 200]), n) for n in range(60)]
    for n in range(90):
        text = chance.choice(texts[:60])
        cut = chance.randrange(len(text) + 1)
        texts.append(prose(chance.randrange(20), 100 + n) + text[cut : cut + chance.choice([48, 49, 50, 51, 300])] + prose(9, n))
    passage = "Übergrößen für alle Gäste, 常に新しい文字, äöü ÄÖÜ – и ещё немного текста"
    texts += [prose(n, n) + passage + prose(5, -n) for n in range(30)]
    texts += ["a" * 49, "a" * 50, "a" * 51, "a" * 5000, "ab" * 300, "b" + "ab" * 40, None, "", texts[3], texts[3], texts[70]]
    ids = random.Random(2).sample(range(-50, 5000), len(texts))
    return list(zip(ids, texts))


@pytest.mark.parametrize("common", [20_000, 3])
def test_cuts_match_every_string(spark, prose, monkeypatch, common):
    monkeypatch.setattr(repeats, "COMMON_NAME", common)
    rows = corpus(prose)
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], "doc_id long, text string, kept string, place int")
    out = remove_repeats(docs.repartition(3))
    assert out.columns == ["doc_id", "text", "place", "n_bytes", "n_removed", "n_spans", "kept"]
    found = {row.doc_id: (row.n_bytes, row.n_removed, row.n_spans, bytes(row.kept)) for row in out.collect()}
    assert found == plain_cut(rows)
    assert out.where(readable("kept").isNull()).count() == 0


def test_repeated_and_unnamed_rows(spark, prose):
    text = prose(40, 1)
    rows = [(5, text), (5, text), (None, text), (9, text + "!"), (9, text)]
    out = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((row.doc_id or 0, row.n_removed) for row in out) == [(0, 0), (5, 0), (5, 0), (9, len(text)), (9, len(text))]
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_texts_are_shuffled_in_portions(spark, prose, monkeypatch):
    passage = prose(40, 1)
    rows = [(n, f"{prose(9, n)} {passage} {n}") for n in range(60)]
    found, keep = [], Scratch.keep

    def counted(self, frame):
        table = keep(self, frame)
        if "around" in table.columns:
            found.append(table.select("doc_id").distinct().count())
        return table

    monkeypatch.setattr(Scratch, "keep", counted)
    out = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    assert out.where("n_removed > 0").count() == 59
    assert sum(found) == 60 and max(found) < 45
