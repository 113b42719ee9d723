import random

import pytest

import corpus_pipeline
from corpus_pipeline import STAGES


def test_stages(spark, tmp_path, prose):
    passage = prose(40, 999)
    texts = [prose(random.Random(n).choice([40, 120, 300]), n) for n in range(150)]
    texts += [texts[n] for n in range(20)] + [texts[n] + " end" for n in range(30, 60)]
    texts += [prose(60, 200 + n) + " " + passage for n in range(20)] + [None, "", "!!"]
    rows = [(n, text, "en", f"src{n % 4}", len(text or "")) for n, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    results = []
    for name, stage in STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        results.append(docs)
    language, similar, repeats, mix, packed = results
    assert {frame.columns == ["doc_id", "text", "lang", "source", "n_chars"] for frame in results[:4]} == {True}
    assert {row.doc_id for row in language.collect()} == set(range(220))
    short = {n for n in range(30, 60) if len(texts[n].split()) > 22}
    assert {row.doc_id for row in similar.collect()} == set(range(220)) - set(range(150, 170)) - {n + 140 for n in short}
    assert repeats.where("text like '%" + passage + "%'").count() == 1
    assert repeats.where("n_chars <> char_length(text)").count() == 0
    assert mix.count() > 0 and packed.count() >= mix.count()
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == packed.count()


def test_passages_are_cut_once(spark, prose):
    rows = [(n, prose(40, n % 3), "en", "a", 1) for n in range(6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    cut = corpus_pipeline.cut_repeated_passages(spark, docs, "")
    # One step cuts, one makes text of what is left.
    assert cut._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 2


@pytest.mark.parametrize("texts", [[], ["one two three", "four five six " * 30, None, ""]])
def test_corpus_without_labels_or_documents(spark, tmp_path, texts):
    rows = [(n, text, None, None, None) for n, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {row.doc_id for row in packed} == set(range(len(texts)))
