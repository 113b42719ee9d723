import random

from pyspark.sql import functions as F

from thermostream.llm.imatch import fingerprints, fit_lexicon, likeness


def test_fingerprints_tell_edits_from_other_texts(spark, prose):
    letters = lambda n: "".join(chr(97 + int(digit)) for digit in str(n))
    topic = lambda n: " ".join(f"topic{letters((n * k + k) % 97)}" for k in range(1, 30))
    texts = [f"{prose(60, n)} {topic(n)}" for n in range(200)]
    docs = spark.createDataFrame([(n, text, "x") for n, text in enumerate(texts)], "doc_id long, text string, term string")
    lexicon = fit_lexicon(docs, 0.01, 0.6)
    rows = [(n, "same", text.upper().replace(" ", " - ")) for n, text in enumerate(texts)]
    rows += [(n, "edit", " ".join(text.split()[:-3]) + " new end") for n, text in enumerate(texts)]
    rows += [(n, "other", texts[n - 1]) for n in range(200)]
    versions = spark.createDataFrame(rows, "doc_id long, kind string, text string")
    own = fingerprints(docs.select("doc_id", "text"), lexicon).withColumnRenamed("fingerprint", "own")
    near = fingerprints(versions, lexicon).join(own, "doc_id").withColumn("near", likeness(F.col("own"), F.col("fingerprint")))
    means = {row.kind: row.near for row in near.groupBy("kind").agg(F.avg("near").alias("near")).collect()}
    assert means["same"] == 1
    assert means["edit"] > 0.7 > 0.3 > means["other"]


def test_edited_copies_of_long_texts(spark):
    names = ["".join(chr(97 + int(digit)) for digit in str(n)) for n in range(10_000, 14_000)]
    write = lambda n, words: " ".join(random.Random(n).sample(names, words))
    docs = spark.createDataFrame([(n, write(n, 100)) for n in range(2_000)], "doc_id long, text string")
    lexicon = fit_lexicon(docs)
    rows = []
    for words in (50, 100, 200, 400, 800, 1_600):
        for n in range(40):
            text = write(-1 - n, words)
            rows += [(words, n, False, text), (words, n, True, " ".join(text.split()[: words // 2]) + " " + write(n, 50))]
    found = fingerprints(spark.createDataFrame(rows, "words long, n long, edited boolean, text string"), lexicon)
    pairs = found.groupBy("words", "n").agg(F.min_by("fingerprint", "edited").alias("a"), F.max_by("fingerprint", "edited").alias("b"))
    near = pairs.groupBy("words").agg(F.sum((likeness(F.col("a"), F.col("b")) > 0).cast("int")).alias("found")).collect()
    assert len(near) == 6 and all(row.found >= 30 for row in near), near


def test_odd_texts(spark):
    rows = [(1, None), (2, ""), (3, "?!"), (4, "?!"), (5, "..."), (5, "a b"), (5, "a b"), (None, "a b"), (6, "a " * 50_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = fingerprints(docs, fit_lexicon(docs)).collect()
    assert len(out) == len(rows)
    by_id = {row.doc_id: row.fingerprint for row in out}
    assert by_id[1] == by_id[2] != by_id[3] == by_id[4]
    assert len({row.fingerprint for row in out if row.doc_id in (5, None)}) == 2
    assert fingerprints(docs.limit(0), fit_lexicon(docs.limit(0))).count() == 0
