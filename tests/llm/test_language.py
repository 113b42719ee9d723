import random

from thermostream.llm.language import fit_dictionaries, identify_language

# Made-up languages: each has syllables of its own.
SYLLABLES = {"aa": "ba ke lo mur sti", "bb": "ñe quo zar ilu pfe", "cc": "ша зи ко ле ту"}


def speak(lang, words, seed):
    chance = random.Random(f"{lang}{seed}")
    return " ".join("".join(chance.choices(SYLLABLES[lang].split(), k=chance.randrange(1, 4))) for _ in range(words))


def test_held_out_accuracy(spark):
    schema = "doc_id long, text string, lang string, score string"
    known = [(n, speak(lang, 60, n), lang, "") for n in range(40) for lang in SYLLABLES]
    known += [(900, None, "aa", ""), (901, "?!", "dd", ""), (902, "ba ba", None, "")]
    dictionaries = fit_dictionaries(spark.createDataFrame(known, schema), sample_texts=20)
    assert list(dictionaries) == ["aa", "bb", "cc"]
    new = [(n, speak(lang, 4 + n, -n), lang, "") for n in range(1, 60) for lang in SYLLABLES]
    new += [(200, speak("bb", 30_000, 1).upper() + " 12 !", "bb", ""), (200, speak("aa", 20, 1), "aa", "")]
    out = identify_language(spark.createDataFrame(new, schema), dictionaries)
    assert out.columns == ["doc_id", "text", "lang", "lang_pred", "score", "rejected"]
    rows = out.collect()
    assert sum(row.lang == row.lang_pred for row in rows) >= 0.98 * len(rows)
    assert all(0 <= row.score <= 1 for row in rows)


def test_long_texts_are_kept(spark):
    known = [(n, speak(lang, 60, n), lang) for n in range(40) for lang in SYLLABLES]
    dictionaries = fit_dictionaries(spark.createDataFrame(known, "doc_id long, text string, lang string"))
    texts = spark.createDataFrame([(n, speak("aa", n, 5)) for n in (10_000, 500_000)], "doc_id long, text string")
    short, long = identify_language(texts, dictionaries).orderBy("doc_id").collect()
    assert (long.lang_pred, long.rejected) == ("aa", False)
    assert long.score > 0.8 * short.score


def test_texts_without_letters(spark):
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !? _"), (None, "ba")], "doc_id long, text string")
    out = {row.doc_id: (row.lang_pred, row.score, row.rejected) for row in identify_language(odd, {"aa": b"ba ke lo"}).collect()}
    assert out == {1: ("und", 0.0, True), 2: ("und", 0.0, True), 3: ("und", 0.0, True), None: ("aa", 1.0, False)}
    assert {row.lang_pred for row in identify_language(odd, {}).collect()} == {"und"}
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert fit_dictionaries(empty) == {}
    assert identify_language(empty, {}).count() == 0
