"""Document fingerprints from the terms of a corpus that are neither common nor rare (I-Match).

Only terms within a band of inverse document frequency count.  The band's lexicon is thinned to
several random subsets; a text has one hash for each, over its distinct terms in that subset.  Texts
that differ in a few terms still agree in the subsets without these terms.  The subsets come in
groups, each thinner than the one before, so that texts of any length have subsets with few of
their terms.  Uses built-in functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from thermostream.llm.scratch import Scratch

LEAST_SHARE, MOST_SHARE = 0.002, 0.2
GROUPS = (24, 13, 13, 13)
THINNER = 4
TERMS_PER_SUBSET = 2.0
GRAIN = 1_000_000


def distinct_terms(text: Column) -> Column:
    """The different runs of letters in a text, in lower case."""
    return F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}]+"))


def fit_lexicon(
    docs: DataFrame,
    least_share: float = LEAST_SHARE,
    most_share: float = MOST_SHARE,
    groups: tuple[int, ...] = GROUPS,
    terms_per_subset: float = TERMS_PER_SUBSET,
) -> DataFrame:
    """Terms in ``least_share`` to ``most_share`` of all texts, with the random subsets they belong to.

    Has ``term``, ``code`` (a hash of it) and ``member`` (bit j: in subset j).  ``groups`` has the
    number of subsets in each group, 63 in all at most.  An average text has about
    ``terms_per_subset`` terms in each subset of the first group; each further group has a quarter
    of the terms of the one before.  The lexicon has at most as many terms as an
    average text has different ones, divided by ``least_share``, whatever the size of the corpus, so
    it can be broadcast.
    """
    counts = docs.select(F.explode(distinct_terms(F.col("text"))).alias("term")).where("term <> ''").groupBy("term").count()
    texts = docs.count()
    band = counts.where(F.col("count").between(least_share * texts, most_share * texts))
    band = Scratch(docs.sparkSession, "lexicon").keep(band)
    per_text = (band.agg(F.sum("count")).first()[0] or 0) / max(1, texts)
    share = GRAIN * min(1.0, terms_per_subset / max(per_text, 1e-9))
    shares = [int(share / THINNER**group) for group, subsets in enumerate(groups) for _ in range(subsets)]
    member = F.lit(0).cast("long")
    for subset, share in enumerate(shares):
        inside = F.pmod(F.xxhash64("term", F.lit(subset)), F.lit(GRAIN)) < share
        member = member.bitwiseOR(F.when(inside, F.lit(1 << subset)).otherwise(F.lit(0)).cast("long"))
    return band.select("term", F.xxhash64("term").alias("code"), member.alias("member")).where("member <> 0")


def fingerprints(texts: DataFrame, lexicon: DataFrame, groups: tuple[int, ...] = GROUPS) -> DataFrame:
    """``texts`` with a ``fingerprint`` in place of ``text``: eight hexadecimal digits for each subset.

    Equal texts have equal fingerprints.  A subset without any term of the text gives zeros; a text
    without any term of the lexicon gets hashes of the whole text instead.  Null counts as empty.
    The other columns must be of kinds that can be grouped by.  An existing ``fingerprint`` is replaced.
    """
    subsets = sum(groups)
    own = [name for name in texts.columns if name not in ("text", "fingerprint")]
    keys = [*own, "__row", "__whole"]
    terms = texts.withColumns(
        {"__row": F.monotonically_increasing_id(), "__whole": F.xxhash64(F.coalesce("text", F.lit("")))}
    ).select(*keys, F.explode(distinct_terms(F.col("text"))).alias("term"))
    # The exclusive or of the terms' hashes is the same in any order, which saves sorting them.
    hashes = [
        F.bit_xor(F.when(F.col("member").bitwiseAND(F.lit(1 << subset)) != 0, F.col("code")).otherwise(F.lit(0)))
        for subset in range(subsets)
    ]
    found = terms.join(F.broadcast(lexicon), "term", "left").groupBy(*keys).agg(
        F.count("member").alias("__terms"), *[part.alias(f"__{subset}") for subset, part in enumerate(hashes)]
    )
    digits = [
        F.lpad(F.hex(F.when(F.col("__terms") > 0, F.col(f"__{subset}")).otherwise(F.xxhash64("__whole", F.lit(subset))).bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")
        for subset in range(subsets)
    ]
    return found.select(*own, F.concat(*digits).alias("fingerprint"))


def likeness(a: Column, b: Column, groups: tuple[int, ...] = GROUPS) -> Column:
    """Share of subsets in which two fingerprints agree, among those in which either text has terms.

    Only the subsets that suit the texts' number of terms count: the thinnest group in which either
    text has terms in three of four subsets, or else the first group, and the next thinner one.
    """
    empty = F.lit("00000000")
    used, equal, begin = [], [], 0
    for subsets in groups:
        parts = [(F.substring(a, 8 * n + 1, 8), F.substring(b, 8 * n + 1, 8)) for n in range(begin, begin + subsets)]
        used.append(sum(((x != empty) | (y != empty)).cast("int") for x, y in parts))
        equal.append(sum(((x != empty) & (x == y)).cast("int") for x, y in parts))
        begin += subsets
    shares = [sum(equal[n : n + 2]) / F.greatest(sum(used[n : n + 2]), F.lit(1)) for n in range(len(groups))]
    found = F.when(sum(used) == 0, F.lit(1.0))
    for n in range(len(groups) - 1, 0, -1):
        found = found.when(4 * used[n] >= 3 * groups[n], shares[n])
    return found.otherwise(shares[0])
