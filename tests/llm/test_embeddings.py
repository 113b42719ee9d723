import numpy as np

from thermostream.llm.embeddings import near_duplicates

SCHEMA = "vec_id long, embedding array<float>, label int, key string"


def brute(rows, least=0.98):
    ids = [row[0] for row in rows]
    usable = [v is not None and None not in v and np.isfinite(v).all() and np.any(v) and label is not None for _, v, label, _ in rows]
    links = np.zeros((len(rows), len(rows)), dtype=bool)
    for n in range(len(rows)):
        for m in range(n):
            if usable[n] and usable[m] and rows[n][2] == rows[m][2]:
                a, b = np.float32(rows[n][1]).astype(float), np.float32(rows[m][1]).astype(float)
                links[n, m] = links[m, n] = a @ b / (np.linalg.norm(a) * np.linalg.norm(b)) >= least
    group = list(ids)
    for _ in rows:
        for n in range(len(rows)):
            group[n] = min([group[n], *(group[m] for m in np.flatnonzero(links[n]))])
    return {i: (int(links[n].sum()), group[n], group[n] == i) for n, i in enumerate(ids)}


def test_links_match_all_pairs(spark):
    chance = np.random.default_rng(2)
    rows = []
    for n in range(900):
        base = np.random.default_rng(n % 250).normal(size=24)
        vector = base + chance.normal(size=24) * [0, 0.05, 0.14, 0.3][n % 4]
        rows.append((n, [float(x) for x in np.float32(vector)], n % 250 % 2 if n % 97 else None, "x"))
    nan, zero = [float("nan")] * 24, [0.0] * 24
    rows += [(2000, None, 1, ""), (2001, nan, 1, ""), (2002, zero, 1, ""), (2003, zero, 1, ""), (2004, [None, 1.0], 1, "")]
    expected = brute(rows)
    out = {row.vec_id: tuple(row)[1:] for row in near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert out.keys() == expected.keys()
    links = sum(count for count, _, _ in expected.values())
    assert all(out[n][0] <= expected[n][0] for n in expected)
    assert sum(count for count, _, _ in out.values()) >= 0.98 * links > 500
    assert sum(out[n] == expected[n] for n in expected) >= 0.98 * len(rows)


def test_many_close_vectors_are_counted_in_tiles(spark):
    chance = np.random.default_rng(3)
    rows = [(n, [float(x) for x in np.float32(np.ones(8) + chance.normal(size=8) * 1e-3)], 1, "") for n in range(1500)]
    rows += [(2000 + n, [1.0] * 8, 1, "") for n in range(700)]
    out = near_duplicates(spark.createDataFrame(rows, SCHEMA)).distinct().collect()
    assert {tuple(row)[1:3] for row in out} == {(2199, 0)}


def test_no_vectors(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
