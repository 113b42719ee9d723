import os
import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from thermostream.llm.window_packing import SumOfSquares, fill_windows


def test_every_token_has_one_place_and_no_window_needs_padding(spark, prose):
    texts = [prose(n * 37 % 1900, n) for n in range(120)]
    texts += [None, "", "a <|endoftext|> b", "Ärger　 \r\n\t 12'll x", "word " * 9000, "same", "same", " " * 1_500_000]
    rows = [(n, text, "x") for n, text in enumerate(texts)] + [(None, "no id", "x")]
    out = fill_windows(spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(2)).collect()
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, windows = defaultdict(list), defaultdict(list)
    for row in out:
        pieces[row.doc_id].append(row)
        windows[row.sequence_id].append((row.offset, row.length))
    assert len(pieces) == len(rows)
    for doc_id, text, _ in rows:
        own = sorted(pieces[doc_id], key=lambda row: row.start)
        ids = np.frombuffer(b"".join(row.ids for row in own), dtype="<u4").tolist()
        assert ids == [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        assert [row.start for row in own] == np.cumsum([0, *[row.length for row in own]])[:-1].tolist()
        assert {row.doc_tokens for row in own} == {len(ids)}
    for placed in windows.values():
        placed.sort()
        assert [offset for offset, _ in placed] == np.cumsum([0, *[length for _, length in placed]])[:-1].tolist()
        size = sum(length for _, length in placed)
        assert size <= 2048 and size & (size - 1) == 0


def test_chosen_level_gives_the_least_sum_of_squares():
    chance = random.Random(4)
    packer = SumOfSquares(16, 1000)
    for _ in range(500):
        length, before = chance.randrange(1, 16), packer.levels.copy()
        options = []
        for level in [0, *np.flatnonzero(before[: 16 - length + 1]).tolist()]:
            counts = before.copy()
            counts[level] -= level > 0
            counts[level + length] += level + length < 16
            options.append(int((counts**2).sum()))
        packer.place(length)
        assert int((packer.levels**2).sum()) == min(options)


def test_open_windows_stay_bounded():
    packer = SumOfSquares(2048, 10)
    for _ in range(2000):
        packer.place(1500)
        assert packer.open <= 10
        assert packer.free == sum((2048 - level) * int(count) for level, count in enumerate(packer.levels))


def test_no_documents(spark):
    assert fill_windows(spark.createDataFrame([], "doc_id long, text string")).count() == 0
