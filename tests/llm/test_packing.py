import os
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from thermostream.llm.packing import BestFit, pack_documents


def test_every_token_has_one_place(spark, prose):
    texts = [prose(n * 37 % 900, n) for n in range(80)]
    texts += [None, "", "a <|endoftext|> b", "Ärger\u3000 \r\n\t 12'll x", "x" * 40_000, "word " * 9000, "same", "same"]
    texts += ["a" + " " * 2_000_000 + "b", "\n" * 2_000_000]
    rows = [(n, text, "x") for n, text in enumerate(texts)]
    out = pack_documents(spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(2)).collect()
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in out:
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append((row.offset, row.length))
    for doc_id, text, _ in rows:
        own = sorted(pieces[doc_id], key=lambda row: row.piece)
        ids = np.frombuffer(b"".join(row.ids for row in own), dtype="<u4").tolist()
        assert ids == [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        assert [row.piece for row in own] == list(range(len(own)))
        assert [row.start for row in own] == np.cumsum([0, *[row.length for row in own]])[:-1].tolist()
        assert all(row.length == 1024 for row in own[1:])
    for placed in sequences.values():
        placed.sort()
        assert [offset for offset, _ in placed] == np.cumsum([0, *[length for _, length in placed]])[:-1].tolist()
        assert sum(length for _, length in placed) <= 1024
    assert len(sequences) <= sum(row.length for row in out) / 1024 + 3


def test_fullest_bin_closes_first():
    packer = BestFit(10, 2)
    assert [packer.place(length) for length in (7, 6, 8, 4, 2, 10)] == [(0, 0), (1, 0), (2, 0), (1, 6), (2, 8), (3, 0)]


def test_no_documents(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
