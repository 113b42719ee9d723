import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from thermostream.llm import alignment


def byte_of_character():
    """The characters that byte-level vocabulary files write for the 256 bytes."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(c): b for b, c in [*zip(plain, plain), *zip(others, range(256, 512))]}


def expected(rows):
    """Groups and links token by token."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    codes = byte_of_character()
    out, documents = [], Counter()
    for doc_id, text in rows:
        a, b = [], []
        if text:
            for token in first.encode(" " + text, add_special_tokens=False).ids:
                a.append((token, bytes(codes[c] for c in first.id_to_token(token))))
            for token in second.encode(text):
                piece = second.id_to_piece(token)
                b.append((token, bytes([int(piece[3:5], 16)]) if second.is_byte(token) else piece.replace("▁", " ").encode()))
            if any(b"".join(part for _, part in side) != (" " + text).encode() for side in (a, b)):
                a, b = [], []
        groups, links = [], Counter()
        while a:
            here, there = [a.pop(0)], [b.pop(0)]
            while (gap := sum(len(p) for _, p in here) - sum(len(p) for _, p in there)) != 0:
                (there.append(b.pop(0)) if gap > 0 else here.append(a.pop(0)))
            groups.append(",".join(str(t) for t, _ in here) + "|" + ",".join(str(t) for t, _ in there))
            links.update((x, y) for x, _ in here for y, _ in there)
        documents.update(links.keys())
        out.append((doc_id, groups, links))
    highest = defaultdict(int)
    for (x, _), count in documents.items():
        highest[x] = max(highest[x], count)
    return {
        doc_id: (
            len(groups),
            sum(links.values()),
            sum(times for pair, times in links.items() if documents[pair] == highest[pair[0]]),
            sum(times * documents[pair] for pair, times in links.items()),
            hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "",
        )
        for doc_id, groups, links in out
    }


@pytest.mark.parametrize("broadcast_pairs", [alignment.BROADCAST_PAIRS, 20])
def test_matches_token_by_token(spark, prose, monkeypatch, broadcast_pairs):
    monkeypatch.setattr(alignment, "BROADCAST_PAIRS", broadcast_pairs)
    texts = [prose(n * 17 % 300, n) for n in range(60)]
    texts += [None, "", " ", "  \n\n\t x", "a <|endoftext|> <s> b", "Ärger 東京都 🙂👩‍🔬 naïve　x", "has ▁ mark", "haha" * 2000, "same", "same"]
    rows = [(n, text, 7) for n, text in enumerate(texts)]
    out = alignment.align_tokens(spark.createDataFrame(rows, "doc_id long, text string, row int").repartition(3))
    found = {row.doc_id: tuple(row)[3:] for row in out.collect()}
    assert found == expected([row[:2] for row in rows])
    assert found[66][:2] == (0, 0)  # the mark stands for a space, so the text can't be given back


def test_many_links_in_one_group(monkeypatch):
    chance = np.random.default_rng(0)
    a, b = chance.integers(0, 9, 40), chance.integers(0, 9, 50)
    cuts = np.array([5, 40]), np.array([30, 50])
    plain = Counter((int(x) * 10 + int(y)) for x in a[:5] for y in b[:30])
    plain.update((int(x) * 10 + int(y)) for x in a[5:] for y in b[30:])
    for together in (1 << 20, 64):
        monkeypatch.setattr(alignment, "LINKS_TOGETHER", together)
        pairs, times = alignment.linked_pairs(a, b, cuts, 10)
        assert dict(zip(pairs.tolist(), times.tolist())) == plain


def test_no_documents(spark):
    assert alignment.align_tokens(spark.createDataFrame([], "doc_id long, text string")).count() == 0
