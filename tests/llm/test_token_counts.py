import os
import random

import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from thermostream.llm.token_counts import count_tokens, piece_counter, zipf_vocabulary


def reference(vocabulary):
    """The tokenizers library's own unigram model over the same pieces."""
    unknown = min(range(len(vocabulary)), key=lambda n: vocabulary[n][0] != "<unk>")
    tokenizer = Tokenizer(models.Unigram(vocabulary, unk_id=unknown, byte_fallback=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always", split=True)
    return tokenizer


def test_counts_equal_the_tokenizer(spark, prose):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    tokenizer = reference(zipf_vocabulary(path))
    texts = [prose(n, n) for n in (1, 20, 300)]
    texts += ["", None, " ", "  a  b ", "line\nline\t end", "Größe 中文字 😀😀 ▁ x", "İ\u0301", "z" * 3000, "a b " * 4000]
    rows = [(n, text, 5) for n, text in enumerate(texts + texts[:2])]
    out = count_tokens(spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")).collect()
    assert {row.doc_id: row.n_tokens for row in out} == {
        doc_id: len(tokenizer.encode(text or "").ids) for doc_id, text, _ in rows
    }
    assert count_tokens(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_ties_are_broken_as_in_the_tokenizer(seed):
    chance = random.Random(seed)
    pieces = {"".join(chance.choices("abc", k=chance.randrange(1, 5))) for _ in range(25)} - {"c"}
    vocabulary = [("<unk>", -3.0), *[(f"<0x{n:02X}>", -9.0) for n in range(256)], ("▁", -1.0)]
    vocabulary += [(piece, -float(chance.randrange(1, 4))) for piece in sorted(pieces)]
    tokenizer, count = reference(vocabulary), piece_counter(vocabulary)
    for _ in range(200):
        word = "".join(chance.choices("abcé", k=chance.randrange(1, 12)))
        assert count("▁" + word)[0] == len(tokenizer.encode(word).ids)
