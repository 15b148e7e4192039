"""Token counts against one encoding of each whole text; the texts are made up for these tests."""

import os
import random

import pytest

from innkeep.llm.tokens import Encoder, chunks, long_count, token_counts

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
ODD = [None, "", " ", "\n\n  \n", "a", "  two  spaces ", "it's<|endoftext|> we'll\t \x1c x", "x" * 3000, "né à l'été " * 90, "中文字符" * 300, "1234 5678\r\n" * 99, "😀 " * 200]


def invented_text(rng):
    parts = ["the", "naïve", "42", "don't", "…", "über-", "\n", "  ", "\t", "日本語", "_x_", "a" * 40, "½", "<|endoftext|>"]
    return "".join(rng.choice(parts) + rng.choice([" ", " ", " ", "", "\n", "  "]) for _ in range(rng.randint(50, 400)))


def whole_count(coder, text):
    return coder.encoded([text or ""])[0]


@pytest.mark.parametrize("name", FILES)
def test_chunks_add_up(name):
    coder, rng = Encoder(os.path.join(os.environ["TOKENIZER_DIR"], name)), random.Random(3)
    for text in [t or "" for t in ODD] + [invented_text(rng) for _ in range(60)]:
        assert "".join(chunks(text, coder, 120, 16)) == text
        assert long_count(text, coder, 120, 16) == whole_count(coder, text)
        assert coder.counts([text]) == [whole_count(coder, text)]


def test_counts_of_a_table(spark):
    path, rng = os.path.join(os.environ["TOKENIZER_DIR"], FILES[0]), random.Random(4)
    texts = ODD + [invented_text(rng) for _ in range(30)]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)] + [(1, "again", 7)], "doc_id long, text string, n_tokens int")
    got = sorted(map(tuple, token_counts(docs, path, 60, 200, 16).collect()))
    coder = Encoder(path)
    want = [(i, len((t or "").encode()), n := whole_count(coder, t), n > 60) for i, t in [*enumerate(texts), (1, "again")]]
    assert got == sorted(want)
    assert token_counts(docs.limit(0), path).count() == 0
