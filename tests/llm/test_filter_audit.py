"""Filter interactions against applying every order one filter at a time; all texts are made up for the tests."""

import random
import re
from collections import Counter
from itertools import permutations

import pytest

from innkeep.llm import filter_audit
from innkeep.llm.filter_audit import failed_filters, filter_interactions

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def fails(rows):
    """The letters each row fails, by the definitions."""
    out = []
    for key, text, _ in rows:
        text = text or ""
        words = WORDS.findall(text)
        letters = {"A"} if len(words) < 100 else set()
        letters |= {"B"} if 100 * len(set(words)) < 80 * len(words) else set()
        letters |= {"C"} if 100 * len(re.findall("[A-Z]", text)) > 10 * len(text) else set()
        letters |= {"D"} if re.search(r"[#$%&*|]", text) else set()
        letters |= {"E"} if any((t or "") == text and k is not None and (key is None or k < key) for k, t, _ in rows) else set()
        out.append(letters)
    return out


def expected(rows, labels):
    failing, out = fails(rows), {}
    shapley = Counter()
    for order in map("".join, permutations("ABCDE")):
        for part in {p or "" for _, _, p in rows}:
            alive = {i for i, r in enumerate(rows) if (r[2] or "") == part}
            everyone = set(alive)
            for step, letter in enumerate(order, 1):
                hit = {i for i in everyone if letter in failing[i]}
                removed = hit & alive
                marked = lambda k: sum(any(d == rows[i][0] and m[k] == 1 for d, *m in labels) for i in removed)
                out[part, order, step] = [len(alive - hit), len(removed), len(hit - alive), sum(failing[i] == {letter} for i in everyone), marked(0), marked(1)]
                shapley[part, letter] += len(removed)
                alive -= removed
    return {(*k, *v, shapley[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def invented(seed, n=150):
    rng = random.Random(seed)
    texts = [None, "", " ", "é" * 9, "ab", "abc", "abd", "a b c", "x" * 9000, "x" * 9001]
    for _ in range(n):
        if rng.random() < 0.5:
            texts.append(rng.choice(texts))
        else:
            k = rng.choice([3, 99, 100, 140])
            words = [rng.choice(["w%d" % rng.randrange(400), "NO", "a"]) if rng.random() < 0.9 else rng.choice(["$", "A B", "\v"]) for _ in range(k)]
            texts.append("same opening " * 5 * rng.randint(0, 1) + " ".join(words))
    rows = [(i, t, rng.choice(["en", "de", "", None])) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    return rows + [rows[3], rows[3], (None, "abc", "en"), (None, "abc", "en"), (None, "alone", "de")]


@pytest.mark.parametrize("limit", [1 << 20, 600])
def test_every_order_equals_filtering_one_by_one(spark, monkeypatch, limit):
    monkeypatch.setattr(filter_audit, "RANGE_BYTES", limit)  # the small limit gives many ranges and many tries
    monkeypatch.setattr(filter_audit, "TRIE_BYTES", limit)
    rows = invented(limit)
    labels = [(i, i % 2, i % 5 == 0) for i in range(0, 140, 3)] + [(6, None, None), (6, 1, 0)]
    labels = [(a, b, None if c is None else int(c)) for a, b, c in labels]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, lang string, mask int, part string").repartition(5)
    found = filter_interactions(failed_filters(docs), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert sorted(map(tuple, found.collect())) == sorted(expected(rows, labels))


def test_an_empty_table_gives_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert filter_interactions(failed_filters(docs), spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
