"""Spelling variants against a comparison of all pairs; words and texts are made up for the tests."""

import random
import re
import zlib
from collections import Counter

from innkeep.llm.spelling import spelling_variants, word_counts

RUNS = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts):
    forms, rows = {}, []
    for w, n in counts.items():
        others = [o for o in counts if near(w, o)]
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        forms[w] = best if best and counts[best] >= 10 * n else None
        rows.append((w, n, len(others)))
    out = set()
    for w, n, k in rows:
        root = w
        while forms[root]:
            root = forms[root]
        out.add((w, forms[w], root, n, k, counts.get(forms[w])))
    return out


def test_variants_equal_all_pairs(spark):
    rng = random.Random(3)
    counts = {"aaaaaaa": 5, "aaaaaaaa": 70, "aaaaaaaaa": 7000, "aaaabaaa": 5, "x" * 5000: 3, "x" * 5001: 40, "straßen": 9, "strassen": 90, "strasen": 2}
    for _ in range(500):
        word = rng.choice(list(counts)) if rng.random() < 0.8 else "".join(rng.choice("abcé") for _ in range(rng.randint(7, 11)))
        word = word if len(word) < 100 else "abababab"
        at = rng.randrange(len(word))
        word = word[:at] + rng.choice(["", "a", "b", "ÿ"]) + word[at + rng.randint(0, 1) :]
        counts.setdefault(word, rng.choice([2, 3, 20, 30, 400, 5000]))
    found = spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long").repartition(7))
    assert {tuple(r) for r in found.collect()} == expected(counts) and found.count() == len(counts)


def test_words_are_counted_with_their_slips(spark):
    rng = random.Random(5)
    words = ["Station", "station's", "überall", "ÜBERALL", "abcdefg×hij", "short", "travelling", "travelling2travelling", "𝒳letters𝒳"]
    docs = [(i, " ".join(rng.choice(words) for _ in range(60))) for i in range(40)] + [(90, None), (91, ""), (None, "travelling travelling")]
    counts = Counter()
    for key, text in docs:
        for run in RUNS.findall(text or ""):
            run = run.translate(LOWER)
            h = zlib.crc32(f"{'' if key is None else key}:{run}".encode())
            counts[run if h % 31 else run[: h % len(run)] + run[h % len(run) + 1 :]] += 1
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, word int")
    assert {tuple(r) for r in word_counts(frame).collect()} == {(w, n) for w, n in counts.items() if len(w) >= 7 and n >= 2}
    assert spelling_variants(word_counts(frame.limit(0))).count() == 0
