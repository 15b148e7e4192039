"""Benchmark search against a comparison with every window; the texts are made up for these tests."""

import random

import pytest

from innkeep.llm import decontaminate
from innkeep.llm.decontaminate import benchmark_matches, fingerprints, without_benchmark_texts
from innkeep.llm.words import rows_of_words

DOCS, BENCH = "doc_id long, text string, item_id int", "item_id long, text string, doc_id int"


def grams(words, n=5):
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}


def best_similarity(text, item, held):
    """The best weighted Jaccard similarity over all windows of the item's length."""
    a, words = grams(item), text.split()
    weigh = lambda s: sum(1 / held.get(g, 1) for g in s)
    best = 0.0
    for i in range(max(1, len(words) - len(item) + 1)):
        b = grams(words[i : i + len(item)])
        best = max(best, weigh(a & b) / weigh(a | b)) if b else best
    return best


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(500)]
    draw = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = [draw(rng.randint(12, 60)) for _ in range(12)]
    items[1] = items[0][:20] + draw(10)
    docs = []
    for k in range(200):
        words = draw(rng.choice([0, 3, 40, 300]))
        if k % 3:
            held = list(rng.choice(items))
            for _ in range(rng.randint(0, 3)):
                held[rng.randrange(len(held))] = "changed"
            at = rng.randint(0, len(words))
            words[at:at] = held[: rng.choice([len(held), len(held), len(held) // 2])]
        docs.append((k, " ".join(words)))
    held = {}
    for item in items:
        for g in grams(item):
            held[g] = held.get(g, 0) + 1
    want = {(k, i): s for k, t in docs for i, item in enumerate(items) if (s := best_similarity(t, item, held)) >= 0.8}
    d = spark.createDataFrame([(k, t, 1) for k, t in docs] + [(900, None, 1), (901, " ", 1)], DOCS)
    b = spark.createDataFrame([(i, " ".join(x), 1) for i, x in enumerate(items)] + [(70, None, 1), (71, "w1 w2", 1)], BENCH)
    return d, b, want


def test_matches_equal_all_windows(tables):
    docs, bench, want = tables
    got = {(r.doc_id, r.item_id): r.similarity for r in benchmark_matches(docs, bench).collect()}
    assert len(want) > 25 and got == pytest.approx(want)


def test_contaminated_texts_go(tables):
    docs, bench, want = tables
    kept = {r.doc_id for r in without_benchmark_texts(docs, bench).collect()}
    assert kept == {r.doc_id for r in docs.collect()} - {k for k, _ in want}
    assert benchmark_matches(docs, bench.limit(0)).count() == 0
    assert benchmark_matches(docs.limit(0), bench).count() == 0


def test_weights_hold_for_the_whole_benchmark(spark, monkeypatch):
    rng = random.Random(8)
    item, other = ([f"v{rng.randrange(10_000)}" for _ in range(50)] for _ in range(2))
    other[:12] = item[:12]
    changed = item[:25] + ["changed"] + item[26:]
    docs = spark.createDataFrame([(1, " ".join(changed), 0), (2, " ".join(other), 0)], DOCS)
    found = lambda items: {(r.doc_id, r.item_id): r.similarity for r in benchmark_matches(docs, spark.createDataFrame([(i, " ".join(t), 0) for i, t in items], BENCH)).collect()}
    assert found([(1, item)]) == pytest.approx({(1, 1): 41 / 51})
    assert found([(1, item), (2, item)]) == pytest.approx({(1, 1): 41 / 51, (1, 2): 41 / 51})
    items = [(1, item), (2, item), (3, other), (4, changed[:40] + other[40:])]
    whole = found(items)
    monkeypatch.setattr(decontaminate, "PASS_BYTES", 100)
    assert found(items) == pytest.approx(whole)


def test_fingerprints_of_windows():
    import pyarrow as pa

    (_, words, _), = rows_of_words(pa.array(["a b c d e f g h a b c d"]))
    prints = fingerprints(words, 4)
    assert len(prints) == 9 and prints[0] == prints[8]
