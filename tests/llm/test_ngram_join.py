"""The n-gram join against a comparison of all pairs, on texts made up for these tests."""

import random
import re

import pytest

from innkeep.llm.graph import components
from innkeep.llm import ngram_join
from innkeep.llm.ngram_join import ngram_links, one_of_each_group

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, n=5):
    words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1)))


def expected(rows, percent=80):
    sets = {i: shingles(t) for i, t in rows}
    links = {i: {j for j in sets if j != i and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])} for i in sets}
    out = {}
    for i in sorted(sets):
        if i not in out:
            reached, todo = {i}, [i]
            while todo:
                new = links[todo.pop()] - reached
                reached |= new
                todo += new
            out |= dict.fromkeys(reached, i)
    return {(i, len(sets[i]), out[i], len(links[i])) for i in sets}


def invented_texts(seed, n=160):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(60)]
    notice = [rng.choice(vocabulary) for _ in range(25)]
    texts = []
    for _ in range(n):
        if texts and rng.random() < 0.6:
            words = list(rng.choice(texts))
            for _ in range(rng.randint(0, 4)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
        else:
            words = [rng.choice(vocabulary) for _ in range(rng.choice([3, 5, 12, 60, 200]))]
            if rng.random() < 0.4:
                words += notice
        texts.append(words)
    rows = [(i * 3, " ".join(w)) for i, w in enumerate(texts)]
    return [*rows, (1, None), (2, ""), (4, " \n\t "), (5, "ONE two"), (7, "one\tTwo"), (8, "É a b c d e"), (10, "é a b c d e"), (11, "x" * 9000), (13, "x" * 9001)]


@pytest.mark.parametrize("seed,limit", [(1, 2_000_000), (2, 500)])
def test_links_equal_all_pairs(spark, monkeypatch, seed, limit):
    monkeypatch.setattr(ngram_join, "TREE_NGRAMS", limit)  # the small limit deals groups into several blocks
    rows = invented_texts(seed)
    docs = spark.createDataFrame([(i, t, "a", 1) for i, t in rows], "doc_id long, text string, n_shingles string, component_id int")
    assert {tuple(r) for r in ngram_links(docs).collect()} == expected(rows)


def test_one_of_each_group_keeps_the_smallest(spark):
    text = " ".join(f"w{i}" for i in range(100))
    docs = spark.createDataFrame([(5, text, "x"), (3, text + " end", "y"), (9, "other words only", None), (10, None, "z")], "doc_id long, text string, lang string")
    assert {r.doc_id for r in one_of_each_group(docs).collect()} == {3, 9, 10}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert ngram_links(docs).count() == 0


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 201), (201, 200), (300, 300)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)} | {200: 200, 201: 200}
