"""Repeated passages, on texts made up for these tests."""

import random

import numpy as np

from innkeep.llm.substrings import STEP, WINDOW, chunk_starts, repeated_passages


def test_chunks_resist_insertions():
    rng = np.random.default_rng(12)
    data = rng.integers(97, 123, 20000).astype(np.uint8)
    moved = np.concatenate([data[:5000], rng.integers(97, 123, 37).astype(np.uint8), data[5000:]])
    a, b = set(chunk_starts(data).tolist()), chunk_starts(moved)
    back = {int(x) for x in b if x < 4900} | {int(x) - 37 for x in b if x > 5200}
    assert len(a & back) >= 0.97 * len(a)
    assert np.diff(chunk_starts(np.full(5000, 97, np.uint8)), append=5000).max() <= WINDOW


def test_long_shared_passages_are_found_and_short_ones_left(spark):
    rng = random.Random(13)
    words = lambda n: " ".join("".join(rng.choices("abcdefghiklmnoprstuü", k=rng.randint(2, 9))) for _ in range(n))
    passages, line = [words(55) for _ in range(20)], words(8)
    rows, want = [], {}
    for i in range(200):
        text = f"{words(rng.randint(0, 80))} {line} {words(5)}"
        if i % 4 == 0:
            passage = passages[i // 4 % 20]
            want[i] = passage
            text = f"{text} {passage} {words(rng.randint(0, 60))}"
        rows.append((i, text, 0))
    rows += [(300, None, 0), (301, "", 0), (None, rows[0][1], 0), (302, words(200) * 2, 0)]
    out = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string, start int")).collect()
    assert {r.doc_id for r in out} == set(want)
    texts = {i: t for i, t, _ in rows}
    for r in out:
        assert texts[r.doc_id].encode()[r.start : r.end].decode(errors="ignore").strip() in want[r.doc_id]
        assert r.repeats == (r.doc_id >= 80) and r.first_doc_id <= r.doc_id
    assert repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def shared_parts(text: bytes, others: list[bytes], least: int) -> list[tuple[int, int]]:
    """Unbroken parts of ``text`` covered by ``least`` or more bytes that another text holds, by trying every place."""
    held = {other[i : i + least] for other in others for i in range(len(other) - least + 1)}
    parts: list[tuple[int, int]] = []
    for i in range(len(text) - least + 1):
        if text[i : i + least] in held:
            if parts and i <= parts[-1][1]:
                parts[-1] = (parts[-1][0], i + least)
            else:
                parts.append((i, i + least))
    return parts


def test_passages_have_their_true_edges(spark):
    rng = random.Random(14)
    signs = lambda n: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=n))
    texts = []
    for i in range(120):
        period = signs(rng.randint(1, 90)) if i % 3 == 0 else signs(400)
        passage = (period * 400)[: rng.randint(100, 400)]
        texts += [signs(rng.randint(0, 300)) + passage + signs(rng.randint(0, 300)) for _ in range(2)]
    found = {i: [] for i in range(len(texts))}
    for r in repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect():
        found[r.doc_id].append((r.start, r.end))
    raw = [t.encode() for t in texts]
    for i, text in enumerate(raw):
        off = WINDOW if i % 6 < 2 else STEP  # texts that repeat themselves are less exact
        want = shared_parts(text, raw[:i] + raw[i + 1 :], 150)
        for a, b in found[i]:
            assert any(c <= a and b <= d for c, d in want)
        for a, b in want:
            if b - a >= 150 + 2 * (off - 1):
                assert any(c - a < off and b - d < off for c, d in found[i])


def test_short_passages_of_ordinary_words_are_all_found(spark):
    rng = random.Random(15)
    words = lambda n: " ".join("".join(rng.choices("abcdefghiklmnoprstu", k=rng.randint(1, 6))) for _ in range(n))
    rows, long = [], set()
    for i in range(2000):
        passage = words(51) if i % 4 else " ".join((words(rng.randint(2, 12)).split() * 51)[:51])
        if len(passage) >= 150 + 2 * STEP:
            long |= {2 * i, 2 * i + 1}
        rows += [(2 * i + k, f"{words(rng.randint(0, 60))} {passage} {words(rng.randint(0, 60))}") for k in range(2)]
    out = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    missed = long - {r.doc_id for r in out.collect()}
    assert len(long) > 3900 and len(missed) <= len(long) // 1000, missed
