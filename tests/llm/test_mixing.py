"""Source mixtures: every document once, and less than a block off the weights; rows are made up for the tests."""

import random

import numpy as np

from innkeep.llm import mixing
from innkeep.llm.mixing import Flow, mixed_sources


def plan(flow, stretch):
    """The source and block of every slot, planned in stretches on their own."""
    parts = [flow.plan(low, min(flow.slots, low + stretch)) for low in range(0, flow.slots, stretch)]
    return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])


def deviation(source, weights, upto):
    """The largest distance, in blocks, between what sources have had and what their weights say."""
    had = np.cumsum(source[:upto, None] == np.arange(len(weights)), axis=0)
    return np.abs(had - np.arange(1, upto + 1)[:, None] * (np.array(weights) / sum(weights))).max()


def test_sources_stay_within_one_block_of_their_weights():
    rng = random.Random(7)
    for k in range(60):
        weights = [rng.choice([1, 2, 3, 7, 40, 133, rng.random()]) for _ in range(rng.randint(1, 25))]
        blocks = [int(w / sum(weights) * 3000) + rng.randint(1, 40) for w in weights]
        source, block = plan(Flow(blocks, weights), [10_000, 100, 7][k % 3])
        assert sorted(zip(source.tolist(), block.tolist())) == [(s, j) for s, n in enumerate(blocks) for j in range(n)]
        runs_out = int(min(n / w for n, w in zip(blocks, weights)) * sum(weights))
        assert deviation(source, weights, runs_out) < 1 + 1e-5


def test_fractions_carry_over_long_tables():
    weights = [19 / 2] + [1.0] * 19
    source, _ = plan(Flow([100_000] + [10_600] * 19, weights), 50_000)
    assert deviation(source, weights, 300_000) < 1 + 1e-5
    weights = [n**0.5 for n in (10e6, 4e6, 2.5e6, 0.9e6, 0.3e6)]
    source, _ = plan(Flow([62_500, 25_000, 15_625, 5_625, 1_875], weights), 20_000)
    assert deviation(source, weights, int(1_875 / weights[4] * sum(weights))) < 1 + 1e-5


def test_the_others_keep_their_weights_when_a_source_runs_out():
    blocks, weights = [1, 5000, 321, 1700, 30], [0.2, 5, 3, 1, 9]
    flow = Flow(blocks, weights)
    source, _ = plan(flow, 500)
    had = np.cumsum(source[:, None] == np.arange(5), axis=0)
    assert np.abs(had - flow.amounts(np.arange(1, flow.slots + 1))).max() < 1 + 1e-5
    middle = had[4000] - had[1000]
    assert middle[0] == middle[4] == middle[2] == 0 and abs(middle[1] - 5 * middle[3]) <= 6


def test_documents_follow_the_weights(spark):
    rows = [(i, "big" if i % 3 else f"s{i % 4}", i) for i in range(3000)] + [(5000, None, 1), (5001, "", 1), (5002, "big", None), (5002, "big", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, first int")
    mixed = mixed_sources(docs, {"big": 1.0, "s0": 1.0, "s1": 2.0, "s2": 1.0, "s3": 1.0}, block=4)
    assert mixed.columns == ["doc_id", "source", "first", "mix_slot", "mix_position"]
    out = sorted(mixed.collect(), key=lambda r: r.mix_position)
    assert sorted(r.doc_id for r in out) == sorted(r[0] for r in rows) and len({r.mix_position for r in out}) == len(rows)
    early = [r.source for r in out if r.mix_slot < 150]
    assert abs(early.count("s1") - 2 * early.count("s2")) <= 12 and abs(early.count("big") - early.count("s0")) <= 8
    assert mixed_sources(docs.limit(0)).count() == 0
    assert mixed_sources(docs).count() == len(rows)


def test_small_sources_keep_their_weights_in_any_number(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SOURCES", 10)
    monkeypatch.setattr(mixing, "BUCKET_ROWS", 500)
    # 300 equal sources, of which 10 take part by themselves, and one that weighs as much as four of them.
    rows = [(i, f"s{i % 300}", 7) for i in range(9000)] + [(9000 + i, None, 7) for i in range(480)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, mix_slot int")
    out = sorted(mixed_sources(docs, block=4).collect(), key=lambda r: r.mix_position)
    assert sorted(r.doc_id for r in out) == sorted(r[0] for r in rows) and len({r.mix_position for r in out}) == len(rows)
    had = dict.fromkeys({r[1] for r in rows}, 0)
    for k, r in enumerate(out[:7000], 1):
        had[r.source] += 1
        if k % 500 == 0:
            assert all(abs(n - k * (4 if s is None else 1) / 304) <= 8 for s, n in had.items())
    assert had[None] > 80


def test_sources_without_a_given_weight_share_the_least(spark):
    docs = spark.createDataFrame([(i, "abcd"[i % 4]) for i in range(4000)], "doc_id long, source string")
    out = sorted(mixed_sources(docs, {"a": 4.0, "b": 2.0}, block=2).collect(), key=lambda r: r.mix_position)[:1600]
    had = [sum(r.source == s for r in out) for s in "abcd"]
    assert np.abs(np.array(had) - [800, 400, 200, 200]).max() <= 4
