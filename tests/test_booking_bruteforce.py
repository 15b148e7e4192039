"""Suggestions and in-order admission checked against sequential Python on whole small tables."""

import os

import pytest
from pyspark.sql import functions as F
from innkeep.sources.tables import load_table

SAMPLES = ["sf0.001", "odd"]


def _rows(df):
    return [r.asDict() for r in df.collect()]


def _load(spark, data_dir, sample):
    base = os.path.join(data_dir, sample)
    return (load_table(spark, base, n) for n in ("booking_requests", "rooms", "reservations"))


@pytest.mark.parametrize("sample", SAMPLES)
def test_approximate_answers_within_bounds(spark, data_dir, sample):
    import math

    from innkeep.operators import demand
    from innkeep.operators.stays import distinct_stays

    base = os.path.join(data_dir, sample)
    raw, rooms, res = _load(spark, data_dir, sample)
    exact = {
        (r.y, r.m): r.n
        for r in res.where("check_out is not null and last_name is not null and first_name is not null")
        .groupBy(F.year("check_out").alias("y"), F.month("check_out").alias("m"))
        .agg(F.countDistinct("last_name", "first_name").alias("n"))
        .collect()
    }
    est = {(r.year, r.month): r.n_guests for r in demand.approx_distinct_guests(res).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.02 * exact[k] for k in exact)

    stays = distinct_stays(res).where("check_in is not null and check_out is not null").join(rooms.select("room_code"), "room_code", "left_semi")
    nights = {}
    for r in stays.select("room_code", F.datediff("check_out", "check_in").alias("n")).collect():
        nights.setdefault(r.room_code, []).append(r.n)
    for r in demand.approx_stay_quantiles(res, rooms).collect():
        values = sorted(nights[r.room_code])
        n = len(values)
        assert r.n_stays == n
        for q, got in ((0.5, r.median_nights), (0.9, r.p90_nights)):
            rank = math.ceil(q * n)
            slack = max(1, 0.01 * n)
            lo, hi = values.index(got) + 1, n - values[::-1].index(got)
            assert lo <= rank + slack and hi >= rank - slack

    total = raw.select("request_id").distinct().count()
    counts = {r.room_code: r.n_requests for r in demand.requests_by_room(raw, rooms).collect()}
    listed = {r.room_code: r.est_requests for r in demand.approx_top_requested_rooms(raw, rooms).collect()}
    assert {k for k, v in counts.items() if v >= 0.01 * total} <= set(listed)
    assert all(counts[k] >= 0.005 * total and abs(v - counts[k]) <= 0.001 * total for k, v in listed.items())
