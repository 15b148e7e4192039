"""Loading the store, following requests to bookings, and dates far outside the stored calendar.

All guests, rooms, stays and answers built here are made up for the tests.
"""

import datetime as dt
import os
from decimal import Decimal

import pytest

from innkeep.operators import availability
from innkeep.plans import jobs
from innkeep.sources.tables import RESERVATIONS_SCHEMA, ROOMS_SCHEMA

D = dt.date


def stays(spark, rows):
    return spark.createDataFrame([(c, room, a, b, Decimal("10.00"), "STONE", "ADA", 1, 0) for c, room, a, b in rows], RESERVATIONS_SCHEMA)


@pytest.fixture(scope="module")
def rooms(spark):
    rows = [("AAA", "One", 1, "King", 2, Decimal("100.00"), "old"), ("BBB", "Two", 1, "Queen", 2, Decimal("90.00"), "old"), ("CCC", "Two", 1, "Queen", 2, Decimal("90.00"), "old")]
    return spark.createDataFrame(rows, ROOMS_SCHEMA)


def test_clashing_guests_get_new_offers(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    _, booked = jobs._bookings(spark, base)
    clashed = {r.request_id for r in booked.where("reason = 'clash'").collect()}
    taken = {(r.room_code, day) for r in booked.where("status = 'accepted'").collect() for day in (r.check_in, r.check_out)}
    offers = jobs.reoffer_clashes_job(spark, base).collect()
    assert clashed and sorted((r.request_id, r.option_no) for r in offers) == sorted((i, n) for i in clashed for n in range(1, 6))
    assert not any(r.start_date <= day <= r.end_date for r in offers for room, day in taken if room == r.room_code)


def test_windows_that_end_thousands_of_years_on(spark, rooms):
    """A mistyped year is a real date; it must neither take long nor change what blocks."""
    held = stays(spark, [(1, "AAA", D(2025, 5, 1), D(2025, 5, 3)), (2, "BBB", D(2025, 5, 2), D(2025, 5, 9))])
    wishes = [(1, "AAA", D(2025, 5, 4), D(9999, 12, 30)), (2, "AAA", D(1000, 1, 1), D(1000, 1, 2)), (3, "BBB", D(2025, 5, 9), D(9990, 1, 1)), (4, "AAA", D(9998, 1, 1), D(9999, 1, 1))]
    asked = spark.createDataFrame(wishes, "request_id long, room_code string, start_date date, end_date date")
    free = {(r.start_date, r.room_code) for r in availability.available_rooms(asked, rooms, held).collect()}
    assert free == {(a, room) for _, _, a, b in wishes for room in ("AAA", "BBB", "CCC") if not any(a <= d <= b for c, d in [("AAA", D(2025, 5, 1)), ("AAA", D(2025, 5, 3)), ("BBB", D(2025, 5, 2)), ("BBB", D(2025, 5, 9))] if c == room)}
    assert {r.request_id: r.code for r in availability.conflicts(asked, held).collect()} == {3: 2}
    moved = availability.next_free_window(asked.where("request_id != 1"), held).select("request_id", "first_shift").collect()
    assert {r.request_id: r.first_shift for r in moved} == {2: 0, 3: 1, 4: 0}
    counts = availability.free_room_counts(asked.selectExpr("*", "'Queen' pref_bed"), rooms, held).collect()
    assert {r.request_id: (r.n_free, r.n_free_bed) for r in counts} == {1: (2, 1), 2: (3, 2), 3: (2, 1), 4: (3, 2)}
