"""Admission of bookings of any length in request order; all rows are made up for the tests."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from innkeep.functions.columns import blocks_around, day_blocks

DAY = dt.date(2025, 3, 1)
BOOKING = "request_id long, room_code string, start_date date, end_date date"
STAY = "room_code string, check_in date, check_out date"


def days(n):
    return dt.timedelta(days=n)


def test_a_day_lies_in_just_one_block_of_a_range_that_holds_it(spark):
    rng = random.Random(1)
    ranges = [(k, DAY + days(a), DAY + days(a + n)) for k in range(300) for a, n in [(rng.randint(-30000, 40), rng.choice([-1, 0, 1, 2, 6, 7, 8, 40, 1000]))]]
    ranges += [(300, None, DAY), (301, dt.date(1, 1, 1), dt.date(9999, 12, 31))]
    rows = spark.createDataFrame(ranges, "k long, a date, b date").withColumn("blocks", day_blocks("a", "b"))
    found = {r.k: r for r in rows.collect()}
    assert max(len(r.blocks) for r in found.values()) <= 44
    probes = [(k, d) for k, a, b in ranges if a for d in {a - days(1) if k < 300 else a, a, a + days(1), b, b + days(1) if k < 300 else b}]
    frame = spark.createDataFrame(probes, "k long, d date").withColumn("around", blocks_around("d", F.sequence(F.lit(0), F.lit(22))))
    for r in frame.collect():
        _, a, b = ranges[r.k]
        assert len(set(map(tuple, r.around)) & set(map(tuple, found[r.k].blocks))) == int(a <= r.d <= b)
