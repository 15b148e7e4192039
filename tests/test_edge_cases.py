"""Hand-built rows with known answers, including malformed input.

All guests, rooms, stays and answers here are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from innkeep.functions.columns import parse_count, parse_strict_date, weekend_days
from innkeep.operators import availability, reports, revenue
from innkeep.sources.tables import RESERVATIONS_SCHEMA, ROOMS_SCHEMA

D = dt.date


def _rooms(spark, codes):
    rows = [(c, f"Room {c}", 1, bed, 2, Decimal("100.00"), "modern") for c, bed in codes]
    return spark.createDataFrame(rows, ROOMS_SCHEMA)


def _stays(spark, rows):
    full = [(code, room, ci, co, Decimal(rate) if rate is not None else None, "STONE", "ADA", 2, 0) for code, room, ci, co, rate in rows]
    return spark.createDataFrame(full, RESERVATIONS_SCHEMA)


def test_strict_dates_and_counts(spark):
    texts = ["2025-02-30", "2025-04-31", "2024-02-30", "2025-3-1", " 2025-03-01", "2025/03/01", "2025-13-01", "2025-00-10", "2025-01-32", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_strict_date("s")).collect()]
    assert got == [D(2025, 2, 28), D(2025, 4, 30), D(2024, 2, 29), None, None, None, None, None, None, None, None]
    counts = ["02", "-1", "+3", " 2", "two", "", "2147483648", None]
    df = spark.createDataFrame([(t,) for t in counts], "s string")
    assert [r[0] for r in df.select(parse_count("s")).collect()] == [2, -1, 3, None, None, None, None, None]


def test_weekend_days_against_calendar(spark):
    rows = [(D(2018, 8, 1) + dt.timedelta(days=i), n) for i in range(7) for n in range(0, 30)]
    df = spark.createDataFrame(rows, "start date, n int")
    for start, n, got in df.select("start", "n", weekend_days("start", F.col("n"))).collect():
        want = sum(1 for k in range(n) if (start + dt.timedelta(days=k)).weekday() >= 5)
        assert got == want


def test_report_metrics_and_order(spark):
    rooms = _rooms(spark, [("AOB", "Queen"), ("CAS", "King"), ("FNA", "King"), ("HBB", "Queen")])
    stays = _stays(
        spark,
        [
            (10001, "AOB", D(2017, 6, 1), D(2017, 6, 10), "900.00"),
            (10002, "AOB", D(2018, 1, 30), D(2018, 2, 2), "100.50"),
            (10003, "AOB", D(2018, 7, 1), D(2018, 7, 5), "200.50"),
            (10004, "AOB", D(2018, 7, 16), D(2018, 7, 18), "300.00"),
            (10005, "AOB", D(2018, 7, 20), D(2018, 7, 22), "400.00"),
            (10005, "AOB", D(2018, 7, 20), D(2018, 7, 22), "400.00"),  # exact repeat counts once
            (10006, "CAS", D(2018, 3, 1), D(2018, 3, 3), "250.00"),
            (10007, "CAS", D(2018, 7, 12), D(2018, 7, 15), "350.00"),
            (10008, "CAS", D(2018, 8, 1), D(2018, 8, 20), "1900.00"),
            (20001, "FNA", D(2018, 5, 1), D(2018, 5, 2), "125.00"),
            (20002, "HBB", D(2018, 8, 8), D(2018, 8, 10), "275.00"),
            (20003, "ZZZ", D(2018, 6, 1), D(2018, 6, 2), None),  # not a catalogue room
        ],
    )
    rows = reports.room_report(rooms, stays, "2018-07-15").collect()
    assert [(r.room_code, r.popularity, r.days_until_next_checkin, r.stay_duration) for r in rows] == [
        ("AOB", 0.09, 5, 4),
        ("CAS", 0.01, 17, 2),
    ]
    trailing = {r.room_code: r.popularity for r in reports.room_popularity(stays, "2018-07-15", trailing=True).collect()}
    assert trailing == {"AOB": 0.04, "CAS": 0.01, "FNA": 0.01, "ZZZ": 0.01}
    everyone = reports.room_report(rooms, stays, "2018-07-15", how="left").collect()
    assert [r.room_code for r in everyone] == ["AOB", "CAS", "FNA", "HBB"]
    report = {r.room_code: r for r in revenue.revenue_report(rooms, stays, 2018).collect()}
    assert (report["AOB"].feb, report["AOB"].jul, report["AOB"].total) == (101, 901, 1001)
    assert report["HBB"].aug == 275 and report["HBB"].jan is None


def test_endpoint_and_nights_blocking(spark):
    stays = _stays(
        spark,
        [
            (10008, "CAS", D(2018, 8, 1), D(2018, 8, 20), "1900.00"),
            (20002, "HBB", D(2018, 8, 8), D(2018, 8, 10), "275.00"),
            (30001, "HBB", None, D(2018, 8, 11), "1.00"),  # a stay with a missing date is tested on the other
        ],
    )
    req = spark.createDataFrame([(1, "CAS", D(2018, 8, 10), D(2018, 8, 12)), (2, "HBB", D(2018, 8, 10), D(2018, 8, 12))],
                                "request_id long, room_code string, start_date date, end_date date")
    assert sorted((r.request_id, r.code) for r in availability.conflicts(req, stays).collect()) == [(2, 20002), (2, 30001)]
    assert sorted((r.request_id, r.code) for r in availability.conflicts_nights(req, stays).collect()) == [(1, 10008)]
    assert sorted((r.request_id, r.code) for r in availability.missed_conflicts(req, stays).collect()) == [(1, 10008)]
