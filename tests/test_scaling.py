"""How much work the jobs leave behind or move; all rows are made up for the tests."""

import datetime as dt
import os
from decimal import Decimal

from innkeep.operators import availability, propensity, quality
from innkeep.operators.requests import type_requests
from innkeep.session import checkpoint_root, cut_lineage
from innkeep.sources.tables import BOOKING_REQUESTS_SCHEMA, RESERVATIONS_SCHEMA

ROOMS = [(c, c, 1, "King", 2, Decimal("90.00"), "plain") for c in "AB"]


def stay(code, room_code, first, nights=1):
    return (code, room_code, first, first + dt.timedelta(days=nights), Decimal("80.00"), "SMITH", "ANN", 1, 0)


def shuffle_files(spark):
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    return {f for top in folders for _, _, files in os.walk(top) for f in files if f.startswith("shuffle_") and f.endswith(".data")}


def test_a_stored_stage_leaves_no_shuffle_files(spark):
    before = shuffle_files(spark)
    stored = cut_lineage(spark.range(1000).selectExpr("id % 7 as k").groupBy("k").count())
    assert not shuffle_files(spark) - before
    assert stored.count() == 7


def test_free_windows_need_no_stored_rounds(spark):
    root = checkpoint_root(spark).removeprefix("file:")
    stages = lambda: set(os.listdir(root)) if os.path.isdir(root) else set()
    day = dt.date(2025, 3, 1)
    held = spark.createDataFrame([stay(i, "A", day + dt.timedelta(days=2 * i)) for i in range(50)], RESERVATIONS_SCHEMA)
    asked = spark.createDataFrame([(1, "A", day, day), (2, "B", day, day), (3, "A", day, dt.date(9000, 1, 1))], "request_id long, room_code string, start_date date, end_date date")
    before = stages()
    found = {r.request_id: r.first_shift for r in availability.next_free_window(asked, held).collect()}
    assert found == {1: 100, 2: 0, 3: 100}
    assert stages() == before


def test_fitting_spreads_many_rows_over_tasks(spark):
    rows = spark.range(10_000).coalesce(1)
    assert propensity.spread(rows, "id", 100).rdd.getNumPartitions() == 100
    assert propensity.spread(rows, "id").rdd.getNumPartitions() == 1


def test_keys_are_counted_by_as_many_tasks_as_the_table_needs(spark, monkeypatch):
    monkeypatch.setattr(quality, "ROWS_PER_TASK", 10)
    day = dt.date(2025, 3, 1)
    rows = [stay(i, "AB"[i % 2], day + dt.timedelta(days=i)) for i in range(990)] + [stay(5, "B", day + dt.timedelta(days=5), 3)] * 10
    stays = cut_lineage(spark.createDataFrame(rows, RESERVATIONS_SCHEMA))
    found = quality.unique_violations(stays, "reservations", "unique_check_in", ["room_code", "check_in"])
    assert found.rdd.getNumPartitions() == 100
    assert [tuple(r) for r in found.collect()] == [("reservations", "unique_check_in", "B|2025-03-06", 11)]
    assert [tuple(r) for r in quality.key_violations(stays, "reservations", "code").collect()] == [("reservations", "5", 11)]


def test_a_filter_on_typed_requests_parses_each_date_a_few_times(spark):
    raw = spark.createDataFrame([], BOOKING_REQUESTS_SCHEMA)
    plan = type_requests(raw).where("reject_reason is null")._jdf.queryExecution().optimizedPlan().toString()
    assert 4 <= plan.count("RLIKE") <= 16


def test_stays_are_read_as_one_number_for_64_days(spark):
    day = dt.date(1969, 11, 3)
    rows = [stay(i, "AB"[i % 2], day + dt.timedelta(days=i * 7 % 300), i % 5) for i in range(80)] + [stay(99, "A", day + dt.timedelta(days=400), 200)]
    stays = spark.createDataFrame(rows, RESERVATIONS_SCHEMA)
    for mode in availability.MODES:
        spans = availability.stay_block_spans(stays, mode).collect()
        assert len(spans) == len({(r.room_code, r.first) for r in spans}) <= 18
        found = {(r.room_code, dt.date(1970, 1, 1) + dt.timedelta(days=r.first + i)) for r in spans for i in range(64) if r.days >> i & 1}
        assert found == set(map(tuple, availability.stay_block_days(stays, mode).collect()))
