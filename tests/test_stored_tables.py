"""Stored tables keep their rows, and typed text is read strictly; all rows are made up for the tests."""

import datetime as dt
import os

import pytest

from innkeep.functions.columns import parse_count, parse_strict_date
from innkeep.plans import jobs


def room(code, name):
    return (code, name, 1, "King", 2, None, "plain")


def stay(code, room_code, day, last="SMITH"):
    return (code, room_code, dt.date(2025, 3, day), dt.date(2025, 3, day + 1), None, last, "ANN", 1, 0)


@pytest.mark.parametrize("text", ["2025-03-01\n", "\n2025-03-01", " 2025-03-01"])
def test_dates_allow_nothing_around_them(spark, text):
    row = spark.createDataFrame([(text, "2\n")], "d string, n string").select(parse_strict_date("d"), parse_count("n")).first()
    assert tuple(row) == (None, None)


def test_booking_into_a_stored_table_needs_a_batch_name(spark):
    with pytest.raises(ValueError):
        jobs.book_and_append_job(spark, "unused", table="stored")
