"""Revenue by room and checkout month.

A stay's ``rate`` is the amount charged for the whole stay and is booked in
the month of its departure; amounts are summed as given and rounded half-up
to whole units once, after summing.  Every job aggregates the stays first and
only then matches the (much smaller) per-room result to the catalogue.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.functions.columns import round_half_up_long
from innkeep.operators.stays import as_date, distinct_stays

MONTH_COLUMNS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def period_revenue(res: DataFrame, rooms: DataFrame, start, end) -> DataFrame:
    """Per catalogue room: rounded sum of rates of stays departing in the closed period, by room code."""
    in_period = F.col("check_out").between(as_date(start), as_date(end))
    per_room = (
        distinct_stays(res.where(in_period))
        .groupBy("room_code")
        .agg(round_half_up_long(F.sum("rate")).alias("revenue"))
    )
    return per_room.join(rooms.select("room_code"), "room_code", "left_semi").orderBy("room_code")


def revenue_report(rooms: DataFrame, res: DataFrame, year: int) -> DataFrame:
    """One row per catalogue room: revenue of each checkout month of ``year`` and the year total.

    Twelve conditional sums and the total come from one aggregate over one
    scan; the year filter reaches the Parquet reader as a date range.  A cell
    with no rate is null; the total is the unrounded year sum rounded once.
    """
    first, last = dt.date(year, 1, 1), dt.date(year, 12, 31)
    month = F.month("check_out")
    sums = [round_half_up_long(F.sum(F.when(month == m, F.col("rate")))).alias(name) for m, name in enumerate(MONTH_COLUMNS, 1)]
    per_room = (
        distinct_stays(res.where(F.col("check_out").between(F.lit(first), F.lit(last))))
        .groupBy("room_code")
        .agg(*sums, round_half_up_long(F.sum("rate")).alias("total"))
    )
    return (
        rooms.select("room_code")
        .join(per_room, "room_code", "left")
        .select("room_code", *MONTH_COLUMNS, "total")
        .orderBy("room_code")
    )


def revenue_by_room_month(res: DataFrame, rooms: DataFrame) -> DataFrame:
    """Long form: per catalogue room, year and checkout month, rounded revenue and number of stays."""
    per_month = (
        distinct_stays(res.where(F.col("check_out").isNotNull()))
        .groupBy("room_code", F.year("check_out").alias("year"), F.month("check_out").alias("month"))
        .agg(round_half_up_long(F.sum("rate")).alias("revenue"), F.count(F.lit(1)).alias("n_stays"))
    )
    return per_month.join(rooms.select("room_code"), "room_code", "left_semi").select(
        "room_code", "year", "month", "revenue", "n_stays"
    )


def average_nightly_rate(res: DataFrame, rooms: DataFrame) -> DataFrame:
    """Per catalogue room and checkout month: amount charged per night sold.

    Revenue reports book a stay's whole amount in its departure month, which
    mixes price with length of stay.  This divides the month's summed rates
    by the nights of the same stays (distinct stays with a rate and
    ``check_out`` after ``check_in``), to 2 places half-up.
    """
    stays = distinct_stays(res.where(F.col("rate").isNotNull() & (F.col("check_out") > F.col("check_in"))))
    per_month = stays.groupBy("room_code", F.year("check_out").alias("year"), F.month("check_out").alias("month")).agg(
        F.sum("rate").alias("amount"),
        F.sum(F.datediff("check_out", "check_in")).alias("nights"),
        F.count(F.lit(1)).alias("n_stays"),
    )
    return per_month.join(rooms.select("room_code"), "room_code", "left_semi").select(
        "room_code",
        "year",
        "month",
        F.col("n_stays").cast("bigint"),
        F.col("nights").cast("bigint"),
        F.round(F.col("amount") / F.col("nights").cast("decimal(20,0)"), 2).cast("decimal(12,2)").alias("rate_per_night"),
    )


# Check SQL (DuckDB) of the revenue jobs with the default periods.
PERIOD_REVENUE_SQL = """
SELECT room_code, CAST(round(sum(rate), 0) AS BIGINT) AS revenue
FROM (SELECT DISTINCT * FROM reservations)
WHERE check_out BETWEEN DATE '2025-04-01' AND DATE '2025-09-30' AND room_code IN (SELECT room_code FROM rooms)
GROUP BY room_code ORDER BY room_code
"""

REVENUE_REPORT_SQL = "SELECT r.room_code, " + ", ".join(
    f"CAST(round(sum(s.rate) FILTER (WHERE month(s.check_out) = {m}), 0) AS BIGINT) AS {name}"
    for m, name in enumerate(MONTH_COLUMNS, 1)
) + """, CAST(round(sum(s.rate), 0) AS BIGINT) AS total
FROM rooms r LEFT JOIN (SELECT DISTINCT * FROM reservations) s
  ON s.room_code = r.room_code AND year(s.check_out) = 2025
GROUP BY r.room_code ORDER BY r.room_code
"""

REVENUE_BY_ROOM_MONTH_SQL = """
SELECT room_code, CAST(year(check_out) AS INTEGER) AS year, CAST(month(check_out) AS INTEGER) AS month,
       CAST(round(sum(rate), 0) AS BIGINT) AS revenue, count(*) AS n_stays
FROM (SELECT DISTINCT * FROM reservations)
WHERE check_out IS NOT NULL AND room_code IN (SELECT room_code FROM rooms)
GROUP BY ALL
"""

# In whole cents, as DuckDB divides decimals in floating point: round half away from zero.
AVERAGE_NIGHTLY_RATE_SQL = """
SELECT room_code, year, month, n_stays, nights,
       CAST(CAST(sign(c) * ((2 * abs(c) + nights) // (2 * nights)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) AS rate_per_night
FROM (
  SELECT room_code, CAST(year(check_out) AS INTEGER) AS year, CAST(month(check_out) AS INTEGER) AS month,
         count(*) AS n_stays, CAST(sum(check_out - check_in) AS BIGINT) AS nights,
         CAST(sum(rate) * 100 AS BIGINT) AS c
  FROM (SELECT DISTINCT * FROM reservations)
  WHERE rate IS NOT NULL AND check_out > check_in AND room_code IN (SELECT room_code FROM rooms)
  GROUP BY ALL
)
"""
