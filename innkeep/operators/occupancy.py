"""Occupancy of the rooms night by night, and stays that touch or collide.

A stay occupies its room from its arrival night up to the night before
departure.  Jobs that need nights expand each stay to its nights (or to the
months it spans) and then work on distinct ``(room, night)`` keys, so a room
holding a large share of the stays still yields at most one row per night.
"""

from __future__ import annotations

import datetime as dt
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innkeep.operators.stays import as_date, distinct_stays


def _catalogue_stays(res: DataFrame, rooms: DataFrame) -> DataFrame:
    return distinct_stays(res).join(rooms.select("room_code"), "room_code", "left_semi")


def occupied_nights(res: DataFrame, rooms: DataFrame, first=None, last=None) -> DataFrame:
    """Distinct ``(room_code, night)`` of catalogue rooms occupied by some stay, optionally clipped."""
    stays = res.where(F.col("check_out") > F.col("check_in")).join(rooms.select("room_code"), "room_code", "left_semi")
    lo = F.col("check_in")
    hi = F.date_sub("check_out", 1)
    if first is not None:
        lo = F.greatest(lo, as_date(first))
        stays = stays.where(F.col("check_out") > as_date(first))
    if last is not None:
        hi = F.least(hi, as_date(last))
        stays = stays.where(F.col("check_in") <= as_date(last))
    return stays.select("room_code", F.explode(F.sequence(lo, hi)).alias("night")).distinct()


def nightly_occupancy(res: DataFrame, rooms: DataFrame, first="2024-01-01", last="2026-12-30") -> DataFrame:
    """For every night in ``[first, last]``: occupied catalogue rooms and their share of the catalogue."""
    n_rooms = rooms.count()
    per_night = occupied_nights(res, rooms, first, last).groupBy("night").agg(F.count(F.lit(1)).alias("occupied_rooms"))
    spark = res.sparkSession
    d0, d1 = dt.date.fromisoformat(str(first)), dt.date.fromisoformat(str(last))
    calendar = spark.range((d1 - d0).days + 1).select(F.date_add(F.lit(d0), F.col("id").cast("int")).alias("night"))
    occupied = F.coalesce("occupied_rooms", F.lit(0)).cast("bigint")
    share = (occupied / F.lit(n_rooms)).cast("double") if n_rooms else F.lit(None).cast("double")
    return calendar.join(per_night, "night", "left").select("night", occupied.alias("occupied_rooms"), share.alias("occupancy"))


def occupancy_by_bed_type(res: DataFrame, rooms: DataFrame, first="2024-01-01", last="2026-12-30") -> DataFrame:
    """For every night in ``[first, last]`` and bed type: its rooms, how many are occupied, and their share.

    Bed types that differ only in the case of A-Z or in outer spaces are one.
    """
    bed = F.trim(F.translate("bed_type", ascii_uppercase, ascii_lowercase))
    types = rooms.select("room_code", bed.alias("bed_type"))
    nights = F.explode(F.sequence(as_date(first), as_date(last))).alias("night")
    grid = types.groupBy("bed_type").agg(F.count(F.lit(1)).alias("n_rooms")).select(nights, "bed_type", "n_rooms")
    taken = occupied_nights(res, rooms, first, last).join(types, "room_code").groupBy("night", "bed_type").agg(F.count(F.lit(1)).alias("taken"))
    occupied = F.coalesce("taken", F.lit(0)).cast("bigint")
    return grid.join(taken, ["night", "bed_type"], "left").select(
        "night", "bed_type", "n_rooms", occupied.alias("occupied_rooms"), (occupied / F.col("n_rooms")).alias("occupancy")
    )


def occupied_runs(res: DataFrame, rooms: DataFrame) -> DataFrame:
    """Per catalogue room, maximal runs of consecutive occupied nights and the stays in each.

    Runs come from the gaps-and-islands rule on distinct nights (night minus
    its position within the room is constant along a run).  A stay lies in
    exactly one run, the one holding its first night, so stays are counted by
    joining their arrival to the night-to-run map.
    """
    nights = occupied_nights(res, rooms)
    pos = F.row_number().over(Window.partitionBy("room_code").orderBy("night"))
    runs = nights.withColumn("grp", F.date_sub("night", pos))
    run_of_night = runs.withColumn("run_start", F.min("night").over(Window.partitionBy("room_code", "grp")))
    bounds = runs.groupBy("room_code", "grp").agg(F.min("night").alias("run_start"), F.date_add(F.max("night"), 1).alias("run_end"))
    stays = _catalogue_stays(res, rooms).where(F.col("check_out") > F.col("check_in"))
    counts = (
        stays.select("room_code", F.col("check_in").alias("night"))
        .join(run_of_night.select("room_code", "night", "run_start"), ["room_code", "night"], "inner")
        .groupBy("room_code", "run_start")
        .agg(F.count(F.lit(1)).alias("n_stays"))
    )
    return bounds.join(counts, ["room_code", "run_start"], "left").select(
        "room_code", "run_start", "run_end", F.coalesce("n_stays", F.lit(0)).cast("bigint").alias("n_stays")
    )


def room_nights_by_month(res: DataFrame, rooms: DataFrame) -> DataFrame:
    """Per catalogue room and calendar month: nights sold (stays split at month ends) and arrivals.

    Each stay is expanded to the months it spans, not to its nights, and its
    nights in each month come from date arithmetic.
    """
    stays = _catalogue_stays(res, rooms).where(F.col("check_out") > F.col("check_in"))
    months = stays.select(
        "room_code",
        "check_in",
        "check_out",
        F.explode(
            F.sequence(F.trunc("check_in", "month"), F.trunc(F.date_sub("check_out", 1), "month"), F.expr("interval 1 month"))
        ).alias("m"),
    )
    nights = F.datediff(F.least("check_out", F.add_months("m", 1)), F.greatest("check_in", "m"))
    arrival = (F.trunc("check_in", "month") == F.col("m")).cast("int")
    return months.groupBy("room_code", F.year("m").alias("year"), F.month("m").alias("month")).agg(
        F.sum(nights).cast("bigint").alias("nights_sold"), F.sum(arrival).cast("bigint").alias("arrivals")
    )


def _row_id(prefix: str):
    cols = ["code", "room_code", "check_in", "check_out", "rate", "last_name", "first_name", "adults", "kids"]
    return F.struct(*[F.col(f"{prefix}{c}").alias(c) for c in cols])


def _prefixed(df: DataFrame, prefix: str) -> DataFrame:
    return df.select(*[F.col(c).alias(f"{prefix}{c}") for c in df.columns])


def double_bookings(res: DataFrame) -> DataFrame:
    """Pairs of different stays in the same room sharing at least one night.

    Two stays share a night exactly when one arrives on a night of the other,
    so every stay's nights are joined to arrivals on ``(room, day)``; the
    pair is then written with the smaller ``(check_in, check_out, code)``
    first and de-duplicated (two stays arriving together meet both ways).
    """
    stays = distinct_stays(res).where(
        F.col("room_code").isNotNull() & F.col("check_in").isNotNull() & (F.col("check_out") > F.col("check_in"))
    )
    a = _prefixed(stays, "a_").select("*", F.explode(F.sequence("a_check_in", F.date_sub("a_check_out", 1))).alias("day"))
    b = _prefixed(stays, "b_")
    met = a.join(b, (a.a_room_code == b.b_room_code) & (a.day == b.b_check_in), "inner").where(_row_id("a_") != _row_id("b_"))
    # Order each pair by (check_in, check_out, code), then by the whole row, so
    # a pair found from both sides is written the same way and kept once.
    key_a = F.struct("a_check_in", "a_check_out", "a_code")
    key_b = F.struct("b_check_in", "b_check_out", "b_code")
    a_first = (key_a < key_b) | ((key_a == key_b) & (F.to_json(_row_id("a_")) < F.to_json(_row_id("b_"))))
    pick = lambda x, y: F.when(a_first, F.col(x)).otherwise(F.col(y))
    out = met.select(
        F.col("a_room_code").alias("room_code"),
        pick("a_code", "b_code").alias("code_1"),
        pick("a_check_in", "b_check_in").alias("check_in_1"),
        pick("a_check_out", "b_check_out").alias("check_out_1"),
        pick("b_code", "a_code").alias("code_2"),
        pick("b_check_in", "a_check_in").alias("check_in_2"),
        pick("b_check_out", "a_check_out").alias("check_out_2"),
        F.struct(pick("a_rate", "b_rate"), pick("a_last_name", "b_last_name"), pick("a_first_name", "b_first_name"),
                 pick("a_adults", "b_adults"), pick("a_kids", "b_kids")).alias("rest_1"),
        F.struct(pick("b_rate", "a_rate"), pick("b_last_name", "a_last_name"), pick("b_first_name", "a_first_name"),
                 pick("b_adults", "a_adults"), pick("b_kids", "a_kids")).alias("rest_2"),
    ).distinct()
    return out.select(
        "room_code",
        "code_1",
        "check_in_1",
        "check_out_1",
        "code_2",
        "check_in_2",
        "check_out_2",
        F.datediff(F.least("check_out_1", "check_out_2"), F.greatest("check_in_1", "check_in_2")).cast("int").alias("shared_nights"),
    )


def same_day_turnovers(res: DataFrame) -> DataFrame:
    """Ordered pairs of different stays of a room where one leaves on the day the other arrives."""
    stays = distinct_stays(res).where(F.col("room_code").isNotNull())
    out = _prefixed(stays.where(F.col("check_out").isNotNull()), "a_")
    inn = _prefixed(stays.where(F.col("check_in").isNotNull()), "b_")
    return (
        out.join(inn, (out.a_room_code == inn.b_room_code) & (out.a_check_out == inn.b_check_in), "inner")
        .where(_row_id("a_") != _row_id("b_"))
        .select(
            F.col("a_room_code").alias("room_code"),
            F.col("a_check_out").alias("day"),
            F.col("a_code").alias("code_out"),
            F.col("b_code").alias("code_in"),
        )
    )


def guest_stays(res: DataFrame) -> DataFrame:
    """Per guest name as stored: stays, nights and total amount charged."""
    return (
        distinct_stays(res)
        .where(F.col("last_name").isNotNull() & F.col("first_name").isNotNull())
        .groupBy("last_name", "first_name")
        .agg(
            F.count(F.lit(1)).alias("n_stays"),
            F.sum(F.datediff("check_out", "check_in")).cast("bigint").alias("nights"),
            F.sum("rate").cast("decimal(18,2)").alias("total_rate"),
        )
    )


# Check SQL (DuckDB) in the plain form: theta joins and per-night expansion.
DOUBLE_BOOKINGS_SQL = """
WITH s AS (SELECT DISTINCT * FROM reservations
           WHERE room_code IS NOT NULL AND check_in IS NOT NULL AND check_out > check_in)
SELECT a.room_code, a.code AS code_1, a.check_in AS check_in_1, a.check_out AS check_out_1,
       b.code AS code_2, b.check_in AS check_in_2, b.check_out AS check_out_2,
       CAST(least(a.check_out, b.check_out) - greatest(a.check_in, b.check_in) AS INTEGER) AS shared_nights
FROM s a JOIN s b ON a.room_code = b.room_code AND a.check_in < b.check_out AND b.check_in < a.check_out
WHERE (a.check_in, a.check_out, a.code) < (b.check_in, b.check_out, b.code)
   OR ((a.check_in, a.check_out, a.code) = (b.check_in, b.check_out, b.code) AND CAST(a AS VARCHAR) < CAST(b AS VARCHAR))
"""

SAME_DAY_TURNOVERS_SQL = """
WITH s AS (SELECT DISTINCT * FROM reservations WHERE room_code IS NOT NULL)
SELECT a.room_code, a.check_out AS day, a.code AS code_out, b.code AS code_in
FROM s a JOIN s b ON a.room_code = b.room_code AND a.check_out = b.check_in
WHERE (a.code, a.room_code, a.check_in, a.check_out, a.rate, a.last_name, a.first_name, a.adults, a.kids)
      IS DISTINCT FROM (b.code, b.room_code, b.check_in, b.check_out, b.rate, b.last_name, b.first_name, b.adults, b.kids)
"""

GUEST_STAYS_SQL = """
SELECT last_name, first_name, count(*) AS n_stays, CAST(sum(check_out - check_in) AS BIGINT) AS nights,
       CAST(sum(rate) AS DECIMAL(18,2)) AS total_rate
FROM (SELECT DISTINCT * FROM reservations)
WHERE last_name IS NOT NULL AND first_name IS NOT NULL
GROUP BY last_name, first_name
"""

NIGHTLY_OCCUPANCY_SQL = """
WITH nights AS (SELECT CAST(d AS DATE) AS night FROM range(DATE '2024-01-01', DATE '2026-12-31', INTERVAL 1 DAY) t(d)),
occ AS (
  SELECT n.night, count(DISTINCT s.room_code) AS occupied_rooms
  FROM nights n JOIN reservations s ON s.check_in <= n.night AND s.check_out > n.night
  WHERE s.room_code IN (SELECT room_code FROM rooms)
  GROUP BY n.night)
SELECT n.night, coalesce(o.occupied_rooms, 0) AS occupied_rooms,
       CAST(coalesce(o.occupied_rooms, 0) AS DOUBLE) / (SELECT count(*) FROM rooms) AS occupancy
FROM nights n LEFT JOIN occ o USING (night)
"""

OCCUPANCY_BY_BED_TYPE_SQL = f"""
WITH nights AS (SELECT CAST(d AS DATE) AS night FROM range(DATE '2024-01-01', DATE '2026-12-31', INTERVAL 1 DAY) t(d)),
r AS (SELECT room_code, trim(translate(bed_type, '{ascii_uppercase}', '{ascii_lowercase}'), ' ') AS bed_type FROM rooms),
t AS (SELECT bed_type, count(*) AS n_rooms FROM r GROUP BY bed_type),
occ AS (
  SELECT n.night, r.bed_type, count(DISTINCT s.room_code) AS taken
  FROM nights n JOIN reservations s ON s.check_in <= n.night AND s.check_out > n.night JOIN r USING (room_code)
  GROUP BY n.night, r.bed_type)
SELECT n.night, t.bed_type, t.n_rooms, coalesce(o.taken, 0) AS occupied_rooms, coalesce(o.taken, 0) / t.n_rooms AS occupancy
FROM nights n CROSS JOIN t LEFT JOIN occ o USING (night, bed_type)
"""

ROOM_NIGHTS_BY_MONTH_SQL = """
WITH s AS (SELECT DISTINCT * FROM reservations WHERE check_out > check_in AND room_code IN (SELECT room_code FROM rooms)),
n AS (SELECT room_code, CAST(unnest(range(check_in, check_out, INTERVAL 1 DAY)) AS DATE) AS night FROM s),
a AS (SELECT room_code, year(check_in) AS y, month(check_in) AS m, count(*) AS arrivals FROM s GROUP BY ALL),
ns AS (SELECT room_code, year(night) AS y, month(night) AS m, count(*) AS nights_sold FROM n GROUP BY ALL)
SELECT room_code, CAST(y AS INTEGER) AS year, CAST(m AS INTEGER) AS month,
       coalesce(nights_sold, 0) AS nights_sold, coalesce(arrivals, 0) AS arrivals
FROM ns FULL JOIN a USING (room_code, y, m)
"""

OCCUPIED_RUNS_SQL = """
WITH s AS (SELECT DISTINCT * FROM reservations WHERE check_out > check_in AND room_code IN (SELECT room_code FROM rooms)),
n AS (SELECT DISTINCT room_code, CAST(unnest(range(check_in, check_out, INTERVAL 1 DAY)) AS DATE) AS night FROM s),
g AS (SELECT room_code, night, night - CAST(row_number() OVER (PARTITION BY room_code ORDER BY night) AS INTEGER) AS grp FROM n),
r AS (SELECT room_code, min(night) AS run_start, max(night) + 1 AS run_end FROM g GROUP BY room_code, grp)
SELECT r.room_code, r.run_start, CAST(r.run_end AS DATE) AS run_end,
       (SELECT count(*) FROM s WHERE s.room_code = r.room_code AND s.check_in >= r.run_start AND s.check_in < r.run_end) AS n_stays
FROM r
"""
