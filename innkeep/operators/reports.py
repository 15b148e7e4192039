"""The room report and its per-room metrics, as of a given day.

* popularity: nights of completed stays over a 180-day yardstick, to 2 places.
  Every past stay counts (not only the last 180 days), so it can exceed 1;
  ``trailing=True`` keeps only stays that began within the last 180 days.
* days_until_next_checkin: days to the next booked arrival after tomorrow.
* stay_duration: nights of the stay with the latest departure before the day.

``room_report`` computes all three in one aggregate over one scan of the
stays, then joins the result to the catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innkeep.operators.ranking import rank_within
from innkeep.operators.stays import ROOM_ATTRIBUTES, as_date, distinct_stays

POPULARITY_DAYS = 180
# Radix for packing a day number and a night count into one long.
_PACK = 1 << 24


def _nights():
    return F.datediff("check_out", "check_in")


def _popularity(nights_sum, days: int):
    exact = nights_sum.cast("decimal(20,0)") / F.lit(days).cast("decimal(10,0)")
    return F.round(exact, 2).cast("double")


def room_popularity(res: DataFrame, as_of, days: int = POPULARITY_DAYS, trailing: bool = False) -> DataFrame:
    """Per room code: completed nights divided by ``days``, rounded half-up to 2 places."""
    d = as_date(as_of)
    done = (F.col("check_in") < d) & (F.col("check_out") < d) & F.col("room_code").isNotNull()
    if trailing:
        done = done & (F.datediff(d, "check_in") <= days)
    return (
        distinct_stays(res.where(done))
        .groupBy("room_code")
        .agg(_popularity(F.sum(_nights()), days).alias("popularity"))
    )


def next_arrival(res: DataFrame, as_of) -> DataFrame:
    """Per room code: days from ``as_of`` to the earliest arrival later than the day after it."""
    d = as_date(as_of)
    return (
        res.where(F.col("room_code").isNotNull() & (F.col("check_in") > F.date_add(d, 1)))
        .groupBy("room_code")
        .agg(F.min(F.datediff("check_in", d)).cast("int").alias("days_until_next_checkin"))
    )


def latest_checkout(res: DataFrame, as_of) -> DataFrame:
    """Per room code: the latest departure day before ``as_of``."""
    d = as_date(as_of)
    return (
        res.where(F.col("room_code").isNotNull() & (F.col("check_out") < d))
        .groupBy("room_code")
        .agg(F.max("check_out").alias("latest_checkout"))
    )


def last_stay(res: DataFrame, as_of) -> DataFrame:
    """Every stay ending on its room's latest departure day before ``as_of``, with its nights.

    The per-room latest day is one row per room, joined back on
    ``(room_code, check_out)``; only stays departing before the day are read
    on either side.
    """
    d = as_date(as_of)
    before = distinct_stays(res.where(F.col("check_out") < d))
    latest = latest_checkout(res, as_of).withColumnRenamed("latest_checkout", "check_out")
    return before.join(latest, ["room_code", "check_out"], "left_semi").select(
        "room_code", "code", "check_in", "check_out", _nights().cast("int").alias("stay_duration")
    )


def room_metrics(res: DataFrame, as_of, days: int = POPULARITY_DAYS) -> DataFrame:
    """The three report metrics per room code, from one aggregate over the distinct stays."""
    d = as_date(as_of)
    completed = (F.col("check_in") < d) & (F.col("check_out") < d)
    upcoming = F.col("check_in") > F.date_add(d, 1)
    departed = (F.col("check_out") < d) & F.col("check_in").isNotNull()
    # The latest departure and, on a tie, the longest stay, packed into one
    # long (departure day number, then nights) so the aggregate stays a hash
    # aggregate: max over the packed value picks both at once.
    packed = F.unix_date("check_out").cast("long") * _PACK + (_nights() + _PACK // 2)
    latest = F.max(F.when(departed, packed))
    return (
        distinct_stays(res)
        .where(F.col("room_code").isNotNull())
        .groupBy("room_code")
        .agg(
            _popularity(F.sum(F.when(completed, _nights())), days).alias("popularity"),
            F.min(F.when(upcoming, F.datediff("check_in", d))).cast("int").alias("days_until_next_checkin"),
            (F.pmod(latest, F.lit(_PACK)) - _PACK // 2).cast("int").alias("stay_duration"),
        )
    )


REPORT_COLUMNS = ["room_code", *ROOM_ATTRIBUTES, "popularity", "days_until_next_checkin", "stay_duration"]


def room_report(rooms: DataFrame, res: DataFrame, as_of, how: str = "inner", days: int = POPULARITY_DAYS) -> DataFrame:
    """Catalogue attributes and the three metrics per room, in report order.

    ``how='inner'`` keeps only rooms having all three metrics; ``how='left'``
    keeps every catalogue room, with a null for each metric it lacks, sorted
    last.  Order: popularity descending, next arrival ascending, last stay
    descending, then room code.
    """
    metrics = room_metrics(res, as_of, days)
    if how == "inner":
        metrics = metrics.where(
            F.col("popularity").isNotNull()
            & F.col("days_until_next_checkin").isNotNull()
            & F.col("stay_duration").isNotNull()
        )
        joined = rooms.join(metrics, "room_code", "inner")
    else:
        joined = rooms.join(metrics, "room_code", "left")
    return joined.select(*REPORT_COLUMNS).orderBy(
        F.col("popularity").desc_nulls_last(),
        F.col("days_until_next_checkin").asc_nulls_last(),
        F.col("stay_duration").desc_nulls_last(),
        F.col("room_code").asc(),
    )


def room_reports_by_day(rooms: DataFrame, res: DataFrame, first, last, days: int = POPULARITY_DAYS) -> DataFrame:
    """The room report (``how='inner'``) of every day from ``first`` to ``last``, with each room's ``place`` in it.

    The stays are read once.  Each stay changes its room's metrics on three days
    only: when it counts as completed, when it becomes the latest to have ended,
    and when its arrival is no longer ahead.  Running values over those changes
    give every day's metrics, so the work doesn't grow with stays times days.
    """
    lo, hi = as_date(first), as_date(last)
    change = lambda day, nights=None, left=None, arrival=None: F.struct(
        day.alias("as_of"),
        (F.lit(None).cast("long") if nights is None else nights.cast("long")).alias("nights"),
        (F.lit(None).cast("long") if left is None else left).alias("left"),
        (F.lit(None).cast("date") if arrival is None else arrival).alias("arrival"),
    )
    dated = F.col("check_in").isNotNull() & F.col("check_out").isNotNull()
    packed = F.unix_date("check_out").cast("long") * _PACK + (_nights() + _PACK // 2)
    changes = F.array(
        F.when(dated, change(F.greatest(F.date_add(F.greatest("check_in", "check_out"), 1), lo), nights=_nights())),
        F.when(dated, change(F.greatest(F.date_add("check_out", 1), lo), left=packed)),
        F.when(F.col("check_in").isNotNull(), change(F.least(F.date_sub("check_in", 2), hi), arrival=F.col("check_in"))),
    )
    changed = (
        distinct_stays(res)
        .join(rooms.select("room_code"), "room_code", "left_semi")
        .select("room_code", F.explode(F.array_compact(changes)).alias("c"))
        .select("room_code", "c.*")
        .where(F.col("as_of").between(lo, hi))
        .groupBy("room_code", "as_of")
        .agg(F.sum("nights").alias("nights"), F.max("left").alias("left"), F.min("arrival").alias("arrival"))
    )
    grid = rooms.select("room_code", F.explode(F.sequence(lo, hi)).alias("as_of"))
    in_room = Window.partitionBy("room_code").orderBy("as_of")  # a row for each day
    so_far, ahead = in_room.rowsBetween(Window.unboundedPreceding, 0), in_room.rowsBetween(0, Window.unboundedFollowing)
    metrics = grid.join(changed, ["room_code", "as_of"], "left").select(
        "as_of",
        "room_code",
        _popularity(F.sum("nights").over(so_far), days).alias("popularity"),
        F.datediff(F.min("arrival").over(ahead), "as_of").cast("int").alias("days_until_next_checkin"),
        (F.pmod(F.max("left").over(so_far), F.lit(_PACK)) - _PACK // 2).cast("int").alias("stay_duration"),
    )
    order = F.struct((-F.col("popularity")).alias("p"), "days_until_next_checkin", (-F.col("stay_duration")).alias("s"), "room_code")
    placed = rank_within(metrics.dropna().withColumn("report_order", order), "as_of", "report_order", out="place")
    return placed.select("as_of", "place", "room_code", "popularity", "days_until_next_checkin", "stay_duration")


# Check SQL (DuckDB) of the metrics and the report, as of 2025-07-15.
ROOM_POPULARITY_SQL = """
SELECT room_code, CAST(round(CAST(sum(check_out - check_in) AS DECIMAL(20,0)) / 180, 2) AS DOUBLE) AS popularity
FROM (SELECT DISTINCT * FROM reservations)
WHERE room_code IS NOT NULL AND check_in < DATE '2025-07-15' AND check_out < DATE '2025-07-15'
GROUP BY room_code
"""

ROOM_POPULARITY_TRAILING_SQL = """
SELECT room_code, CAST(round(CAST(sum(check_out - check_in) AS DECIMAL(20,0)) / 180, 2) AS DOUBLE) AS popularity
FROM (SELECT DISTINCT * FROM reservations)
WHERE room_code IS NOT NULL AND check_in < DATE '2025-07-15' AND check_out < DATE '2025-07-15'
  AND DATE '2025-07-15' - check_in <= 180
GROUP BY room_code
"""

NEXT_ARRIVAL_SQL = """
SELECT room_code, CAST(min(check_in - DATE '2025-07-15') AS INTEGER) AS days_until_next_checkin
FROM reservations WHERE room_code IS NOT NULL AND check_in > DATE '2025-07-16'
GROUP BY room_code
"""

LATEST_CHECKOUT_SQL = """
SELECT room_code, max(check_out) AS latest_checkout
FROM reservations WHERE room_code IS NOT NULL AND check_out < DATE '2025-07-15'
GROUP BY room_code
"""

LAST_STAY_SQL = f"""
SELECT s.room_code, s.code, s.check_in, s.check_out, CAST(s.check_out - s.check_in AS INTEGER) AS stay_duration
FROM (SELECT DISTINCT * FROM reservations) s
JOIN ({LATEST_CHECKOUT_SQL}) l ON l.room_code = s.room_code AND l.latest_checkout = s.check_out
"""

_METRICS_SQL = """
WITH s AS (SELECT DISTINCT * FROM reservations),
pop AS (
  SELECT room_code, CAST(round(CAST(sum(check_out - check_in) AS DECIMAL(20,0)) / 180, 2) AS DOUBLE) AS popularity
  FROM s WHERE check_in < DATE '2025-07-15' AND check_out < DATE '2025-07-15' GROUP BY room_code),
nxt AS (
  SELECT room_code, CAST(min(check_in - DATE '2025-07-15') AS INTEGER) AS days_until_next_checkin
  FROM s WHERE check_in > DATE '2025-07-16' GROUP BY room_code),
lst AS (
  SELECT room_code, CAST(max(check_out - check_in) AS INTEGER) AS stay_duration FROM s
  WHERE check_in IS NOT NULL AND (room_code, check_out) IN (
    SELECT (room_code, max(check_out)) FROM s
    WHERE check_out < DATE '2025-07-15' AND check_in IS NOT NULL GROUP BY room_code)
  GROUP BY room_code)
"""

ROOM_REPORT_SQL = _METRICS_SQL + """
SELECT r.*, pop.popularity, nxt.days_until_next_checkin, lst.stay_duration
FROM rooms r JOIN pop USING (room_code) JOIN nxt USING (room_code) JOIN lst USING (room_code)
ORDER BY popularity DESC, days_until_next_checkin, stay_duration DESC, room_code
"""

ROOM_REPORT_ALL_ROOMS_SQL = _METRICS_SQL + """
SELECT r.*, pop.popularity, nxt.days_until_next_checkin, lst.stay_duration
FROM rooms r LEFT JOIN pop USING (room_code) LEFT JOIN nxt USING (room_code) LEFT JOIN lst USING (room_code)
ORDER BY popularity DESC NULLS LAST, days_until_next_checkin NULLS LAST, stay_duration DESC NULLS LAST, room_code
"""

ROOM_REPORT_YEAR_SQL = """
WITH s AS (SELECT DISTINCT * FROM reservations WHERE room_code IN (SELECT room_code FROM rooms)),
d AS (SELECT CAST(unnest(generate_series(DATE '2025-01-01', DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS as_of),
m AS (
  SELECT as_of, room_code,
         CAST(round(CAST(sum(check_out - check_in) FILTER (check_in < as_of AND check_out < as_of) AS DECIMAL(20, 6)) / 180, 2) AS DOUBLE) AS popularity,
         CAST(min(check_in - as_of) FILTER (check_in > as_of + 1) AS INTEGER) AS days_until_next_checkin,
         CAST(max(struct_pack(o := check_out, n := check_out - check_in)) FILTER (check_out < as_of AND check_in IS NOT NULL) AS STRUCT(o DATE, n INTEGER)).n AS stay_duration
  FROM d CROSS JOIN s GROUP BY as_of, room_code)
SELECT as_of, CAST(row_number() OVER (PARTITION BY as_of ORDER BY popularity DESC, days_until_next_checkin, stay_duration DESC, room_code) AS INTEGER) AS place,
       room_code, popularity, days_until_next_checkin, stay_duration
FROM m WHERE popularity IS NOT NULL AND days_until_next_checkin IS NOT NULL AND stay_duration IS NOT NULL
"""
