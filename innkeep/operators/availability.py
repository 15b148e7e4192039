"""Which rooms are free for which date windows, and which stays block them.

Two blocking rules are supported:

* ``endpoint`` -- a stay blocks a window ``[start, end]`` when its arrival or
  its departure day lies inside it, bounds included.  This is the rule of the
  booking desk: it blocks same-day turnover, and it lets a stay that strictly
  encloses the window through (see ``missed_conflicts``).
* ``nights`` -- a stay blocks a window when they share a night.  A stay's
  nights run from arrival to the day before departure; a window's nights from
  its first day to the day before its last, or only its first day when both
  are equal.

Everything is keyed on ``(room_code, day)``.  Stays are first reduced to the
distinct days on which they block their room, so however many stays one room
holds, it contributes at most one row per calendar day.  Windows are expanded
to the days they cover, and blocking becomes an equi-join on the day.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innkeep.operators.requests import CLEAN_REQUESTS_SQL, ROOM_REQUESTS_SQL
from innkeep.operators.stays import distinct_stays

MODES = ("endpoint", "nights")


def _check_mode(mode: str) -> None:
    if mode not in MODES:
        raise ValueError(f"unknown blocking rule {mode!r}; expected one of {MODES}")


def stay_block_days(res: DataFrame, mode: str = "endpoint") -> DataFrame:
    """Distinct ``(room_code, day)`` on which some stay blocks its room under ``mode``."""
    _check_mode(mode)
    stays = res.where(F.col("room_code").isNotNull())
    if mode == "endpoint":
        days = F.explode(F.array("check_in", "check_out"))
    else:
        stays = stays.where(F.col("check_out") > F.col("check_in"))
        days = F.explode(F.sequence("check_in", F.date_sub("check_out", 1)))
    return stays.select("room_code", days.alias("day")).where(F.col("day").isNotNull()).distinct()


def day_bits(first: Column, last: Column) -> Column:
    """The days ``first`` to ``last`` of a span of 64, counted from 0, as the bits of a long; what lies outside the span is left out."""
    every = F.lit(-1).cast("bigint")
    from_first = F.call_function("shiftleft", every, F.greatest(first, F.lit(0)))
    return from_first.bitwiseAND(F.call_function("shiftrightunsigned", every, 63 - F.least(last, F.lit(63))))


def stay_block_spans(res: DataFrame, mode: str = "endpoint") -> DataFrame:
    """The days of ``stay_block_days`` in spans of 64: ``room_code``, the ``first`` day's number, and ``days`` as the bits of a long.

    Stays are merged into bits where they are read, so what is shuffled follows
    the rooms and their calendar and not the number of stays.
    """
    _check_mode(mode)
    number = lambda c: F.unix_date(F.col(c))
    part = lambda first, last: F.struct(first.alias("a"), last.alias("b"))
    if mode == "endpoint":
        parts = [part(number(c), number(c)) for c in ("check_in", "check_out")]
    else:
        parts = [part(number("check_in"), number("check_out") - 1)]
    ranges = res.where(F.col("room_code").isNotNull()).select("room_code", F.explode(F.array(*parts)).alias("r")).select("room_code", "r.a", "r.b").where("a <= b")
    start = lambda day: F.floor(F.col(day) / 64).cast("int")
    spans = ranges.select("room_code", "a", "b", F.explode(F.sequence(start("a"), start("b"))).alias("span")).withColumn("first", F.col("span") * 64)
    return spans.groupBy("room_code", "first").agg(F.bit_or(day_bits(F.col("a") - F.col("first"), F.col("b") - F.col("first"))).alias("days"))


def stored_span(res: DataFrame) -> tuple[Column, Column]:
    """The first and the last day on which any stay begins or ends: no stay blocks a room outside them."""
    first, last = res.agg(F.min(F.least("check_in", "check_out")), F.max(F.greatest("check_in", "check_out"))).first()
    never = dt.date(1970, 1, 1)
    return F.lit(first or never), F.lit(last or never)


def days_within(first, last, span: tuple[Column, Column]) -> Column:
    """Array of the days from ``first`` to ``last`` that lie in ``span``; null when none does."""
    lo, hi = F.greatest(first, span[0]), F.least(last, span[1])
    return F.when(lo <= hi, F.sequence(lo, hi))


def last_tested(start: str | Column, end: str | Column, mode: str) -> Column:
    """The last day a window ``[start, end]`` is tested on under ``mode``: its last day or its last night."""
    _check_mode(mode)
    start, end = (F.col(c) if isinstance(c, str) else c for c in (start, end))
    if mode == "endpoint":
        return end
    return F.when(end > start, F.date_sub(end, 1)).otherwise(start)


def window_days_column(start: str, end: str, mode: str, span: tuple[Column, Column]) -> Column:
    """Array of the days a window ``[start, end]`` is tested on under ``mode``, as far as they lie in ``span``."""
    return days_within(F.col(start), last_tested(start, end, mode), span)


def taken_windows(wanted: DataFrame, res: DataFrame, mode: str = "endpoint") -> DataFrame:
    """Those of the distinct ``(room_code, start_date, end_date)`` in which a stay blocks the room."""
    day = F.explode(window_days_column("start_date", "end_date", mode, stored_span(res))).alias("day")
    days = wanted.select("room_code", "start_date", "end_date", day)
    return days.join(stay_block_days(res, mode), ["room_code", "day"], "left_semi").drop("day").distinct()


class Gaps(NamedTuple):
    """When every room is free: ``by_day`` holds ``room_code``, ``day`` and ``gap_hi``, the last free day from ``day`` on.

    Before the first and after the last stored day the gaps no longer change, so
    ``by_day`` ends one day outside of them (``lo`` and ``hi``), and other days are
    looked up on the nearer end.  Days on which a room is blocked have no row.
    """

    by_day: DataFrame
    lo: Column
    hi: Column

    def lookup(self, day) -> Column:
        """The day of ``by_day`` that tells when a window from ``day`` on is free."""
        return F.least(F.greatest(day, self.lo), self.hi)


def free_gaps(rooms: DataFrame, res: DataFrame, mode: str) -> Gaps:
    """The free gaps of every catalogue room between the days on which the stays ``res`` block it."""
    first, last = stored_span(res)
    lo, hi = F.date_sub(first, 1), F.date_add(last, 1)
    cat = rooms.select("room_code").distinct()
    block = stay_block_days(res, mode).join(cat, "room_code", "left_semi")
    following = block.select("room_code", F.date_add("day", 1).alias("gap_lo"), F.lead("day").over(_by_room()).alias("next_day"))
    opening = cat.join(block.groupBy("room_code").agg(F.min("day").alias("next_day")), "room_code", "left").select("room_code", lo.alias("gap_lo"), "next_day")
    gap_hi = F.coalesce(F.date_sub("next_day", 1), F.lit(dt.date(9999, 12, 31)))
    gaps = opening.unionByName(following).select("room_code", "gap_lo", gap_hi.alias("gap_hi"))
    return Gaps(gaps.select("room_code", "gap_hi", F.explode(days_within(F.col("gap_lo"), F.col("gap_hi"), (lo, hi))).alias("day")), lo, hi)


def _windows_and_gaps(windows: DataFrame, rooms: DataFrame, res: DataFrame, mode: str) -> tuple[DataFrame, DataFrame]:
    """Distinct windows with the ``day`` to look them up on, and every room's free gap on those days.

    A window is free in a room when its last tested day stays in the gap that
    holds its first day.
    """
    gaps = free_gaps(rooms, res, mode)
    windows = windows.select("start_date", "end_date").distinct()
    windows = windows.select("start_date", "end_date", last_tested("start_date", "end_date", mode).alias("test_end"), gaps.lookup("start_date").alias("day"))
    return windows, gaps.by_day.join(windows.select("day").distinct(), "day", "left_semi")


def available_rooms(windows: DataFrame, rooms: DataFrame, res: DataFrame, mode: str = "endpoint") -> DataFrame:
    """One row per window and catalogue room that no stay blocks: ``(start_date, end_date, room_code)``."""
    windows, gaps = _windows_and_gaps(windows, rooms, res, mode)
    return windows.join(gaps, "day").where(F.col("test_end") <= F.col("gap_hi")).select("start_date", "end_date", "room_code")


def _by_room():
    return Window.partitionBy("room_code").orderBy("day")


def conflicts(requests: DataFrame, res: DataFrame) -> DataFrame:
    """Stays in a request's wanted room whose arrival or departure lies inside the request window.

    ``requests`` holds ``request_id, room_code, start_date, end_date``.  One
    row per request and blocking stay: ``(request_id, code, check_in, check_out)``.
    Each stay is probed on its arrival day, and on its departure day only when
    the arrival is outside the window, so a stay is reported once.
    """
    stays = distinct_stays(res).where(F.col("room_code").isNotNull())
    rdays = requests.select(
        "request_id", "room_code", "start_date", "end_date", F.explode(window_days_column("start_date", "end_date", "endpoint", stored_span(res))).alias("day")
    )
    by_in = stays.where(F.col("check_in").isNotNull()).withColumn("day", F.col("check_in"))
    by_out = stays.where(F.col("check_out").isNotNull()).withColumn("day", F.col("check_out"))
    hit_in = rdays.join(by_in, ["room_code", "day"], "inner")
    hit_out = rdays.join(by_out, ["room_code", "day"], "inner").where(
        F.col("check_in").isNull() | ~F.col("check_in").between(F.col("start_date"), F.col("end_date"))
    )
    cols = ["request_id", "code", "check_in", "check_out"]
    return hit_in.select(*cols).unionByName(hit_out.select(*cols))


def conflicts_nights(requests: DataFrame, res: DataFrame) -> DataFrame:
    """Stays in a request's wanted room sharing at least one night with the wanted dates.

    Two night ranges overlap exactly when one's first night lies in the other.
    Pairs where the stay's first night is one of the request's nights come
    from one equi-join; pairs where the request's first night falls strictly
    after the stay's arrival and inside the stay come from a second one.  The
    two sets are disjoint, so each pair is reported once.
    """
    stays = distinct_stays(res).where(
        F.col("room_code").isNotNull() & F.col("check_in").isNotNull() & (F.col("check_out") > F.col("check_in"))
    )
    req = requests.select("request_id", "room_code", "start_date", last_tested("start_date", "end_date", "nights").alias("last_night"))
    cols = ["request_id", "code", "check_in", "check_out"]
    a = (
        req.select("*", F.explode(days_within(F.col("start_date"), F.col("last_night"), stored_span(res))).alias("day"))
        .join(stays.withColumn("day", F.col("check_in")), ["room_code", "day"], "inner")
        .select(*cols)
    )
    b = (
        stays.where(F.date_add("check_in", 1) < F.col("check_out"))
        .select("*", F.explode(F.sequence(F.date_add("check_in", 1), F.date_sub("check_out", 1))).alias("start_date"))
        .join(req, ["room_code", "start_date"], "inner")
        .select(*cols)
    )
    return a.unionByName(b)


def missed_conflicts(requests: DataFrame, res: DataFrame) -> DataFrame:
    """Stays in a request's wanted room that strictly enclose the request window.

    The endpoint rule lets such a stay through, which is a double booking.  A
    stay encloses ``[start, end]`` only if it covers ``start`` strictly inside
    its own dates, so stays are expanded to their inner days and joined on the
    request's first day; the departure test is applied after.
    """
    stays = distinct_stays(res).where(
        F.col("room_code").isNotNull() & F.col("check_in").isNotNull() & F.col("check_out").isNotNull()
    )
    inner = stays.where(F.date_add("check_in", 1) < F.col("check_out")).select(
        "*", F.explode(F.sequence(F.date_add("check_in", 1), F.date_sub("check_out", 1))).alias("start_date")
    )
    return (
        inner.join(requests.select("request_id", "room_code", "start_date", "end_date"), ["room_code", "start_date"], "inner")
        .where(F.col("check_out") > F.col("end_date"))
        .select("request_id", "code", "check_in", "check_out")
    )


def free_room_counts(requests: DataFrame, rooms: DataFrame, res: DataFrame, mode: str = "endpoint") -> DataFrame:
    """Per request: free catalogue rooms for its window, in all and with its wanted bed type.

    Rooms are counted by day, bed type and end of the free gap before windows
    meet them, so a window reads a count for each possible end, not a row for
    each room.  ``requests`` holds ``request_id, start_date, end_date, pref_bed``.
    """
    windows, gaps = _windows_and_gaps(requests, rooms, res, mode)
    ends = gaps.join(rooms.select("room_code", "bed_type"), "room_code").groupBy("day", "bed_type", "gap_hi").agg(F.count(F.lit(1)).alias("n"))
    free = windows.join(ends, "day").where(F.col("test_end") <= F.col("gap_hi"))
    per_bed = free.groupBy("start_date", "end_date", "bed_type").agg(F.sum("n").alias("n_free_bed"))
    per_window = per_bed.groupBy("start_date", "end_date").agg(F.sum("n_free_bed").alias("n_free"))
    out = requests.join(per_window, ["start_date", "end_date"], "left").join(
        per_bed.withColumnRenamed("bed_type", "pref_bed"), ["start_date", "end_date", "pref_bed"], "left"
    )
    return out.select(
        "request_id",
        F.coalesce("n_free", F.lit(0)).cast("bigint").alias("n_free"),
        F.coalesce("n_free_bed", F.lit(0)).cast("bigint").alias("n_free_bed"),
    )


# Shift ranges searched one after another: 0, then 1-7, 8-63, 64-511, ...
def shift_rounds(max_shift: int | None = None):
    lo, hi = 0, 0
    while max_shift is None or lo <= max_shift:
        yield lo, hi if max_shift is None else min(hi, max_shift)
        lo, hi = hi + 1, max(7, (hi + 1) * 8 - 1)


def next_free_window(requests: DataFrame, res: DataFrame, mode: str = "endpoint") -> DataFrame:
    """Least forward shift of each request's window that makes its wanted room free.

    ``requests`` holds ``request_id, room_code, start_date, end_date``.  Each
    room's blocking days, at most one for each calendar day, become one sorted
    list that meets the room's requests in a single join, so no window is ever
    expanded to its days.  A blocking day ``p`` rules out the shifts
    ``p-end .. p-start``, and a fold over the list finds the least shift left.  A
    shift always exists once the window passes the last stored date.
    """
    blocked = stay_block_days(res, mode).groupBy("room_code").agg(F.array_sort(F.collect_list("day")).alias("days"))
    asked = requests.select("request_id", "room_code", "start_date", "end_date", last_tested("start_date", "end_date", mode).alias("test_end"))
    first_shift = F.aggregate(
        F.coalesce("days", F.array().cast("array<date>")),
        F.lit(0),
        lambda acc, p: F.when(
            (F.datediff(p, "test_end") <= acc) & (F.datediff(p, "start_date") >= acc), F.datediff(p, "start_date") + 1
        ).otherwise(acc),
    )
    found = asked.join(blocked, "room_code", "left").select("request_id", "room_code", "start_date", "end_date", first_shift.alias("first_shift"))
    return found.select(
        "request_id",
        "room_code",
        F.col("first_shift").cast("int").alias("first_shift"),
        F.date_add("start_date", "first_shift").alias("free_start"),
        F.date_add("end_date", "first_shift").alias("free_end"),
    )


# Check SQL (DuckDB) in the plain form: theta joins and NOT EXISTS over the catalogue.
_ROOM_REQ, _CLEAN = ROOM_REQUESTS_SQL, CLEAN_REQUESTS_SQL

CONFLICTS_SQL = f"""
SELECT q.request_id, s.code, s.check_in, s.check_out
FROM ({_ROOM_REQ}) q JOIN (SELECT DISTINCT * FROM reservations) s ON s.room_code = q.pref_room
WHERE s.check_in BETWEEN q.start_date AND q.end_date OR s.check_out BETWEEN q.start_date AND q.end_date
"""

CONFLICTS_NIGHTS_SQL = f"""
SELECT q.request_id, s.code, s.check_in, s.check_out
FROM ({_ROOM_REQ}) q JOIN (SELECT DISTINCT * FROM reservations) s ON s.room_code = q.pref_room
WHERE s.check_in IS NOT NULL AND s.check_out > s.check_in
  AND s.check_in <= CASE WHEN q.end_date > q.start_date THEN q.end_date - 1 ELSE q.start_date END
  AND q.start_date <= s.check_out - 1
"""

MISSED_CONFLICTS_SQL = f"""
SELECT q.request_id, s.code, s.check_in, s.check_out
FROM ({_ROOM_REQ}) q JOIN (SELECT DISTINCT * FROM reservations) s ON s.room_code = q.pref_room
WHERE s.check_in < q.start_date AND s.check_out > q.end_date
"""

AVAILABLE_ROOMS_SQL = f"""
WITH w AS (SELECT DISTINCT start_date, end_date FROM ({_CLEAN}) WHERE reject_reason IS NULL)
SELECT w.start_date, w.end_date, r.room_code FROM w CROSS JOIN rooms r
WHERE NOT EXISTS (SELECT 1 FROM reservations s WHERE s.room_code = r.room_code
  AND (s.check_in BETWEEN w.start_date AND w.end_date OR s.check_out BETWEEN w.start_date AND w.end_date))
"""

FREE_ROOM_COUNTS_SQL = f"""
WITH q AS (SELECT * FROM ({_CLEAN}) WHERE reject_reason IS NULL),
w AS (SELECT DISTINCT start_date, end_date FROM q),
f AS (SELECT w.start_date, w.end_date, r.room_code, r.bed_type FROM w CROSS JOIN rooms r
      WHERE NOT EXISTS (SELECT 1 FROM reservations s WHERE s.room_code = r.room_code
        AND (s.check_in BETWEEN w.start_date AND w.end_date OR s.check_out BETWEEN w.start_date AND w.end_date)))
SELECT q.request_id,
       (SELECT count(*) FROM f WHERE f.start_date = q.start_date AND f.end_date = q.end_date) AS n_free,
       (SELECT count(*) FROM f WHERE f.start_date = q.start_date AND f.end_date = q.end_date AND f.bed_type = q.pref_bed) AS n_free_bed
FROM q
"""

NEXT_FREE_WINDOW_SQL = f"""
WITH q AS ({_ROOM_REQ}),
p AS (SELECT room_code, check_in AS day FROM reservations WHERE check_in IS NOT NULL
      UNION SELECT room_code, check_out FROM reservations WHERE check_out IS NOT NULL),
c AS (SELECT request_id, pref_room, start_date, end_date, 0 AS sh FROM q
      UNION ALL
      SELECT q.request_id, q.pref_room, q.start_date, q.end_date, CAST(p.day - q.start_date + 1 AS INTEGER)
      FROM q JOIN p ON p.room_code = q.pref_room AND p.day >= q.start_date)
SELECT request_id, pref_room AS room_code, CAST(min(sh) AS INTEGER) AS first_shift,
       CAST(min(start_date + sh) AS DATE) AS free_start, CAST(min(end_date + sh) AS DATE) AS free_end
FROM c WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.room_code = c.pref_room AND p.day BETWEEN c.start_date + c.sh AND c.end_date + c.sh)
GROUP BY request_id, pref_room
"""
