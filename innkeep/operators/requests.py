"""Typing and checking raw booking requests.

Requests arrive as text typed by guests.  ``clean_requests`` turns them into
typed rows, one per request, and names the first reason a request cannot be
served.  Every later booking job starts from its valid rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.functions.columns import parse_count, parse_strict_date

CLEAN_REQUEST_COLUMNS = [
    "request_id",
    "received_at",
    "first_name",
    "last_name",
    "pref_room",
    "pref_bed",
    "start_date",
    "end_date",
    "adults",
    "kids",
    "reject_reason",
]


def type_requests(raw: DataFrame) -> DataFrame:
    """Parse dates and counts and attach ``reject_reason``; keeps every input row."""
    typed = raw.select(
        "request_id",
        "received_at",
        "first_name",
        "last_name",
        "pref_room",
        "pref_bed",
        parse_strict_date("start_date").alias("start_date"),
        parse_strict_date("end_date").alias("end_date"),
        parse_count("adults").alias("adults"),
        parse_count("kids").alias("kids"),
    )
    reason = (
        F.when(F.col("start_date").isNull(), F.lit("bad_start_date"))
        .when(F.col("end_date").isNull(), F.lit("bad_end_date"))
        .when(F.col("end_date") < F.col("start_date"), F.lit("end_before_start"))
        .when(F.col("adults").isNull(), F.lit("bad_adults"))
        .when(F.col("kids").isNull(), F.lit("bad_kids"))
    )
    return typed.withColumn("reject_reason", reason).select(*CLEAN_REQUEST_COLUMNS)


def clean_requests(raw: DataFrame) -> DataFrame:
    """One typed row per request_id with its reject reason (null when the request is valid).

    Redelivered messages are identical copies, so one row per ``request_id``
    is kept; the de-duplication is a hash aggregate with map-side combining.
    Rows are typed before they are de-duplicated: a later filter on the
    reason then stays above the aggregate instead of being pushed into the
    parsing expressions and evaluated there a second time.
    """
    return type_requests(raw).dropDuplicates(["request_id"])


def valid_requests(raw: DataFrame) -> DataFrame:
    """The requests of ``clean_requests`` with no reject reason."""
    return clean_requests(raw).where(F.col("reject_reason").isNull()).drop("reject_reason")


def requests_for_rooms(raw: DataFrame, rooms: DataFrame) -> DataFrame:
    """Valid requests whose wanted room is a catalogue room code, with that room's attributes.

    The match is exact (case and spaces count).  Room codes are unique in the
    catalogue, so each request keeps one row.
    """
    cat = rooms.select(
        F.col("room_code").alias("pref_room"),
        "room_name",
        "beds",
        "bed_type",
        "max_occ",
        "base_price",
        "decor",
    )
    return valid_requests(raw).join(cat, "pref_room", "inner")


def _strict_date_sql(c: str, clamp: bool = True) -> str:
    """DuckDB text of the strict ``yyyy-MM-dd`` parse, for the check SQL below."""
    y, m, d = (f"TRY_CAST(substr({c}, {a}, {n}) AS INTEGER)" for a, n in ((1, 4), (6, 2), (9, 2)))
    first = f"make_date({y}, greatest(1, least(12, {m})), 1)"
    real = "" if clamp else f"AND {d} <= day(last_day({first})) "
    return (
        f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"AND {m} BETWEEN 1 AND 12 AND {d} BETWEEN 1 AND 31 {real}"
        f"THEN CAST({first} + CAST(least({d}, day(last_day({first}))) - 1 AS INTEGER) AS DATE) END"
    )


def _strict_int_sql(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN TRY_CAST({c} AS INTEGER) END"


# Check SQL (DuckDB) of clean_requests: typed requests, one per request_id, with reasons.
CLEAN_REQUESTS_SQL = f"""
SELECT request_id, received_at, first_name, last_name, pref_room, pref_bed, start_date, end_date, adults, kids,
       CASE WHEN start_date IS NULL THEN 'bad_start_date'
            WHEN end_date IS NULL THEN 'bad_end_date'
            WHEN end_date < start_date THEN 'end_before_start'
            WHEN adults IS NULL THEN 'bad_adults'
            WHEN kids IS NULL THEN 'bad_kids' END AS reject_reason
FROM (
  SELECT request_id, received_at, first_name, last_name, pref_room, pref_bed,
         {_strict_date_sql('start_date')} AS start_date,
         {_strict_date_sql('end_date')} AS end_date,
         {_strict_int_sql('adults')} AS adults,
         {_strict_int_sql('kids')} AS kids
  FROM (SELECT DISTINCT ON (request_id) * FROM booking_requests)
)
"""

# Valid requests for a catalogue room (exact code), with the room's attributes; used by other check SQL.
ROOM_REQUESTS_SQL = f"""
SELECT c.*, r.room_name, r.beds, r.bed_type, r.max_occ, r.base_price, r.decor
FROM ({CLEAN_REQUESTS_SQL}) c JOIN rooms r ON r.room_code = c.pref_room
WHERE c.reject_reason IS NULL
"""
