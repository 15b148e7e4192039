"""Listings of stored stays: completed, upcoming, joined to their rooms, narrowed.

A stay is one reservations row.  Exact repeated rows are the same stay, so
every listing starts from ``distinct_stays``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.sources.tables import RESERVATION_COLUMNS

ROOM_ATTRIBUTES = ["room_name", "beds", "bed_type", "max_occ", "base_price", "decor"]


def as_date(value) -> F.Column:
    """A date literal from a ``date`` or ``yyyy-MM-dd`` text."""
    if isinstance(value, dt.date):
        return F.lit(value)
    return F.to_date(F.lit(value))


def distinct_stays(res: DataFrame) -> DataFrame:
    """Reservations with exact repeated rows collapsed to one."""
    return res.select(*RESERVATION_COLUMNS).distinct()


def completed_stays(res: DataFrame, as_of) -> DataFrame:
    """Stays that both began and ended before ``as_of``."""
    day = as_date(as_of)
    return distinct_stays(res.where((F.col("check_in") < day) & (F.col("check_out") < day)))


def future_arrivals(res: DataFrame, as_of) -> DataFrame:
    """Stays arriving later than the day after ``as_of`` (calendar addition)."""
    return distinct_stays(res.where(F.col("check_in") > F.date_add(as_date(as_of), 1)))


def stays_with_rooms(res: DataFrame, rooms: DataFrame) -> DataFrame:
    """Every stay with the catalogue attributes of its room; exact room-code match."""
    return distinct_stays(res).join(rooms.select("room_code", *ROOM_ATTRIBUTES), "room_code", "inner").select(
        *RESERVATION_COLUMNS, *ROOM_ATTRIBUTES
    )


def _stays_in_catalogue(res: DataFrame, rooms: DataFrame, *room_cols: str) -> DataFrame:
    return distinct_stays(res).join(rooms.select("room_code", *room_cols), "room_code", "inner")


def stays_before(res: DataFrame, rooms: DataFrame, day) -> DataFrame:
    """Stays that ended before ``day`` with their room's bed type, the one that ended longest ago first."""
    d = as_date(day)
    return (
        _stays_in_catalogue(res.where(F.col("check_out") < d), rooms, "bed_type")
        .orderBy(F.datediff("check_out", d).asc(), F.col("code").asc())
        .select(*RESERVATION_COLUMNS, "bed_type")
    )


def stays_in_room(res: DataFrame, rooms: DataFrame, room_code: str) -> DataFrame:
    """Stays of one catalogue room, the code compared without regard to letter case (not trimmed)."""
    wanted = F.lower(F.lit(room_code))
    return (
        _stays_in_catalogue(res.where(F.lower("room_code") == wanted), rooms, "room_name", "bed_type")
        .select(*RESERVATION_COLUMNS, "room_name", "bed_type")
    )


def stays_by_bed(res: DataFrame, rooms: DataFrame, bed_type: str) -> DataFrame:
    """Stays in rooms of one bed type, compared without regard to letter case (not trimmed)."""
    beds = rooms.where(F.lower("bed_type") == F.lower(F.lit(bed_type)))
    return _stays_in_catalogue(res, beds, "bed_type").select(*RESERVATION_COLUMNS, "bed_type")


def narrow_stays(res: DataFrame, rooms: DataFrame, day, room_code: str, bed_type: str) -> DataFrame:
    """Stays that ended before ``day``, with how far they get through the room and bed-type filters.

    Stage 1: ended before the day.  Stage 2: also in the wanted room.  Stage 3:
    also of the wanted bed type.  Each stay appears once with its deepest stage,
    all from a single scan.
    """
    d = as_date(day)
    in_room = F.lower("room_code") == F.lower(F.lit(room_code))
    in_bed = F.lower("bed_type") == F.lower(F.lit(bed_type))
    stage = F.when(in_room & in_bed, 3).when(in_room, 2).otherwise(1)
    return _stays_in_catalogue(res.where(F.col("check_out") < d), rooms, "bed_type").select(
        "code", "room_code", "check_in", "check_out", "last_name", "first_name", stage.cast("int").alias("stage")
    )


# Check SQL (DuckDB) of the listings, with the default report parameters.
DISTINCT_STAYS_SQL = "SELECT DISTINCT * FROM reservations"

COMPLETED_STAYS_SQL = f"""
SELECT * FROM ({DISTINCT_STAYS_SQL}) WHERE check_in < DATE '2025-07-15' AND check_out < DATE '2025-07-15'
"""

FUTURE_ARRIVALS_SQL = f"""
SELECT * FROM ({DISTINCT_STAYS_SQL}) WHERE check_in > DATE '2025-07-16'
"""

STAYS_WITH_ROOMS_SQL = f"""
SELECT s.*, r.room_name, r.beds, r.bed_type, r.max_occ, r.base_price, r.decor
FROM ({DISTINCT_STAYS_SQL}) s JOIN rooms r ON r.room_code = s.room_code
"""

STAYS_BEFORE_SQL = f"""
SELECT s.*, r.bed_type FROM ({DISTINCT_STAYS_SQL}) s JOIN rooms r ON r.room_code = s.room_code
WHERE s.check_out < DATE '2025-07-15'
ORDER BY s.check_out - DATE '2025-07-15', s.code
"""

STAYS_IN_ROOM_SQL = f"""
SELECT s.*, r.room_name, r.bed_type FROM ({DISTINCT_STAYS_SQL}) s JOIN rooms r ON r.room_code = s.room_code
WHERE lower(s.room_code) = lower('abrer')
"""

STAYS_BY_BED_SQL = f"""
SELECT s.*, r.bed_type FROM ({DISTINCT_STAYS_SQL}) s JOIN rooms r ON r.room_code = s.room_code
WHERE lower(r.bed_type) = lower('king')
"""

NARROW_STAYS_SQL = f"""
SELECT s.code, s.room_code, s.check_in, s.check_out, s.last_name, s.first_name,
       CASE WHEN lower(s.room_code) = lower('abrer') AND lower(r.bed_type) = lower('KING') THEN 3
            WHEN lower(s.room_code) = lower('abrer') THEN 2 ELSE 1 END AS stage
FROM ({DISTINCT_STAYS_SQL}) s JOIN rooms r ON r.room_code = s.room_code
WHERE s.check_out < DATE '2025-07-15'
"""
