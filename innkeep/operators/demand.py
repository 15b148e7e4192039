"""Demand for rooms, and approximate statistics over stays and requests.

Request counts are per distinct ``request_id`` (a redelivered message counts
once) and match the wanted room exactly.  The approximate jobs use Spark's
mergeable sketches (HyperLogLog++ for distinct counts, the Greenwald-Khanna
quantile summary for percentiles), which combine map-side and never gather a
group's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innkeep.operators.requests import CLEAN_REQUESTS_SQL, clean_requests
from innkeep.operators.stays import distinct_stays

# Relative standard deviation of the distinct-guest sketch; estimates stay
# well within 2 percent of the exact count.
GUEST_SKETCH_RSD = 0.005
# Accuracy of the quantile summary: rank error at most 1/ACCURACY of the stays.
QUANTILE_ACCURACY = 10_000


def requests_by_room(raw_requests: DataFrame, rooms: DataFrame) -> DataFrame:
    """Per catalogue room: requests naming it as wanted room, and how many of those are valid."""
    per_room = (
        clean_requests(raw_requests)
        .groupBy(F.col("pref_room").alias("room_code"))
        .agg(
            F.count(F.lit(1)).alias("n_requests"),
            F.count(F.when(F.col("reject_reason").isNull(), 1)).alias("n_valid"),
        )
    )
    return per_room.join(rooms.select("room_code"), "room_code", "left_semi")


def top_requested_rooms(raw_requests: DataFrame, rooms: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` catalogue rooms most often named as wanted room, ties by room code."""
    top = requests_by_room(raw_requests, rooms).orderBy(F.col("n_requests").desc(), F.col("room_code")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("n_requests").desc(), F.col("room_code")))
    return top.select(rank.cast("int").alias("rank"), "room_code", F.col("n_requests").cast("bigint"))


def approx_top_requested_rooms(raw_requests: DataFrame, rooms: DataFrame, share: float = 0.01) -> DataFrame:
    """Catalogue rooms named by at least ``share`` of all requests, with their request counts.

    Counts per wanted room are a mergeable aggregate over distinct request
    ids; the threshold is the share of the total number of requests.
    """
    per_room = requests_by_room(raw_requests, rooms)
    total = raw_requests.select("request_id").distinct().count()
    return per_room.where(F.col("n_requests") >= F.lit(share * total)).select(
        "room_code", F.col("n_requests").cast("double").alias("est_requests")
    )


def approx_distinct_guests(res: DataFrame, rsd: float = GUEST_SKETCH_RSD) -> DataFrame:
    """Estimated distinct guests ``(last_name, first_name)`` departing in each year and month."""
    return (
        res.where(F.col("check_out").isNotNull() & F.col("last_name").isNotNull() & F.col("first_name").isNotNull())
        .groupBy(F.year("check_out").alias("year"), F.month("check_out").alias("month"))
        .agg(F.approx_count_distinct(F.struct("last_name", "first_name"), rsd).cast("double").alias("n_guests"))
    )


def approx_stay_quantiles(res: DataFrame, rooms: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per catalogue room: number of stays and approximate median and 90th percentile of nights."""
    stays = (
        distinct_stays(res)
        .where(F.col("check_in").isNotNull() & F.col("check_out").isNotNull())
        .join(rooms.select("room_code"), "room_code", "left_semi")
    )
    q = F.percentile_approx(F.datediff("check_out", "check_in"), [0.5, 0.9], accuracy)
    return stays.groupBy("room_code").agg(F.count(F.lit(1)).alias("n_stays"), q.alias("q")).select(
        "room_code",
        "n_stays",
        F.col("q")[0].cast("int").alias("median_nights"),
        F.col("q")[1].cast("int").alias("p90_nights"),
    )


# Check SQL (DuckDB) of the exact demand counts.
REQUESTS_BY_ROOM_SQL = f"""
SELECT pref_room AS room_code, count(*) AS n_requests, count(*) FILTER (WHERE reject_reason IS NULL) AS n_valid
FROM ({CLEAN_REQUESTS_SQL}) WHERE pref_room IN (SELECT room_code FROM rooms)
GROUP BY pref_room
"""

TOP_REQUESTED_ROOMS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n_requests DESC, room_code) AS INTEGER) AS rank, room_code, n_requests
FROM ({REQUESTS_BY_ROOM_SQL}) ORDER BY rank LIMIT 10
"""
