"""Moving double-booked stays into comparable free rooms.

Of the stays that share a night in one room, the earliest by code keeps it, as
with bookings that are judged in order (see ``booking``).  The others move, again
in order, each into the free room of its bed type that is nearest in price.

Candidates come from walks through the catalogue: from the old room's price
upwards, from there downwards, and last through the rooms without a price.  A walk
is examined in growing steps, so a stay meets few rooms, however many there are.

Which stay gets which room is found in rounds.  In each, every stay takes its
nearest room that no earlier stay holds for one of its nights as of the round
before.  The earliest stay is right after one round, the next one after two at the
latest, and so on, so once nothing changes the result is that of moving them one
after another.  Only stays that want the same room for the same night wait for
each other.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innkeep.operators.availability import free_gaps
from innkeep.operators.booking import admit_in_order
from innkeep.operators.ranking import rank_within
from innkeep.session import cut_lineage

# Rooms that a stay's first look at each of its walks takes in, and how much further each next look goes.
FIRST_LOOK, FURTHER = 16, 5
UP, DOWN, UNPRICED, ALL = "up", "down", "unpriced", "all"
COLUMNS = ["code", "room_code", "check_in", "check_out"]


def _nights(last_arrival) -> Column:
    """A stay's nights up to the last arrival; stays that share a night share one of these."""
    return F.explode(F.sequence("check_in", F.least(F.date_sub("check_out", 1), F.lit(last_arrival)))).alias("night")


def moving_stays(res: DataFrame, rooms: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The stays that keep their room and those that must leave it, each with its columns and ``stay``, its place in the order."""
    stays = res.where(F.col("check_out") > F.col("check_in")).join(rooms.select("room_code"), "room_code", "left_semi")
    stays = cut_lineage(stays.select(*COLUMNS).distinct().withColumn("stay", F.struct(*COLUMNS)))
    nights = stays.select("stay", "room_code", _nights(stays.agg(F.max("check_in")).first()[0]))
    shared = nights.groupBy("room_code", "night").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    clashing = nights.join(shared, ["room_code", "night"], "left_semi").select("stay").distinct()
    bookings = clashing.select(F.col("stay").alias("request_id"), "stay.room_code", F.col("stay.check_in").alias("start_date"), F.col("stay.check_out").alias("end_date"))
    judged = admit_in_order(bookings, stays.limit(0), "nights")
    moving = cut_lineage(judged.where(~F.col("accepted")).select(F.col("request_id").alias("stay"))).select("stay", "stay.*")
    return stays.join(moving, "stay", "left_anti"), moving


def _walks(rooms: DataFrame) -> DataFrame:
    """Each room's ``place`` in the walks of its bed type: ``walk, place, room_code, max_occ, base_price``."""
    bed = F.trim(F.translate("bed_type", ascii_uppercase, ascii_lowercase))
    kinds = F.when(F.col("base_price").isNull(), F.array(F.lit(UNPRICED), F.lit(ALL))).otherwise(F.array(F.lit(UP), F.lit(DOWN), F.lit(ALL)))
    price = F.when(F.col("kind") == UP, F.col("base_price")).when(F.col("kind") == DOWN, -F.col("base_price"))
    listed = rooms.select("room_code", "max_occ", "base_price", bed.alias("bed"), F.explode(kinds).alias("kind"))
    listed = listed.select("room_code", "max_occ", "base_price", F.struct("kind", "bed").alias("walk"), F.struct(price.alias("price"), "room_code").alias("at"))
    return cut_lineage(rank_within(listed, "walk", "at", out="place").drop("at"))


def _starts(moving: DataFrame, rooms: DataFrame, walks: DataFrame) -> DataFrame:
    """The walks of each moving stay, where they begin and end, and what its old room offers."""
    old = walks.where(F.col("walk.kind") == ALL).select("room_code", "walk.bed", F.col("max_occ").alias("least_occ"), F.col("base_price").alias("old_price"))
    kinds = F.when(F.col("old_price").isNull(), F.array(F.lit(ALL))).otherwise(F.array(F.lit(UP), F.lit(DOWN), F.lit(UNPRICED)))
    own = moving.join(old, "room_code").withColumn("kind", F.explode(kinds)).withColumn("walk", F.struct("kind", "bed"))
    ends = walks.groupBy("walk").agg(F.max("place").alias("end"))
    # Upwards begins with the first room at or above the old price, which the old room itself has; downwards behind the last one.
    begin = F.when(F.col("walk.kind") == UP, F.min("place")).otherwise(F.max("place") + 1)
    priced = walks.where(F.col("walk.kind").isin(UP, DOWN)).groupBy("walk", F.col("base_price").alias("old_price")).agg(begin.alias("begin"))
    return (
        own.join(ends, "walk")
        .join(priced, ["walk", "old_price"], "left")
        .select("stay", "check_in", "check_out", "least_occ", "old_price", "walk", F.coalesce("begin", F.lit(1)).alias("begin"), "end")
    )


def _nearness() -> Column:
    """How near a room is to the old one, smallest first; its last field is the room."""
    gap = F.abs(F.col("base_price") - F.col("old_price"))
    return F.struct(gap.isNull().alias("unknown"), gap.alias("gap"), "room_code").alias("near")


def rehouse_double_bookings(res: DataFrame, rooms: DataFrame) -> DataFrame:
    """One row for each stay that must leave its room, with the room it gets: ``code, from_room, check_in, check_out, to_room``.

    Stays count once per code, room and dates, in catalogue rooms only and with at
    least one night.  In order of code (then dates), a stay keeps its room unless it
    shares a night with one that keeps it.  The others move in order of code, room
    and dates, each to a room that is free for all its nights, has the same bed type
    (case of A-Z and outer spaces aside) and takes at least as many guests.  The
    nearest in base price goes first, unknown differences last, then the smallest
    room code.  ``to_room`` is null where no room is left.
    """
    keeping, moving = moving_stays(res, rooms)
    result = ["stay.code", F.col("stay.room_code").alias("from_room"), "stay.check_in", "stay.check_out", F.col("room_code").alias("to_room")]
    if moving.isEmpty():
        return moving.select("stay", "room_code").select(*result)
    gaps = free_gaps(rooms, keeping, "nights")
    arrivals = moving.select(gaps.lookup("check_in").alias("day")).distinct()
    free_days = cut_lineage(gaps.by_day.join(arrivals, "day", "left_semi"))
    walks = _walks(rooms)
    starts = cut_lineage(_starts(moving, rooms, walks))
    nights = _nights(moving.agg(F.max("check_in")).first()[0])

    # ``seen``: how far each stay has looked into its walks, and ``sure``, up to which nearness it then knows all rooms (null: all).
    seen = moving.select("stay", F.lit(0).alias("looked"))
    hungry, known, options, choice = seen, None, None, None
    while True:
        if not hungry.isEmpty():
            upto = F.greatest(F.lit(FIRST_LOOK), F.col("looked") * FURTHER)
            looks = starts.join(hungry.select("stay", "looked", upto.alias("upto")), "stay")
            places = F.sequence(F.col("begin") + F.col("looked"), F.least(F.col("begin") + F.col("upto") - 1, F.col("end")))
            looks = looks.where(F.col("begin") + F.col("looked") <= F.col("end")).withColumn("place", F.explode(places))
            met = cut_lineage(looks.join(walks, ["walk", "place"]).withColumn("near", _nearness()))
            edge = met.where((F.col("place") == F.col("begin") + F.col("upto") - 1) & (F.col("place") < F.col("end"))).groupBy("stay").agg(F.min("near").alias("sure"))
            news = hungry.select("stay", upto.alias("looked")).join(edge, "stay", "left")
            known = cut_lineage(news if known is None else known.join(news, "stay", "left_anti").unionByName(news))
            fit = met.where(F.col("max_occ") >= F.col("least_occ")).withColumn("day", gaps.lookup("check_in"))
            free = fit.join(free_days, ["room_code", "day"]).where(F.date_sub("check_out", 1) <= F.col("gap_hi"))
            found = cut_lineage(free.select("stay", "check_in", "check_out", "room_code", "near"))
            options = found if options is None else options.unionByName(found)
        left = options
        if choice is not None:
            held = choice.where("room_code is not null").select("stay", "room_code", "stay.check_in", "stay.check_out")
            held = held.select("stay", "room_code", nights).groupBy("room_code", "night").agg(F.min("stay").alias("holder"))
            lost = options.select("stay", "room_code", nights).join(held, ["room_code", "night"]).where(F.col("holder") < F.col("stay"))
            left = options.join(lost.select("stay", "room_code").distinct(), ["stay", "room_code"], "left_anti")
        best = left.join(known, "stay").where(F.col("sure").isNull() | (F.col("near") <= F.col("sure"))).groupBy("stay").agg(F.min("near").alias("near"))
        latest = cut_lineage(known.join(best, "stay", "left").select("stay", "looked", "sure", F.col("near.room_code").alias("room_code")))
        hungry = latest.where("room_code is null and sure is not null").select("stay", "looked")
        if choice is not None and hungry.isEmpty():
            before = choice.select("stay", F.col("room_code").alias("before"))
            if latest.join(before, "stay").where(~F.col("room_code").eqNullSafe(F.col("before"))).isEmpty():
                return latest.select(*result)
        choice = latest
