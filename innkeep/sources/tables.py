"""Declared schemas of the lodging tables and typed Parquet readers.

Every reader passes an explicit schema, so no file is sampled to infer types
and the columns a job does not use are pruned at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ROOMS_SCHEMA = T.StructType(
    [
        T.StructField("room_code", T.StringType()),
        T.StructField("room_name", T.StringType()),
        T.StructField("beds", T.IntegerType()),
        T.StructField("bed_type", T.StringType()),
        T.StructField("max_occ", T.IntegerType()),
        T.StructField("base_price", T.DecimalType(6, 2)),
        T.StructField("decor", T.StringType()),
    ]
)

RESERVATIONS_SCHEMA = T.StructType(
    [
        T.StructField("code", T.LongType()),
        T.StructField("room_code", T.StringType()),
        T.StructField("check_in", T.DateType()),
        T.StructField("check_out", T.DateType()),
        T.StructField("rate", T.DecimalType(8, 2)),
        T.StructField("last_name", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("adults", T.IntegerType()),
        T.StructField("kids", T.IntegerType()),
    ]
)

BOOKING_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("pref_room", T.StringType()),
        T.StructField("pref_bed", T.StringType()),
        T.StructField("start_date", T.StringType()),
        T.StructField("end_date", T.StringType()),
        T.StructField("kids", T.StringType()),
        T.StructField("adults", T.StringType()),
    ]
)

BOOKING_CHOICES_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("chosen_at", T.TimestampType()),
        T.StructField("option_no", T.StringType()),
        T.StructField("confirm", T.StringType()),
    ]
)

SEARCHES_SCHEMA = T.StructType(
    [
        T.StructField("search_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("start_date", T.StringType()),
        T.StructField("end_date", T.StringType()),
        T.StructField("room_code", T.StringType()),
        T.StructField("code", T.StringType()),
    ]
)

SCHEMAS = {
    "rooms": ROOMS_SCHEMA,
    "reservations": RESERVATIONS_SCHEMA,
    "legacy_reservations": RESERVATIONS_SCHEMA,
    "booking_requests": BOOKING_REQUESTS_SCHEMA,
    "booking_choices": BOOKING_CHOICES_SCHEMA,
    "searches": SEARCHES_SCHEMA,
}

RESERVATION_COLUMNS = [f.name for f in RESERVATIONS_SCHEMA.fields]
ROOM_COLUMNS = [f.name for f in ROOMS_SCHEMA.fields]


def table_path(base: str, name: str) -> str:
    """Path of table ``name`` stored as ``<base>/<name>.parquet``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one of the lodging tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def load_rooms(spark: SparkSession, base: str) -> DataFrame:
    return load_table(spark, base, "rooms")


def load_reservations(spark: SparkSession, base: str) -> DataFrame:
    return load_table(spark, base, "reservations")


def load_legacy_reservations(spark: SparkSession, base: str) -> DataFrame:
    return load_table(spark, base, "legacy_reservations")


def load_booking_requests(spark: SparkSession, base: str) -> DataFrame:
    return load_table(spark, base, "booking_requests")


def load_booking_choices(spark: SparkSession, base: str) -> DataFrame:
    return load_table(spark, base, "booking_choices")


def load_searches(spark: SparkSession, base: str) -> DataFrame:
    return load_table(spark, base, "searches")
