"""Streaming jobs.

* ``stream_clean_requests`` -- a typed, de-duplicated request table and its
  quarantine, kept up to date as requests arrive.
* ``stream_request_counts`` -- hourly requests per wanted room, late messages
  included, redeliveries counted once.
* ``stream_request_counts_watermark`` -- the same counts, each hour closed
  after a lateness bound; messages arriving after their hour closed are dropped.
* ``stream_revenue`` -- revenue per catalogue room and checkout month as
  stays arrive, exact repeats counted once.
* ``stream_suggest_rooms`` -- offers for each valid request as it arrives.
* ``stream_book_choices`` -- bookings made as answers arrive, appended to the
  stored stays when decided.

Each job takes a ``target`` folder holding its checkpoint and outputs; run
again with the same folder, it resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.functions.columns import round_half_up_long
from innkeep.operators import booking, suggest
from innkeep.operators.requests import CLEAN_REQUEST_COLUMNS, type_requests
from innkeep.plans import storage
from innkeep.session import cut_lineage, fresh_folder, stages_removed
from innkeep.sources.tables import RESERVATION_COLUMNS, load_table
from innkeep.streaming.common import current_values, read_batches, run_to_end, stream_table, use_rocksdb_state, write_batch


def _target(spark, target, label):
    return (target or fresh_folder(spark, label)).rstrip("/")


def stream_clean_requests(spark: SparkSession, base: str, target: str | None = None, max_files_per_trigger=None) -> DataFrame:
    """Typed requests, one per ``request_id``; valid ones and the quarantine are separate tables.

    A request id is let through once by a de-duplicating state, so a
    redelivered message adds and changes nothing however late it comes.
    """
    use_rocksdb_state(spark)
    out = _target(spark, target, "stream-clean-requests")
    firsts = stream_table(spark, base, "booking_requests", max_files_per_trigger).dropDuplicates(["request_id"])

    def sink(batch: DataFrame, batch_id: int) -> None:
        typed = type_requests(batch).persist()
        write_batch(typed.where(F.col("reject_reason").isNull()), f"{out}/valid", batch_id)
        write_batch(typed.where(F.col("reject_reason").isNotNull()), f"{out}/quarantine", batch_id)
        typed.unpersist()

    run_to_end(firsts.writeStream.option("checkpointLocation", f"{out}/_checkpoint").foreachBatch(sink))
    parts = [read_batches(spark, f"{out}/{p}") for p in ("valid", "quarantine") if storage.path_exists(spark, f"{out}/{p}")]
    if not parts:
        return type_requests(load_table(spark, base, "booking_requests")).limit(0)
    result = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return result.select(*CLEAN_REQUEST_COLUMNS)


def _hourly_counts(requests: DataFrame) -> DataFrame:
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("received_at") / 3600) * 3600)  # in UTC, whatever the session's time zone
    return requests.groupBy("pref_room", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("n_requests")
    )


def stream_request_counts(spark: SparkSession, base: str, target: str | None = None, max_files_per_trigger=None) -> DataFrame:
    """Distinct requests per wanted room and hour of ``received_at``, however late they arrive.

    Runs in update mode: each batch writes only the groups it changed, and
    the current table is the latest written value of every group.
    """
    use_rocksdb_state(spark)
    out = _target(spark, target, "stream-request-counts")
    counts = _hourly_counts(stream_table(spark, base, "booking_requests", max_files_per_trigger).dropDuplicates(["request_id"]))
    run_to_end(
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", f"{out}/_checkpoint")
        .foreachBatch(lambda df, i: write_batch(df, f"{out}/updates", i))
    )
    return current_values(spark, out, ["pref_room", "hour"]).select("pref_room", "hour", "n_requests")


def stream_request_counts_watermark(
    spark: SparkSession, base: str, target: str | None = None, lateness: str = "3 hours", max_files_per_trigger=None
) -> DataFrame:
    """Hourly counts per wanted room, each hour closed once the watermark passes it by ``lateness``.

    Redeliveries within the lateness bound are dropped by a de-duplicating
    state that is itself bounded by the watermark.  Every message within the
    bound is counted; Spark may still count a message later than the bound
    while its hour is open, and drops it once the hour is closed, so state
    stays small.  Append mode: an hour is written once, when it closes.
    """
    use_rocksdb_state(spark)
    out = _target(spark, target, "stream-request-counts-watermark")
    reqs = (
        stream_table(spark, base, "booking_requests", max_files_per_trigger)
        .withWatermark("received_at", lateness)
        .dropDuplicatesWithinWatermark(["request_id"])
    )
    counts = reqs.groupBy("pref_room", F.window("received_at", "1 hour")).agg(F.count(F.lit(1)).alias("n_requests"))
    run_to_end(
        counts.select("pref_room", F.col("window.start").alias("hour"), "n_requests")
        .writeStream.outputMode("append")
        .option("checkpointLocation", f"{out}/_checkpoint")
        .foreachBatch(lambda df, i: write_batch(df, f"{out}/closed", i))
    )
    if not storage.path_exists(spark, f"{out}/closed"):
        return spark.createDataFrame([], "pref_room string, hour timestamp, n_requests bigint")
    return read_batches(spark, f"{out}/closed").select("pref_room", "hour", "n_requests")


def stream_revenue(spark: SparkSession, base: str, target: str | None = None, max_files_per_trigger=None) -> DataFrame:
    """Revenue and stays per catalogue room, year and checkout month, as stays arrive.

    Exact repeats are dropped by a state keyed on the whole row; the running
    sums are exact and rounded half-up only when read.
    """
    use_rocksdb_state(spark)
    out = _target(spark, target, "stream-revenue")
    rooms = load_table(spark, base, "rooms").select("room_code")
    stays = (
        stream_table(spark, base, "reservations", max_files_per_trigger)
        .where(F.col("check_out").isNotNull())
        .dropDuplicates(RESERVATION_COLUMNS)
        .join(rooms, "room_code", "left_semi")
    )
    sums = stays.groupBy("room_code", F.year("check_out").alias("year"), F.month("check_out").alias("month")).agg(
        F.sum("rate").alias("rate_sum"), F.count(F.lit(1)).alias("n_stays")
    )
    run_to_end(
        sums.writeStream.outputMode("update")
        .option("checkpointLocation", f"{out}/_checkpoint")
        .foreachBatch(lambda df, i: write_batch(df, f"{out}/updates", i))
    )
    return current_values(spark, out, ["room_code", "year", "month"]).select(
        "room_code", "year", "month", round_half_up_long("rate_sum").alias("revenue"), F.col("n_stays").cast("bigint")
    )


def stream_suggest_rooms(spark: SparkSession, base: str, target: str | None = None, max_files_per_trigger=None) -> DataFrame:
    """Ranked offers for each valid request as requests arrive, against the stored rooms and stays."""
    use_rocksdb_state(spark)
    out = _target(spark, target, "stream-suggest")
    have = suggest.stock(load_table(spark, base, "rooms"), load_table(spark, base, "reservations"))
    firsts = stream_table(spark, base, "booking_requests", max_files_per_trigger).dropDuplicates(["request_id"])

    def sink(batch: DataFrame, batch_id: int) -> None:
        valid = type_requests(batch).where(F.col("reject_reason").isNull())
        with stages_removed(spark):
            write_batch(suggest.suggest_from_stock(valid, have), f"{out}/offers", batch_id)

    run_to_end(firsts.writeStream.option("checkpointLocation", f"{out}/_checkpoint").foreachBatch(sink))
    return read_batches(spark, f"{out}/offers").select(*suggest.OFFER_COLUMNS)


def stream_book_choices(spark: SparkSession, base: str, target: str | None = None, max_files_per_trigger=None) -> DataFrame:
    """Bookings made from answers as they arrive, appended to a stored reservations table.

    Each micro-batch takes, per request, the latest answer in the batch;
    requests already decided in earlier batches are skipped.  Offers are the
    request's ranked suggestions; the chosen one is priced and judged against
    the stored stays as they are at that moment (earlier bookings included),
    staged under the batch id, and its accepted rows appended by code, so a
    replayed batch appends nothing twice.
    """
    use_rocksdb_state(spark)
    out = _target(spark, target, "stream-book")
    table = f"{out}/reservations"
    if not storage.holds_table(spark, table):
        load_table(spark, base, "reservations").write.mode("append").parquet(table)
    have = suggest.stock(load_table(spark, base, "rooms"), load_table(spark, base, "reservations"))
    requests = cut_lineage(type_requests(load_table(spark, base, "booking_requests").dropDuplicates(["request_id"])))
    answers = stream_table(spark, base, "booking_choices", max_files_per_trigger)

    def sink(batch: DataFrame, batch_id: int) -> None:
        stage = f"{out}/decisions/batch_id={batch_id}"

        def decide():
            kept = booking.kept_choices(batch)
            if storage.holds_table(spark, f"{out}/decisions"):
                done = spark.read.parquet(f"{out}/decisions").where(F.col("batch_id") < batch_id).select("request_id")
                kept = kept.join(done, "request_id", "left_anti")
            kept = cut_lineage(kept)  # read twice
            valid = requests.where(F.col("reject_reason").isNull()).join(kept, "request_id")
            chosen = booking.choose_offers(suggest.suggest_from_stock(valid, have, only="option_no"), kept)
            return booking.book(chosen, requests, spark.read.parquet(table), lambda after, n: storage.reserve_codes(spark, f"{out}/codes", after, n))

        with stages_removed(spark):
            decisions = storage.staged(decide, spark, stage)
            storage.append_new_stays(booking.accepted_as_stays(decisions), table)

    run_to_end(answers.writeStream.option("checkpointLocation", f"{out}/_checkpoint").foreachBatch(sink))
    if not storage.holds_table(spark, f"{out}/decisions"):
        return spark.createDataFrame([], "request_id bigint")
    return spark.read.parquet(f"{out}/decisions").select(*booking.BOOKING_COLUMNS)


# Check SQL (DuckDB) of the final state of the hourly counts, after the whole table has arrived.
REQUEST_COUNTS_SQL = """
SELECT pref_room, date_trunc('hour', received_at) AS hour, count(DISTINCT request_id) AS n_requests
FROM booking_requests GROUP BY ALL
"""
