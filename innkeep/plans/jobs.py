"""Ready-to-run jobs: each reads the lodging tables from a folder and returns a DataFrame.

Every job takes ``(spark, base)`` where ``base`` holds one Parquet folder per
table (``rooms.parquet``, ``reservations.parquet``, ...).  Report dates and
other parameters are keyword arguments whose defaults are the values the
sample reports use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.operators import availability, booking, demand, losses, occupancy, pricing, quality, reconcile, rehouse, reports, revenue, search, stays, suggest
from innkeep.operators.propensity import confirm_propensity
from innkeep.operators.requests import clean_requests, requests_for_rooms, valid_requests
from innkeep.plans import storage
from innkeep.session import cut_lineage, fresh_folder, stages_removed
from innkeep.sources.tables import load_table

AS_OF = "2025-07-15"
REPORT_YEAR = 2025


def _t(spark: SparkSession, base: str, *names: str):
    out = tuple(load_table(spark, base, n) for n in names)
    return out[0] if len(out) == 1 else out


def _stay_tables(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    rooms, res, legacy = _t(spark, base, "rooms", "reservations", "legacy_reservations")
    return {"rooms": rooms, "reservations": res, "legacy_reservations": legacy}


# --- table rules -----------------------------------------------------------


def check_not_null_job(spark, base):
    return quality.check_not_null(_stay_tables(spark, base))


def check_primary_key_job(spark, base):
    return quality.check_primary_key(_stay_tables(spark, base))


def check_unique_job(spark, base):
    return quality.check_unique(_stay_tables(spark, base))


def check_foreign_key_job(spark, base):
    tables = _stay_tables(spark, base)
    return quality.check_foreign_key(tables, tables["rooms"])


def check_domain_job(spark, base):
    return quality.check_domain(_stay_tables(spark, base))


def validation_report_job(spark, base):
    tables = _stay_tables(spark, base)
    return quality.validation_report(tables, tables["rooms"])


# --- loading and seeding ---------------------------------------------------


def ingest_rooms_job(spark, base, target: str | None = None):
    return storage.ingest_rooms(_t(spark, base, "rooms"), target or fresh_folder(spark, "ingest-rooms"))


def ingest_reservations_job(spark, base, target: str | None = None):
    res, rooms = _t(spark, base, "reservations", "rooms")
    return storage.ingest_reservations(res, rooms, target or fresh_folder(spark, "ingest-reservations"))


def seed_reservations_job(spark, base):
    legacy, res = _t(spark, base, "legacy_reservations", "reservations")
    return storage.seed_reservations(legacy, res)


def bootstrap_tables_job(spark, base, target: str | None = None):
    rooms, res, legacy = _t(spark, base, "rooms", "reservations", "legacy_reservations")
    return storage.bootstrap_tables(rooms, res, legacy, target or fresh_folder(spark, "bootstrap"))


def load_store_job(spark, base, database: str | None = None, quarantine: str | None = None):
    """Fill the catalog tables of ``database`` (a new one by default) and return the stored stays with their origin."""
    rooms, res, legacy = _t(spark, base, "rooms", "reservations", "legacy_reservations")
    folder = fresh_folder(spark, "load")
    return storage.load_store(rooms, res, legacy, database or folder.rsplit("/", 1)[1].replace("-", "_"), quarantine or folder)


def load_monthly_exports_job(spark, base, target: str | None = None):
    """Load the stays as monthly exports, one after another, into a stored table under ``target``."""
    res, rooms = _t(spark, base, "reservations", "rooms")
    return storage.load_monthly_exports(res, rooms, target or fresh_folder(spark, "exports"))


def reconcile_seed_source_job(spark, base):
    return reconcile.reconcile_seed_source(*_t(spark, base, "legacy_reservations", "reservations"))


# --- requests ----------------------------------------------------------------


def clean_requests_job(spark, base, target: str | None = None):
    """Typed requests with reasons; valid ones and the quarantine are also written under ``target``."""
    cleaned = clean_requests(_t(spark, base, "booking_requests"))
    folder = target or fresh_folder(spark, "clean-requests")
    cleaned.write.parquet(f"{folder}/all")
    out = spark.read.parquet(f"{folder}/all")
    out.where(F.col("reject_reason").isNull()).drop("reject_reason").write.parquet(f"{folder}/valid")
    out.where(F.col("reject_reason").isNotNull()).write.parquet(f"{folder}/quarantine")
    return out


def _room_requests(spark, base):
    raw, rooms = _t(spark, base, "booking_requests", "rooms")
    return requests_for_rooms(raw, rooms)


def _wanted(spark, base):
    """Valid requests for a catalogue room, as ``request_id, room_code, start_date, end_date``."""
    return _room_requests(spark, base).select(
        "request_id", F.col("pref_room").alias("room_code"), "start_date", "end_date"
    )


def over_capacity_requests_job(spark, base):
    return pricing.over_capacity_requests(_room_requests(spark, base))


def price_stays_job(spark, base):
    return pricing.quote_requests(_room_requests(spark, base), bill_checkout_day=True)


def price_stays_nights_only_job(spark, base):
    return pricing.quote_requests(_room_requests(spark, base), bill_checkout_day=False)


def turned_away_demand_job(spark, base):
    return losses.turned_away_demand(_room_requests(spark, base), _t(spark, base, "reservations"))


def requests_by_room_job(spark, base):
    raw, rooms = _t(spark, base, "booking_requests", "rooms")
    return demand.requests_by_room(raw, rooms)


def top_requested_rooms_job(spark, base):
    raw, rooms = _t(spark, base, "booking_requests", "rooms")
    return demand.top_requested_rooms(raw, rooms)


def approx_top_requested_rooms_job(spark, base):
    raw, rooms = _t(spark, base, "booking_requests", "rooms")
    return demand.approx_top_requested_rooms(raw, rooms)


# --- stays and reports -------------------------------------------------------


def completed_stays_job(spark, base, as_of=AS_OF):
    return stays.completed_stays(_t(spark, base, "reservations"), as_of)


def future_arrivals_job(spark, base, as_of=AS_OF):
    return stays.future_arrivals(_t(spark, base, "reservations"), as_of)


def stays_with_rooms_job(spark, base):
    return stays.stays_with_rooms(*_t(spark, base, "reservations", "rooms"))


def stays_before_job(spark, base, day=AS_OF):
    return stays.stays_before(*_t(spark, base, "reservations", "rooms"), day)


def stays_in_room_job(spark, base, room_code="abrer"):
    return stays.stays_in_room(*_t(spark, base, "reservations", "rooms"), room_code)


def stays_by_bed_job(spark, base, bed_type="king"):
    return stays.stays_by_bed(*_t(spark, base, "reservations", "rooms"), bed_type)


def narrow_stays_job(spark, base, day=AS_OF, room_code="abrer", bed_type="KING"):
    return stays.narrow_stays(*_t(spark, base, "reservations", "rooms"), day, room_code, bed_type)


def room_popularity_job(spark, base, as_of=AS_OF):
    return reports.room_popularity(_t(spark, base, "reservations"), as_of)


def room_popularity_trailing_job(spark, base, as_of=AS_OF):
    return reports.room_popularity(_t(spark, base, "reservations"), as_of, trailing=True)


def next_arrival_job(spark, base, as_of=AS_OF):
    return reports.next_arrival(_t(spark, base, "reservations"), as_of)


def latest_checkout_job(spark, base, as_of=AS_OF):
    return reports.latest_checkout(_t(spark, base, "reservations"), as_of)


def last_stay_job(spark, base, as_of=AS_OF):
    return reports.last_stay(_t(spark, base, "reservations"), as_of)


def room_report_job(spark, base, as_of=AS_OF):
    rooms, res = _t(spark, base, "rooms", "reservations")
    return reports.room_report(rooms, res, as_of, how="inner")


def room_report_all_rooms_job(spark, base, as_of=AS_OF):
    rooms, res = _t(spark, base, "rooms", "reservations")
    return reports.room_report(rooms, res, as_of, how="left")


def room_report_year_job(spark, base, year=REPORT_YEAR):
    """The room report of every day of ``year``."""
    return reports.room_reports_by_day(*_t(spark, base, "rooms", "reservations"), f"{year}-01-01", f"{year}-12-31")


def guest_stays_job(spark, base):
    return occupancy.guest_stays(_t(spark, base, "reservations"))


def double_bookings_job(spark, base):
    return occupancy.double_bookings(_t(spark, base, "reservations"))


def rehouse_double_bookings_job(spark, base):
    return rehouse.rehouse_double_bookings(*_t(spark, base, "reservations", "rooms"))


def same_day_turnovers_job(spark, base):
    return occupancy.same_day_turnovers(_t(spark, base, "reservations"))


def nightly_occupancy_job(spark, base):
    return occupancy.nightly_occupancy(*_t(spark, base, "reservations", "rooms"))


def occupancy_by_bed_type_job(spark, base):
    return occupancy.occupancy_by_bed_type(*_t(spark, base, "reservations", "rooms"))


def occupied_runs_job(spark, base):
    return occupancy.occupied_runs(*_t(spark, base, "reservations", "rooms"))


def room_nights_by_month_job(spark, base):
    return occupancy.room_nights_by_month(*_t(spark, base, "reservations", "rooms"))


def approx_distinct_guests_job(spark, base):
    return demand.approx_distinct_guests(_t(spark, base, "reservations"))


def approx_stay_quantiles_job(spark, base):
    return demand.approx_stay_quantiles(*_t(spark, base, "reservations", "rooms"))


# --- revenue -----------------------------------------------------------------


def period_revenue_job(spark, base, start="2025-04-01", end="2025-09-30"):
    return revenue.period_revenue(*_t(spark, base, "reservations", "rooms"), start, end)


def revenue_report_job(spark, base, year=REPORT_YEAR):
    rooms, res = _t(spark, base, "rooms", "reservations")
    return revenue.revenue_report(rooms, res, year)


def revenue_by_room_month_job(spark, base):
    return revenue.revenue_by_room_month(*_t(spark, base, "reservations", "rooms"))


def average_nightly_rate_job(spark, base):
    return revenue.average_nightly_rate(*_t(spark, base, "reservations", "rooms"))


# --- search ------------------------------------------------------------------


def reservation_search_job(
    spark, base, first_name="any", last_name="ka", start_date="2025-03-01", end_date="ANY", room_code="any", code="1"
):
    return search.reservation_search(
        _t(spark, base, "reservations"),
        first_name=first_name,
        last_name=last_name,
        start_date=start_date,
        end_date=end_date,
        room_code=room_code,
        code=code,
    )


def search_batch_job(spark, base):
    return search.search_batch(*_t(spark, base, "reservations", "searches"))


def search_patterns_job(spark, base, code="10%", room_code="%", last_name="KA%", first_name="%", start="2025-01-01", end="2025-06-30"):
    return search.search_patterns(_t(spark, base, "reservations"), code, room_code, last_name, first_name, start, end)


# --- availability --------------------------------------------------------------


def conflicts_job(spark, base):
    return availability.conflicts(_wanted(spark, base), _t(spark, base, "reservations"))


def conflicts_nights_job(spark, base):
    return availability.conflicts_nights(_wanted(spark, base), _t(spark, base, "reservations"))


def missed_conflicts_job(spark, base):
    return availability.missed_conflicts(_wanted(spark, base), _t(spark, base, "reservations"))


def available_rooms_job(spark, base):
    raw, rooms, res = _t(spark, base, "booking_requests", "rooms", "reservations")
    windows = valid_requests(raw).select("start_date", "end_date").distinct()
    return availability.available_rooms(windows, rooms, res)


def free_room_counts_job(spark, base):
    raw, rooms, res = _t(spark, base, "booking_requests", "rooms", "reservations")
    reqs = valid_requests(raw).select("request_id", "start_date", "end_date", "pref_bed")
    return availability.free_room_counts(reqs, rooms, res)


def next_free_window_job(spark, base):
    return availability.next_free_window(_wanted(spark, base), _t(spark, base, "reservations"))


# --- suggestions and bookings ----------------------------------------------------


def _suggest(spark, base, **kw):
    raw, rooms, res = _t(spark, base, "booking_requests", "rooms", "reservations")
    return suggest.suggest_rooms(valid_requests(raw), rooms, res, **kw)


def suggest_rooms_job(spark, base):
    return _suggest(spark, base)


def suggest_rooms_nights_job(spark, base):
    return _suggest(spark, base, mode="nights")


def suggest_rooms_bounded_job(spark, base, max_shift=7):
    return _suggest(spark, base, max_shift=max_shift)


def admit_bookings_job(spark, base):
    return booking.admit_in_order(_wanted(spark, base), _t(spark, base, "reservations"), "endpoint")


def admit_bookings_nights_job(spark, base):
    return booking.admit_in_order(_wanted(spark, base), _t(spark, base, "reservations"), "nights")


def assign_codes_job(spark, base):
    res = _t(spark, base, "reservations")
    admitted = booking.admit_in_order(_wanted(spark, base), res, "endpoint").where("accepted")
    return booking.assign_codes(admitted, res)


def _chosen(spark, base, cleaned=None):
    """The chosen offers; ``cleaned`` may hold the result of ``clean_requests`` where it is stored already."""
    raw, choices, rooms, res = _t(spark, base, "booking_requests", "booking_choices", "rooms", "reservations")
    kept = cut_lineage(booking.kept_choices(choices))
    valid = valid_requests(raw) if cleaned is None else cleaned.where("reject_reason is null")
    offers = suggest.suggest_rooms(valid.join(kept, "request_id"), rooms, res, only="option_no")
    return booking.choose_offers(offers, kept)


def choose_offers_job(spark, base):
    return _chosen(spark, base)


def _bookings(spark, base, cleaned=None):
    """The chosen offers, and how each is booked against the given stays; appends nothing."""
    raw, res = _t(spark, base, "booking_requests", "reservations")
    cleaned = cut_lineage(clean_requests(raw)) if cleaned is None else cleaned
    chosen = cut_lineage(_chosen(spark, base, cleaned))
    return chosen, cut_lineage(booking.book(chosen, cleaned, res))


def booking_funnel_job(spark, base):
    raw, choices = _t(spark, base, "booking_requests", "booking_choices")
    cleaned = cut_lineage(clean_requests(raw))
    return losses.booking_funnel(cleaned, choices, *_bookings(spark, base, cleaned))


def reoffer_clashes_job(spark, base):
    """New offers for confirmed bookings that clashed; the bookings just made count as stays."""
    raw, rooms, res = _t(spark, base, "booking_requests", "rooms", "reservations")
    cleaned = cut_lineage(clean_requests(raw))
    _, booked = _bookings(spark, base, cleaned)
    guests = cleaned.where("reject_reason is null").join(booked.where("reason = 'clash'").select("request_id"), "request_id", "left_semi")
    return suggest.suggest_rooms(guests, rooms, res.unionByName(booking.accepted_as_stays(booked)))


def book_and_append_job(spark, base, table: str | None = None, batch: str | None = None):
    """Book confirmed answers and append the accepted ones to a stored reservations table.

    Without ``table``, a copy of the given reservations becomes the stored
    table, in a fresh folder.  The decisions of a batch are staged under the
    table's folder, so re-running the batch reuses them and appends nothing
    twice.  A stored table therefore needs a ``batch`` name of its own for each
    set of answers.  Batches may be booked at the same time: each has its own
    range of codes, but none sees the bookings of one that has not ended.
    """
    if table is not None and batch is None:
        raise ValueError("name the batch of answers to book into a stored table")
    raw, res = _t(spark, base, "booking_requests", "reservations")
    if table is None:
        table = f"{fresh_folder(spark, 'book')}/reservations"
        res.write.parquet(table)
    stage = f"{table.rstrip('/')}_staging/{batch or 'first'}"

    def reserve(after: int, n: int) -> int:
        return storage.reserve_codes(spark, f"{table.rstrip('/')}_codes", after, n)

    def decide():
        stored = spark.read.parquet(table)
        cleaned = cut_lineage(clean_requests(raw))
        return booking.book(_chosen(spark, base, cleaned), cleaned, stored, reserve)

    with stages_removed(spark):
        decisions = storage.staged(decide, spark, stage)
        storage.append_new_stays(booking.accepted_as_stays(decisions), table)
    return decisions.select(*booking.BOOKING_COLUMNS)


# --- confirmation model ------------------------------------------------------------


def confirm_propensity_job(spark, base, target: str | None = None):
    """Scores for every valid request; the held-out quality is written as ``quality`` under ``target``."""
    raw, choices = _t(spark, base, "booking_requests", "booking_choices")
    scores, quality = confirm_propensity(raw, choices)
    folder = target or fresh_folder(spark, "confirm-propensity")
    quality.write.json(f"{folder}/quality")
    scores.write.parquet(f"{folder}/scores")
    return spark.read.parquet(f"{folder}/scores")
