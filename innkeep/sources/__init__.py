"""Readers and writers for the lodging tables."""

from innkeep.sources.tables import (
    BOOKING_CHOICES_SCHEMA,
    BOOKING_REQUESTS_SCHEMA,
    RESERVATIONS_SCHEMA,
    ROOMS_SCHEMA,
    SEARCHES_SCHEMA,
    load_booking_choices,
    load_booking_requests,
    load_legacy_reservations,
    load_reservations,
    load_rooms,
    load_searches,
    load_table,
)

__all__ = [
    "BOOKING_CHOICES_SCHEMA",
    "BOOKING_REQUESTS_SCHEMA",
    "RESERVATIONS_SCHEMA",
    "ROOMS_SCHEMA",
    "SEARCHES_SCHEMA",
    "load_booking_choices",
    "load_booking_requests",
    "load_legacy_reservations",
    "load_reservations",
    "load_rooms",
    "load_searches",
    "load_table",
]
