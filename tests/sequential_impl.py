"""Plain sequential Python versions of the booking jobs, used as brute-force checks in tests."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

ONE = dt.timedelta(days=1)


def block_days(stays, mode):
    """room_code -> set of days on which stays block the room."""
    out = defaultdict(set)
    for s in stays:
        room, ci, co = s["room_code"], s["check_in"], s["check_out"]
        if room is None:
            continue
        if mode == "endpoint":
            for d in (ci, co):
                if d is not None:
                    out[room].add(d)
        elif ci is not None and co is not None and co > ci:
            d = ci
            while d < co:
                out[room].add(d)
                d += ONE
    return out


def window_days(start, end, mode):
    if mode == "endpoint":
        last = end
    else:
        last = end - ONE if end > start else start
    days, d = [], start
    while d <= last:
        days.append(d)
        d += ONE
    return days


def suggest(requests, rooms, stays, k=5, mode="endpoint", max_shift=None):
    """Offers per request_id: list of (option_no, shift, room_code)."""
    blocks = block_days(stays, mode)
    catalogue = sorted(rooms, key=lambda r: r["room_code"])
    out = {}
    for q in requests:
        offers, shift = [], 0
        while len(offers) < k and catalogue and (max_shift is None or shift <= max_shift):
            days = window_days(q["start_date"] + shift * ONE, q["end_date"] + shift * ONE, mode)
            free = [r for r in catalogue if not any(d in blocks.get(r["room_code"], ()) for d in days)]
            free.sort(key=lambda r: (r["room_code"] != q["pref_room"], r["bed_type"] != q["pref_bed"], r["room_code"]))
            for r in free:
                if len(offers) < k:
                    offers.append((len(offers) + 1, shift, r["room_code"]))
            shift += 1
        out[q["request_id"]] = offers
    return out


def _keys(start, end, mode, side):
    if mode == "endpoint":
        if side == "emit":
            return {("p", d) for d in (start, end) if d is not None}
        if start is None or end is None or end < start:
            return set()
        return {("p", d) for d in window_days(start, end, "endpoint")}
    keys = set()
    if start is not None and end is not None and end >= start:
        keys |= {("n", d) for d in window_days(start, end, "nights")}
    if start is not None:
        keys.add(("f", start))
    if end is not None:
        keys.add(("l", end))
    return keys


def admit(bookings, stays, mode="endpoint"):
    """request_id -> accepted, judging each room's bookings in request order."""
    taken = defaultdict(set)
    for s in stays:
        if s["room_code"] is not None:
            taken[s["room_code"]] |= _keys(s["check_in"], s["check_out"], mode, "emit")
    out = {}
    for b in sorted(bookings, key=lambda b: b["request_id"]):
        probe = _keys(b["start_date"], b["end_date"], mode, "probe")
        ok = not (probe & taken[b["room_code"]])
        out[b["request_id"]] = ok
        if ok:
            taken[b["room_code"]] |= _keys(b["start_date"], b["end_date"], mode, "emit")
    return out


def price(base, start, end):
    """Exact total with the departure day billed, weekends at 1.1, plus 18 percent, rounded half-up."""
    from decimal import ROUND_HALF_UP, Decimal

    days, d, sub = 0, start, Decimal(0)
    while d <= end:
        sub += base * (Decimal("1.1") if d.weekday() >= 5 else 1)
        days += 1
        d += ONE
    return (sub * Decimal("1.18")).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def book(chosen, stays, top_code):
    """request_id -> (status, reason, code, rate) judging chosen offers in request order."""
    from decimal import Decimal

    taken = defaultdict(set)
    for s in stays:
        if s["room_code"] is not None:
            taken[s["room_code"]] |= _keys(s["check_in"], s["check_out"], "endpoint", "emit")
    out, code = {}, top_code
    for c in sorted(chosen, key=lambda c: c["request_id"]):
        rate = None if c["base_price"] is None else price(c["base_price"], c["start_date"], c["end_date"])
        if rate is None:
            reason = "no_price"
        elif rate > Decimal("9999.99"):
            reason = "too_large"
        elif _keys(c["start_date"], c["end_date"], "endpoint", "probe") & taken[c["room_code"]]:
            reason = "clash"
        else:
            reason = None
        if reason is None:
            code += 1
            taken[c["room_code"]] |= _keys(c["start_date"], c["end_date"], "endpoint", "emit")
            out[c["request_id"]] = ("accepted", None, code, rate)
        else:
            out[c["request_id"]] = ("rejected", reason, None, rate)
    return out
