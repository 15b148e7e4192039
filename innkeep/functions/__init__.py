"""Column expressions shared by the jobs; all are built-in Spark expressions."""

from innkeep.functions.columns import (
    days_between,
    is_any,
    like_prefix,
    like_whole,
    parse_count,
    parse_strict_date,
    round_half_up_long,
    weekend_days,
)

__all__ = [
    "days_between",
    "is_any",
    "like_prefix",
    "like_whole",
    "parse_count",
    "parse_strict_date",
    "round_half_up_long",
    "weekend_days",
]
