"""Column expressions used across the jobs.

Everything here returns a ``Column`` made of built-in functions, so it stays
inside whole-stage code generation; nothing calls back into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date as typed by a guest is accepted only in this exact shape.
STRICT_DATE_PATTERN = r"^[0-9]{4}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])\z"
# A party count or option number: an optional sign and ASCII digits, nothing else.
STRICT_INT_PATTERN = r"^[+-]?[0-9]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_strict_date(c, clamp: bool = True) -> Column:
    """Parse ``yyyy-MM-dd`` text into a date, or null.

    Month must be 1-12 and day 1-31.  With ``clamp`` a day past the end of
    its month becomes the month's last day, so ``2025-02-30`` reads as
    ``2025-02-28`` (how typed booking requests are read); without it such a
    day is not a real date and gives null (how search criteria are read).

    The text is named only a few times, as a filter on the date may repeat the
    whole expression for each of its own uses.
    """
    s = _col(c)
    date = s.try_cast("date")
    if clamp:
        date = F.coalesce(date, F.last_day(F.concat(F.substring(s, 1, 8), F.lit("01")).try_cast("date")))
    return F.when(s.rlike(STRICT_DATE_PATTERN), date)


def parse_count(c) -> Column:
    """Parse an optionally signed run of ASCII digits into an int; null if it does not fit."""
    s = _col(c)
    return F.when(s.rlike(STRICT_INT_PATTERN), s.try_cast("int"))


def is_any(c) -> Column:
    """True when a search criterion is absent: null, or the word ``any`` in any letter case."""
    s = _col(c)
    return s.isNull() | (F.lower(s) == F.lit("any"))


def escape_backslash(c) -> Column:
    """Make every backslash in user text literal inside a LIKE pattern."""
    return F.replace(_col(c), F.lit("\\"), F.lit("\\\\"))


def like_prefix(value, criterion) -> Column:
    """Case-insensitive prefix match where ``%`` and ``_`` in the criterion are wildcards."""
    return F.ilike(_col(value), F.concat(escape_backslash(criterion), F.lit("%")))


def like_whole(value, pattern) -> Column:
    """Case-insensitive match of the whole value against a LIKE pattern with a literal backslash."""
    return F.ilike(_col(value), escape_backslash(pattern))


def days_between(later, earlier) -> Column:
    """Signed number of days from ``earlier`` to ``later``."""
    return F.datediff(_col(later), _col(earlier))


def weekend_days(start, n_days) -> Column:
    """Saturdays and Sundays among ``n_days`` consecutive days from ``start``.

    Closed form over the weekday of the first day (Monday = 0), so no array of
    days is built: with ``w = weekday(start)`` the count is
    ``(w + n + 1) div 7 + (w + n) div 7 - (w + 1) div 7``; zero for ``n <= 0``.
    """
    w = F.weekday(_col(start))
    n = _col(n_days)
    count = F.floor((w + n + 1) / 7) + F.floor((w + n) / 7) - F.floor((w + 1) / 7)
    return F.when(n > 0, count.cast("int")).otherwise(F.lit(0))


def round_half_up_long(c, scale: int = 0) -> Column:
    """Round a decimal half away from zero (``round``, never banker's rounding) and type it BIGINT."""
    return F.round(_col(c), scale).cast("bigint")


def _shift_right(value: Column, k: Column) -> Column:
    return F.call_function("shiftright", value, k)


def day_blocks(first, last) -> Column:
    """The fewest aligned blocks of 1, 2, 4, ... days that make up the days ``first`` to ``last``.

    An array of structs: ``level`` (the block has 2 to this power days) and
    ``block`` (its number among those of its length).  Any range has at most
    two blocks a level, so a range of n days takes about 2 log n entries where
    a list of days takes n.  Empty when a day is null or ``last`` is before ``first``.
    """
    low, high = F.unix_date(_col(first)), F.unix_date(_col(last)) + 1

    def at(k: Column) -> Column:
        # What smaller blocks leave of the range, in blocks of this level: a, a + 1, ..., b - 1.
        a, b = -_shift_right(-low, k), _shift_right(high, k)
        entry = lambda block: F.struct(k.alias("level"), block.alias("block"))
        odd_a, odd_b = F.pmod(a, F.lit(2)) == 1, F.pmod(b, F.lit(2)) == 1
        return F.array(F.when(odd_a & (a < b), entry(a)), F.when(odd_b & (a + odd_a.cast("int") < b), entry(b - 1)))

    levels = F.sequence(F.lit(0), F.floor(F.log2(high - low)).cast("int"))
    return F.when(low < high, F.array_compact(F.flatten(F.transform(levels, at)))).otherwise(F.array().cast("array<struct<level:int,block:int>>"))


def blocks_around(day, levels) -> Column:
    """The aligned blocks that hold ``day``, one for each of ``levels``, as in ``day_blocks``; empty for a null day."""
    number = F.unix_date(_col(day))
    blocks = F.transform(_col(levels), lambda k: F.struct(k.alias("level"), _shift_right(number, k).alias("block")))
    return F.when(number.isNotNull(), blocks).otherwise(F.array().cast("array<struct<level:int,block:int>>"))
