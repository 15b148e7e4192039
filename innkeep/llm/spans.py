"""Where patterns match in whole texts, with Spark's own string functions only."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Running sums are taken in blocks of this many, so their cost stays in proportion to the matches of a text.
_BLOCK = 512


class Kind(NamedTuple):
    """One kind of span: a pattern, which matches count (all by default), and what a text must hold to be searched."""

    name: str
    pattern: str
    keep: Callable[[Column], Column] | None = None
    needs: str | None = None


def row_key() -> Column:
    """A key of ``doc_id`` and ``text`` by which rows are found again; equal rows share it."""
    return F.concat_ws(":", F.col("doc_id").cast("string"), F.xxhash64("text").cast("string"))


def running_sums(numbers: Column) -> Column:
    """The sums of the first one, two, ... entries of an array of longs."""
    none = F.array().cast("array<long>")

    def sums(part: Column, before: Column) -> Column:
        start = F.struct(before.alias("sum"), none.alias("out"))
        grow = lambda a, x: F.struct((a["sum"] + x).alias("sum"), F.concat(a["out"], F.array(a["sum"] + x)).alias("out"))
        return F.aggregate(part, start, grow, lambda a: a["out"])

    zero = F.lit(0).cast("long")
    block_of = F.sequence(F.lit(0), F.floor((F.size(numbers) - 1) / _BLOCK).cast("int"))
    blocks = F.transform(block_of, lambda b: F.slice(numbers, b * _BLOCK + 1, F.lit(_BLOCK)))
    totals = F.transform(blocks, lambda part: F.aggregate(part, zero, lambda a, x: a + x))
    before = F.concat(F.array(zero), sums(totals, zero))
    return F.when(F.size(numbers) == 0, none).otherwise(
        F.flatten(F.zip_with(blocks, F.slice(before, F.lit(1), F.size(blocks)), sums))
    )


def tail(gap: Column) -> Column:
    """The last 60 characters."""
    return F.right(gap, F.lit(60))


def last_word(gap: Column) -> Column:
    """The last word, however long; the whole text is only read where its end doesn't hold that word's beginning."""
    blanks = lambda t: F.rtrim(F.translate(t, "\n\t\r", "   "))
    inside = F.contains(blanks(tail(gap)), F.lit(" "))
    return F.substring_index(blanks(F.when(inside, tail(gap)).otherwise(gap)), " ", -1)


def with_spans(rows: DataFrame, kinds: list[Kind], column: str = "text", before: Callable[[Column], Column] = tail) -> DataFrame:
    """``rows`` with a column for each kind: an array of ``(start, end, value, before)`` of its matches, in order.

    Matches are those found from left to right without overlap; ``start`` and
    ``end`` count code points, and ``before`` is what the argument of that name
    takes from the text between the match and the one before it.  A null text has no matches.
    """
    passed = rows.columns
    found = rows
    for kind in kinds:
        searched = F.coalesce(F.col(column).rlike(kind.needs or kind.pattern), F.lit(False))
        found = found.withColumns(
            {
                f"{kind.name}_values": F.when(searched, F.regexp_extract_all(column, F.lit(kind.pattern), F.lit(0))).otherwise(F.array().cast("array<string>")),
                f"{kind.name}_gaps": F.when(searched, F.split(column, kind.pattern, -1)).otherwise(F.array().cast("array<string>")),
            }
        )
    steps = {
        f"{k.name}_ends": F.zip_with(f"{k.name}_values", F.slice(f"{k.name}_gaps", F.lit(1), F.size(f"{k.name}_values")), lambda v, g: (F.length(v) + F.length(g)).cast("long"))
        for k in kinds
    }
    found = found.withColumns(steps)
    found = found.withColumns({f"{k.name}_ends": running_sums(F.col(f"{k.name}_ends")) for k in kinds})
    out = {}
    for k in kinds:
        spans = F.transform(
            F.arrays_zip(f"{k.name}_ends", f"{k.name}_values", F.slice(f"{k.name}_gaps", F.lit(1), F.size(f"{k.name}_values")).alias("gaps")),
            lambda z: F.struct(
                (z[f"{k.name}_ends"] - F.length(z[f"{k.name}_values"])).alias("start"),
                z[f"{k.name}_ends"].alias("end"),
                z[f"{k.name}_values"].alias("value"),
                before(z["gaps"]).alias("before"),
            ),
        )
        out[k.name] = F.filter(spans, lambda s: k.keep(s["value"])) if k.keep else spans
    return found.select(*passed, *[c.alias(name) for name, c in out.items()])


def joined(spans: Column, names: list[str]) -> Column:
    """``kind:start:end`` of each span, comma-joined; ``kind`` is a span's place in ``names``."""
    name = lambda s: F.element_at(F.array(*map(F.lit, names)), s["kind"] + 1)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s), s["start"].cast("string"), s["end"].cast("string"))), ",")
