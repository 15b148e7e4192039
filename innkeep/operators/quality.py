"""Table rules of the catalogue and the stays, checked as Spark jobs.

Parquet enforces no keys, so each declared rule becomes a job that reports
its violations.  Counts are of rows as stored, exact repeats included.

Declared rules:

* every column is required (not null);
* ``rooms.room_code`` and ``reservations.code`` are primary keys;
* ``rooms.room_name`` is unique, and so are ``(room_code, check_in)`` and
  ``(room_code, check_out)`` of the stays;
* a stay's ``room_code`` must be a catalogue room;
* text fits its declared width and amounts fit ``decimal(6,2)``.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.sources.tables import RESERVATION_COLUMNS, ROOM_COLUMNS

# Declared widths of the text columns, in characters.
ROOM_TEXT_WIDTHS = {"room_code": 5, "room_name": 30, "bed_type": 8, "decor": 20}
STAY_TEXT_WIDTHS = {"room_code": 5, "last_name": 15, "first_name": 15}
# Rows whose keys one task holds in memory.
ROWS_PER_TASK = 500_000
# Largest magnitude a decimal(6,2) column holds.
AMOUNT_LIMIT = "9999.99"
ROOM_AMOUNTS = ["base_price"]
STAY_AMOUNTS = ["rate"]


def _unpivot_counts(row_df: DataFrame, labels: list[tuple[str, ...]], label_names: list[str]) -> DataFrame:
    """Turn a one-row frame of counts ``c0, c1, ...`` into one row per label with ``n_rows``."""
    entries = [
        F.struct(*[F.lit(v).alias(n) for v, n in zip(label, label_names)], F.col(f"c{i}").alias("n_rows"))
        for i, label in enumerate(labels)
    ]
    return row_df.select(F.explode(F.array(*entries)).alias("e")).select("e.*").where(F.col("n_rows") > 0)


def null_violations(df: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """``(table_name, column_name, n_rows)`` for each required column holding nulls; one pass."""
    counts = df.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(f"c{i}") for i, c in enumerate(columns)])
    labels = [(table_name, c) for c in columns]
    return _unpivot_counts(counts, labels, ["table_name", "column_name"])


def domain_violations(df: DataFrame, table_name: str, widths: dict[str, int], amounts: list[str]) -> DataFrame:
    """``(table_name, column_name, rule, n_rows)`` for text too long and amounts out of range; one pass.

    Length is counted in Unicode code points of the value as stored.
    """
    limit = F.lit(AMOUNT_LIMIT).cast("decimal(6,2)")
    aggs, labels = [], []
    for c, width in widths.items():
        aggs.append(F.count(F.when(F.length(c) > width, 1)))
        labels.append((table_name, c, "too_long"))
    for c in amounts:
        aggs.append(F.count(F.when((F.col(c) > limit) | (F.col(c) < -limit), 1)))
        labels.append((table_name, c, "out_of_range"))
    counts = df.agg(*[a.alias(f"c{i}") for i, a in enumerate(aggs)])
    return _unpivot_counts(counts, labels, ["table_name", "column_name", "rule"])


def _shared(df: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` and ``n_rows`` for each of their values, without nulls, that two or more rows share.

    Most values are unique, so a task's memory follows the rows it gets. A large
    table is therefore dealt over as many tasks as its size asks for, whatever the
    session's number of partitions. Repeats of a value add nothing to that memory.
    """
    rows = df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])).select(*columns)
    tasks = math.ceil(df.count() / ROWS_PER_TASK)  # stored tables know their number of rows
    if tasks > 1:
        rows = rows.repartition(tasks, *columns)
    return rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") >= 2)


def key_violations(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """``(table_name, key_value, n_rows)`` for each key value held by two or more rows."""
    return _shared(df, [key]).select(F.lit(table_name).alias("table_name"), F.col(key).cast("string").alias("key_value"), "n_rows")


def unique_violations(df: DataFrame, table_name: str, rule: str, columns: list[str]) -> DataFrame:
    """``(table_name, rule, key_value, n_rows)`` for each value of ``columns`` shared by two or more rows.

    Rows with a null in any of the columns take no part.  A date in the value
    is written ``yyyy-MM-dd`` and the parts are joined with ``|``.
    """
    parts = [
        F.date_format(c, "yyyy-MM-dd") if dict(df.dtypes)[c] == "date" else F.col(c).cast("string") for c in columns
    ]
    return _shared(df, columns).select(
        F.lit(table_name).alias("table_name"), F.lit(rule).alias("rule"), F.concat_ws("|", *parts).alias("key_value"), "n_rows"
    )


def orphan_violations(res: DataFrame, rooms: DataFrame, table_name: str) -> DataFrame:
    """``(table_name, room_code, n_rows)`` for stays whose room code is not in the catalogue.

    Stays are counted per room code first, so the anti-join sees one row per
    code however many stays a room holds.
    """
    per_code = res.where(F.col("room_code").isNotNull()).groupBy("room_code").agg(F.count(F.lit(1)).alias("n_rows"))
    return per_code.join(rooms.select("room_code"), "room_code", "left_anti").select(
        F.lit(table_name).alias("table_name"), "room_code", "n_rows"
    )


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """Null counts of every required column of the given tables (rooms and stay tables)."""
    parts = [null_violations(df, name, ROOM_COLUMNS if name == "rooms" else RESERVATION_COLUMNS) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def check_primary_key(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [key_violations(df, name, "room_code" if name == "rooms" else "code") for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def _unique_parts(tables: dict[str, DataFrame]) -> list[DataFrame]:
    parts = []
    for name, df in tables.items():
        if name == "rooms":
            parts.append(unique_violations(df, name, "unique_room_name", ["room_name"]))
        else:
            parts.append(unique_violations(df, name, "unique_check_in", ["room_code", "check_in"]))
            parts.append(unique_violations(df, name, "unique_check_out", ["room_code", "check_out"]))
    return parts


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, _unique_parts(tables))


def check_foreign_key(tables: dict[str, DataFrame], rooms: DataFrame) -> DataFrame:
    parts = [orphan_violations(df, rooms, name) for name, df in tables.items() if name != "rooms"]
    return reduce(DataFrame.unionByName, parts)


def check_domain(tables: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for name, df in tables.items():
        if name == "rooms":
            parts.append(domain_violations(df, name, ROOM_TEXT_WIDTHS, ROOM_AMOUNTS))
        else:
            parts.append(domain_violations(df, name, STAY_TEXT_WIDTHS, STAY_AMOUNTS))
    return reduce(DataFrame.unionByName, parts)


def validation_report(tables: dict[str, DataFrame], rooms: DataFrame) -> DataFrame:
    """Every rule violation of the given tables in one shape ``(table_name, rule, key, n_rows)``.

    ``key`` is the column name for not_null, too_long and out_of_range; the key
    value for primary_key; the room name or ``room_code|yyyy-MM-dd`` for the
    unique rules; the room code for foreign_key.
    """
    shape = ["table_name", "rule", "key", "n_rows"]
    nulls = check_not_null(tables).select(
        "table_name", F.lit("not_null").alias("rule"), F.col("column_name").alias("key"), "n_rows"
    )
    keys = check_primary_key(tables).select(
        "table_name", F.lit("primary_key").alias("rule"), F.col("key_value").alias("key"), "n_rows"
    )
    uniques = check_unique(tables).select("table_name", "rule", F.col("key_value").alias("key"), "n_rows")
    parts = [nulls, keys, uniques]
    if any(name != "rooms" for name in tables):
        parts.append(
            check_foreign_key(tables, rooms).select(
                "table_name", F.lit("foreign_key").alias("rule"), F.col("room_code").alias("key"), "n_rows"
            )
        )
    domain = check_domain(tables).select("table_name", "rule", F.col("column_name").alias("key"), "n_rows")
    parts.append(domain)
    return reduce(DataFrame.unionByName, [p.select(*shape) for p in parts])


# Check SQL (DuckDB) of the checks over rooms, reservations and legacy_reservations.
_STAY_TABLES = ("reservations", "legacy_reservations")

CHECK_NOT_NULL_SQL = " UNION ALL ".join(
    [f"SELECT 'rooms' AS table_name, '{c}' AS column_name, count(*) AS n_rows FROM rooms WHERE {c} IS NULL HAVING count(*) > 0" for c in ROOM_COLUMNS]
    + [
        f"SELECT '{t}', '{c}', count(*) FROM {t} WHERE {c} IS NULL HAVING count(*) > 0"
        for t in _STAY_TABLES
        for c in RESERVATION_COLUMNS
    ]
)

CHECK_PRIMARY_KEY_SQL = " UNION ALL ".join(
    ["SELECT 'rooms' AS table_name, room_code AS key_value, count(*) AS n_rows FROM rooms WHERE room_code IS NOT NULL GROUP BY room_code HAVING count(*) >= 2"]
    + [f"SELECT '{t}', CAST(code AS VARCHAR), count(*) FROM {t} WHERE code IS NOT NULL GROUP BY code HAVING count(*) >= 2" for t in _STAY_TABLES]
)

CHECK_UNIQUE_SQL = " UNION ALL ".join(
    ["SELECT 'rooms' AS table_name, 'unique_room_name' AS rule, room_name AS key_value, count(*) AS n_rows FROM rooms WHERE room_name IS NOT NULL GROUP BY room_name HAVING count(*) >= 2"]
    + [
        f"SELECT '{t}', 'unique_{d}', room_code || '|' || strftime({d}, '%Y-%m-%d'), count(*) FROM {t} "
        f"WHERE room_code IS NOT NULL AND {d} IS NOT NULL GROUP BY room_code, {d} HAVING count(*) >= 2"
        for t in _STAY_TABLES
        for d in ("check_in", "check_out")
    ]
)

CHECK_FOREIGN_KEY_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, room_code, count(*) AS n_rows FROM {t} "
    f"WHERE room_code IS NOT NULL AND room_code NOT IN (SELECT room_code FROM rooms) GROUP BY room_code"
    for t in _STAY_TABLES
)

CHECK_DOMAIN_SQL = " UNION ALL ".join(
    [f"SELECT 'rooms' AS table_name, '{c}' AS column_name, 'too_long' AS rule, count(*) AS n_rows FROM rooms WHERE length({c}) > {w} HAVING count(*) > 0" for c, w in ROOM_TEXT_WIDTHS.items()]
    + ["SELECT 'rooms', 'base_price', 'out_of_range', count(*) FROM rooms WHERE abs(base_price) > 9999.99 HAVING count(*) > 0"]
    + [f"SELECT '{t}', '{c}', 'too_long', count(*) FROM {t} WHERE length({c}) > {w} HAVING count(*) > 0" for t in _STAY_TABLES for c, w in STAY_TEXT_WIDTHS.items()]
    + [f"SELECT '{t}', 'rate', 'out_of_range', count(*) FROM {t} WHERE abs(rate) > 9999.99 HAVING count(*) > 0" for t in _STAY_TABLES]
)

VALIDATION_REPORT_SQL = f"""
SELECT table_name, 'not_null' AS rule, column_name AS key, n_rows FROM ({CHECK_NOT_NULL_SQL})
UNION ALL SELECT table_name, 'primary_key', key_value, n_rows FROM ({CHECK_PRIMARY_KEY_SQL})
UNION ALL SELECT table_name, rule, key_value, n_rows FROM ({CHECK_UNIQUE_SQL})
UNION ALL SELECT table_name, 'foreign_key', room_code, n_rows FROM ({CHECK_FOREIGN_KEY_SQL})
UNION ALL SELECT table_name, rule, column_name, n_rows FROM ({CHECK_DOMAIN_SQL})
"""
