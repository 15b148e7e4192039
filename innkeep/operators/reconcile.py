"""Comparing the stored stays with the older source they were copied from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innkeep.operators.stays import distinct_stays
from innkeep.sources.tables import RESERVATION_COLUMNS

_VALUES = [c for c in RESERVATION_COLUMNS if c != "code"]


def _text(row: str, column: str) -> Column:
    value = F.col(f"{row}.{column}")
    return (value.cast("decimal(10,2)") if column == "rate" else value).cast("string")


def reconcile_seed_source(legacy: DataFrame, res: DataFrame, years: int = 8) -> DataFrame:
    """Every difference between the seed source, its dates moved ``years`` on, and the stored stays of the same code.

    One row ``(code, finding, seed_value, stored_value)`` for each finding:
    ``not_stored``, ``repeated_code`` (several different rows on either side,
    which can't be paired), or the name of a column whose values differ.  Two
    nulls are equal.  Both tables are reduced to a row per code before they meet.
    """

    def per_code(table: DataFrame, name: str) -> DataFrame:
        return distinct_stays(table).groupBy("code").agg(F.count(F.lit(1)).alias(f"{name}_rows"), F.first(F.struct(*_VALUES)).alias(name))

    moved = distinct_stays(legacy).withColumns({c: F.add_months(c, 12 * years) for c in ("check_in", "check_out")})
    both = per_code(moved, "seed").join(per_code(res, "stored"), "code", "left")

    def finding(name: str, seed: Column, stored: Column) -> Column:
        return F.struct(F.lit(name).alias("finding"), seed.alias("seed_value"), stored.alias("stored_value"))

    none = F.lit(None).cast("string")
    differing = [F.when(~F.col(f"seed.{c}").eqNullSafe(F.col(f"stored.{c}")), finding(c, _text("seed", c), _text("stored", c))) for c in _VALUES]
    found = (
        F.when(F.col("stored_rows").isNull(), F.array(finding("not_stored", none, none)))
        .when((F.col("seed_rows") > 1) | (F.col("stored_rows") > 1), F.array(finding("repeated_code", none, none)))
        .otherwise(F.array_compact(F.array(*differing)))
    )
    return both.select("code", F.explode(found).alias("f")).select("code", "f.*")


def _differing_sql(column: str) -> str:
    return f"""
SELECT l.code, '{column}', CAST(l.{column} AS VARCHAR), CAST(s.{column} AS VARCHAR)
FROM l JOIN s USING (code) JOIN k USING (code)
WHERE k.seed = 1 AND k.stored = 1 AND l.{column} IS DISTINCT FROM s.{column}"""


# Check SQL (DuckDB), one column after another.
RECONCILE_SEED_SOURCE_SQL = f"""
WITH l AS (SELECT DISTINCT * REPLACE (CAST(check_in + INTERVAL 8 YEAR AS DATE) AS check_in,
                                      CAST(check_out + INTERVAL 8 YEAR AS DATE) AS check_out) FROM legacy_reservations),
s AS (SELECT DISTINCT * FROM reservations),
n AS (SELECT code, count(*) AS stored FROM s GROUP BY code),
k AS (SELECT code, count(*) AS seed, coalesce(any_value(n.stored), 0) AS stored FROM l LEFT JOIN n USING (code) GROUP BY code)
SELECT code, 'not_stored' AS finding, NULL AS seed_value, NULL AS stored_value FROM k WHERE stored = 0
UNION ALL SELECT code, 'repeated_code', NULL, NULL FROM k WHERE stored > 0 AND (stored > 1 OR seed > 1)
UNION ALL {' UNION ALL '.join(map(_differing_sql, _VALUES))}
"""
