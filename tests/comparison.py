"""Compare a Spark result with the reference SQL run by DuckDB over the same raw tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

from bodyledger.reference_sql import reference_sql
from bodyledger.schemas import RAW


def duck_connection(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    for name in RAW:
        con.execute(f"create view {name} as select * from read_parquet('{root}/{name}.parquet')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v + 0.0, digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return round(float(v), digits)
    return v


def normalise(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def compare(spark_df, con, name: str, digits: int = 6) -> tuple[Counter, Counter]:
    """(rows only in Spark, rows only in DuckDB) after rounding floats to ``digits``."""
    cols = spark_df.columns
    spark_rows = [tuple(r) for r in spark_df.collect()]
    rel = con.sql(reference_sql(name))
    duck_cols = rel.columns
    assert [c.lower() for c in duck_cols] == [c.lower() for c in cols], (duck_cols, cols)
    duck_rows = rel.fetchall()
    a, b = normalise(spark_rows, digits), normalise(duck_rows, digits)
    return a - b, b - a
