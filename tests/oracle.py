"""Helpers that run reference SQL with DuckDB and compare results with Spark's."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

SOURCE_TABLES = ("site_events", "intraday_events", "channel_rules", "funnel_steps",
                 "comparison_pairs")


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with a view per source table of ``source_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, int) and not isinstance(v, bool):
        return int(v)
    return v


def normalise(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def diff(spark_rows, duck_rows, digits: int = 9, limit: int = 5) -> str:
    """Empty when the two bags of rows agree, else a short description of the difference."""
    a, b = normalise(spark_rows, digits), normalise(duck_rows, digits)
    if a == b:
        return ""
    only_a, only_b = a - b, b - a
    return (f"{sum(only_a.values())} rows only in Spark, {sum(only_b.values())} only in DuckDB;\n"
            f"spark: {list(only_a)[:limit]}\nduckdb: {list(only_b)[:limit]}")
