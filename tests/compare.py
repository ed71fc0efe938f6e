"""Multiset comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ("option_sales", "option_costs", "vehicle_lines")


def duck_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, Decimal):
        return ("num", round(float(value), 4))
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("num", float(f"{value:.9g}"))
    if isinstance(value, int):
        return ("num", float(value))
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, dt.date):
        return ("date", value.isoformat())
    if isinstance(value, (list, tuple)):
        return ("list", tuple(_norm(v) for v in value))
    return ("str", str(value))


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v)) for v in row)


def normalized(rows) -> list:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=_key)


def spark_rows(df) -> list:
    return [tuple(r) for r in df.collect()]


def diff(spark_result: list, duck_result: list, limit: int = 5) -> str:
    a, b = normalized(spark_result), normalized(duck_result)
    if a == b:
        return ""
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"spark {len(a)} rows, duckdb {len(b)} rows\nonly spark: {only_a}\nonly duckdb: {only_b}"
