"""Comparison helpers for query results."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def normal(value):
    if isinstance(value, decimal.Decimal):
        return ("dec", str(value.quantize(decimal.Decimal("0.0001"))))
    if isinstance(value, float):
        return ("num", None if math.isnan(value) else round(value, 9))
    if isinstance(value, (list, tuple)):
        return tuple(normal(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normal(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return normal(value.asDict())
    if isinstance(value, dt.datetime):
        return ("ts", value.isoformat())
    if isinstance(value, bool):
        return ("bool", value)
    if isinstance(value, int):
        return ("num", round(float(value), 9))
    return value


def rows_of(records) -> list:
    return sorted((tuple(normal(v) for v in r) for r in records), key=repr)


def spark_rows(df) -> list:
    return rows_of(tuple(r) for r in df.collect())


def duck_rows(folder: str, sql: str, tables) -> tuple[list, list]:
    import duckdb
    con = duckdb.connect()
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    rel = con.execute(sql)
    columns = [d[0] for d in rel.description]
    return columns, rows_of(rel.fetchall())
