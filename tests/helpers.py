"""Helpers shared by the tests: DuckDB views over a data folder and row normalization."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb


def duck(base: str) -> duckdb.DuckDBPyConnection:
    """An in-memory DuckDB with one view per Parquet table of ``base``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(base, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm_value(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def norm_rows(rows, columns) -> list:
    return sorted((tuple(norm_value(r[c]) for c in columns) for r in rows), key=repr)


def spark_rows(df) -> tuple[list, list]:
    cols = df.columns
    return norm_rows([r.asDict() for r in df.collect()], cols), cols


def duck_rows(con, sql: str, columns) -> list:
    rel = con.sql(sql)
    names = rel.columns
    data = [dict(zip(names, r)) for r in rel.fetchall()]
    return norm_rows(data, columns)
