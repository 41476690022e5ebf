"""Comparison helpers: order-insensitive row multisets with exact and float-tolerant values."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = [
    "guests",
    "hotels",
    "reservations",
    "departments",
    "employees",
    "films",
    "artists",
    "flights",
    "text_lines",
    "topic_records",
    "product_cells",
    "landing_lines",
]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``root`` as a view of the same name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def norm(value):
    if isinstance(value, (bytes, bytearray, memoryview)):
        return ("b", bytes(value))
    if isinstance(value, float):
        return ("f", value)
    if isinstance(value, decimal.Decimal):
        return ("d", value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", value)
    if isinstance(value, (list, tuple)):
        return ("l", tuple(norm(v) for v in value))
    return ("v", value)


def _sort_key(row):
    return tuple((v is None, repr(v)) for v in row)


def rows_of(df) -> list[tuple]:
    return [tuple(norm(v) for v in r) for r in df.collect()]


def same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9) -> str | None:
    """None when the two row multisets match, else a short description of the difference."""
    if len(actual) != len(expected):
        return f"row counts differ: {len(actual)} != {len(expected)}"
    a = sorted(actual, key=_sort_key)
    e = sorted(expected, key=_sort_key)
    for ra, re_ in zip(a, e):
        if len(ra) != len(re_):
            return f"widths differ: {ra} vs {re_}"
        for va, ve in zip(ra, re_):
            if va == ve:
                continue
            if va[0] == "f" and ve[0] in ("f", "d") and math.isclose(va[1], float(ve[1]), rel_tol=rel):
                continue
            return f"value differs: {ra} vs {re_}"
    return None
