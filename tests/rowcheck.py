"""Comparing Spark results with SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import collections
import datetime
import decimal
import math
import os

import duckdb


def normalise(value):
    """A comparable form of one value: floats to 9 significant digits, NaN and times as text."""
    if isinstance(value, float):
        return "nan" if math.isnan(value) else float(f"{value:.9g}")
    if isinstance(value, decimal.Decimal):
        return float(f"{float(value):.9g}")
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, (datetime.datetime, datetime.date)):
        return value.isoformat()
    if hasattr(value, "item"):
        return normalise(value.item())
    return value


def bag(rows) -> collections.Counter:
    return collections.Counter(tuple(normalise(v) for v in row) for row in rows)


def sql_rows(root: str, sql: str) -> list[tuple]:
    """Rows of ``sql`` run by DuckDB with every table of ``root`` as a view of its name."""
    con = duckdb.connect()
    for name in os.listdir(root):
        if name.endswith(".parquet"):
            con.sql(f"CREATE VIEW {name[: -len('.parquet')]} AS SELECT * FROM '{root}/{name}'")
    return con.sql(sql).fetchall()


def assert_same_bag(df, root: str, sql: str) -> None:
    """The DataFrame's rows equal the SQL result as a multiset."""
    got, want = bag(df.collect()), bag(sql_rows(root, sql))
    assert got == want, (
        f"{sum(got.values())} rows vs {sum(want.values())}; "
        f"only in Spark: {list((got - want).items())[:3]}; only in SQL: {list((want - got).items())[:3]}"
    )
