"""Order-insensitive comparison of Spark results with expected rows, and DuckDB views to get them from."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

TABLES = ["customers", "customer_snapshots", "stores", "products", "promotions",
          "purchase_orders", "order_lines", "order_status_changes", "line_promotions", "staged_sales", "run_audit"]


def _norm(value):
    if isinstance(value, decimal.Decimal):
        return ("dec", format(value.normalize(), "f") if value == value else "nan")
    if isinstance(value, bool):
        return ("bool", value)
    if isinstance(value, int):
        return ("num", decimal.Decimal(value))
    if isinstance(value, float):
        return ("float", round(value, 9))
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value)
    return ("v", value)


def _key(row) -> tuple:
    out = []
    for v in row:
        n = _norm(v)
        if n[0] == "dec":
            d = decimal.Decimal(n[1])
            n = ("num", d.normalize() if d != d.to_integral() else d.to_integral())
        elif n[0] == "num":
            n = ("num", n[1].normalize() if n[1] != n[1].to_integral() else n[1].to_integral())
        out.append(n)
    return tuple(out)


def same_rows(spark_rows, expected_rows) -> tuple[bool, str]:
    got = Counter(_key(tuple(r)) for r in spark_rows)
    want = Counter(_key(tuple(r)) for r in expected_rows)
    if got == want:
        return True, ""
    extra = list((got - want).elements())[:5]
    missing = list((want - got).elements())[:5]
    return False, f"spark-only {extra}; expected-only {missing}; sizes {sum(got.values())} vs {sum(want.values())}"


def assert_same(spark_df, expected_rows, ordered_by: list[str] | None = None):
    rows = spark_df.collect()
    ok, msg = same_rows(rows, expected_rows)
    assert ok, msg
    return rows


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per extract of ``source_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
