"""Comparison helpers for the tests."""

from __future__ import annotations

import datetime as dt
import decimal
import math

TABLES = ["landing_files", "landing_lines", "invoice_detail", "file_ledger", "venues", "events"]


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def bag(rows) -> list:
    """Rows as a sorted list of normalised tuples (order-insensitive comparison)."""
    out = [tuple(norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def duck(tables_dir: str, sql: str) -> list:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def same_as_sql(df, tables_dir: str, sql: str) -> None:
    got, want = bag(df.collect()), bag(duck(tables_dir, sql))
    assert len(got) == len(want)
    assert got == want
