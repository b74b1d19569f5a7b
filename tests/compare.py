"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from pathlib import Path

import duckdb

TABLES = ["trk_event", "parcel", "ord_header", "ord_line", "ord_op", "ds_line", "pay_txn", "user_acct",
          "app_event", "category", "fx_rate", "ip_block", "parcel_customs", "store_rec", "shop_auth", "catalogue_rec"]


def duck(src_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(src_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm_value(v):
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, (Decimal, float)):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def norm_rows(rows) -> list[tuple]:
    out = [tuple(norm_value(v) for v in r) for r in rows]
    return sorted(out, key=repr)


def run_sql(src_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(src_dir)
    rel = con.sql(sql)
    cols = [c for c in rel.columns]
    return cols, norm_rows(rel.fetchall())


def diff(expected: list[tuple], got: list[tuple], limit: int = 5) -> str:
    e, g = set(expected), set(got)
    return (f"expected {len(expected)} rows, got {len(got)}; missing {sorted(e - g, key=repr)[:limit]}; "
            f"unexpected {sorted(g - e, key=repr)[:limit]}")
