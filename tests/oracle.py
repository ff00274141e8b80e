"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = (
    "categories", "shippers", "suppliers", "products", "customers", "employees",
    "order_headers", "order_lines", "product_updates", "employee_updates",
    "customer_updates", "landing_lines",
)


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("n", str(v.normalize()) if v == v.to_integral_value() else str(v.normalize()))
    if isinstance(v, float):
        return ("f", round(v, 9)) if not math.isnan(v) else ("f", "nan")
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", str(decimal.Decimal(v).normalize()))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    return ("s", v)


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(df, con, sql: str, ordered: bool = False) -> None:
    got = rows_of_spark(df)
    want = rows_of_duck(con, sql)
    if ordered:
        assert got == want, f"first difference: {next((g, w) for g, w in zip(got, want) if g != w) if len(got) == len(want) else (len(got), len(want))}"
    else:
        cg, cw = Counter(got), Counter(want)
        missing = list((cw - cg).items())[:5]
        extra = list((cg - cw).items())[:5]
        assert cg == cw, f"{len(got)} rows vs {len(want)} expected; missing {missing}; extra {extra}"
