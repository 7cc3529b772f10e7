"""Comparison of Spark results with DuckDB reference results, as values."""

from __future__ import annotations

import datetime
import decimal
import json
import math
from collections import Counter
from pathlib import Path

import duckdb

RAW_TABLES = ("orders_table", "date_times", "legacy_users", "card_details", "store_details",
              "store_api_responses", "products")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in RAW_TABLES:
        path = Path(folder) / f"{name}.parquet"
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        return None if math.isnan(f) else round(f, 6)
    if isinstance(v, int):
        return v
    if isinstance(v, datetime.datetime):
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, str) and v.startswith("{") and v.endswith("}"):
        try:
            return json.dumps({k: _norm(x) for k, x in json.loads(v).items()}, sort_keys=True)
        except ValueError:
            return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalize(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in rows]


def assert_same(spark_rows, duck_rows, ordered: bool):
    left, right = normalize(spark_rows), normalize(duck_rows)
    if ordered:
        assert left == right
    else:
        lc, rc = Counter(left), Counter(right)
        only_spark = list((lc - rc).elements())[:5]
        only_duck = list((rc - lc).elements())[:5]
        assert lc == rc, f"only in spark: {only_spark}; only in duckdb: {only_duck}"
