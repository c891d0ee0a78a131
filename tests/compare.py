"""Helpers to compare a Spark result with a DuckDB statement of the same query."""

from __future__ import annotations

import datetime as dt
import decimal
import importlib
import math
import os
import pkgutil

import duckdb

import heatwatch.plans

TABLE_NAMES = ["locations", "runs", "responses", "readings", "history", "watchlists"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        v = v + 0.0
        return float(f"{v:.10g}")
    if isinstance(v, decimal.Decimal):
        return _norm(float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(tuple(v))
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalize(rows) -> list[tuple]:
    out = [tuple(_norm(x) for x in row) for row in rows]
    return sorted(out, key=lambda r: repr(_key(r)))


def spark_rows(df) -> list[tuple]:
    return normalize(df.collect())


def duck_rows(con, sql: str) -> list[tuple]:
    return normalize(con.execute(sql).fetchall())


def plan_pairs():
    """(name, function, sql) for every plan function with a ``<NAME>_SQL`` constant."""
    pairs = []
    for info in pkgutil.iter_modules(heatwatch.plans.__path__):
        module = importlib.import_module(f"heatwatch.plans.{info.name}")
        for attr in dir(module):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                fname = attr[:-4].lower()
                fn = getattr(module, fname, None)
                if callable(fn):
                    pairs.append((fname, fn, getattr(module, attr)))
    return sorted(pairs, key=lambda p: p[0])


def diff(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:limit]
    only_b = [r for r in b if r not in sa][:limit]
    return f"rows {len(a)} vs {len(b)}; only spark: {only_a}; only duckdb: {only_b}"
