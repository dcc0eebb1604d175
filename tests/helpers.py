"""Test helpers: DuckDB views over the input tables and result comparison."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ["taxi_trips", "gps_pings", "ehail_requests", "tax_lots", "lot_attributes",
          "land_use_codes", "wav_roster"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        r = round(v, places)
        return 0.0 if r == 0 else r
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item(), places)
    return v


def rows_of_spark(df, columns, places: int = 6) -> Counter:
    return Counter(tuple(_norm(r[c], places) for c in columns) for r in df.collect())


def rows_of_duck(con, sql: str, columns, places: int = 6) -> Counter:
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    idx = [names.index(c) for c in columns]
    return Counter(tuple(_norm(r[i], places) for i in idx) for r in rel.fetchall())


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).items())[:limit]
    only_b = list((b - a).items())[:limit]
    return (f"spark rows {sum(a.values())}, sql rows {sum(b.values())}; "
            f"only in spark {only_a}; only in sql {only_b}")


def executed_plan(df) -> str:
    """The physical plan as it ran, after ``df`` was collected, without the initial one."""
    plan = df._jdf.queryExecution().toString()
    return plan[plan.index("== Physical Plan =="):].split("== Initial Plan ==")[0]
