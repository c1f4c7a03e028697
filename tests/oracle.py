"""Compare a Spark result with DuckDB SQL run over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from importlib import resources

import duckdb

SQL_PACKAGE = "larder.plans.sql"


def sql_text(name: str) -> str:
    return resources.files(SQL_PACKAGE).joinpath(f"{name}.sql").read_text()


def duck(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return int(round(v.timestamp() * 1_000_000))
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        if v and all(isinstance(p, tuple) and len(p) == 2 for p in v):
            return tuple(sorted((k, _norm(x)) for k, x in v))
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(v):
    if isinstance(v, float) and math.isfinite(v):
        return (False, "float", f"{v:.6g}")
    if isinstance(v, tuple):
        return (False, "tuple", tuple(_sort_key(x) for x in v))
    return (v is None, type(v).__name__, str(v))


def rows(values):
    normed = [tuple(_norm(v) for v in r) for r in values]
    return sorted(normed, key=lambda r: tuple(_sort_key(x) for x in r))


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None or isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, tables_dir: str, sql: str, rel: float = 1e-9):
    """Same columns and the same multiset of rows, floats equal to ``rel``."""
    cols, expected = duck(tables_dir, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = rows([tuple(r) for r in spark_df.collect()])
    want = rows(expected)
    assert len(got) == len(want), (len(got), len(want))
    mismatches = [(g, w) for g, w in zip(got, want) if not _close(g, w, rel)]
    assert not mismatches, mismatches[:3]
