"""Comparison helpers: Spark results against DuckDB or Python expectations."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import datetime, timezone

import duckdb

TABLES = (
    "product_feed", "typed_products", "pod_readings", "resource_samples", "dm_refresh_log",
    "dm_kmeans_clusters", "lineitem", "part", "events",
    "source_snapshots",
)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(data_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return round(v, digits) if v == v else v
    if isinstance(v, datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=timezone.utc)
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item(), digits)
    return v


def norm_rows(rows, digits: int = 6):
    return [tuple(_norm(v, digits) for v in r) for r in rows]


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 3)) if isinstance(v, float)
                 else (2, str(v)) for v in row)


def _close(x, y, rel: float) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return x == y or math.isclose(x, y, rel_tol=rel, abs_tol=rel)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b, rel) for a, b in zip(x, y))
    return x == y


def assert_same_bag(actual_rows, expected_rows, digits: int = 6, ordered: bool = False,
                    rel: float = 1e-9):
    """Equal as bags (or lists when `ordered`); floats compare within `rel`."""
    a = norm_rows(actual_rows, 15)
    e = norm_rows(expected_rows, 15)
    assert len(a) == len(e), f"{len(a)} rows against {len(e)} expected"
    if not ordered:
        a, e = sorted(a, key=_key), sorted(e, key=_key)
    bad = [(x, y) for x, y in zip(a, e) if not _close(x, y, rel)]
    if bad:
        ca, ce = Counter(norm_rows(a, digits)), Counter(norm_rows(e, digits))
        extra = list((ca - ce).items())[:5]
        missing = list((ce - ca).items())[:5]
        raise AssertionError(f"{len(bad)} rows differ; extra {extra}; missing {missing}")


def spark_rows(df, columns=None):
    cols = columns or df.columns
    return [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]


def compare_with_sql(df, data_dir: str, sql: str, digits: int = 6, drop=(), ordered=False):
    cols, expected = duck_rows(data_dir, sql)
    keep = [c for c in df.columns if c not in drop]
    assert [c for c in cols if c not in drop] == keep, (cols, keep)
    idx = [cols.index(c) for c in keep]
    exp = [tuple(r[i] for i in idx) for r in expected]
    assert_same_bag(spark_rows(df, keep), exp, digits, ordered)
