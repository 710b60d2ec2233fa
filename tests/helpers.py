"""Comparison of Spark results with DuckDB statements over the same tables."""

from __future__ import annotations

import math
import re

import duckdb


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in set(re.findall(r"\b([a-z_]+)\b", sql)):
        path = f"{data_dir}/{name}.parquet"
        try:
            open(path).close()
        except OSError:
            continue
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return float(v)
    return v


def _sort_key(row):
    return repr(tuple(round(x, 3) if isinstance(x, float) and not math.isnan(x) else x for x in row))


def _close(a, e) -> bool:
    if isinstance(a, float) or isinstance(e, float):
        if a is None or e is None:
            return a is e
        if math.isnan(a) and math.isnan(e):
            return True
        return math.isclose(a, e, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(e, tuple):
        return len(a) == len(e) and all(_close(x, y) for x, y in zip(a, e))
    return a == e


def spark_rows(df, cols: list[str]) -> list[tuple]:
    return [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def assert_same_rows(df, sql: str, data_dir: str, cols: list[str] | None = None):
    dcols, drows = duck_rows(sql, data_dir)
    cols = cols or dcols
    idx = [dcols.index(c) for c in cols]
    expected = sorted((tuple(_norm(r[i]) for i in idx) for r in drows), key=_sort_key)
    actual = sorted(spark_rows(df, cols), key=_sort_key)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    diffs = [(a, e) for a, e in zip(actual, expected) if not _close(a, e)]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"
