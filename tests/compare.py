"""Comparison of a Spark result with a DuckDB result, order-insensitive."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

from ledgerlake.sources import schemas


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per raw entity of ``folder``."""
    con = duckdb.connect()
    for name in schemas.ENTITIES + schemas.STOCK_DOCUMENTS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (Decimal, int, float)):
        f = float(v)
        return None if math.isnan(f) else f
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, "" if x is None else (str(x) if not isinstance(x, float) else f"{x:.6f}")) for x in row)


def close(a, b, abs_tol=1e-4, rel_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel_tol, abs_tol=abs_tol)
    return a == b


def compare(spark_df, con, sql: str, key: list[str] | None = None, abs_tol: float = 1e-4) -> list[str]:
    """Differences between the Spark frame and the SQL result, on the
    columns the SQL returns. Rows are matched on ``key`` (or all columns)."""
    ref = con.execute(sql)
    cols = [d[0] for d in ref.description]
    ref_rows = [tuple(_norm(v) for v in r) for r in ref.fetchall()]
    got_rows = [tuple(_norm(r[c]) for c in cols) for r in spark_df.select(*cols).collect()]
    problems = []
    if len(ref_rows) != len(got_rows):
        problems.append(f"row count {len(got_rows)} != expected {len(ref_rows)}")
    idx = [cols.index(k) for k in key] if key else list(range(len(cols)))
    ref_map = {}
    for r in ref_rows:
        ref_map.setdefault(tuple(r[i] for i in idx), []).append(r)
    for g in got_rows:
        k = tuple(g[i] for i in idx)
        cands = ref_map.get(k)
        if not cands:
            problems.append(f"unexpected row {dict(zip(cols, g))}")
            continue
        match = next((c for c in cands if all(close(x, y, abs_tol) for x, y in zip(g, c))), None)
        if match is None:
            diffs = {cols[i]: (g[i], cands[0][i]) for i in range(len(cols)) if not close(g[i], cands[0][i], abs_tol)}
            problems.append(f"row {k}: got/expected {diffs}")
            cands.pop(0)
        else:
            cands.remove(match)
        if len(problems) > 8:
            break
    return problems
