"""Compare a Spark job's rows with a DuckDB statement over the same tables (as multisets)."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["raw_pages", "match_results", "map_results", "player_lines", "team_board", "player_board", "crawl_progress"]


def duck(sf_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(sf_dir, f"{t}.parquet")
        if glob.glob(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v == int(v) and abs(v) < 2**53:
            return int(v)
        return round(v, 6)
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, np.generic):
        return _norm(v.item())
    if isinstance(v, bool):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None).isoformat() if v.tzinfo else v.isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, (int,)) or type(v).__name__.startswith("int"):
        return int(v)
    if type(v).__name__ in ("bool_", "bool"):
        return bool(v)
    return v


def rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=lambda r: tuple("" if x is None else str(x) for x in r))


def _coarse(r: tuple) -> tuple:
    """Sort key with floats cut to 4 places, so rows that differ only in float rounding sort together."""
    return tuple("" if x is None else (f"{x:.4f}" if isinstance(x, float) else str(x)) for x in r)


def _close(r1: tuple, r2: tuple) -> bool:
    if len(r1) != len(r2):
        return False
    for x, y in zip(r1, r2):
        if isinstance(x, float) or isinstance(y, float):
            if x is None or y is None or not math.isclose(float(x), float(y), rel_tol=1e-9, abs_tol=1e-9):
                return False
        elif x != y:
            return False
    return True


def compare(spark_df, sf_dir: str, sql: str) -> tuple[bool, str]:
    got = spark_df.toPandas()
    want = duck(sf_dir, sql)
    cols = list(got.columns)
    missing = [c for c in cols if c not in want.columns]
    if missing:
        return False, f"columns missing in SQL result: {missing}"
    a, b = rows(got, cols), rows(want, cols)
    if a == b:
        return True, f"{len(a)} rows equal"
    # Floats may differ in the last bits (summation order); compare them with a tolerance.
    if len(a) == len(b) and all(_close(x, y) for x, y in zip(sorted(a, key=_coarse), sorted(b, key=_coarse))):
        return True, f"{len(a)} rows equal within float tolerance"
    sa, sb = set(a), set(b)
    only_a, only_b = [r for r in a if r not in sb][:3], [r for r in b if r not in sa][:3]
    return False, f"spark {len(a)} rows, sql {len(b)} rows; only spark: {only_a}; only sql: {only_b}"
