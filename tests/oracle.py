"""Compare a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb


def duck(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for p in sorted(Path(data_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    rows = rel.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def same_rows(a: list[tuple], b: list[tuple], tol: float = 1e-6) -> tuple[bool, str]:
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    sa = sorted((tuple(_norm(v) for v in r) for r in a), key=_key)
    sb = sorted((tuple(_norm(v) for v in r) for r in b), key=_key)
    for ra, rb in zip(sa, sb):
        if len(ra) != len(rb):
            return False, f"width differs: {ra} vs {rb}"
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, (float, int)) and not isinstance(y, bool):
                if abs(x - y) > tol * max(1.0, abs(x)):
                    return False, f"value differs: {ra} vs {rb}"
            elif x != y:
                return False, f"value differs: {ra} vs {rb}"
    return True, ""


def assert_matches(df, data_dir: str, sql: str, tol: float = 1e-6) -> None:
    cols, expected = duck(data_dir, sql)
    assert list(df.columns) == cols, f"columns differ: {df.columns} vs {cols}"
    got = [tuple(r) for r in df.collect()]
    ok, why = same_rows(got, expected, tol)
    assert ok, why
