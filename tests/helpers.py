"""Row-set comparison used by the tests."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows_of(records: list[dict], cols: list[str]) -> list[tuple]:
    out = [tuple(_norm(r[c]) for c in cols) for r in records]
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


def spark_records(df, cols=None) -> list[dict]:
    return [r.asDict(recursive=True) for r in (df.select(*cols) if cols else df).collect()]


def duck_records(con, sql: str) -> tuple[list[dict], list[str]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    res = []
    for row in cur.fetchall():
        rec = {}
        for c, v in zip(cols, row):
            if hasattr(v, "item") and not isinstance(v, (list, tuple)):
                v = v.item()
            if isinstance(v, (int,)) and not isinstance(v, bool):
                pass
            rec[c] = v
        res.append(rec)
    return res, cols


def assert_same_rows(got: list[tuple], want: list[tuple], label: str = "") -> None:
    def close(a, b):
        if isinstance(a, float) or isinstance(b, float):
            return a is not None and b is not None and math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
        if isinstance(a, tuple) and isinstance(b, tuple):
            return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
        return a == b
    assert len(got) == len(want), f"{label}: {len(got)} rows vs {len(want)} expected"
    for g, w in zip(got, want):
        assert close(g, w), f"{label}: {g} != {w}"


def duck_connection(base_dir: str, tables: list[str]):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con
