"""Comparing a Spark result with a DuckDB run of reference SQL."""

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ("stations", "vehicle_state", "telemetry", "commands", "plans", "reservations",
          "transitions", "q_table", "day_prices", "bus_messages")


def duck_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, datetime.datetime):
        v = pd.Timestamp(v)
    elif isinstance(v, datetime.date):
        return pd.Timestamp(v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo is not None else v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _rows(df: pd.DataFrame, cols):
    out = []
    for rec in df[list(cols)].itertuples(index=False):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) or isinstance(b, tuple):
        return isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b) and all(
            _close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def assert_same(spark_df, sql: str, data_dir: str, tol: float = 1e-9, round_keys=()):
    got = spark_df.toPandas()
    want = duck_frame(sql, data_dir)
    cols = list(got.columns)
    assert sorted(cols) == sorted(want.columns), (cols, list(want.columns))
    g = _rows(got, cols)
    w = _rows(want, cols)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    # Sort on non-float columns first so float noise does not reorder rows.
    idx = [i for i, c in enumerate(cols) if got[c].dtype.kind not in "f"]
    def k(r):
        return _key(tuple(r[i] for i in idx)) + _key(tuple(round(r[i], 6) if isinstance(r[i], float) else r[i]
                                                         for i in range(len(r)) if i not in idx))
    g.sort(key=k)
    w.sort(key=k)
    for a, b in zip(g, w):
        assert all(_close(x, y, tol) for x, y in zip(a, b)), f"\nspark: {a}\nduck:  {b}"
    return len(g)
