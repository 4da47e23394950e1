"""Compare a Spark result with the same query stated in SQL and run on DuckDB."""

from __future__ import annotations

import glob
import math
import os

import decimal

import duckdb
import pandas as pd

TABLE_NAMES = [
    "users", "activity_types", "methods", "rosters", "memberships", "activities",
    "records", "period_stats", "attempts", "change_requests",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLE_NAMES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.isdir(path):
            path = os.path.join(path, "*.parquet")
        if glob.glob(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(pdf: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df, cols: list[str]) -> list[tuple]:
    data = [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]
    pdf = pd.DataFrame(data, columns=cols, dtype=object)
    return rows_of(pdf, cols)


def assert_same(spark_df, sql: str, data_dir: str) -> None:
    cols = spark_df.columns
    cur = duck(data_dir).execute(sql)
    names = [d[0] for d in cur.description]
    assert names == cols, (names, cols)
    exp = rows_of(pd.DataFrame(cur.fetchall(), columns=names, dtype=object), cols)
    got = spark_rows(spark_df, cols)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    diffs = [(g, e) for g, e in zip(got, exp) if g != e]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"
