"""Multiset comparison of a Spark result with a DuckDB result over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLE_NAMES = ("ticks", "seed_bars", "companies", "aliases", "news", "payloads", "fx_rates", "gold_prices", "briefs")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLE_NAMES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) if abs(v) < 1e9 else float(f"{v:.12g}")
    if isinstance(v, (np.floating,)):
        return _norm(float(v))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        v = v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(df: pd.DataFrame, columns: list[str], date_cols: set[str] = frozenset()) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        vals = []
        for c, x in zip(columns, rec):
            v = _norm(x)
            if c in date_cols and isinstance(v, dt.datetime):
                v = v.date()
            vals.append(v)
        out.append(tuple(vals))
    return sorted(out, key=repr)


def spark_rows(sdf) -> tuple[list[str], list[tuple]]:
    cols = sdf.columns
    recs = [tuple(_norm(r[c]) for c in cols) for r in sdf.collect()]
    return cols, sorted(recs, key=repr)


def diff(spark_df, con: duckdb.DuckDBPyConnection, sql: str, limit: int = 5) -> str | None:
    """None when equal as multisets; otherwise a short description of the difference."""
    cols, left = spark_rows(spark_df)
    rel = con.sql(sql)
    names = rel.columns
    missing = [c for c in cols if c not in names]
    if missing:
        return f"columns missing from SQL: {missing}"
    date_cols = {n for n, t in zip(names, rel.types) if str(t) == "DATE"}
    right = rows_of(rel.df(), cols, date_cols)
    if left == right:
        return None
    from collections import Counter
    cl, cr = Counter(left), Counter(right)
    only_l = list((cl - cr).elements())[:limit]
    only_r = list((cr - cl).elements())[:limit]
    return (f"spark rows={len(left)} sql rows={len(right)}\n  only spark: {only_l}\n  only sql: {only_r}")
