"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["meter_readings", "weather_obs", "socio_economic", "postal_codes", "zone_polygons", "cadaster_parcels", "boundary_layers"]


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, (np.floating,)):
        return _norm(float(v))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return pd.Timestamp(v).to_pydatetime().replace(tzinfo=None)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _order(value) -> tuple:
    """A sort key; floats are rounded in it, so that tiny differences don't change the order."""
    if isinstance(value, tuple):
        return False, "tuple", tuple(_order(x) for x in value)
    return value is None, str(type(value)), round(value, 6) + 0.0 if isinstance(value, float) else value if value is not None else 0


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=_order)


def _close(a, b, tol: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def assert_matches(spark_df, folder: str, sql: str, tol: float = 1e-6) -> int:
    """Assert the Spark DataFrame holds the same rows as the SQL; returns the row count."""
    got = spark_df.toPandas()
    want = duck(folder, sql)
    cols = list(spark_df.columns)
    assert list(want.columns) == cols, f"columns differ: {list(want.columns)} vs {cols}"
    g, w = rows_of(got, cols), rows_of(want, cols)
    assert len(g) == len(w), f"row counts differ: spark {len(g)} vs sql {len(w)}"
    bad = [(x, y) for x, y in zip(g, w) if not _close(x, y, tol)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
    return len(g)
