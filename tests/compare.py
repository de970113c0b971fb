"""Order-independent comparison of a Spark result with a DuckDB reference."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import numpy as np
import pandas as pd

INPUT_TABLES = ["polls", "state_map", "vote_returns", "state_fit_draws", "forecast_draws", "pollster_fit_draws",
                "pollster_fit_index"]


def data_root(sf: str) -> str:
    """Folder of one scale of the test tables, from TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame(index=range(len(df)))
    for c in df.columns:
        s = df[c].reset_index(drop=True)
        if pd.api.types.is_datetime64_any_dtype(s):
            s = s.dt.tz_localize(None) if getattr(s.dt, "tz", None) is not None else s
            s = s.astype("datetime64[us]").astype(str).where(s.notna(), None)
        elif s.dtype == object and s.map(lambda v: isinstance(v, (dt.date, dt.datetime))).any():
            s = s.map(lambda v: None if v is None or (isinstance(v, float) and np.isnan(v))
                      else pd.Timestamp(v).isoformat(sep=" "))
            s = s.map(lambda v: v[:-9] if isinstance(v, str) and v.endswith(" 00:00:00") else v)
        elif pd.api.types.is_bool_dtype(s):
            s = s.astype(object)
        elif pd.api.types.is_numeric_dtype(s):
            s = s.astype("float64")
        out[c] = s
    return out


def _sort_key(df: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    tmp = df.copy()
    order = []
    for c in keys:
        k = f"__k_{c}"
        col = tmp[c]
        if pd.api.types.is_float_dtype(col):
            tmp[k] = col.round(6).fillna(np.inf)
        else:
            tmp[k] = col.map(lambda v: "￿" if v is None or (isinstance(v, float) and np.isnan(v)) else str(v))
        order.append(k)
    tmp = tmp.sort_values(order, kind="mergesort").drop(columns=order)
    return tmp.reset_index(drop=True)


def assert_same(spark_df, expected: pd.DataFrame, keys: list[str] | None = None,
                rtol: float = 1e-7, atol: float = 1e-9) -> None:
    """Assert that a Spark DataFrame equals ``expected`` up to row order."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    g, e = _normalise(got), _normalise(expected)
    keys = keys or list(g.columns)
    g, e = _sort_key(g, keys), _sort_key(e, keys)
    for c in g.columns:
        a, b = g[c], e[c]
        if pd.api.types.is_float_dtype(a) and pd.api.types.is_float_dtype(b):
            both_nan = a.isna() & b.isna()
            close = np.isclose(a.fillna(0).to_numpy(), b.fillna(0).to_numpy(), rtol=rtol, atol=atol)
            ok = both_nan | (close & a.notna() & b.notna())
            assert ok.all(), f"column {c}: {int((~ok).sum())} mismatches, first rows\n" \
                             f"{pd.concat([a[~ok], b[~ok]], axis=1).head()}"
        else:
            sa = a.map(lambda v: None if v is None or (isinstance(v, float) and np.isnan(v)) else v)
            sb = b.map(lambda v: None if v is None or (isinstance(v, float) and np.isnan(v)) else v)
            bad = [(x, y) for x, y in zip(sa, sb) if x != y]
            assert not bad, f"column {c}: {len(bad)} mismatches, e.g. {bad[:3]}"
