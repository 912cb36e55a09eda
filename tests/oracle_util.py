"""Compare a Spark DataFrame with the rows of a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import glob
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_rows(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame, ordered: bool) -> pd.DataFrame:
    out = pd.DataFrame()
    for c in df.columns:
        s = df[c]
        if pd.api.types.is_bool_dtype(s) or s.dtype == object and s.dropna().map(type).eq(bool).all() and len(s.dropna()):
            out[c] = s.map(lambda v: None if v is None or (isinstance(v, float) and np.isnan(v)) else bool(v))
        elif pd.api.types.is_numeric_dtype(s):
            out[c] = s.astype("float64")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = pd.to_datetime(s).dt.tz_localize(None) if getattr(s.dt, "tz", None) else pd.to_datetime(s)
            out[c] = out[c].astype("datetime64[us]").astype("int64").where(s.notna(), np.nan)
        else:
            out[c] = s.map(lambda v: None if v is None or (isinstance(v, float) and np.isnan(v)) else
                           (pd.Timestamp(v).value // 1000 if hasattr(v, "year") and not isinstance(v, str) else v))
    if not ordered:
        keys = []
        for c in out.columns:
            k = out[c]
            if pd.api.types.is_float_dtype(k):
                k = k.round(6)
            keys.append(k.astype(str))
        order = pd.DataFrame({i: k for i, k in enumerate(keys)}).sort_values(list(range(len(keys)))).index
        out = out.loc[order]
    return out.reset_index(drop=True)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, ordered: bool = False,
                     rtol: float = 1e-6, atol: float = 1e-6) -> None:
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    a = _normalise(actual, ordered)
    e = _normalise(expected, ordered)
    for c in a.columns:
        x, y = a[c], e[c]
        if pd.api.types.is_float_dtype(x) and pd.api.types.is_float_dtype(y):
            xv, yv = x.to_numpy(), y.to_numpy()
            both_nan = np.isnan(xv) & np.isnan(yv)
            close = np.isclose(xv, yv, rtol=rtol, atol=atol) | both_nan
            bad = np.where(~close)[0]
            assert len(bad) == 0, f"column {c}: {len(bad)} differ, first rows {bad[:5]}: {xv[bad[:5]]} vs {yv[bad[:5]]}"
        else:
            xs = x.astype(object).where(x.notna(), None).tolist()
            ys = y.astype(object).where(y.notna(), None).tolist()
            bad = [i for i, (p, q) in enumerate(zip(xs, ys)) if p != q and not (_num(p) and _num(q) and np.isclose(float(p), float(q), rtol=rtol, atol=atol))]
            assert not bad, f"column {c}: {len(bad)} differ, first {[(xs[i], ys[i]) for i in bad[:5]]}"


def _num(v) -> bool:
    try:
        float(v)
        return not isinstance(v, bool)
    except (TypeError, ValueError):
        return False


def spark_rows(df) -> pd.DataFrame:
    return df.toPandas()
