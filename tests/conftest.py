"""Shared fixtures: one local Spark session and DuckDB comparisons.

TEST_DATA_DIR names the folder that holds the sf0.001, sf0.01 and sf0.1
table folders (and ``odd``, a small copy with nulls and repeated keys).
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest

from chargeguard.session import local_session

TABLES = ["card_transactions", "score_log", "landing_lines", "score_requests", "model_params"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4)
    if not session.conf.get("spark.checkpoint.dir", None):
        path = tempfile.mkdtemp(prefix="chargeguard-tests-")
        session.conf.set("spark.checkpoint.dir", path)
        session.sparkContext.setCheckpointDir(path)
    yield session


def duck(data: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, key, rtol=1e-9, atol=1e-9):
    """Same columns, same rows by key, doubles within tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    key = list(key)
    actual, expected = _plain_times(actual), _plain_times(expected)
    a = actual.sort_values(key, na_position="first").reset_index(drop=True)
    e = expected.sort_values(key, na_position="first").reset_index(drop=True)
    for c in a.columns:
        av, ev = a[c], e[c]
        if pd.api.types.is_float_dtype(av) or pd.api.types.is_float_dtype(ev):
            x = pd.to_numeric(av, errors="coerce").to_numpy(dtype="float64")
            y = pd.to_numeric(ev, errors="coerce").to_numpy(dtype="float64")
            both_nan = np.isnan(x) & np.isnan(y)
            close = np.isclose(x, y, rtol=rtol, atol=atol) | both_nan
            bad = np.nonzero(~close)[0]
            assert bad.size == 0, f"column {c}: {bad.size} rows differ, e.g.\n{a.iloc[bad[:5]]}\n{e.iloc[bad[:5]]}"
        else:
            x = av.astype(object).where(av.notna(), None).tolist()
            y = ev.astype(object).where(ev.notna(), None).tolist()
            x = [int(v) if isinstance(v, (np.integer, bool, np.bool_)) and not isinstance(v, str) else v for v in x]
            y = [int(v) if isinstance(v, (np.integer, bool, np.bool_)) and not isinstance(v, str) else v for v in y]
            diff = [i for i, (p, q) in enumerate(zip(x, y)) if p != q]
            assert not diff, f"column {c}: {len(diff)} rows differ, e.g. {[(x[i], y[i]) for i in diff[:5]]}"


def _plain_times(df: pd.DataFrame) -> pd.DataFrame:
    """Timestamps as UTC microseconds since the epoch, whatever their unit."""
    out = df.copy()
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            s = out[c]
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]").astype("int64")
    return out


def to_pandas(df) -> pd.DataFrame:
    return df.toPandas()
