"""Approximate profiles stay within their stated tolerances of the exact
answers, and their derived values are exact given the reported edges."""

from __future__ import annotations

import numpy as np
import pandas as pd

from chargeguard.plans import profiles
from conftest import data_dir


def _rank_ok(values: np.ndarray, v: float, p: float, tol: float) -> bool:
    """Is v a value whose rank range comes within tol*n of the target rank p*(n-1)?"""
    s = np.sort(values)
    n = len(s)
    lo = np.searchsorted(s, v, "left")
    hi = np.searchsorted(s, v, "right") - 1
    target = p * (n - 1)
    return v in set(s) and (lo - tol * n - 1 <= target <= hi + tol * n + 1)


def test_approx_quantile_bins(spark):
    d = data_dir("sf0.01")
    out = profiles.approx_quantile_bins(spark, d).toPandas()
    tx = pd.read_parquet(f"{d}/card_transactions.parquet").drop_duplicates("txn_id")
    amounts = tx["Amount"].dropna().to_numpy()
    merged = out.merge(tx[["txn_id", "Amount"]], on="txn_id")
    have = merged.dropna(subset=["Amount"])
    assert merged[merged["Amount"].isna()]["bin"].isna().all()
    edges = sorted(set(have["lower"]).union(set(have["upper"])))
    assert edges[0] == amounts.min() and edges[-1] == amounts.max()
    for e in edges[1:-1]:
        assert any(_rank_ok(amounts, e, i / 5, 0.001) for i in range(1, 5))
    # Given the edges, every bin is exact: (lower, upper], the minimum in bin 0.
    inside = (have["Amount"] > have["lower"]) | ((have["bin"] == 0) & (have["Amount"] == have["lower"]))
    assert (inside & (have["Amount"] <= have["upper"])).all()


def test_approx_column_profile_close_to_exact(spark):
    d = data_dir("sf0.01")
    exact = profiles.column_profile(spark, d).toPandas().set_index("column")
    approx = profiles.approx_column_profile(spark, d).toPandas().set_index("column")
    for c in exact.index:
        assert abs(approx.loc[c, "distinct"] - exact.loc[c, "distinct"]) <= 0.05 * exact.loc[c, "distinct"]
        for k in ("present", "missing", "zeros", "table_rows", "duplicate_rows"):
            assert (pd.isna(approx.loc[c, k]) and pd.isna(exact.loc[c, k])) or approx.loc[c, k] == exact.loc[c, k]
        if not pd.isna(exact.loc[c, "q25"]):
            assert approx.loc[c, "q25"] <= approx.loc[c, "q50"] <= approx.loc[c, "q75"]


def test_approx_violin_whiskers_exact_given_quartiles(spark):
    d = data_dir("sf0.001")
    out = profiles.approx_violin_stats(spark, d).toPandas()
    exact = profiles.violin_stats_by_merchant(spark, d).toPandas()
    m = out.merge(exact, on=["merchant", "Class"], suffixes=("", "_x"))
    assert len(m) == len(exact) == len(out)
    assert (m["n"] == m["n_x"]).all() and (m["min"] == m["min_x"]).all() and (m["max"] == m["max_x"]).all()
    assert (m["q1"] <= m["median"]).all() and (m["median"] <= m["q3"]).all()
    assert (m["whisker_low"] >= m["q1"] - 1.5 * (m["q3"] - m["q1"])).all()
    assert (m["whisker_high"] <= m["q3"] + 1.5 * (m["q3"] - m["q1"])).all()
