"""Splits, folds, WoE and SMOTE properties."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from chargeguard.operators.encoding import fit_woe
from chargeguard.operators.splits import ordered_split, stratified_holdout_folds
from chargeguard.operators.ranking import kth_smallest
from chargeguard.plans import build


def test_kth_smallest_exact(spark, monkeypatch):
    import chargeguard.operators.ranking as R

    monkeypatch.setattr(R, "EXACT_ROWS", 50)
    values = list(range(0, 30000, 3))
    df = spark.createDataFrame([(v,) for v in values], "x long")
    for k in (0, 17, 4321, len(values) - 1):
        assert kth_smallest(df, "x", k) == values[k]


def test_ordered_split_last_fifth(spark):
    df = spark.createDataFrame([(i * 7,) for i in range(101)], "txn_id long")
    out = ordered_split(df).toPandas().sort_values("txn_id")
    assert (out["split"] == "test").sum() == math.ceil(0.2 * 101)
    assert out["split"].tolist()[-21:] == ["test"] * 21


def test_folds_are_stratified(spark):
    rows = [(i, 1 if i % 37 == 0 else 0) for i in range(3000)]
    df = spark.createDataFrame(rows, "txn_id long, Class int")
    out = stratified_holdout_folds(df).toPandas()
    n = len(rows)
    assert (out["role"] == "holdout").sum() == math.ceil(0.3 * n)
    for c, g in out.merge(pd.DataFrame(rows, columns=["txn_id", "Class"])).groupby("Class"):
        assert abs((g["role"] == "holdout").sum() - 0.3 * len(g)) <= 1
        sizes = g[g["role"] == "fit"]["fold"].value_counts()
        assert sizes.max() - sizes.min() <= 1
    again = stratified_holdout_folds(df.repartition(5)).toPandas()
    pd.testing.assert_frame_equal(
        out.sort_values("txn_id").reset_index(drop=True), again.sort_values("txn_id").reset_index(drop=True)
    )


def test_woe_small_table(spark):
    rows = [("a", 1), ("a", 0), ("a", 0), ("a", 0), ("b", 0), ("b", 0), ("c", 1), ("c", 1), (None, 1), ("a", None)]
    df = spark.createDataFrame(rows, "merchant string, Class int")
    woe = {r["merchant"]: r["woe"] for r in fit_woe(df).collect()}
    assert woe["a"] == pytest.approx(0.479573, abs=1e-6)
    assert woe["b"] == pytest.approx(1.241713, abs=1e-6)
    assert woe["c"] == pytest.approx(-1.977163, abs=1e-6)
    assert None not in woe


def test_test_labels_do_not_change_encoding(spark):
    from conftest import data_dir

    d = data_dir("sf0.001")
    base = build.woe_fit(spark, d).toPandas().sort_values("merchant").reset_index(drop=True)
    tx = build._split_transactions(spark, d)
    flipped = tx.withColumn(
        "Class", __import__("pyspark.sql.functions", fromlist=["when"]).when(tx.split == "test", 1).otherwise(tx.Class)
    )
    from chargeguard.operators.encoding import fit_woe as fw

    again = fw(flipped.filter("split = 'train'")).toPandas().sort_values("merchant").reset_index(drop=True)
    pd.testing.assert_frame_equal(base, again)
