"""Regressions fitted together against MLlib's single fits."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from chargeguard.operators import training


def rows(spark, n=600):
    """Correlated inputs, one without any effect and one that is constant."""
    rng = np.random.default_rng(5)
    x = rng.normal(size=(n, 3))
    x[:, 1] += 0.8 * x[:, 0]
    y = rng.random(n) < 1 / (1 + np.exp(0.5 - 2 * x[:, 0] + x[:, 1]))
    data = [(int(label), Vectors.dense([*map(float, row), 0.0])) for row, label in zip(x, y)]
    return spark.createDataFrame(data, ["Class", "features"]).repartition(3)


def test_candidates_share_their_passes(spark, monkeypatch):
    def alone(*args, **kwargs):
        raise AssertionError("a regression was fitted by itself")

    monkeypatch.setattr(training, "fit_classifier", alone)
    data = [(i, i % 2, float(i % 7 + 3 * (i % 2)), i // 2 % 2) for i in range(80)]
    table = spark.createDataFrame(data, "txn_id long, Class int, a double, fold int")
    weak, strong = training.cross_validate_many(table, ["a"], [("lr", {}), ("lr", {"regParam": 1.0})], folds=2)
    assert 0.5 < weak["auc"] <= 1 and weak["auc"] == pytest.approx(strong["auc"])
