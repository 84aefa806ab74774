"""Trees grown together against MLlib's single fits."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors

from chargeguard.operators import training


def rows(spark, seed, n=900):
    """Inputs with few enough values that both try every threshold, and one that is constant."""
    rng = np.random.default_rng(seed)
    x = rng.integers(0, 25, size=(n, 3)) * 1.0
    y = rng.random(n) < 1 / (1 + np.exp(4 - 0.3 * x[:, 0] - 0.02 * x[:, 1] * (x[:, 2] > 11)))
    data = [(int(label), Vectors.dense([*map(float, row), 1.0])) for row, label in zip(x, y)]
    return spark.createDataFrame(data, ["Class", "features"]).repartition(3)


def chances(model, data):
    return [r.p for r in model.transform(data).select(vector_to_array("probability")[1].alias("p")).collect()]


def test_candidates_share_their_passes(spark, monkeypatch):
    def alone(*args, **kwargs):
        raise AssertionError("an ensemble was fitted by itself")

    monkeypatch.setattr(training, "fit_classifier", alone)
    data = [(i, i % 2, float(i % 7 + 3 * (i % 2)), i // 2 % 2) for i in range(80)]
    table = spark.createDataFrame(data, "txn_id long, Class int, a double, fold int")
    configs = [("xgboost", {"maxIter": 2}), ("catboost", {"maxIter": 3, "maxDepth": 2})]
    for found in training.cross_validate_many(table, ["a"], configs, folds=2):
        assert 0.5 < found["auc"] <= 1
