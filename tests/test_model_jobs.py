"""Preprocessing by hand, fits that see training rows only, saved models and attributions."""

from __future__ import annotations

import itertools
import json
import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from chargeguard.operators import training
from chargeguard.plans import models


def table(spark, n=240, seed=3):
    """Two inputs that separate the classes, some values missing."""
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        fraud = int(i % 6 == 0)
        a, b = rng.normal(2.0 * fraud), rng.normal(-fraud)
        rows.append((i, fraud, None if i % 17 == 0 else float(a), float("nan") if i % 23 == 0 else float(b), i // 6 % 3))
    return spark.createDataFrame(rows, "txn_id long, Class int, a double, b double, fold int")


def test_means_and_deviations_by_hand(spark):
    rows = spark.createDataFrame([(1, 1.0, None), (2, 3.0, float("nan")), (3, None, 4.0), (4, 8.0, 4.0)], "txn_id long, a double, b double")
    means = training.fit_imputation(rows, ["a", "b"])
    assert means == {"a": 4.0, "b": 4.0}
    center, scale = training.fit_zscore(training.impute(rows, means, ["txn_id"]), ["a", "b"])["a"]
    assert center == 4.0 and scale == pytest.approx(math.sqrt((9 + 1 + 0 + 16) / 4))
    assert training.fit_zscore(training.impute(rows, means, ["txn_id"]), ["b"])["b"] == (4.0, 0.0)


@pytest.fixture(scope="module")
def fitted(spark):
    return training.fit_model(table(spark), ["a", "b"], "lr")


def test_saved_model_scores_alike(spark, fitted, tmp_path):
    rows = table(spark, seed=4)
    fitted.model.write().save(str(tmp_path / "model"))
    again = PipelineModel.load(str(tmp_path / "model"))
    a, b = ({r.txn_id: r.score for r in training.score(m, rows, ["txn_id"]).collect()} for m in (fitted.model, again))
    assert a == b and len(a) == 240 and all(0 <= s <= 1 for s in a.values())


def test_folds_are_fitted_apart_from_their_rows(spark, monkeypatch):
    seen = []
    original = training.prepare_training

    def spy(rows, *args, **kwargs):
        seen.append({r.fold for r in rows.select("fold").distinct().collect()})
        return original(rows, *args, **kwargs)

    monkeypatch.setattr(training, "prepare_training", spy)
    configs = [("lr", {}), ("lr", {"regParam": 0.1}), ("lightgbm", {"maxIter": 2})]
    found = training.cross_validate_many(table(spark), ["a", "b"], configs, folds=3)
    assert sorted(map(sorted, seen)) == [[0, 1], [0, 2], [1, 2]]  # once a fold, whatever the number of candidates
    assert all(0.5 < m["auc"] <= 1 and 0 < m["precision"] <= 1 for m in found)


def test_original_wins_ties(monkeypatch):
    monkeypatch.setattr(training, "cross_validate_many", lambda rows, inputs, configs, folds: [{"precision": 0.5}] * len(configs))

    class Data:
        def fit_rows(self):
            return None

    rows = models._tune(Data(), "lr")
    assert [r[-1] for r in rows] == [True] + [False] * 10 and json.loads(rows[0][2]) == {}
