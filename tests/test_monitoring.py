"""Drift, promotion and threshold reports against results worked out by hand."""

from __future__ import annotations

import math
from datetime import date

import pytest

from chargeguard.operators.calibration import calibrated_scores
from chargeguard.operators.drift import input_drift
from chargeguard.plans.monitoring import backtest, compare_models


def test_drift_by_hand(spark):
    train = spark.createDataFrame([(float(i), 7.0, None) for i in range(1, 11)], "a double, same double, none double")
    sample = spark.createDataFrame([(1.0, 7.0, 1.0)] * 3 + [(float("nan"), 8.0, None)], "a double, same double, none double")
    got = {r.feature: r for r in input_drift(train, sample, ["a", "same", "none"]).collect()}

    def psi(t: list[int], s: list[int]) -> float:
        shares = [((a + 0.5) / (sum(t) + len(t) / 2), (b + 0.5) / (sum(s) + len(s) / 2)) for a, b in zip(t, s)]
        return sum((b - a) * math.log(b / a) for a, b in shares)

    # Deciles 1.9, 2.8, ... cut 1 to 10 into ten bins; nulls are one more.
    assert got["a"].drift == pytest.approx(psi([0] + [1] * 10, [1, 3] + [0] * 9))
    assert (got["a"].train_missing, got["a"].sample_missing) == (0.0, 25.0)
    # One edge at 7: up to it, above it, and missing.
    assert got["same"].drift == pytest.approx(psi([0, 10, 0], [0, 3, 1]))
    assert got["none"].drift == pytest.approx(psi([10, 0], [1, 3])) and got["none"].train_missing == 100.0


def test_threshold_is_chosen_from_earlier_weeks(spark):
    weeks = [date(2026, 1, 5), date(2026, 1, 12), date(2026, 1, 19)]
    rows = [
        ("m", weeks[0], 0.1, 0, 10.0),
        ("m", weeks[0], 0.505, 1, 100.0),
        ("m", weeks[0], 0.9, 0, 10.0),
        ("m", weeks[1], 0.305, 1, 50.0),
        ("m", weeks[1], 0.45, 0, 5.0),
        ("m", weeks[1], 0.6, 1, 70.0),
        ("m", weeks[2], 0.2, 0, 1.0),
        ("m", weeks[2], None, 1, 9.0),
        ("other", weeks[0], 0.0, 1, 2.0),
        ("other", weeks[1], 0.0, 1, 2.0),
    ]
    found = backtest(spark.createDataFrame(rows, "model_name string, week date, score double, Class int, Amount double"), limit=0.0)
    got = {(r.model_name, r.week): tuple(r[2:]) for r in found.collect()}
    nothing = (None,) * 7
    assert got[("m", weeks[0])] == (3, *nothing)
    # Below the first week's fraud, cuts up to 0.50 accept one legitimate transaction of three.
    assert got[("m", weeks[1])] == pytest.approx((3, 0.5, 200 / 3, 1, 1, 0.5, 50.0, 70.0))
    # The second week's fraud at 0.305 lowers the cut.
    assert got[("m", weeks[2])] == pytest.approx((2, 0.3, 50.0, 0, 0, 0.0, 0.0, 0.0))
    assert got[("other", weeks[0])] == (1, *nothing) and got[("other", weeks[1])] == (1, *nothing)


def test_models_are_compared_on_the_same_transactions(spark):
    rows = [("deployed", 0.9, 1, 10.0), ("deployed", 0.2, 0, 1.0), ("deployed", 0.4, 1, 5.0), ("deployed", 0.6, 0, 1.0)]
    rows += [("new", 0.9, 1, 10.0), ("new", 0.2, 0, 1.0), ("new", 0.8, 1, 5.0), ("new", 0.6, 0, 1.0)]
    got = {r.model: r for r in compare_models(spark.createDataFrame(rows, "model string, score double, Class int, Amount double")).collect()}
    old, new = got["deployed"], got["new"]
    assert (old.transactions, old.frauds, old.roc_auc, new.roc_auc, new.average_precision) == (4, 2, 0.75, 1.0, 1.0)
    assert old.average_precision == pytest.approx((1 + 2 / 3) / 2)
    assert (old.acceptance_rate, new.acceptance_rate) == (25.0, 50.0) and old.cut == pytest.approx(0.39) and new.cut == pytest.approx(0.79)
    assert old.amount_lossed + old.amount_saved == new.amount_lossed + new.amount_saved == 15.0


def test_calibration_keeps_the_order_of_scores(spark):
    pairs = [(0.1, 0), (0.2, 1), (0.4, 0), (0.4, 0), (0.9, 1)]
    rows = [("m", s, c) for s, c in pairs] + [("falls", 0.0, 1), ("falls", -0.0, 0), ("falls", 0.5, 0), ("falls", 0.7, 0)]
    found = calibrated_scores(spark.createDataFrame(rows, "model_name string, score double, Class int")).collect()
    got = {(r.model_name, r.score): (r.transactions, r.frauds, round(r.probability, 12)) for r in found}
    third = round(1 / 3, 12)
    assert got == {
        ("m", 0.1): (1, 0, 0.0),
        ("m", 0.2): (1, 1, third),
        ("m", 0.4): (2, 0, third),
        ("m", 0.9): (1, 1, 1.0),
        ("falls", 0.0): (2, 1, 0.25),
        ("falls", 0.5): (1, 0, 0.25),
        ("falls", 0.7): (1, 0, 0.25),
    }
