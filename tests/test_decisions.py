"""Cut table, thresholds and ranking metrics on small hand-made tables."""

from __future__ import annotations

import math

import pytest

from chargeguard.operators import decisions as D


def test_cut_table_four_bins(spark):
    pop = spark.createDataFrame(
        [(0.1, 0, 10.0), (0.25, 1, 20.0), (0.5, 0, 30.0), (0.9, 1, 40.0), (None, 1, 50.0)],
        "score double, Class int, Amount double",
    )
    t = D.cut_table(pop, 4).orderBy("cut", ascending=False).collect()
    assert [r["cut"] for r in t] == [0.75, 0.5, 0.25, 0.0]
    assert [r["acceptance_rate"] for r in t] == [60.0, 60.0, 40.0, 0.0]
    assert [r["number_of_fraud_accepted"] for r in t] == [1, 1, 1, 0]
    assert [r["number_of_fraud_rejected"] for r in t] == [1, 1, 1, 2]
    assert math.isclose(t[0]["accepted_fraud_rate"], 100 / 3)
    assert [r["rejected_fraud_rate"] for r in t] == [100.0, 100.0, 50.0, 50.0]
    assert t[3]["chargeback_rate"] is None and math.isclose(t[2]["chargeback_rate"], 0.5)
    assert [r["amount_lossed"] for r in t] == [20.0, 20.0, 20.0, 0.0]
    assert [r["amount_saved"] for r in t] == [40.0, 40.0, 40.0, 60.0]
    chosen = D.operating_threshold(D.cut_table(pop, 4)).collect()
    assert chosen[0]["cut"] == 0.25


def test_edge_equal_to_cut_is_accepted(spark):
    # 0.07 is not exactly 7 * (1.0 / 100); the comparison uses the real edge.
    scores = [i * (1.0 / 100) for i in range(100)] + [0.07, 0.29, 0.57]
    pop = spark.createDataFrame([(s, 0, 1.0) for s in scores], "score double, Class int, Amount double")
    table = {r["cut"]: r for r in D.cut_table(pop, 100).collect()}
    for cut, r in table.items():
        expected = sum(1 for s in scores if s <= cut)
        assert round(r["acceptance_rate"] * len(scores) / 100) == expected
