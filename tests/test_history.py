"""History features on small hand-made tables, and the chunked (hot card)
plan against the plain plan."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from chargeguard.functions.geodesic import vincenty_km
from chargeguard.operators.history import history_features
from chargeguard.plans.features import CARD_HISTORY_FEATURES_SQL, transactions
from chargeguard.sources.transactions import TRANSACTION_SCHEMA
from conftest import assert_frames_match, data_dir, duck


def _tx(spark, rows):
    return spark.createDataFrame(rows, TRANSACTION_SCHEMA)


def test_nine_row_example(spark):
    # card, merchant, timestamp, amount of the worked example; txn_id gives feed order.
    cards = [1, 1, 1, 2, 2, 3, 3, 3, 3]
    merchants = ["a", "b", "b", "a", "a", "a", "c", "c", "a"]
    ts = [1, 2, 3, 1, 2, 1, 2, 3, 2]
    amounts = [100, 200, 300, 100, 200, 100, 200, 300, 200]
    rows = [(i, cards[i], merchants[i], ts[i], float(amounts[i]), 0.0, 0.0, 0) for i in range(9)]
    out = history_features(_tx(spark, rows)).orderBy("txn_id").toPandas()
    assert out["time_between_transactions"].tolist()[1:3] == [1.0, 1.0]
    assert out["time_between_transactions"].tolist()[8] == -1.0
    assert pd.isna(out["time_between_transactions"][0])
    assert out["running_mean_Amount_by_merchant"].tolist() == [100, 200, 250, 100, 150, 100, 200, 250, 150]
    assert out["times_using_same_merchant"].tolist() == [1, 1, 2, 1, 2, 1, 1, 2, 2]
    assert out["num_transactions_by_cc"].tolist() == [3, 3, 3, 2, 2, 4, 4, 4, 4]
    std = out["running_std_Amount_by_merchant"].tolist()
    assert math.isclose(std[2], 70.710678, rel_tol=1e-6) and pd.isna(std[0])


def test_abnormal_amount_multiplier(spark):
    amounts = [100, 200, 300, 100, 200, 100, 1500, 300, 200]
    rows = [(i, 7, "m", i, float(a), None, None, 0) for i, a in enumerate(amounts)]
    two = history_features(_tx(spark, rows), k=2.0).orderBy("txn_id").toPandas()
    three = history_features(_tx(spark, rows), k=3.0).orderBy("txn_id").toPandas()
    assert two["is_anormal_amount"].tolist() == [0, 0, 1, 0, 0, 0, 1, 0, 0]
    assert three["is_anormal_amount"].tolist() == [0, 0, 0, 0, 0, 0, 1, 0, 0]
    # Missing coordinates give distance 0 from the previous row.
    assert set(two["distance_between_transactions"]) == {0.0}


def test_null_keys_and_replays(spark):
    rows = [
        (1, None, "a", 10, 5.0, 1.0, 1.0, 0),
        (2, 9, None, 11, 6.0, 1.0, 1.0, 1),
        (3, 9, "a", 12, None, 2.0, 2.0, 0),
        (3, 9, "a", 12, None, 2.0, 2.0, 0),  # a replay: an exact copy of txn 3
        (4, 9, "a", 12, 8.0, None, 2.0, 0),
    ]
    out = history_features(_tx(spark, rows)).orderBy("txn_id").toPandas()
    assert out["txn_id"].tolist() == [1, 2, 3, 4]
    first = out.iloc[0]
    assert pd.isna(first["time_between_transactions"]) and first["distance_between_transactions"] == 0.0
    assert first["is_anormal_amount"] == 0 and pd.isna(first["num_transactions_by_cc"])
    second = out.iloc[1]
    assert pd.isna(second["times_using_same_merchant"]) and second["distance_between_transactions_by_merchant"] == 0.0
    assert out["num_transactions_by_cc"].tolist()[1:] == [3, 3, 3]
    assert out["time_between_transactions"].tolist()[2:] == [1.0, 0.0]
    assert out["times_using_same_merchant"].tolist()[2:] == [1, 2]
    # Current latitude missing: distance is NULL.
    assert pd.isna(out["distance_between_transactions"][3])


def test_vincenty_reference_distances():
    km = vincenty_km([0, 0, 0, 0], [0, 0, 0, 179.5], [0, 1, 90, 0], [1, 0, 0, -179.5])
    assert [round(x, 6) for x in km] == [111.319491, 110.574389, 10001.965729, 111.319491]
    assert vincenty_km([0], [0], [0], [0])[0] == 0.0
    assert math.isnan(vincenty_km([91], [0], [0], [0])[0])
    fallback = vincenty_km([0], [0], [0.5], [179.7])[0]
    assert 19_900 < fallback < 20_050


@pytest.mark.parametrize("chunk_rows", [3, 25])
def test_hot_card_chunks_match_sql(spark, chunk_rows):
    d = data_dir("sf0.001")
    actual = history_features(transactions(spark, d), chunk_rows=chunk_rows).toPandas()
    expected = duck(d, CARD_HISTORY_FEATURES_SQL)
    assert_frames_match(actual, expected, ["txn_id"], rtol=1e-7, atol=1e-6)


def test_running_count_with_chunks(spark):
    d = data_dir("sf0.001")
    plain = history_features(transactions(spark, d), running_count=True).select("txn_id", "num_transactions_by_cc")
    chunked = history_features(transactions(spark, d), running_count=True, chunk_rows=10).select(
        "txn_id", "num_transactions_by_cc"
    )
    assert_frames_match(chunked.toPandas(), plain.toPandas(), ["txn_id"])


def test_partitioning_does_not_change_result(spark):
    d = data_dir("sf0.001")
    tx = transactions(spark, d)
    a = history_features(tx).toPandas()
    b = history_features(tx.repartition(7, "Amount").sortWithinPartitions("latitude")).toPandas()
    assert_frames_match(a, b, ["txn_id"], rtol=1e-12, atol=1e-12)
