"""The history table equals a batch run whatever the order in which transactions arrive."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from chargeguard.operators import history_table
from chargeguard.operators.history import FEATURE_COLUMNS, history_features
from chargeguard.operators.history_table import merge_transactions, read_history
from chargeguard.sources.transactions import TRANSACTION_SCHEMA
from conftest import assert_frames_match

COLUMNS = ["txn_id", *FEATURE_COLUMNS]


def feed(n: int = 240) -> list[tuple]:
    """Made-up transactions: a busy card, some others, and rows without card, merchant, amount or place."""
    random.seed(5)
    rows = []
    for i in range(n):
        card = random.choice([1, 1, 1, 2, 3, 4, 5, None])
        amount = random.choice([None, 5.0, 5.0, round(random.lognormvariate(3, 1), 2), 900.0])
        place = random.choice([(None, None), (random.uniform(-80, 80), random.uniform(-170, 170))])
        rows.append((i, card, random.choice(["a", "b", "é", None]), i * 60 - random.randint(0, 500), amount, *place, 0))
    return rows


def batch_result(spark, rows):
    return history_features(spark.createDataFrame(rows, TRANSACTION_SCHEMA), running_count=True).select(*COLUMNS).toPandas()


def test_any_order_of_arrival(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(history_table, "FULL_STATE_EVERY", 2)
    rows, table = feed(), str(tmp_path / "table")
    # In order, then some that were held back, then in order again.
    held = [r for r in rows[:160] if r[0] % 11 == 3 or r[1] == 5]
    parts = [[r for r in rows[:80] if r not in held], [r for r in rows[80:160] if r not in held], held, rows[160:]]
    for version, part in enumerate(parts):
        written = merge_transactions(spark.createDataFrame(part, TRANSACTION_SCHEMA), table, version)
        assert (written.filter("corrects = 1").count() > 0) == (version == 2)
    found = read_history(spark, table).select(*COLUMNS).toPandas()
    assert_frames_match(found, batch_result(spark, rows), ["txn_id"], rtol=1e-9, atol=1e-7)


def test_a_stopped_merge_is_repeated(spark, tmp_path, monkeypatch):
    rows, table = feed(60), str(tmp_path / "table")
    merge_transactions(spark.createDataFrame(rows[10:40], TRANSACTION_SCHEMA), table, 0)
    late = spark.createDataFrame(rows[:10] + rows[40:], TRANSACTION_SCHEMA)

    def stop(*args):
        raise KeyboardInterrupt

    # The first run ends after the features and before the state is written.
    with monkeypatch.context() as patched:
        patched.setattr(history_table, "_write_state", stop)
        with pytest.raises(KeyboardInterrupt):
            merge_transactions(late, table, 1)
    merge_transactions(late, table, 1)
    found = read_history(spark, table).select(*COLUMNS).toPandas()
    assert_frames_match(found, batch_result(spark, rows), ["txn_id"], rtol=1e-9, atol=1e-7)
    assert read_history(spark, str(tmp_path / "none")).count() == 0


def test_last_rows_are_found_without_ranking_whole_cards(spark):
    rows = [r for r in feed() if r[1] == 1]
    frame = spark.createDataFrame(rows, TRANSACTION_SCHEMA).withColumn("v", F.lit(0))
    last = {r[2]: r[0] for r in rows}
    newest = max(last.values())
    found = history_table._last_rows(frame)
    assert sorted(r.txn_id for r in found.collect()) == sorted(t for m, t in last.items() if m is not None or t == newest)
    # What is ranked has been reduced to one row a pair.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" in plan[plan.index("Window") :]
