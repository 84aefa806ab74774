"""Work that is spread over enough tasks, and done once for all that need it."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pytest

from chargeguard.operators import history, profiling, training
from chargeguard.plans import models
from tests.test_model_jobs import table


def test_large_tables_get_more_tasks_than_shuffle_partitions(spark, monkeypatch):
    rows = spark.range(1000)
    few = int(spark.conf.get("spark.sql.shuffle.partitions"))
    monkeypatch.setattr(history, "TASK_ROWS", 20)
    parts = history.partition_by(rows, "id")
    assert few < 50 == parts.rdd.getNumPartitions() and parts.distinct().count() == 1000


def test_tables_below_the_shuffle_partitions_keep_their_tasks(spark, monkeypatch):
    monkeypatch.setattr(history, "TASK_ROWS", 400)
    parts = history.partition_by(spark.range(1000), "id")
    assert parts.rdd.getNumPartitions() == max(3, spark.sparkContext.defaultParallelism)


def test_correlations_over_rows_that_have_both(spark):
    rng = np.random.default_rng(1)
    found = pd.DataFrame({"a": 1e9 + rng.normal(size=300), "b": rng.normal(size=300), "flat": np.ones(300)})
    found["c"] = found["a"] - 1e9 + found["b"]
    found.loc[::7, "a"], found.loc[::5, "c"] = np.nan, np.nan
    # Where this one is there, "flat" is too, and constant.
    found.loc[10:, "few"] = np.nan
    found.loc[:9, "few"] = np.arange(10.0)
    got = {(r.column_a, r.column_b): r.pearson for r in profiling.pearson_pairs(spark.createDataFrame(found).repartition(3), list(found)).collect()}
    want = found.corr()
    assert len(got) == 10
    for (a, b), value in got.items():
        assert value is None if "flat" in (a, b) else value == pytest.approx(want.loc[a, b], abs=1e-7)


def test_correlations_without_rows(spark):
    rows = spark.createDataFrame([], "a double, b long")
    assert [tuple(r) for r in profiling.pearson_pairs(rows, ["b", "a"]).collect()] == [("a", "b", None)]


def test_profile_tells_long_numbers_apart(spark):
    rows = spark.createDataFrame([(2**53, 0.0), (2**53 + 1, -0.0), (2**53 + 1, float("nan"))], "a long, b double")
    a, b = profiling.column_profile(rows).orderBy("column").collect()
    assert (a.distinct, a.q50) == (2, 2.0**53) and (b.distinct, b.present, b.q50) == (1, 2, 0.0)


def test_moments_are_short_enough_to_be_compiled(spark, capsys):
    rows = spark.range(100).selectExpr("id", *[f"CAST(id AS DOUBLE) / {i} AS c{i}" for i in range(1, 19)])
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        profiling.column_moments(rows, "c7").explain(mode="codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    # Java compiles methods of up to 8,000 bytes.
    assert sizes and max(sizes) <= 8000


def test_models_compared_share_their_training_rows(spark, monkeypatch, tmp_path):
    seen = []
    original = training.prepare_training

    def spy(*args, **kwargs):
        seen.append(original(*args, **kwargs))
        return seen[-1]

    class Data:
        train = test = table(spark)
        work = str(tmp_path)

    monkeypatch.setattr(training, "prepare_training", spy)
    monkeypatch.setattr(models, "MODEL_INPUTS", ["a", "b"])
    scored = models._scored_test(Data(), ["lr", "xgboost"])
    assert scored.groupBy("model_name").count().count() == 2
    assert len(seen) == 1 and seen[0].rows.columns == ["Class", "features"]


def test_passes_have_no_more_tasks_than_cores_unless_rows_are_many():
    assert [training._fit_tasks(n, 8) for n in (0, 50_000, 120_000, 2_000_000, 20_000_000)] == [1, 1, 3, 8, 20]
