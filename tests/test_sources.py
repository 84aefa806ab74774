"""Transaction scan: declared schema, suffix rule, NaN normalisation, CSV."""

from __future__ import annotations

import json
import math
import os

import pytest
from pyspark.sql import functions as F

from chargeguard.sources.sinks import read_json_object, write_csv_with_index, write_json_object
from chargeguard.sources.transactions import (
    TRANSACTION_SCHEMA,
    SchemaMismatch,
    load_transactions,
    table_format,
)

ROWS = [
    (1, 11, "a, with comma", 100, float("nan"), 1.0, 2.0, 0),
    (2, None, 'quote "q"', 101, -3.5, None, None, 1),
    (3, 12, None, 102, None, 91.0, 0.0, None),
    (4, 12, " café ", 103, 0.1 + 0.2, 1.0, 2.0, 0),
]


def test_suffix_rule():
    assert table_format("x/T.PARQUET") == "parquet"
    assert table_format("x/t.Csv") == "csv"
    with pytest.raises(ValueError):
        table_format("x/t.txt")


def test_parquet_load_normalises_nan(spark, tmp_path):
    path = str(tmp_path / "t.parquet")
    spark.createDataFrame(ROWS, TRANSACTION_SCHEMA).write.parquet(path)
    out = {r["txn_id"]: r for r in load_transactions(spark, path).collect()}
    assert out[1]["Amount"] is None and out[2]["Amount"] == -3.5 and len(out) == 4


def test_schema_mismatch(spark, tmp_path):
    path = str(tmp_path / "bad.parquet")
    spark.createDataFrame(ROWS, TRANSACTION_SCHEMA).drop("Class").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        load_transactions(spark, path)
    path2 = str(tmp_path / "bad2.parquet")
    spark.createDataFrame(ROWS, TRANSACTION_SCHEMA).withColumn("Class", F.col("Class").cast("string")).write.parquet(path2)
    with pytest.raises(SchemaMismatch):
        load_transactions(spark, path2)


def test_csv_round_trip_with_row_index(spark, tmp_path):
    path = str(tmp_path / "t.CSV")
    df = spark.createDataFrame(ROWS, TRANSACTION_SCHEMA)
    write_csv_with_index(df, path)
    back = {r["txn_id"]: r for r in load_transactions(spark, path).collect()}
    for row in ROWS:
        got = back[row[0]]
        for name, want in zip(TRANSACTION_SCHEMA.fieldNames(), row):
            if isinstance(want, float) and math.isnan(want):
                assert got[name] is None
            else:
                assert got[name] == want, (name, got[name], want)
    with pytest.raises(ValueError):
        write_csv_with_index(df, str(tmp_path / "t.txt"))


def test_json_object_round_trip(spark, tmp_path):
    enc = spark.createDataFrame([("b", 1.25), ("a", -0.5), ("é", 3e-9)], "merchant string, woe double")
    path = str(tmp_path / "woe.json")
    write_json_object(enc, "merchant", "woe", path)
    write_json_object(enc, "merchant", "woe", path)  # writing again replaces the file
    back = {r["merchant"]: r["woe"] for r in read_json_object(spark, path, "merchant", "woe").collect()}
    with open(path, encoding="utf-8") as file:
        assert back == json.load(file) == {"b": 1.25, "a": -0.5, "é": 3e-9}
    assert [f for f in os.listdir(tmp_path) if not f.startswith(".")] == ["woe.json"]


def test_written_files_have_the_expected_shape(spark, tmp_path):
    import glob

    from conftest import data_dir

    from chargeguard.plans import build

    d = data_dir("sf0.001")
    out = str(tmp_path / "csv")
    build.features_csv_export(spark, d, out_dir=out)
    part = sorted(glob.glob(f"{out}/train.csv/part-*.csv"))[0]
    with open(part, encoding="utf-8") as fh:
        header = fh.readline().rstrip("\n").split(",")
    assert header[0] == "" and header[1:4] == ["txn_id", "credit_card_number", "merchant"]

    path = str(tmp_path / "woe.json")
    build.woe_encoding_export(spark, d, path=path)
    with open(path, encoding="utf-8") as fh:
        obj = json.load(fh)
    fitted = {r["merchant"]: r["woe"] for r in build.woe_fit(spark, d).collect()}
    assert isinstance(obj, dict) and obj.keys() == fitted.keys()
    assert all(abs(obj[k] - fitted[k]) < 1e-12 for k in obj)
