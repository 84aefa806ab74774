"""From the raw transaction table to train and test feature tables.

The build computes the history features over the whole table, splits by feed
position, fits the merchant WoE encoding on the train side only, encodes both
sides, and writes the train table, the test table and the encoding under one
run folder.  The split and the encoding are found first, from the raw columns,
so that the features are computed and written once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeguard.operators.encoding import apply_woe, fit_woe
from chargeguard.operators.history import FEATURE_COLUMNS, history_features, partition_by
from chargeguard.operators.splits import split_boundary
from chargeguard.plans.features import DISTINCT_TRANSACTIONS_SQL, transactions
from chargeguard.session import materialize, run_dir, scratch_dir
from chargeguard.sources.sinks import (
    read_csv_with_index,
    read_json_object,
    write_csv_with_index,
    write_json_object,
)
from chargeguard.sources.transactions import TRANSACTION_COLUMNS

BUILD_COLUMNS = TRANSACTION_COLUMNS + FEATURE_COLUMNS + ["transformed_merchant", "split"]
MODEL_INPUTS = [
    "Amount",
    "time_between_transactions",
    "time_between_transactions_by_merchant",
    "running_mean_Amount_by_merchant",
    "running_std_Amount_by_merchant",
    "is_anormal_amount",
    "times_using_same_merchant",
    "num_transactions_by_cc",
    "distance_between_transactions",
    "distance_between_transactions_by_merchant",
    "transformed_merchant",
]
LABEL = "Class"


def split_column(boundary) -> F.Column:
    if boundary is None:
        return F.lit("train")
    return F.when(F.col("txn_id") >= F.lit(boundary), "test").otherwise("train")


def distinct_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per txn_id (replays are identical copies)."""
    return partition_by(transactions(spark, data_dir), "txn_id").dropDuplicates(["txn_id"])


class FeatureBuild:
    """Paths and tables of one feature build."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.out_dir = out_dir
        self.features_path = f"{out_dir}/features"
        self.train_path = f"{self.features_path}/split=train"
        self.test_path = f"{self.features_path}/split=test"
        self.encoding_path = f"{out_dir}/woe_encoding.json"
        self.encoding_table_path = f"{out_dir}/encoding"

    def table(self) -> DataFrame:
        """Both sides, all build columns."""
        return self.spark.read.parquet(self.features_path).select(*BUILD_COLUMNS)

    def train(self) -> DataFrame:
        return self.table().filter(F.col("split") == "train")

    def test(self) -> DataFrame:
        return self.table().filter(F.col("split") == "test")

    def encoding(self) -> DataFrame:
        return self.spark.read.parquet(self.encoding_table_path)


def build_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    test_size: float = 0.2,
    delta: float = 0.5,
) -> FeatureBuild:
    """Run the feature build and write its outputs under ``out_dir`` (a new
    run folder under the shared folder by default)."""
    out = out_dir or run_dir(spark, "feature-build")
    build = FeatureBuild(spark, out)
    # The split and the encoding need raw columns only, so the features are written once.
    raw = materialize(distinct_transactions(spark, data_dir), scratch_dir(spark, "distinct-transactions"))
    split = split_column(split_boundary(raw.select("txn_id"), "txn_id", test_size))
    encoding = materialize(
        fit_woe(raw.withColumn("split", split).filter(F.col("split") == "train"), "merchant", "Class", delta),
        build.encoding_table_path,
    )
    write_json_object(encoding, "merchant", "woe", build.encoding_path)
    encoded = apply_woe(history_features(raw).withColumn("split", split), encoding)
    encoded.select(*BUILD_COLUMNS).write.mode("overwrite").partitionBy("split").parquet(
        build.features_path
    )
    return build


def fraud_feature_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test feature tables with the WoE merchant code and a split
    column; the tables and the encoding are written under a run folder."""
    return build_features(spark, data_dir).table()


def ordered_train_test_split(spark: SparkSession, data_dir: str, test_size: float = 0.2) -> DataFrame:
    """txn_id and split: the last ceil(test_size * n) txn_ids are 'test'."""
    keys = materialize(
        transactions(spark, data_dir).select("txn_id").distinct(), scratch_dir(spark, "split-keys")
    )
    boundary = split_boundary(keys, "txn_id", test_size)
    return keys.select("txn_id", split_column(boundary).alias("split"))


def _split_transactions(spark: SparkSession, data_dir: str, test_size: float = 0.2) -> DataFrame:
    tx = materialize(distinct_transactions(spark, data_dir), scratch_dir(spark, "distinct-transactions"))
    boundary = split_boundary(tx.select("txn_id"), "txn_id", test_size)
    return tx.withColumn("split", split_column(boundary))


def woe_fit(spark: SparkSession, data_dir: str, delta: float = 0.5) -> DataFrame:
    """Merchant WoE fitted on the train split."""
    tx = _split_transactions(spark, data_dir)
    return fit_woe(tx.filter(F.col("split") == "train"), "merchant", "Class", delta)


def woe_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct transaction with its merchant's WoE (train-fitted)."""
    tx = _split_transactions(spark, data_dir)
    enc = fit_woe(tx.filter(F.col("split") == "train"))
    return apply_woe(tx.select("txn_id", "merchant"), enc)


def split_and_woe_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    tx = _split_transactions(spark, data_dir)
    enc = fit_woe(tx.filter(F.col("split") == "train"))
    return apply_woe(tx.select("txn_id", "merchant", "split"), enc).select(
        "txn_id", "split", "transformed_merchant"
    )


def woe_encoding_export(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the train-fitted encoding as one JSON object and read it back."""
    enc = woe_fit(spark, data_dir)
    target = path or f"{run_dir(spark, 'woe-export')}/woe_encoding.json"
    write_json_object(enc, "merchant", "woe", target)
    return read_json_object(spark, target, "merchant", "woe")


def features_csv_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write train and test feature tables as CSV (empty first header name,
    leading row index) and read both back."""
    build = build_features(spark, data_dir)
    out = out_dir or run_dir(spark, "features-csv")
    table = build.table()
    schema = table.drop("split").schema
    parts = []
    for side in ("train", "test"):
        path = f"{out}/{side}.csv"
        write_csv_with_index(table.filter(F.col("split") == side).drop("split"), path)
        parts.append(read_csv_with_index(spark, path, schema).withColumn("split", F.lit(side)))
    both = parts[0].unionByName(parts[1])
    return both.select(
        "row_index", "split", "txn_id", "Amount", "Class", "merchant", "transformed_merchant"
    )


def model_input_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model inputs and label: identifiers, time, merchant text and
    coordinates dropped; txn_id kept as the key and split kept."""
    table = build_features(spark, data_dir).table()
    return table.select("txn_id", "split", *MODEL_INPUTS, LABEL)


# ---------------------------------------------------------------------------
# The same results stated in SQL (DuckDB dialect).

ORDERED_TRAIN_TEST_SPLIT_SQL = """
WITH k AS (SELECT DISTINCT txn_id FROM card_transactions),
r AS (SELECT txn_id, row_number() OVER (ORDER BY txn_id) AS pos, count(*) OVER () AS n FROM k)
SELECT txn_id, CASE WHEN pos > n - ceil(0.2 * n) THEN 'test' ELSE 'train' END AS split FROM r
"""

_SPLIT_TX_SQL = f"""
WITH tx AS ({DISTINCT_TRANSACTIONS_SQL}),
r AS (SELECT *, row_number() OVER (ORDER BY txn_id) AS pos, count(*) OVER () AS n FROM tx)
SELECT * EXCLUDE (pos, n), CASE WHEN pos > n - ceil(0.2 * n) THEN 'test' ELSE 'train' END AS split
FROM r
"""

WOE_FIT_SQL = f"""
WITH t AS (SELECT * FROM ({_SPLIT_TX_SQL}) WHERE split = 'train'
           AND merchant IS NOT NULL AND Class IS NOT NULL),
g AS (SELECT merchant, count(*) FILTER (WHERE Class = 1) AS frauds,
             count(*) FILTER (WHERE Class = 0) AS legitimate FROM t GROUP BY merchant),
tot AS (SELECT sum(frauds) AS tf, sum(legitimate) AS tl, count(*) AS tk FROM g)
SELECT merchant, frauds, legitimate,
  ln(((legitimate + 0.5) / (tl + 0.5 * tk)) / ((frauds + 0.5) / (tf + 0.5 * tk))) AS woe
FROM g, tot
"""

WOE_LOOKUP_SQL = f"""
SELECT s.txn_id, s.merchant, w.woe AS transformed_merchant
FROM ({_SPLIT_TX_SQL}) s LEFT JOIN ({WOE_FIT_SQL}) w ON s.merchant = w.merchant
"""

SPLIT_AND_WOE_ENCODE_SQL = f"""
SELECT s.txn_id, s.split, w.woe AS transformed_merchant
FROM ({_SPLIT_TX_SQL}) s LEFT JOIN ({WOE_FIT_SQL}) w ON s.merchant = w.merchant
"""

WOE_ENCODING_EXPORT_SQL = f"SELECT merchant, woe FROM ({WOE_FIT_SQL})"


def fraud_feature_build_sql(features_sql: str) -> str:
    """The build over a history-feature query ``features_sql``."""
    return f"""
WITH f AS ({features_sql}),
r AS (SELECT *, row_number() OVER (ORDER BY txn_id) AS pos, count(*) OVER () AS n FROM f),
s AS (SELECT * EXCLUDE (pos, n),
        CASE WHEN pos > n - ceil(0.2 * n) THEN 'test' ELSE 'train' END AS split FROM r),
g AS (SELECT merchant, count(*) FILTER (WHERE Class = 1) AS fr, count(*) FILTER (WHERE Class = 0) AS lg
      FROM s WHERE split = 'train' AND merchant IS NOT NULL AND Class IS NOT NULL GROUP BY merchant),
tot AS (SELECT sum(fr) AS tf, sum(lg) AS tl, count(*) AS tk FROM g),
w AS (SELECT merchant, ln(((lg + 0.5) / (tl + 0.5 * tk)) / ((fr + 0.5) / (tf + 0.5 * tk))) AS woe FROM g, tot)
SELECT s.* EXCLUDE (split), w.woe AS transformed_merchant, s.split
FROM s LEFT JOIN w ON s.merchant = w.merchant
"""


def _build_sql() -> str:
    from chargeguard.plans.features import CARD_HISTORY_FEATURES_SQL

    return fraud_feature_build_sql(CARD_HISTORY_FEATURES_SQL)


FRAUD_FEATURE_BUILD_SQL = _build_sql()

MODEL_INPUT_PROJECTION_SQL = f"""
SELECT txn_id, split, {", ".join(MODEL_INPUTS)}, {LABEL} FROM ({FRAUD_FEATURE_BUILD_SQL})
"""

FEATURES_CSV_EXPORT_SQL = f"""
SELECT row_number() OVER (PARTITION BY split ORDER BY txn_id) - 1 AS row_index,
  split, txn_id, Amount, Class, merchant, transformed_merchant
FROM ({FRAUD_FEATURE_BUILD_SQL})
"""
