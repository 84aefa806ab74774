"""Data-quality jobs on the raw transaction table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chargeguard.operators import quality as Q
from chargeguard.session import table_path
from chargeguard.sources.transactions import TRANSACTION_SCHEMA, read_table


def raw_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows exactly as delivered (NaN kept), schema-checked."""
    return read_table(spark, table_path(data_dir, "card_transactions"), TRANSACTION_SCHEMA)


def replay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.replay_report(raw_transactions(spark, data_dir))


def transaction_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.validation_counts(raw_transactions(spark, data_dir))


# ---------------------------------------------------------------------------
# The same results stated in SQL (DuckDB dialect).

REPLAY_REPORT_SQL = """
SELECT txn_id, count(*) AS copies,
  count(DISTINCT (credit_card_number, merchant, "timestamp", Amount, latitude, longitude, Class)) = 1 AS identical
FROM card_transactions GROUP BY txn_id HAVING count(*) >= 2
"""

TRANSACTION_VALIDATION_SQL = """
WITH d AS (SELECT DISTINCT ON (txn_id) txn_id, credit_card_number, "timestamp" FROM card_transactions),
late AS (
  SELECT txn_id FROM (
    SELECT txn_id, "timestamp",
      max("timestamp") OVER (PARTITION BY credit_card_number ORDER BY txn_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
    FROM d WHERE credit_card_number IS NOT NULL)
  WHERE "timestamp" < before
),
c AS (SELECT
  count(*) FILTER (WHERE credit_card_number IS NULL) AS null_card,
  count(*) FILTER (WHERE merchant IS NULL) AS null_merchant,
  count(*) FILTER (WHERE Amount IS NULL) AS null_amount,
  count(*) FILTER (WHERE isnan(Amount)) AS nan_amount,
  count(*) FILTER (WHERE Amount < 0) AS negative_amount,
  count(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL) AS null_coordinate,
  count(*) FILTER (WHERE abs(latitude) > 90 OR abs(longitude) > 180) AS bad_coordinate,
  count(*) FILTER (WHERE Class IS NULL) AS null_class,
  count(*) FILTER (WHERE Class IS NOT NULL AND Class NOT IN (0, 1)) AS bad_class,
  count(*) - count(DISTINCT txn_id) AS replayed_row,
  count(*) FILTER (WHERE txn_id IN (SELECT txn_id FROM late)) AS late_row
FROM card_transactions)
SELECT "check", CAST("rows" AS BIGINT) AS "rows" FROM c
UNPIVOT ("rows" FOR "check" IN (null_card, null_merchant, null_amount, nan_amount, negative_amount,
  null_coordinate, bad_coordinate, null_class, bad_class, replayed_row, late_row))
"""
