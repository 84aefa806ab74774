"""Feature jobs over the raw transaction table.

Each job reads ``card_transactions`` under ``data_dir`` and returns one row
per distinct ``txn_id`` with one or more history features.  They all build on
:func:`chargeguard.operators.history.history_features`; Catalyst prunes the
window expressions (and the distance UDF) a job does not select.

The ``*_SQL`` constants state the same results in plain SQL over a table
named ``card_transactions``; the tests run them on DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeguard.operators.history import history_features
from chargeguard.session import table_path
from chargeguard.sources.transactions import load_transactions


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored transaction rows with a declared schema; NaN amounts NULL."""
    return load_transactions(spark, table_path(data_dir, "card_transactions"))


def transactions_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first step of every job: the raw table, checked and normalised."""
    return transactions(spark, data_dir)


def card_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """All nine history features, one row per distinct transaction."""
    return history_features(transactions(spark, data_dir))


def _one(spark: SparkSession, data_dir: str, column: str, **kw) -> DataFrame:
    return history_features(transactions(spark, data_dir), **kw).select("txn_id", column)


def card_time_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds since the card's previous transaction in feed (txn_id) order."""
    return _one(spark, data_dir, "time_between_transactions")


def card_merchant_time_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds since the card's previous transaction at the same merchant."""
    return _one(spark, data_dir, "time_between_transactions_by_merchant")


def merchant_running_mean_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expanding mean of the card's amounts at the merchant, current one included."""
    return _one(spark, data_dir, "running_mean_Amount_by_merchant")


def merchant_running_std_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expanding sample deviation of the card's amounts at the merchant."""
    return _one(spark, data_dir, "running_std_Amount_by_merchant")


def abnormal_amount_flag(spark: SparkSession, data_dir: str, k: float = 2.0) -> DataFrame:
    """1 when the amount exceeds mean + k deviations of the pair's earlier amounts."""
    return _one(spark, data_dir, "is_anormal_amount", k=k)


def merchant_visit_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-based visit number of the card at the merchant."""
    return _one(spark, data_dir, "times_using_same_merchant")


def card_transaction_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """The card's total number of transactions on each of its rows."""
    return _one(spark, data_dir, "num_transactions_by_cc")


def card_running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leak-free count: the card's transactions so far, current one included."""
    return _one(spark, data_dir, "num_transactions_by_cc", running_count=True)


def card_travel_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """km from the place of the card's previous transaction."""
    return _one(spark, data_dir, "distance_between_transactions")


def card_merchant_travel_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """km from the place of the card's previous transaction at the merchant."""
    return _one(spark, data_dir, "distance_between_transactions_by_merchant")


def abnormal_amount_by_merchant(spark: SparkSession, data_dir: str, k: float = 2.0) -> DataFrame:
    """Per merchant (exact text; NULL is one group): transactions, how many
    have an abnormally large amount for their card, and how many of those are
    fraud."""
    flagged = history_features(transactions(spark, data_dir), k=k)
    return flagged.groupBy("merchant").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("is_anormal_amount").cast("long").alias("flagged"),
        F.count(F.when((F.col("is_anormal_amount") == 1) & (F.col("Class") == 1), 1)).alias(
            "flagged_frauds"
        ),
    )


# ---------------------------------------------------------------------------
# The same results stated in SQL (DuckDB dialect).

# Distinct transactions with NaN amounts as NULL.
DISTINCT_TRANSACTIONS_SQL = """
SELECT DISTINCT ON (txn_id)
  txn_id, credit_card_number, merchant, "timestamp",
  CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS Amount,
  latitude, longitude, Class
FROM card_transactions
ORDER BY txn_id
"""


def vincenty_sql(source: str) -> str:
    """SQL computing ``km`` per ``txn_id`` from a relation ``source`` with
    columns (txn_id, lat1, lon1, lat2, lon2), all valid coordinates.  The
    iteration is a recursive CTE; non-convergent pairs use the sphere."""
    f = "(1/298.257223563)"
    a = "6378137.0"
    b = f"((1 - {f}) * {a})"
    return f"""
WITH RECURSIVE base AS (
  SELECT txn_id, lat1, lat2,
    radians((((lon2 - lon1 + 180) % 360) + 360) % 360 - 180) AS L,
    atan((1 - {f}) * tan(radians(lat1))) AS u1,
    atan((1 - {f}) * tan(radians(lat2))) AS u2
  FROM {source}
),
it(txn_id, L, su1, cu1, su2, cu2, lam, prev, i) AS (
  SELECT txn_id, L, sin(u1), cos(u1), sin(u2), cos(u2), L, L + 1, 0 FROM base
  UNION ALL
  SELECT txn_id, L, su1, cu1, su2, cu2, nxt, lam, i + 1
  FROM (
    SELECT *,
      sin(lam) AS sl, cos(lam) AS cl,
      sqrt(pow(cu2 * sl, 2) + pow(cu1 * su2 - su1 * cu2 * cl, 2)) AS ss,
      su1 * su2 + cu1 * cu2 * cl AS cs,
      atan2(ss, cs) AS sg,
      CASE WHEN ss = 0 THEN 0.0 ELSE cu1 * cu2 * sl / ss END AS sa,
      1 - sa * sa AS ca,
      CASE WHEN ca = 0 THEN 0.0 ELSE cs - 2 * su1 * su2 / ca END AS cm,
      {f} / 16 * ca * (4 + {f} * (4 - 3 * ca)) AS cc,
      CASE WHEN ss = 0 THEN lam ELSE
        L + (1 - cc) * {f} * sa * (sg + cc * ss * (cm + cc * cs * (-1 + 2 * cm * cm))) END AS nxt
    FROM it
    WHERE i < 200 AND abs(lam - prev) >= 1e-12
  )
),
fin AS (
  SELECT txn_id, arg_max(lam, i) AS lam, arg_max(prev, i) AS prev,
    any_value(L) AS L, any_value(su1) AS su1, any_value(cu1) AS cu1,
    any_value(su2) AS su2, any_value(cu2) AS cu2
  FROM it GROUP BY txn_id
)
SELECT fin.txn_id,
  sin(lam) AS sl, cos(lam) AS cl,
  sqrt(pow(cu2 * sl, 2) + pow(cu1 * su2 - su1 * cu2 * cl, 2)) AS ss,
  su1 * su2 + cu1 * cu2 * cl AS cs,
  atan2(ss, cs) AS sg,
  CASE WHEN ss = 0 THEN 0.0 ELSE cu1 * cu2 * sl / ss END AS sa,
  1 - sa * sa AS ca,
  CASE WHEN ca = 0 THEN 0.0 ELSE cs - 2 * su1 * su2 / ca END AS cm,
  ca * ({a} * {a} - {b} * {b}) / ({b} * {b}) AS usq,
  1 + usq / 16384 * (4096 + usq * (-768 + usq * (320 - 175 * usq))) AS bigA,
  usq / 1024 * (256 + usq * (-128 + usq * (74 - 47 * usq))) AS bigB,
  bigB * ss * (cm + bigB / 4 * (cs * (-1 + 2 * cm * cm)
    - bigB / 6 * cm * (-3 + 4 * ss * ss) * (-3 + 4 * cm * cm))) AS dsig,
  pow(sin(radians(base.lat2 - base.lat1) / 2), 2)
    + cos(radians(base.lat1)) * cos(radians(base.lat2)) * pow(sin(fin.L / 2), 2) AS hav,
  CASE WHEN ss = 0 THEN 0.0
       WHEN abs(lam - prev) < 1e-12 THEN {b} * bigA * (sg - dsig) / 1000.0
       ELSE 2 * 6371.0088 * asin(sqrt(least(1.0, hav))) END AS km
FROM fin JOIN base USING (txn_id)
"""


def _valid(lat: str, lon: str) -> str:
    return f"(abs({lat}) <= 90 AND abs({lon}) <= 180)"


def history_sql(tx_sql: str = DISTINCT_TRANSACTIONS_SQL, running_count: bool = False, baseline: bool = False) -> str:
    """History features over the distinct transactions ``tx_sql``; the card
    count is the total or the running count; ``baseline`` adds the mean and
    deviation of the earlier amounts used by the abnormal-amount flag."""
    count = "rn_c" if running_count else "total_c"
    extra = ", mean_prev AS baseline_mean, std_prev AS baseline_std" if baseline else ""
    return f"""
WITH tx AS ({tx_sql}),
w AS (
  SELECT *,
    CASE WHEN credit_card_number IS NOT NULL THEN row_number() OVER wc END AS rn_c,
    lag("timestamp") OVER wc AS pts_c, lag(latitude) OVER wc AS plat_c, lag(longitude) OVER wc AS plon_c,
    count(*) OVER (PARTITION BY credit_card_number) AS total_c,
    row_number() OVER wm AS rn_m,
    lag("timestamp") OVER wm AS pts_m, lag(latitude) OVER wm AS plat_m, lag(longitude) OVER wm AS plon_m,
    avg(Amount) OVER (wm ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS mean_cum,
    stddev_samp(Amount) OVER (wm ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS std_cum,
    count(Amount) OVER (wm ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS n_prev,
    avg(Amount) OVER (wm ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mean_prev,
    stddev_samp(Amount) OVER (wm ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS std_prev
  FROM tx
  WINDOW wc AS (PARTITION BY credit_card_number ORDER BY txn_id),
         wm AS (PARTITION BY credit_card_number, merchant ORDER BY txn_id)
),
pairs_c AS (
  SELECT txn_id, plat_c AS lat1, plon_c AS lon1, latitude AS lat2, longitude AS lon2 FROM w
  WHERE credit_card_number IS NOT NULL AND rn_c > 1 AND plat_c IS NOT NULL AND plon_c IS NOT NULL
    AND {_valid('plat_c', 'plon_c')} AND {_valid('latitude', 'longitude')}
),
pairs_m AS (
  SELECT txn_id, plat_m AS lat1, plon_m AS lon1, latitude AS lat2, longitude AS lon2 FROM w
  WHERE credit_card_number IS NOT NULL AND merchant IS NOT NULL AND rn_m > 1
    AND plat_m IS NOT NULL AND plon_m IS NOT NULL
    AND {_valid('plat_m', 'plon_m')} AND {_valid('latitude', 'longitude')}
),
dist_c AS ({vincenty_sql('pairs_c')}),
dist_m AS ({vincenty_sql('pairs_m')})
SELECT w.txn_id, credit_card_number, merchant, "timestamp", Amount, latitude, longitude, Class,
  CASE WHEN credit_card_number IS NOT NULL THEN CAST("timestamp" - pts_c AS DOUBLE) END
    AS time_between_transactions,
  CASE WHEN credit_card_number IS NOT NULL AND merchant IS NOT NULL
    THEN CAST("timestamp" - pts_m AS DOUBLE) END AS time_between_transactions_by_merchant,
  CASE WHEN credit_card_number IS NOT NULL AND merchant IS NOT NULL THEN mean_cum END
    AS running_mean_Amount_by_merchant,
  CASE WHEN credit_card_number IS NOT NULL AND merchant IS NOT NULL THEN std_cum END
    AS running_std_Amount_by_merchant,
  CASE WHEN credit_card_number IS NOT NULL AND merchant IS NOT NULL AND Amount IS NOT NULL
    AND n_prev >= 2 AND Amount > mean_prev + 2 * std_prev THEN 1 ELSE 0 END AS is_anormal_amount,
  CASE WHEN credit_card_number IS NOT NULL AND merchant IS NOT NULL THEN rn_m END
    AS times_using_same_merchant,
  CASE WHEN credit_card_number IS NOT NULL THEN {count} END AS num_transactions_by_cc,
  CASE WHEN credit_card_number IS NULL OR rn_c = 1 OR plat_c IS NULL OR plon_c IS NULL THEN 0.0
       ELSE dist_c.km END AS distance_between_transactions,
  CASE WHEN credit_card_number IS NULL OR merchant IS NULL OR rn_m = 1
         OR plat_m IS NULL OR plon_m IS NULL THEN 0.0
       ELSE dist_m.km END AS distance_between_transactions_by_merchant{extra}
FROM w
LEFT JOIN (SELECT txn_id, km FROM dist_c) dist_c USING (txn_id)
LEFT JOIN (SELECT txn_id, km FROM dist_m) dist_m USING (txn_id)
"""


CARD_HISTORY_FEATURES_SQL = history_sql()


def _feature_sql(column: str) -> str:
    return f"SELECT txn_id, {column} FROM ({CARD_HISTORY_FEATURES_SQL})"


CARD_TIME_GAP_SQL = _feature_sql("time_between_transactions")
CARD_MERCHANT_TIME_GAP_SQL = _feature_sql("time_between_transactions_by_merchant")
MERCHANT_RUNNING_MEAN_AMOUNT_SQL = _feature_sql("running_mean_Amount_by_merchant")
MERCHANT_RUNNING_STD_AMOUNT_SQL = _feature_sql("running_std_Amount_by_merchant")
ABNORMAL_AMOUNT_FLAG_SQL = _feature_sql("is_anormal_amount")
MERCHANT_VISIT_NUMBER_SQL = _feature_sql("times_using_same_merchant")
CARD_TRANSACTION_TOTAL_SQL = _feature_sql("num_transactions_by_cc")
CARD_TRAVEL_DISTANCE_SQL = _feature_sql("distance_between_transactions")
CARD_MERCHANT_TRAVEL_DISTANCE_SQL = _feature_sql("distance_between_transactions_by_merchant")

CARD_RUNNING_COUNT_SQL = f"""
SELECT txn_id,
  CASE WHEN credit_card_number IS NOT NULL THEN
    row_number() OVER (PARTITION BY credit_card_number ORDER BY txn_id) END AS num_transactions_by_cc
FROM ({DISTINCT_TRANSACTIONS_SQL})
"""

ABNORMAL_AMOUNT_BY_MERCHANT_SQL = f"""
SELECT merchant, count(*) AS transactions,
  CAST(sum(is_anormal_amount) AS BIGINT) AS flagged,
  CAST(count(*) FILTER (WHERE is_anormal_amount = 1 AND Class = 1) AS BIGINT) AS flagged_frauds
FROM ({CARD_HISTORY_FEATURES_SQL})
GROUP BY merchant
"""

TRANSACTIONS_LOAD_SQL = """
SELECT txn_id, credit_card_number, merchant, "timestamp",
  CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS Amount,
  latitude, longitude, Class
FROM card_transactions
"""
