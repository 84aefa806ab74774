"""Jobs over scoring requests and the saved linear models' parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chargeguard.operators import linear as L
from chargeguard.session import table_path

DEFAULT_LINEAR_MODEL = "lr_candidate_a"


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "score_requests"))


def model_params(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "model_params"))


def distinct_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per request_id (a retry is an identical copy)."""
    return score_requests(spark, data_dir).dropDuplicates(["request_id"])


def fixed_weight_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct request scored by every saved linear model."""
    models = L.load_models(model_params(spark, data_dir))
    return L.score_all(distinct_requests(spark, data_dir), models, ["request_id"])


def feature_importance(spark: SparkSession, data_dir: str, model_name: str = DEFAULT_LINEAR_MODEL) -> DataFrame:
    return L.feature_importance(model_params(spark, data_dir), model_name)


def shapley_linear_attributions(
    spark: SparkSession, data_dir: str, model_name: str = DEFAULT_LINEAR_MODEL
) -> DataFrame:
    model = L.load_models(model_params(spark, data_dir))[model_name]
    return L.linear_shapley_summary(distinct_requests(spark, data_dir), model)


# ---------------------------------------------------------------------------
# The same results stated in SQL (DuckDB dialect).  Requests are unpivoted to (feature, value)
# and joined to the parameters, which is the textbook formulation.

_FEATURES = [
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

_Z_SQL = f"""
WITH r AS (SELECT DISTINCT ON (request_id) * FROM score_requests),
u AS (
  {" UNION ALL ".join(f"SELECT request_id, '{f}' AS feature, CAST({f} AS DOUBLE) AS v FROM r" for f in _FEATURES)}
),
z AS (
  SELECT u.request_id, p.model_name, p.feature, p.weight, p.intercept,
    CASE WHEN p.scale = 0 THEN 0.0
         ELSE (coalesce(CASE WHEN isnan(u.v) THEN NULL ELSE u.v END, p.impute_value) - p.center) / p.scale END AS z
  FROM u JOIN model_params p ON u.feature = p.feature
)
"""

FIXED_WEIGHT_SCORING_SQL = f"""
{_Z_SQL}
SELECT request_id, model_name, any_value(intercept) + sum(weight * z) AS margin,
  1 / (1 + exp(-(any_value(intercept) + sum(weight * z)))) AS score
FROM z GROUP BY request_id, model_name
"""

FEATURE_IMPORTANCE_SQL = f"""
SELECT feature, abs(weight) AS importance, CAST(sign(weight) AS INTEGER) AS sign,
  CAST(row_number() OVER (ORDER BY abs(weight) DESC, feature) AS INTEGER) AS rank
FROM model_params WHERE model_name = '{DEFAULT_LINEAR_MODEL}'
"""

SHAPLEY_LINEAR_ATTRIBUTIONS_SQL = f"""
{_Z_SQL},
m AS (SELECT feature, avg(z) AS zbar FROM z WHERE model_name = '{DEFAULT_LINEAR_MODEL}' GROUP BY feature),
a AS (SELECT z.feature, avg(abs(z.weight * (z.z - m.zbar))) AS mean_abs
      FROM z JOIN m USING (feature) WHERE model_name = '{DEFAULT_LINEAR_MODEL}' GROUP BY z.feature)
SELECT feature, mean_abs, CAST(row_number() OVER (ORDER BY mean_abs DESC, feature) AS INTEGER) AS rank
FROM a QUALIFY rank <= 30
"""
