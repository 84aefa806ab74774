"""Reports that tell how far to trust a model, and when to change it or its threshold.

* ``model_input_drift``: whether scoring requests still look like the training data.
* ``model_promotion_report``: whether a new model should replace a deployed one.
* ``threshold_backtest``: what cuts chosen in earlier weeks would have done in later ones.
* ``score_calibration``: the real chance of fraud behind each score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargeguard.operators import decisions as D
from chargeguard.operators import metrics as M
from chargeguard.operators.calibration import calibrated_scores
from chargeguard.operators.drift import input_drift
from chargeguard.operators.training import score
from chargeguard.plans.build import MODEL_INPUTS, build_features
from chargeguard.plans.features import transactions
from chargeguard.plans.models import ModelData, final_model
from chargeguard.plans.scores import DEFAULT_MODEL, population, score_log
from chargeguard.session import materialize, scratch_dir, table_path

BINS = 100
#: The largest chargeback rate, a fraction, that an operating threshold may have.
CHARGEBACK_LIMIT = 0.00012
OUTCOME_COLUMNS = [
    "acceptance_rate",
    "number_of_fraud_accepted",
    "number_of_fraud_rejected",
    "chargeback_rate",
    "amount_lossed",
    "amount_saved",
]


def model_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values and drift of each model input, from the train rows to the scoring requests."""
    requests = spark.read.parquet(table_path(data_dir, "score_requests")).dropDuplicates(["request_id"])
    drift = input_drift(build_features(spark, data_dir).train(), requests, MODEL_INPUTS)
    return drift.withColumnRenamed("sample_missing", "request_missing")


def compare_models(scored: DataFrame, limit: float = CHARGEBACK_LIMIT) -> DataFrame:
    """Ranking quality, and outcome at the threshold within ``limit``, of each ``model`` over (model, score, Class, Amount)."""
    size = scored.groupBy("model").agg(F.count("*").alias("transactions"), F.count_if(F.col("Class") == 1).alias("frauds"))
    chosen = D.cuts_within_limit(D.cut_table(scored, BINS, ["model"]), limit, ["model"])
    columns = ["acceptance_rate", "chargeback_rate", "amount_lossed", "amount_saved"]
    return (
        size.join(M.ranking_metrics(scored, ["model"]), "model")
        .join(chosen, "model", "left")
        .select("model", "transactions", "frauds", "roc_auc", "average_precision", "cut", *columns)
    )


def model_promotion_report(
    spark: SparkSession, data_dir: str, model_name: str = DEFAULT_MODEL, limit: float = CHARGEBACK_LIMIT
) -> DataFrame:
    """The deployed model and a newly trained one, over the test transactions that the deployed one scored."""
    data = ModelData(spark, data_dir)
    deployed = D.latest_scores(score_log(spark, data_dir), model_name).select("txn_id", F.col("score").alias("deployed"))
    test = data.build.test().filter(F.col("Class").isNotNull()).join(deployed.filter("deployed IS NOT NULL"), "txn_id")
    both = score(final_model(data), test, ["Class", "Amount", "deployed"])
    pairs = F.array(*[F.struct(F.lit(m).alias("model"), F.col(c).alias("score")) for m, c in (("deployed", "deployed"), ("new", "score"))])
    scored = materialize(both.select("Class", "Amount", F.inline(pairs)), f"{data.work}/promotion")
    return compare_models(scored, limit)


def backtest(scored: DataFrame, limit: float = CHARGEBACK_LIMIT) -> DataFrame:
    """What each week's transactions would have cost at the cut chosen from all earlier weeks.

    ``scored`` has (model_name, week, score, Class, Amount).  Each score is
    read once, into its week's histogram; earlier weeks are sums of those."""
    by = ["model_name", "week"]
    weeks = materialize(D.score_histogram(scored, BINS, by), f"{scratch_dir(scored.sparkSession, 'backtest')}/weeks")
    size = weeks.groupBy(*by).agg(F.sum("_n").alias("transactions"))
    grid = size.select(*by, F.explode(F.sequence(F.lit(-1).cast("long"), F.lit(BINS).cast("long"))).alias("_i"))
    earlier = Window.partitionBy("model_name", "_i").orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    counts = D.HISTOGRAM_COLUMNS
    so_far = grid.join(weeks, [*by, "_i"], "left").fillna(0, counts).select(*by, "_i", *[F.sum(c).over(earlier).alias(c) for c in counts])
    # The first week has nothing before it.
    cuts = D.cuts_within_limit(D.cut_table_of(so_far.filter("_n IS NOT NULL"), BINS, by), limit, by).select(*by, "cut")
    outcome = D.cut_table_of(weeks, BINS, by).select(*by, "cut", *OUTCOME_COLUMNS)
    return size.join(cuts, by, "left").join(outcome, [*by, "cut"], "left").select(*by, "transactions", "cut", *OUTCOME_COLUMNS)


def threshold_backtest(spark: SparkSession, data_dir: str, limit: float = CHARGEBACK_LIMIT) -> DataFrame:
    """Each deployed model's threshold, chosen anew every week and tested on that week."""
    week = F.to_date(F.date_trunc("week", "scored_at")).alias("week")
    scores = D.first_scores(score_log(spark, data_dir)).select("model_name", "txn_id", week, "score")
    return backtest(scores.join(D.transaction_facts(transactions(spark, data_dir)), "txn_id", "left"), limit)


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability of fraud at each score of each deployed model, from its labelled transactions."""
    labelled = materialize(M.labelled(population(spark, data_dir)), f"{scratch_dir(spark, 'calibration')}/labelled")
    return calibrated_scores(labelled)
