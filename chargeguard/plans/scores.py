"""Jobs over the score log: cut tables, thresholds, decisions and metrics.

Each model's population is its latest score per transaction (ties to the
highest score, NULL lowest, NaN as NULL) with Class and Amount from the
transaction table, one copy per txn_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeguard.operators import decisions as D
from chargeguard.operators import metrics as M
from chargeguard.plans.features import transactions
from chargeguard.session import table_path
from chargeguard.sources.transactions import nan_to_null

DEFAULT_MODEL = "gbt_2026q1"
THRESHOLD_COLUMNS = [
    "cut",
    "acceptance_rate",
    "accepted_fraud_rate",
    "chargeback_rate",
    "amount_lossed",
    "amount_saved",
]


def score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "score_log"))


def population(spark: SparkSession, data_dir: str, model_name: str | None = None) -> DataFrame:
    return D.scored_population(score_log(spark, data_dir), transactions(spark, data_dir), model_name)


def cut_table(spark: SparkSession, data_dir: str, model_name: str = DEFAULT_MODEL, bins: int = 20) -> DataFrame:
    """The accept/reject table of one model at ``bins`` cuts."""
    return D.cut_table(population(spark, data_dir, model_name), bins)


def cut_tables_by_model(spark: SparkSession, data_dir: str, bins: int = 100) -> DataFrame:
    """The 100-cut table of every model, side by side."""
    return D.cut_table(population(spark, data_dir), bins, by=["model_name"])


def accept_reject_decision(
    spark: SparkSession, data_dir: str, model_name: str = DEFAULT_MODEL, cut: float = 0.25
) -> DataFrame:
    return D.accept_reject(D.latest_scores(score_log(spark, data_dir), model_name), cut)


def operating_threshold(
    spark: SparkSession, data_dir: str, model_name: str = DEFAULT_MODEL, fraud_limit: float = 0.012
) -> DataFrame:
    table = D.cut_table(population(spark, data_dir, model_name), 100)
    return D.operating_threshold(table, fraud_limit).select(*THRESHOLD_COLUMNS)


def operating_threshold_within_limit(
    spark: SparkSession, data_dir: str, model_name: str = DEFAULT_MODEL, limit: float = 0.012
) -> DataFrame:
    table = D.cut_table(population(spark, data_dir, model_name), 100)
    return D.operating_threshold_within_limit(table, limit).select(*THRESHOLD_COLUMNS)


def business_threshold_report(
    spark: SparkSession, data_dir: str, model_name: str = DEFAULT_MODEL, fraud_limit: float = 0.012
) -> DataFrame:
    """The 100-cut table of one model with the operating threshold marked."""
    table = D.cut_table(population(spark, data_dir, model_name), 100)
    return D.mark_chosen(table, fraud_limit)


def _labelled(spark: SparkSession, data_dir: str, model_name: str | None = None) -> DataFrame:
    return M.labelled(population(spark, data_dir, model_name))


def confusion_matrix(
    spark: SparkSession, data_dir: str, model_name: str = DEFAULT_MODEL, threshold: float = 0.5
) -> DataFrame:
    return M.confusion_matrix(_labelled(spark, data_dir, model_name), threshold)


def class_report(
    spark: SparkSession, data_dir: str, model_name: str = DEFAULT_MODEL, threshold: float = 0.5
) -> DataFrame:
    return M.class_report(_labelled(spark, data_dir, model_name), threshold)


def precision_recall_at_threshold(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Precision and recall of the fraud class per model in the log; a model
    without scored, labelled rows gets 0 for both."""
    pr = M.precision_recall(_labelled(spark, data_dir), threshold, by=["model_name"])
    return _all_models(spark, data_dir).join(pr, "model_name", "left").select(
        "model_name",
        F.coalesce("precision", F.lit(0.0)).alias("precision"),
        F.coalesce("recall", F.lit(0.0)).alias("recall"),
    )


def _ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.ranking_metrics(_labelled(spark, data_dir), ["model_name"])


def _all_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_log(spark, data_dir).select("model_name").distinct()


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC of each model in the log (NULL if a class is absent)."""
    r = _ranking(spark, data_dir)
    return _all_models(spark, data_dir).join(r, "model_name", "left").select("model_name", "roc_auc")


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    r = _ranking(spark, data_dir)
    return _all_models(spark, data_dir).join(r, "model_name", "left").select(
        "model_name", "average_precision"
    )


def roc_curve(spark: SparkSession, data_dir: str, model_name: str = DEFAULT_MODEL) -> DataFrame:
    return M.roc_curve(_labelled(spark, data_dir, model_name)).drop("model_name")


def pr_curve(spark: SparkSession, data_dir: str, model_name: str = DEFAULT_MODEL) -> DataFrame:
    return M.pr_curve(_labelled(spark, data_dir, model_name)).drop("model_name")


def model_ranking(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """(model_name, metric, value, rank): models ranked per metric, best 1,
    ties share the smallest rank, NULL last."""
    from pyspark.sql import Window

    pop = _labelled(spark, data_dir)
    models = _all_models(spark, data_dir)
    ranked = M.ranking_metrics(pop, ["model_name"])
    pr = M.precision_recall(pop, threshold, by=["model_name"])
    wide = models.join(ranked, "model_name", "left").join(pr, "model_name", "left")
    long = wide.select(
        "model_name",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                    for m in ("roc_auc", "average_precision", "precision", "recall")
                ]
            )
        ).alias("m"),
    ).select("model_name", "m.metric", "m.value")
    w = Window.partitionBy("metric").orderBy(F.col("value").desc_nulls_last())
    return long.withColumn("rank", F.rank().over(w).cast("int"))


def score_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: log rows, distinct txn_ids, txn_ids unknown to the
    transaction table, duplicate rows and missing scores."""
    log = score_log(spark, data_dir)
    known = transactions(spark, data_dir).select("txn_id").distinct()
    # NaN-safe equality of full rows: compare a NaN marker alongside the score.
    dup_key = [
        "txn_id",
        "model_name",
        "scored_at",
        F.isnan("score").alias("_nan"),
        nan_to_null("score").alias("_score"),
    ]
    dups = (
        log.select(*dup_key)
        .groupBy("txn_id", "model_name", "scored_at", "_nan", "_score")
        .agg(F.count(F.lit(1)).alias("_c"))
        .groupBy("model_name")
        .agg(F.sum(F.col("_c") - 1).alias("duplicate_rows"))
    )
    ids = log.select("model_name", "txn_id").distinct()
    unknown = (
        ids.join(known, "txn_id", "left_anti").groupBy("model_name").agg(F.count(F.lit(1)).alias("unknown_txns"))
    )
    base = log.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("log_rows"),
        F.count_distinct("txn_id").alias("scored_txns"),
        F.count(F.when(F.col("score").isNull() | F.isnan("score"), 1)).alias("null_scores"),
    )
    return (
        base.join(unknown, "model_name", "left")
        .join(dups, "model_name", "left")
        .select(
            "model_name",
            "log_rows",
            "scored_txns",
            F.coalesce("unknown_txns", F.lit(0)).cast("long").alias("unknown_txns"),
            F.coalesce("duplicate_rows", F.lit(0)).cast("long").alias("duplicate_rows"),
            "null_scores",
        )
    )


# ---------------------------------------------------------------------------
# The same results stated in SQL (DuckDB dialect).


def population_sql(model_name: str | None = None) -> str:
    where = f"WHERE model_name = '{model_name}'" if model_name else ""
    return f"""
SELECT l.model_name, l.txn_id, l.score, tx.Class, tx.Amount
FROM (
  SELECT model_name, txn_id, s AS score FROM (
    SELECT model_name, txn_id, CASE WHEN isnan(score) THEN NULL ELSE score END AS s,
      row_number() OVER (PARTITION BY model_name, txn_id ORDER BY scored_at DESC, s DESC NULLS LAST) AS rn
    FROM score_log {where}
  ) WHERE rn = 1
) l
LEFT JOIN (
  SELECT DISTINCT ON (txn_id) txn_id, Class, CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS Amount
  FROM card_transactions
) tx USING (txn_id)
"""


def cut_table_sql(model_name: str | None, bins: int) -> str:
    """Cut table straight from its definition: every cut filters the
    population again."""
    key = "p.model_name, " if model_name is None else ""
    return f"""
WITH pop AS ({population_sql(model_name)}),
n AS (SELECT model_name, count(*) AS total FROM pop GROUP BY model_name),
cuts AS (SELECT i * (CAST(1 AS DOUBLE) / {bins}) AS cut FROM range(0, {bins}) t(i)),
s AS (
  SELECT {key} c.cut, any_value(n.total) AS total,
    count(*) FILTER (WHERE p.score <= c.cut) AS acc,
    count(*) FILTER (WHERE p.score > c.cut) AS rej,
    count(*) FILTER (WHERE p.score <= c.cut AND p.Class = 1) AS acc_f,
    count(*) FILTER (WHERE p.score > c.cut AND p.Class = 1) AS rej_f,
    avg(p.Class) FILTER (WHERE p.score <= c.cut) AS cb,
    coalesce(sum(p.Amount) FILTER (WHERE p.score <= c.cut AND p.Class = 1), 0) AS lossed,
    coalesce(sum(p.Amount) FILTER (WHERE p.score > c.cut AND p.Class = 1), 0) AS saved
  FROM cuts c, pop p JOIN n ON p.model_name = n.model_name
  GROUP BY {key} c.cut
)
SELECT {"model_name, " if model_name is None else ""}cut,
  CAST(100 AS DOUBLE) * acc / total AS acceptance_rate,
  CAST(acc_f AS BIGINT) AS number_of_fraud_accepted,
  CAST(rej_f AS BIGINT) AS number_of_fraud_rejected,
  CASE WHEN acc > 0 THEN CAST(100 AS DOUBLE) * acc_f / acc ELSE 0.0 END AS accepted_fraud_rate,
  CASE WHEN rej > 0 THEN CAST(100 AS DOUBLE) * rej_f / rej ELSE 0.0 END AS rejected_fraud_rate,
  CAST(cb AS DOUBLE) AS chargeback_rate,
  CAST(lossed AS DOUBLE) AS amount_lossed,
  CAST(saved AS DOUBLE) AS amount_saved
FROM s
"""


CUT_TABLE_SQL = cut_table_sql(DEFAULT_MODEL, 20)
CUT_TABLES_BY_MODEL_SQL = cut_table_sql(None, 100)

ACCEPT_REJECT_DECISION_SQL = f"""
SELECT txn_id, score,
  CASE WHEN score <= 0.25 THEN 'accept' WHEN score > 0.25 THEN 'reject' END AS decision
FROM ({population_sql(DEFAULT_MODEL)})
"""

OPERATING_THRESHOLD_SQL = f"""
SELECT {", ".join(THRESHOLD_COLUMNS)} FROM ({cut_table_sql(DEFAULT_MODEL, 100)})
WHERE accepted_fraud_rate >= 0.012
ORDER BY accepted_fraud_rate DESC, cut DESC LIMIT 1
"""

OPERATING_THRESHOLD_WITHIN_LIMIT_SQL = f"""
SELECT {", ".join(THRESHOLD_COLUMNS)} FROM ({cut_table_sql(DEFAULT_MODEL, 100)})
WHERE chargeback_rate IS NOT NULL AND chargeback_rate <= 0.012
ORDER BY acceptance_rate DESC, cut DESC LIMIT 1
"""

BUSINESS_THRESHOLD_REPORT_SQL = f"""
WITH t AS ({cut_table_sql(DEFAULT_MODEL, 100)}),
best AS (SELECT cut FROM t WHERE accepted_fraud_rate >= 0.012
         ORDER BY accepted_fraud_rate DESC, cut DESC LIMIT 1)
SELECT t.*, coalesce(t.cut = (SELECT cut FROM best), false) AS chosen FROM t
"""

_LABELLED_SQL = f"""
SELECT * FROM ({population_sql()}) WHERE score IS NOT NULL AND Class IS NOT NULL
"""

CONFUSION_MATRIX_SQL = f"""
WITH p AS (SELECT Class, CASE WHEN score > 0.5 THEN 1 ELSE 0 END AS prediction
           FROM ({_LABELLED_SQL}) WHERE model_name = '{DEFAULT_MODEL}'),
cells AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) v(Class, prediction))
SELECT c.Class, c.prediction,
  CAST((SELECT count(*) FROM p WHERE p.Class = c.Class AND p.prediction = c.prediction) AS BIGINT) AS rows
FROM cells c
"""

CLASS_REPORT_SQL = f"""
WITH p AS (SELECT Class, CASE WHEN score > 0.5 THEN 1 ELSE 0 END AS prediction
           FROM ({_LABELLED_SQL}) WHERE model_name = '{DEFAULT_MODEL}'),
c AS (SELECT v.k AS class,
        count(*) FILTER (WHERE p.prediction = v.k AND p.Class = v.k) AS tp,
        count(*) FILTER (WHERE p.prediction = v.k) AS pred,
        count(*) FILTER (WHERE p.Class = v.k) AS support
      FROM (VALUES (0), (1)) v(k) LEFT JOIN p ON true GROUP BY v.k),
r AS (SELECT class, support,
        CASE WHEN pred > 0 THEN tp / pred ELSE 0 END AS precision,
        CASE WHEN support > 0 THEN tp / support ELSE 0 END AS recall FROM c)
SELECT CAST(class AS INTEGER) AS class, CAST(precision AS DOUBLE) AS precision, CAST(recall AS DOUBLE) AS recall,
  CAST(CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS DOUBLE) AS f1,
  CAST(support AS BIGINT) AS support
FROM r
"""

_PR_SQL = f"""
SELECT m.model_name,
  CASE WHEN count(*) FILTER (WHERE score > 0.5) > 0 THEN
    count(*) FILTER (WHERE score > 0.5 AND Class = 1) / count(*) FILTER (WHERE score > 0.5) ELSE 0 END AS precision,
  CASE WHEN count(*) FILTER (WHERE Class = 1) > 0 THEN
    count(*) FILTER (WHERE score > 0.5 AND Class = 1) / count(*) FILTER (WHERE Class = 1) ELSE 0 END AS recall
FROM (SELECT DISTINCT model_name FROM score_log) m LEFT JOIN ({_LABELLED_SQL}) p USING (model_name)
GROUP BY m.model_name
"""

PRECISION_RECALL_AT_THRESHOLD_SQL = f"""
SELECT model_name, CAST(precision AS DOUBLE) AS precision, CAST(recall AS DOUBLE) AS recall FROM ({_PR_SQL})
"""

# AUC as the probability that a fraud outscores a legitimate row (ties 1/2);
# AP from its step-wise definition over distinct scores.
_RANK_SQL = f"""
WITH p AS ({_LABELLED_SQL}),
pairs AS (
  SELECT model_name,
    sum(CASE WHEN f.score > l.score THEN 1.0 WHEN f.score = l.score THEN 0.5 ELSE 0 END) AS wins,
    count(*) AS n
  FROM (SELECT model_name, score FROM p WHERE Class = 1) f
  JOIN (SELECT model_name, score FROM p WHERE Class <> 1) l USING (model_name)
  GROUP BY model_name
),
d AS (SELECT model_name, score, count(*) FILTER (WHERE Class = 1) AS pos, count(*) AS cnt
      FROM p GROUP BY model_name, score),
c AS (SELECT model_name, score, pos,
        sum(pos) OVER (PARTITION BY model_name ORDER BY score DESC) AS tp,
        sum(cnt) OVER (PARTITION BY model_name ORDER BY score DESC) AS k,
        sum(pos) OVER (PARTITION BY model_name) AS total_pos FROM d),
ap AS (SELECT model_name, CASE WHEN max(total_pos) > 0 THEN sum(pos / total_pos * tp / k) END AS ap
       FROM c GROUP BY model_name)
SELECT m.model_name, CAST(pairs.wins / pairs.n AS DOUBLE) AS roc_auc, CAST(ap.ap AS DOUBLE) AS average_precision
FROM (SELECT DISTINCT model_name FROM score_log) m
LEFT JOIN pairs USING (model_name) LEFT JOIN ap USING (model_name)
"""

ROC_AUC_SQL = f"SELECT model_name, roc_auc FROM ({_RANK_SQL})"
AVERAGE_PRECISION_SQL = f"SELECT model_name, average_precision FROM ({_RANK_SQL})"

ROC_CURVE_SQL = f"""
WITH p AS (SELECT * FROM ({_LABELLED_SQL}) WHERE model_name = '{DEFAULT_MODEL}'),
t AS (SELECT count(*) FILTER (WHERE Class = 1) AS P, count(*) FILTER (WHERE Class <> 1) AS N FROM p)
SELECT s.score AS threshold,
  CASE WHEN N > 0 THEN (SELECT count(*) FROM p WHERE Class <> 1 AND score >= s.score) / N END AS fpr,
  CASE WHEN P > 0 THEN (SELECT count(*) FROM p WHERE Class = 1 AND score >= s.score) / P END AS tpr
FROM (SELECT DISTINCT score FROM p) s, t
"""

PR_CURVE_SQL = f"""
WITH p AS (SELECT * FROM ({_LABELLED_SQL}) WHERE model_name = '{DEFAULT_MODEL}'),
t AS (SELECT count(*) FILTER (WHERE Class = 1) AS P FROM p)
SELECT s.score AS threshold,
  (SELECT count(*) FROM p WHERE Class = 1 AND score >= s.score) / (SELECT count(*) FROM p WHERE score >= s.score)
    AS precision,
  CASE WHEN P > 0 THEN (SELECT count(*) FROM p WHERE Class = 1 AND score >= s.score) / P END AS recall
FROM (SELECT DISTINCT score FROM p) s, t
"""

MODEL_RANKING_SQL = f"""
WITH v AS (
  SELECT r.model_name, 'roc_auc' AS metric, r.roc_auc AS value FROM ({_RANK_SQL}) r
  UNION ALL SELECT r.model_name, 'average_precision', r.average_precision FROM ({_RANK_SQL}) r
  UNION ALL SELECT q.model_name, 'precision', q.precision FROM ({PRECISION_RECALL_AT_THRESHOLD_SQL}) q
  UNION ALL SELECT q.model_name, 'recall', q.recall FROM ({PRECISION_RECALL_AT_THRESHOLD_SQL}) q
)
SELECT model_name, metric, value,
  CAST(rank() OVER (PARTITION BY metric ORDER BY value DESC NULLS LAST) AS INTEGER) AS rank
FROM v
"""

SCORE_JOIN_COVERAGE_SQL = """
WITH k AS (SELECT DISTINCT txn_id FROM card_transactions),
d AS (SELECT model_name, sum(c - 1) AS dup FROM (
        SELECT model_name, txn_id, scored_at, isnan(score) AS nn,
          CASE WHEN isnan(score) THEN NULL ELSE score END AS s, count(*) AS c
        FROM score_log GROUP BY ALL) GROUP BY model_name),
u AS (SELECT model_name, count(*) AS unknown FROM (SELECT DISTINCT model_name, txn_id FROM score_log) x
      WHERE txn_id NOT IN (SELECT txn_id FROM k) GROUP BY model_name)
SELECT l.model_name, count(*) AS log_rows, count(DISTINCT l.txn_id) AS scored_txns,
  CAST(coalesce(any_value(u.unknown), 0) AS BIGINT) AS unknown_txns,
  CAST(coalesce(any_value(d.dup), 0) AS BIGINT) AS duplicate_rows,
  count(*) FILTER (WHERE l.score IS NULL OR isnan(l.score)) AS null_scores
FROM score_log l LEFT JOIN u USING (model_name) LEFT JOIN d USING (model_name)
GROUP BY l.model_name
"""
