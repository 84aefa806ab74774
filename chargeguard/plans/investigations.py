"""Reports for fraud investigators.

* ``compromised_merchant_search``: merchants where card data may have been stolen.
* ``fraud_detection_delay``: what got through on each card before a model first rejected a fraud.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargeguard.operators.decisions import first_scores
from chargeguard.operators.history import CARD, MERCHANT
from chargeguard.plans.build import distinct_transactions
from chargeguard.plans.features import DISTINCT_TRANSACTIONS_SQL
from chargeguard.plans.scores import score_log


def compromised_merchants(transactions: DataFrame) -> DataFrame:
    """Merchants by how many more cards than expected visited them before their first fraud.

    A card with a fraud counts where it was before that fraud, another card
    wherever it was, and each once a merchant.  What is expected follows from
    the share of cards with a fraud over all merchants."""
    known = transactions.filter(F.col(CARD).isNotNull() & F.col(MERCHANT).isNotNull())
    # A card's busiest merchant is one row from here on.
    visits = known.groupBy(CARD, MERCHANT).agg(
        F.min("timestamp").alias("first_visit"), F.min(F.when(F.col("Class") == 1, F.col("timestamp"))).alias("fraud_here")
    )
    first_fraud = F.min("fraud_here").over(Window.partitionBy(CARD))
    counted = visits.withColumn("first_fraud", first_fraud).filter("first_fraud IS NULL OR first_visit < first_fraud")
    cards = counted.groupBy(MERCHANT).agg(
        F.count("first_fraud").alias("compromised_cards"), F.count_if(F.col("first_fraud").isNull()).alias("clean_cards")
    )
    totals = cards.agg(F.sum("compromised_cards").alias("e"), F.sum(F.col("compromised_cards") + F.col("clean_cards")).alias("n"))
    expected = (F.col("compromised_cards") + F.col("clean_cards")) * F.col("e") / F.col("n")
    return cards.join(F.broadcast(totals)).select(
        MERCHANT, "compromised_cards", "clean_cards", expected.alias("expected"), (F.col("compromised_cards") - expected).alias("excess")
    )


def compromised_merchant_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchants that unusually many cards visited before their first fraud; the higher the excess, the more suspicious."""
    return compromised_merchants(distinct_transactions(spark, data_dir))


def detection_delay(scored: DataFrame, cut: float = 0.5) -> DataFrame:
    """Per model and card: its frauds, those missed before the first rejected one, and their amounts.

    ``scored`` has (model_name, txn_id, score) and the transaction's columns."""
    by = ["model_name", CARD]
    frauds = scored.filter((F.col("Class") == 1) & F.col(CARD).isNotNull())
    place = F.struct("timestamp", "txn_id")
    # The first rejected fraud is found first, so no card's frauds need sorting.
    caught = frauds.groupBy(*by).agg(F.min(F.when(F.col("score") > cut, place)).alias("caught"))
    missed = F.col("caught").isNull() | (place < F.col("caught"))
    return frauds.join(caught, by).groupBy(*by).agg(
        F.count("*").alias("frauds"),
        F.count_if(missed).alias("missed"),
        F.coalesce(F.sum(F.when(missed, F.col("Amount"))), F.lit(0.0)).alias("amount_missed"),
        F.min("timestamp").alias("first_fraud"),
        F.first("caught.timestamp").alias("detected"),
    )


def fraud_detection_delay(spark: SparkSession, data_dir: str, cut: float = 0.5) -> DataFrame:
    """How much fraud each deployed model let through on each card before it first rejected one."""
    scores = first_scores(score_log(spark, data_dir)).select("model_name", "txn_id", "score")
    return detection_delay(scores.join(distinct_transactions(spark, data_dir), "txn_id"), cut)


# ---------------------------------------------------------------------------
# The same results stated in SQL (DuckDB dialect).

COMPROMISED_MERCHANT_SEARCH_SQL = f"""
WITH t AS (SELECT * FROM ({DISTINCT_TRANSACTIONS_SQL}) WHERE credit_card_number IS NOT NULL AND merchant IS NOT NULL),
f AS (SELECT credit_card_number, min("timestamp") AS fraud FROM t WHERE Class = 1 GROUP BY 1),
c AS (SELECT DISTINCT merchant, credit_card_number, fraud IS NOT NULL AS bad FROM t LEFT JOIN f USING (credit_card_number)
      WHERE fraud IS NULL OR "timestamp" < fraud),
m AS (SELECT merchant, count(*) FILTER (WHERE bad) AS compromised_cards, count(*) FILTER (WHERE NOT bad) AS clean_cards
      FROM c GROUP BY merchant),
x AS (SELECT *, (compromised_cards + clean_cards) * (SELECT sum(compromised_cards) / sum(compromised_cards + clean_cards) FROM m)
        AS expected FROM m)
SELECT *, compromised_cards - expected AS excess FROM x
"""

FRAUD_DETECTION_DELAY_SQL = f"""
WITH s AS (SELECT model_name, txn_id, CASE WHEN isnan(score) THEN NULL ELSE score END AS s, scored_at FROM score_log),
l AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY model_name, txn_id ORDER BY scored_at, s DESC NULLS LAST) = 1),
f AS (SELECT model_name, credit_card_number, "timestamp" AS t, Amount, s > 0.5 AS rejected,
        coalesce(bool_or(s > 0.5) OVER (PARTITION BY model_name, credit_card_number ORDER BY "timestamp", txn_id
          ROWS UNBOUNDED PRECEDING), false) AS found
      FROM l JOIN ({DISTINCT_TRANSACTIONS_SQL}) USING (txn_id) WHERE Class = 1 AND credit_card_number IS NOT NULL)
SELECT model_name, credit_card_number, count(*) AS frauds, count(*) FILTER (WHERE NOT found) AS missed,
  coalesce(sum(Amount) FILTER (WHERE NOT found), 0.0) AS amount_missed, min(t) AS first_fraud,
  min(t) FILTER (WHERE rejected) AS detected
FROM f GROUP BY model_name, credit_card_number
"""
