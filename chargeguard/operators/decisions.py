"""Accept/reject decisions on model scores and the cut table.

A transaction is accepted at cut ``c`` when ``score <= c`` and rejected when
``score > c``; a missing score is neither but stays in the population.  The
cut table reports, for cuts ``i * (1.0 / bins)`` (i = bins-1 .. 0), the
acceptance rate, fraud counts and rates on each side, the chargeback rate and
the money lost (accepted frauds) and saved (rejected frauds).

Instead of filtering the population once per cut, each row is assigned the
first cut that accepts it; one aggregation per (model, first cut) and a
running sum over at most ``bins`` rows per model give every cut at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargeguard.sources.transactions import nan_to_null

CUT_COLUMNS = [
    "cut",
    "acceptance_rate",
    "number_of_fraud_accepted",
    "number_of_fraud_rejected",
    "accepted_fraud_rate",
    "rejected_fraud_rate",
    "chargeback_rate",
    "amount_lossed",
    "amount_saved",
]


def latest_scores(score_log: DataFrame, model_name: str | None = None) -> DataFrame:
    """(model_name, txn_id, score): per model and txn_id the row with the
    latest ``scored_at``; ties go to the highest score, NULL lowest.  NaN is
    NULL.  The log is hash-partitioned by txn_id so that the later join with
    the transactions reuses the partitioning."""
    log = score_log if model_name is None else score_log.filter(F.col("model_name") == model_name)
    clean = nan_to_null("score")
    key = F.struct(
        F.col("scored_at").alias("t"),
        F.coalesce(clean, F.lit(float("-inf"))).alias("r"),
        clean.alias("s"),
    )
    latest = (
        log.repartition("txn_id")
        .groupBy("model_name", "txn_id")
        .agg(F.max(key).alias("_k"))
        .select("model_name", "txn_id", F.col("_k")["s"].alias("score"))
    )
    return latest


def first_scores(score_log: DataFrame) -> DataFrame:
    """(model_name, txn_id, scored_at, score): per model and txn_id the row with
    the earliest ``scored_at``, the one that decided; ties as in :func:`latest_scores`."""
    clean = nan_to_null("score")
    key = F.struct("scored_at", (-F.coalesce(clean, F.lit(float("-inf")))).alias("r"), clean.alias("score"))
    first = score_log.groupBy("model_name", "txn_id").agg(F.min(key).alias("_first"))
    return first.select("model_name", "txn_id", "_first.scored_at", "_first.score")


def transaction_facts(transactions: DataFrame) -> DataFrame:
    """(txn_id, Class, Amount), one copy per txn_id."""
    return transactions.select("txn_id", "Class", "Amount").dropDuplicates(["txn_id"])


def scored_population(
    score_log: DataFrame, transactions: DataFrame, model_name: str | None = None
) -> DataFrame:
    """Latest score per (model, txn_id) with the transaction's Class and
    Amount (NULL when the txn_id is unknown)."""
    return latest_scores(score_log, model_name).join(
        transaction_facts(transactions), "txn_id", "left"
    )


def first_accepting_cut(score: Column, bins: int) -> Column:
    """Smallest i in [0, bins) with ``score <= i * (1.0 / bins)``; ``bins`` if
    no cut accepts the score; -1 for a NULL score.  The edges are compared as
    doubles exactly as they are reported."""
    step = 1.0 / bins
    cand = F.least(F.greatest(F.ceil(score / F.lit(step)), F.lit(0)), F.lit(bins)).cast("long")
    down = F.when((cand > 0) & ((cand - 1) * F.lit(step) >= score), cand - 1).otherwise(cand)
    up = F.when((down < bins) & (down * F.lit(step) < score), down + 1).otherwise(down)
    return F.when(score.isNull(), F.lit(-1).cast("long")).otherwise(up)


def score_histogram(population: DataFrame, bins: int = 20, by: list[str] | None = None) -> DataFrame:
    """Counts and amounts of ``population`` (score, Class, Amount[, by...]) per
    first accepting cut, ``_i``.  Histograms of parts add up to that of the whole."""
    by = list(by or [])
    fraud = F.col("Class") == 1
    return (
        population.withColumn("_i", first_accepting_cut(F.col("score"), bins))
        .groupBy(*by, "_i")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.count(F.when(fraud, 1)).alias("_f"),
            F.count("Class").alias("_k"),
            F.coalesce(F.sum("Class"), F.lit(0)).alias("_c"),
            F.coalesce(F.sum(F.when(fraud, F.col("Amount"))), F.lit(0.0)).alias("_amt"),
        )
    )


#: What a histogram counts.
HISTOGRAM_COLUMNS = ["_n", "_f", "_k", "_c", "_amt"]


def cut_table(population: DataFrame, bins: int = 20, by: list[str] | None = None) -> DataFrame:
    """The cut table of ``population`` (score, Class, Amount[, by...]), one row
    per (by..., cut), cuts descending."""
    return cut_table_of(score_histogram(population, bins, by), bins, by)


def cut_table_of(agg: DataFrame, bins: int = 20, by: list[str] | None = None) -> DataFrame:
    """The cut table of the population behind a score histogram."""
    by = list(by or [])
    scored = F.col("_i") >= 0
    totals = agg.groupBy(*by).agg(
        F.sum("_n").alias("_pop"),
        F.sum(F.when(scored, F.col("_n")).otherwise(0)).alias("_scored"),
        F.sum(F.when(scored, F.col("_f")).otherwise(0)).alias("_scored_f"),
        F.sum(F.when(scored, F.col("_amt")).otherwise(0.0)).alias("_scored_amt"),
    )
    grid = totals.select("*", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("_i"))
    grid = grid.withColumn("_i", F.col("_i").cast("long"))
    per_cut = grid.join(agg.filter(F.col("_i") >= 0), [*by, "_i"], "left")
    w = (Window.partitionBy(*by) if by else Window.partitionBy(F.lit(1))).orderBy("_i").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    acc = per_cut.select(
        *by,
        "_i",
        "_pop",
        "_scored",
        "_scored_f",
        "_scored_amt",
        F.sum(F.coalesce("_n", F.lit(0))).over(w).alias("an"),
        F.sum(F.coalesce("_f", F.lit(0))).over(w).alias("af"),
        F.sum(F.coalesce("_k", F.lit(0))).over(w).alias("ak"),
        F.sum(F.coalesce("_c", F.lit(0))).over(w).alias("ac"),
        F.sum(F.coalesce("_amt", F.lit(0.0))).over(w).alias("aa"),
    )
    rn = F.col("_scored") - F.col("an")
    rf = F.col("_scored_f") - F.col("af")
    return acc.select(
        *by,
        (F.col("_i") * F.lit(1.0 / bins)).alias("cut"),
        (F.lit(100.0) * F.col("an") / F.col("_pop")).alias("acceptance_rate"),
        F.col("af").cast("long").alias("number_of_fraud_accepted"),
        rf.cast("long").alias("number_of_fraud_rejected"),
        F.when(F.col("an") > 0, F.lit(100.0) * F.col("af") / F.col("an"))
        .otherwise(0.0)
        .alias("accepted_fraud_rate"),
        F.when(rn > 0, F.lit(100.0) * rf / rn).otherwise(0.0).alias("rejected_fraud_rate"),
        F.when(F.col("ak") > 0, F.col("ac") / F.col("ak")).alias("chargeback_rate"),
        F.col("aa").alias("amount_lossed"),
        # Two sums of the same amounts can differ in the last bits.
        F.when(rf > 0, F.col("_scored_amt") - F.col("aa")).otherwise(0.0).alias("amount_saved"),
    )


def accept_reject(latest: DataFrame, cut: float) -> DataFrame:
    """(txn_id, score, decision): 'accept' if score <= cut, 'reject' if
    above, NULL for a missing score."""
    s = F.col("score")
    return latest.select(
        "txn_id",
        "score",
        F.when(s <= F.lit(cut), "accept").when(s > F.lit(cut), "reject").alias("decision"),
    )


def _chosen_order(rate: str) -> list[Column]:
    return [F.col(rate).desc(), F.col("cut").desc()]


def operating_threshold(table: DataFrame, fraud_limit: float = 0.012) -> DataFrame:
    """The cut with the highest accepted_fraud_rate among those at or above
    ``fraud_limit`` (a percent compared with the limit as given); ties go to
    the higher cut; empty if none qualifies."""
    kept = table.filter(F.col("accepted_fraud_rate") >= F.lit(fraud_limit))
    return kept.orderBy(*_chosen_order("accepted_fraud_rate")).limit(1)


def operating_threshold_within_limit(table: DataFrame, limit: float = 0.012) -> DataFrame:
    """The cut with the highest acceptance_rate whose chargeback_rate is
    known and at most ``limit``; ties go to the higher cut."""
    kept = table.filter(F.col("chargeback_rate").isNotNull() & (F.col("chargeback_rate") <= limit))
    return kept.orderBy(*_chosen_order("acceptance_rate")).limit(1)


def cuts_within_limit(table: DataFrame, limit: float, by: list[str]) -> DataFrame:
    """:func:`operating_threshold_within_limit` of each group; groups without such a cut are left out."""
    kept = table.filter(F.col("chargeback_rate") <= limit)
    best = Window.partitionBy(*by).orderBy(*_chosen_order("acceptance_rate"))
    return kept.withColumn("_rank", F.row_number().over(best)).filter("_rank = 1").drop("_rank")


def mark_chosen(table: DataFrame, fraud_limit: float = 0.012, by: list[str] | None = None) -> DataFrame:
    """Add ``chosen``: true on the operating-threshold row of each group."""
    by = list(by or [])
    ok = F.col("accepted_fraud_rate") >= F.lit(fraud_limit)
    w = (Window.partitionBy(*by) if by else Window.partitionBy(F.lit(1))).orderBy(
        ok.desc(), *_chosen_order("accepted_fraud_rate")
    )
    return table.withColumn("chosen", ok & (F.row_number().over(w) == 1))
