"""Data-quality checks on the raw transaction feed.

Replays, missing and out-of-range values, and late rows (a row whose event
time is before an event already seen for the card in feed order) are counted
over all stored rows.  Late rows need the running maximum of the card's
earlier timestamps; it is computed per (card, chunk) like the history
features, with the maximum of earlier chunks carried in from a small table,
so a fleet card's history is not ranked in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargeguard.operators.history import CARD, DEFAULT_CHUNK_ROWS, ORDER, chunk_by_card
from chargeguard.sources.transactions import TRANSACTION_COLUMNS

CHECKS = [
    "null_card",
    "null_merchant",
    "null_amount",
    "nan_amount",
    "negative_amount",
    "null_coordinate",
    "bad_coordinate",
    "null_class",
    "bad_class",
    "replayed_row",
    "late_row",
]


def replay_report(raw: DataFrame) -> DataFrame:
    """(txn_id, copies, identical) for txn_ids stored more than once.

    Copies are identical when the least and greatest full row agree under
    null-safe equality (Spark's ordering treats NaN as equal to NaN)."""
    row = F.struct(*[F.col(c) for c in TRANSACTION_COLUMNS])
    return (
        raw.groupBy(ORDER)
        .agg(F.count(F.lit(1)).alias("copies"), F.min(row).alias("_lo"), F.max(row).alias("_hi"))
        .filter(F.col("copies") >= 2)
        .select(ORDER, "copies", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"))
    )


def late_flags(raw: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """(txn_id, copies, late) per distinct txn_id of a known card: late when
    its timestamp is below the largest timestamp of the card's rows with a
    smaller txn_id."""
    known = raw.filter(F.col(CARD).isNotNull()).select(CARD, ORDER, "timestamp")
    chunked, hot = chunk_by_card(known, chunk_rows)
    keys = [CARD] if hot is None else [CARD, "_chunk"]
    per_txn = chunked.repartition(*keys).groupBy(*keys, ORDER).agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("timestamp").alias("timestamp"),
        F.first("_hot").alias("_hot"),
    )
    w = Window.partitionBy(*keys).orderBy(ORDER).rowsBetween(Window.unboundedPreceding, -1)
    local = per_txn.withColumn("_before", F.max("timestamp").over(w))
    if hot is not None:
        chunk_max = per_txn.filter(F.col("_hot")).groupBy(CARD, "_chunk").agg(F.max("timestamp").alias("_cm"))
        wc = Window.partitionBy(CARD).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
        carry = chunk_max.select(CARD, "_chunk", F.max("_cm").over(wc).alias("_carry"))
        local = local.join(carry, [CARD, "_chunk"], "left").withColumn(
            "_before", F.greatest(F.col("_before"), F.col("_carry"))
        )
    return local.select(
        ORDER, "copies", F.coalesce(F.col("timestamp") < F.col("_before"), F.lit(False)).alias("late")
    )


def validation_counts(raw: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """(check, rows): stored rows failing each check, every check listed."""
    amount = F.col("Amount")
    lat, lon = F.col("latitude"), F.col("longitude")

    def cnt(cond) -> F.Column:
        return F.count(F.when(cond, 1))

    base = raw.agg(
        cnt(F.col(CARD).isNull()).alias("null_card"),
        cnt(F.col("merchant").isNull()).alias("null_merchant"),
        cnt(amount.isNull()).alias("null_amount"),
        cnt(F.isnan(amount)).alias("nan_amount"),
        cnt(amount < 0).alias("negative_amount"),
        cnt(lat.isNull() | lon.isNull()).alias("null_coordinate"),
        cnt((F.abs(lat) > 90) | (F.abs(lon) > 180)).alias("bad_coordinate"),
        cnt(F.col("Class").isNull()).alias("null_class"),
        cnt(F.col("Class").isNotNull() & ~F.col("Class").isin(0, 1)).alias("bad_class"),
        (F.count(F.lit(1)) - F.count_distinct(ORDER)).alias("replayed_row"),
    )
    late = late_flags(raw, chunk_rows).agg(
        F.coalesce(F.sum(F.when(F.col("late"), F.col("copies"))), F.lit(0)).alias("late_row")
    )
    wide = base.select("*", F.lit(late.first()["late_row"]).alias("late_row"))
    entries = [F.struct(F.lit(c).alias("check"), F.col(c).cast("long").alias("rows")) for c in CHECKS]
    return wide.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
