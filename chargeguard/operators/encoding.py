"""Weight-of-evidence (WoE) encoding of a categorical column.

For a category with ``e`` frauds and ``g`` legitimate rows, totals ``E`` and
``G`` and ``K`` categories::

    woe = ln(((g + delta) / (G + delta*K)) / ((e + delta) / (E + delta*K)))

Positive means safer.  Rows with a missing category or label are left out of
the groups, the totals and ``K``.  Categories compare as exact text.

The fit is one aggregation (partial aggregation keeps a hot category cheap);
the three totals are a one-row aggregate of the result, used as literals.
The lookup broadcasts the encoding only when its counted size is small, and
falls back to a shuffle join otherwise (free-text categories can be many).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ENCODING_BROADCAST_ROWS = 1_000_000


def fit_woe(
    train: DataFrame, feature: str = "merchant", target: str = "Class", delta: float = 0.5
) -> DataFrame:
    """(feature, frauds, legitimate, woe), one row per non-null category."""
    counts = (
        train.filter(F.col(feature).isNotNull() & F.col(target).isNotNull())
        .groupBy(feature)
        .agg(
            F.count(F.when(F.col(target) == 1, 1)).alias("frauds"),
            F.count(F.when(F.col(target) == 0, 1)).alias("legitimate"),
        )
    )
    totals = counts.agg(
        F.sum("frauds").alias("E"), F.sum("legitimate").alias("G"), F.count(F.lit(1)).alias("K")
    ).first()
    big_e, big_g, k = (totals["E"] or 0), (totals["G"] or 0), (totals["K"] or 0)
    d = F.lit(float(delta))
    woe = F.log(
        ((F.col("legitimate") + d) / F.lit(big_g + delta * k))
        / ((F.col("frauds") + d) / F.lit(big_e + delta * k))
    )
    return counts.select(feature, "frauds", "legitimate", woe.alias("woe"))


def apply_woe(
    df: DataFrame,
    encoding: DataFrame,
    feature: str = "merchant",
    out: str = "transformed_merchant",
) -> DataFrame:
    """Add ``out``: the category's woe, NULL when missing or unseen."""
    enc = encoding.select(F.col(feature).alias("_woe_key"), F.col("woe").alias(out))
    if enc.count() <= ENCODING_BROADCAST_ROWS:
        enc = F.broadcast(enc)
    return df.join(enc, F.col(feature) == F.col("_woe_key"), "left").drop("_woe_key")
