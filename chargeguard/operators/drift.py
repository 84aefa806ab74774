"""How far a sample's columns have moved from those of an earlier sample.

Each column of the earlier sample is cut at its deciles; the drift is the
population stability index of the two samples' shares of those bins, with
missing values as one more bin.  It is 0 for equal shares and never negative.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeguard.operators.ranking import exact_quantiles
from chargeguard.sources.transactions import nan_to_null

PROBS = [i / 10 for i in range(1, 10)]
#: Added to the rows of each bin, so that an empty one has a share.
SMOOTHING = 0.5


def _long(rows: DataFrame, columns: list[str]) -> DataFrame:
    pairs = [F.struct(F.lit(c).alias("feature"), nan_to_null(F.col(c).cast("double")).alias("value")) for c in columns]
    return rows.select(F.inline(F.array(*pairs)))


def input_drift(train: DataFrame, sample: DataFrame, columns: list[str]) -> DataFrame:
    """(feature, train_missing, sample_missing, drift) per column; the missing shares are percents."""
    spark = train.sparkSession
    long = _long(train, columns)
    found = {r["feature"]: r["quantiles"] for r in exact_quantiles(long, "value", PROBS, by=["feature"]).collect()}
    # One row per column, of at most nine edges.
    edges = spark.createDataFrame(
        [(c, sorted(set(found.get(c) or []))) for c in columns], "feature string, edges array<double>"
    )
    bin_of = F.when(F.col("value").isNull(), -1).otherwise(F.size(F.filter("edges", lambda edge: edge < F.col("value"))))

    def counts(rows: DataFrame, name: str) -> DataFrame:
        return rows.join(F.broadcast(edges), "feature").groupBy("feature", bin_of.alias("bin")).agg(F.count("*").alias(name))

    bins = edges.select("feature", F.explode(F.sequence(F.lit(-1), F.size("edges"))).alias("bin"))
    both = bins.join(counts(long, "_t"), ["feature", "bin"], "left").join(
        counts(_long(sample, columns), "_s"), ["feature", "bin"], "left"
    ).fillna(0, ["_t", "_s"])
    totals = both.groupBy("feature").agg(
        F.sum("_t").alias("t"),
        F.sum("_s").alias("s"),
        F.count("*").alias("k"),
        F.sum(F.when(F.col("bin") < 0, F.col("_t"))).alias("t_missing"),
        F.sum(F.when(F.col("bin") < 0, F.col("_s"))).alias("s_missing"),
    )
    shares = both.join(totals, "feature").select(
        "*",
        *[((F.col(f"_{side}") + SMOOTHING) / (F.col(side) + SMOOTHING * F.col("k"))).alias(f"{side}_share") for side in "ts"],
    )
    moved = F.sum((F.col("s_share") - F.col("t_share")) * F.log(F.col("s_share") / F.col("t_share")))
    return shares.groupBy("feature", "t", "s", "t_missing", "s_missing").agg(moved.alias("drift")).select(
        "feature",
        F.try_divide(100.0 * F.col("t_missing"), "t").alias("train_missing"),
        F.try_divide(100.0 * F.col("s_missing"), "s").alias("sample_missing"),
        "drift",
    )
