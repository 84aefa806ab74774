"""Scores turned into probabilities.

Models that are trained on balanced classes score far above the real chance
of fraud, yet rank transactions well.  Isotonic regression keeps the order and
takes the probabilities from the labels: of all functions that never fall as
the score rises, it has the least squared error.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def calibrated_scores(population: DataFrame, by: str = "model_name") -> DataFrame:
    """(by, score, transactions, frauds, probability) per distinct score of the labelled ``population``.

    Each group is fitted alone, on its distinct scores; there are as many
    fits as groups, so ``by`` should name few of them."""
    score = F.when(F.col("score") == 0, F.lit(0.0)).otherwise(F.col("score"))  # -0.0 is 0.0
    points = population.groupBy(by, score.alias("score")).agg(
        F.count("*").alias("transactions"), F.count_if(F.col("Class") == 1).alias("frauds")
    )
    points = points.withColumn("_rate", F.col("frauds") / F.col("transactions")).withColumn("_weight", F.col("transactions").cast("double"))
    fit = IsotonicRegression(featuresCol="score", labelCol="_rate", weightCol="_weight", predictionCol="probability")
    groups = [points.filter(F.col(by) == row[0]) for row in points.select(by).distinct().collect()]
    columns = [by, "score", "transactions", "frauds", "probability"]
    if not groups:
        return points.withColumn("probability", F.col("_rate")).select(*columns)
    return reduce(DataFrame.unionByName, [fit.fit(group).transform(group) for group in groups]).select(*columns)
