"""Fixed linear scorers: imputation, standardisation and weights.

A model is a handful of rows (model_name, feature, impute_value, center,
scale, weight, intercept).  The parameter table is tiny and does not grow
with the data, so it is read once and compiled into column expressions; the
scoring itself is a single code-generated projection over the requests, with
no join or shuffle.

    x = value, or impute_value if missing or NaN
    z = (x - center) / scale, or 0 when scale is 0
    margin = intercept + sum(weight * z);  score = 1 / (1 + exp(-margin))
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargeguard.sources.transactions import nan_to_null


@dataclass(frozen=True)
class Term:
    feature: str
    impute_value: float
    center: float
    scale: float
    weight: float


@dataclass(frozen=True)
class LinearModel:
    name: str
    intercept: float
    terms: tuple[Term, ...]


def load_models(params: DataFrame) -> dict[str, LinearModel]:
    """Read the parameter table into models (ordered by feature name)."""
    rows = params.dropDuplicates(["model_name", "feature"]).collect()
    models: dict[str, list] = {}
    intercepts: dict[str, float] = {}
    for r in rows:
        models.setdefault(r["model_name"], []).append(
            Term(r["feature"], r["impute_value"], r["center"], r["scale"], r["weight"])
        )
        intercepts[r["model_name"]] = r["intercept"]
    return {
        m: LinearModel(m, intercepts[m], tuple(sorted(ts, key=lambda t: t.feature)))
        for m, ts in models.items()
    }


def standardised(term: Term) -> Column:
    x = F.coalesce(nan_to_null(F.col(term.feature).cast("double")), F.lit(term.impute_value))
    if term.scale == 0:
        return F.lit(0.0)
    return (x - F.lit(term.center)) / F.lit(term.scale)


def margin(model: LinearModel) -> Column:
    total = F.lit(model.intercept)
    for t in model.terms:
        total = total + F.lit(t.weight) * standardised(t)
    return total


def sigmoid(m: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-m))


def score_all(rows: DataFrame, models: dict[str, LinearModel], keys: list[str]) -> DataFrame:
    """(keys..., model_name, margin, score) for every row and model."""
    per_model = [
        F.struct(F.lit(name).alias("model_name"), margin(m).alias("margin"))
        for name, m in sorted(models.items())
    ]
    out = rows.select(*keys, F.explode(F.array(*per_model)).alias("_m"))
    return out.select(*keys, "_m.model_name", "_m.margin", sigmoid(F.col("_m.margin")).alias("score"))


def feature_importance(params: DataFrame, model_name: str) -> DataFrame:
    """(feature, importance = |weight|, sign, rank) of one model."""
    p = params.filter(F.col("model_name") == model_name).dropDuplicates(["feature"])
    w = Window.partitionBy("model_name").orderBy(F.col("importance").desc(), F.col("feature").asc())
    return (
        p.select("model_name", "feature", F.abs("weight").alias("importance"), F.signum("weight").cast("int").alias("sign"))
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .select("feature", "importance", "sign", "rank")
    )


def linear_shapley_summary(rows: DataFrame, model: LinearModel, top: int = 30) -> DataFrame:
    """Exact Shapley values of a linear margin with the rows as background:
    contribution = weight * (z - mean z).  Returns (feature, mean_abs, rank)
    for the ``top`` features by mean |contribution|."""
    zs = rows.select(*[standardised(t).alias(f"_z{i}") for i, t in enumerate(model.terms)])
    means = zs.agg(*[F.avg(f"_z{i}").alias(f"_m{i}") for i in range(len(model.terms))]).first()
    contrib = zs.agg(
        *[
            F.avg(F.abs(F.lit(t.weight) * (F.col(f"_z{i}") - F.lit(means[f"_m{i}"])))).alias(f"_a{i}")
            for i, t in enumerate(model.terms)
        ]
    )
    entries = [
        F.struct(F.lit(t.feature).alias("feature"), F.col(f"_a{i}").alias("mean_abs"))
        for i, t in enumerate(model.terms)
    ]
    long = contrib.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
    w = Window.orderBy(F.col("mean_abs").desc(), F.col("feature").asc())
    ranked = long.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= top)
