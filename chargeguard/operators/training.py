"""Model fitting: imputation, SMOTE, standardisation and classifiers.

A fitted model is a plain MLlib ``PipelineModel``:

1. a ``SQLTransformer`` holding the fitted preprocessing as literals - each
   input's missing or NaN value replaced by its training mean, then
   ``(x - center) / scale`` with the population deviation (0 when it is 0);
2. a ``VectorAssembler`` over the standardised inputs;
3. the classifier (logistic regression or gradient-boosted trees).

It saves and loads with MLlib alone, selects its inputs by name, and always
returns a probability.  SMOTE resampling happens only inside
:func:`fit_model`, on the training rows, never when scoring: the
resampled rows feed the classifier's fit and are not part of the model.
"""

from __future__ import annotations

import random
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeguard.functions.shipping import ship_with_tasks
from chargeguard.operators.boosting import Ensemble, Growth, grow_together
from chargeguard.operators.logistic import Penalty, fit_together
from chargeguard.operators.metrics import ranking_metrics
from chargeguard.operators.smote import smote
from chargeguard.session import materialize, scratch_dir
from chargeguard.sources.transactions import nan_to_null

ship_with_tasks(__name__)

LABEL = "Class"
KEY = "txn_id"
#: A fit makes many passes; tasks of fewer rows would cost more than they save.
ROWS_PER_TASK = 50_000
#: Rows that a task holds in memory while a classifier is fitted.
MOST_ROWS_PER_TASK = 1_000_000


def _value(c: str) -> F.Column:
    return nan_to_null(F.col(c).cast("double"))


def fit_imputation(rows: DataFrame, inputs: list[str]) -> dict[str, float | None]:
    """Training mean of each input's present (non-null, non-NaN) values."""
    r = rows.agg(*[F.avg(_value(c)).alias(c) for c in inputs]).first()
    return {c: r[c] for c in inputs}


def impute(rows: DataFrame, imputes: dict[str, float | None], keep: list[str]) -> DataFrame:
    """``keep`` columns plus each input as double with missing values filled
    (an input with no training values is filled with 0)."""
    fills = [
        F.coalesce(_value(c), F.lit(0.0 if v is None else float(v))).alias(c) for c, v in imputes.items()
    ]
    return rows.select(*keep, *fills)


def fit_zscore(imputed: DataFrame, inputs: list[str]) -> dict[str, tuple[float, float]]:
    """(center, scale): mean and population deviation of imputed inputs."""
    r = imputed.agg(
        *[F.avg(c).alias(f"m_{i}") for i, c in enumerate(inputs)],
        *[F.stddev_pop(c).alias(f"s_{i}") for i, c in enumerate(inputs)],
    ).first()
    return {c: (r[f"m_{i}"], r[f"s_{i}"]) for i, c in enumerate(inputs)}


def _lit(v: float) -> str:
    return f"CAST('{float(v)!r}' AS DOUBLE)"


def preprocessing_stage(imputes: dict, zscores: dict) -> SQLTransformer:
    """Fitted imputation and standardisation as one SQL projection."""
    exprs = []
    for c, fill in imputes.items():
        center, scale = zscores[c]
        x = f"coalesce(CASE WHEN isnan(CAST(`{c}` AS DOUBLE)) THEN NULL ELSE CAST(`{c}` AS DOUBLE) END, " \
            f"{_lit(0.0 if fill is None else fill)})"
        if not scale or center is None:
            z = "CAST(0.0 AS DOUBLE)"
        else:
            z = f"({x} - {_lit(center)}) / {_lit(scale)}"
        exprs.append(f"{z} AS `z_{c}`")
    return SQLTransformer(statement=f"SELECT *, {', '.join(exprs)} FROM __THIS__")


# ---------------------------------------------------------------------------
# Classifiers.  The three tree presets stand in for the roles of three
# boosting libraries; they are MLlib GBTs with different depth, rate and
# sampling, so their scores differ from those libraries'.  The trees of such a
# model are grown by :func:`grow_together`, which takes fewer passes.

MODEL_TYPES = ["lr", "catboost", "lightgbm", "xgboost"]


def make_classifier(model_type: str, n_rows: int, seed: int = 123, **overrides):
    """An unfitted classifier on ``features`` and ``Class``."""
    common = dict(featuresCol="features", labelCol=LABEL)
    if model_type == "lr":
        params = dict(maxIter=100, regParam=1.0 / max(n_rows, 1), elasticNetParam=0.0, standardization=False)
        params.update(overrides)
        return LogisticRegression(**common, **params)
    presets = {
        "catboost": dict(maxDepth=6, maxIter=20, stepSize=0.1, subsamplingRate=1.0),
        "lightgbm": dict(maxDepth=5, maxIter=20, stepSize=0.1, subsamplingRate=0.8, featureSubsetStrategy="sqrt"),
        "xgboost": dict(maxDepth=6, maxIter=20, stepSize=0.3, subsamplingRate=1.0),
    }
    params = dict(presets[model_type])
    params.update(overrides)
    return GBTClassifier(**common, seed=seed, **params)


@dataclass
class FittedModel:
    model_type: str
    model: PipelineModel
    inputs: list[str]
    imputes: dict = field(default_factory=dict)
    zscores: dict = field(default_factory=dict)


@dataclass
class TrainingRows:
    """Label and feature vector of each training row, ready for any number of
    classifiers, and the stages that make such vectors."""

    rows: DataFrame
    count: int
    stages: list
    inputs: list[str]
    imputes: dict
    zscores: dict


def prepare_training(
    rows: DataFrame, inputs: list[str], seed: int = 123, resample: bool = True, work_dir: str | None = None
) -> TrainingRows:
    """Fit imputation and standardisation on ``rows`` and balance them with
    SMOTE (if ``resample``)."""
    imputes = fit_imputation(rows, inputs)
    imputed = impute(rows.filter(F.col(LABEL).isNotNull()), imputes, [KEY, LABEL])
    zscores = fit_zscore(imputed, inputs)
    training = imputed.select(LABEL, *inputs)
    if resample:
        synthetic = smote(imputed, inputs, LABEL, KEY, seed)
        training = training.unionByName(synthetic.select(LABEL, *inputs))
    folder = work_dir or scratch_dir(rows.sparkSession, "training")
    training = materialize(training, f"{folder}/rows")
    n = training.count()
    prep = preprocessing_stage(imputes, zscores)
    assembler = VectorAssembler(inputCols=[f"z_{c}" for c in inputs], outputCol="features", handleInvalid="keep")
    vectors = assembler.transform(prep.transform(training)).select(LABEL, "features")
    tasks = _fit_tasks(n, rows.sparkSession.sparkContext.defaultParallelism)
    # Equal parts, since each pass waits for the largest.
    vectors = materialize(vectors.coalesce(1) if tasks == 1 else vectors.repartition(tasks), f"{folder}/vectors")
    return TrainingRows(vectors.coalesce(1) if tasks == 1 else vectors, n, [prep, assembler], inputs, imputes, zscores)


def _fit_tasks(rows: int, cores: int) -> int:
    """Tasks for each pass over ``rows``: no more than ``cores`` unless they would hold too many rows."""
    return max(1, min(-(-rows // ROWS_PER_TASK), cores), -(-rows // MOST_ROWS_PER_TASK))


def fit_classifiers(data: TrainingRows, configs: list[tuple[str, dict]], seed: int = 123) -> list[FittedModel]:
    """Fit a classifier for each (model_type, params) on prepared rows, the boosted trees together."""
    unfitted = [make_classifier(model_type, data.count, seed, **params) for model_type, params in configs]
    trees = [c for c in unfitted if isinstance(c, GBTClassifier)]
    grown = iter(grow_together([(data.rows, data.count)], [Growth.of(c) for c in trees], LABEL)[0] if trees else [])
    out = []
    for (model_type, _), c in zip(configs, unfitted):
        fitted = next(grown).as_model(data.rows.sparkSession, c) if isinstance(c, GBTClassifier) else c.fit(data.rows)
        out.append(FittedModel(model_type, PipelineModel([*data.stages, fitted]), data.inputs, data.imputes, data.zscores))
    return out


def fit_classifier(data: TrainingRows, model_type: str = "lr", seed: int = 123, **overrides) -> FittedModel:
    """Fit one classifier on prepared rows."""
    return fit_classifiers(data, [(model_type, overrides)], seed)[0]


def fit_model(
    rows: DataFrame,
    inputs: list[str],
    model_type: str = "lr",
    seed: int = 123,
    resample: bool = True,
    work_dir: str | None = None,
    **overrides,
) -> FittedModel:
    """Prepare ``rows`` and fit one classifier on them."""
    return fit_classifier(prepare_training(rows, inputs, seed, resample, work_dir), model_type, seed, **overrides)


def score_regressions(
    data: TrainingRows, candidates: dict[str, dict], rows: DataFrame, keep: list[str], seed: int = 123
) -> DataFrame:
    """``keep`` columns, ``run`` and ``score`` of each row for each of the named logistic regressions.

    They are fitted on ``data`` together; ``candidates`` has their parameters."""
    penalties = []
    for params in candidates.values():
        classifier = make_classifier("lr", data.count, seed, **params)
        strength, lasso = classifier.getRegParam(), classifier.getElasticNetParam()
        penalties.append(Penalty(strength * (1 - lasso), strength * lasso))
    scores = []
    for run, (intercept, *weights) in zip(candidates, fit_together(data.rows, data.count, penalties, LABEL).tolist()):
        margin = sum((F.lit(w) * F.col(f"z_{c}") for c, w in zip(data.inputs, weights)), F.lit(intercept))
        scores.append(F.struct(F.lit(run).alias("run"), (1 / (1 + F.exp(-margin))).alias("score")))
    return data.stages[0].transform(rows).select(*keep, F.explode(F.array(*scores)).alias("s")).select(*keep, "s.*")


def score_ensembles(data: TrainingRows, ensembles: dict[str, Ensemble], rows: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns, ``run`` and ``score`` of each row for each of the named ensembles, grown on ``data``."""
    grown = list(ensembles.values())

    @F.pandas_udf("array<double>")
    def chances(values: pd.DataFrame) -> pd.Series:
        x = values.to_numpy("float64")
        return pd.Series(list(np.column_stack([e.chances(x) for e in grown])))

    found = data.stages[0].transform(rows).select(*keep, chances(F.struct(*[f"z_{c}" for c in data.inputs])).alias("_chances"))
    scores = [F.struct(F.lit(run).alias("run"), F.col("_chances")[i].alias("score")) for i, run in enumerate(ensembles)]
    return found.select(*keep, F.explode(F.array(*scores)).alias("s")).select(*keep, "s.*")


def score(model: PipelineModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``score``, the probability of Class 1."""
    out = model.transform(rows)
    return out.select(*keep, vector_to_array("probability")[1].alias("score"))


def classifier_of(model: PipelineModel):
    return model.stages[-1]


# ---------------------------------------------------------------------------
# Evaluation.


METRICS = ["accuracy", "auc", "recall", "precision", "f1"]


def fold_metrics(scored: DataFrame, by: str, threshold: float = 0.5) -> dict[str, dict]:
    """Accuracy, ROC AUC, recall, precision and F1 (class 1) per value of ``by``.

    AUC is None where a class is missing."""
    pred, one = F.col("score") > threshold, F.col(LABEL) == 1
    counts = scored.groupBy(by).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(pred & one, 1)).alias("tp"),
        F.count(F.when(pred & ~one, 1)).alias("fp"),
        F.count(F.when(~pred & one, 1)).alias("fn"),
    )
    areas = {r[by]: r["roc_auc"] for r in ranking_metrics(scored, [by]).collect()}
    out = {}
    for r in counts.collect():
        tp, fp, fn, n = r["tp"], r["fp"], r["fn"], r["n"]
        precision = tp / (tp + fp) if tp + fp else 0.0
        recall = tp / (tp + fn) if tp + fn else 0.0
        f1 = 2 * precision * recall / (precision + recall) if precision + recall else 0.0
        values = ((n - fp - fn) / n, areas.get(r[by]), recall, precision, f1)
        out[r[by]] = dict(zip(METRICS, values))
    return out


def prepare_folds(rows: DataFrame, inputs: list[str], folds: int = 10, seed: int = 123, parallelism: int = 8) -> list[TrainingRows]:
    """For each fold, the prepared rows of all others; ``rows`` carries ``fold``."""
    folder = scratch_dir(rows.sparkSession, "folds")

    def prepare(k: int) -> TrainingRows:
        return prepare_training(rows.filter(F.col("fold") != k), inputs, seed, work_dir=f"{folder}/{k}")

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return list(pool.map(prepare, range(folds)))


def cross_validate_many(
    rows: DataFrame,
    inputs: list[str],
    configs: list[tuple[str, dict]],
    folds: int | list[TrainingRows] = 10,
    seed: int = 123,
    parallelism: int = 8,
) -> list[dict]:
    """Mean fold metrics for each (model_type, params) in ``configs``.

    ``rows`` carries ``fold``; ``folds`` is their number, or what
    :func:`prepare_folds` made of them.  Imputation, SMOTE and scaling are fitted on
    the training part of each fold, once for all configs.  The logistic
    regressions of a fold are fitted together, and so are the boosted trees of
    all folds.  Their scores are measured together.  A fold whose AUC is
    undefined is left out of the mean AUC."""
    folder = scratch_dir(rows.sparkSession, "cross-validation")
    regressions = {c: params for c, (model_type, params) in enumerate(configs) if model_type == "lr"}

    prepared = prepare_folds(rows, inputs, folds, seed, parallelism) if isinstance(folds, int) else folds
    folds = len(prepared)

    def write(scored: DataFrame, kind: str, k: int) -> None:
        scored.coalesce(max(1, prepared[k].count // ROWS_PER_TASK)).write.parquet(f"{folder}/scores/fit={kind}-{k}")

    def regress(k: int) -> None:
        candidates = {f"{c}-{k}": params for c, params in regressions.items()}
        write(score_regressions(prepared[k], candidates, rows.filter(F.col("fold") == k), [KEY, LABEL], seed), "regressions", k)

    def score_trees(k: int) -> None:
        candidates = {f"{c}-{k}": ensemble for c, ensemble in zip(trees, grown[k])}
        write(score_ensembles(prepared[k], candidates, rows.filter(F.col("fold") == k), [KEY, LABEL]), "trees", k)

    trees = {c: Growth.of(make_classifier(t, 0, seed, **params)) for c, (t, params) in enumerate(configs) if t != "lr"}
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        if regressions:
            list(pool.map(regress, range(folds)))
        if trees:
            grown = grow_together([(p.rows, p.count) for p in prepared], list(trees.values()), LABEL)
            list(pool.map(score_trees, range(folds)))
    found = fold_metrics(rows.sparkSession.read.parquet(f"{folder}/scores"), "run")
    out = []
    for c in range(len(configs)):
        mine = [found[f"{c}-{k}"] for k in range(folds) if f"{c}-{k}" in found]
        means = {}
        for m in METRICS:
            values = [f[m] for f in mine if f[m] is not None]
            means[m] = sum(values) / len(values) if values else 0.0
        out.append(means)
    return out


def cross_validate(rows: DataFrame, inputs: list[str], model_type: str, folds: int = 10, seed: int = 123,
                   **params) -> dict:
    return cross_validate_many(rows, inputs, [(model_type, params)], folds, seed)[0]


SEARCH_SPACE = {
    "lr": {"regParam": [1e-4, 1e-3, 1e-2, 0.1, 1.0], "elasticNetParam": [0.0, 0.25, 0.5, 0.75, 1.0]},
    "tree": {"maxDepth": [3, 4, 5, 6, 8], "stepSize": [0.05, 0.1, 0.2, 0.3], "subsamplingRate": [0.6, 0.8, 1.0]},
}


def sample_candidates(model_type: str, n: int = 10, seed: int = 123) -> list[dict]:
    space = SEARCH_SPACE["lr" if model_type == "lr" else "tree"]
    rng = random.Random(seed)
    return [{k: rng.choice(v) for k, v in space.items()} for _ in range(n)]
