"""Model jobs: holdout and folds, preprocessing fits, SMOTE, classifiers,
cross-validated comparison, tuning, final fit and save, scoring, reports and
attributions.

All of them start from the feature build: the train split is the fitting
population (``fit`` and ``holdout`` roles of the stratified holdout) and the
test split is scored.  ``lr`` is the chosen model where a job needs one, as
in the original workflow, which fits and finalises a logistic regression.
"""

from __future__ import annotations

import json

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeguard.operators import explain as X
from chargeguard.operators import metrics as M
from chargeguard.operators import training as TR
from chargeguard.operators.smote import smote
from chargeguard.operators.splits import stratified_holdout_folds as assign_folds
from chargeguard.plans.build import MODEL_INPUTS, _split_transactions, build_features
from chargeguard.session import materialize

CHOSEN_MODEL = "lr"


def stratified_holdout_folds(spark: SparkSession, data_dir: str, seed: int = 123) -> DataFrame:
    """(txn_id, role, fold) for the labelled train rows."""
    tx = _split_transactions(spark, data_dir)
    train = tx.filter((F.col("split") == "train") & F.col("Class").isNotNull()).select("txn_id", "Class")
    return assign_folds(train, seed=seed).select("txn_id", "role", "fold")


class ModelData:
    """Train rows with roles and folds, and test rows, of one feature build."""

    def __init__(self, spark: SparkSession, data_dir: str, seed: int = 123):
        self.spark = spark
        self.build = build_features(spark, data_dir)
        self.work = f"{self.build.out_dir}/models"
        train = self.build.train().filter(F.col("Class").isNotNull()).select("txn_id", "Class", *MODEL_INPUTS)
        folds = assign_folds(train.select("txn_id", "Class"), seed=seed).select("txn_id", "role", "fold")
        self.train = materialize(train.join(folds, "txn_id"), f"{self.work}/train")
        self.test = self.build.test().select("txn_id", "Class", *MODEL_INPUTS)

    def fit_rows(self) -> DataFrame:
        return self.train.filter(F.col("role") == "fit")


def mean_imputation_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    data = ModelData(spark, data_dir)
    values = TR.fit_imputation(data.fit_rows(), MODEL_INPUTS)
    return spark.createDataFrame([(c, values[c]) for c in MODEL_INPUTS], "feature string, impute_value double")


def zscore_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    data = ModelData(spark, data_dir)
    fit = data.fit_rows()
    imputed = TR.impute(fit, TR.fit_imputation(fit, MODEL_INPUTS), ["txn_id"])
    z = TR.fit_zscore(imputed, MODEL_INPUTS)
    return spark.createDataFrame(
        [(c, z[c][0], z[c][1]) for c in MODEL_INPUTS], "feature string, center double, scale double"
    )


def smote_oversampling(spark: SparkSession, data_dir: str, seed: int = 123) -> DataFrame:
    """Synthetic fraud rows balancing the imputed fit rows."""
    data = ModelData(spark, data_dir)
    fit = data.fit_rows()
    imputed = TR.impute(fit, TR.fit_imputation(fit, MODEL_INPUTS), ["txn_id", "Class"])
    return smote(imputed, MODEL_INPUTS, "Class", "txn_id", seed)


def logistic_regression_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intercept and coefficients (on standardised inputs) of the fitted LR."""
    data = ModelData(spark, data_dir)
    fitted = TR.fit_model(data.fit_rows(), MODEL_INPUTS, "lr", work_dir=f"{data.work}/lr")
    lr = TR.classifier_of(fitted.model)
    rows = [("intercept", float(lr.intercept))] + [
        (c, float(w)) for c, w in zip(MODEL_INPUTS, lr.coefficients.toArray())
    ]
    return spark.createDataFrame(rows, "term string, coefficient double")


def boosted_trees_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature importances of the three fitted tree ensembles."""
    data = ModelData(spark, data_dir)
    prepared = TR.prepare_training(data.fit_rows(), MODEL_INPUTS, work_dir=f"{data.work}/trees")
    rows = []
    for fitted in TR.fit_classifiers(prepared, [(t, {}) for t in ("catboost", "lightgbm", "xgboost")]):
        imp = TR.classifier_of(fitted.model).featureImportances.toArray()
        rows += [(fitted.model_type, c, float(v)) for c, v in zip(MODEL_INPUTS, imp)]
    return spark.createDataFrame(rows, "model_name string, feature string, importance double")


def _compare(data: ModelData, folds: int | list[TR.TrainingRows] = 10) -> list[tuple]:
    configs = [(t, {}) for t in TR.MODEL_TYPES]
    metrics = TR.cross_validate_many(data.fit_rows(), MODEL_INPUTS, configs, folds=folds)
    rows = [
        (t, m["accuracy"], m["auc"], m["recall"], m["precision"], m["f1"]) for (t, _), m in zip(configs, metrics)
    ]
    best = max(rows, key=lambda r: r[1])[0]
    return [r + (r[0] == best,) for r in rows]


COMPARISON_SCHEMA = (
    "model_name string, accuracy double, auc double, recall double, precision double, f1 double, best boolean"
)


def cross_validated_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean ten-fold metrics of the four candidates; best by accuracy."""
    return spark.createDataFrame(_compare(ModelData(spark, data_dir)), COMPARISON_SCHEMA)


def _tune(data: ModelData, model_type: str, folds: int | list[TR.TrainingRows] = 10, candidates: int = 10) -> list[tuple]:
    grid = [{}] + TR.sample_candidates(model_type, candidates)
    metrics = TR.cross_validate_many(data.fit_rows(), MODEL_INPUTS, [(model_type, p) for p in grid], folds=folds)
    results = [(i, json.dumps(p, sort_keys=True), m["precision"]) for i, (p, m) in enumerate(zip(grid, metrics))]
    # The original (candidate 0) wins ties.
    best = max(results, key=lambda r: (r[2], -r[0]))[0]
    return [(model_type,) + r + (r[0] == best,) for r in results]


TUNING_SCHEMA = "model_name string, candidate int, params string, precision double, chosen boolean"


def precision_tuning_search(spark: SparkSession, data_dir: str, model_type: str = CHOSEN_MODEL) -> DataFrame:
    """Ten random candidates against the original, by cross-validated precision."""
    return spark.createDataFrame(_tune(ModelData(spark, data_dir), model_type), TUNING_SCHEMA)


def _final(data: ModelData, model_type: str = CHOSEN_MODEL, params: dict | None = None):
    """Fit on all train rows, save, reload and check the reloaded scores."""
    fitted = TR.fit_model(data.train, MODEL_INPUTS, model_type, work_dir=f"{data.work}/final", **(params or {}))
    path = f"{data.work}/final_model"
    fitted.model.write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    both = TR.score(loaded, TR.score(fitted.model, data.test, MODEL_INPUTS).withColumnRenamed("score", "fitted"), ["fitted"])
    diff = both.agg(F.max(F.abs(F.col("fitted") - F.col("score")))).first()[0]
    if diff not in (None, 0.0):
        raise AssertionError(f"reloaded model scores differ by {diff}")
    return loaded, path


def final_model(data: ModelData) -> PipelineModel:
    """The chosen model, fitted on all train rows, saved and loaded again."""
    return _final(data)[0]


def save_final_model(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """Fit the chosen model on all train rows; returns where it and the merchant encoding are saved."""
    data = ModelData(spark, data_dir)
    return _final(data)[1], data.build.encoding_path


def final_fit_and_save(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved model's input feature names, in input order."""
    data = ModelData(spark, data_dir)
    loaded, _ = _final(data)
    names = loaded.stages[1].getInputCols()
    features = [n[2:] for n in names]
    return spark.createDataFrame(list(enumerate(features)), "position int, feature string")


def batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows scored with the saved final model."""
    data = ModelData(spark, data_dir)
    loaded, _ = _final(data)
    return TR.score(loaded, data.build.test(), ["txn_id"])


def model_training_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare four candidates by ten-fold CV, tune the best for precision,
    refit it on all train rows and save it.  Returns the comparison with the
    tuned precision and the saved model's path on the best row."""
    data = ModelData(spark, data_dir)
    folds = TR.prepare_folds(data.fit_rows(), MODEL_INPUTS)
    compared = _compare(data, folds)
    best = [r for r in compared if r[-1]][0][0]
    tuned = _tune(data, best, folds)
    chosen = [r for r in tuned if r[-1]][0]
    params = json.loads(chosen[2])
    _, path = _final(data, best, params)
    rows = [r + ((chosen[3], chosen[2], path) if r[0] == best else (None, None, None)) for r in compared]
    return spark.createDataFrame(
        rows, COMPARISON_SCHEMA + ", tuned_precision double, tuned_params string, model_path string"
    )


def _scored_test(data: ModelData, model_types: list[str]) -> DataFrame:
    prepared = TR.prepare_training(data.train, MODEL_INPUTS, work_dir=f"{data.work}/all")
    parts = []
    for fitted in TR.fit_classifiers(prepared, [(t, {}) for t in model_types]):
        parts.append(TR.score(fitted.model, data.test, ["txn_id", "Class"]).withColumn("model_name", F.lit(fitted.model_type)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return materialize(out, f"{data.work}/scored-test")


def model_comparison_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four classifiers ranked on the test split by ROC AUC, average
    precision, precision and recall."""
    from pyspark.sql import Window

    data = ModelData(spark, data_dir)
    scored = _scored_test(data, TR.MODEL_TYPES)
    ranked = M.ranking_metrics(scored, ["model_name"])
    pr = M.precision_recall(scored, 0.5, by=["model_name"])
    wide = ranked.join(pr, "model_name")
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


def best_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion matrix, ROC and PR curves, class report and feature
    importance of the chosen model on the test split, as one long table
    (report, item, metric, value)."""
    data = ModelData(spark, data_dir)
    fitted = TR.fit_model(data.train, MODEL_INPUTS, CHOSEN_MODEL, work_dir=f"{data.work}/best")
    scored = materialize(
        TR.score(fitted.model, data.test, ["txn_id", "Class"]).withColumn("model_name", F.lit(CHOSEN_MODEL)),
        f"{data.work}/best-scored",
    )
    cm = M.confusion_matrix(scored).select(
        F.lit("confusion_matrix").alias("report"),
        F.concat_ws("/", F.col("Class").cast("string"), F.col("prediction").cast("string")).alias("item"),
        F.lit("rows").alias("metric"),
        F.col("rows").cast("double").alias("value"),
    )
    cr = M.class_report(scored).select(
        F.lit("class_report").alias("report"),
        F.col("class").cast("string").alias("item"),
        F.explode(
            F.array(
                *[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                  for m in ("precision", "recall", "f1", "support")]
            )
        ).alias("m"),
    ).select("report", "item", "m.metric", "m.value")

    def curve(df: DataFrame, name: str, a: str, b: str) -> DataFrame:
        return df.select(
            F.lit(name).alias("report"),
            F.col("threshold").cast("string").alias("item"),
            F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in (a, b)])).alias(
                "m"
            ),
        ).select("report", "item", "m.metric", "m.value")

    roc = curve(M.roc_curve(scored).drop("model_name"), "roc_curve", "fpr", "tpr")
    prc = curve(M.pr_curve(scored).drop("model_name"), "pr_curve", "precision", "recall")
    coefs = TR.classifier_of(fitted.model).coefficients.toArray()
    imp = spark.createDataFrame(
        [("feature_importance", c, "abs_coefficient", float(abs(w))) for c, w in zip(MODEL_INPUTS, coefs)],
        "report string, item string, metric string, value double",
    )
    return cm.unionByName(cr).unionByName(roc).unionByName(prc).unionByName(imp)


def shapley_tree_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact Shapley values of a tree ensemble on the test split."""
    data = ModelData(spark, data_dir)
    fitted = TR.fit_model(data.train, MODEL_INPUTS, "xgboost", work_dir=f"{data.work}/tree")
    return X.tree_attributions(fitted.model, data.test, MODEL_INPUTS)


def shap_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact attributions of the final (linear) model on the test split."""
    data = ModelData(spark, data_dir)
    loaded, _ = _final(data)
    return X.linear_attributions(loaded, data.test, MODEL_INPUTS)
