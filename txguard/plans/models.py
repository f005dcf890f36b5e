"""Model jobs over a data folder: scoring with registered versions, metrics,
fitting, saving and comparing.

Registered versions are rows of the folder's ``model_versions`` table; a
fitted model is saved and registered below the session's shared folder, as
the next version after every version known so far.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txguard import schemas as S
from txguard.functions.scoring import LinearModel
from txguard.operators import drift, metrics, models, selection
from txguard.operators.messages import validate_records
from txguard.plans import jobs
from txguard.plans.common import all_registered_models, feature_table, model_versions, range_features, registered_model
from txguard.session import materialize, work_path
from txguard.sources.tables import read_table


def _scored(
    spark: SparkSession, data_dir: str, version: int, start: str | None = None, end: str | None = None
) -> DataFrame:
    model = registered_model(spark, data_dir, version)
    if start is None:
        feats = feature_table(spark, data_dir, persist=False)
    else:
        feats = range_features(spark, data_dir, start, end)
    return models.score(feats, model)


def score_feature_rows(spark: SparkSession, data_dir: str, version: int = S.LATEST_VERSION) -> DataFrame:
    """Margin, fraud probability and prediction of one registered version on every feature row."""
    scored = _scored(spark, data_dir, version)
    return scored.select("transaction_id", "tx_fraud", "margin", "p_fraud", "prediction")


def true_positive_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version 3's prediction and true-positive flag on each validation-week row."""
    scored = _scored(spark, data_dir, S.LATEST_VERSION, *S.VALIDATION_RANGE)
    return metrics.true_positive_flags(scored)


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of every registered version on the validation week."""
    week = range_features(spark, data_dir, *S.VALIDATION_RANGE)
    compared = metrics.compare_models(week, all_registered_models(spark, data_dir))
    return compared.select("version", "tp", "fp", "fn", "tn")


def compare_model_versions(
    spark: SparkSession,
    data_dir: str,
    start: str = S.VALIDATION_RANGE[0],
    end: str = S.VALIDATION_RANGE[1],
    versions: list[int] | None = None,
) -> DataFrame:
    """AUC of the 0/1 prediction and fraud recall of registered versions on one range."""
    found = all_registered_models(spark, data_dir)
    chosen = [m for m in found if versions is None or m.version in versions]
    rows = range_features(spark, data_dir, start, end)
    return metrics.compare_models(rows, chosen).select("version", "auc_hard", "recall_pct")


def fraud_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the test range's frauds that version 3 catches, in percent."""
    scored = _scored(spark, data_dir, S.LATEST_VERSION, *S.TEST_RANGE)
    return metrics.prediction_summary(scored).select("frauds", "tp", "recall_pct")


def roc_auc_hard(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC of version 3's 0/1 prediction on the test range."""
    scored = _scored(spark, data_dir, S.LATEST_VERSION, *S.TEST_RANGE)
    return metrics.prediction_summary(scored).select(F.col("auc_hard").alias("auc"))


def _test_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scored(spark, data_dir, S.LATEST_VERSION, *S.TEST_RANGE).select("margin", "tx_fraud")


def roc_auc_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of version 3's fraud probability on the test range."""
    return metrics.roc_auc(_test_margins(spark, data_dir), "margin")


def approx_roc_auc_probability(spark: SparkSession, data_dir: str, bins: int = 1000) -> DataFrame:
    """ROC AUC of version 3's probability on the test range from quantile bins."""
    return metrics.roc_auc_binned(materialize(_test_margins(spark, data_dir)), "margin", bins=bins)


def _latest(found: list[LinearModel]) -> LinearModel:
    return next(m for m in reversed(found) if m.stage == "production")


def model_promotion_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each other registered version beats the production one on the
    validation week by more than chance."""
    found = all_registered_models(spark, data_dir)
    latest = _latest(found)
    week = range_features(spark, data_dir, *S.VALIDATION_RANGE)
    return metrics.promotion_check(week, latest, [m for m in found if m is not latest])


def alert_threshold_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts, precision, recall and caught amount of the production model on
    the test range, for each alert threshold from 1 to 99 percent."""
    latest = _latest(all_registered_models(spark, data_dir))
    return metrics.alert_thresholds(models.score(range_features(spark, data_dir, *S.TEST_RANGE), latest))


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model input in the training range against the valid scoring messages,
    redeliveries counted once."""
    train = range_features(spark, data_dir, *S.TRAIN_RANGE)
    judged = validate_records(read_table(spark, data_dir, "score_messages"), "msg_value")
    live = judged.where("valid").select(*S.SCORING_FIELDS).distinct()
    return drift.drift_report(train, live, S.MODEL_FEATURES)


def validate_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest (3) and staging (2) versions scored on the validation week; metrics recorded."""
    report, _ = jobs.validate_job(
        spark,
        range_features(spark, data_dir, *S.VALIDATION_RANGE),
        model_versions(spark, data_dir),
        work_path(spark, "metrics"),
    )
    return report.select("model", "version", "rows", "frauds", "tp", "fp", "fn", "tn", "auc_hard", "recall_pct")


def record_validation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validation metrics of the latest and staging versions, as rows of a new run."""
    _, rows = jobs.validate_job(
        spark,
        range_features(spark, data_dir, *S.VALIDATION_RANGE),
        model_versions(spark, data_dir),
        work_path(spark, "metrics"),
    )
    return rows


def _modelling_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows from the start of the training range to the end of the test
    range (which holds the validation week), stored: fitting and evaluation
    scan them several times."""
    return materialize(range_features(spark, data_dir, S.TRAIN_RANGE[0], S.TEST_RANGE[1]), "features")


def _train(spark: SparkSession, data_dir: str):
    return jobs.train_job(
        spark,
        _modelling_rows(spark, data_dir),
        work_path(spark, "models"),
        work_path(spark, "metrics"),
        known_versions=model_versions(spark, data_dir),
    )


def train_fraud_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the training range, evaluate on both ranges, save and register the model."""
    _, summary, _ = _train(spark, data_dir)
    return summary


def tune_fraud_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-loss on later weeks for each penalty of the fit; the best one is
    refitted on the training range and registered."""
    train = range_features(spark, data_dir, *S.TRAIN_RANGE)
    _, report = jobs.tune_job(
        spark, train, work_path(spark, "models"), work_path(spark, "metrics"), known_versions=model_versions(spark, data_dir)
    )
    return report


def record_training_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC and recall of a new fit on the training and test ranges, as rows of a new run."""
    _, _, rows = _train(spark, data_dir)
    return rows


def _fit(spark: SparkSession, data_dir: str) -> tuple[DataFrame, models.FittedModel]:
    feats = _modelling_rows(spark, data_dir)
    train = materialize(selection.filter_time_range(feats, *S.TRAIN_RANGE))
    return feats, models.fit_classifier(train)


def fit_fraud_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intercept and 15 coefficients of a logistic fit on the training range."""
    _, fitted = _fit(spark, data_dir)
    return models.coefficient_table(spark, fitted.weights)


def retrain_and_compare_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """A new fit compared with the latest registered version on the validation week."""
    feats, fitted = _fit(spark, data_dir)
    latest = registered_model(spark, data_dir, S.LATEST_VERSION)
    candidate = LinearModel(
        version=0,
        intercept=fitted.weights.intercept,
        feature_names=fitted.weights.feature_names,
        coefficients=fitted.weights.coefficients,
        threshold=fitted.weights.threshold,
    )
    week = selection.filter_time_range(feats, *S.VALIDATION_RANGE)
    compared = metrics.compare_models(week, [candidate, latest])
    name = F.when(F.col("version") == 0, F.lit("candidate")).otherwise(F.lit("latest"))
    return compared.select(name.alias("model"), "auc_hard", "recall_pct")


def model_save_load_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save as the next version, reload the latest version, which that one
    now is, and score the test range both with the fitted weights and with the
    reloaded pipeline.

    One row per test transaction: both probabilities and predictions, which
    agree up to floating-point rounding.
    """
    feats, fitted = _fit(spark, data_dir)
    root = work_path(spark, "models")
    saved = models.save_model(spark, fitted, root, S.MODEL_NAME, known_versions=model_versions(spark, data_dir))
    latest = models.latest_version(spark, root)
    reloaded = models.load_pipeline(root, S.MODEL_NAME, latest)
    test = selection.filter_time_range(feats, *S.TEST_RANGE)
    out = reloaded.transform(test.select("transaction_id", *S.MODEL_FEATURES))
    return out.select(
        F.lit(latest).alias("version"),
        "transaction_id",
        saved.probability().alias("p_fraud_saved"),
        vector_to_array("probability")[1].alias("p_fraud_loaded"),
        saved.prediction().alias("prediction_saved"),
        F.col("prediction").alias("prediction_loaded"),
    )
