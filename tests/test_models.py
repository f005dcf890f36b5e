"""Model fitting, persistence and metrics: checked by their properties, by
brute force on small made-up inputs, and against the reference SQL where a
number is exact."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.oracle import duckdb_rows
from txguard import schemas as S
from txguard.functions.scoring import LinearModel
from txguard.operators import metrics, selection
from txguard.plans import cleaning_sql, jobs
from txguard.plans import models as model_plans
from txguard.plans.common import feature_table
from txguard.session import work_path


def _xy(df):
    rows = df.select(*S.MODEL_FEATURES, "tx_fraud").collect()
    x = np.array([[float(r[c]) for c in S.MODEL_FEATURES] for r in rows])
    y = np.array([float(r["tx_fraud"]) for r in rows])
    return x, y


def _log_loss(x, y, intercept, coef):
    z = intercept + x @ coef
    return float(np.mean(np.logaddexp(0.0, z) - y * z))


def _least_log_loss(x, y, iterations=100):
    """Newton's method on standardized features: the least mean log-loss."""
    mu, sd = x.mean(axis=0), x.std(axis=0)
    sd[sd == 0] = 1.0
    a = np.hstack([np.ones((len(x), 1)), (x - mu) / sd])
    w = np.zeros(a.shape[1])
    for _ in range(iterations):
        p = 1.0 / (1.0 + np.exp(-(a @ w)))
        grad = a.T @ (p - y)
        hess = (a * (p * (1 - p))[:, None]).T @ a + 1e-9 * np.eye(a.shape[1])
        step = np.linalg.solve(hess, grad)
        w -= step
        if np.max(np.abs(step)) < 1e-12:
            break
    z = a @ w
    return float(np.mean(np.logaddexp(0.0, z) - y * z))


@pytest.fixture(scope="module")
def sf001():
    return data_dir("sf0.01")


def test_fit_reaches_the_least_log_loss_and_generalizes(spark, sf001):
    terms = {r["term"]: r["coefficient"] for r in model_plans.fit_fraud_classifier(spark, sf001).collect()}
    assert list(terms) == ["intercept", *S.MODEL_FEATURES]
    feats = feature_table(spark, sf001, persist=True)
    x, y = _xy(selection.filter_time_range(feats, *S.TRAIN_RANGE))
    coef = np.array([terms[c] for c in S.MODEL_FEATURES])
    assert _log_loss(x, y, terms["intercept"], coef) <= 1.001 * _least_log_loss(x, y)
    model = LinearModel(0, terms["intercept"], tuple(S.MODEL_FEATURES), tuple(coef))
    test = selection.filter_time_range(feats, *S.TEST_RANGE)
    summary = metrics.compare_models(test, [model]).first()
    assert summary["auc_hard"] >= 0.65


def test_train_job_summary_and_metrics(spark, sf001):
    summary = {r["split"]: r for r in model_plans.train_fraud_model(spark, sf001).collect()}
    assert set(summary) == {"train", "test"}
    _, counts = duckdb_rows(sf001, cleaning_sql.FRAUD_RATE_BY_SPLIT)
    for split, rows, frauds, _rate in counts:
        if split in summary:
            assert (summary[split]["rows"], summary[split]["frauds"]) == (rows, frauds)
    for r in summary.values():
        assert r["tp"] + r["fp"] + r["fn"] + r["tn"] == r["rows"]
    assert summary["test"]["auc_hard"] >= 0.65 and summary["test"]["recall_pct"] >= 30
    rows = model_plans.record_training_metrics(spark, sf001).collect()
    assert sorted(r["metric"] for r in rows) == ["Acc-test", "Acc-train", "ROC-test", "ROC-train"]
    assert len({r["run_name"] for r in rows}) == 1 and all(r["experiment"] == "Fraud" for r in rows)


def test_validation_metrics_append_runs(spark, sf001):
    table = work_path(spark, "metrics")
    first = model_plans.record_validation_metrics(spark, sf001).collect()
    before = spark.read.parquet(table).count()
    second = model_plans.record_validation_metrics(spark, sf001).collect()
    assert spark.read.parquet(table).count() == before + 4
    report = {r["model"]: r for r in model_plans.validate_model_versions(spark, sf001).collect()}
    values = {r["metric"]: r["value"] for r in second}
    assert values["ROC-latest"] == pytest.approx(report["latest"]["auc_hard"])
    assert values["Acc-staging"] == pytest.approx(report["staging"]["recall_pct"])
    assert {r["experiment"] for r in first + second} == {"Fraud_Validate"}


def test_saved_version_reloads_with_the_same_scores(spark, sf001):
    rows = model_plans.model_save_load_roundtrip(spark, sf001).collect()
    assert rows and rows[0]["version"] >= 5
    for r in rows:
        assert r["p_fraud_saved"] == pytest.approx(r["p_fraud_loaded"], rel=1e-9, abs=1e-12)
        assert r["prediction_saved"] == r["prediction_loaded"]


def test_candidate_compared_with_latest(spark, sf001):
    out = {r["model"]: r for r in model_plans.retrain_and_compare_latest(spark, sf001).collect()}
    latest = {r["version"]: r for r in model_plans.compare_model_versions(spark, sf001).collect()}[3]
    assert out["latest"]["auc_hard"] == pytest.approx(latest["auc_hard"])
    assert out["candidate"]["auc_hard"] >= 0.65


def test_binned_auc_is_within_half_a_percent(spark, sf001):
    exact = model_plans.roc_auc_probability(spark, sf001).first()["auc"]
    approx = model_plans.approx_roc_auc_probability(spark, sf001).first()["auc"]
    assert abs(approx - exact) <= 0.005 * exact


def _brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    if not pos or not neg:
        return None
    won = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return won / (len(pos) * len(neg))


@pytest.mark.parametrize("bins", [1, 3, 50])
def test_exact_auc_matches_all_pairs_with_ties(spark, bins):
    # Made-up scores with many ties, including ties across labels.
    rng = random.Random(bins)
    pairs = [(float(rng.randrange(0, 20)), rng.randrange(2)) for _ in range(300)]
    df = spark.createDataFrame(pairs, "margin double, tx_fraud long")
    assert metrics.roc_auc(df, partitions=bins).first()["auc"] == pytest.approx(_brute_auc(pairs), rel=1e-12)


def test_auc_is_null_without_one_class(spark):
    df = spark.createDataFrame([(0.1, 1), (0.2, 1)], "margin double, tx_fraud long")
    assert metrics.roc_auc(df).first()["auc"] is None
    assert metrics.roc_auc_binned(df).first()["auc"] is None


def test_recall_edges(spark):
    # Made-up scored rows: frauds without a true positive, then no fraud.
    no_tp = spark.createDataFrame([(1, 0.0), (1, 0.0), (0, 1.0)], "tx_fraud long, prediction double")
    no_fraud = spark.createDataFrame([(0, 0.0), (0, 1.0)], "tx_fraud long, prediction double")
    assert metrics.prediction_summary(no_tp).first()["recall_pct"] == 0.0
    row = metrics.prediction_summary(no_fraud).first()
    assert row["recall_pct"] is None and row["auc_hard"] is None


def test_sample_rows(spark):
    df = spark.range(1000).withColumnRenamed("id", "transaction_id")
    a = [r[0] for r in selection.sample_rows(df, 10, seed=5).collect()]
    b = [r[0] for r in selection.sample_rows(df, 10, seed=5).collect()]
    c = [r[0] for r in selection.sample_rows(df, 10, seed=6).collect()]
    assert a == b and len(set(a)) == 10 and a != c
    assert selection.sample_rows(df.limit(3), 10).count() == 3
    assert selection.sample_rows(df.where(F.lit(False)), 10).count() == 0


def test_training_reports_a_split_without_rows(spark, sf001, tmp_path):
    early = selection.filter_time_range(feature_table(spark, sf001), *S.TRAIN_RANGE)
    _, summary, _ = jobs.train_job(spark, early, str(tmp_path / "models"), str(tmp_path / "metrics"))
    rows = {r["split"]: tuple(r)[1:] for r in summary.collect()}
    assert rows["train"][0] > 0 and rows["test"] == (0, 0, 0, 0, 0, 0, None, None)
