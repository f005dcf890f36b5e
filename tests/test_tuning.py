"""Tuning chooses a penalty on later weeks; its losses are those of the exact
minimum, found here by Newton's method."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from txguard import schemas as S
from txguard.operators import models
from txguard.plans import jobs

WEEKS = ("2022-10-14", "2022-10-21", "2022-10-28")


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up feature rows: fraud depends on the amount, a flag and chance."""
    rng = np.random.default_rng(4)
    found = []
    for n in range(4000):
        x = rng.gamma(2, 20, len(S.MODEL_FEATURES))
        x[1:3] = rng.integers(0, 2, 2)
        fraud = int(rng.random() < 1 / (1 + np.exp(4 - x[0] / 15 - x[1])))
        found.append((n, int(1664928000 + rng.integers(0, 30 * 86400)), fraud, *x.tolist()))
    found.append((4000, 1664928001, 1, float("inf"), *[1.0] * (len(S.MODEL_FEATURES) - 1)))
    names = ", ".join(f"{f} double" for f in S.MODEL_FEATURES)
    return spark.createDataFrame(found, f"transaction_id long, t long, tx_fraud long, {names}").withColumn("ts", F.timestamp_seconds("t"))


def exact_loss(x, y, t, start, penalty):
    old, week = t < start, (t >= start) & (t < start + 7 * 86400)
    mean, scale = x[old].mean(axis=0), x[old].std(axis=0, ddof=1)
    z = np.hstack([np.ones((len(x), 1)), (x - mean) / scale])
    weights, ridge = np.zeros(z.shape[1]), penalty * np.diag([0.0] + [1.0] * x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-z[old] @ weights))
        gradient = z[old].T @ (p - y[old]) / old.sum() + ridge @ weights
        weights -= np.linalg.solve((z[old].T * (p * (1 - p))) @ z[old] / old.sum() + ridge, gradient)
    return np.logaddexp(0, (1 - 2 * y[week]) * (z[week] @ weights)).sum(), week.sum(), y[week].sum()


def test_losses_are_those_of_the_exact_minimum(spark, rows, tmp_path):
    registered, report = jobs.tune_job(spark, rows, str(tmp_path / "models"), str(tmp_path / "metrics"))
    table = rows.where("transaction_id < 4000").toPandas()
    x, y, t = table[S.MODEL_FEATURES].to_numpy(), table["tx_fraud"].to_numpy(), table["t"].to_numpy()
    starts = [int(np.datetime64(w, "s").astype(int)) for w in WEEKS]
    found = report.orderBy("penalty").collect()
    assert [r["penalty"] for r in found] == [0.0, 0.001, 0.01, 0.1]
    for r in found:
        loss, count, frauds = np.sum([exact_loss(x, y, t, s, r["penalty"]) for s in starts], axis=0)
        assert (r["eval_rows"], r["eval_frauds"]) == (count, frauds)
        assert r["log_loss"] == pytest.approx(loss / count, rel=0.005)
    best = min(found, key=lambda r: (r["log_loss"], r["penalty"]))
    assert [r["penalty"] for r in found if r["chosen"]] == [best["penalty"]]
    assert models.latest_version(spark, str(tmp_path / "models")) == registered.version == 1
    recorded = spark.read.parquet(str(tmp_path / "metrics")).collect()
    assert {r["metric"]: r["value"] for r in recorded} == {f"LogLoss-{r['penalty']}": r["log_loss"] for r in found}
    assert len({r["run_name"] for r in recorded}) == 1


def test_nothing_to_tune_on(spark, rows, tmp_path):
    registered, report = jobs.tune_job(spark, rows.limit(0), str(tmp_path / "models"), str(tmp_path / "metrics"))
    assert registered is None and [tuple(r)[1:] for r in report.collect()] == [(0, 0, None, False)] * 4
