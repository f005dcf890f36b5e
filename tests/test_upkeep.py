"""Incremental upkeep equals a full rebuild, touches only the dates it must,
and does nothing the second time."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from txguard import schemas as S
from txguard.functions.scoring import LinearModel
from txguard.operators import features, models
from txguard.plans import jobs
from txguard.sources.tables import DATE, write_by_date

DAY = 86_400


def transactions(spark, rows):
    """Made-up clean transactions: rows of (id, epoch second, customer, terminal, fraud)."""
    frame = spark.createDataFrame(rows, "transaction_id long, t long, customer_id long, terminal_id long, tx_fraud long")
    added = {"tx_datetime": "timestamp_seconds(t)", "tx_amount": "transaction_id % 50 + 0.5D", "tx_time_seconds": "t", "tx_time_days": "t div 86400", "tx_fraud_scenario": "0L"}
    return frame.selectExpr("*", *[f"{e} AS {c}" for c, e in added.items()]).select(*S.RAW_COLUMNS)


def old_and_new(spark):
    old = [(n, n * DAY // 4 + n * 37, n % 3 + 1, n % 2, n % 7 == 0) for n in range(600)]
    new = [(1000, 20 * DAY, 1, 0, 1), (1001, 20 * DAY, 1, 0, 0), (1002, 149 * DAY, 9, 9, 0), (5, 3 * DAY, 1, 1, 1), (1003, -900 * DAY, 2, 1, 0)]
    return transactions(spark, [(*r[:4], int(r[4])) for r in old]), transactions(spark, new)


def files_by_date(path):
    return {d: sorted(os.listdir(os.path.join(path, d))) for d in os.listdir(path) if d.startswith(DATE)}


def close_rows(df):
    return [[round(v, 9) if isinstance(v, float) else v for v in r] for r in df.orderBy("transaction_id").collect()]


def test_one_week_opens_only_its_dates(spark, tmp_path):
    path = str(tmp_path / "features")
    write_by_date(features.build_features(old_and_new(spark)[0]), path)
    week = spark.read.parquet(path).where(F.col(DATE).between("1970-02-01", "1970-02-07"))
    plan = week._jdf.queryExecution().executedPlan()
    assert "PartitionFilters: [isnotnull(utc_date" in plan.toString()
    assert {r[0].isoformat() for r in week.select(DATE).distinct().collect()} == {f"1970-02-0{n}" for n in range(1, 8)}


def test_new_transactions_score_as_in_a_rebuild(spark, tmp_path):
    old, new = old_and_new(spark)
    model = LinearModel(7, -1.0, tuple(S.MODEL_FEATURES), tuple(0.01 * n for n in range(len(S.MODEL_FEATURES))))
    path = str(tmp_path / "predictions")
    scored = jobs.score_new_job(spark, new, old, model, path)
    everything = models.score(features.build_features(old.unionByName(new.where("transaction_id >= 1000"))), model)
    expected = {r["transaction_id"]: (r["p_fraud"], r["prediction"]) for r in everything.where("transaction_id >= 1000").collect()}
    got = {r["transaction_id"]: (r["p_fraud"], r["prediction"]) for r in scored.collect()}
    assert got.keys() == expected.keys() and all(got[i] == pytest.approx(expected[i]) for i in got)
    jobs.score_new_job(spark, new, old, model, path)
    assert spark.read.parquet(path).count() == len(expected)
