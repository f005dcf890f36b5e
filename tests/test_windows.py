"""Window frames: hand-checked boundary cases, a brute-force comparison with
one very hot key, and the absence of label leakage."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from txguard import schemas as S
from txguard.operators import features, windows
from txguard.session import materialize

T0 = dt.datetime(2022, 10, 10, 12, 0, 0, tzinfo=dt.timezone.utc)


def _tx(spark, rows):
    """Clean transactions from (id, seconds after T0, customer, terminal, amount, label)."""
    data = [
        (tid, T0 + dt.timedelta(seconds=sec), cust, term, float(amount), 0, 0, label, 0)
        for tid, sec, cust, term, amount, label in rows
    ]
    return spark.createDataFrame(data, S.RAW_SCHEMA)


def test_customer_frame_edges(spark):
    # Invented rows: t - 86401, t - 86400, and two rows in the same second t.
    t = 10 * 86400
    rows = [(1, t - 86401, 7, 1, 10, 0), (2, t - 86400, 7, 1, 20, 0), (3, t, 7, 1, 30, 0), (4, t, 7, 1, 50, 0)]
    out = {r["transaction_id"]: r for r in features.customer_spend_windows(_tx(spark, rows)).collect()}
    assert (out[1]["customer_id_nb_tx_1"], out[1]["customer_id_avg_amount_1"]) == (1, 10.0)
    assert (out[2]["customer_id_nb_tx_1"], out[2]["customer_id_avg_amount_1"]) == (2, 15.0)
    for tid in (3, 4):
        assert out[tid]["customer_id_nb_tx_1"] == 3
        assert out[tid]["customer_id_avg_amount_1"] == pytest.approx(100 / 3)
        assert out[tid]["customer_id_nb_tx_7"] == 4
        assert out[tid]["customer_id_avg_amount_7"] == pytest.approx(27.5)


def test_terminal_frame_edges(spark):
    # Invented rows at hour offsets from the last row's hour, with labels.
    base_hour = 1000
    offsets = [(-889, 1), (-888, 0), (-193, 1), (-192, 1), (-169, 0), (-168, 1), (0, 0)]
    rows = [(i, (base_hour + off) * 3600 + 60, 100 + i, 5, 1.0, lab) for i, (off, lab) in enumerate(offsets)]
    out = {r["transaction_id"]: r for r in features.terminal_windows(_tx(spark, rows), "risk").collect()}
    last = out[len(offsets) - 1]
    assert (last["terminal_id_nb_tx_1"], last["terminal_id_risk_1"]) == (2, 0.5)
    assert last["terminal_id_nb_tx_7"] == 3
    assert last["terminal_id_risk_7"] == pytest.approx(2 / 3)
    assert (last["terminal_id_nb_tx_30"], last["terminal_id_risk_30"]) == (4, 0.5)
    first = out[0]
    for w in S.WINDOW_DAYS:
        assert first[S.terminal_count_col(w)] == 0
        assert first[S.terminal_risk_col(w)] == 0.0


def _brute_force(rows, lookbacks):
    out = {}
    for i, (key, t, v) in enumerate(rows):
        res = {}
        for label, lb in lookbacks.items():
            vals = [v2 for (k2, t2, v2) in rows if k2 == key and t - lb <= t2 <= t]
            res[label] = (len(vals), sum(vals))
        out[i] = res
    return out


def test_trailing_totals_match_brute_force_with_a_hot_key(spark):
    # Invented series: key 0 holds most rows, packed into a few hours so that
    # many rows share blocks, seconds and frame edges; the others are sparse.
    rng = random.Random(7)
    rows = []
    for _ in range(1500):
        rows.append((0, rng.randrange(0, 3 * 86400, 37), float(rng.randrange(1, 500))))
    for key in range(1, 15):
        for _ in range(40):
            rows.append((key, rng.randrange(0, 40 * 86400), float(rng.randrange(1, 500))))
    rows += [(0, 86400, 3.0), (0, 2 * 86400, 4.0), (0, 0, 5.0)]
    df = spark.createDataFrame([(i, k, t, v) for i, (k, t, v) in enumerate(rows)], "i long, k long, t long, v double")
    lookbacks = {"d1": 86400, "d7": 7 * 86400}
    got = {r["i"]: r for r in windows.trailing_totals(df, "k", "t", "v", lookbacks).collect()}
    want = _brute_force(rows, lookbacks)
    assert len(got) == len(rows)
    for i, res in want.items():
        for label, (n, s) in res.items():
            assert got[i][f"{label}_n"] == n
            assert got[i][f"{label}_sum"] == pytest.approx(s, rel=1e-12)


def test_plain_windows_copy_few_rows_and_equal_those_by_blocks(spark):
    # Invented series over three years: 20 keys with a row every few days.
    rng = random.Random(11)
    rows = [(i, i % 20, rng.randrange(0, 1100 * 86400), float(rng.randrange(1, 500))) for i in range(3000)]
    df = spark.createDataFrame(rows, "i long, k long, t long, v double")
    lookbacks = {"d1": 86400, "d30": 30 * 86400}
    assert windows._by_era(df, "k", "t", "v", lookbacks["d30"]).count() < 1.2 * len(rows)
    plain, blocks = (windows.trailing_totals(df, "k", "t", "v", lookbacks, busy=busy).orderBy("i").collect() for busy in (10_000, 0))
    assert plain == blocks and len(plain) == len(rows)


def test_infinite_amount_makes_the_mean_infinite_without_nan(spark):
    # Invented rows: an infinite amount, then ordinary ones after and later.
    t = 5 * 86400
    rows = [(1, t, 3, 1, float("inf"), 0), (2, t + 10, 3, 1, 5.0, 0), (3, t + 2 * 86400, 3, 1, 7.0, 0)]
    out = {r["transaction_id"]: r for r in features.customer_spend_windows(_tx(spark, rows)).collect()}
    assert out[2]["customer_id_avg_amount_1"] == float("inf")
    assert out[3]["customer_id_avg_amount_1"] == 7.0
    assert out[3]["customer_id_avg_amount_7"] == float("inf")


def test_labels_of_the_delay_period_do_not_leak(spark):
    # Invented history: flipping every label of the last 168 hours before the
    # last row must leave that row's features unchanged.
    rows = [(i, i * 5000, 1 + i % 3, 9, 10.0 + i, i % 2) for i in range(400)]
    last = rows[-1]
    recent_from = (last[1] // 3600 - 168) * 3600
    flipped = [(a, b, c, d, e, 1 - lab if b >= recent_from else lab) for a, b, c, d, e, lab in rows]
    cols = S.MODEL_FEATURES

    def feats(rs):
        row = features.build_features(_tx(spark, rs)).where(F.col("transaction_id") == last[0]).first()
        return [row[c] for c in cols]

    assert feats(rows) == feats(flipped)


def test_features_for_date_range_equal_the_full_table(spark):
    rng = random.Random(3)
    rows = [
        (i, rng.randrange(0, 80 * 86400), rng.randrange(1, 6), rng.randrange(1, 4), rng.randrange(1, 300), rng.randrange(2))
        for i in range(600)
    ]
    clean = _tx(spark, rows)
    start = (T0 + dt.timedelta(days=50)).strftime("%Y-%m-%d %H:%M:%S")
    end = (T0 + dt.timedelta(days=60)).strftime("%Y-%m-%d %H:%M:%S")
    full = features.build_features(clean).where(F.col("ts").between(F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")))
    ranged = features.features_for_date_range(clean, start, end)
    key = sorted(full.columns)
    assert sorted(map(tuple, full.select(*key).collect())) == sorted(map(tuple, ranged.select(*key).collect()))
    assert full.count() > 50


def test_feature_plan_has_no_python_and_no_single_partition_window(spark):
    rows = [(i, i * 7000, i % 4, i % 3, 1.0 + i, i % 2) for i in range(50)]
    plan = features.build_features(_tx(spark, rows))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SinglePartition" not in plan


def test_scoring_records_read_unused_columns_for_busy_customers_only(spark):
    stored = materialize(_tx(spark, [(i, i * 7000, i % 4, i % 3, 1.0 + i, i % 2) for i in range(50)]))
    timed = stored.withColumn("t", F.unix_seconds("tx_datetime"))
    summed = windows._plain_totals(timed, "customer_id", "t", "tx_amount", {"d1": 86400}).select("transaction_id", "d1_sum")
    plan = summed._jdf.queryExecution().executedPlan().toString()
    assert "tx_amount" in plan and "tx_fraud_scenario" not in plan and "terminal_id" not in plan


def test_no_shuffle_of_transactions_is_keyed_by_customer_or_terminal_alone(spark):
    import re

    rows = [(i, i * 911, i % 5, i % 3, 1.0 + i % 7, i % 2) for i in range(300)]
    plan = features.build_features(_tx(spark, rows))._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    exchanges = 0
    for i, line in enumerate(lines):
        m = re.search(r"Exchange hashpartitioning\(([^)]*?), \d+", line)
        if not m:
            continue
        exchanges += 1
        keys = [re.sub(r"#\d+L?", "", part.strip()) for part in m.group(1).split(",")]
        if len(keys) == 1:
            # A single key is only allowed over per-(key, hour) totals, which
            # hold at most one row per key and hour however hot the key is.
            assert "HashAggregate" in lines[i + 1], f"exchange on {keys} over: {lines[i + 1]}"
    assert exchanges >= 3


def test_trailing_totals_property_against_brute_force(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    # Made-up series: few keys, times on a coarse grid so that frame edges,
    # equal seconds and block borders are hit often.
    event = st.tuples(st.integers(0, 2), st.integers(0, 40).map(lambda k: k * 5400), st.integers(1, 9).map(float))

    @settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
    @given(st.lists(event, min_size=1, max_size=40))
    def check(rows):
        df = spark.createDataFrame([(i, k, t, v) for i, (k, t, v) in enumerate(rows)], "i long, k long, t long, v double")
        lookbacks = {"a": 3600, "b": 3 * 3600, "c": 86400}
        got = {r["i"]: r for r in windows.trailing_totals(df, "k", "t", "v", lookbacks).collect()}
        for i, res in _brute_force(rows, lookbacks).items():
            for label, (n, s) in res.items():
                assert got[i][f"{label}_n"] == n
                assert got[i][f"{label}_sum"] == pytest.approx(s)

    check()
