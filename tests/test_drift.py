"""The distance between two samples equals a brute-force one, ties included."""

from __future__ import annotations

import numpy as np
import pytest

from tests.conftest import data_dir
from txguard import schemas as S
from txguard.operators.drift import drift_report
from txguard.operators.messages import validate_records
from txguard.plans import models
from txguard.plans.common import range_features
from txguard.sources.tables import read_table


def plain(train, live):
    if not len(train) or not len(live):
        return None
    values = np.unique(np.concatenate([train, live]))
    shares = [np.searchsorted(np.sort(x), values, side="right") / len(x) for x in (train, live)]
    return np.abs(shares[0] - shares[1]).max()


def compare(rows, train, live):
    assert len(rows) == len(train)
    for r in rows:
        a, b = train[r["feature"]], live[r["feature"]]
        assert (r["train_rows"], r["live_rows"]) == (len(a), len(b))
        assert r["ks"] == pytest.approx(plain(a, b), abs=1e-12)
        for mean, side in ((r["train_mean"], a), (r["live_mean"], b)):
            assert mean == (pytest.approx(np.mean(side)) if len(side) else None)


@pytest.mark.parametrize("sizes", [(700, 300), (5, 0), (0, 3), (0, 0)])
def test_distance_equals_brute_force(spark, sizes):
    rng = np.random.default_rng(1)
    sides = []
    for n, size in enumerate(sizes):
        sides.append({"ties": rng.integers(0, 4 + n, size), "fine": rng.normal(n, 1, size), "same": np.ones(size, dtype=int)})
    frames = [spark.createDataFrame([tuple(x.item() for x in r) for r in zip(*s.values())], "ties long, fine double, same int") for s in sides]
    compare(drift_report(*frames, list(sides[0])).collect(), *sides)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_report_over_a_folder(spark, scale):
    folder = data_dir(scale)
    train = range_features(spark, folder, *S.TRAIN_RANGE).select(*S.MODEL_FEATURES).toPandas()
    messages = validate_records(read_table(spark, folder, "score_messages"), "msg_value")
    live = messages.where("valid").select(*S.SCORING_FIELDS).toPandas().drop_duplicates()
    compare(models.feature_drift_report(spark, folder).collect(), *[{f: side[f].to_numpy(dtype=float) for f in S.MODEL_FEATURES} for side in (train, live)])
