"""Values at the edge of what a field takes, and sums of very different sizes."""

from __future__ import annotations

import shutil

import pytest

from tests.conftest import data_dir
from txguard.functions.json import encode_json, is_json_object, judge_scoring_json
from txguard.plans import messages
from txguard.operators.windows import trailing_totals

DAY = 86_400


@pytest.mark.parametrize(
    "rows, expected",
    [
        ([(0, 1_000_000_000.37), (60 * DAY, 0.07), (60 * DAY + 60, 0.05)], [1_000_000_000.37, 0.07, 0.12]),
        ([(0, 1e17), (60 * DAY, 7.0), (60 * DAY + 60, 5.0)], [1e17, 7.0, 12.0]),
        ([(0, 5.0), (600, 1e17)], [5.0, 1e17]),
        ([(0, float("inf")), (7200, 2.0), (2 * DAY, 3.0)], [float("inf"), float("inf"), 3.0]),
    ],
)
def test_large_amounts_leave_no_trace(spark, rows, expected):
    frame = spark.createDataFrame([(1, t, x) for t, x in rows], "k long, t long, x double")
    found = trailing_totals(frame, "k", "t", "x", {"w": DAY}).orderBy("t").collect()
    assert [r["w_sum"] for r in found] == pytest.approx(expected, rel=1e-9)


@pytest.mark.parametrize(
    "text, whole",
    [
        ('{"tx_fraud": 1}', True),
        ("{}", True),
        ('{"tx_fraud": 1, "tx_fraud": 1}', True),
        ('{"tx_fraud": 1} more', False),
        ('{"tx_fraud": 1}{"tx_fraud": 1}', False),
        ('{"tx_fraud": 1},{"tx_fraud": 1}', False),
        ("{'tx_fraud': 1}", False),
        ("[1]", False),
        ("", False),
        (None, False),
    ],
)
def test_json_objects(spark, text, whole):
    assert spark.createDataFrame([(text,)], "v string").select(is_json_object("v")).first()[0] is whole


@pytest.mark.parametrize(
    "ts, expected",
    [
        ('"2022-09-05T13:24:45.5Z"', "2022-09-05 13:24:45.5"),
        ('"2022-09-05 13:24:45"', "2022-09-05 13:24:45"),
        ('"2022-09-05T13:24:45+03:00"', "2022-09-05 10:24:45"),
        ("1662384285", None),
        ('"2022"', None),
        ('"13:24:45"', None),
        ('"2022-13-05 13:24:45"', None),
    ],
)
def test_json_times(spark, ts, expected):
    row = spark.createDataFrame([(f'{{"ts": {ts}}}',)], "v string").select(judge_scoring_json("v").ts.cast("string")).first()
    assert row[0] == expected


def test_infinite_amount_survives_json(spark):
    frame = spark.createDataFrame([(float("inf"),), (2.5,)], "tx_amount double").withColumn("v", encode_json(["tx_amount"]))
    assert [r["v"] for r in frame.collect()] == ['{"tx_amount":1e999}', '{"tx_amount":2.5}']
    assert [r[0] for r in frame.select(judge_scoring_json("v").tx_amount).collect()] == [float("inf"), 2.5]
    words = spark.createDataFrame([('{"tx_amount": "Infinity"}',), ('{"tx_amount": "NaN"}',)], "v string")
    assert [r[0] for r in words.select(judge_scoring_json("v").tx_amount).collect()] == [None, None]


@pytest.mark.parametrize(
    ("field", "json", "strict", "loose"),
    [
        ("transaction_id", "7", 7, 7),
        ("transaction_id", "4.0", None, 4),
        ("transaction_id", "4.5", None, None),
        ("transaction_id", "4.0000000000001", None, None),
        ("transaction_id", '"7"', None, 7),
        ("transaction_id", '"-12"', None, -12),
        ("transaction_id", '"4.0"', None, None),
        ("transaction_id", '" 7"', None, None),
        ("transaction_id", '"9223372036854775807"', None, 2**63 - 1),
        ("transaction_id", '"9223372036854775808"', None, None),
        ("is_night", "3000000000.0", None, None),
        ("is_night", "true", None, None),
        ("tx_amount", '"12.5"', None, 12.5),
        ("tx_amount", '"1e3"', None, None),
        ("tx_amount", '"12,5"', None, None),
        ("tx_amount", "3", 3.0, 3.0),
        ("tx_amount", "null", None, None),
    ],
)
def test_loose_number_types(spark, field, json, strict, loose):
    frame = spark.createDataFrame([(f'{{"{field}": {json}}}',)], "v string")
    both = [judge_scoring_json("v")[field].alias("strict"), judge_scoring_json("v", loose=True)[field].alias("loose")]
    assert tuple(frame.select(*both).first()) == (strict, loose)


def test_recovered_messages_are_former_rejects(spark):
    folder = data_dir("odd")
    rejects = {r["record_id"] for r in messages.validate_score_messages(spark, folder).where("NOT valid").collect()}
    rows = messages.recover_rejected_messages(spark, folder).collect()
    assert sorted(r["record_id"] for r in rows) == sorted(rejects)
    for r in rows:
        assert r["recovered"] == (r["reasons"] == []) == (r["p_fraud"] is not None) == (r["transaction_id"] is not None)
    assert 0 < sum(r["recovered"] for r in rows) < len(rows)


def test_infinities_are_written_without_a_pattern_search(spark):
    frame = spark.createDataFrame([(float("-inf"),), (float("inf"),), (1.0,)], "tx_amount double").select(encode_json(["tx_amount"]).alias("v"))
    assert [r["v"] for r in frame.collect()] == ['{"tx_amount":-1e999}', '{"tx_amount":1e999}', '{"tx_amount":1.0}']
    assert "regexp" not in frame._jdf.queryExecution().optimizedPlan().toString()
