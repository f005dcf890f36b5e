"""CSV lines and JSON messages: edge cases of the parsers and round trips of
the encoders. All lines and messages here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tests.conftest import data_dir
from txguard import schemas as S
from txguard.functions import json as J
from txguard.operators import cleaning, messages
from txguard.plans import features as feature_plans
from txguard.plans import messages as message_plans

UTC = dt.timezone.utc


def _decode(spark, values):
    df = spark.createDataFrame(list(enumerate(values)), "id long, v string")
    rows = messages.validate_records(df, "v", keep=("id",)).collect()
    return {r["id"]: r for r in rows}


def test_json_field_types(spark):
    full = {f: 1 for f in S.SCORING_FIELDS}
    full.update({"ts": "2022-09-05T13:24:45+03:00", "tx_amount": 12.5, "transaction_id": 3_000_000_000})
    import json

    def body(**changes):
        d = dict(full)
        for k, v in changes.items():
            if v is ...:
                d.pop(k)
            else:
                d[k] = v
        return json.dumps(d)

    # Made-up message values, one defect each.
    values = [
        body(),
        body(is_weekend=4.0),
        body(tx_fraud="7"),
        body(tx_amount="12.5"),
        body(customer_id_nb_tx_1=...),
        body(ts="2022-09-05 13:24:45"),
        '{"transaction_id": 1, "ts": "2022-09-0',
        "not json at all",
        None,
        "[1, 2]",
        body(note="x" * 500),
        body(is_night=3_000_000_000),
        body(terminal_id_risk_1=None),
    ]
    out = _decode(spark, values)
    assert out[0]["valid"] and out[0]["transaction_id"] == 3_000_000_000
    assert out[0]["ts"] == dt.datetime(2022, 9, 5, 10, 24, 45)
    assert out[1]["reasons"] == ["is_weekend"]
    assert out[2]["reasons"] == ["tx_fraud"]
    assert out[3]["reasons"] == ["tx_amount"]
    assert out[4]["reasons"] == ["customer_id_nb_tx_1"]
    assert out[5]["valid"] and out[5]["ts"] == dt.datetime(2022, 9, 5, 13, 24, 45)
    for i in (6, 7, 8, 9):
        assert out[i]["reasons"] == ["malformed"] and out[i]["transaction_id"] is None
    assert out[10]["valid"]
    assert out[11]["reasons"] == ["is_night"]
    assert out[12]["reasons"] == ["terminal_id_risk_1"]


def test_scoring_messages_round_trip(spark):
    folder = data_dir("sf0.001")
    records = feature_plans.scoring_records(spark, folder)
    encoded = messages.encode_scoring_messages(records)
    decoded = messages.decode_records(encoded, "value", keep=("key",))
    assert encoded.where(F.col("value").contains('"ts":"') & F.col("value").rlike(r'T\d\d:\d\d:\d\d\.\d{3}Z')).count() == records.count()
    back = decoded.drop("key")
    assert records.exceptAll(back).count() == 0 and back.exceptAll(records).count() == 0
    assert decoded.where(F.col("key") != F.col("transaction_id").cast("string")).count() == 0


def test_request_bodies_round_trip_and_are_valid(spark):
    folder = data_dir("sf0.001")
    records = feature_plans.scoring_records(spark, folder)
    bodies = messages.format_request_bodies(records)
    assert bodies.where(~F.col("body").rlike(r'"ts":"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"')).count() == 0
    judged = messages.validate_records(bodies, "body")
    assert judged.where(~F.col("valid")).count() == 0
    back = judged.select(*S.SCORING_FIELDS)
    assert records.exceptAll(back).count() == 0


def test_replay_known_frauds_are_the_fraud_records(spark):
    folder = data_dir("sf0.001")
    replay = message_plans.replay_known_frauds(spark, folder)
    frauds = feature_plans.known_fraud_records(spark, folder)
    back = messages.validate_records(replay, "body").select(*S.SCORING_FIELDS)
    assert back.exceptAll(frauds).count() == 0 and frauds.exceptAll(back).count() == 0


def test_prediction_messages_decode_to_the_scores(spark):
    folder = data_dir("sf0.001")
    encoded = message_plans.encode_predictions(spark, folder)
    schema = "transaction_id long, ts timestamp, tx_fraud long, probability struct<type:int, values:array<double>>, prediction double"
    dec = encoded.select("record_id", "key", F.from_json("value", schema).alias("m")).select("record_id", "key", "m.*")
    rows = dec.collect()
    assert rows and all(r["probability"]["type"] == 1 for r in rows)
    assert all(abs(sum(r["probability"]["values"]) - 1.0) < 1e-12 for r in rows)
    assert all(r["prediction"] == (1.0 if r["probability"]["values"][1] > 0.5 else 0.0) for r in rows)
    assert all(r["key"] == str(r["transaction_id"]) for r in rows)
    assert all('"ts":"' in v["value"] and v["value"].count("Z") >= 1 for v in encoded.collect())


def test_publish_round_trip_keeps_every_message(spark):
    folder = data_dir("sf0.001")
    back = message_plans.publish_messages_roundtrip(spark, folder)
    sent = message_plans.encode_scoring_messages(spark, folder)
    assert back.exceptAll(sent).count() == 0 and sent.exceptAll(back).count() == 0


def test_publish_sample_is_small_and_decodes_to_feature_rows(spark):
    folder = data_dir("sf0.001")
    msgs = message_plans.publish_scoring_sample(spark, folder)
    assert msgs.count() == 10
    decoded = messages.decode_records(msgs, "value").select(*S.SCORING_FIELDS)
    records = feature_plans.scoring_records(spark, folder)
    assert decoded.exceptAll(records).count() == 0


def test_clean_transactions_survivor_does_not_depend_on_partitioning(spark):
    folder = data_dir("odd")
    raw = spark.read.parquet(os.path.join(folder, "tx_raw.parquet"))
    a = cleaning.clean_transactions(raw.repartition(1))
    b = cleaning.clean_transactions(raw.repartition(13, "customer_id"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_message_time_text_is_iso_utc_with_millis(spark):
    row = spark.createDataFrame(
        [(1, dt.datetime(2022, 1, 10, 0, 2, 0, tzinfo=UTC))], "transaction_id long, ts timestamp"
    ).select(J.encode_json(["transaction_id", "ts"]).alias("v")).first()
    assert row["v"] == '{"transaction_id":1,"ts":"2022-01-10T00:02:00.000Z"}'


def test_clean_csv_job_on_files_equals_cleaning_the_lines(spark, tmp_path):
    from txguard.plans import cleaning as cleaning_plans
    from txguard.plans import jobs

    # Rebuild the landed files from the table of their lines, then clean them
    # with the file reader and compare with cleaning the lines directly.
    folder = data_dir("odd")
    lines = spark.read.parquet(os.path.join(folder, "tx_csv_lines.parquet")).orderBy("file_name", "line_no").collect()
    landing = tmp_path / "landing"
    landing.mkdir()
    files = {}
    for r in lines:
        files.setdefault(r["file_name"].replace("/", "_"), []).append(r["line"])
    for name, content in files.items():
        (landing / name).write_text("\n".join(content) + "\n", encoding="utf-8")
    out = str(tmp_path / "clean")
    jobs.clean_csv_job(spark, str(landing), out)
    from_files = spark.read.parquet(out)
    from_lines = cleaning_plans.clean_csv_files(spark, folder)
    assert from_files.exceptAll(from_lines).count() == 0 and from_lines.exceptAll(from_files).count() == 0
    assert spark.read.parquet(jobs.rejected_path(out)).count() > 0
