"""Streaming jobs: the final result equals the batch answer, and a restart
after new files land neither loses nor repeats rows."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tests.oracle import assert_same_rows
from txguard.streaming import predictions

RUN_TO_END = {"availableNow": True}


def test_prediction_table_ignores_order_batches_and_repeated_batches(spark, tmp_path):
    """Made-up scored messages: late, repeated and invalid ones, in three orders."""
    rows = [(n, n * 7 % 23, n % 5 > 0, float(n)) for n in range(120)]
    schema = "record_id long, transaction_id long, valid boolean, p_fraud double"

    def table(name, order, files):
        landing = tmp_path / name
        landing.mkdir()
        current = predictions.prediction_table(spark, str(tmp_path / f"{name}-table"), buckets=3)
        for start in range(0, len(order), len(order) // files):
            part = spark.createDataFrame([rows[i] for i in order[start : start + len(order) // files]], schema)
            timed = part.selectExpr(
                "*", "timestamp_seconds(record_id % 40) AS msg_timestamp", "timestamp_seconds(record_id) AS ts",
                "record_id % 2 AS tx_fraud", "p_fraud % 2 AS prediction",
            )
            timed.coalesce(1).write.mode("append").parquet(str(landing))
            stream = spark.readStream.schema(timed.schema).option("maxFilesPerTrigger", 1).parquet(str(landing))
            # Each start is a restart from the same checkpoint.
            predictions.start_prediction_table(stream, current, str(tmp_path / f"{name}-ck"), RUN_TO_END).awaitTermination()
        return current

    def content(current):
        return sorted(map(tuple, current.read().collect()))

    forward = table("forward", list(range(120)), 4)
    shuffled = table("shuffled", [i * 49 % 120 for i in range(120)], 3)
    once = table("once", list(range(120))[::-1], 1)
    assert content(forward) == content(shuffled) == content(once)
    assert sum(r[-1] for r in content(once)) == 96 and len(content(once)) == 23
    # A batch that is repeated after a failure gives the same table.
    last = spark.read.parquet(str(tmp_path / "once")).where("valid").withColumn("last_received", F.col("msg_timestamp"))
    before = content(once)
    once.merge(last.withColumn("deliveries", F.lit(1)), 0, predictions.newest_predictions)
    assert content(once) == before


def _ids(df):
    return sorted(r[0] for r in df.select("transaction_id").collect())


def _split_into_files(source: str, target: str, parts: int) -> list[str]:
    table = pq.read_table(source)
    size = (table.num_rows + parts - 1) // parts
    paths = []
    for i in range(parts):
        path = os.path.join(target, f"part-{i}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths
